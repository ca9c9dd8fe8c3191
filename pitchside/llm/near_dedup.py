"""Near-duplicate documents by MinHash with odd sketches.

MinHash samples of the shingle set are banded into buckets, and folded into a bitmap in which each sample
flips a bit. The bits in which two bitmaps differ estimate high similarities precisely, so most pairs that
meet in a bucket by chance are dropped without looking at their texts. What is left forms small clusters,
within which links are confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pitchside.llm.components import connected
from pitchside.llm.shingles import shingle_sets
from pitchside.llm.storage import corpus_table, joined_texts, rows_of, text_or_empty, written
from pitchside.llm.textarrays import blocks, mixed

PERCENT = 75
#: Two sets that share three quarters miss each other in all bands once in 200,000 times.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Estimated similarity from which two documents of a bucket may belong to one cluster.
POSSIBLE = 0.45
#: From this one on, whatever is a near duplicate of the one is possibly similar to the other, so one stands for both.
ALIKE = 0.8
#: Estimates for near duplicates are hardly ever lower.
DIRECT = 0.55
#: Members of buckets compared in one task; a bucket is never parted.
MEMBERS = 200_000
#: Texts compared in one task. Greater clusters are shared out, with some texts in every share.
SHARE = 1_000
IN_EVERY_SHARE = 32

_draw = np.random.default_rng(41)
_FACTORS = _draw.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _draw.integers(0, 2**32, SAMPLES, dtype=np.uint32)


def most_bits(similarity: float) -> int:
    """How many bits of two sketches are expected to differ at a similarity."""
    return round(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * SAMPLES * (1 - similarity))))


def signatures(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of non-empty shingle sets, which begin at `starts`."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(short * f + t, starts) for f, t in zip(_FACTORS, _TERMS, strict=True)], 1)
    own = mixed(least.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    keys = np.zeros((starts.size, BANDS), np.uint64)
    for row in range(ROWS):
        keys = mixed(keys + own[:, row::ROWS])
    bit = own % np.uint64(SKETCH_BITS)
    sketch = np.zeros((starts.size, SKETCH_BITS // 64), np.uint64)
    for sample in bit.T:
        sketch[np.arange(starts.size), sample // np.uint64(64)] ^= np.uint64(1) << (sample % np.uint64(64))
    return keys.view(np.int64), sketch.view(np.int64)


def sketched(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, node (a hash of the shingle set, so that equal sets are one), n_shingles, bands and sketch."""
    rows = documents.select("doc_id", "text", F.xxhash64(text_or_empty("text")).alias("text_hash"))
    schema = StructType([rows.schema["doc_id"], rows.schema["text_hash"], *(StructField(x, LongType()) for x in ("node", "n_shingles")),
                         *(StructField(x, ArrayType(LongType())) for x in ("bands", "sketch"))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                hashes, ends = shingle_sets(part["text"])
                sizes = np.diff(ends)
                full = np.flatnonzero(sizes)
                bands, bits = np.zeros((len(sizes), BANDS), np.int64), np.zeros((len(sizes), SKETCH_BITS // 64), np.int64)
                node = np.zeros(len(sizes), np.uint64)
                if full.size:
                    bands[full], bits[full] = signatures(hashes, ends[full])
                    node[full] = mixed(np.add.reduceat(mixed(hashes), ends[full]) + sizes[full].astype(np.uint64))
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64())) for x in (bands, bits)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_hash"], pa.array(node.view(np.int64)), pa.array(sizes), *lists], schema.names)

    return rows.mapInArrow(sketch, schema)


def differing_bits(one: Column, other: Column) -> Column:
    return F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def links_in_bucket(nodes: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all possibly similar nodes of a bucket.

    One after the other is held against all that are left, and those alike to it need no turn of their own."""
    left, component, links = np.arange(nodes.size), np.arange(nodes.size), []
    while left.size > 1 and (component[left] != component[left[0]]).any():
        i, own, left, sketches = left[0], sketches[0], left[1:], sketches[1:]
        bits = np.bitwise_count(sketches ^ own).sum(1, dtype=np.int64)
        alike = bits <= most_bits(ALIKE)
        close = left[bits <= most_bits(POSSIBLE if alike.any() else DIRECT)]
        found, first = np.unique(component[close], return_index=True)
        links += [(nodes[i], nodes[close[k]]) for c, k in zip(found, first, strict=True) if c != component[i]]
        if found.size:
            component[np.isin(component, found)] = component[i]
        if alike.any():
            left, sketches = left[~alike], sketches[~alike]
    return links


def links_of_the_rest(rest: DataFrame) -> DataFrame:
    """rest: bucket, node, sketch. Links (a, b) within each bucket."""
    rest = written(rest, "bucket-members")
    groups = rest.count() // MEMBERS + 1

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket").combine_chunks()
        bucket, nodes = table["bucket"].to_numpy(), table["node"].to_numpy()
        sketches = table["sketch"].combine_chunks().flatten().to_numpy().reshape(nodes.size, -1)
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [nodes.size]])
        links = [x for k in np.flatnonzero(np.diff(bounds) > 1) for x in
                 links_in_bucket(nodes[bounds[k] : bounds[k + 1]], sketches[bounds[k] : bounds[k + 1]])]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return rest.groupBy(F.pmod(F.xxhash64("bucket"), F.lit(groups))).applyInArrow(link, "a long, b long")


def candidate_clusters(nodes: DataFrame) -> DataFrame:
    """node and cluster of all nodes that are possibly similar to another one.

    In each bucket, all nodes are held against its least and its greatest node, so links grow with the rows.
    Those that are not alike to either are then compared with each other."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("greatest")).where("least < greatest")
    together = members.join(shared, "bucket")
    pairs = together.select("node", F.explode(F.array("least", "greatest")).alias("hub")).where("node <> hub").distinct()
    sketches = nodes.select("node", "sketch")
    held = pairs.join(sketches, "node").join(sketches.select(F.col("node").alias("hub"), F.col("sketch").alias("hub_sketch")), "hub")
    bits = differing_bits(F.col("sketch"), F.col("hub_sketch"))
    close = written(held.select("node", "hub", bits.alias("bits")).where(F.col("bits") <= most_bits(POSSIBLE)), "hub-links")
    alike = close.where(F.col("bits") <= most_bits(ALIKE))
    rest = together.where("least < node and node < greatest")
    for hub in ("least", "greatest"):
        rest = rest.join(alike.select("node", F.col("hub").alias(hub)), ["node", hub], "left_anti")
    links = close.select(F.col("node").alias("a"), F.col("hub").alias("b")).unionByName(
        links_of_the_rest(rest.select("bucket", "node").join(sketches, "node")))
    return connected(links).withColumnRenamed("root", "cluster")


def links_within(texts: pa.Array, labels: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join texts of different labels, enough to connect all that are connected.

    A text is held against all others at once. All of them are, but for those of one component."""
    parts = [shingle_sets(part["text"]) for part in blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
    sizes = np.concatenate([np.diff(ends) for _, ends in parts])
    owner = np.repeat(np.arange(sizes.size), sizes)
    _, shingle = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, component = np.unique(labels, return_inverse=True)
    waiting, links = np.ones(sizes.size, bool), []
    while np.unique(component[waiting]).size > 1:
        counts = np.bincount(component[waiting], minlength=component.max() + 1)
        counts[counts == 0] = sizes.size + 1
        i = np.flatnonzero(waiting & (component == counts.argmin()))[0]
        waiting[i] = False
        own = shingle[bounds[i] : bounds[i + 1]]
        runs = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        common = np.bincount(holders[at], minlength=sizes.size)
        near = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        for j in near[np.unique(component[near], return_index=True)[1]]:
            if component[j] != component[i]:
                links.append((i, j))
                component[component == component[j]] = component[i]
    return links


def confirmed_links(documents: DataFrame, members: DataFrame) -> DataFrame:
    """members: doc_id, text_hash, node, label, cluster, share. Links (a, b) between nodes of one cluster and share."""
    joined = joined_texts(documents, members).select("cluster", "share", "node", "label", "text")

    def confirm(table: pa.Table) -> pa.Table:
        nodes, index = np.unique(table["node"].to_numpy(), return_index=True)  # rows can repeat
        table = table.take(pa.array(index)).combine_chunks()
        links = links_within(table["text"].combine_chunks(), table["label"].to_numpy())
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()), "b": pa.array([nodes[j] for _, j in links], pa.int64())})

    return joined.groupBy("cluster", "share").applyInArrow(confirm, "a long, b long")


def near_duplicate_groups(documents: DataFrame, share: int = SHARE) -> DataFrame:
    """Which documents are connected by links of 75 % common five-word shingles or more.

    documents: doc_id, text; other columns are ignored. Returns for each row doc_id, text_hash, n_shingles,
    component_id, the smallest doc_id it is connected with, and root, which tells groups apart where ids are null or
    repeat. Texts without words, and null, are by themselves."""
    rows = written(sketched(documents), "sketches")
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash", "bands", "sketch")).alias("first")).select("node", "first.*")
    clusters = candidate_clusters(nodes)
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    members = written(nodes.select("node", "doc_id", "text_hash").join(clusters, "node").join(sizes, "cluster").select(
        "*", F.ceil(F.col("size") / share).alias("shares")), "near-clusters")

    def shared_out(members: DataFrame, everywhere: Column) -> DataFrame:
        own = F.array(F.pmod(F.xxhash64("node"), "shares"))
        return members.withColumn("share", F.explode(F.when(everywhere & (F.col("shares") > 1), F.sequence(
            F.lit(0).cast("long"), F.col("shares") - 1)).otherwise(own)))

    chosen = F.pmod(F.xxhash64("node", F.lit("everywhere")), "size") < IN_EVERY_SHARE
    links = written(confirmed_links(documents, shared_out(members.withColumn("label", F.col("node")), chosen)), "near-links")
    large = members.where("shares > 1")
    if large.take(1):
        # what is outside a cluster's main component is held against all of the cluster
        roots = connected(links)
        labelled = large.join(roots, "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root")
        counts = labelled.groupBy("cluster", "label").agg(F.count("*").alias("n"))
        main = counts.groupBy("cluster").agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.count("*").alias("labels"))
        open_ = labelled.join(main.where("labels > 1"), "cluster")
        links = links.unionByName(confirmed_links(documents, shared_out(open_, F.col("label") != F.col("main"))))
    roots = connected(links)
    placed = rows.select("doc_id", "text_hash", "node", "n_shingles").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "root").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"), "root")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents with one row, that of the smallest doc_id, for each group of near duplicates."""
    groups = near_duplicate_groups(documents)
    words = F.col("n_shingles") > 0
    kept = groups.groupBy(words.alias("words"), F.when(words, F.col("root")).otherwise(F.col("text_hash")).alias("group"),
                          F.when(~words, F.col("doc_id")).alias("id")).agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    return rows_of(documents, kept.select("first.*"), ["doc_id", "text_hash"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of a corpus and the document of each that stays."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
