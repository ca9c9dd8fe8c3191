"""Removal of passages that occur more than once in a corpus, byte by byte.

A byte goes if a string of 200 bytes that covers it also starts anywhere else. Each string of that length
has an anchor, the stretch of 32 bytes in it that hashes least; equal strings have equal anchors. So only
around anchors that occur again are there strings to compare. What surrounds such an anchor in the same
way elsewhere is repeated as a whole. The rest is compared in shards, each with a suffix array; an anchor
with too many surroundings for one shard is spread over several, whose sorted strings are then merged."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from pitchside.llm.storage import corpus_table, joined_texts, text_or_empty, written
from pitchside.llm.suffix_arrays import common_prefixes, suffix_array
from pitchside.llm.textarrays import SpanHash, blocks, byte_values, mixed, packed

LENGTH = 200
ANCHOR = 32
#: Bytes compared in one suffix array, and surroundings of one anchor in a shard.
SHARD_BYTES = 2_000_000
SURROUNDINGS = 4_000
_VALUES = byte_values(7)
#: The bits of a place in a text, below those of a hash.
PLACE = np.uint64((1 << 28) - 1)


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchor of the string at each byte is, the first of equal ones, and the hashes of all possible anchors.

    The last 199 bytes begin no string."""
    hashes, width, factor = _VALUES[text], 1, SpanHash.BASE
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % 2**64
    hashes = mixed(hashes)
    least, span = (hashes & ~PLACE) | np.arange(hashes.size, dtype=np.uint64), 1
    choices = LENGTH - ANCHOR + 1
    while 2 * span <= choices:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: least.size - (choices - span)], least[choices - span :])
    return (least & PLACE).astype(np.int64), hashes


def stretches(documents: DataFrame) -> DataFrame:
    """Runs of strings with the same anchor: doc_id, text_hash, start, n_starts, anchor and a hash of all that they cover."""
    rows = documents.select("doc_id", "text", F.xxhash64(text_or_empty("text")).alias("text_hash"))
    schema = StructType([rows.schema["doc_id"], rows.schema["text_hash"], StructField("start", LongType()), StructField("n_starts", IntegerType()),
                         StructField("anchor", LongType()), StructField("surroundings", LongType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                text, ends = packed(part["text"])
                if text.size < LENGTH:
                    continue
                anchor, hashes = anchors(text)
                owner = np.repeat(np.arange(part.num_rows), np.diff(ends))[: anchor.size]
                new = np.ones(anchor.size, bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
                begin = np.flatnonzero(new)
                own = owner[begin]
                stop = np.minimum(np.concatenate([begin[1:], [anchor.size]]), ends[own + 1] - LENGTH + 1)
                real = stop > begin
                begin, stop, own = begin[real], stop[real], own[real]
                whole = SpanHash(_VALUES[text]).of(begin, stop + LENGTH - 1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(own)), part["text_hash"].take(pa.array(own)), pa.array(begin - ends[own]),
                     pa.array((stop - begin).astype(np.int32)), pa.array(hashes[anchor[begin]].view(np.int64)), pa.array(whole.view(np.int64))], schema.names)

    return rows.mapInArrow(find, schema)


def repeated_starts(text: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For pieces that end in a zero, which of their first `lengths` strings of 200 symbols occur twice among all of these."""
    order, place = suffix_array(text)
    shared = common_prefixes(text, order, place, begin, lengths, LENGTH)
    repeated = shared >= LENGTH
    repeated[:-1] |= repeated[1:]
    at = np.repeat(begin - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
    return repeated[place[at]]


def _joined(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces on end, each with a zero after it (and 1 added to its bytes), where they begin, and their numbers of starts.

    The byte 255 doesn't occur in UTF-8, so that nothing overflows."""
    text, ends = packed(table["bytes"].combine_chunks())
    joined = np.zeros(text.size + len(table), np.uint8)
    owner = np.repeat(np.arange(len(table)), np.diff(ends))
    joined[np.arange(text.size) + owner] = text + np.uint8(1)
    return joined, ends[:-1] + np.arange(len(table)), table["n_starts"].to_numpy().astype(np.int64)


def _spans(table: pa.Table, lengths: np.ndarray, repeated: np.ndarray) -> dict[str, pa.Array]:
    """Runs of repeated starts as spans of bytes in their documents."""
    owner = np.repeat(np.arange(lengths.size), lengths)
    offset = np.arange(owner.size) - np.repeat(np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    edge = np.ones(owner.size + 1, bool)
    edge[1:-1] = (owner[1:] != owner[:-1]) | (repeated[1:] != repeated[:-1])
    edges = np.flatnonzero(edge)
    first, last = edges[:-1][repeated[edges[:-1]]], edges[1:][repeated[edges[:-1]]] - 1
    start = table["start"].to_numpy()[owner[first]]
    rows = pa.array(owner[first])
    return {"doc_id": table["doc_id"].take(rows), "text_hash": table["text_hash"].take(rows),
            "start": pa.array(start + offset[first]), "stop": pa.array(start + offset[last] + LENGTH)}


def compared(pieces: DataFrame) -> DataFrame:
    """Spans of the pieces that occur twice within a shard, as doc_id, text_hash, start and stop.

    For shards of a spread anchor also, by `part`, the sorted hashes of their different strings."""
    schema = StructType([pieces.schema["doc_id"], pieces.schema["text_hash"], StructField("start", LongType()), StructField("stop", LongType()),
                         StructField("anchor", LongType()), StructField("part", LongType()), StructField("strings", BinaryType())])

    def compare(table: pa.Table) -> pa.Table:
        text, begin, lengths = _joined(table)
        spans = _spans(table, lengths, repeated_starts(text, begin, lengths))
        n, parts = len(spans["start"]), table["shards"][0].as_py()
        found = pa.table(spans | {"anchor": pa.nulls(n, pa.int64()), "part": pa.nulls(n, pa.int64()), "strings": pa.nulls(n, pa.binary())}).cast(_arrow(schema))
        if parts == 1:
            return found
        strings = np.unique(_string_hashes(text, begin, lengths))
        of = strings % np.uint64(parts)
        rows = [{"anchor": table["anchor"][0].as_py(), "part": k, "strings": strings[of == k].tobytes()} for k in range(parts)]
        return pa.concat_tables([found, pa.Table.from_pylist(rows, schema=_arrow(schema))])

    return pieces.groupBy("shard", "anchor_of_shard").applyInArrow(compare, schema)


def _arrow(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _string_hashes(text: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    at = np.repeat(begin - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
    return SpanHash(_VALUES[text]).of(at, at + LENGTH)


def merged(found: DataFrame, pieces: DataFrame) -> DataFrame:
    """Spans of strings that occur in several shards of an anchor: found by binary search in the merged order of all shards."""

    def common(table: pa.Table) -> pa.Table:
        every = [np.frombuffer(x.as_py(), np.uint64) for x in table["strings"]]
        order = np.sort(np.concatenate(every))
        again = [x[np.searchsorted(order, x, "right") - np.searchsorted(order, x, "left") > 1] for x in every]
        return pa.table({"anchor": table["anchor"][:1], "again": [np.unique(np.concatenate(again)).tobytes()]})

    again = found.where("part is not null").select("anchor", "part", "strings").groupBy("anchor", "part").applyInArrow(common, "anchor long, again binary")
    spread = pieces.where("shards > 1")
    shards = spread.groupBy("anchor", "shard").count().toDF("of_anchor", "of_shard", "n")
    each = again.join(shards, F.col("anchor") == F.col("of_anchor")).select("of_anchor", "of_shard", "again")
    schema = StructType([pieces.schema["doc_id"], pieces.schema["text_hash"], StructField("start", LongType()), StructField("stop", LongType())])

    def mark(table: pa.Table, strings: pa.Table) -> pa.Table:
        text, begin, lengths = _joined(table)
        known = np.sort(np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in strings["again"]] or [np.zeros(0, np.uint64)]))
        own = _string_hashes(text, begin, lengths)
        hit = np.searchsorted(known, own, "right") > np.searchsorted(known, own, "left")
        return pa.table(_spans(table, lengths, hit)).cast(_arrow(schema))

    return spread.groupBy("anchor", "shard").cogroup(each.groupBy("of_anchor", "of_shard")).applyInArrow(mark, schema)


def repeated_spans(documents: DataFrame, surroundings: int = SURROUNDINGS) -> DataFrame:
    """Spans (start, stop; in bytes) of repeated text, with doc_id and text_hash; they can overlap."""
    every = written(stretches(documents), "stretches")
    again = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    some = written(every.join(again, "anchor"), "repeated-anchors")
    alike = some.groupBy("anchor", "surroundings").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "start")).alias("first"))
    kinds = alike.groupBy("anchor").agg(F.count("*").alias("kinds"))
    known = some.join(alike, ["anchor", "surroundings"])
    whole = known.where("n > 1").select("doc_id", "text_hash", "start", (F.col("start") + F.col("n_starts") + LENGTH - 1).alias("stop"))
    is_first = F.struct("doc_id", "text_hash", "start").eqNullSafe(F.col("first"))
    open_ = known.where((F.col("n") == 1) | is_first).join(kinds.where("kinds > 1"), "anchor").withColumn("shards", F.ceil(F.col("kinds") / surroundings))
    wanted = written(open_.select("doc_id", "text_hash", "start", "n_starts", "anchor", "surroundings", "shards"), "open-stretches")
    n_shards = int((wanted.agg(F.sum(F.col("n_starts") + LENGTH)).first()[0] or 0) // SHARD_BYTES + 1)
    lists = wanted.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n_starts", "anchor", "surroundings", "shards")).alias("wanted"))
    pieces = joined_texts(documents, lists).select("doc_id", "text_hash", F.encode("text", "UTF-8").alias("utf8"), F.explode(F.array_distinct("wanted")).alias("piece")).select(
        "doc_id", "text_hash", "piece.*", F.substring("utf8", (F.col("piece.start") + 1).cast("int"), F.col("piece.n_starts") + LENGTH - 1).alias("bytes"))
    spread = F.col("shards") > 1
    pieces = written(pieces.withColumn("shard", F.when(spread, F.pmod("surroundings", "shards")).otherwise(F.pmod("anchor", F.lit(n_shards))))
                     .withColumn("anchor_of_shard", F.when(spread, F.col("anchor"))), "pieces")
    found = written(compared(pieces), "repeated-strings")
    columns = ["doc_id", "text_hash", "start", "stop"]
    return whole.unionByName(found.where("part is null").select(columns)).unionByName(merged(found, pieces).select(columns))


def without_repeats(documents: DataFrame, surroundings: int = SURROUNDINGS) -> DataFrame:
    """doc_id, text_hash, n_bytes, removed, kept and others (a struct of all other columns) of each row of `documents`.

    removed has the disjoint spans that went, as an array of start and stop, and kept the bytes that stay. A
    null text is empty. Rows that repeat doc_id and text are documents of their own, each a repeat of the other."""
    spans = repeated_spans(documents, surroundings).distinct()
    lists = spans.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    others = F.struct(*[F.col(c) for c in documents.columns if c not in ("doc_id", "text")] or [F.lit(None).alias("none")])
    rows = joined_texts(documents, lists, "left", others)
    schema = StructType([rows.schema["doc_id"], rows.schema["text_hash"], *StructType.fromDDL(
        "n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"), rows.schema["others"]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                sizes, removed, kept = [], [], []
                for text, spans in zip(part["text"].cast(pa.large_binary()), part["spans"], strict=True):
                    data, own, at, left = text.as_py(), [], 0, []
                    for span in spans.as_py() or []:
                        if own and span["start"] <= own[-1]["stop"]:
                            own[-1]["stop"] = max(own[-1]["stop"], span["stop"])
                        else:
                            own.append(span)
                    for span in own:
                        left.append(data[at : span["start"]])
                        at = span["stop"]
                    sizes.append(len(data))
                    removed.append(own)
                    kept.append(b"".join([*left, data[at:]]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(sizes, pa.int64()), pa.array(removed, _arrow(schema).field("removed").type),
                     pa.array(kept, pa.binary()), part["others"]], schema.names)

    return rows.mapInArrow(cut, schema)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document of a corpus is repeated text, and a digest of the rest."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return without_repeats(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
