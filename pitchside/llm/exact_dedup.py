"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is reduced to one row
for each digest, checked by a sort-merge anti-join that leaves the index where it lies, and what is
new is appended. Texts are equal when they are identical after each run of ASCII white space has
become one space."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.storage import corpus_table, rows_of, text_or_empty, written

BUCKETS = 64


def normalised_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; single spaces match nothing."""
    return F.unhex(F.sha2(F.regexp_replace(text, r" [ \t-\r]+|[\t-\r][ \t-\r]*", " "), 256))


def deduplicate(documents: DataFrame, index: str, buckets: int = BUCKETS) -> DataFrame:
    """Adds a batch to the index and says of each of its documents which one holds its text.

    documents: doc_id, text; other columns are ignored. A null text counts as empty.
    index: name of the index table, made when absent.
    Returns, for each row, doc_id, text_hash (64 bits, of the text as it is), digest, keep_id (the
    document that brought the text into the index, the smallest doc_id within one batch), group_size
    (rows of this batch with the text) and kept. Rows that repeat a doc_id with the same text are all
    kept. Adding a batch again changes nothing, so a job that failed half-way can be run again."""
    spark = documents.sparkSession
    digests = written(documents.select("doc_id", F.xxhash64(text_or_empty("text")).alias("text_hash"),
                                       normalised_digest(text_or_empty("text")).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    add = lambda rows: rows.write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index)
    if not spark.catalog.tableExists(index):
        add(spark.createDataFrame([], groups.select("digest", "keep_id").schema))
    fresh = groups.select("digest", "keep_id").join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    add(fresh.repartition(buckets, "digest"))
    holders = spark.table(index).hint("merge").join(groups.select("digest", "group_size"), "digest")
    return digests.join(holders, "digest").select(
        "doc_id", "text_hash", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def new_index() -> str:
    return f"text_digests_{uuid.uuid4().hex}"


def first_of_equal_texts(documents: DataFrame) -> DataFrame:
    """The documents without later copies: of equal texts, the row with the smallest doc_id.

    Of rows that share doc_id and normalised text, one stays."""
    found = deduplicate(documents, new_index()).where("kept")
    one = found.groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    return rows_of(documents, one, ["doc_id", "text_hash"])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text of a corpus, starting with an empty index."""
    found = deduplicate(corpus_table(spark, data_dir, "documents"), new_index())
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
