"""Intermediate tables in the folder that all executors share, and rows by identity."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.session import checkpoint_dir, warehouse_root
from pitchside.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the session's checkpoint folder, which the folder's owner clears as with checkpoints."""
    folder = checkpoint_dir(spark) or warehouse_root(spark) + "/_checkpoints"
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a Parquet table of its own in the shared folder: cuts the lineage, compressed and columnar."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str):
    return F.coalesce(F.col(column), F.lit(""))


def rows_of(documents: DataFrame, kept: DataFrame, key: list[str]) -> DataFrame:
    """The rows of `documents` whose key is in `kept`, one for each key, with their own columns.

    `key` names columns of `kept`; for `documents` they are made from `doc_id` and `text`: the id
    itself and the 64-bit hash of the text. Rows that repeat both are one row."""
    own = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias(key[0]),
                           F.xxhash64(text_or_empty("text")).alias(key[1]))
    own, kept = own.alias("own"), kept.select(*key).distinct().alias("kept")
    same = F.col(f"own.{key[0]}").eqNullSafe(F.col(f"kept.{key[0]}")) & (F.col(f"own.{key[1]}") == F.col(f"kept.{key[1]}"))
    return own.join(kept, same, "left_semi").dropDuplicates(key).select("row.*")


def joined_texts(documents: DataFrame, slim: DataFrame, how: str = "inner", others: Column | None = None) -> DataFrame:
    """doc_id, text_hash and text of `documents` beside the other columns of `slim`, by doc_id and text_hash, null ids too.

    others: an expression on `documents` to keep under that name."""
    texts = documents.select("doc_id", F.xxhash64(text_or_empty("text")).alias("text_hash"), text_or_empty("text").alias("text"),
                             *([] if others is None else [others.alias("others")]))
    slim = slim.withColumnsRenamed({"doc_id": "slim_id", "text_hash": "slim_hash"}).hint("shuffle_hash")
    same = F.col("doc_id").eqNullSafe(F.col("slim_id")) & (F.col("text_hash") == F.col("slim_hash"))
    return texts.join(slim, same, how).drop("slim_id", "slim_hash")
