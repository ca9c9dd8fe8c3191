"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def held_out() -> Column:
    """True for the third of all documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(labelled: DataFrame, label: str, rows_per_label: int) -> tuple[DataFrame, dict]:
    """About rows_per_label rows of each label, drawn by a hash of doc_id, and how many rows each label has."""
    counts = {row[0]: row[1] for row in labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, min(1.0, rows_per_label / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("labelled sample")), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(draw < share), counts
