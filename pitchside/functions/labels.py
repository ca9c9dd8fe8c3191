"""Sentiment label normalisation and the signed score used by the gold layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The binary scorer; its raw labels are LABEL_0 / LABEL_1.
BINARY_MODEL = "duo-sentiment-v1"

# Raw label maps of the two scorer families: three-class and binary.
THREE_CLASS_LABELS = {"LABEL_0": "NEGATIVE", "LABEL_1": "NEUTRAL", "LABEL_2": "POSITIVE"}
BINARY_LABELS = {"LABEL_0": "NEGATIVE", "LABEL_1": "POSITIVE"}

SENTIMENT_CLASSES = ["POSITIVE", "NEGATIVE", "NEUTRAL"]


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def normalize_label(label: Column | str, model_name: Column | str) -> Column:
    """Map a raw scorer label to POSITIVE / NEGATIVE / NEUTRAL.

    ``LABEL_n`` is matched exactly and read by the model family; any other
    label is upper-cased.
    """
    label = F.col(label) if isinstance(label, str) else label
    model_name = F.col(model_name) if isinstance(model_name, str) else model_name
    mapped = F.when(model_name == F.lit(BINARY_MODEL), F.try_element_at(_map_literal(BINARY_LABELS), label)) \
        .otherwise(F.try_element_at(_map_literal(THREE_CLASS_LABELS), label))
    return F.coalesce(mapped, F.upper(label))


def signed_score(label: Column | str, score: Column | str) -> Column:
    """+score for POSITIVE, -score for NEGATIVE, 0 otherwise (null score stays null)."""
    label = F.col(label) if isinstance(label, str) else label
    score = F.col(score) if isinstance(score, str) else score
    return (F.when(label == "POSITIVE", score)
            .when(label == "NEGATIVE", -score)
            .otherwise(F.when(score.isNotNull(), F.lit(0.0))))
