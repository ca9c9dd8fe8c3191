"""The corpus pipeline: from crawled documents to packed training sequences.

Each stage works on the documents that the one before it kept, which are stored between the stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.exact_dedup import first_of_equal_texts
from pitchside.llm.language_id import UNDETERMINED, fit_language_model, has_letter, identify_languages
from pitchside.llm.near_dedup import one_of_each_group
from pitchside.llm.packing import packed_texts
from pitchside.llm.repeated_spans import without_repeats
from pitchside.llm.samples import held_out
from pitchside.llm.storage import corpus_table, written


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fills in the language of documents that have none, and drops those that are in no language: without text or letters."""
    model = fit_language_model(docs.where(~held_out()))
    if not model.languages:
        # nothing is labelled, so every text would be undetermined
        return docs.where(F.udf(has_letter, "boolean")("text"))
    found = identify_languages(docs, model, keep_rows=True)
    lang = F.coalesce("row.lang", "lang_pred")
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*[lang.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return first_of_equal_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes passages out that several documents share. A document of which nothing is left stays, empty."""
    cut = without_repeats(docs).select("doc_id", F.try_validate_utf8(F.col("kept").cast("string")).alias("whole"), "kept", "others")
    # a cut within a character leaves bytes that are no text
    text = F.coalesce("whole", F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[columns.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lays the documents out in training sequences, which hold their tokens and the language of each piece."""
    return packed_texts(docs, keep=("lang",))


STAGES = [
    ("language identification", in_a_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the training sequences."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
