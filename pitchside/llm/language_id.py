"""Language identification by error-correcting output codes.

Each language has a codeword of bits. For each bit, a linear classifier on byte n-grams tells the
languages that have it from those that don't; a text gets the language whose codeword has the least
loss, each bit weighing as much as its classifier is right."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from pitchside.llm.samples import held_out, labelled_sample
from pitchside.llm.storage import corpus_table
from pitchside.llm.textarrays import blocks, packed

UNDETERMINED = "und"
#: Labelled documents of each language that the classifiers learn from.
ROWS_PER_LANGUAGE = 2_000
ORDERS = (3, 5)
BUCKETS = 1 << 16
#: Up to this many languages, all different splits of the languages in two are bits.
ALL_SPLITS = 6
#: Texts whose best language leads by a smaller probability are ambiguous.
CLEAR_LEAD = 0.2

_LETTERS = np.zeros(256, np.uint32)
_LETTERS[128:] = np.arange(128, 256)
for _upper, _lower in zip(range(65, 91), range(97, 123), strict=True):
    _LETTERS[[_upper, _lower]] = _lower


def ngram_buckets(text: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram at each byte. What holds no letter or crosses a text's end is in the last."""
    letters = _LETTERS[text]
    until = np.repeat(ends[1:], np.diff(ends)) - np.arange(text.size)
    for k, order in enumerate(ORDERS):
        code = np.zeros(text.size, np.uint32)
        any_letter = np.zeros(text.size, np.uint32)
        for i in range(order):
            code *= np.uint32(0x01000193)
            code[: text.size - i] += letters[i:]
            any_letter[: text.size - i] |= letters[i:]
        code *= np.uint32(0x9E3779B1)
        code >>= np.uint32(16)
        code += np.uint32(k * BUCKETS)
        code[(until < order) | (any_letter == 0)] = len(ORDERS) * BUCKETS
        yield code


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """One row of +1 and -1 for each of n classes: all splits in two of a few classes, else well-spread random ones."""
    if n <= ALL_SPLITS:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=max(n - 1, 0)) if -1 in rest]
        return np.array(splits, np.float32).T.reshape(n, len(splits))
    draw = np.random.default_rng(seed)
    tries = [draw.choice(np.array([-1, 1], np.float32), (n, 6 * int(np.ceil(np.log2(n))))) for _ in range(50)]
    return max(tries, key=lambda code: -np.max(code @ code.T - 1e9 * np.eye(n)))


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x n-gram buckets
    trust: np.ndarray  # of each bit

    @classmethod
    def from_counts(cls, counts: dict[str, np.ndarray]) -> LanguageModel:
        """From the counts of each language's n-grams: a bit's weights are the log-odds of its two groups of languages."""
        languages = sorted(counts)
        code = codewords(len(languages))
        shares = np.array([(counts[x] + 0.5) / (counts[x].sum() + 0.5 * counts[x].size) for x in languages])
        weights = np.array([np.log(shares[bit > 0].mean(0) / shares[bit < 0].mean(0)) for bit in code.T], np.float32)
        if code.shape[1]:
            weights[:, -1] = 0
            mean = shares @ weights.T
            spread = np.sqrt(shares @ (weights**2).T - mean**2)
            trust = (np.abs(mean) / (spread + 1e-9)).min(0).clip(0.05)
        else:
            trust = np.zeros(0)
        return cls(languages, code, weights, trust / max(trust.sum(), 1e-9) * max(trust.size, 1))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """texts x languages, from the loss of each codeword."""
        text, ends = packed(texts)
        margins = np.zeros((len(texts), self.code.shape[1]))
        full = np.flatnonzero(np.diff(ends))
        if full.size and self.code.shape[1]:
            for buckets in ngram_buckets(text, ends):
                for bit, weights in enumerate(self.weights):
                    margins[full, bit] += np.add.reduceat(weights[buckets], ends[full], dtype=np.float64)
        margins = np.clip(margins / len(ORDERS), -50, 50)
        loss = np.stack([(np.logaddexp(0, -margins * word) * self.trust).sum(1) for word in self.code], 1)
        loss *= 2 / max(self.code.shape[1], 1)
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        return chance / chance.sum(1, keepdims=True)


def fit_language_model(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """labelled: doc_id, text, lang. Each language's n-grams are counted in a group of at most about rows_per_language texts."""
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sample, _ = labelled_sample(rows, "lang", rows_per_language)

    def count(table: pa.Table) -> pa.Table:
        total = np.zeros(len(ORDERS) * BUCKETS + 1, np.int64)
        for batch in table.to_batches():
            for part in blocks(batch, "text"):
                for buckets in ngram_buckets(*packed(part["text"])):
                    total += np.bincount(buckets, minlength=total.size)
        return pa.table({"lang": [table["lang"][0].as_py()], "counts": [total.tobytes()]})

    found = sample.groupBy("lang").applyInArrow(count, "lang string, counts binary").collect()
    return LanguageModel.from_counts({x.lang: np.frombuffer(x.counts, np.int64) for x in found})


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify_languages(documents: DataFrame, model: LanguageModel, keep_rows: bool = False) -> DataFrame:
    """The language of each whole text of `documents` (doc_id, text; other columns are ignored).

    Returns doc_id, lang_pred, score (the probability of that language), ambiguous (a second language is
    close), and with keep_rows the whole rows as structs, `row`. A null text and one without letters are `und`, with
    score 0, as is every text if the model knows no language."""
    rows = documents.select("doc_id", "text", *([F.struct("*").alias("row")] if keep_rows else []))
    schema = StructType([rows.schema["doc_id"], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("ambiguous", BooleanType()), *([rows.schema["row"]] if keep_rows else [])])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                known = np.array([bool(model.languages) and has_letter(x) for x in part["text"].to_pylist()], bool)
                chance = model.probabilities(part["text"]) if model.languages else np.zeros((part.num_rows, 1))
                best, order = chance.argmax(1), np.sort(chance, 1)
                lead = order[:, -1] - (order[:, -2] if chance.shape[1] > 1 else 0)
                names = [model.languages[i] if k else UNDETERMINED for i, k in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names, pa.string()), pa.array(np.where(known, order[:, -1], 0.0)),
                     pa.array(~known | (lead < CLEAR_LEAD)), *([part["row"]] if keep_rows else [])], schema.names)

    return rows.mapInArrow(identify, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of a corpus, learned from those of its documents that have one and are not held out."""
    documents = corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.where(~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
