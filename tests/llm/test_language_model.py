"""The word language model against direct counting, and its compact sequences against plain arrays."""

import collections
import math
import re

import numpy as np
import pytest
from texts import SCHEMA, corpus

from pitchside.llm import language_model
from pitchside.llm.elias_fano import EliasFano
from pitchside.llm.language_model import fit_word_model, open_model, score_texts
from pitchside.llm.storage import shared_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 2**40, 2**63 + 7], list(range(0, 70000, 7))])
def test_packed_numbers_are_read_back_and_found(values):
    held = EliasFano(EliasFano.packed(np.array(values, np.uint64)))
    assert held.at(np.arange(len(values))).tolist() == values if values else held.size == 0
    asked = np.array([*values, 3, 2**50], np.uint64)
    found = held.find(asked)
    for value, place in zip(asked.tolist(), found, strict=True):
        assert (values[place] == value) if value in values else place == -1


def tokens(text):
    return [*WORD.findall((text or "").translate(LOWER)), None]


def expected(train, text):
    """Known tokens and log10 probabilities of a text, counted directly."""
    n, pairs = collections.Counter(), collections.Counter()
    for other in train:
        n.update(tokens(other))
        pairs.update(zip([None, *tokens(other)], tokens(other)))
    total = sum(n.values())
    mass = total + 0.5 * (len(n) + 1)
    own = tokens(text)
    base = sum(math.log10((n[w] + 0.5) / mass) for w in own)
    drawn = {v: max(n[v], 1) ** 0.75 for v in [None, *own]}
    score = sum(math.log10((pairs[v, w] + drawn[v] * (n[w] + 0.5) / mass) / (n[v] + drawn[v])) for v, w in zip([None, *own], own))
    return len(own), sum(n[w] > 0 for w in own), base, score


def test_scores_equal_direct_counting(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 400)  # several shards, and frequent words in more than one
    rows = corpus(3)
    documents = spark.createDataFrame(rows, SCHEMA)
    train = [row for row in rows if (row[0] or 0) % 3]
    path = shared_path(spark, "word-model")
    assert fit_word_model(spark.createDataFrame(train, SCHEMA), path).shards > 3
    model = open_model(spark, path)
    found = {row["text_hash"]: row for row in score_texts(documents.repartition(3), model).collect()}
    hashes = documents.selectExpr("xxhash64(coalesce(text, '')) h", "text").collect()
    assert set(found) == {row["h"] for row in hashes}
    for row in hashes:
        got = found[row["h"]]
        n, known, base, score = expected([r[1] for r in train], row["text"])
        assert (got["n_tokens"], got["n_known"]) == (n, known)
        assert got["base_score"] == pytest.approx(base)
        assert got["score"] == pytest.approx(score, abs=0.02 * n)


def test_long_texts_are_cut_between_words(spark, monkeypatch):
    import pyarrow as pa

    texts = pa.array(["one two  three " * 50, None, "x" * 300 + " end", ""])
    whole = language_model.tokens(texts)
    monkeypatch.setattr(language_model, "PIECE_BYTES", 17)
    for a, b in zip(whole, language_model.tokens(texts), strict=True):
        assert a.tolist() == b.tolist()


def test_a_model_of_no_texts_knows_nothing(spark):
    documents = spark.createDataFrame(corpus(1, 5), SCHEMA)
    model = fit_word_model(documents.limit(0), shared_path(spark, "word-model"))
    rows = score_texts(documents, model).collect()
    assert rows and all(row["n_known"] == 0 and row["score"] <= 0 for row in rows)
    assert score_texts(documents.limit(0), model).count() == 0
