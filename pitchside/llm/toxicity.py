"""Toxicity scores by weak supervision.

Words and word beginnings that set labelled toxic documents apart are voters. A generative label
model estimates how often each votes in toxic and in clean documents, and discounts voters that
repeat each other. A linear classifier is trained on the posterior labels and scores whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pitchside.llm.samples import held_out, labelled_sample
from pitchside.llm.shingles import shingle_sets
from pitchside.llm.storage import corpus_table
from pitchside.llm.textarrays import SpanHash, blocks, byte_values, mixed, packed

#: Labelled documents of either kind that the voters, the label model and the classifier learn from.
ROWS_PER_LABEL = 4_000
#: Bytes of the word beginnings that are voters beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A voter's documents are so much likelier (in nats) toxic at another rate than clean ones.
EVIDENCE = 10.0
MOST_VOTERS = 400
THRESHOLD = 0.7

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = byte_values(23)[_LOWER]
_LETTER = np.zeros(257, bool)
_LETTER[97:123] = _LETTER[65:91] = _LETTER[128:256] = True


def terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, word number, hash) of all words, then of all word beginnings of each length."""
    text, ends = packed(texts)
    letter = np.concatenate([[False], _LETTER[text], [False]])
    begin, stop = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(letter[:-1] & ~letter[1:])
    inner = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < text.size)]
    inner = np.unique(inner[letter[inner] & letter[inner + 1]]) if inner.size else inner  # texts that meet within a word
    begin, stop = np.sort(np.concatenate([begin, inner])), np.sort(np.concatenate([stop, inner]))
    owner = np.searchsorted(ends, begin, "right") - 1
    hashes = SpanHash(_VALUES[text])
    yield owner, np.arange(begin.size), mixed(hashes.of(begin, stop))
    for size in BEGINNINGS:
        long = np.flatnonzero(stop - begin >= size)
        yield owner[long], long, hashes.of(begin[long], begin[long] + size)


def votes(texts: pa.Array, voters: np.ndarray) -> np.ndarray:
    """texts x voters: whether each voter (sorted hashes) occurs."""
    table = np.zeros(1 << 16, bool)
    table[voters >> np.uint64(48)] = True
    found = np.zeros((len(texts), voters.size), bool)
    for owner, _, hashes in terms(texts):
        maybe = table[hashes >> np.uint64(48)]
        at, hit = _find(voters, hashes[maybe])
        found[owner[maybe][hit], at] = True
    return found


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `known` (sorted) of the hashes that are there, and which those are."""
    if not known.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(known, hashes).clip(max=known.size - 1)
    hit = np.flatnonzero(known[at] == hashes)
    return at[hit], hit


def unlike(texts: pa.Array) -> np.ndarray:
    """Which texts share none of four MinHash values with an earlier one, so that copies don't count as evidence."""
    hashes, ends = shingle_sets(texts)
    full = np.flatnonzero(np.diff(ends))
    keep = np.zeros(len(texts), bool)
    keep[full] = True
    for seed in range(1, 5):
        least = np.minimum.reduceat(mixed(hashes + np.uint64(seed)), ends[full])
        first = np.zeros(full.size, bool)
        first[np.unique(least, return_index=True)[1]] = True
        keep[full] &= first
    return keep


def choose_voters(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Terms in clearly more toxic than clean documents; of terms that are in the same words, one."""
    sides: list[list[np.ndarray]] = [[], []]
    for owner, _, hashes in terms(texts):
        for side in (0, 1):
            own = toxic[owner] == side
            pairs = np.unique(np.stack([hashes[own], owner[own].astype(np.uint64)]), axis=1)[0] if own.any() else hashes[:0]
            sides[side].append(pairs)
    bad, a = np.unique(np.concatenate(sides[1]), return_counts=True)
    good, b = np.unique(np.concatenate(sides[0]), return_counts=True)
    at = np.searchsorted(good, bad).clip(max=max(good.size - 1, 0))
    b = np.where(good[at] == bad, b[at], 0) if good.size else np.zeros(bad.size)
    na, nb = max(toxic.sum(), 1), max((~toxic.astype(bool)).sum(), 1)
    rate = (a + b) / (na + nb)
    gain = a * np.log(a / na / rate) + b * np.log(np.maximum(b, 1e-9) / nb / rate)
    chosen = (gain > EVIDENCE) & (a / na > 4 * b / nb)
    voters, gain = bad[chosen], gain[chosen]
    hits = [(at, words[hit]) for _, words, hashes in terms(texts) for at, hit in [_find(voters, hashes)]]
    at, words = (np.concatenate(x) for x in zip(*hits, strict=True))
    order = np.argsort(at, kind="stable")
    of_voter = np.split(words[order], np.cumsum(np.bincount(at, minlength=voters.size))[:-1])
    covered, kept = np.zeros(words.max(initial=0) + 1, bool), []
    for i in np.argsort(-gain, kind="stable"):
        if covered[of_voter[i]].mean() < 0.5:
            covered[of_voter[i]] = True
            kept.append(i)
    return np.sort(voters[kept[:MOST_VOTERS]])


def posterior(cast: np.ndarray, annotated: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each document (rows) is toxic, given which voters (columns) vote.

    Expectation maximisation of a two-class model in which a silent voter abstains. Three more voters
    are the annotators' two labels, which can be wrong too, and silence of all words. A voter's evidence is divided by how
    much it goes along with others among documents of the same class."""
    cast = np.column_stack([cast, annotated == 1, annotated == 0, ~cast.any(1)]).astype(float)
    label = np.where(cast[:, -1] > 0, 0.05, 0.9)
    for _ in range(rounds):
        p1 = (label @ cast + 0.1) / (label.sum() + 1)
        p0 = ((1 - label) @ cast + 0.1) / ((1 - label).sum() + 1)
        rest = cast - np.outer(label, p1) - np.outer(1 - label, p0)
        scale = np.sqrt((rest**2).mean(0)) + 1e-6
        alike = (rest.T @ rest) / len(cast) / np.outer(scale, scale)
        np.fill_diagonal(alike, 0)
        weight = np.log(p1 / p0) / (1 + np.where(alike > 0.3, alike, 0).sum(1))
        base = np.log(label.mean() / (1 - label.mean()))
        label = (1 / (1 + np.exp(-np.clip(base + cast @ weight, -30, 30)))).clip(1e-4, 1 - 1e-4)
    return label


def logistic(features: np.ndarray, label: np.ndarray, ridge: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression on soft labels, the intercept last."""
    x = np.concatenate([features, np.ones((len(features), 1))], 1)
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(hessian, x.T @ (p - label) + penalty * w)
    return w


@dataclass
class ToxicityModel:
    voters: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        cast = votes(texts, self.voters)
        return 1 / (1 + np.exp(-np.clip(cast @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_sample(texts: pa.Array, toxic: np.ndarray, base_rate: float) -> ToxicityModel:
    distinct = unlike(texts)
    texts, toxic = texts.filter(pa.array(distinct)), toxic[distinct].astype(int)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(0, np.uint64), np.array([np.log(base_rate / (1 - base_rate))]))
    voters = choose_voters(texts, toxic)
    cast = votes(texts, voters)
    label = posterior(cast, toxic)
    weights = logistic(cast, label)
    drawn = toxic.mean()  # toxic documents are more frequent in the sample than in the corpus
    weights[-1] += np.log(base_rate / (1 - base_rate)) - np.log(drawn / (1 - drawn))
    return ToxicityModel(voters, weights)


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """documents: doc_id, text. labels: doc_id, toxic (0 or 1; others are ignored). One task fits a bounded sample.

    The sample is drawn from the labels, so only the texts that are in it leave their place.
    Without documents of both kinds, every text gets the share of toxic ones as its score."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    sample, counts = labelled_sample(known, "toxic", rows_per_label)
    base_rate = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        model = fit_sample(table["text"].combine_chunks(), table["toxic"].to_numpy(), base_rate)
        return pa.table({"voters": [model.voters.tobytes()], "weights": [model.weights.tobytes()]})

    found = texts.groupBy().applyInArrow(fit, "voters binary, weights binary").collect()
    if not found:
        return ToxicityModel(np.zeros(0, np.uint64), np.array([np.log(base_rate / (1 - base_rate))]))
    return ToxicityModel(np.frombuffer(found[0].voters, np.uint64), np.frombuffer(found[0].weights))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, from 0 to 1, of each whole text. Null and empty texts get the score of a text without voters."""
    rows = documents.select("doc_id", "text")
    schema = StructType([rows.schema["doc_id"], StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(model.scores(part["text"]))], schema.names)

    return rows.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of a corpus, learned from the labelled documents that are not held out."""
    documents = corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, corpus_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
