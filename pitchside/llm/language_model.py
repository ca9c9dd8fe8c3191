"""A word language model in the form of a trie that is shared out over many rows of a table.

The trie has words as contexts, and below each context the words that follow it. It is parted by
the following word: a shard holds the contexts of its own words only, so all that is needed to score
an occurrence of a word lies in one place, and the sums for a document are added up afterwards.
Occurrences of very frequent words are dealt out further, by their context.

Levels are Elias-Fano sequences. A context's children lie between two of its monotone pointers, and
a word is searched for among them by its number within the shard. For each pair the level keeps,
in one byte, how much more likely the word is after this context than by itself.

With c for counts in training texts, N tokens and V distinct ones, the probability of w after v is
    (c(v w) + m(v) * p(w)) / (c(v) + m(v)),   p(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1)),
where m(v) = max(c(v), N / 2**20) ** 0.75 tokens are seen as drawn without regard to the context.
Each text is followed by an end token, which is also the context of the next text's first word."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.elias_fano import EliasFano
from pitchside.llm.storage import corpus_table, shared_path, text_or_empty
from pitchside.llm.textarrays import SpanHash, blocks, byte_values, packed

#: Text whose words are sorted at once.
BLOCK_BYTES = 8_000_000
#: Text that is hashed at once; longer texts are cut at white space.
PIECE_BYTES = 2_000_000
#: Training tokens whose pairs make up one shard.
SHARD_TOKENS = 3_000_000
#: A word is frequent if it makes up this share of all tokens, so there are at most 2**20 such words.
FREQUENT = 2**-20
TRUST = 0.75
FOLDS, HELD_OUT_FOLD = 5, 1
END = np.uint64(1)
#: Contexts are told apart by so many bits of their hash.
CONTEXT_BITS = 40

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_VALUES = byte_values(29)[_lower]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

COUNTS = "word long, n long"
PAIRS = "shard int, words binary, word_pairs binary, contexts binary, counts binary"
LEVELS = "shard int, words binary, totals binary, contexts binary, pointers binary, successors binary, top double, gains binary"
OCCURRENCES = PAIRS + ", block long, n_texts int, texts binary, keys binary"
SUMS = "block long, shard int, keys binary, n_tokens binary, n_known binary, base binary, score binary"
SCORES = "text_hash long, n_tokens long, n_known long, base_score double, score double"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words on end, an end token after each text, and the number of tokens of each text.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case."""
    text, ends = packed(texts)
    starts, hashes = [], []
    at = 0
    while at < text.size:
        stop = min(at + PIECE_BYTES, text.size)
        while stop < text.size:
            gap = np.flatnonzero(_SPACE[text[at:stop]])
            within = int(np.searchsorted(ends, stop, "right")) - 1
            cut = max(at + int(gap[-1]) + 1 if gap.size else 0, int(ends[within]))
            if cut > at:
                stop = cut
                break
            stop = min(stop + (stop - at), text.size)
        piece, edge = text[at:stop], np.zeros(stop - at + 1, bool)
        edge[ends[(ends >= at) & (ends <= stop)] - at] = True
        edge[[0, -1]] = True
        space = _SPACE[piece]
        first, last = ~space, ~space
        first[1:] &= space[:-1] | edge[1:-1]
        last[:-1] &= space[1:] | edge[1:-1]
        begin = np.flatnonzero(first)
        hashes.append(SpanHash(_VALUES[piece]).of(begin, np.flatnonzero(last) + 1))
        starts.append(begin + at)
        at = stop
    starts, hashes = np.concatenate(starts or [np.zeros(0, np.int64)]), np.concatenate(hashes or [np.zeros(0, np.uint64)])
    bounds = np.searchsorted(starts, ends)
    return np.insert(hashes, bounds[1:], END), np.diff(bounds) + 1


@dataclass
class WordModel:
    """Where a model lies, its totals, and its frequent words, by ascending hash."""

    path: str
    shards: int
    n_tokens: int
    n_words: int
    frequent: np.ndarray
    frequent_counts: np.ndarray

    @property
    def mass(self) -> float:
        return self.n_tokens + 0.5 * (self.n_words + 1)

    def smoothing(self, counts: np.ndarray) -> np.ndarray:
        return np.maximum(np.maximum(counts, self.n_tokens * FREQUENT), 1.0) ** TRUST

    def count_of(self, words: np.ndarray, bits: int = 64) -> np.ndarray:
        """Counts of frequent words, 0 for others, by the upper bits of their hashes."""
        if not self.frequent.size:
            return np.zeros(words.size, np.int64)
        known = self.frequent >> np.uint64(64 - bits)
        place = np.minimum(np.searchsorted(known, words), known.size - 1)
        return np.where(known[place] == words, self.frequent_counts[place], 0)

    def levels(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LEVELS).parquet(f"{self.path}/levels")


def open_model(spark: SparkSession, path: str) -> WordModel:
    """A model that fit_word_model has written."""
    return _totals(spark, path, spark.read.schema("shards int").parquet(f"{path}/shards").first()[0])


def _totals(spark: SparkSession, path: str, shards: int | None = None) -> WordModel:
    words = spark.read.schema(COUNTS).parquet(f"{path}/words")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") >= max(1.0, n_tokens * FREQUENT)).toArrow()
    hashes = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shards = shards or max(1, math.ceil(n_tokens / SHARD_TOKENS))
    return WordModel(path, shards, n_tokens, n_words, hashes[order], frequent["n"].to_numpy()[order])


def fit_word_model(documents: DataFrame, path: str) -> WordModel:
    """Learns from all texts of a table and stores the model under a new path.

    documents: text; other columns are ignored. A null text counts as empty; repeated rows count
    each time. An empty table gives a model to which every word is new."""
    texts = documents.select(text_or_empty("text").alias("text"))

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                words, n = np.unique(tokens(block["text"])[0], return_counts=True)
                yield pa.record_batch({"word": words.view(np.int64), "n": n.astype(np.int64)})

    texts.mapInArrow(word_counts, COUNTS).groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    model = _totals(documents.sparkSession, path)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                yield from (pa.RecordBatch.from_pylist([row], _arrow(PAIRS)) for row in _by_shard(model, *tokens(block["text"])))

    def levels(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([{"shard": key[0].as_py(), **_levels(model, rows)}], _arrow(LEVELS))

    texts.mapInArrow(pairs, PAIRS).groupBy("shard").applyInArrow(levels, LEVELS).write.parquet(f"{path}/levels")
    documents.sparkSession.createDataFrame([(model.shards,)], "shards int").coalesce(1).write.parquet(f"{path}/shards")
    return model


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def _by_shard(model: WordModel, token: np.ndarray, lengths: np.ndarray, with_texts: bool = False) -> Iterator[dict]:
    """The distinct pairs of a block for each shard, ordered by word and context."""
    words, number = np.unique(token, return_inverse=True)
    spread = np.ceil(model.count_of(words) * 4 * model.shards / max(1, model.n_tokens)).clip(1, model.shards).astype(np.uint64)
    context = np.roll(number, 1)
    home = (words >> np.uint64(20)) % np.uint64(model.shards)
    shard = (home[number] + (words >> np.uint64(24))[context] % spread[number]) % np.uint64(model.shards)
    key = number * words.size + context
    order = np.lexsort((key, shard))
    new, occurrences = _runs(key[order])
    pair_shard = shard[order][new]
    pair_word, pair_context = np.divmod(key[order][new], words.size)
    of_text = np.repeat(np.arange(lengths.size, dtype=np.uint32), lengths)[order] if with_texts else None
    bounds = np.flatnonzero(np.concatenate([[True], pair_shard[1:] != pair_shard[:-1], [True]]))
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        word, runs = _runs(pair_word[first:last])
        word = pair_word[first:last][word]
        ids = np.ascontiguousarray(words[pair_context[first:last]].astype(">u8")).view(np.uint8).reshape(-1, 8)
        row = {"shard": int(pair_shard[first]), "words": words[word].tobytes(), "word_pairs": runs.astype(np.uint32).tobytes(),
               "contexts": ids[:, : CONTEXT_BITS // 8].tobytes(), "counts": occurrences[first:last].astype(np.uint32).tobytes()}
        if with_texts:
            stop = new[last] if last < new.size else key.size
            row["texts"] = of_text[new[first] : stop].tobytes()
        yield row


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin, and their lengths."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return first, np.diff(np.append(first, values.size))


def _pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the place of each pair's word among them, its context and its count."""
    words = np.frombuffer(row["words"], np.uint64)
    ids = np.frombuffer(row["contexts"], np.uint8).reshape(-1, CONTEXT_BITS // 8)
    context = np.zeros(len(ids), np.uint64)
    for byte in ids.T:
        context = (context << np.uint64(8)) | byte
    return (words, np.repeat(np.arange(words.size), np.frombuffer(row["word_pairs"], np.uint32)), context,
            np.frombuffer(row["counts"], np.uint32))


def _levels(model: WordModel, rows: pa.Table) -> dict:
    """The trie of one shard from the pairs of all blocks."""
    parts = [_pairs({name: column[i].as_buffer() for name, column in zip(rows.column_names, rows.columns, strict=True) if name != "shard"})
             for i in range(rows.num_rows)]
    words = np.unique(np.concatenate([part[0] for part in parts]))
    context, place = np.unique(np.concatenate([part[2] for part in parts]), return_inverse=True)
    key = place * words.size + np.concatenate([np.searchsorted(words, part[0])[part[1]] for part in parts])
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    count = np.add.reduceat(np.concatenate([part[3] for part in parts])[order].astype(np.int64), first)
    key = key[order][first]
    place, word = np.divmod(key, words.size)
    totals = np.bincount(word, count, words.size).astype(np.int64)
    totals = np.maximum(totals, model.count_of(words))  # pairs of frequent words lie in several shards
    backing = model.smoothing(model.count_of(context, CONTEXT_BITS))[place] * (totals[word] + 0.5) / model.mass
    gain = np.log10(1 + count / backing)
    top = float(gain.max())
    return {"words": EliasFano.packed(words), "totals": totals.tobytes(), "contexts": EliasFano.packed(context),
            "pointers": EliasFano.packed(np.searchsorted(place, np.arange(context.size + 1))),
            "successors": EliasFano.packed(key), "top": top, "gains": np.rint(gain / top * 255).astype(np.uint8).tobytes()}


class _Shard:
    """The trie of one shard, read in place."""

    def __init__(self, row: dict):
        self.words, self.contexts, self.pointers, self.successors = (
            EliasFano(row[name]) for name in ("words", "contexts", "pointers", "successors"))
        self.totals, self.gains = np.frombuffer(row["totals"], np.int64), np.frombuffer(row["gains"], np.uint8)
        self.top = row["top"]

    def counts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word within the shard, -1 if new, and its count."""
        number = self.words.find(words)
        return number, np.where(number >= 0, self.totals[number], 0)

    def gain(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """How much the context adds to the log10 probability of a numbered word; 0 for unseen pairs."""
        distinct, which = np.unique(context, return_inverse=True)
        node = self.contexts.find(distinct)[which]
        known = np.flatnonzero((node >= 0) & (word >= 0))
        node = node[known]
        place = self.successors.find((node * self.words.size + word[known]).astype(np.uint64), self.pointers.at(node), self.pointers.at(node + 1))
        gains = np.zeros(context.size)
        gains[known] = np.where(place >= 0, self.gains[place] * (self.top / 255), 0.0)
        return gains


def score_texts(documents: DataFrame, model: WordModel) -> DataFrame:
    """Log10 probabilities of whole texts, one row for each distinct text.

    documents: text, from a stored table, since lost tasks must find the same rows again; other
    columns are ignored. A null text counts as empty, of which only the end token is scored.
    Returns text_hash (xxhash64 of the text), n_tokens, n_known (tokens that occur in the training
    texts), base_score (by p(w) alone) and score."""
    spark = documents.sparkSession
    text = text_or_empty("text")

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", BLOCK_BYTES):
                keys = part["text_hash"].to_numpy().tobytes()
                block = int.from_bytes(hashlib.blake2b(keys, digest_size=8).digest(), "little", signed=True)
                for i, row in enumerate(_by_shard(model, *tokens(part["text"]), with_texts=True)):
                    row |= {"block": block, "n_texts": part.num_rows, "keys": b"" if i else keys}
                    yield pa.RecordBatch.from_pylist([row], _arrow(OCCURRENCES))

    def sums(levels: pa.Table, rows: pa.Table) -> pa.Table:
        trie = _Shard({name: levels[name][0].as_buffer() if name != "top" else levels[name][0].as_py() for name in levels.column_names
                       if name != "shard"}) if levels.num_rows else None
        out = []
        for row in rows.to_batches(max_chunksize=1) if rows.num_rows else []:
            row = row.to_pylist()[0]
            words, place, context, count = _pairs(row)
            number, total = trie.counts(words) if trie else (np.full(words.size, -1), np.zeros(words.size, np.int64))
            base = np.log10((total + 0.5) / model.mass)
            smoothing = model.smoothing(np.where(total >= model.n_tokens * FREQUENT, total, 0))
            alone = base + np.log10(smoothing / (total + smoothing))
            gain = trie.gain(context, number[place]) if trie else 0.0
            texts = np.frombuffer(row["texts"], np.uint32)

            def per_text(values: np.ndarray) -> np.ndarray:
                return np.bincount(texts, np.repeat(values, count), row["n_texts"])

            out.append({"block": row["block"], "shard": row["shard"], "keys": row["keys"],
                        "n_tokens": np.bincount(texts, minlength=row["n_texts"]).astype(np.uint32).tobytes(),
                        "n_known": per_text((total > 0)[place]).astype(np.uint32).tobytes(), "base": per_text(base[place]).tobytes(),
                        "score": per_text(alone[place] + gain).astype(np.float32).tobytes()})
        return pa.Table.from_pylist(out, _arrow(SUMS))

    def whole(rows: pa.Table) -> pa.Table:
        # a block that occurs twice has each shard twice
        shards = {row["shard"]: row for row in rows.to_pylist()}.values()
        keys = np.frombuffer(b"".join({row["keys"] for row in shards}), np.int64)
        kinds = {"n_tokens": np.uint32, "n_known": np.uint32, "base": np.float64, "score": np.float32}
        added = {name: sum(np.frombuffer(row[name], kind).astype(np.float64) for row in shards) for name, kind in kinds.items()}
        return pa.table({"text_hash": keys, "n_tokens": added["n_tokens"].astype(np.int64), "n_known": added["n_known"].astype(np.int64),
                         "base_score": added["base"], "score": added["score"]})

    found = documents.select(F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(occurrences, OCCURRENCES)
    partial = model.levels(spark).groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(sums, SUMS)
    return partial.groupBy("block").applyInArrow(whole, SCORES).dropDuplicates(["text_hash"])


def held_out() -> Column:
    """True for the fifth of all documents that no language model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document of a corpus is by a model that learned from four fifths of them."""
    documents = corpus_table(spark, data_dir, "documents")
    model = fit_word_model(documents.where(~held_out()), shared_path(spark, "word-model"))
    scores = score_texts(documents, model).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))
    own = documents.select("doc_id", held_out().alias("held_out"), F.xxhash64(text_or_empty("text")).alias("text_hash"))
    return own.join(scores, "text_hash").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
