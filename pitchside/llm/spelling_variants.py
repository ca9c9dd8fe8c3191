"""Groups spelling variants: words that are one edit away from a much more frequent word.

Two words of m letters, or of m and m + 1, that differ by one edit are equal outside of one segment of
m's letters. So each word goes to a group for each segment, with all words that are the same around it,
and only the segments are compared there. A group's index has a bitset over its words for each position
and letter. Reading the letters of a word, two sets are carried along for the whole group at once: words
without an error so far, and words with one. An extra letter shifts the position read by one."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.storage import written

MIN_LENGTH, MIN_COUNT = 7, 2
#: A variant's form occurs so many times as often.
RATIO = 10
LETTERS = "[A-Za-zÀ-ÿ]"
#: Letters of a segment; words of more than four segments have longer ones.
SEGMENT, SEGMENTS = 4, 4
#: Small groups are compared together, up to so many words.
TOGETHER = 1024
#: Words (of 64 bits) of a bitset matrix worked on at once.
MATRIX = 1 << 18

NEAR = "word string, n_near long, near_n long, near string"


def letter_runs(text: Column, least: int = 1) -> Column:
    """All longest runs of Latin letters of at least some length."""
    return F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def segment_rows(words: DataFrame) -> DataFrame:
    """A row for each group that a word belongs to. For each segment there are two: for words of its own length and one letter more, and for those of one letter less."""
    least = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("least")
    parts = F.least(F.ceil(F.col("least") / SEGMENT), F.lit(SEGMENTS)).cast("int")
    rows = words.select("word", "n", least).where(F.col("least") >= MIN_LENGTH).withColumn("parts", parts) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    start, stop = (F.floor(F.col("least") * (F.col("part") + k) / F.col("parts")).cast("int") for k in (0, 1))
    before, after = F.substring("word", F.lit(1), start), F.col("least") - stop
    around = F.concat_ws(":", "least", "part", before, F.right("word", after))
    return rows.select("word", "n", F.substring("word", start + 1, F.length("word") - start - after).alias("segment"), "least",
                       (F.length("word") == F.col("least")).alias("shorter"), (F.col("part") == 0).alias("first"), F.unhex(F.md5(around)).alias("group"))


def near_pairs(segments: pa.Array, group: np.ndarray, shorter: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of a group whose segments differ by one edit.

    Pairs of two longer words belong to other groups. Replacements are found from both sides, extra letters from
    the shorter word. An extra letter before
    a segment also lies at the end of the one before, where it is found; only the first segment has to see it."""
    letters = segments.cast(pa.large_string())
    length = pc.utf8_length(letters).to_numpy(zero_copy_only=False).astype(np.int64)
    n, longest = len(length), int(length.max())
    codes = np.frombuffer("".join(letters.to_pylist()).encode("latin-1"), np.uint8)
    distinct, codes = np.unique(codes, return_inverse=True)
    row = np.repeat(np.arange(n), length)
    position = np.arange(codes.size) - np.repeat(np.cumsum(length) - length, length)
    text = np.zeros((n, longest + 1), np.int64)
    text[row, position] = codes
    width = -(-n // 64)
    bits = np.zeros((longest + 1, distinct.size, width * 64), bool)
    bits[position, codes, row] = True
    index = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
    found = []
    for size in np.unique(length):
        own, longer = (np.packbits(np.pad(length == size + k, (0, width * 64 - n)), bitorder="little").view(np.uint64) for k in (0, 1))
        asked = np.flatnonzero((length == size) & shorter)
        for some in np.array_split(asked, max(1, -(-asked.size * width // MATRIX))):
            right = np.full((some.size, width), ~np.uint64(0))
            replaced = np.zeros_like(right)
            extra, before = right.copy(), right.copy()
            for at in range(size):
                here, shifted = index[at, text[some, at]], index[at + 1, text[some, at]]
                replaced = (replaced & here) | (right & ~here)
                right &= here
                extra = (extra & shifted) | right
                before &= shifted
            near = (replaced & own) | (extra & longer & (~before | np.where(first[some, None], ~np.uint64(0), np.uint64(0))))
            word, part = np.nonzero(near)
            one, bit = np.nonzero(np.unpackbits(near[word, part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            a, b = some[word[one]], part[one] * 64 + bit
            same = group[a] == group[b]
            found.append((a[same], b[same]))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    inserted = length[a] < length[b]
    return np.concatenate([a, b[inserted]]), np.concatenate([b, a[inserted]])


def _near_words(rows: pa.Table) -> pa.RecordBatch:
    """Number of near words and the most frequent of them, within the groups of some rows."""
    rows = rows.combine_chunks()
    group = rows["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    a, b = near_pairs(rows["segment"].combine_chunks(), group, rows["shorter"].to_numpy(), rows["first"].to_numpy())
    order = pc.sort_indices(rows, [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(order.size, np.int64)
    rank[order] = np.arange(order.size)
    best = np.full(order.size, order.size)
    np.minimum.at(best, a, rank[b])
    count = np.bincount(a, minlength=order.size)
    with_near = np.flatnonzero(count)
    near = order[best[with_near]]
    return pa.record_batch({"word": rows["word"].take(with_near).combine_chunks(), "n_near": count[with_near],
                            "near_n": rows["n"].take(near).combine_chunks(), "near": rows["word"].take(near).combine_chunks()})


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near (words one edit away), near_n and near (the most frequent of them) for words that have any.

    words: word (distinct, of at least MIN_LENGTH letters up to U+00FF) and n."""
    columns = ["word", "n", "segment", "shorter", "first", "group"]
    ordered = segment_rows(words).repartition("group").sortWithinPartitions("least", "group").select(*columns)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            group = batch["group"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(group[1:] != group[:-1]) + 1
            if held and batch.num_rows and group[0] != held[-1]["group"][-1].as_py():
                starts = np.concatenate([[0], starts])
            done, waiting = 0, sum(t.num_rows for t in held)
            while (cut := np.searchsorted(starts, done + TOGETHER - waiting)) < starts.size:
                held.append(table.slice(done, starts[cut] - done))
                yield _near_words(pa.concat_tables(held))
                held, waiting, done = [], 0, int(starts[cut])
            held.append(table.slice(done))
        if held and (last := pa.concat_tables(held)).num_rows:
            yield _near_words(last)

    parts = ordered.mapInArrow(compared, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def spelling_variants(occurrences: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Each word with the frequent word it is probably a misspelling of.

    occurrences: word, a row for each time that it occurs; other columns are ignored. Letters up to U+00FF
    are allowed. Null and short words, and those that occur less than min_count times, are left out.
    Returns word, n (its occurrences), n_near (words that differ by one inserted, deleted or replaced
    letter), form (the most frequent of these, the least one of equals, if it occurs at least `ratio` times
    as often, else null), form_n, and root: where forms lead to from one to the next, the word itself
    without a form."""
    counted = occurrences.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    words = written(counted, "words")
    linked = F.col("near_n") >= ratio * F.col("n")
    forms = written(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(linked, F.col("near")).alias("form"),
        F.when(linked, F.col("near_n")).alias("form_n")), "forms")
    links = forms.where("form is not null").select(F.col("word").alias("from"), F.col("form").alias("to"))
    most = words.agg(F.max("n")).first()[0] or 1
    roots = links.withColumnRenamed("to", "root")
    # each step leads to a word that occurs `ratio` times as often
    for _ in range(math.ceil(math.log(most, ratio))):
        roots = roots.join(links.toDF("root", "next"), "root", "left").select("from", F.coalesce("next", "root").alias("root"))
    return forms.join(roots.withColumnRenamed("from", "word"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
