"""Document fingerprints by one-permutation MinHash, as column expressions.

The shingles of a text are hashed once; the upper bits of a hash choose a bin and the smallest hash of
each bin is its sample. An empty bin asks other bins in a random order of its own and
borrows from the first filled one, so two texts borrow alike. The low-order byte of each sample is kept; texts that share no
shingle agree in one byte of 256 by chance, which the estimate of likeness takes out again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.storage import text_or_empty

WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
ASKED = 12
CHANCE = 1 / 256
WHITE_SPACE = " \t\n\x0b\f\r"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle_hashes(text: Column) -> Column:
    """64-bit hashes of all runs of five words; of all words together where there are fewer."""
    words = F.split(F.btrim(F.lower(text), F.lit(WHITE_SPACE)), r"[ \t-\r]+")
    return bound(F.transform(words, lambda word: F.xxhash64(word)), lambda word: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(word) - WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(WORDS)])))


def bin_of(sample: Column) -> Column:
    return F.shiftrightunsigned(sample, 64 - BIN_BITS).cast("int")


def samples(hashes: Column) -> Column:
    """The least hash of each filled bin: in sorted hashes, those in another bin than the one before."""
    return bound(F.sort_array(hashes), lambda h: F.filter(
        h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, i - 1)))))


def packed_bytes(least: Column) -> Column:
    """The low-order bytes of all bins as hexadecimal digits.

    An empty bin asks some bins in turn, and where all are empty too, the filled bin that hashes least with it."""
    every_bin = F.sequence(F.lit(0), F.lit(BINS - 1))

    def asked(i: Column, k: int) -> Column:
        return bin_of(F.xxhash64(i, F.lit(k)))

    def of_last_resort(filled: Column, i: Column) -> Column:
        return F.array_min(F.transform(filled, lambda x: F.struct(F.xxhash64(i, bin_of(x)), x.alias("x"))))["x"]

    def digits(filled: Column, slots: Column, i: Column) -> Column:
        found = F.coalesce(F.get(slots, i), *[F.get(slots, asked(i, k)) for k in range(ASKED)], of_last_resort(filled, i))
        return F.substring(F.hex(found.bitwiseAND(F.lit(255)) + 256), 2, 2)

    return bound(least, lambda filled: bound(F.transform(filled, bin_of), lambda bins: bound(
        F.transform(every_bin, lambda i: F.get(filled, (F.array_position(bins, i) - 1).cast("int"))),
        lambda slots: F.array_join(F.transform(every_bin, lambda i: digits(filled, slots, i)), ""))))


def fingerprint(text: Column) -> Column:
    """256 hexadecimal digits; an empty string for a text without words."""
    empty = F.btrim(text, F.lit(WHITE_SPACE)) == ""
    return F.when(empty, F.lit("")).otherwise(packed_bytes(samples(shingle_hashes(text))))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles, from 0 to 1. A text without words is like another one and unlike all else."""
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(one, i * 2 + 1, F.lit(2))
                           == F.substring(other, i * 2 + 1, F.lit(2)))) / BINS
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(
        F.greatest(F.lit(0.0), (same - CHANCE) / (1 - CHANCE)))


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """documents: doc_id, text and any other columns but fingerprint, which is added or replaced. A null text counts as empty."""
    return documents.withColumn("fingerprint", fingerprint(text_or_empty("text")))
