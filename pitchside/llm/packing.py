"""Packing documents into training sequences of several permitted lengths.

Pieces of documents go, longest first, into the open sequence that they fill best. Where none has room, a
sequence is opened, of the length that costs least for each token that the pieces still to come can fill it
with; at the end each sequence shrinks to the shortest permitted length that holds its contents."""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from pitchside.llm.piece_encoding import MODEL_FILE
from pitchside.llm.storage import corpus_table, written
from pitchside.llm.textarrays import blocks, packed

SPACE = "▁"
#: Bytes of text that are encoded together, and words of which the ids are Python numbers at the same time.
ENCODED_BYTES = 4_000_000
WORDS_AT_ONCE = 20_000
#: Words that a task remembers. Beyond it, all are forgotten.
KNOWN_WORDS = 500_000
LENGTHS = (1024, 2048, 4096)
#: Cost of a sequence: its length, and its square by this many tokens, for attention.
ATTENTION = 16_384
#: Pieces packed together in one task. More would fill sequences hardly better.
PIECES_PER_GROUP = 8_000


def cost(length: int) -> float:
    return length + length**2 / ATTENTION


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """For pieces of the given sizes: the sequence of each, its place in the sequence, and the length of each sequence."""
    lengths = tuple(sorted(lengths))
    room: list[tuple[int, int]] = []  # (tokens left, sequence), sorted
    used: list[int] = []
    where, place = [0] * len(sizes), [0] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    falling = [-sizes[i] for i in order]
    total = [0, *accumulate(sizes[i] for i in order)]

    def filled(length: int, at: int) -> int:
        """Tokens in a sequence that takes piece `at` and then always the longest later piece that fits."""
        free = length
        while at < len(order):
            stop = bisect_right(total, total[at] + free) - 1
            free -= total[stop] - total[at]
            at = bisect_left(falling, -free, stop)
        return length - free

    for n, i in enumerate(order):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free = min((x for x in lengths if x >= size), key=lambda x: (cost(x) / filled(x, n), x))
            k = len(used)
            used.append(0)
        where[i], place[i] = k, used[k]
        used[k] += size
        if free > size:
            insort(room, (free - size, k))
    return where, place, [lengths[bisect_left(lengths, x)] for x in used]


class WordEncoder:
    """Encodes texts like a SentencePiece BPE model, but each word only once.

    A word has the spaces before it. Where no piece of the vocabulary goes from a word into a space, nothing is
    ever merged across words, so that each has the same ids anywhere. With other models, texts are encoded whole."""

    def __init__(self, model_path: str, id_bytes: int):
        self.model, self.type = sentencepiece.SentencePieceProcessor(model_file=model_path), f"<u{id_bytes}"
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.by_word = SPACE in pieces and not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        self.prefix = len(self.model.normalize("a")) - 1  # the space that the model puts before a text
        self.end = pa.array([np.array(self.model.eos_id(), self.type).tobytes()], pa.binary())
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([""], pa.large_string()), self.end  # no word is empty, so this stands for the end

    def packed_ids(self, texts: list[str], end: bool = False) -> pa.Array:
        """Ids of each text on end, encoded whole."""
        ids = self.model.encode(texts, add_eos=end, num_threads=1)
        ends = np.cumsum([0, *map(len, ids)]) * np.dtype(self.type).itemsize
        flat = np.fromiter(chain.from_iterable(ids), self.type, sum(map(len, ids)))
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])

    def encode(self, texts: list[str]) -> pa.Array:
        """Ids of each text on end, an end token last."""
        if not self.by_word:
            return self.packed_ids(texts, end=True)
        data, ends = packed(pa.array(self.model.normalize(texts), pa.large_string()))
        first, second, third = SPACE.encode()
        space = np.zeros(len(data) + 3, bool)  # three bytes later, to see what is before each byte
        space[3:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        starts = space[3:] & ~space[:-3]
        starts[ends[:-1][ends[:-1] < len(data)]] = True
        starts = np.flatnonzero(starts)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        words = words.dictionary_encode()
        numbers = self.numbers(words.dictionary)[words.indices.to_numpy()]
        text_ends = np.searchsorted(starts, ends)
        tokens = self.ids.take(pa.array(np.insert(numbers, text_ends[1:], 0)))
        text_ends += np.arange(len(ends))
        offsets = np.frombuffer(tokens.buffers()[1], np.int32)[text_ends]
        found = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), tokens.buffers()[2]])
        if tokens.null_count:
            whole = np.unique(np.searchsorted(text_ends, np.flatnonzero(tokens.is_null()), "right") - 1)
            mask = np.isin(np.arange(len(texts)), whole)
            found = pc.replace_with_mask(found, pa.array(mask), self.packed_ids([texts[i] for i in whole], end=True))
        return found

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Where the ids of different words are. New words are encoded.

        Those that the model would normalise once more get null ids, and their texts are encoded whole."""
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        numbers = pc.index_in(words, self.words)
        new, ids = words.filter(numbers.is_null()), [self.ids]
        for i in range(0, len(new), WORDS_AT_ONCE):
            some = new[i:i + WORDS_AT_ONCE]
            plain = [x.replace(SPACE, " ") for x in pc.utf8_slice_codeunits(some, self.prefix).to_numpy(zero_copy_only=False).tolist()]
            same = pc.equal(pa.array(self.model.normalize(plain), some.type), some)
            ids.append(pc.if_else(same, self.packed_ids(plain), None))
        numbers = numbers.fill_null(-1).to_numpy().copy()
        numbers[numbers < 0] = np.arange(len(self.words), len(self.words) + len(new))
        self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays(ids)
        return numbers


def encoded(documents: DataFrame, model_path: str, keep: tuple[str, ...] = (), id_bytes: int = 4) -> DataFrame:
    """Token ids of each whole text, with an end token, beside doc_id and the columns to keep. A null text has the end token only.

    The ids are little-endian numbers of id_bytes each, on end."""
    rows = documents.select("doc_id", *keep, "text")
    schema = StructType([*rows.schema.fields[:-1], StructField("tokens", BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model_path, id_bytes)
        for batch in batches:
            for part in blocks(batch, "text", ENCODED_BYTES):
                tokens = encoder.encode([x or "" for x in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], tokens], schema.names)

    return rows.mapInArrow(encode, schema)


def pack_documents(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS, id_bytes: int = 4) -> DataFrame:
    """Lays the tokens of documents out in training sequences.

    documents: doc_id, tokens (see encoded), and other columns that the pieces keep; a stored table. Null or repeated ids do no
    harm, as each piece has its tokens with it. A document longer than the longest sequence is cut into pieces
    of that length and a rest; no other is cut, and every token is in one sequence. Documents without tokens
    are in none. Returns for each sequence: sequence_id, length, n_tokens, tokens, and pieces, an array in their
    order of the columns of the document, first_token and n_tokens."""
    longest = max(lengths)
    about = [c for c in documents.columns if c != "tokens"]
    size = (F.length("tokens") / id_bytes).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), size - 1, F.lit(longest).cast("long"))
    cut = F.substring("tokens", (F.col("first_token") * id_bytes + 1).cast("int"), F.lit(longest * id_bytes))
    pieces = documents.where(size > 0).select(*about, "tokens", F.explode(starts).alias("first_token")).select(*about, "first_token", cut.alias("tokens"))
    groups = (documents.select(F.sum(F.ceil(size / longest))).first()[0] or 0) // PIECES_PER_GROUP + 1
    # any even dealing will do, and copies of a document must not meet in one group
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    piece = StructType([*(documents.schema[c] for c in about), StructField("first_token", LongType()), StructField("n_tokens", LongType())])
    schema = StructType([StructField("sequence_id", LongType()), StructField("length", LongType()), StructField("n_tokens", LongType()),
                         StructField("tokens", ArrayType(IntegerType())), StructField("pieces", ArrayType(piece))])

    def pack_group(table: pa.Table) -> pa.Table:
        sizes = pc.binary_length(table["tokens"]).to_numpy().astype(np.int64) // id_bytes
        where, place, found = pack(sizes.tolist(), lengths)
        order = np.lexsort((place, where))
        table, sizes = table.take(pa.array(order)).combine_chunks(), sizes[order]
        ends = np.searchsorted(np.array(where)[order], np.arange(len(found) + 1)).astype(np.int32)
        columns = [table[name].combine_chunks() for name in (*about, "first_token")]
        parts = pa.StructArray.from_arrays([*columns, pa.array(sizes)], piece.names)
        stops = np.concatenate([[0], np.cumsum(sizes)])[ends].astype(np.int32)
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), f"<u{id_bytes}").astype(np.int32)
        return pa.table({"sequence_id": pa.array(np.arange(len(found)) * groups + table["group"][0].as_py(), pa.int64()),
                         "length": pa.array(found, pa.int64()), "n_tokens": pa.array(np.diff(stops), pa.int64()),
                         "tokens": pa.ListArray.from_arrays(pa.array(stops), pa.array(tokens)),
                         "pieces": pa.ListArray.from_arrays(pa.array(ends), parts)})

    return pieces.groupBy("group").applyInArrow(pack_group, schema)


def packed_texts(documents: DataFrame, model_path: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Training sequences of whole texts (doc_id, text), whose pieces also keep some columns. See pack_documents."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    id_bytes = 2 if sentencepiece.SentencePieceProcessor(model_file=model_path).get_piece_size() <= 1 << 16 else 4
    return pack_documents(written(encoded(documents, model_path, keep, id_bytes), "token-ids"), id_bytes=id_bytes)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences for a whole corpus."""
    return packed_texts(corpus_table(spark, data_dir, "documents"))
