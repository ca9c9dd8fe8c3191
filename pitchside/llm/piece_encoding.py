"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

A merge-type encoding is the only sequence of pieces in which every two neighbours stay apart when
their joined text is merged anew. So the encoder takes the longest piece at each position, checks it
against the piece before it, and goes back to a shorter one where that fails. The encoding of what
lies before a position is unique, so a position that failed once fails always; a bitfield keeps them."""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from pitchside.llm.storage import corpus_table
from pitchside.llm.textarrays import blocks

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Entries of the caches of words and of pairs of pieces in a Python worker; beyond it, words not met again are dropped.
CACHED = 350_000


class Edges(dict):
    """For a piece, what stood at one of its edges while it was merged, and the score of the merge that ended it."""

    def __init__(self, encoder: PieceEncoder, side: int):
        self.last_merge, self.scores, self.side = encoder.last_merge, encoder.scores, side

    def __missing__(self, piece: str) -> list[tuple[str, float]]:
        edges, until = [], -np.inf
        part = piece
        while part:
            edges.append((part, until))
            until = self.scores.get(part, 0.0)
            halves = self.last_merge(part)
            part = halves[self.side] if halves else ""
        self[piece] = edges
        return edges


class Pairs(dict):
    """Whether two pieces stay apart when their joined text is merged anew.

    They don't if at some time two parts, one on either side of the border, would have merged before
    either was taken up into a longer part of its own piece. Of equal merges the left one comes first."""

    def __init__(self, encoder: PieceEncoder):
        self.rights, self.lefts, self.scores = Edges(encoder, 1), Edges(encoder, 0), encoder.scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        scores, lefts, apart = self.scores, self.lefts[pair[1]], True
        for right, ended in self.rights[pair[0]]:
            for left, taken in lefts:
                score = scores.get(right + left)
                if score is not None and score > ended and score >= taken:
                    apart = False
        self[pair] = apart
        return apart


class PieceEncoder(dict):
    """Encodes texts with a SentencePiece BPE model; as a dictionary, the ids of words as packed int32.

    The texts of a word and the spaces before it are encoded by themselves, which is exact as no piece
    of the vocabulary goes from a word into a space; the constructor checks that."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = self.model.get_piece_size()
        special = [i for i in range(size) if self.model.is_control(i) or self.model.is_unknown(i)
                   or self.model.is_byte(i) or self.model.is_unused(i)]
        self.ids = {self.model.id_to_piece(i): i for i in sorted(set(range(size)) - set(special))}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("pieces of this model span words")
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if self.model.unk_id() in self.bytes:
            raise ValueError("this model has no pieces for single bytes")
        self.end = self.model.eos_id()
        self.longest = max(map(len, self.ids))
        self.older: dict[str, bytes] = {}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        known = re.escape("".join(self.characters))
        self.parts = re.compile(f"[{known}]+|[^{known}]+")
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.ids:
            self.matches.add_word(piece)
        self.matches.make_automaton()
        self.apart = Pairs(self)

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging joins last to make the piece."""
        if len(piece) == 1:
            return None
        for cut in range(1, len(piece)):
            halves = piece[:cut], piece[cut:]
            if halves[0] in self.scores and halves[1] in self.scores and self.merge(piece, self.scores[piece]) == list(halves):
                return halves
        return None

    def merge(self, text: str, above: float = -np.inf) -> list[str]:
        """Plain merging from single characters: the best-scored pair first, the leftmost among equals.

        With `above`, only pairs with a better score merge."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts) and (joined := parts[left] + parts[after[left]]) in self.scores and self.scores[joined] > above:
                heapq.heappush(waiting, (-self.scores[joined], left, joined))

        for i in range(len(parts) - 1):
            offer(i)
        while waiting:
            _, left, joined = heapq.heappop(waiting)
            right = after[left] if parts[left] is not None else len(parts)
            if right < len(parts) and parts[left] + parts[right] == joined:
                parts[left], parts[right] = joined, None
                after[left] = after[right]
                if after[right] < len(parts):
                    before[after[right]] = left
                offer(before[left])
                offer(left)
        return [x for x in parts if x is not None]

    def known(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all in the vocabulary."""
        pieces: list[str] = []
        at, last, apart = 0, "", self.apart
        for end, length in self.matches.iter_long(text):
            piece = text[at : end + 1]
            if length != len(piece) or last and not apart[last, piece]:
                return self.backtrack(text, pieces, at)
            pieces.append(piece)
            at, last = end + 1, piece
        return pieces

    def backtrack(self, text: str, pieces: list[str], at: int) -> list[str]:
        """Goes on from pieces that fit up to a position where the longest match doesn't fit."""
        failed, size = 0, self.longest
        while at < len(text):
            last = pieces[-1] if pieces else ""
            size = min(size, len(text) - at)
            while size:
                piece = text[at : at + size]
                if piece in self.ids and not failed >> (at + size) & 1 and (not last or self.apart[last, piece]):
                    break
                size -= 1
            if size:
                pieces.append(piece)
                at, size = at + size, self.longest
            else:
                failed |= 1 << at
                size = len(pieces.pop())
                at, size = at - size, size - 1
        return pieces

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            packed = array("i", self.word_ids(word)).tobytes()
        self[word] = packed
        return packed

    def word_ids(self, word: str) -> list[int]:
        if SPACE * 2 in word:  # runs of spaces have equal scores, where only the order of merging decides
            ids = []
            for part in self.merge(word):
                ids += [self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode()]
            return ids
        if self.characters.issuperset(word):
            return list(map(self.ids.__getitem__, self.known(word)))
        return [i for part in re.findall(self.parts, word) for i in (
            map(self.ids.__getitem__, self.known(part)) if part[0] in self.characters else [self.bytes[b] for b in part.encode()])]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, with the end id."""
        if len(self) > CACHED:
            self.older = dict(self)
            self.clear()
        if len(self.apart) > CACHED:
            self.apart.clear()
        words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", self.model.normalize(text))
        return np.frombuffer(b"".join(map(self.__getitem__, words)) + np.int32(self.end).tobytes(), np.int32)


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids of each whole text, an end id last.

    documents: doc_id, text; other columns are ignored. A null text is encoded like an empty one, to the
    end id alone. model_path must be readable on every executor."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        for batch in batches:
            for part in blocks(batch, "text"):
                ids = [encoder.encode(text or "") for text in part["text"].to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(encode, StructType([rows.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]))


def decode_ids(ids: str, model_path: str):
    """Column expression: the text that a column of ids stands for; null ids give null."""

    @F.pandas_udf(StringType())
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        for part in parts:
            yield pd.Series([None if x is None else model.decode(x.tolist()) for x in part], dtype=object)

    return decode(F.col(ids))


def encoding_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fingerprints of the encoding of a corpus and of the text it decodes to, to compare releases."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_texts(corpus_table(spark, data_dir, "documents"), model_path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids("ids", model_path), 256).alias("decoded_sha256"))
