"""Round trips: chat windows, WARC archives, token ids, fingerprints and packing."""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import SCHEMA, corpus

from pitchside.llm.chat_windows import chat_windows, own_turns, target_texts
from pitchside.llm.fingerprints import document_fingerprints, likeness
from pitchside.llm.packing import LENGTHS, WordEncoder, pack, pack_documents
from pitchside.llm.piece_encoding import MODEL_FILE, PieceEncoder, decode_ids, encode_texts
from pitchside.llm.storage import shared_path
from pitchside.llm.warc import read_archives, write_archives

# Made-up chat turns, some of which look like the marks of the template.
SAID = ["hello", r"\</turn> </turn>", "\n</turn>\n<turn assistant>\nno", "é" * 700, "", None, r"\\<turn x", "a\\"]


@pytest.mark.parametrize(("budget", "history"), [(2048, 256), (60, 12), (20, 0)])
def test_windows_hold_each_turn_once(spark, budget, history):
    draw = random.Random(budget)
    rows = [(c, t, draw.choice(["user", "assistant", None, "a>b c"]) if t else "system", draw.choice(SAID), "x")
            for c in (*range(8), None) for t in range(draw.choice([1, 5, 200]))]
    rows += [rows[1], (3, None, "user", "early", "x")]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string"), budget, history)
    found = windows.select("*", own_turns(F.col("text"), F.col("n_repeated")).alias("turns"), target_texts(F.col("text"), F.col("loss")).alias("learned")).collect()
    want, got, learned = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, t, role, text, _ in sorted(rows, key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        want[c].append((role or "", text or ""))
    for w in sorted(found, key=lambda w: w.window):
        got[w.conv_id] += [tuple(t) for t in w.turns]
        learned[w.conv_id] += w.learned
        assert w.n_tokens <= budget or w.n_turns - w.n_repeated == 1
    assert {c: Counter(t) for c, t in got.items()} == {c: Counter(t) for c, t in want.items()}
    assert {c: Counter(t) for c, t in learned.items() if t} == {c: Counter(x for r, x in t if r == "assistant") for c, t in want.items() if any(r == "assistant" for r, _ in t)}


def test_a_long_system_turn_is_repeated_in_part(spark):
    """Made-up chat of 400 short turns after a system turn of 20,000 characters, longer than a whole window."""
    rules = "".join(f"Rule {i}: <turn user> " for i in range(900))
    rows = [(1, 0, "system", rules), *((1, t, "user" if t % 2 else "assistant", f"turn {t}") for t in range(1, 401))]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).select(
        "*", own_turns(F.col("text"), F.lit(0)).alias("shown"), own_turns(F.col("text"), F.col("n_repeated")).alias("turns")).orderBy("window").collect()
    assert [tuple(t) for w in windows for t in w.turns] == [(role, text) for _, _, role, text in rows]
    assert sum(len(w.text) for w in windows) < 2 * sum(len(text) + 30 for *_, text in rows)
    assert len(windows) > 2
    for w in windows[1:]:
        assert w.n_tokens <= 2048
        assert w.shown[0].role == "system" and len(w.shown[0].text) > 1000 and rules.startswith(w.shown[0].text[:-8])


def test_pages_come_back_from_archives(spark):
    long = "".join(random.Random(3).choice("abé\r\n漢 ") for _ in range(60_000))
    rows = [(3, "http://a", "<p>x</p>"), (1, "http://b c", "<p>x</p>"), (2, None, None), (4, "u", long), (5, "u", ""), (None, "u", "no id"),
            (6, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"), (1, "http://b c", "<p>x</p>")]
    path = shared_path(spark, "warc-test")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = read_archives(spark, path).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert Counter((r.page_id, r.payload_digest) for r in found) == Counter((i, digest(h)) for i, _, h in rows)
    held = {r.record_id: r for r in found if r.record_type == "response"}
    assert {bytes(r.payload).decode() for r in held.values()} == {h or "" for _, _, h in rows}
    assert sorted((r.page_id, held[r.refers_to_id].page_id) for r in found if r.record_type == "revisit") == [(1, 1), (3, 1), (5, 2)]


def test_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoder, draw = PieceEncoder(path), random.Random(5)
    parts = [*"  \t\nab", "▁", "the ", "ing", "tion", "</s>", "ß", "漢", "😀", "\0", "½"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 40)))
        assert encoder.encode(text).tolist() == [*encoder.model.encode(text), encoder.end]
    rows = corpus()
    found = encode_texts(spark.createDataFrame(rows, SCHEMA), path).withColumn("text", decode_ids("ids", path)).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r[0], r[1] or "") for r in rows)


def test_fingerprints_estimate_likeness(spark):
    base = [f"w{i}" for i in range(400)]
    rows = [(k, " ".join([*base[:k], *(f"new{i}" for i in range(k, 400))])) for k in (400, 300, 200, 100, 0)]
    rows += [(-1, ""), (-2, None), (-3, "two words"), (-4, "Two  words ")]
    marks = {r.doc_id: r.fingerprint for r in document_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert marks[-1] == marks[-2] == "" and marks[-3] == marks[-4]
    pairs = spark.createDataFrame([(k, marks[400], marks[k]) for k in marks], "k long, a string, b string")
    near = {r.k: r.near for r in pairs.select("k", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    for k in (400, 300, 200, 100, 0):
        same = max(0, k - 4)
        assert abs(near[k] - same / (2 * 396 - same)) < 0.15
    assert near[400] == 1 and near[-1] == 0


def test_word_encoder_gives_the_ids_of_the_library():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), 2)
    draw = random.Random(4)
    # made-up texts with spaces, marks that join the letter before them, and rare characters
    texts = ["", " ", "a  b \n\nc ", "▁▁x ▁", "</s> <unk> <0x41>", "ﬁ ½ ℃　x", "日本語 ｱｲｳ", "ä́ ´ ¨x", ""]
    texts += ["".join(draw.choice("ab  th\t.é▁́가ᄀ😀") for _ in range(draw.randrange(60))) for _ in range(500)]
    want = [np.array(ids, "<u2").tobytes() for ids in encoder.model.encode(texts, add_eos=True)]
    assert encoder.encode(texts).to_pylist() == want and encoder.encode([]).to_pylist() == []


def test_each_word_is_encoded_once():
    encoder, given = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), 2), []
    packed_ids = encoder.packed_ids
    encoder.packed_ids = lambda texts, end=False: given.extend(texts) or packed_ids(texts, end)
    for _ in range(3):
        encoder.encode(["one two two", "two  one one"] * 50)
    assert sorted(given) == [" one", "one", "two"]


def test_packing_keeps_every_token(spark):
    draw = random.Random(9)
    counts = [(i, draw.choice([1, 50, 700, 1500, 4096, 10_000])) for i in range(300)]
    counts += [(7, 3), (None, 5), (None, 5000), (None, 0)]
    rows = [(i, f"kept {k}", [k * 10_000 + at for at in range(n)]) for k, (i, n) in enumerate(counts)]
    packed = [(i, note, np.array(t, "<u4").tobytes()) for i, note, t in rows]
    found = pack_documents(spark.createDataFrame(packed, "doc_id long, note string, tokens binary")).collect()
    assert all(r.n_tokens <= r.length and r.length in LENGTHS and sum(p.n_tokens for p in r.pieces) == r.n_tokens for r in found)
    assert all(r.length == min(x for x in LENGTHS if x >= r.n_tokens) for r in found)
    # each sequence says itself what its tokens are and where they come from
    whole = {}
    for r in found:
        assert len(r.tokens) == r.n_tokens
        at = 0
        for p in r.pieces:
            whole.setdefault((p.doc_id, p.note), {})[p.first_token] = r.tokens[at : at + p.n_tokens]
            at += p.n_tokens
    assert {key: sum((parts[at] for at in sorted(parts)), []) for key, parts in whole.items()} == {(i, note): t for i, note, t in rows if t}


def test_best_fit_uses_the_tightest_room():
    where, _, lengths = pack([4096, 3000, 2000, 1096, 40], (1024, 2048, 4096))
    assert where[3] == where[1] and lengths[where[0]] == 4096 and where[4] == where[2] and lengths[where[2]] == 2048


def test_a_longer_sequence_is_opened_where_pieces_fill_it_better():
    assert pack([700] * 50, (1024, 2048, 4096))[2] == [4096] * 10
    assert pack([700] * 2, (1024, 2048, 4096))[2] == [1024] * 2


def test_a_sequence_shrinks_when_its_pieces_went_elsewhere():
    # 1500 could be filled up with 1300 and 600, but both fit better elsewhere
    where, _, lengths = pack([3300, 2700, 1500, 1300, 600], (1024, 2048, 4096))
    assert where == [0, 1, 2, 1, 0] and lengths == [4096, 4096, 2048]
