"""Deduplication against brute force over small corpora with odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from texts import SCHEMA, corpus

from pitchside.llm.exact_dedup import deduplicate, first_of_equal_texts, new_index
from pitchside.llm.near_dedup import candidate_clusters, near_duplicate_groups, one_of_each_group
from pitchside.llm.repeated_spans import without_repeats
from pitchside.llm.suffix_arrays import common_prefixes, suffix_array


def normal(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def test_exact_copies_keep_the_smallest_id(spark):
    rows = corpus()
    found = deduplicate(spark.createDataFrame(rows, SCHEMA), new_index()).collect()
    holders, sizes = defaultdict(list), Counter(normal(r[1]) for r in rows)
    for r in rows:
        if r[0] is not None:
            holders[normal(r[1])].append(r[0])
    keep = {text: min(ids) for text, ids in holders.items()}
    want = Counter((r[0], keep.get(normal(r[1])), sizes[normal(r[1])], r[0] == keep.get(normal(r[1]))) for r in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == want


def test_later_batches_meet_the_index(spark):
    index, schema = new_index(), "doc_id long, text string"
    first = spark.createDataFrame([(5, "a b"), (7, "c")], schema)
    for _ in range(2):  # a batch can be added again
        assert {r.doc_id: r.kept for r in deduplicate(first, index).collect()} == {5: True, 7: True}
    later = deduplicate(spark.createDataFrame([(1, "a  b"), (2, "new"), (3, "new")], schema), index)
    assert {r.doc_id: (r.keep_id, r.kept) for r in later.collect()} == {1: (5, False), 2: (2, True), 3: (2, False)}
    assert spark.table(index).count() == 3


def test_one_document_of_each_text_stays(spark):
    rows = corpus()
    kept = first_of_equal_texts(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == [x.split()[0] for x in SCHEMA.split(", ")]
    assert Counter(normal(r.text) for r in kept.collect()) == Counter({normal(r[1]) for r in rows})


def shingles(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = [x for x in re.split("[\x20\x09-\x0d]+", low) if x]
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize(("seed", "share"), [(1, 1000), (2, 1000), (3, 4)])
def test_near_duplicates_equal_all_pairs(spark, seed, share):
    rows = corpus(seed)
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, x in zip(rows, group, strict=True) if x == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group, strict=True))
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), share=share).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want


def test_one_document_of_each_near_group_stays(spark):
    base = [f"w{i}" for i in range(100)]
    near = [" ".join([*base[:i], "x", *base[i + 1 :]]) for i in (10, 50)]
    rows = [(1, " ".join(base)), (2, near[0]), (3, near[1]), (4, "else"), (6, None), (7, None)]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 6, 7]


def test_like_nodes_meet_in_a_bucket_with_unlike_hubs(spark):
    draw = random.Random(1)
    least, greatest, one, other = ([draw.getrandbits(63) for _ in range(8)] for _ in range(4))
    rows = [(1, least), (2, one), (3, other), (4, [one[0] ^ 5, *one[1:]]), (5, greatest)]
    nodes = spark.createDataFrame([(node, [7], sketch) for node, sketch in rows], "node long, bands array<long>, sketch array<long>")
    assert sorted(map(tuple, candidate_clusters(nodes).collect())) == [(2, 2), (4, 2)]


def test_unlike_texts_stay_whatever_their_ids(spark):
    rows = [(None, "one text"), (None, "another text"), (None, "a third"), (5, "of five"), (5, "of five too"), (5, None)]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter(rows)


@pytest.mark.parametrize(("seed", "surroundings"), [(1, 4000), (2, 2)])
def test_repeated_bytes_go(spark, seed, surroundings):
    rows = corpus(seed)
    texts = [(r[1] or "").encode() for r in rows]
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for r, t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if count[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[r[0], len(t), int(gone.sum()), runs, bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    found = without_repeats(spark.createDataFrame(rows, SCHEMA), surroundings).collect()
    assert Counter((r.doc_id, r.n_bytes, sum(x.stop - x.start for x in r.removed), len(r.removed), bytes(r.kept)) for r in found) == want


def test_suffix_array_and_prefixes():
    text = np.frombuffer(b"banana bandana banana" * 3, np.uint8)
    order, place = suffix_array(text)
    suffixes = [bytes(text[i:]) for i in range(text.size)]
    assert [suffixes[i] for i in order] == sorted(suffixes)
    shared = common_prefixes(text, order, place, np.array([0, 30]), np.array([30, text.size - 30]), 12)
    for k in range(1, text.size):
        a, b = suffixes[order[k - 1]], suffixes[order[k]]
        assert shared[k] == next((i for i in range(12) if a[i : i + 1] != b[i : i + 1] or i >= min(len(a), len(b))), 12)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert deduplicate(none, new_index()).count() == near_duplicate_groups(none).count() == without_repeats(none).count() == 0
