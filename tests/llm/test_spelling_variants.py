"""Near words and forms against comparing all words with each other."""

import collections
import random

from pitchside.llm.spelling_variants import letter_runs, lower_ascii, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_forms_equal_a_full_comparison(spark):
    draw, words = random.Random(2), []
    for _ in range(60):
        word = "".join(draw.choice("abé") for _ in range(draw.choice([6, 7, 8, 9, 15, 40])))
        words += [word] * draw.choice([1, 2, 30, 400])
        for _ in range(12):
            at = draw.randrange(len(word))
            changed = draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice("abÿ") + word[at:], word[:at] + "b" + word[at + 1 :]])
            words += [changed] * draw.choice([1, 2, 3, 40])
    words += ["a" * 3000] * 2 + ["a" * 2999] * 30
    counts = {w: n for w, n in collections.Counter(words).items() if len(w) >= 7 and n >= 2}
    found = {row["word"]: row for row in spelling_variants(spark.createDataFrame([(w, "x") for w in [*words, None]], "word string, form string")).collect()}
    assert set(found) == set(counts)
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {w: best for w, others in near.items() if others and counts[best := min(others, key=lambda o: (-counts[o], o))] >= 10 * counts[w]}
    assert len(form) > 20 and any(f in form for f in form.values())
    for word, row in found.items():
        root = word
        while root in form:
            root = form[root]
        assert (row["n"], row["n_near"], row["form"], row["form_n"], row["root"]) == (
            counts[word], len(near[word]), form.get(word), counts.get(form.get(word)), root)


def test_words_are_longest_runs_of_letters(spark):
    texts = spark.createDataFrame([("ÀBc-dé1f Straße’s",), ("",), (None,)], "text string")
    rows = texts.select(letter_runs(texts.text).alias("all"), lower_ascii(texts.text).alias("lower")).collect()
    assert [row["all"] for row in rows] == [["ÀBc", "dé", "f", "Straße", "s"], [], None]
    assert rows[0]["lower"] == "Àbc-dé1f straße’s"


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
