"""Held-out accuracy of the classifiers on made-up texts, and their odd cases."""

import random

from pitchside.llm.language_id import codewords, fit_language_model, identify_languages
from pitchside.llm.toxicity import fit_toxicity_model, score_toxicity

SYLLABLES = {"xa": ["tho", "ing", "er", "wha"], "xb": ["sch", "keit", "ung", "ö"], "xc": ["eau", "é", "que", "oi"]}
# Made up: words that stand for insults.
BAD = ["zurk", "grumblat"]


def sentence(draw, lang, n=40):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(n))


def test_languages_of_new_texts(spark):
    draw = random.Random(2)
    rows = [(i, sentence(draw, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, sentence(draw, lang, 5)) for i, lang in enumerate(list(SYLLABLES) * 20)] + [(100, None), (101, " 12 !"), (102, "")]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert all(found[i].lang_pred == lang for i, lang in enumerate(list(SYLLABLES) * 20))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (100, 101, 102))


def test_no_labels_no_language(spark):
    empty = fit_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    rows = identify_languages(spark.createDataFrame([(1, "text")], "doc_id long, text string"), empty).collect()
    assert rows[0].lang_pred == "und"


def test_codewords_differ():
    for n in (2, 4, 6, 20):
        assert len({tuple(x) for x in codewords(n)}) == n


def test_toxic_texts_score_high(spark):
    draw = random.Random(4)

    def text(toxic):
        words = sentence(draw, draw.choice(list(SYLLABLES)), 60).split()
        if toxic:
            words.insert(draw.randrange(60), draw.choice(BAD) + ("s" if draw.random() < 0.3 else ""))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(labelled, labelled)
    new = [(i, text(i % 2)) for i in range(100)] + [(200, None), (201, "")]
    found = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert all((found[i] >= 0.7) == bool(i % 2) for i in range(100))
    assert found[200] == found[201] < 0.5
