"""The corpus pipeline on a small corpus."""

import os
from collections import Counter

import sentencepiece
from texts import SCHEMA, corpus

import corpus_pipeline
from pitchside.llm.piece_encoding import MODEL_FILE


def test_stages_hand_documents_on(spark):
    rows = [(i, text, "xa", source, n, x) for i, text, _, source, n, x in corpus()]
    docs = spark.createDataFrame(rows, SCHEMA)
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == [x.split()[0] for x in SCHEMA.split(", ")], name
        counts.append(docs.count())
    assert len(rows) > counts[0] > counts[1] > counts[2] == counts[3]
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    # the result alone says what every sequence holds: the texts can be read back from it, those without an id too
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    said = Counter()
    for s in sequences:
        at = 0
        for p in s.pieces:
            assert p.first_token == 0 and p.lang == "xa"
            said[p.doc_id, model.decode(s.tokens[at : at + p.n_tokens - 1])] += 1
            at += p.n_tokens
    assert said == Counter((r.doc_id, model.decode(model.encode(r.text))) for r in docs.collect())


def test_languages_are_filled_in(spark):
    rows = [(i, f"{words} {i}", lang) for i in range(60) for lang, words in (("xa", "aba kad abra"), ("xb", "zum truz ozul"))]
    docs = spark.createDataFrame([*rows, (901, "zum ozul truz", None), (902, "kad aba abra", None)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.in_a_language(spark, docs, "").where("doc_id > 900").collect()}
    assert kept == {901: "xb", 902: "xa"}


def test_unlabelled_documents_stay(spark):
    rows = [(1, "words", None), (2, "слова", None), (3, "12 34 !?", None), (4, "", None), (5, None, None)]
    kept = corpus_pipeline.in_a_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
