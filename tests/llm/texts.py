"""Small corpora that tests build: copies, near copies, shared passages, repeated rows and odd texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdeéöß") for _ in range(draw.randint(1, 7))) for _ in range(n)]


def corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    draw = random.Random(seed)
    texts, passage = [], " ".join(words(draw, 60))
    for _ in range(n):
        kind, own = draw.random(), words(draw, draw.choice([1, 3, 5, 30, 200]))
        if texts and kind < 0.2:
            own = draw.choice(texts).split(" ")
        elif texts and kind < 0.5:
            own = draw.choice(texts).split(" ")
            own[draw.randrange(len(own))] = "changed"
        elif kind < 0.7:
            own.insert(draw.randrange(len(own) + 1), passage)
        texts.append(" ".join(own))
    texts += ["", " \t\n", "Ab  cd\n", "ab cd ", "ab " * 300, "x" * 5000, "12 34 !?", texts[0].upper()]
    rows = [(i, text, None, "made up", len(text), "not a digest") for i, text in enumerate(texts)]
    return [*rows, (900, None, None, None, None, None), (None, "no id", None, None, None, None), rows[3], rows[3], (5, "another text", None, None, None, None)]
