"""Repairs of made-up conversations against a plain search over all edits."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pitchside.llm import conversation_repair
from pitchside.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def best_edits(symbols):
    """Least cost and, of equals, least letters: row by row over all states."""
    def with_insertions(ways):
        for _ in range(3):
            for state, (cost, letters) in list(ways.items()):
                way = (cost + 2, letters + "I")
                ways[NEXT[state]] = min(way, ways.get(NEXT[state], way))
        return ways

    ways = {"": (0, "")}
    for initial, fault in symbols:
        found = {}
        for state, (cost, letters) in with_insertions(ways).items():
            options = [(state, (cost + 3, letters + "D"))]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options.append((NEXT[state], (cost + 2 + extra, letters + "R")))
                if initial == NEXT[state] or (initial == "s" and not state):
                    options.append((initial, (cost + extra, letters + "K")))
            for end, way in options:
                found[end] = min(way, found.get(end, way))
        ways = found
    return min(way for state, way in with_insertions(ways).items() if state in ("", "a"))


def expected(rows):
    rows = sorted(((turn is not None, turn or 0, role or "", text or "") for _, turn, role, text, _ in rows))
    symbols, seen = [], set()
    for _, _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        symbols.append((role[:1], fault))
    cost, audit = best_edits(symbols)
    left, given, state = [], iter(rows), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(given)[2:]
        if letter != "D":
            state = role[:1] if letter == "K" else NEXT[state]
            left.append((role if letter == "K" else FULL[state], text, letter))
    faults = [sum(f == kind for _, f in symbols) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(symbols, symbols[1:]))
    return (*faults, illegal, cost, audit, left)


def conversations(seed):
    draw, rows = random.Random(seed), []
    for conv in range(40):
        for turn in range(draw.choice([1, 2, 5, 9, 30])):
            role = draw.choice(["user", "assistant", "assistant" if turn % 2 else "user", "system", "tool", None])
            text = draw.choice(["Yes.", "No", "ok?", " ", None, f"turn {turn}.", f"turn {turn}", "Why!\n"])
            rows.append((conv, draw.choice([turn, turn, None]), role, text, "other"))
            if draw.random() < 0.1:
                rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("part_turns", [5000, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, part_turns):
    monkeypatch.setattr(conversation_repair, "PART_TURNS", part_turns)
    rows = conversations(part_turns)
    parts = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "part").collect()
    found = {conv: list(own) for conv, own in groupby(parts, key=lambda row: row["conv_id"])}
    assert set(found) == {row[0] for row in rows}
    for conv, own in found.items():
        sums = [sum(row[c] for row in own) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
        turns = [tuple(turn) for row in own for turn in row["turns"]]
        assert (*sums, "".join(row["audit"] for row in own), turns) == expected([row for row in rows if row[0] == conv])


def test_parts_of_a_conversation_add_up():
    draw = random.Random(5)
    for _ in range(200):
        runs = [(draw.choice(["u", "a", "s", "ut", "at", "-"]), draw.randint(1, 6)) for _ in range(draw.randint(1, 12))]
        symbols = [("" if s == "-" else s[0], "blank" if s == "-" else "truncated" * s.endswith("t")) for s, n in runs for _ in range(n)]
        steps = conversation_repair.cheapest(conversation_repair.through((run,)) for run in runs)
        assert (sum(cost for _, cost, _ in steps), "".join(letters for _, _, letters in steps)) == best_edits(symbols)


def test_one_conversation_in_many_tasks(spark):
    rows = [(None, turn, "user" if turn % 3 else "assistant", f"made up {turn}.", "") for turn in range(2000)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(8)
    own = repair_conversations(turns).orderBy("part").collect()
    assert (sum(row["cost"] for row in own), "".join(row["audit"] for row in own)) == best_edits([(row[2][0], "") for row in rows])
    assert repair_conversations(turns.where(F.lit(False))).count() == 0
