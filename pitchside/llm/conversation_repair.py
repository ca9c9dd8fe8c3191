"""Repairs the structure of chat conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. Each
turn is kept, given another role or deleted, and empty turns can be inserted. What matters of a turn is
one symbol: its role and fault. Equal symbols in a row form a run; the costs of taking a run from one
state to another are a min-plus power of those for one turn, made from cached binary powers. Ways carry
the letters of their edits, so equal costs are told apart and the choices can be unrolled afterwards.

Min-plus products are associative, so a conversation can lie in many tasks: turns are dealt out by range,
each task sums up its part, and only these sums of a conversation meet."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pitchside.llm.storage import written

#: Costs of the edits; a truncated turn that stays adds to them.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns summed up at once.
PART_TURNS = 5_000
SPACE = " \t\n\v\f\r"

# A state is the role of the last turn so far: none, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: What can be inserted or made of a turn in each state.
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The symbol of turns that have to go.
LOST = "-"

# A way is (cost, letters of the edits); ways from each state to each, None if there is none.
Ways = tuple[tuple[tuple[int, str] | None, ...], ...]


def _kept(state: int, initial: str) -> int | None:
    role = INITIALS.get(initial)
    return role if role == NEXT[state] or (state == NONE and role == SYSTEM) else None


@lru_cache
def inserted() -> Ways:
    """Up to two inserted turns; more would lead back."""
    ways = []
    for state in STATES:
        once, twice = NEXT[state], NEXT[NEXT[state]]
        found = {twice: (2 * INSERT, "II"), once: (INSERT, "I"), state: (0, "")}
        ways.append(tuple(found.get(end) for end in STATES))
    return tuple(ways)


@lru_cache(4096)
def run(symbol: str, length: int) -> Ways:
    """The cheapest ways through equal turns, with turns inserted before each."""
    if length > 1:
        half = run(symbol, length // 2)
        whole = joined(half, half)
        return joined(whole, run(symbol, 1)) if length % 2 else whole
    ways = []
    for state in STATES:
        found = {state: (DELETE, "D")}
        if symbol != LOST:
            extra = TRUNCATED * symbol.endswith("t")
            found[NEXT[state]] = (REROLE + extra, "R")
            if (role := _kept(state, symbol[0])) is not None:
                found[role] = (extra, "K")
        ways.append(tuple(found.get(end) for end in STATES))
    return joined(inserted(), tuple(ways))


def joined(first: Ways, then: Ways) -> Ways:
    """The min-plus product: the cheapest ways through both, the least letters if several are."""
    return tuple(tuple(min(((a[0] + b[0], a[1] + b[1]) for a, way in zip(row, then, strict=True) if a and (b := way[end])), default=None)
                       for end in STATES) for row in first)


@lru_cache(65536)
def through(runs: tuple[tuple[str, int], ...]) -> Ways:
    ways = run(*runs[0])
    for symbol, length in runs[1:]:
        ways = joined(ways, run(symbol, length))
    return ways


def cheapest(parts: Iterable[Ways]) -> list[tuple[int, int, str]]:
    """State at the start, cost and letters of each part of a conversation; what is inserted at its end counts to the last part."""
    parts = list(parts)
    parts[-1] = joined(parts[-1], inserted())
    # by state: cost so far, rank of its letters among the states, and the last part with what led there.
    # No letters so far begin with those of another state, so ranks decide between longer ones, too.
    best = {NONE: (0, 0, None)}
    for ways in parts:
        found = {}
        for end in STATES:
            options = [(best[start][0] + way[0], best[start][1], way[1], start, way[0]) for start in best if (way := ways[start][end])]
            if options:
                found[end] = min(options)
        order = sorted(found, key=lambda end: found[end][1:3])
        best = {end: (found[end][0], rank, (*found[end][3:], found[end][2], best[found[end][3]][2])) for rank, end in enumerate(order)}
    step = min(best[end] for end in (NONE, ASSISTANT) if end in best)[2]
    steps = []
    while step:
        steps.append(step[:3])
        step = step[3]
    return steps[::-1]


def as_text(ways: Ways) -> str:
    return ",".join(f"{way[0]} {way[1]}" if way else "" for row in ways for way in row)


def from_text(text: str) -> Ways:
    ways = [(int(way.split(" ")[0]), way.split(" ")[1]) if way else None for way in text.split(",")]
    return tuple(tuple(ways[start * len(STATES) : (start + 1) * len(STATES)]) for start in STATES)


def repaired(turns: list[dict], state: int, letters: str) -> list[dict]:
    """The turns that are left after the edits, each with the letter of its edit."""
    given = (turn for turn in turns for _ in range(turn["copies"]))
    out = []
    for letter in letters:
        turn = {"role": None, "text": ""} if letter == "I" else next(given)
        if letter == "D":
            continue
        state = _kept(state, turn["role"][:1]) if letter == "K" else NEXT[state]
        out.append({"role": turn["role"] if letter == "K" else ROLES[state], "text": turn["text"], "edit": letter})
    return out


TURN = "struct<role:string,text:string,copies:bigint>"
COUNTS = "conv_id {id}, part bigint, first string, last string, blank bigint, duplicate bigint, truncated bigint, illegal bigint"
PARTS = COUNTS + f", ways string, turns array<{TURN}>"
CHOICES = "part bigint, before boolean, state int, cost bigint, audit string"
REPAIRED = "conv_id {id}, part bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, " \
           "turns array<struct<role:string,text:string,edit:string>>"
LEGAL = {"su", "ua", "au"}


def _part(conv_id, part: int, turns: list[dict]) -> dict:
    """Faults of some successive turns of a conversation, and the cheapest ways through them."""
    counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0)
    runs, last = [], None
    for turn in turns:
        copies, initial, said = turn["copies"], turn["role"][:1], turn["text"].rstrip(SPACE)
        symbols = [(LOST, copies)]
        if not said:
            counts["blank"] += copies
        else:
            counts["duplicate"] += copies - (not turn["seen"])
            if not turn["seen"]:
                cut = said[-1] not in ".!?"
                counts["truncated"] += cut
                symbols = [(initial + "t" * cut if initial in INITIALS else "?" + "t" * cut, 1), (LOST, copies - 1)]
        counts["illegal"] += copies - 1 + (last is not None and last + initial not in LEGAL)
        last = initial
        for symbol, length in symbols:
            if runs and runs[-1][0] == symbol:
                runs[-1] = (symbol, runs[-1][1] + length)
            elif length:
                runs.append((symbol, length))
    return {"conv_id": conv_id, "part": part, "first": turns[0]["role"][:1], "last": last, **counts,
            "ways": as_text(through(tuple(runs))), "turns": turns}


def _rows_to_rows(df: DataFrame, work: Callable[[Iterator[dict]], Iterable[dict]], schema: str) -> DataFrame:
    """Hands all rows of a partition to a generator, in their order."""
    kinds = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = iter(work(row for batch in given for piece in range(0, batch.num_rows, 1000) for row in batch.slice(piece, 1000).to_pylist()))
        while some := list(islice(made, 200)):
            yield pa.RecordBatch.from_pylist(some, kinds)

    return df.mapInArrow(batches, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Cheapest repair of each conversation, in one row for each part of up to PART_TURNS different turns.

    turns: conv_id, turn (their order; nulls come first, ties by role and text), role and text; other
    columns are ignored. Null roles and texts count as empty. Of a turn's faults the first counts:
    blank, duplicate (role and text occurred earlier in the conversation), truncated (its last character
    other than white space is not one of .!?). Blank and duplicate turns are always deleted.
    Returns conv_id, part (ascending within a conversation), how many turns are blank, duplicate and
    truncated, illegal (turns that cannot follow the one before), cost, audit (a letter for each edit:
    Keep, Rerole, Delete, Insert) and the turns that are left, with their edits."""
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    given = turns.select("conv_id", F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")) \
        .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("said", F.md5(F.concat_ws("\n", "role", "text")))
    first = given.groupBy(F.col("conv_id").alias("of"), F.col("said").alias("what")).agg(
        F.bool_or(F.isnull("turn")).alias("untimed"), F.min("turn").alias("first"))
    original = F.isnull("turn") | (~F.col("untimed") & (F.col("turn") == F.col("first")))
    marked = given.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("what"))) \
        .select("conv_id", "turn", "role", "text", "copies", (~original).alias("seen"))
    ordered = marked.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)) \
        .sortWithinPartitions("conv_id", "turn", "role", "text")

    def summed_up(rows: Iterator[dict]) -> Iterator[dict]:
        part = TaskContext.get().partitionId() << 32
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            while some := list(islice(own, PART_TURNS)):
                yield _part(conv_id, part, some)
                part += 1

    parts = written(_rows_to_rows(ordered, summed_up, PARTS.format(id=conv_type)), "conversation-parts")

    def chosen(rows: Iterator[dict]) -> Iterator[dict]:
        for _, own in groupby(rows, key=lambda row: row["conv_id"]):
            own = list(own)
            before = None
            for row, (state, cost, letters) in zip(own, cheapest(from_text(row["ways"]) for row in own), strict=True):
                yield {"part": row["part"], "before": before is not None and before + row["first"] not in LEGAL, "state": state,
                       "cost": cost, "audit": letters}
                before = row["last"]

    sums = parts.select("conv_id", "part", "first", "last", "ways").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    choices = _rows_to_rows(sums, chosen, CHOICES)

    def unrolled(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield row | {"illegal": row["illegal"] + row["before"], "turns": repaired(row["turns"], row["state"], row["audit"])}

    return _rows_to_rows(parts.join(choices, "part"), unrolled, REPAIRED.format(id=conv_type))
