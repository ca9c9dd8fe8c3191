"""Conversations as training texts of limited length, with the spans that count for the loss.

Prefix sums of turn tokens choose spans of whole turns that fit a budget. Each window starts with the
system turn of its conversation, of which it repeats a limited part, and repeats a limited history of turns before its own; assistant texts
are targets in the one window that owns them and are masked where they are repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.storage import text_or_empty

BUDGET = 2048
HISTORY = 256
#: The share of the budget that a repeated system turn may take.
SYSTEM_SHARE = 0.25
#: Turns are summed in blocks of this many turn numbers, and windows are laid out in stretches of this many
#: budgets, so that a conversation of any length is shared among tasks.
TURNS_PER_BLOCK = 64
BUDGETS_PER_STRETCH = 16

OPEN, CLOSE = "<turn ", "\n</turn>\n"
LAYOUT = "array<struct<first: bigint, low: bigint>>"
MARKED = "struct<at: int, spans: array<struct<start: int, length: int>>>"


def escape(text: Column) -> Column:
    """Puts a backslash before each marker in a text, also where backslashes stand there already."""
    return F.regexp_replace(text, r"(\\*)(</?turn)", r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*</?turn)", "$1")


def estimated_tokens(text: Column) -> Column:
    """A token for each four bytes, and four for the marks of the turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def placed_turns(conversations: DataFrame, tokens) -> DataFrame:
    """Turns as template text, each with the tokens of its conversation before (start) and up to it (end)."""
    text = text_or_empty("text")
    head = F.concat(F.lit(OPEN), F.url_encode(text_or_empty("role")), F.lit(">\n"))
    turns = conversations.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(1 << 40))).alias("block"), "turn",
        text_or_empty("role").alias("role"), head.alias("head"), escape(text).alias("body"), tokens(text).cast("long").alias("tokens"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens")).select(
        F.col("conv_id").alias("of"), F.col("block").alias("number"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, 0)
    joined = turns.join(blocks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
    return joined.withColumn("end", F.col("base") + F.sum("tokens").over(so_far)).select(
        "conv_id", (F.col("end") - F.col("tokens")).alias("start"), "end", "role", "head", "body")


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens=estimated_tokens) -> DataFrame:
    """One row for each window of each conversation.

    conversations: conv_id, turn, role, text; other columns are ignored. Turns are in the order of turn, then
    role and text; null roles and texts are empty, a null turn is first, null conv_ids are one conversation.
    tokens: from a text column, a positive estimate of the tokens of a turn.
    Returns conv_id, window (the tokens before its first own turn, which puts windows in order), text, n_turns,
    n_repeated (turns at its start that another window owns), n_tokens, and loss, an array of start and length in
    code points. Each turn stands whole in the window that owns it. A system turn of more than a quarter of the budget is
    repeated by its beginning only. A window keeps the budget unless its one own turn does not fit beside the system turn."""
    turns = placed_turns(conversations, tokens)
    most = int(budget * SYSTEM_SHARE)
    shown = F.when(F.col("end") > most, F.substring("body", F.lit(1), F.floor(F.length("body") * most / F.col("end")).cast("int"))).otherwise(F.col("body"))
    system = turns.where("start = 0 and role = 'system'").select(F.col("conv_id").alias("of"), F.struct(
        "start", F.least("end", F.lit(most)).alias("end"), "role", "head", shown.alias("body")).alias("system"))
    width = budget * BUDGETS_PER_STRETCH
    stretch = F.floor(F.col("start") / width)
    follows = F.floor((F.col("start") + history) / width)
    turn = F.struct("start", "end", "role", "head", "body")
    grouped = (turns.select("conv_id", stretch.alias("own"), F.explode(F.array_distinct(F.array(stretch, follows))).alias("stretch"), turn.alias("turn"))
               .groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.max(F.col("own") == F.col("stretch")).alias("owns"))
               .where("owns").join(system, F.col("conv_id").eqNullSafe(F.col("of")), "left"))
    room = F.lit(budget) - F.coalesce(F.col("system.end"), F.lit(0))

    def lay_out(windows: Column, t: Column) -> Column:
        last = F.try_element_at(windows, F.lit(-1))
        fresh = F.array(F.struct(t["start"].alias("first"), F.least(t["start"], F.greatest(t["start"] - history, t["end"] - room)).alias("low")))
        return F.when(t["start"] < F.col("stretch") * width, windows).when(
            last.isNull() | (t["end"] - last["low"] > room), F.concat(windows, fresh.cast(LAYOUT))).otherwise(windows)

    laid = grouped.withColumn("windows", F.aggregate("turns", F.array().cast(LAYOUT), lay_out))
    each = laid.select("conv_id", "turns", "system", "windows", F.posexplode("windows").alias("number", "span"))
    until = F.coalesce(F.get("windows", F.col("number") + 1)["first"], F.lit((1 << 63) - 1))
    own = F.filter("turns", lambda t: (t["start"] >= F.col("span.low")) & (t["start"] < F.col("until")))
    each = each.withColumn("until", until).withColumn("own", own).withColumn("shown", F.when(
        F.col("system").isNotNull() & (F.get("own", F.lit(0))["start"] > 0), F.concat(F.array("system"), "own")).otherwise(F.col("own")))

    def mark(state: Column, t: Column) -> Column:
        target = (t["role"] == "assistant") & (t["start"] >= F.col("span.first"))
        span = F.array(F.struct((state["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))
        return F.struct((state["at"] + F.length(t["head"]) + F.length(t["body"]) + len(CLOSE)).alias("at"),
                        F.when(target, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")).cast(MARKED)

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans")).cast(MARKED)
    return each.select(
        "conv_id", F.col("span.first").alias("window"),
        F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("text"),
        F.size("shown").alias("n_turns"), F.size(F.filter("shown", lambda t: t["start"] < F.col("span.first"))).alias("n_repeated"),
        F.aggregate("shown", F.lit(0).cast("long"), lambda n, t: n + t["end"] - t["start"]).alias("n_tokens"),
        F.aggregate("shown", nothing, mark)["spans"].alias("loss"))


def own_turns(text: Column, n_repeated: Column) -> Column:
    """From a window's text, the turns that it owns, as an array of role and text."""
    parts = F.split(text, CLOSE)
    return F.transform(F.slice(parts, n_repeated + 1, F.greatest(F.size(parts) - 1 - n_repeated, F.lit(0))), lambda part: F.struct(
        F.url_decode(F.regexp_extract(part, f"^{OPEN}([^>]*)>\n", 1)).alias("role"),
        unescape(F.substring(part, F.instr(part, "\n") + 1, F.length(part))).alias("text")))


def target_texts(text: Column, loss: Column) -> Column:
    """From a window's text and loss spans, the texts to learn."""
    return F.transform(loss, lambda span: unescape(F.substring(text, span["start"] + 1, span["length"])))
