"""Result files landed as text lines (one row per line).

Line 1 of each file is its header, whose layout varies (with or without a
time and odds columns, maybe a byte-order mark); columns are located by
name per file through a join with the one-row-per-file header table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROUNDS_SCHEMA = ("file_name string, line_no long, league_id long, season long, match_date date, home_team string, "
                 "away_team string, home_goals int, away_goals int, id long, round int")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with league, season, date, trimmed club names and full-time goals."""
    header = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(F.split(F.regexp_replace("line", "^\ufeff", ""), ","), lambda c: F.trim(c))
        .alias("_cols"))
    data = lines.filter(F.col("line_no") > 1).join(header, "file_name")
    fields = F.split("line", ",")

    def field(name: str):
        pos = F.array_position("_cols", F.lit(name))
        return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))

    date_txt = F.trim(field("Date"))
    date = (F.when(date_txt.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), F.try_to_timestamp(date_txt, F.lit("d/M/yy")))
            .when(date_txt.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_timestamp(date_txt, F.lit("d/M/yyyy"))))
    league = F.regexp_extract("file_name", r"league_(\d+)/", 1).cast("bigint")
    season = (F.lit(2000) + F.regexp_extract("file_name", r"(\d{2})\d{2}\.csv$", 1).cast("int")).cast("bigint")
    parsed = data.select(
        "file_name", "line_no", league.alias("league_id"), season.alias("season"),
        F.to_date(date).alias("match_date"),
        F.trim(field("HomeTeam")).alias("home_team"), F.trim(field("AwayTeam")).alias("away_team"),
        F.trim(field("FTHG")).try_cast("int").alias("home_goals"),
        F.trim(field("FTAG")).try_cast("int").alias("away_goals"))
    return parsed


def parse_results(lines: DataFrame) -> DataFrame:
    """Data lines with a date, both clubs and both scores (the others are dropped)."""
    parsed = parse_lines(lines)
    return parsed.filter(
        F.col("home_team").isNotNull() & (F.col("home_team") != "") & F.col("away_team").isNotNull()
        & (F.col("away_team") != "") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
        & F.col("match_date").isNotNull())


def assign_rounds(matches: DataFrame) -> DataFrame:
    """Match ids and rounds by replaying each (league, season) in date order.

    id = season * 1000 + position; round = 1 + the larger of the two clubs'
    last rounds. The replay is sequential, so it runs per (league, season)
    group, which is bounded by one season's fixtures.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["match_date", "line_no"], kind="mergesort").reset_index(drop=True)
        last: dict[str, int] = {}
        rounds = []
        for home, away in zip(pdf["home_team"], pdf["away_team"]):
            r = 1 + max(last.get(home, 0), last.get(away, 0))
            last[home] = r
            last[away] = r
            rounds.append(r)
        pdf["id"] = pdf["season"] * 1000 + pd.Series(range(1, len(pdf) + 1), dtype="int64")
        pdf["round"] = pd.Series(rounds, dtype="int32")
        return pdf

    return matches.groupBy("league_id", "season").applyInPandas(run, ROUNDS_SCHEMA)


def news_to_api_names(lookup: DataFrame) -> DataFrame:
    """(league_id, csv_name, api_name): least API spelling per news spelling."""
    return lookup.groupBy("league_id", F.col("news_name").alias("csv_name")).agg(F.min("api_name").alias("api_name"))


def spellings(parsed: DataFrame) -> DataFrame:
    """(league_id, csv_name, lines): club spellings used in result lines."""
    sides = parsed.select("league_id", "file_name", "line_no",
                          F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("csv_name"))
    sides = sides.filter(F.col("csv_name").isNotNull() & (F.col("csv_name") != ""))
    return sides.groupBy("league_id", "csv_name").agg(F.count("*").alias("lines"))


class UnknownClubError(ValueError):
    def __init__(self, unknown: list[tuple]):
        super().__init__("unknown club spellings in result files: " +
                         ", ".join(f"league {lg}: {name!r}" for lg, name in unknown))
        self.unknown = unknown


def rename_strict(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Map every spelling to its API spelling; raise listing all unknown spellings."""
    used = spellings(parsed)
    mapping = news_to_api_names(lookup)
    joined = used.join(mapping, ["league_id", "csv_name"], "left")
    unknown = joined.filter(F.col("api_name").isNull()).select("league_id", "csv_name") \
        .orderBy("league_id", "csv_name").collect()
    if unknown:
        raise UnknownClubError([(r[0], r[1]) for r in unknown])
    return joined.select("league_id", "csv_name", "api_name", "lines")

