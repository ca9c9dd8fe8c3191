"""Result-file parsing and rounds, landed feed payloads, name maps.

All payloads and file lines here are made up for the tests.
"""

import hashlib

import pytest
from pyspark.sql import functions as F

from pitchside.sources import results_csv
from pitchside.sources.tables import FEED_PAYLOADS, TEAM_NAME_LOOKUP

CSV = ["Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,B365H", "E0,08/08/15,Aston,Bolton,0,1,2.1",
       "E0,08/08/2015,Chelsea,Derby,2,2,1.4", "E0,15/08/2015,Bolton,Chelsea,1,0,5.0",
       "E0,15/08/2015, Derby ,Aston,3,1,2.8", "E0,,,,,,"]


@pytest.mark.parametrize("bom", ["", "\ufeff"])
def test_csv_rounds(spark, bom):
    lines = [("league_0007/1516.csv", i + 1, (bom + line) if i == 0 else line) for i, line in enumerate(CSV)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = results_csv.parse_results(df)
    rows = results_csv.assign_rounds(parsed).orderBy("id").collect()
    assert [r.round for r in rows] == [1, 1, 2, 2]
    assert [r.id for r in rows] == [2015001, 2015002, 2015003, 2015004]
    assert rows[0].league_id == 7 and rows[0].season == 2015 and str(rows[0].match_date) == "2015-08-08"
    assert rows[3].home_team == "Derby"


def test_unknown_spellings_fail_listing_all(spark):
    lines = [("league_0007/1516.csv", i + 1, line) for i, line in enumerate(CSV)]
    df = results_csv.parse_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    lookup = spark.createDataFrame([("Aston Villa", 7, "Aston", "Aston Villa"), ("Bolton W", 7, "Bolton", "Bolton")],
                                   TEAM_NAME_LOOKUP)
    with pytest.raises(results_csv.UnknownClubError) as err:
        results_csv.rename_strict(df, lookup)
    assert err.value.unknown == [(7, "Chelsea"), (7, "Derby")]


def _payload(spark, rows):
    return spark.createDataFrame(rows, FEED_PAYLOADS).withColumn("fetched_at", F.to_timestamp(F.lit("2026-09-02")))


def test_name_variants_least_canonical(spark):
    from pitchside.operators.cleaning import name_variants
    lookup = spark.createDataFrame([("Old Town FC", 0, "Town", "Town B"), ("Old Town", 0, "Town", "Town A")],
                                   TEAM_NAME_LOOKUP)
    got = {r.variant: r.canonical_name for r in name_variants(lookup).collect()}
    assert got["Town"] == "Town A" and got["Old Town FC"] == "Town B" and got["Town B"] == "Town B"
