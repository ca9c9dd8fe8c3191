"""Stored tables: versions, and history that several jobs add to in any order."""

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from pitchside.operators.models import pair_sides
from pitchside.session import WAREHOUSE_CONF
from pitchside.sources.warehouse import Warehouse


@pytest.fixture
def empty_warehouse(spark):
    before = spark.conf.get(WAREHOUSE_CONF)
    spark.conf.set(WAREHOUSE_CONF, tempfile.mkdtemp(prefix="warehouse-"))
    yield
    spark.conf.set(WAREHOUSE_CONF, before)


def rows(df):
    return sorted(map(str, df.drop("ingested_at").collect()))


def test_last_finished_version_is_current(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    assert warehouse.read("layer", "numbers") is None
    for n in (3, 5, 2):
        warehouse.write(spark.range(n), "layer", "numbers")
        assert warehouse.read("layer", "numbers").count() == n
    # a writer that died before it published its version
    unfinished = warehouse.stage(spark.range(9), "layer", "numbers")
    assert warehouse.read("layer", "numbers").count() == 2
    warehouse.publish(unfinished, warehouse.stage(spark.range(4), "layer", "others"))
    assert (warehouse.read("layer", "numbers").count(), warehouse.read("layer", "others").count()) == (9, 4)
    assert len(warehouse.unused_folders("layer", "numbers", keep=1)) == 3


def test_jobs_publish_at_the_same_time(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")

    def run(job):
        warehouse = Warehouse(spark, root)
        for n in range(1, 6):
            assert warehouse.write(spark.range(n), "layer", f"numbers_{job}").count() == n

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run, range(6)))
    assert [Warehouse(spark, root).read("layer", f"numbers_{job}").count() for job in range(6)] == [5] * 6


def test_merge_writes_only_touched_parts(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    schema = "id long, league_id long, name string, seen long"

    def merge(given, **options):
        warehouse.merge(spark.createDataFrame(given, schema), "layer", "clubs", ["league_id", "id"], "seen", **options)
        version = warehouse.current("layer", "clubs")
        return {(r.league_id, r.id): r.name for r in warehouse.open(version).collect()}, version.folders

    rows, folders = merge([(i, 0, "a", 5) for i in range(200)])
    assert len(rows) == 200 and len(folders) > 10
    # older rows lose, equally old ones win, new keys are added, and what is not in the batch stays
    later, moved = merge([(1, 0, "older", 4), (2, 0, "same time", 5), (2, 0, "older", 1), (500, 1, "new", 1)])
    assert later == rows | {(0, 2): "same time", (1, 500): "new"}
    assert 1 <= sum(moved[part] != folders.get(part) for part in moved) <= 2
    # the same batch again, or a landed copy that is no newer, changes no file
    again = merge([(2, 0, "same time", 5)], landed=spark.createDataFrame([(3, 0, "landed", 5)], schema))
    assert again == (later, moved)
    assert merge([(4, 0, "older", 1)], updates_win=True)[0] == later | {(0, 4): "older"}


def test_matches_with_one_side_are_left_out(spark):
    sides = [(1, True, 0.5, 0.3, 0.2), (1, False, 0.2, 0.3, 0.5), (2, True, 0.6, 0.2, 0.2), (3, False, 0.6, 0.2, 0.2)]
    df = spark.createDataFrame(sides, "match_id long, is_home boolean, p_W double, p_D double, p_L double")
    assert [r.match_id for r in pair_sides(df, ["match_id"]).collect()] == [1]
