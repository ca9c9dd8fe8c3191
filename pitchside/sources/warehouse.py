"""Stored layers on plain Parquet.

The warehouse has one log. A line of it makes a version of one table current and names the folders
that hold it; lines written together take effect together, so several tables can be published at
once. Writers never touch files that a version names: a writer that dies leaves the old version in
place, and readers keep what they opened (one writer per table is assumed).

Tables that are merged by key are split into parts by a hash of the key. A merge finds the parts in
which rows really change and writes only those anew; the new version names the other parts where
they lie. Slice tables (the title-odds history) are partitioned by their slice columns and use
dynamic partition overwrite so a rerun replaces only its own slices.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pitchside.session import checkpoint_dir, warehouse_root

#: Rows that a part of a keyed table is laid out for, and the least number of parts.
ROWS_PER_PART = 1_000_000
LEAST_PARTS = 16


def missing_path(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


@dataclass(frozen=True)
class Version:
    """A version of a table: its folders by part (one folder under part 0 for a table without parts)."""
    table: str
    version: str
    schema: str
    parts: int
    folders: dict[int, str] = field(hash=False)

    def line(self) -> str:
        # table and version come first, so that the latest line of a table is the greatest
        return json.dumps({"table": self.table, "version": self.version, "schema": self.schema, "parts": self.parts,
                           "folders": list(self.folders.items())})

    @classmethod
    def of(cls, line: str) -> "Version":
        values = json.loads(line)
        return cls(**dict(values, folders={part: folder for part, folder in values["folders"]}))


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # jobs that end a write to a folder clear away what others are still writing there, so each has its own
        self.own_log = f"{self.root}/_log/{uuid.uuid4().hex}"

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """The warehouse fed by one landing folder (one namespace per folder)."""
        name = data_dir.rstrip("/").split("/")[-1] or "data"
        tag = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:8]
        return cls(spark, f"{warehouse_root(spark)}/{name}-{tag}")

    # -- versions ----------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _lines(self, layer: str, name: str) -> DataFrame | None:
        try:
            return self.spark.read.option("recursiveFileLookup", "true").text(f"{self.root}/_log").filter(
                F.col("value").startswith(json.dumps({"table": f"{layer}/{name}"})[:-1] + ","))
        except AnalysisException as exc:
            if missing_path(exc):
                return None
            raise

    def current(self, layer: str, name: str) -> Version | None:
        lines = self._lines(layer, name)
        line = lines.agg(F.max("value")).first()[0] if lines is not None else None
        return Version.of(line) if line else None

    def publish(self, *versions: Version) -> None:
        """Makes versions current, all at once: they are written to the log as one file."""
        (self.spark.createDataFrame([(v.line(),) for v in versions], "value string").coalesce(1)
         .write.mode("append").text(self.own_log))

    def unused_folders(self, layer: str, name: str, keep: int = 2) -> list[str]:
        """Folders that none of the last `keep` versions of a table needs. Their owner may delete them."""
        lines = self._lines(layer, name)
        versions = sorted((Version.of(r[0]) for r in lines.collect()), key=lambda v: v.version) if lines is not None else []
        needed = {folder for v in versions[-keep:] for folder in v.folders.values()}
        return sorted({folder for v in versions for folder in v.folders.values()} - needed)

    # -- reads -----------------------------------------------------------
    def open(self, version: Version, parts: list[int] | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts. Columns that older files lack are null."""
        schema = T.StructType.fromJson(json.loads(version.schema))
        folders = [f for part, f in version.folders.items() if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self, layer: str, name: str, schema=None) -> DataFrame | None:
        """Current version of a table; an absent table is empty (with a schema) or None."""
        version = self.current(layer, name)
        if version is None:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return self.open(version)

    # -- writes ----------------------------------------------------------
    def _new(self, layer: str, name: str, df: DataFrame, parts: int, folders: dict[int, str]) -> Version:
        return Version(f"{layer}/{name}", f"v{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}", df.schema.json(), parts, folders)

    def stage(self, df: DataFrame, layer: str, name: str) -> Version:
        """Writes all rows of a table as a version that is not yet current."""
        folder = f"{self.table_dir(layer, name)}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return self._new(layer, name, df, 0, {0: folder})

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Full refresh: a new current version; returns the stored rows."""
        version = self.stage(df, layer, name)
        self.publish(version)
        return self.open(version)

    def stage_merge(self, updates: DataFrame, layer: str, name: str, key: list[str], newest: str,
                    landed: DataFrame | None = None, updates_win: bool = False) -> Version:
        """Merges rows into a table by key, as a version that is not yet current.

        Of the rows of a key the one with the greatest `newest` stays; on a tie updates beat stored rows and
        stored ones beat `landed`, another copy of the table that is merged in. With updates_win, updates
        always beat the others. Keys must not be null. Parts without a changed row are taken over as they are."""
        columns, current = updates.columns, self.current(layer, name)
        given = updates.select(*columns, F.lit(2).alias("_from"))
        if landed is not None:
            given = landed.select(*columns, F.lit(0).alias("_from")).unionByName(given)
        if current is not None and not current.parts:  # rows of a table without parts are dealt out anew
            given, current = self.open(current).select(*columns, F.lit(1).alias("_from")).unionByName(given), None
        always = (F.col("_from") == 2) & F.lit(updates_win)
        first = Window.partitionBy(*key).orderBy(always.desc(), F.col(newest).desc(), F.col("_from").desc())
        changed = given.withColumn("_rank", F.row_number().over(first)).filter("_rank = 1")
        if current is not None:
            content = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
            stored = self.open(current).select(*key, F.col(newest).alias("_newest"), content.alias("_stored"))
            newer = F.col(newest) > F.col("_newest")
            ahead = always | newer | ((F.col("_from") == 2) & (F.col(newest) == F.col("_newest")))
            changed = changed.withColumn("_own", content).join(stored, key, "left").filter(
                F.col("_stored").isNull() | (ahead & (F.col("_stored") != F.col("_own"))))
        changed = changed.select(*columns).persist()
        parts = current.parts if current else max(LEAST_PARTS, 1 << (changed.count() // ROWS_PER_PART).bit_length())
        part = F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in key]), F.lit(parts)).cast("int").alias("part")
        touched = sorted(r[0] for r in changed.select(part).distinct().collect())
        folders = dict(current.folders) if current else {}
        if touched:
            kept = self.open(current, touched).select(*columns).join(changed.select(*key), key, "left_anti") if current else changed.limit(0)
            folder = f"{self.table_dir(layer, name)}/{uuid.uuid4().hex}"
            changed.unionByName(kept).select("*", part).repartition("part").write.partitionBy("part").parquet(folder)
            folders |= {number: f"{folder}/part={number}" for number in touched}
        changed.unpersist()
        return self._new(layer, name, updates, parts, folders)

    def merge(self, updates: DataFrame, layer: str, name: str, key: list[str], newest: str,
              landed: DataFrame | None = None, updates_win: bool = False) -> DataFrame:
        """Merges rows into a table by key (see stage_merge); returns the stored rows."""
        version = self.stage_merge(updates, layer, name, key, newest, landed, updates_win)
        self.publish(version)
        return self.open(version)

    def write_slices(self, df: DataFrame, layer: str, name: str, slice_cols: list[str]) -> DataFrame:
        """Replace only the slices present in ``df``; other slices stay as stored."""
        path = self.table_dir(layer, name) + "/slices"
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*slice_cols).parquet(path))
        return self.read_slices(layer, name)

    def read_slices(self, layer: str, name: str) -> DataFrame | None:
        path = self.table_dir(layer, name) + "/slices"
        try:
            return self.spark.read.option("mergeSchema", "true").parquet(path)
        except AnalysisException as exc:
            if missing_path(exc):
                return None
            raise


def merge_latest(stored: DataFrame | None, updates: DataFrame, key: list[str], order: list) -> DataFrame:
    """Union stored and new rows and keep, per key, the row first by ``order`` (new rows win ties)."""
    cols = updates.columns
    new = updates.select(*cols, F.lit(1).alias("_src"))
    if stored is not None:
        new = stored.select(*cols, F.lit(0).alias("_src")).unionByName(new)
    w = Window.partitionBy(*key).orderBy(*order, F.col("_src").desc())
    return (new.withColumn("_rn", F.row_number().over(w))
            .filter("_rn = 1").select(*cols))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(warehouse_root(spark) + "/_checkpoints")
    return df.checkpoint(eager=True)
