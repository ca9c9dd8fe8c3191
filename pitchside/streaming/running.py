"""Totals kept current over a stream whose newer rows replace older ones.

Keyed streaming state remembers the row that stands for each key. When a newer
one arrives, the old one is taken back and the new one counted, so the work of
a micro-batch follows its own size and never the length of the stream's past.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitchside.sources.warehouse import Warehouse

OLDEST = -(2**63)


def replacements(stream: DataFrame, key: list[str], time: str, value: Column) -> DataFrame:
    """The values (column `value`) that a stream adds, with sign 1, and takes back, with sign -1.

    Of the rows of a key the one with the greatest `time` stands, a null time being the oldest. Late older rows
    and copies change nothing. Rows of equal time are ordered by value, so the order of arrival does not matter."""
    rows = stream.select(*key, F.coalesce(F.unix_micros(time), F.lit(OLDEST)).alias("time"), F.to_json(F.struct(value.alias("value"))).alias("value"))
    kept = stream.select(value.alias("value")).schema

    def replace(_, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = state.get if state.exists else None
        new = max([row for part in parts for row in zip(part["time"].tolist(), part["value"].tolist(), strict=True)] + ([old] if old else []))
        if new != old:
            state.update(new)
            changes = [(new[1], 1)] + ([(old[1], -1)] if old else [])
            if not old or old[1] != new[1]:
                yield pd.DataFrame(changes, columns=["value", "sign"])

    changed = rows.groupBy(*key).applyInPandasWithState(
        replace, "value string, sign int", "time long, value string", "append", GroupStateTimeout.NoTimeout)
    return changed.select(F.from_json("value", kept)["value"].alias("value"), "sign")


class RunningTotals:
    """Sums per group, stored anew after each micro-batch.

    The stored rows name the batch they include, so a batch that is repeated after a restart is not added twice."""

    def __init__(self, warehouse: Warehouse, name: str, key: list[str], sums: list[str]):
        self.warehouse, self.name, self.key, self.sums = warehouse, name, key, sums
        self.checkpoint = warehouse.table_dir("streams", name) + "/_checkpoint"

    def current(self) -> DataFrame | None:
        return self.warehouse.read("streams", self.name)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """changes: the key, the columns to sum, and sign."""
        rows = changes.select(*self.key, *[F.when(F.col("sign") < 0, -F.col(c)).otherwise(F.col(c)).alias(c) for c in self.sums])
        stored = self.current()
        if stored is not None:
            last = stored.select("batch_id").first()
            if last is not None and last[0] >= batch_id:
                changes.write.format("noop").mode("overwrite").save()  # the streaming state still has to take the batch in
                return
            rows = stored.select(*rows.columns).unionByName(rows)
        totals = rows.groupBy(*self.key).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in self.sums])
        self.warehouse.write(totals.withColumn("batch_id", F.lit(batch_id).cast("long")), "streams", self.name)
