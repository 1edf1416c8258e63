"""A stored history of a table that is delivered whole again and again.

``merge`` compares a delivery with the states that are open, closes those that changed
or are gone, and opens new ones. Each row is valid from the delivery that first showed
it until the one that changed it, so any past delivery can be read again.

The folder holds the open states of the last two merges, in two places used by turns,
and the states that each delivery closed. A merge only writes the older of the two
places and its own closed states. So one that fails half-way can be run again, and a
delivery that comes twice changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.functions.common import lit_date
from subpulse.sources.files import exists

PLACES = ("open_a", "open_b")


class StoredHistory:
    """States of the rows of a table, one row per key and state, below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str], schema: str):
        """``schema`` lists the columns of a delivery, the key included."""
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), list(key)
        self.columns = [f.name for f in spark.createDataFrame([], schema).schema.fields]
        self.schema = f"{schema}, valid_from date, valid_to date"

    def _open_states(self) -> list[tuple[_dt.date, str]]:
        """(delivery, place) of the stored open states, latest first."""
        found = []
        for place in PLACES:
            if exists(self.spark, f"{self.folder}/{place}/_SUCCESS"):
                merged = self.spark.read.parquet(f"{self.folder}/{place}").agg(F.max("merged")).first()[0]
                found.append((merged or _dt.date.min, place))
        return sorted(found, reverse=True)

    def _read(self, place: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, merged date").parquet(f"{self.folder}/{place}").filter("valid_from is not null").drop("merged")

    def merge(self, delivery: DataFrame, on: _dt.date) -> None:
        """Add the delivery of day ``on``. Deliveries come in the order of their days; the last one may come again.

        Repeated rows of a delivery count once. If a key has several different rows, the largest is taken.
        An earlier delivery may come again only if it is unchanged; otherwise a ValueError names it.
        """
        stored = self._open_states()
        if stored and stored[0][0] > on:
            known, new = self.as_of(on), delivery.select(*self.columns).distinct()
            if known.exceptAll(new).limit(1).count() + new.exceptAll(known).limit(1).count():
                raise ValueError(f"the delivery of {on} differs from the one merged before, and later ones have been merged since")
            return
        base = [place for day, place in stored if day < on]
        target = next(place for place in PLACES if place not in base[:1])
        held = self._read(base[0]) if base else self.spark.createDataFrame([], self.schema)

        # Known and delivered states meet in one grouping by key; null keys meet like others.
        state = F.struct(*self.columns)
        rows = held.select(*self.key, state.alias("old"), "valid_from", F.lit(None).cast(delivery.select(state.alias("s")).schema["s"].dataType).alias("new"))
        rows = rows.unionByName(delivery.select(*self.key, state.alias("new")), allowMissingColumns=True)
        met = rows.groupBy(*self.key).agg(F.max("old").alias("old"), F.max("valid_from").alias("since"), F.max("new").alias("new"))
        same = F.col("old").eqNullSafe(F.col("new"))
        states = met.select(F.explode(F.filter(F.array(
            F.when(F.col("old").isNotNull(), F.struct(F.col("old").alias("state"), F.col("since").alias("valid_from"), F.when(~same, lit_date(on)).alias("valid_to"))),
            F.when(F.col("new").isNotNull() & ~same, F.struct(F.col("new").alias("state"), lit_date(on).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))),
        ), lambda s: s.isNotNull())).alias("s")).select("s.state.*", "s.valid_from", "s.valid_to")

        closed = f"{self.folder}/closed/delivery={on}"
        states.filter("valid_to is not null").write.mode("overwrite").parquet(closed)
        # A row without a state keeps the day even if nothing is open.
        mark = self.spark.createDataFrame([(on,)], "merged date")
        states.filter("valid_to is null").withColumn("merged", lit_date(on)).unionByName(mark, allowMissingColumns=True).write.mode(
            "overwrite").parquet(f"{self.folder}/{target}")

    def read(self) -> DataFrame:
        """All states: the columns of a delivery, valid_from, and valid_to (null for those still open)."""
        stored = self._open_states()
        if not stored:
            return self.spark.createDataFrame([], self.schema)
        closed = self.spark.read.schema(f"{self.schema}, delivery date").parquet(f"{self.folder}/closed").filter(F.col("delivery") <= lit_date(stored[0][0]))
        return self._read(stored[0][1]).unionByName(closed.drop("delivery"))

    def as_of(self, day: _dt.date) -> DataFrame:
        """The rows that the latest delivery up to ``day`` held."""
        valid = (F.col("valid_from") <= lit_date(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > lit_date(day)))
        return self.read().filter(valid).select(*self.columns)
