"""Incremental sessionization of courier actions into shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketbook.functions.actions import is_delivery
from basketbook.functions.clock import day, midnight, seconds_between, week_start
from basketbook.functions.columns import known, coalesce_false
from basketbook.sources.merge import get_partition_values
from basketbook.sources.stored import StoredTable
from basketbook.sources.workspace import materialize

_SHIFTS_SCHEMA = (
    "courier_id bigint, shift_start timestamp_ntz, shift_end timestamp_ntz, actions bigint,"
    " deliveries bigint"
)


class CourierShifts:
    """Maintains the shift table at `location`. Inactivity longer than `gap` starts a new shift.

    The stored shifts are the only state. Spark's session windows would not emit a shift until
    it has closed, and the shared fleet account's shift may never close.
    """

    def __init__(self, spark: SparkSession, location: str, gap: dt.timedelta) -> None:
        self._gap = gap
        self._shifts = StoredTable(spark, location, "end_week")

    def apply(self, courier_actions: DataFrame, load_id: str) -> None:
        """Merge one load of actions with the stored shifts recent enough to be affected."""
        if self._shifts.includes(load_id):
            return
        partial_shifts = self._pieces(courier_actions)
        if not self._shifts.exists:
            self._shifts.replace(self._joined(partial_shifts), load_id)
            return
        partial_shifts = materialize(partial_shifts, self._shifts.spark)
        (min_week,) = partial_shifts.agg(
            week_start(day(F.min("shift_start") - F.lit(self._gap)))
        ).first()
        intervals = partial_shifts.unionByName(
            self._shifts.read().filter(F.col("end_week") >= F.lit(min_week))
        )
        self._shifts.replace_partitions(
            self._joined(intervals),
            get_partition_values(intervals, "end_week"),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return each courier's shifts, including open ones."""
        return self._shifts.read_or_empty(_SHIFTS_SCHEMA).drop("end_week")

    def _pieces(self, courier_actions: DataFrame) -> DataFrame:
        """Pre-aggregate actions into time buckets of length `gap`, which cannot span two shifts.

        This leaves a few rows per courier and day, regardless of the account's action volume.
        """
        epoch_seconds = seconds_between(midnight(dt.date(1970, 1, 1)), "time")
        time_bucket = F.floor(epoch_seconds / int(self._gap.total_seconds()))
        action_intervals = courier_actions.filter(known("courier_id", "time")).select(
            "courier_id",
            time_bucket.alias("part"),
            F.col("time").alias("shift_start"),
            F.col("time").alias("shift_end"),
            F.lit(1).alias("actions"),
            is_delivery().cast("int").alias("deliveries"),
        )
        return _aggregate_shift_parts(action_intervals)

    def _joined(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("courier_id").orderBy("shift_start", "shift_end")
        prev_max_end = F.max("shift_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_shift = coalesce_false(
            F.col("shift_start") <= prev_max_end + F.lit(self._gap)
        )
        flagged = intervals.withColumn("opens", (~is_same_shift).cast("int"))
        return _aggregate_shift_parts(
            flagged.withColumn("part", F.sum("opens").over(window))
        )


def _aggregate_shift_parts(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy("courier_id", "part")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("actions").alias("actions"),
            F.sum("deliveries").alias("deliveries"),
        )
        .withColumn("end_week", week_start(day("shift_end")))
        .drop("part")
    )
