"""Each order's outcome within its first hour, updated incrementally as events arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.functions.clock import day
from basketbook.incremental.journal import OrderJournal
from basketbook.operators.joins import lookup
from basketbook.sources.merge import upsert
from basketbook.sources.stored import StoredTable

_OUTCOMES_SCHEMA = (
    "order_id bigint, placed_at timestamp_ntz, closed_at timestamp_ntz, outcome string"
)


class OrderOutcomes:
    """Maintains the `outcomes` table in `folder`, with its `journal`.

    An order is marked overdue from placement until an event arrives that closes it within the
    deadline. A watermarked join would instead delay the latest orders until the watermark advances.
    """

    def __init__(
        self, spark: SparkSession, folder: str, deadline: dt.timedelta
    ) -> None:
        self._deadline = deadline
        self._journal = OrderJournal(spark, f"{folder}/journal")
        self._outcomes = StoredTable(spark, f"{folder}/outcomes", "date")

    def apply(self, events: DataFrame, load_id: str) -> None:
        """Record a load's events and upsert the outcomes of the affected orders.

        Events have `order_id`, `time` and `kind` (`placed`, `cancelled` or `delivered`).
        """
        if not self._outcomes.includes(load_id):
            history = self._journal.record(events, load_id).events
            upsert(self._outcomes, self._outcomes_of(history), ["order_id"], load_id)

    def read(self) -> DataFrame:
        """Return each placed order with its outcome."""
        return self._outcomes.read_or_empty(_OUTCOMES_SCHEMA).drop("date")

    def _outcomes_of(self, history: DataFrame) -> DataFrame:
        kind = F.col("kind")
        time = F.col("time")
        placed_at = F.col("placed_at")
        placement_times = (
            history.filter(kind == "placed").groupBy("order_id").agg(F.min(time))
        )
        within_deadline = time.between(placed_at, placed_at + F.lit(self._deadline))
        cancelled_at = F.min(F.when(within_deadline & (kind == "cancelled"), time))
        closed_at = F.min(F.when(within_deadline & (kind != "placed"), time))
        outcome = (
            F.when(closed_at.isNull(), "overdue")
            .when(closed_at == cancelled_at, "cancelled")
            .otherwise("delivered")
        )
        return (
            lookup(
                history,
                placement_times.toDF("order_id", "placed_at"),
                "order_id",
                "inner",
            )
            .groupBy("order_id", "placed_at")
            .agg(closed_at.alias("closed_at"), outcome.alias("outcome"))
            .withColumn("date", day("placed_at"))
        )
