"""Courier bonuses, updated incrementally from user actions and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketbook.functions.clock import week_start
from basketbook.incremental.journal import OrderJournal
from basketbook.policy import CostPolicy
from basketbook.sources.merge import apply_deltas, get_partition_values
from basketbook.sources.stored import StoredTable
from basketbook.sources.workspace import materialize

_BONUSES_SCHEMA = (
    "courier_id bigint, date date, deliveries bigint, qualified_at timestamp_ntz,"
    " bonus decimal(18,2)"
)


class CourierBonuses:
    """Maintains the `bonuses` table in `folder`, with its `journal` and payable `deliveries`.

    `bonuses` and `deliveries` are partitioned by week, since every load contains late-arriving
    rows up to about a week old.
    """

    def __init__(self, spark: SparkSession, folder: str, costs: CostPolicy) -> None:
        self._costs = costs
        self._journal = OrderJournal(spark, f"{folder}/journal")
        self._deliveries = StoredTable(spark, f"{folder}/deliveries", "week")
        self._bonuses = StoredTable(spark, f"{folder}/bonuses", "week")

    def apply(self, events: DataFrame, load_id: str) -> None:
        """Apply one load of journal events and recompute bonuses for the affected weeks."""
        if self._bonuses.includes(load_id):
            return
        deltas = materialize(self._journal.record(events, load_id).delivery_changes())
        weeks = get_partition_values(deltas, "week")
        apply_deltas(
            self._deliveries,
            deltas,
            ["courier_id", "date", "time", "week"],
            load_id,
            weeks,
        )
        self._bonuses.replace_partitions(
            self._awards(self._deliveries.read(weeks)), weeks, load_id
        )

    def read(self) -> DataFrame:
        """Return each courier-day that earns a bonus, with the time the courier qualified."""
        return self._bonuses.read_or_empty(_BONUSES_SCHEMA).drop("week")

    def _awards(self, deliveries: DataFrame) -> DataFrame:
        threshold = self._costs.bonus_deliveries
        window = Window.partitionBy("courier_id", "date").orderBy("time")
        # The qualifying delivery is within the first `threshold` rows, and Spark applies this
        # top-N filter before the shuffle.
        qualifying_deliveries = (
            deliveries.withColumn("position", F.row_number().over(window))
            .filter(F.col("position") <= threshold)
            .withColumn("so_far", F.sum("deliveries").over(window))
            .filter(F.col("so_far") >= threshold)
            .select("courier_id", "date", "time")
        )
        return (
            qualifying_deliveries.unionByName(
                deliveries.drop("time"), allowMissingColumns=True
            )
            .groupBy("courier_id", "date")
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.min("time").alias("qualified_at"),
            )
            .filter(self._costs.earns_bonus())
            .withColumns(
                {"bonus": self._costs.rate("bonus_per_day"), "week": week_start("date")}
            )
        )
