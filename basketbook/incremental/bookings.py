"""A ledger of booked order amounts, so that each reversal exactly offsets its booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.incremental.journal import AffectedOrders
from basketbook.operators.baskets import order_values
from basketbook.sources.append_log import AppendLog
from basketbook.sources.workspace import materialize_partitioned


class Bookings:
    """A snapshot of each order's dates and value at the time it became paid.

    No amount is booked for an order that is missing from the orders table at that time. Later
    basket or price changes affect neither the booked amount nor its reversal.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._log = AppendLog(spark, location, "order_id")

    def book(
        self,
        affected: AffectedOrders,
        orders: DataFrame,
        products: DataFrame,
        load_id: str,
    ) -> DataFrame:
        """Record a load's bookings and return them with its reversals.

        Rows have the `order_values` columns, `date` and `sign` (1 = booking, -1 = reversal).
        """
        change = F.col("change")
        payments = affected.payments().select(
            "order_id", "date", (F.col("is_paid") - F.col("was_paid")).alias("change")
        )
        if self._log.before(load_id) is not None:
            # Scan the journal once; bookings and reversals each read a partition of the result.
            payments = materialize_partitioned(payments.filter(change != 0), "change")
        # Both sides of these joins grow with the load, so neither is safe to broadcast.
        payments = payments.hint("merge")
        newly_paid = payments.filter(change > 0).select("order_id", "date")
        values = order_values(orders.filter(affected.near_order_ids), products)
        self._log.append(values.join(newly_paid, "order_id"), load_id)

        bookings = self._log.of(load_id).withColumn("sign", F.lit(1))
        if (prior_bookings := self._log.before(load_id)) is None:
            return bookings
        reversals = prior_bookings.filter(affected.near_order_ids).join(
            payments.filter(change < 0), "order_id", "left_semi"
        )
        return bookings.unionByName(reversals.withColumn("sign", F.lit(-1)))
