"""Daily gross profit, updated incrementally from user actions and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import week_start
from basketbook.functions.columns import known
from basketbook.functions.money import to_money
from basketbook.incremental.bookings import Bookings
from basketbook.incremental.journal import OrderJournal, AffectedOrders
from basketbook.operators.costs import count_daily_deliveries, with_profit
from basketbook.policy import CostPolicy
from basketbook.sources.merge import (
    apply_deltas,
    compute_net_amounts,
    get_partition_values,
)
from basketbook.sources.stored import StoredTable
from basketbook.sources.workspace import materialize

_DAILY_PROFIT_SCHEMA = (
    "date date, revenue decimal(18,2), tax decimal(18,2), paid_orders bigint, deliveries bigint,"
    " bonus_couriers bigint, costs decimal(18,2), gross_profit decimal(18,2)"
)


class DailyProfit:
    """Maintains the `days` table in `folder`, plus `journal`, `bookings` and `courier_days`."""

    def __init__(
        self, business: BusinessDataset, folder: str, costs: CostPolicy
    ) -> None:
        spark = business.spark
        self._business = business
        self._costs = costs
        self._journal = OrderJournal(spark, f"{folder}/journal")
        self._bookings = Bookings(spark, f"{folder}/bookings")
        self._courier_days = StoredTable(spark, f"{folder}/courier_days", "week")
        self._days = StoredTable(spark, f"{folder}/days")

    def apply(self, events: DataFrame, load_id: str) -> None:
        """Apply one load of journal events, restating the affected dates."""
        if self._days.includes(load_id):
            return
        affected_orders = self._journal.record(events, load_id)
        existing = self._days.read_or_empty(_DAILY_PROFIT_SCHEMA)
        sales = existing.select("date", "revenue", "tax", "paid_orders").unionByName(
            self._sales_deltas(affected_orders, load_id)
        )
        # Courier bonuses are not additive across loads, so recompute each changed week in full.
        changed_weeks = self._update_courier_days(affected_orders, load_id)
        unchanged = existing.filter(~week_start("date").isin(changed_weeks))
        deliveries = count_daily_deliveries(
            self._courier_days.read(changed_weeks), self._costs
        ).unionByName(unchanged.select("date", "deliveries", "bonus_couriers"))
        combined = sales.unionByName(deliveries, allowMissingColumns=True).fillna(0)
        self._days.replace(
            with_profit(compute_net_amounts(combined, ["date"]), self._costs), load_id
        )

    def read(self) -> DataFrame:
        """Return revenue, costs, VAT and gross profit for each date with sales or deliveries."""
        daily_profit = self._days.read_or_empty(_DAILY_PROFIT_SCHEMA)
        return daily_profit.select("date", "revenue", "costs", "tax", "gross_profit")

    def _update_courier_days(
        self, affected_orders: AffectedOrders, load_id: str
    ) -> list:
        """Apply delivery deltas to `courier_days` and return the changed week partitions."""
        keys = ["courier_id", "date", "week"]
        deltas = materialize(
            compute_net_amounts(affected_orders.delivery_changes().drop("time"), keys)
        )
        changed_weeks = get_partition_values(deltas, "week")
        apply_deltas(self._courier_days, deltas, keys, load_id, changed_weeks)
        return changed_weeks

    def _sales_deltas(self, affected_orders: AffectedOrders, load_id: str) -> DataFrame:
        sign = F.col("sign")
        # Reopen the source tables on each load to pick up newly written data.
        business = BusinessDataset(
            self._business.spark, self._business.folder, self._business.tax
        )
        changes = self._bookings.book(
            affected_orders, business.orders, business.taxed_products, load_id
        )
        return changes.filter(known("date") & (F.col("known_units") > 0)).select(
            "date",
            to_money(sign * F.col("revenue")).alias("revenue"),
            to_money(sign * F.col("tax")).alias("tax"),
            sign.alias("paid_orders"),
        )
