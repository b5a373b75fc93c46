"""Paid orders and revenue by creation date, updated incrementally from user actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.functions.clock import day
from basketbook.functions.columns import known
from basketbook.functions.money import to_money
from basketbook.incremental.bookings import Bookings
from basketbook.incremental.journal import OrderJournal, AffectedOrders, user_events
from basketbook.sources.merge import compute_net_amounts
from basketbook.sources.stored import LOAD_COLUMN, StoredTable
from basketbook.sources.tables import SourceTables
from basketbook.sources.workspace import materialize

_DAILY_REVENUE_SCHEMA = "date date, paid_orders bigint, revenue decimal(18,2)"
_CHANGES_SCHEMA = (
    "date date, old_revenue decimal(18,2), new_revenue decimal(18,2), load string"
)


class DailyRevenue:
    """Maintains the `days` table in `folder`, plus `journal`, `bookings` and optional `changes`."""

    def __init__(
        self, tables: SourceTables, folder: str, log_changes: bool = False
    ) -> None:
        self._tables = tables
        self._log_changes = log_changes
        self._journal = OrderJournal(tables.spark, f"{folder}/journal")
        self._bookings = Bookings(tables.spark, f"{folder}/bookings")
        self._changes = StoredTable(tables.spark, f"{folder}/changes", LOAD_COLUMN)
        self._days = StoredTable(tables.spark, f"{folder}/days")

    @property
    def last_load(self) -> str | None:
        """The ID of the latest fully applied load."""
        return self._days.last_load

    def apply(self, user_actions: DataFrame, load_id: str) -> None:
        """Apply one load of user actions. Reapplying a load is a no-op.

        The daily table is written last and commits the load, so retrying an interrupted run
        repeats only the unfinished steps.
        """
        if self._days.includes(load_id):
            return
        deltas = self._deltas(
            self._journal.record(user_events(user_actions), load_id), load_id
        )
        updated = compute_net_amounts(self.days().unionByName(deltas), ["date"])
        if self._log_changes:
            updated = materialize(updated)
            self._changes.append(_diff_revenue(self.days(), updated), load_id)
        self._days.replace(updated, load_id)

    def days(self) -> DataFrame:
        """Return `paid_orders` and `revenue` for each `date` with a sale."""
        return self._days.read_or_empty(_DAILY_REVENUE_SCHEMA)

    def changes(self) -> DataFrame:
        """Return the change log: `old_revenue` and `new_revenue` per `load` and changed `date`."""
        return self._changes.read_or_empty(_CHANGES_SCHEMA)

    def _deltas(self, affected_orders: AffectedOrders, load_id: str) -> DataFrame:
        # Reopen the source tables on each load to pick up newly written data.
        tables = SourceTables(self._tables.spark, self._tables.folder)
        changes = self._bookings.book(
            affected_orders, tables.orders, tables.products, load_id
        )
        return changes.filter(known("creation_time", "revenue")).select(
            day("creation_time").alias("date"),
            F.col("sign").alias("paid_orders"),
            to_money(F.col("sign") * F.col("revenue")).alias("revenue"),
        )


def _diff_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select("date", F.col("revenue").alias("old_revenue"))
    new = after.select("date", F.col("revenue").alias("new_revenue"))
    is_unchanged = F.col("old_revenue").eqNullSafe(F.col("new_revenue"))
    return old.join(new, "date", "full").filter(~is_unchanged)
