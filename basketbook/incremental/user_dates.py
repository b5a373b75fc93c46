"""Each user's first, first paying and last date, updated incrementally from user actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.functions.actions import is_cancellation
from basketbook.functions.clock import day, midnight
from basketbook.functions.columns import known, coalesce_false, coalesce_zero
from basketbook.operators.joins import lookup
from basketbook.operators.payments import cancelled_orders
from basketbook.sources.load_names import TimedLoads
from basketbook.sources.merge import build_id_range_filter
from basketbook.sources.stored import LOAD_COLUMN, StoredTable
from basketbook.sources.workspace import materialize

_VALUE_COLUMNS = ("first_date", "first_paying_date", "last_date", "actions")


class UserDates:
    """Maintains a merge-on-read user table at `location` from the `user_actions` log.

    Each load writes only the changed users, as a delta. A user's current row is the one with the
    highest `changed_by`. After `max_deltas` deltas, the next load compacts them into the base.
    """

    def __init__(
        self, user_actions: DataFrame, location: str, max_deltas: int = 30
    ) -> None:
        self._loads = TimedLoads(user_actions, f"{location}_cuts")
        self._table = StoredTable(user_actions.sparkSession, location, LOAD_COLUMN)
        self._max_deltas = max_deltas

    def advance(self, through: dt.datetime) -> None:
        """Merge all unprocessed rows loaded up to `through` as a single load.

        The load ID is committed atomically with its rows, so replaying a load is idempotent,
        even after an interrupted run.
        """
        load_id = self._loads.cut(through)
        previous_load_id = self._table.last_load
        if self._table.includes(load_id):
            return
        new_actions = self._loads.rows(load_id, after=previous_load_id).withColumn(
            "is_new", F.lit(True)
        )
        if previous_load_id is None:
            changes = _aggregate_by_user(new_actions, new_actions).select(
                "user_id", *_VALUE_COLUMNS
            )
            changes = changes.withColumn("inserted_by", F.lit(load_id))
        else:
            prior_actions = self._loads.rows(previous_load_id).withColumn(
                "is_new", F.lit(False)
            )
            changes = self._merged(
                self._news(new_actions.unionByName(prior_actions)), load_id
            )
        changes = changes.withColumn("changed_by", F.lit(load_id))
        if len(self._table.stored_loads()) <= self._max_deltas:
            self._table.append(changes, load_id)
        else:
            compacted = _upsert_users(self._users(), changes).withColumn(
                LOAD_COLUMN, F.lit(load_id)
            )
            self._table.replace(compacted, load_id, balanced=True)

    def read(self) -> DataFrame:
        """Return all users, with a `change_kind` showing how the latest load affected each."""
        load_id = self._table.last_load
        change_kind = (
            F.when(F.col("inserted_by") == load_id, "inserted")
            .when(F.col("changed_by") == load_id, "updated")
            .otherwise("unchanged")
        )
        return self._users().select(
            "user_id", *_VALUE_COLUMNS, change_kind.alias("change_kind")
        )

    def _users(self) -> DataFrame:
        """Return the latest row for each user. Only the deltas need deduplicating."""
        base_loads = self._table.stored_loads()[:1]
        delta_loads = self._table.stored_loads()[1:]
        users = self._table.read(base_loads).drop(LOAD_COLUMN)
        if not delta_loads:
            return users
        latest_row = F.max_by(F.struct(*users.columns), "changed_by").alias("row")
        updates = (
            self._table.read(delta_loads)
            .groupBy("user_id")
            .agg(latest_row)
            .select("row.*")
        )
        return _upsert_users(users, updates)

    def _news(self, action_log: DataFrame) -> DataFrame:
        """Compute the updates for each user affected by the rows flagged `is_new`.

        A late cancellation can invalidate a first payment, even another user's. Earlier actions
        are reprocessed only for those users, and only from the date of that payment onward. The
        filters on time and order ID let the scans skip the rest of the log.
        """
        is_new = F.col("is_new")
        stale_users = materialize(
            self._shaken(action_log.filter(~is_new), action_log.filter(is_new))
        )
        (since,) = stale_users.agg(F.min("first_paying_date")).first()
        recent_actions = action_log.filter(
            is_new if since is None else is_new | (F.col("time") >= midnight(since))
        )
        to_reprocess = lookup(
            recent_actions.filter(~is_new), stale_users, "user_id", "left_semi"
        )
        actions = action_log.filter(is_new).unionByName(to_reprocess)
        return _aggregate_by_user(
            actions,
            action_log.filter(build_id_range_filter(recent_actions, "order_id")),
        )

    def _shaken(self, prior_actions: DataFrame, new_actions: DataFrame) -> DataFrame:
        """Return the users who acted on a newly cancelled order on their `first_paying_date`."""
        candidates = prior_actions.filter(
            build_id_range_filter(new_actions.filter(is_cancellation()), "order_id")
        )
        cancelled_actions = lookup(
            candidates, cancelled_orders(new_actions), "order_id", "left_semi"
        )
        user_dates = cancelled_actions.select(
            "user_id", day("time").alias("first_paying_date")
        ).distinct()
        return user_dates.join(self._users(), user_dates.columns, "left_semi")

    def _merged(self, updates: DataFrame, load_id: str) -> DataFrame:
        """Merge `updates` with the stored values and return only new or changed users."""
        values = F.struct(*_VALUE_COLUMNS)
        existing = self._users().select("user_id", values.alias("old"), "inserted_by")
        retained_paying_date = F.when(
            ~F.col("is_revisited"), F.col("old.first_paying_date")
        )
        merged = updates.join(existing, "user_id", "left").withColumns(
            {
                "first_date": F.least("first_date", "old.first_date"),
                "first_paying_date": F.least("first_paying_date", retained_paying_date),
                "last_date": F.greatest("last_date", "old.last_date"),
                "actions": F.col("actions") + coalesce_zero("old.actions"),
                "inserted_by": F.coalesce("inserted_by", F.lit(load_id)),
            }
        )
        changed = merged.filter(~values.eqNullSafe(F.col("old")))
        return changed.select("user_id", *_VALUE_COLUMNS, "inserted_by")


def _upsert_users(users: DataFrame, updates: DataFrame) -> DataFrame:
    return users.join(updates, "user_id", "left_anti").unionByName(updates)


def _aggregate_by_user(actions: DataFrame, action_log: DataFrame) -> DataFrame:
    """Aggregate `actions` by user. `action_log` must contain all cancellations of their orders."""
    cancelled = cancelled_orders(action_log).withColumn("is_cancelled", F.lit(True))
    is_paying = known("order_id") & ~coalesce_false("is_cancelled")
    return (
        lookup(actions.filter(known("user_id")), cancelled, "order_id")
        .groupBy("user_id")
        .agg(
            day(F.min("time")).alias("first_date"),
            day(F.min(F.when(is_paying, F.col("time")))).alias("first_paying_date"),
            day(F.max("time")).alias("last_date"),
            F.count_if("is_new").alias("actions"),
            F.bool_or(~F.col("is_new")).alias("is_revisited"),
        )
    )
