"""Exact daily audience counts from a stream of user actions.

The state store tracks each user's active days, and each micro-batch emits only deltas to the
daily counts. The state never expires, because events may arrive arbitrarily late.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketbook.functions.clock import day
from basketbook.functions.columns import known
from basketbook.operators.series import running_sum
from basketbook.sources.merge import compute_net_amounts
from basketbook.sources.stored import StoredTable
from basketbook.sources.workspace import materialize
from basketbook.streaming.runner import (
    TriggerConfig,
    StreamJob,
    deduplicate_within_batches,
)

# Each block of 64 consecutive user IDs shares a state entry. This reduces Python calls, while the
# entry size stays bounded by the number of calendar days.
_BLOCK_BITS = 6
_DAILY_AUDIENCE_SCHEMA = "date date, active_users bigint, new_users bigint"


def stream_daily_audience(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update exact daily counts of active, new and returning users.

    If a late event predates a user's first known action, they count as new on that date instead.
    """
    job = StreamJob(spark, source, target, "live_audience", pace)
    table = StoredTable(spark, f"{job.folder}/days")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        # A replayed micro-batch must still be evaluated, because that rebuilds its state.
        deltas_df = materialize(compute_net_amounts(batch_df, ["date"]), spark)
        if not table.includes(load_id):
            table.replace(
                compute_net_amounts(
                    table.read_or_empty(_DAILY_AUDIENCE_SCHEMA).union(deltas_df),
                    ["date"],
                ),
                load_id,
            )

    job.apply(compute_audience_deltas(job.stream("user_actions")), process_batch)
    job.run()
    return table.read_or_empty(_DAILY_AUDIENCE_SCHEMA).withColumns(
        {
            "returning_users": F.col("active_users") - F.col("new_users"),
            "total_users": running_sum("new_users"),
        }
    )


def compute_audience_deltas(user_actions: DataFrame) -> DataFrame:
    """Return a stream of signed `active_users` and `new_users` deltas for each `date`."""

    # Nested so that they are pickled by value and executors do not need to import this package.
    def get_first_days(visits: np.ndarray) -> np.ndarray:
        return visits[np.unique(visits[:, 0], return_index=True)[1], 1]

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # The state holds visits as distinct (user ID, epoch day) pairs, sorted by user, then day.
        previous = merged = np.frombuffer(
            state.get[0] if state.exists else b"", "<i8"
        ).reshape(-1, 2)
        for pdf in pdfs:
            incoming = np.column_stack([pdf["user_id"], pdf["day"]])
            merged = np.unique(np.concatenate([merged, incoming]), axis=0)
        if len(merged) == len(previous):
            return
        state.update((merged.astype("<i8").tobytes(),))
        days = np.unique(merged[:, 1])

        def count_by_day(visit_days: np.ndarray) -> np.ndarray:
            return np.bincount(np.searchsorted(days, visit_days), minlength=len(days))

        active_delta = count_by_day(merged[:, 1]) - count_by_day(previous[:, 1])
        new_delta = count_by_day(get_first_days(merged)) - count_by_day(
            get_first_days(previous)
        )
        yield pd.DataFrame(
            {"day": days, "active_users": active_delta, "new_users": new_delta}
        )

    visits_df = user_actions.where(known("user_id", "time")).select(
        "user_id", F.unix_date(day("time")).alias("day")
    )
    return (
        deduplicate_within_batches(visits_df)
        .withColumn("block", F.shiftright("user_id", _BLOCK_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            update_state,
            outputStructType="day int, active_users bigint, new_users bigint",
            stateStructType="visits binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .select(F.date_from_unix_date("day").alias("date"), "active_users", "new_users")
    )
