"""Streaming jobs that ingest raw input into clean, typed logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.functions.columns import known
from basketbook.operators.export import LOG_ACTORS, parse_log_lines
from basketbook.operators.joins import lookup_group
from basketbook.sources.append_log import AppendLog
from basketbook.streaming.runner import TriggerConfig, StreamJob

_EVENT_COLUMNS = ("order_id", "action", "time")
_CLEAN_LOG_SCHEMA = (
    "courier_id bigint, order_id bigint, action string, time timestamp_ntz"
)


def stream_export_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Parse exported lines into typed user and courier logs, quarantining malformed lines.

    Returns the union of both typed logs. Duplicates are preserved because the reports count them.
    """
    job = StreamJob(spark, source, target, "exported_logs", pace)
    parsed_df = parse_log_lines(job.stream("export_lines"))
    for table, actor_col in LOG_ACTORS.items():
        valid_df = parsed_df.filter((F.col("source_table") == table) & ~known("reason"))
        job.append(
            valid_df.select(
                "line_id", F.col("actor_id").alias(actor_col), *_EVENT_COLUMNS
            ),
            table,
        )
    malformed_df = parsed_df.filter(known("reason"))
    job.append(
        malformed_df.select("line_id", "source_table", "line", "reason"), "quarantine"
    )
    job.run()
    log_dfs = (
        job.appended(table).select(
            "line_id",
            F.lit(table).alias("source_table"),
            F.col(actor_col).alias("actor_id"),
            *_EVENT_COLUMNS,
        )
        for table, actor_col in LOG_ACTORS.items()
    )
    return reduce(DataFrame.unionByName, log_dfs)


def stream_action_dedup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    max_delay_hours: int = 72,
) -> DataFrame:
    """Deduplicate courier events into an append-only log, so that no delivery is paid twice.

    Each micro-batch is anti-joined only to stored events in its time range, so few files are read.
    """
    job = StreamJob(spark, source, target, "clean_courier_actions", pace)
    on_time_df = job.timely(job.stream("courier_actions"), max_delay_hours)
    event_log = AppendLog(spark, f"{job.folder}/log", "time")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        events_df = batch_df.distinct()
        if (existing_df := event_log.before(load_id)) is not None:
            bounds = batch_df.agg(
                F.min("time").cast("string"), F.max("time").cast("string")
            ).first()
            in_range = F.col("time").between(
                *(F.lit(ts).cast("timestamp_ntz") for ts in bounds)
            )
            events_df = lookup_group(
                events_df, existing_df.filter(in_range), events_df.columns, "left_anti"
            )
        event_log.append(events_df, load_id)

    job.apply(on_time_df.select("courier_id", *_EVENT_COLUMNS), process_batch)
    job.run()
    return event_log.read_or_empty(_CLEAN_LOG_SCHEMA)
