"""Shared streaming infrastructure: triggers, exactly-once sinks and late data handling.

A job stores its checkpoints alongside its tables, so rerunning it with the same target resumes it.
Jobs do not use watermarks, which would drop rows from files that arrive out of order. Rows are
merged into stored tables instead, so file arrival order does not matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketbook.session import small_tasks
from basketbook.sources.load_names import numbered_load
from basketbook.sources.tables import SourceTables
from basketbook.sources.workspace import scratch_scope, resolve_target_folder

_POLL_SECONDS = 5


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings. By default a job processes all available files, then stops.

    Set `every` to a trigger interval, such as "1 minute", to keep polling for new files. Each
    micro-batch is limited to `files_per_batch` if set, or else to roughly `bytes_per_batch`, which
    bounds the work repeated after a failure in a large backlog.
    """

    files_per_batch: int | None = None
    every: str | None = None
    bytes_per_batch: int = 64 << 30


class StreamJob:
    """Manages the streaming queries of one job, which all write under `<target>/<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        name: str,
        pace: TriggerConfig,
    ) -> None:
        self.spark = spark
        self.folder = f"{resolve_target_folder(spark, target)}/{name}"
        self._tables = SourceTables(spark, source)
        self._pace = pace
        self._writers: dict[str, DataStreamWriter] = {}
        self._appended: dict[str, DataFrame] = {}
        self._streamed: set[str] = set()

    def stream(self, table: str) -> DataFrame:
        """Read a source table as a stream."""
        self._streamed.add(table)
        if self._pace.files_per_batch is None:
            return self._tables.stream(
                table, maxBytesPerTrigger=self._pace.bytes_per_batch
            )
        return self._tables.stream(table, maxFilesPerTrigger=self._pace.files_per_batch)

    def append(self, df: DataFrame, name: str) -> None:
        """Register an exactly-once file sink that appends `df` to the Parquet table `name`."""
        writer = df.writeStream.format("parquet")
        self._writers[name] = writer.option("path", f"{self.folder}/{name}")
        self._appended[name] = df

    def appended(self, name: str) -> DataFrame:
        """Read the rows appended to the table `name` so far."""
        return self.spark.read.schema(self._appended[name].schema).parquet(
            f"{self.folder}/{name}"
        )

    def apply(
        self, df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Pass each micro-batch of new or updated rows to `process_batch`, with its load ID.

        After a restart, the last micro-batch may be replayed with the same ID. Tasks are sized for
        the current source row count, because one load may contain or reprocess all of those rows.
        """
        source_row_count = sum(
            self._tables.read(table).count() for table in self._streamed
        )

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A micro-batch has its own session, while stored tables are read in the job's session.
            with (
                scratch_scope(),
                small_tasks(batch_df.sparkSession, source_row_count),
                small_tasks(self.spark, source_row_count),
            ):
                process_batch(batch_df, numbered_load(batch_id))

        self._writers["loads"] = df.writeStream.outputMode("update").foreachBatch(
            handle_batch
        )

    def timely(self, df: DataFrame, max_delay_hours: int) -> DataFrame:
        """Return rows loaded 0 to `max_delay_hours` after event time. Others go to `set_aside`."""
        flagged_df = df.withColumn("reason", _delay_rejection_reason(max_delay_hours))
        self.append(flagged_df.filter(F.col("reason").isNotNull()), "set_aside")
        return flagged_df.filter(F.col("reason").isNull()).drop("reason")

    def run(self) -> None:
        """Run all queries concurrently until they terminate. If one fails, all are stopped."""
        interval = self._pace.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        running: list[StreamingQuery] = []
        try:
            for name, writer in self._writers.items():
                checkpoint = f"{self.folder}/_checkpoints/{name}"
                running.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
            while running:
                for query in list(running):
                    if query.awaitTermination(_POLL_SECONDS):
                        running.remove(query)
        finally:
            for query in running:
                query.stop()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow record batch.

    Custom stateful operators have no map-side combine before their shuffle. This provides one, so
    that heavily duplicated rows do not skew a single task.
    """
    columns = df.columns

    # Nested so that it is pickled by value and executors do not need to import this package.
    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(columns, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _delay_rejection_reason(max_delay_hours: int) -> Column:
    delay = F.col("loaded_at") - F.col("time")
    return (
        F.when(delay.isNull(), "undated")
        .when(delay < F.lit(dt.timedelta(0)), "loaded_before_its_time")
        .when(delay > F.lit(dt.timedelta(hours=max_delay_hours)), "too_late")
    )
