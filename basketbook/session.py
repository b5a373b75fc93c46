"""Spark session setup, task sizing, and concurrent execution of independent actions."""

from __future__ import annotations

import math
import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting when one side's partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Narrow rows compress well, so even a small shuffle has enough work for every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keep streaming state on disk, since it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A dashboard refresh compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROWS_PER_PARTITION = 500_000
_BYTES_PER_TASK = 16 << 20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Per session: the number of active `small_tasks` scopes and the settings saved before the first.
_active_scope_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}
_settings_lock = threading.Lock()


def start_session(app_name: str = "basketbook") -> SparkSession:
    """Get or create a tuned session. Master, memory and partitions come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily configure Spark to process about `rows` narrow rows in more, smaller tasks.

    Spark sizes tasks by compressed bytes and caps their number at the session's partition count.
    IDs and dates expand about 25x in a task's hash tables and sorts. Settings that already give
    smaller tasks are kept, and all are restored when the session's last active scope exits.
    """
    conf = spark.conf
    with _settings_lock:
        previous_settings = {
            key: conf.get(key, None)
            for key in (_INITIAL_PARTITIONS_KEY, *_TASK_SIZE_KEYS)
        }
        num_partitions = int(
            previous_settings[_INITIAL_PARTITIONS_KEY]
            or conf.get("spark.sql.shuffle.partitions")
        )
        overrides = {
            key: min(_parse_bytes(conf.get(key)), _BYTES_PER_TASK)
            for key in _TASK_SIZE_KEYS
        }
        overrides[_INITIAL_PARTITIONS_KEY] = max(
            num_partitions, math.ceil(rows / _ROWS_PER_PARTITION)
        )
        for key, size in overrides.items():
            conf.set(key, size)
        _original_settings.setdefault(spark, previous_settings)
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                for key, value in _original_settings.pop(spark).items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * ["", *"kmgtp"].index(unit)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply `action` to every item concurrently, so straggler tasks don't leave the cluster idle.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
