"""Test that jobs handle larger logs by increasing task count rather than task size."""

import re

import pytest

from basketbook import session
from basketbook.plans import facts
from basketbook.streaming import economics
from tests.small_shop import event, build_small_shop
from tests.support import settings, write_tables
from tests.test_plans import capture_write_plans

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
FILE_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def long_log_source(tmp_path_factory):
    tables = build_small_shop()
    tables["user_actions"] += [event(1, 999, "create_order", "09-01 10:00")] * 600_000
    return write_tables(tmp_path_factory.mktemp("long"), tables)


def get_order_shuffle_partition_counts(spark, job, source):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        plans = capture_write_plans(spark, job, source)
    return set(
        re.findall(r"Exchange hashpartitioning\(~?order_id#\d+L, (\d+)\)", plans)
    )


def test_ledger_uses_more_partitions_for_a_large_log(spark, long_log_source):
    assert get_order_shuffle_partition_counts(
        spark, facts.action_ledger, long_log_source
    ) == {"2"}


def test_bonus_stream_uses_more_partitions_for_a_large_log(spark, long_log_source):
    assert get_order_shuffle_partition_counts(
        spark, economics.stream_courier_bonus, long_log_source
    ) == {"2"}


def test_small_tasks_keeps_stricter_settings_and_restores_all_on_exit(spark):
    def get_current_settings():
        return [
            spark.conf.get(key, None)
            for key in (INITIAL_PARTITIONS_KEY, SHUFFLE_BYTES_KEY, FILE_BYTES_KEY)
        ]

    with settings(spark, {SHUFFLE_BYTES_KEY: "8m"}):
        first_ctx = session.small_tasks(spark, 50_000_000)
        second_ctx = session.small_tasks(spark, 1)
        # Context managers in different threads are not guaranteed to exit in LIFO order.
        first_ctx.__enter__()
        second_ctx.__enter__()
        first_ctx.__exit__(None, None, None)
        active_settings = get_current_settings()
        second_ctx.__exit__(None, None, None)
        assert active_settings == ["100", str(8 << 20), str(16 << 20)]
        assert get_current_settings() == [None, "8m", None]
