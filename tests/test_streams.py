"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from basketbook.streaming import audience, economics, ingest, operations
from basketbook.streaming.runner import TriggerConfig
from tests.odd_shop import generate_edge_case_shop
from tests.small_shop import event, build_small_shop
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    interrupted_at_commit,
    parse_date,
    collect_rows,
    write_part,
    write_tables,
)

SINGLE_FILE_TRIGGER = TriggerConfig(files_per_batch=1)
# Cutoffs split the edge-case dataset's busiest day so that its orders span multiple loads.
LOAD_CUTOFFS = [
    at("08-27 00:00"),
    at("09-11 00:20"),
    at("09-11 12:01"),
    dt.datetime.max,
]

# Number of commits per micro-batch for each job that maintains stored tables.
COMMITS_PER_BATCH = {
    economics.stream_daily_revenue: 3,
    economics.stream_courier_bonus: 3,
    economics.stream_gross_profit: 4,
    audience.stream_daily_audience: 1,
    operations.stream_order_outcomes: 2,
    operations.stream_cancellation_rate: 1,
    operations.stream_courier_shifts: 1,
    ingest.stream_action_dedup: 1,
}


def write_loads(source, loads):
    """Write the given loads of the edge-case dataset to `source`, one file per table and load."""
    tables = generate_edge_case_shop()
    starts = [dt.datetime.min, *LOAD_CUTOFFS]
    if 0 in loads:
        write_tables(source, tables)
    for load in loads:
        for log in ("user_actions", "courier_actions"):
            rows = [
                row
                for row in tables[log]
                if starts[load] <= row[-1] < LOAD_CUTOFFS[load]
            ]
            write_part(source, log, rows, load)
        write_part(
            source,
            "export_lines",
            tables["export_lines"][load :: len(LOAD_CUTOFFS)],
            load,
        )
    return str(source)


@pytest.mark.parametrize("job", [*COMMITS_PER_BATCH, ingest.stream_export_ingest])
def test_stream_recovers_from_mid_batch_failures(spark, tmp_path, target, job):
    source = write_loads(tmp_path / "source", [0, 1])
    assert_matches_sql(job(spark, source, target, SINGLE_FILE_TRIGGER), job, source)

    write_loads(source, [2, 3])
    for attempt in range(COMMITS_PER_BATCH.get(job, 0)):
        expected_failure = pytest.raises(StreamingQueryException, match="Interruption")
        with interrupted_at_commit(2 if attempt else 1), expected_failure:
            job(spark, source, target, SINGLE_FILE_TRIGGER)
    assert_matches_sql(job(spark, source, target, SINGLE_FILE_TRIGGER), job, source)

    # Force a replay by simulating a crash between the last batch's write and checkpoint commit.
    for commits_dir in (tmp_path / "target").glob("*/_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    assert_matches_sql(job(spark, source, target, SINGLE_FILE_TRIGGER), job, source)
    assert not spark.streams.active


@pytest.mark.parametrize(
    "job",
    [
        economics.stream_daily_revenue,
        economics.stream_courier_bonus,
        economics.stream_gross_profit,
        audience.stream_daily_audience,
        operations.stream_cancellation_rate,
        ingest.stream_action_dedup,
    ],
)
def test_stream_handles_out_of_order_events(spark, tmp_path, job):
    tables = generate_edge_case_shop(seed=1, orders=400)
    source = write_tables(tmp_path, tables)
    for log in ("user_actions", "courier_actions"):
        for part in range(3):
            write_part(source, log, tables[log][::-1][part::3], part)
    assert_matches_sql(job(spark, source, pace=SINGLE_FILE_TRIGGER), job, source)


def test_late_cancellation_retracts_a_bonus(spark, tmp_path, target):
    source = write_tables(tmp_path / "source", build_small_shop())
    september_bonus = (2, parse_date("09-01"), 5, at("09-01 12:30"), 500)
    august_bonus = (1, parse_date("08-31"), 5, at("08-31 13:30"), 400)
    bonuses_df = economics.stream_courier_bonus(spark, source, target)
    assert sorted(collect_rows(bonuses_df)) == [august_bonus, september_bonus]
    write_part(
        source, "user_actions", [event(2, 105, "cancel_order", "10-01 10:00")], part=1
    )
    assert collect_rows(economics.stream_courier_bonus(spark, source, target)) == [
        september_bonus
    ]


def test_late_event_merges_two_shifts_across_week_boundary(spark, tmp_path, target):
    events = [
        event(1, 1, "accept_order", "09-04 22:00"),
        event(1, 2, "accept_order", "09-05 02:00"),
    ]
    source = write_tables(tmp_path / "source", {"courier_actions": events})
    assert operations.stream_courier_shifts(spark, source, target).count() == 2
    late_event = event(1, 1, "deliver_order", "09-05 00:00", loaded="09-05 09:00")
    write_part(source, "courier_actions", [late_event], part=1)
    shifts_df = operations.stream_courier_shifts(spark, source, target)
    assert collect_rows(shifts_df) == [(1, at("09-04 22:00"), at("09-05 02:00"), 3, 1)]


def test_late_events_and_invalid_timestamps_are_quarantined(spark, odd_source, target):
    ingest.stream_action_dedup(spark, odd_source, target)
    quarantine_df = spark.read.parquet(f"{target}/clean_courier_actions/set_aside")
    expected = [
        row
        for row in generate_edge_case_shop()["courier_actions"]
        if row[3] is None or not row[3] <= row[4] <= row[3] + dt.timedelta(hours=72)
    ]
    assert_same_rows(collect_rows(quarantine_df.drop("reason")), expected)


def test_every_log_line_is_parsed_or_quarantined(spark, odd_source, target):
    parsed_df = ingest.stream_export_ingest(spark, odd_source, target)
    parsed_ids = {row.line_id for row in parsed_df.collect()}
    quarantine_df = spark.read.parquet(f"{target}/exported_logs/quarantine").drop(
        "reason"
    )
    log_lines = [
        row
        for row in generate_edge_case_shop()["export_lines"]
        if row[1].endswith("_actions")
    ]
    assert_same_rows(
        collect_rows(quarantine_df),
        [row for row in log_lines if row[0] not in parsed_ids],
    )


@pytest.mark.parametrize(
    "job", [ingest.stream_action_dedup, operations.stream_cancellation_rate]
)
def test_stream_accepts_unix_epoch_event_time(spark, tmp_path, job):
    row = (
        1,
        1,
        "cancel_order",
        dt.datetime(1970, 1, 1),
        dt.datetime(1970, 1, 1, 0, 15),
    )
    source = write_tables(tmp_path, {"user_actions": [row], "courier_actions": [row]})
    assert assert_matches_sql(job(spark, source), job, source) > 0


@pytest.mark.parametrize(
    "job", [ingest.stream_action_dedup, operations.stream_cancellation_rate]
)
def test_rows_in_late_arriving_file_are_not_dropped(spark, tmp_path, target, job):
    source = write_tables(tmp_path / "source", {})
    for part, day in enumerate(["09-20", "09-21", "09-01", "09-20"]):
        for log in ("user_actions", "courier_actions"):
            write_part(
                source, log, [event(1, None, "cancel_order", f"{day} 10:00")], part
            )
    for _ in range(2):
        assert assert_matches_sql(
            job(spark, source, target, SINGLE_FILE_TRIGGER), job, source
        ) in (3, 12)


@pytest.mark.parametrize(
    "job", [economics.stream_daily_revenue, economics.stream_gross_profit]
)
def test_cancellation_reverses_originally_recorded_revenue(
    spark, tmp_path, target, job
):
    repriced_order = (1, at("08-01 10:00"), [1])
    late_order = (2, at("08-02 10:00"), [1])
    create_events = [
        (1, order_id, "create_order", ts, ts)
        for order_id, ts, _ in (repriced_order, late_order)
    ]
    tables = {
        "products": [(1, "tea", Decimal(100))],
        "grocery_orders": [repriced_order],
    }
    source = write_tables(tmp_path / "source", tables | {"user_actions": create_events})
    assert collect_rows(job(spark, source, target).select("date", "revenue")) == [
        (parse_date("08-01"), 100)
    ]

    write_part(source, "products", [(1, "tea", Decimal(130))])
    write_part(source, "grocery_orders", [late_order], part=1)
    cancel_events = [
        event(1, order_id, "cancel_order", "08-03 10:00") for order_id in (1, 2)
    ]
    write_part(source, "user_actions", cancel_events, part=1)
    assert job(spark, source, target).isEmpty()
