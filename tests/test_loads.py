"""Test the stored output, idempotency and failure recovery of load and maintenance jobs."""

import json
from collections import Counter
from contextlib import nullcontext, suppress
from unittest import mock

import pytest
from pyspark.sql import functions as F
from basketbook.incremental.journal import OrderJournal
from basketbook.incremental.user_dates import UserDates
from basketbook.plans import facts, finance, prices, quality, upkeep
from basketbook.sources.stored import StoredTable
from basketbook.sources.tables import SourceTables
from tests.odd_shop import generate_edge_case_shop
from tests.small_shop import event, build_small_shop
from tests.support import (
    Interruption,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    get_expected_rows,
    interrupted_at_commit,
    parse_date,
    collect_rows,
    write_part,
    write_tables,
)

WAREHOUSE_TABLES = ("grocery_orders", "products", "user_actions", "courier_actions")


def open_stored_table(spark, target, table_name):
    return StoredTable(spark, f"{target}/{table_name}")


@pytest.mark.parametrize(
    "job",
    [
        prices.catalogue_merge,
        upkeep.incremental_revenue_refresh,
        upkeep.user_dates_upsert,
        upkeep.daily_audience_backfill,
    ],
)
def test_job_recovers_from_failure_at_each_commit_and_is_idempotent(
    spark, odd_source, target, job
):
    for retry_count in range(50):
        with interrupted_at_commit(2), suppress(Interruption):
            result_df = job(spark, odd_source, target)
            break
    assert 0 < retry_count < 49
    assert_matches_sql(result_df, job, odd_source)
    assert_matches_sql(job(spark, odd_source, target), job, odd_source)


@pytest.mark.parametrize(
    "job",
    [
        facts.priced_order_lines,
        facts.action_ledger,
        finance.courier_payroll,
        prices.price_history,
    ],
)
def test_rerun_overwrites_existing_tables(spark, odd_source, small_source, target, job):
    job(spark, odd_source, target)
    assert_matches_sql(job(spark, small_source, target), job, small_source)


def test_catalogue_merge_handles_out_of_order_changes(
    spark, odd_source, tmp_path, target
):
    tables = generate_edge_case_shop()
    for index in (2, 0, 1, 2):
        batch = tables | {"product_changes": tables["product_changes"][index::3]}
        merged_df = prices.catalogue_merge(
            spark, write_tables(tmp_path / str(index), batch), target
        )
    assert_matches_sql(merged_df, prices.catalogue_merge, odd_source)


def test_findings_include_every_validation_failure(spark, odd_source, target):
    summary = quality.source_validation(spark, odd_source, target).collect()
    findings = open_stored_table(spark, target, "source_findings").read().collect()
    assert Counter(row.check_name for row in findings) == {
        r.check_name: r.failed for r in summary
    }
    empty_baskets = [
        json.loads(row.record) for row in findings if row.check_name == "empty_basket"
    ]
    assert sorted(record["order_id"] for record in empty_baskets) == sorted(
        order
        for order, _, basket in generate_edge_case_shop()["grocery_orders"]
        if not basket
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_log_validation_handles_nulls_and_duplicate_ids(
    spark, tmp_path, target, hashes_collide
):
    # Synthetic rows: order 1 appears twice, order 2 has a null timestamp, and order 3 is missing.
    orders = [(1, at("08-01 10:00"), [1]), (1, at("08-01 12:00"), [1]), (2, None, [1])]
    originals = [
        event(7, 1, "deliver_order", "08-01 11:00"),
        event(7, 3, "", "08-01 11:00"),
        event(None, None, None, None, "08-01 11:00"),
    ]
    near_duplicates = [
        event(7, 1, "Deliver_order", "08-01 11:00"),
        event(None, 2, "deliver_order", "08-01 11:00"),
        event(2, None, "deliver_order", "08-01 11:00"),
    ]
    duplicates = [originals[-1], *((*row[:-1], at("08-02 09:00")) for row in originals)]
    tables = {
        "grocery_orders": orders,
        "user_actions": originals,
        "courier_actions": duplicates + originals + near_duplicates,
    }
    constant_hash_patch = mock.patch.object(
        F, "xxhash64", lambda *_: F.lit(0).cast("long")
    )
    with constant_hash_patch if hashes_collide else nullcontext():
        summary_df = quality.source_validation(
            spark, write_tables(tmp_path, tables), target
        )
    assert {
        name: (checked, failed) for name, checked, failed in collect_rows(summary_df)
    } == {
        "order_without_action": (3, 1),
        "empty_basket": (3, 0),
        "unknown_product": (3, 3),
        "bad_price": (0, 0),
        "user_action_orphan": (3, 2),
        "user_action_incomplete": (3, 1),
        "user_action_repeated": (3, 0),
        "courier_action_orphan": (10, 6),
        "courier_action_incomplete": (10, 5),
        "courier_action_repeated": (10, 4),
        "delivery_before_creation": (4, 2),
    }
    findings_df = open_stored_table(spark, target, "source_findings").read()
    duplicate_findings = findings_df.filter(
        "check_name = 'courier_action_repeated'"
    ).collect()
    counts_by_date = Counter(
        json.loads(row.record)["loaded_at"][:10] for row in duplicate_findings
    )
    assert counts_by_date == {"2022-08-01": 1, "2022-08-02": 3}


def test_late_cancellation_deletes_daily_revenue_row(spark, tmp_path):
    tables = build_small_shop()
    tables["user_actions"].append(
        event(9, 104, "cancel_order", "08-27 10:00", "10-02 10:00")
    )
    changelog_df = upkeep.incremental_revenue_refresh(
        spark, write_tables(tmp_path, tables)
    )
    (change,) = changelog_df.filter("load_month = '2022-10-01'").collect()
    assert (change.date, str(change.old_revenue), change[3]) == (
        parse_date("08-27"),
        "80.87",
        None,
    )


def test_refresh_completes_partially_loaded_month(
    spark, small_source, tmp_path, target
):
    tables = build_small_shop()
    job = upkeep.incremental_revenue_refresh
    tables["user_actions"] = [
        row for row in tables["user_actions"] if row[-1] < at("08-26 11:01")
    ]
    with interrupted_at_commit(2), pytest.raises(Interruption):
        job(spark, write_tables(tmp_path / "part", tables), target)
    assert_matches_sql(job(spark, small_source, target), job, small_source)


def test_user_dates_upsert_applies_incremental_loads(spark, tmp_path, target):
    tables = generate_edge_case_shop()
    for month in (8, 9, 10, 12):
        actions = [
            row
            for row in tables["user_actions"]
            if row[-1] < at(f"{month:02d}-11 00:30")
        ]
        source = write_tables(tmp_path / str(month), {"user_actions": actions})
        users_df = upkeep.user_dates_upsert(
            spark, source, target, built_on=parse_date("08-01")
        )
        expected = [
            (*row.values(),)[:-1]
            for row in get_expected_rows(upkeep.user_dates_upsert, source)
        ]
        assert_same_rows(collect_rows(users_df.drop("change_kind")), expected)


def test_rows_at_high_watermark_are_applied_exactly_once(spark, tmp_path, target):
    tables = build_small_shop()
    last_event = event(7, 119, "create_order", "09-09 00:00")
    assert last_event == max(tables["user_actions"], key=lambda row: row[-1])
    source = write_tables(tmp_path / "source", tables)
    tied = event(8, 104, "cancel_order", "09-09 00:00")
    later = event(8, 1, "look", "09-10 00:00")
    batches = [[], [last_event], [], [tied, later]]
    for part_number, rows in enumerate(batches, start=1):
        write_part(source, "user_actions", rows, part_number)
        job = upkeep.incremental_revenue_refresh
        assert_matches_sql(job(spark, source, target), job, source)
        users_df = upkeep.user_dates_upsert(
            spark, source, target, built_on=parse_date("08-01")
        )
        expected = [
            (*row.values(),)[:-1]
            for row in get_expected_rows(upkeep.user_dates_upsert, source)
        ]
        assert_same_rows(collect_rows(users_df.drop("change_kind")), expected)


def test_user_load_writes_only_changed_users_until_compaction(
    spark, small_source, target
):
    user_dates = UserDates(
        SourceTables(spark, small_source).user_actions, target, max_deltas=1
    )
    user_dates.advance(at("09-01 23:00"))
    base_files = list_data_files(target)
    user_dates.advance(at("09-02 09:00"))
    delta_df = spark.read.parquet(
        *(f"{target}/{path}" for path in list_data_files(target) - base_files)
    )
    assert base_files < list_data_files(target) and collect_rows(
        delta_df.select("user_id")
    ) == [(1,)]

    user_dates.advance(at("09-30 00:00"))
    reference_rows = get_expected_rows(upkeep.user_dates_upsert, small_source)
    expected = [(*row.values(),)[:-1] for row in reference_rows]
    assert_same_rows(collect_rows(user_dates.read().drop("change_kind")), expected)
    assert spark.read.parquet(target).count() == len(expected)


def test_cancellation_by_support_clears_first_payment_date(spark, tmp_path):
    tables = build_small_shop()
    tables["user_actions"].append(event(9, 119, "cancel_order", "10-02 10:00"))
    users_df = upkeep.user_dates_upsert(spark, write_tables(tmp_path, tables))
    assert sorted(collect_rows(users_df.filter("change_kind != 'unchanged'"))) == [
        (7, parse_date("09-09"), None, parse_date("09-09"), 1, "updated"),
        (9, parse_date("10-02"), None, parse_date("10-02"), 1, "inserted"),
    ]


def test_backfill_overwrites_only_partitions_in_range(spark, odd_source, target):
    with interrupted_at_commit(2), pytest.raises(Interruption):
        upkeep.daily_audience_backfill(spark, odd_source, target)
    old_files = list_data_files(f"{target}/daily_audience")
    days = upkeep.daily_audience_backfill(spark, odd_source, target).collect()
    rewritten = {
        path.parent.name
        for path in list_data_files(f"{target}/daily_audience") - old_files
    }
    assert rewritten == {f"date={day.date}" for day in days if day.backfilled} != set()


def test_journal_compaction_preserves_all_events(spark, target):
    journal = OrderJournal(spark, target, loads_per_folder=2)
    for load_id in (0, 1, 2, 2, 3, 4):
        events = [(1, at("08-01 10:00")), (load_id + 10, None)]
        events_df = spark.createDataFrame(events, "order_id bigint, time timestamp_ntz")
        affected_order_events = journal.record(
            events_df, f"load-{load_id}"
        ).events.collect()
        assert Counter(
            (row.order_id, row.is_new) for row in affected_order_events
        ) == Counter({(1, False): load_id, (1, True): 1, (load_id + 10, True): 1})
    assert len(StoredTable(spark, target).folders()) == 3
