"""Test the physical plan properties that let jobs scale to large tables."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from basketbook.business import BusinessDataset
from basketbook.drilldowns import couriers, users
from basketbook.operators import audience, costs
from basketbook.plans import (
    customers,
    dashboard,
    facts,
    finance,
    fulfilment,
    products,
    quality,
    steps,
    upkeep,
)
from basketbook.plans.audience import rolling_unit_economics
from tests.support import assert_matches_sql, settings

# Simulate large tables by disabling automatic broadcasts and shuffle partition coalescing.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Only the catalogue is small enough to broadcast.
CATALOGUE_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "50k"}
# With AQE enabled, shuffle reuse only appears in the plan after execution.
NO_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\(~?(\w+)", get_physical_plan(df))


def capture_write_plans(spark, job, source):
    """Run a job and return the concatenated physical plans of all DataFrames it writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    conf = CATALOGUE_BROADCAST_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(spark, conf), mock.patch.object(
        DataFrameWriter, "__init__", capture_plan
    ):
        job(spark, source)
    return "\n".join(plans)


def find_table_scans(table, plans):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plans)


@pytest.mark.parametrize(
    "job", [dashboard.running_unit_economics, dashboard.dashboard_refresh]
)
def test_log_is_scanned_twice_and_grouped_by_order_once(spark, sample_source, job):
    plans = capture_write_plans(spark, job, sample_source)
    assert len(find_table_scans("user_actions", plans)) == 2
    assert len(re.findall(r"keys=\[order_id#\d+L\], .*partial_count\(1\)", plans)) == 1


def test_refresh_scans_materialized_orders_only_for_days_user_days_and_paid_ids(
    spark, sample_source
):
    with settings(spark, NO_AQE_SETTINGS):
        plans = capture_write_plans(spark, dashboard.dashboard_refresh, sample_source)
    (orders_dir,) = set(
        re.findall(r"FileScan parquet \[order_id#.*/(scratch-\w+)/", plans)
    )
    assert len(re.findall(rf"FileScan .*/{orders_dir}/", plans)) == 3


def test_log_checks_reuse_log_and_order_shuffles(spark, sample_source):
    with settings(spark, NO_AQE_SETTINGS):
        plans = capture_write_plans(spark, quality.source_validation, sample_source)
    tables = ("user_actions", "courier_actions", "grocery_orders")
    assert [len(find_table_scans(table, plans)) for table in tables] == [3, 2, 3]


def test_validation_summary_does_not_rescan_logs(spark, small_source):
    files = quality.source_validation(spark, small_source).inputFiles()
    assert files and not [path for path in files if "_actions.parquet" in path]


def test_weekday_report_pushes_down_order_id_range(spark, sample_source):
    plans = capture_write_plans(spark, dashboard.weekday_unit_economics, sample_source)
    scans = find_table_scans("grocery_orders", plans) + find_table_scans(
        "user_actions", plans
    )
    assert scans and all(
        re.search(r"PushedFilters: .*LessThanOrEqual\(order_id", s) for s in scans
    )


def test_incremental_loads_broadcast_catalogue_but_not_orders(spark, small_source):
    plans = capture_write_plans(spark, upkeep.incremental_revenue_refresh, small_source)
    assert set(re.findall(r"BroadcastHashJoin \[~?(\w+)", plans)) == {"product_id"}


def test_incremental_loads_share_one_log_scan_and_aggregate_journal_once_each(
    spark, small_source
):
    plans = capture_write_plans(spark, upkeep.incremental_revenue_refresh, small_source)
    assert len(find_table_scans("user_actions", plans)) == 1
    # The small dataset has two monthly loads.
    assert len(re.findall(r"keys=\[order_id#\d+L\], .*partial_sum\(copies", plans)) == 2


def test_baskets_are_priced_and_taxed_before_any_shuffle(spark, sample_source):
    with settings(spark, CATALOGUE_BROADCAST_SETTINGS):
        daily_sales_df = costs.compute_daily_sales(
            BusinessDataset(spark, sample_source).taxed_book
        )
        assert sorted(get_shuffle_keys(daily_sales_df)) == [
            "date",
            "order_id",
            "order_id",
        ]


def test_revenue_prunes_log_scan_to_one_column(spark, sample_source):
    plan = get_physical_plan(steps.daily_revenue(spark, sample_source))
    assert "ReadSchema: struct<order_id:bigint>" in plan


def test_filters_are_pushed_down_to_file_scans(spark, sample_source):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        deliveries_plan = get_physical_plan(
            couriers.deliveries_in_period(spark, sample_source)
        )
        cancellations_plan = get_physical_plan(
            users.cancellation_log(spark, sample_source)
        )
    assert re.search(r"PushedFilters: \[.*\(action,deliver_order\)", deliveries_plan)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(time,2022-08-26", deliveries_plan
    )
    assert re.search(r"PushedFilters: \[.*\(action,cancel_order\)", cancellations_plan)


def test_distinct_user_counts_avoid_expand(spark, sample_source):
    assert "Expand" not in get_physical_plan(
        steps.daily_audience_measures(spark, sample_source)
    )


def test_first_actions_apply_window_group_limit_before_shuffle(spark, sample_source):
    counts_df = audience.count_daily_first_actions(
        BusinessDataset(spark, sample_source).user_actions
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(counts_df))


def test_profit_needs_no_broadcast_python_udf_or_nested_loop_join(spark, sample_source):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_physical_plan(steps.profit_and_margin(spark, sample_source))
    assert not re.search("Broadcast|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        facts.user_action_sequence,
        quality.double_submitted_orders,
        quality.source_validation,
        customers.user_rfm_scores,
        customers.revenue_concentration,
        products.catalogue_sales,
        fulfilment.open_orders_by_hour,
        finance.order_margin,
        rolling_unit_economics,
        couriers.delivery_runs,
    ],
)
def test_result_does_not_depend_on_partitioning(spark, odd_source, job):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_matches_sql(job(spark, odd_source), job, odd_source)
