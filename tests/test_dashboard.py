"""Test the seven dashboard reports against hand-calculated values for the small shop dataset."""

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketbook import CostPolicy, DateRange, TailPolicy, Tariff, TaxPolicy
from basketbook.plans import dashboard, steps
from basketbook.sources.stored import StoredTable
from basketbook.sources.tables import SchemaError
from tests.odd_shop import generate_edge_case_shop
from tests.small_shop import event, build_small_shop
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    get_expected_rows,
    parse_table,
    parse_date,
    collect_rows,
    write_tables,
)

REPORTS = {
    dashboard.revenue_dynamics: "date",
    dashboard.daily_unit_economics: "date",
    dashboard.running_unit_economics: "date",
    dashboard.weekday_unit_economics: "weekday_number",
    dashboard.new_user_revenue_share: "date",
    dashboard.product_revenue_mix: "product_name",
    dashboard.gross_profit_statement: "date",
}


@pytest.fixture
def changed_shop(tmp_path):
    """Return a factory that writes the small shop with rows dropped from or added to one table."""

    def build_source(table, drop=lambda row: False, add=()):
        tables = build_small_shop()
        tables[table] = [row for row in tables[table] if not drop(row)] + list(add)
        return write_tables(tmp_path / "changed", tables)

    return build_source


def collect_by_date(report_df):
    return {row.date: row for row in report_df.collect()}


def test_revenue_dynamics(spark, small_source):
    assert collect_rows(dashboard.revenue_dynamics(spark, small_source)) == parse_table(
        """
        08-26 |  710.00 |  710.00 | null
        08-27 |   80.87 |  790.87 | -88.61
        08-31 | 1173.00 | 1963.87 | 1350.48
        09-01 |  490.00 | 2453.87 | -58.23
        09-02 |  600.00 | 3053.87 | 22.45
        09-08 |  300.00 | 3353.87 | -50.00
        09-09 |  135.00 | 3488.87 | -55.00
    """
    )


def test_daily_unit_economics(spark, small_source):
    assert collect_rows(
        dashboard.daily_unit_economics(spark, small_source)
    ) == parse_table(
        """
        08-26 | 236.67 | 710.00 | 710.00
        08-27 |  40.44 |  80.87 |  80.87
        08-31 | 391.00 | 391.00 | 195.50
        09-01 | 163.33 | 163.33 | 122.50
        09-02 | 300.00 | 300.00 | 300.00
        09-08 | 300.00 | 300.00 | 300.00
        09-09 | 135.00 | 135.00 | 135.00
    """
    )


def test_running_unit_economics_skips_days_without_new_payers(spark, small_source):
    assert collect_rows(
        dashboard.running_unit_economics(spark, small_source)
    ) == parse_table(
        """
        08-26 | 236.67 | 710.00 | 710.00
        08-31 | 470.75 | 627.67 | 269.00
        09-01 | 474.60 | 593.25 | 215.73
        09-02 | 495.50 | 594.60 | 228.69
        09-08 | 545.50 | 545.50 | 233.79
        09-09 | 486.86 | 486.86 | 227.20
    """
    )


def test_running_unit_economics_all_days(spark, small_source):
    assert collect_rows(
        dashboard.running_unit_economics_all_days(spark, small_source)
    ) == parse_table(
        """
        08-26 | 236.67 | 710.00 | 710.00
        08-27 | 263.62 | 790.87 | 395.44
        08-31 | 490.97 | 654.62 | 245.48
        09-01 | 490.77 | 613.47 | 204.49
        09-02 | 508.98 | 610.77 | 218.13
        09-08 | 558.98 | 558.98 | 223.59
        09-09 | 498.41 | 498.41 | 218.05
    """
    )


def test_weekday_unit_economics(spark, small_source):
    expected = parse_table("""
        Wednesday | 3 | 391.00 | 391.00 | 195.50
        Thursday  | 4 | 197.50 | 197.50 | 158.00
        Friday    | 5 | 436.67 | 655.00 | 436.67
        Saturday  | 6 |  40.44 |  80.87 |  80.87
    """)
    padded = [(name.ljust(9), *rest) for name, *rest in expected]
    assert collect_rows(dashboard.weekday_unit_economics(spark, small_source)) == padded


def test_new_user_revenue_share(spark, small_source):
    assert collect_rows(
        dashboard.new_user_revenue_share(spark, small_source)
    ) == parse_table(
        """
        08-26 |  710.00 | 710.00 | 100.00 | 0.00
        08-27 |   80.87 | null   | null   | null
        08-31 | 1173.00 | 358.00 | 30.52  | 69.48
        09-01 |  490.00 | 135.00 | 27.55  | 72.45
        09-02 |  600.00 | null   | null   | null
        09-08 |  300.00 | null   | null   | null
        09-09 |  135.00 | 135.00 | 100.00 | 0.00
    """
    )


def test_product_revenue_mix(spark, small_source):
    mix_df = dashboard.product_revenue_mix(
        spark, small_source, tail=TailPolicy(label="OTHER")
    )
    assert collect_rows(mix_df) == parse_table("""
        coffee | 2700.00 | 77.39
        milk   |  400.00 | 11.47
        bread  |  385.00 | 11.04
        OTHER  |    3.87 |  0.11
    """)


def test_gross_profit_statement(spark, small_source):
    days = parse_table("""
        08-26 |  710.00 | 120290.00 | 110.00 | -119690.00
        08-27 |   80.87 | 120290.00 |   7.42 | -120216.55
        08-31 | 1173.00 | 121990.00 | 175.04 | -120992.04
        09-01 |  490.00 | 151710.00 |  67.27 | -151287.27
        09-02 |  600.00 | 150565.00 | 100.00 | -150065.00
        09-09 |  135.00 | 150415.00 |  12.27 | -150292.27
    """)
    totals = parse_table("""
         710.00 | 120290.00 | 110.00 | -119690.00 |  -16857.75 | -16857.75
         790.87 | 240580.00 | 117.42 | -239906.55 | -148654.07 | -30334.51
        1963.87 | 362570.00 | 292.46 | -360898.59 |  -10314.75 | -18376.91
        2453.87 | 514280.00 | 359.73 | -512185.86 |  -30874.95 | -20872.58
        3053.87 | 664845.00 | 459.73 | -662250.86 |  -25010.83 | -21685.63
        3488.87 | 815260.00 | 522.00 | -812543.13 | -111327.61 | -23289.58
    """)
    statement_df = dashboard.gross_profit_statement(spark, small_source)
    assert collect_rows(statement_df) == [
        day + total for day, total in zip(days, totals)
    ]


def test_duplicate_create_event_makes_order_unpaid_but_not_cancelled(
    spark, changed_shop
):
    source = changed_shop(
        "user_actions", add=[event(1, 115, "create_order", "09-02 09:00")]
    )
    assert parse_date("09-02") not in collect_by_date(
        dashboard.revenue_dynamics(spark, source)
    )
    assert (
        steps.uncancelled_actions(spark, source).filter("order_id = 115").count() == 2
    )


def test_order_with_only_a_cancel_event_counts_as_paid(spark, changed_shop):
    source = changed_shop(
        "user_actions", drop=lambda row: row[1:3] == (102, "create_order")
    )
    assert (
        collect_by_date(dashboard.revenue_dynamics(spark, source))[
            parse_date("08-26")
        ].revenue
        == 790
    )


def test_cancellation_with_null_order_id_cancels_no_orders(
    spark, small_source, changed_shop
):
    source = changed_shop(
        "user_actions", add=[event(1, None, "cancel_order", "09-02 09:00")]
    )
    report = dashboard.running_unit_economics
    assert collect_rows(report(spark, source)) == collect_rows(
        report(spark, small_source)
    )


def test_order_without_actions_adds_trailing_null_row(
    spark, small_source, changed_shop
):
    source = changed_shop("grocery_orders", add=[(120, at("09-02 12:00"), [1])])
    before = collect_rows(dashboard.daily_unit_economics(spark, small_source))
    assert collect_rows(dashboard.daily_unit_economics(spark, source)) == [
        *before,
        (None,) * 4,
    ]


def test_null_basket_is_treated_as_empty(spark, small_source, changed_shop):
    source = changed_shop(
        "grocery_orders",
        drop=lambda row: row[0] == 117,
        add=[(117, at("09-02 11:00"), None)],
    )
    report = dashboard.daily_unit_economics
    assert collect_rows(report(spark, source)) == collect_rows(
        report(spark, small_source)
    )


def test_day_without_paid_orders_has_null_ratios(spark, changed_shop):
    source = changed_shop(
        "user_actions", add=[event(1, 104, "cancel_order", "08-27 09:10")]
    )
    day = collect_by_date(dashboard.daily_unit_economics(spark, source))[
        parse_date("08-27")
    ]
    assert day[1:] == (None, None, None)


def test_first_action_ties_are_broken_by_order_id(spark, changed_shop):
    tied_event = event(2, 105, "create_order", "08-26 11:00")
    source = changed_shop(
        "user_actions", drop=lambda row: row[1] == 105, add=[tied_event]
    )
    assert (
        collect_by_date(steps.first_action_payers(spark, source))[
            parse_date("08-26")
        ].first_action_payers
        == 1
    )


def test_no_bonus_below_delivery_threshold(spark, changed_shop):
    earlier_delivery = event(2, 110, "deliver_order", "08-31 23:59")
    source = changed_shop(
        "courier_actions", drop=lambda row: row[1] == 110, add=[earlier_delivery]
    )
    assert (
        collect_by_date(dashboard.gross_profit_statement(spark, source))[
            parse_date("09-01")
        ].costs
        == 151_060
    )


def test_revenue_change_is_null_after_zero_revenue(spark, changed_shop):
    source = changed_shop(
        "products", drop=lambda row: row[0] == 6, add=[(6, "coffee", Decimal(0))]
    )
    days = collect_by_date(dashboard.revenue_dynamics(spark, source))
    assert (
        days[parse_date("09-08")].revenue,
        days[parse_date("09-09")].revenue_change,
    ) == (0, None)


def test_reports_sort_null_dates_last_and_unpriced_products_first(spark, tmp_path):
    tables = build_small_shop()
    tables["products"].append((8, "sample", None))
    tables["grocery_orders"].append((120, None, [8]))
    tables["user_actions"].append(event(1, 120, "create_order", None, "09-09 10:00"))
    source = write_tables(tmp_path, tables)
    assert collect_rows(dashboard.revenue_dynamics(spark, source))[-1][0] is None
    assert collect_rows(dashboard.new_user_revenue_share(spark, source))[-1][0] is None
    assert collect_rows(dashboard.product_revenue_mix(spark, source))[0] == (
        "sample",
        None,
        None,
    )


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_export_preserves_edge_case_product_names(spark, odd_source, file_format):
    exported_df = dashboard.product_mix_export(
        spark, odd_source, file_format=file_format
    )
    assert_matches_sql(exported_df, dashboard.product_mix_export, odd_source)


def get_expected_metrics(source):
    return [
        (report.__name__, None if row[key] is None else str(row[key]), metric, value)
        for report, key in REPORTS.items()
        for row in get_expected_rows(report, source)
        for metric, value in row.items()
        if metric not in (key, "weekday")
    ]


def test_export_is_readable_as_single_csv_table_after_rerun(
    spark, odd_source, small_source, target
):
    dashboard.product_mix_export(spark, odd_source, target)
    exported_df = dashboard.product_mix_export(spark, small_source, target)
    csv_df = spark.read.csv(f"{target}/product_mix_export", header=True)
    assert csv_df.columns == exported_df.columns
    assert sorted(row[0] for row in csv_df.collect()) == sorted(
        row[0] for row in exported_df.collect()
    )


def test_refresh_matches_individual_reports_with_nulls_and_duplicate_ids(
    spark, tmp_path, target
):
    # Inject more bad data into the edge-case dataset: duplicate rows, an order with a null ID,
    # one day whose only sale is an unpriced product, and one whose only sale is an unknown product.
    tables = {
        name: [*rows, *rows[::3]] for name, rows in generate_edge_case_shop().items()
    }
    tables["grocery_orders"].append((None, None, [1, None]))
    tables["products"].append((90_001, "sample", None))
    for record_id, time in ((90_001, "03-01 10:00"), (90_002, "03-02 10:00")):
        tables["grocery_orders"].append((record_id, at(time), [record_id]))
        tables["user_actions"].append(event(record_id, record_id, "create_order", time))
    source = write_tables(tmp_path / "source", tables)
    dashboard.dashboard_refresh(spark, source, target)
    for report in REPORTS:
        published_df = StoredTable(spark, f"{target}/{report.__name__}").read()
        assert_same_rows(
            collect_rows(published_df), collect_rows(report(spark, source))
        )


def test_refresh_returns_no_rows_for_empty_sources(spark, empty_source):
    assert dashboard.dashboard_refresh(spark, empty_source).isEmpty()


def test_refresh_applies_custom_policies(spark, small_source):
    refreshed_df = dashboard.dashboard_refresh(
        spark,
        small_source,
        period=DateRange(parse_date("08-27"), parse_date("08-28")),
        tail=TailPolicy(Decimal(20), "rest"),
        tax=TaxPolicy(reduced_rate=0, standard_rate=25, reduced_names=("coffee",)),
        costs=CostPolicy(Tariff(1000, 10, 20, 300), by_month={}, bonus_deliveries=1),
    )
    metrics = {row[:3]: row.metric_value for row in refreshed_df.collect()}
    assert {
        key for report, key, _ in metrics if report == "weekday_unit_economics"
    } == {"6"}
    assert metrics["product_revenue_mix", "rest", "revenue"] == Decimal("788.87")
    assert metrics["gross_profit_statement", "2022-08-26", "tax"] == 22
    assert metrics["gross_profit_statement", "2022-08-26", "costs"] == 1330


@pytest.mark.parametrize(
    ("table", "columns", "complaint"),
    [
        ("courier_actions", {"courier_id": [1], "order_id": [1]}, "action is missing"),
        (
            "products",
            {"product_id": [1], "name": ["tea"], "price": [1.5]},
            "price is double",
        ),
    ],
)
def test_refresh_rejects_invalid_schema_before_writing(
    spark, tmp_path, target, table, columns, complaint
):
    source = write_tables(tmp_path / "source", build_small_shop())
    pq.write_table(pa.table(columns), f"{source}/{table}.parquet/part-000.parquet")
    with pytest.raises(SchemaError, match=complaint):
        dashboard.dashboard_refresh(spark, source, target)
    assert not os.path.exists(target)
