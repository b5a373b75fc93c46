"""Test that totals reconcile across reports that aggregate the same amounts differently."""

from decimal import Decimal

import pytest

from basketbook.plans import dashboard, finance, products, profitability, revenue


@pytest.fixture(params=["sample_source", "odd_source"])
def run(request, spark):
    source = request.getfixturevalue(request.param)
    return lambda job: job(spark, source).collect()


def total(rows, column):
    return sum(row[column] or 0 for row in rows)


def test_paid_revenue_reconciles_across_reports(run):
    paid_revenue = run(dashboard.revenue_dynamics)[-1].total_revenue
    shares = run(dashboard.new_user_revenue_share)
    by_date_basis = run(revenue.revenue_by_clock)
    assert total(shares, "revenue") == paid_revenue
    assert total(run(dashboard.product_revenue_mix), "revenue") == paid_revenue
    assert total(run(products.catalogue_sales), "revenue") == paid_revenue
    assert {
        total(by_date_basis, column)
        for column in ("by_creation", "by_action", "by_delivery")
    } == {paid_revenue}
    for day in shares:
        if day.new_users_revenue_share is not None:
            total_share = day.new_users_revenue_share + day.old_users_revenue_share
            assert abs(total_share - 100) <= Decimal("0.01")


def test_profit_reconciles_with_its_components(run):
    latest = run(dashboard.gross_profit_all_days)[-1]
    assert (
        latest.total_gross_profit
        == latest.total_revenue - latest.total_tax - latest.total_costs
    )
    assert total(run(finance.daily_cost_breakdown), "costs") == latest.total_costs
    (vat_total,) = (row for row in run(finance.vat_by_rate) if row[:2] == (None, None))
    assert (vat_total.gross_revenue, vat_total.tax) == (
        latest.total_revenue,
        latest.total_tax,
    )
    months = run(profitability.break_even_orders)
    assert (
        total(months, "contribution") - total(months, "fixed_cost")
        == latest.total_gross_profit
    )
