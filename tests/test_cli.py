import json
from decimal import Decimal

import pytest

from basketbook import CostPolicy, DateRange, Tariff, TaxPolicy
from basketbook.cli import parse_job_arguments, main
from basketbook.jobs import discover_jobs
from basketbook.plans import dashboard, finance, steps
from basketbook.sources.stored import StoredTable
from basketbook.streaming.economics import stream_daily_revenue
from basketbook.streaming.runner import TriggerConfig
from tests.support import parse_date


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("basketbook.cli.start_session", lambda name: spark)


def test_lists_all_jobs_with_descriptions(capsys):
    main([])
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in discover_jobs())


def test_parses_settings_into_typed_arguments():
    settings = {
        "period": {"end": "2022-09-02"},
        "tax": {"standard_rate": "22", "reduced_names": ["tea, green"]},
        "costs": {"by_month": {"12": {"bonus_per_day": "750.50"}}},
    }
    assert parse_job_arguments(dashboard.dashboard_refresh, settings) == {
        "period": DateRange(parse_date("08-26"), parse_date("09-02")),
        "tax": TaxPolicy(standard_rate=22, reduced_names=("tea, green",)),
        "costs": CostPolicy(by_month={12: Tariff(bonus_per_day=Decimal("750.50"))}),
    }
    rate_args = parse_job_arguments(
        finance.courier_tariff_scenarios, {"pay_rates": "100,200"}
    )
    assert rate_args == {"pay_rates": (100, 200)}
    assert parse_job_arguments(steps.order_items, {"keep_unknown": "false"}) == {
        "keep_unknown": False
    }
    trigger_args = parse_job_arguments(
        stream_daily_revenue, {"pace": {"files_per_batch": "3"}}
    )
    assert trigger_args == {"pace": TriggerConfig(files_per_batch=3)}


def test_runs_job_and_writes_result(spark, small_source, tmp_path, target, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"costs": {"usual": {"bonus_per_day": 600.25}}})
    )
    options = [
        "--settings",
        str(settings_path),
        "--set",
        "costs.by_month.8.bonus_per_day=1",
    ]
    main(["courier_bonus", small_source, "--target", target, *options])
    assert "600.25" in capsys.readouterr().out
    stored_rows = StoredTable(spark, f"{target}/courier_bonus").read().collect()
    assert dict(stored_rows) == {
        parse_date("08-31"): 1,
        parse_date("09-01"): Decimal("600.25"),
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["revenue"], "there is no job revenue"),
        (["revenue_dynamics"], "needs its source"),
        (["vat_by_rate", "shop", "--set", "tax.rate=5"], "reduced_rate, standard_rate"),
        (["vat_by_rate", "shop", "--set", "tax.reduced_rate=low"], "not a valid int"),
        (["vat_by_rate", "shop", "--set", "tax"], "NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
