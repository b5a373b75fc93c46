"""Configurable business rules for jobs, with their defaults."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketbook.functions.money import to_money

# The two action types used by the business logic. Both require an exact match.
CANCEL_ACTION = "cancel_order"
DELIVER_ACTION = "deliver_order"


@dataclass(frozen=True)
class TaxPolicy:
    """VAT rates as integer percentages. Catalogue prices already include VAT.

    The reduced rate applies to `reduced_names`, which defaults to the `reduced_vat_names` table.
    """

    reduced_rate: int = 10
    standard_rate: int = 20
    reduced_names: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Tariff:
    """Rates for daily fixed cost, order assembly, delivery pay and the daily courier bonus."""

    fixed_per_day: Decimal = Decimal(150_000)
    assembly_per_order: Decimal = Decimal(115)
    pay_per_delivery: Decimal = Decimal(150)
    bonus_per_day: Decimal = Decimal(500)


AUGUST_TARIFF = Tariff(
    fixed_per_day=Decimal(120_000),
    assembly_per_order=Decimal(140),
    pay_per_delivery=Decimal(150),
    bonus_per_day=Decimal(400),
)


@dataclass(frozen=True)
class CostPolicy:
    """The default tariff, overrides by month number, and the delivery threshold for a bonus."""

    usual: Tariff = Tariff()
    by_month: Mapping[int, Tariff] = field(default_factory=lambda: {8: AUGUST_TARIFF})
    bonus_deliveries: int = 5

    def __post_init__(self) -> None:
        if self.bonus_deliveries < 1:
            raise ValueError("a bonus must take at least one delivery")
        if not set(self.by_month) <= set(range(1, 13)):
            raise ValueError(f"months are numbered 1 to 12, got {list(self.by_month)}")

    def rate(self, field_name: str, date_col: str = "date") -> Column:
        """Return the value of the given `Tariff` field in effect on each row's date."""
        amount = to_money(F.lit(getattr(self.usual, field_name)))
        for month, tariff in self.by_month.items():
            override = to_money(F.lit(getattr(tariff, field_name)))
            amount = F.when(F.month(date_col) == month, override).otherwise(amount)
        return amount

    def earns_bonus(self) -> Column:
        """Return whether a courier's daily `deliveries` count meets the bonus threshold."""
        return F.col("deliveries") >= self.bonus_deliveries


@dataclass(frozen=True)
class TailPolicy:
    """Long-tail rule: group names with a revenue share below `min_share` percent under `label`."""

    min_share: Decimal = Decimal("0.5")
    label: str = "ДРУГОЕ"  # Russian for "other", as shown on the dashboard.


@dataclass(frozen=True)
class DateRange:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"the range from {self.start} to {self.end} holds no date")

    def holds(self, date: Column) -> Column:
        """Return whether `date` is within the range, or null if `date` is null."""
        return (date >= F.lit(self.start)) & (date < F.lit(self.end))

    def dates(self) -> list[dt.date]:
        """Return all dates in the range in ascending order."""
        return [
            self.start + dt.timedelta(days=n)
            for n in range((self.end - self.start).days)
        ]


# Two full weeks, so that every weekday is equally represented.
REPORTING_WEEKS = DateRange(dt.date(2022, 8, 26), dt.date(2022, 9, 9))
