"""Exact arithmetic on monetary amounts, with no floating-point conversions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketbook.functions.columns import ColumnOrName, to_column, coalesce_zero

MONEY_TYPE = "decimal(18,2)"
_OPERAND_TYPE = "decimal(31,2)"


def to_money(value: ColumnOrName) -> Column:
    """Cast a number to `MONEY_TYPE`, the type of all reported amounts."""
    return to_column(value).cast(MONEY_TYPE)


def total(value: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning null if all are null."""
    return to_money(F.sum(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning 0 if all are null."""
    return to_money(coalesce_zero(F.sum(value)))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, which Spark sums much faster than decimals."""
    return (to_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return to_money(to_column(cents).cast("decimal(18,0)") * F.lit(Decimal("0.01")))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and round to 2 places, half away from zero; null on null input or a zero divisor."""
    return _rounded_quotient(numerator, denominator, scale=1)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as a percentage of `whole`, rounded like `ratio`."""
    return _rounded_quotient(part, whole, scale=100)


def included_vat(price: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the VAT included in a gross price at `rate` percent, rounded to cents."""
    return ratio(to_column(price) * to_column(rate), to_column(rate) + 100)


def _rounded_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    # Decimal division rounds its result, and double rounding can push a value past a tie.
    # Integer division only truncates, so the third decimal place determines the rounding.
    divisor = to_column(denominator).cast(_OPERAND_TYPE)
    thousandths = F.call_function(
        "div",
        to_column(numerator).cast(_OPERAND_TYPE) * (1000 * scale),
        F.when(divisor != 0, divisor),
    )
    return to_money(
        F.round(thousandths.cast("decimal(19,0)") * F.lit(Decimal("0.001")), 2)
    )
