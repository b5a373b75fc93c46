"""Shared helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def coalesce_false(condition: ColumnOrName) -> Column:
    """Replace null with false."""
    return F.coalesce(condition, F.lit(False))


def known(*names: str) -> Column:
    """Return whether all named columns are non-null. Unlike `dropna`, supports filter pushdown."""
    condition = F.col(names[0]).isNotNull()
    for name in names[1:]:
        condition &= F.col(name).isNotNull()
    return condition
