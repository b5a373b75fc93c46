"""Predicates on the `action` column of the user and courier logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketbook.policy import CANCEL_ACTION, DELIVER_ACTION


def is_cancellation() -> Column:
    """Return whether a user action is a cancellation; false for a null action."""
    return F.col("action").eqNullSafe(CANCEL_ACTION)


def is_delivery() -> Column:
    """Return whether a courier action is a delivery; false for a null action."""
    return F.col("action").eqNullSafe(DELIVER_ACTION)
