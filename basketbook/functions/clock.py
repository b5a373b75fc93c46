"""Date and time arithmetic on timezone-naive timestamps.

The tables store local times without a time zone. Built-ins such as `date_trunc` and
`unix_timestamp` convert these through the session time zone, which shifts values near
daylight-saving transitions. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketbook.functions.columns import ColumnOrName, to_column

_WEEKDAY_NAME_WIDTH = len("Wednesday")


def day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def midnight(date: ColumnOrName | dt.date) -> Column:
    """Return the start of the day as a `timestamp_ntz`."""
    return (F.lit(date) if isinstance(date, dt.date) else to_column(date)).cast(
        "timestamp_ntz"
    )


def week_start(date: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def weeks_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of weeks from `start` to `end`, both of which should be Mondays."""
    return (F.datediff(end, start) / 7).cast("int")


def weekday_number(date: ColumnOrName) -> Column:
    """Return the ISO weekday: 1 for Monday through 7 for Sunday."""
    return F.weekday(date) + 1


def weekday_name(date: ColumnOrName) -> Column:
    """Return the English weekday name, right-padded with spaces to the longest name's length."""
    return F.rpad(F.date_format(date, "EEEE"), _WEEKDAY_NAME_WIDTH, " ")


def hour_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole wall-clock hours since 1970-01-01 00:00."""
    return F.unix_date(day(timestamp)) * 24 + F.hour(timestamp)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert an `hour_number` value to the timestamp at the start of that hour."""
    return midnight(dt.date(1970, 1, 1)) + F.make_dt_interval(F.lit(0), epoch_hour)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, truncating fractional seconds."""
    return (to_column(end) - to_column(start)).cast("long")
