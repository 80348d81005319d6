"""Date and time helpers for wall-clock timestamps.

Audit timestamps are ``timestamp_ntz``. These helpers never use the session time zone, so results
are identical across clusters and hours skipped by daylight saving time need no special handling.
"""

import calendar
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_seconds,
    window,
)

from auditloom.functions import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def years_before(value: datetime, years: int = 1) -> datetime:
    """Subtract calendar years, clamping February 29 to February 28 in non-leap years."""
    year = value.year - years
    return value.replace(
        year=year, day=min(value.day, calendar.monthrange(year, value.month)[1])
    )


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(time), "month")


def day_label(time: ColumnOrName) -> Column:
    """Format the date as ``MM/dd/yy``, e.g. ``01/05/24``."""
    return date_format(day_of(time), "MM/dd/yy")


def slot_start(time: ColumnOrName, length: timedelta) -> Column:
    """Return the start of the timestamp's tumbling window, with ``length`` in whole seconds.

    Unlike ``date_trunc``, this is pure arithmetic with no calendar or time zone logic. As with any
    time window, Spark allows only one per projection and drops rows with a null timestamp.
    """
    return window(time, f"{int(length.total_seconds())} seconds")["start"]


def hour_bucket(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour using :func:`slot_start`."""
    return slot_start(time, timedelta(hours=1))


def to_epoch_hour(time: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch (negative before 1970)."""
    return floor(_to_epoch_seconds(time) / 3600)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert hours since the Unix epoch to a timestamp, inverting :func:`to_epoch_hour`."""
    return timestamp_add("HOUR", epoch_hour, timestamp_ntz_literal(_EPOCH))


def as_instant(time: ColumnOrName) -> Column:
    """Interpret a wall-clock time as UTC, at second precision. Watermarks accept only instants."""
    return timestamp_seconds(_to_epoch_seconds(time))


def as_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to its UTC wall-clock time, inverting :func:`as_instant`."""
    return timestamp_add("SECOND", unix_seconds(instant), timestamp_ntz_literal(_EPOCH))


def _to_epoch_seconds(time: ColumnOrName) -> Column:
    # Measure from year 1 first, because the cast would round pre-1970 timestamps up.
    since_year_one = (as_column(time) - timestamp_ntz_literal(datetime.min)).cast(
        "long"
    )
    return since_year_one - int((_EPOCH - datetime.min).total_seconds())
