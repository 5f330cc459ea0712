"""Time arithmetic on instants, independent of the session time zone.

The plant's reports are defined on UTC calendar days, hours and months.  Deriving
them from epoch seconds keeps results identical whatever
``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c) -> Column:
    """Whole epoch seconds of a timestamp (floor, so fractions are dropped)."""
    return F.unix_seconds(_col(c))


def whole_seconds(c) -> Column:
    """The timestamp with any fraction of a second removed; NULL stays NULL."""
    return F.timestamp_seconds(F.unix_seconds(_col(c)))


def elapsed_seconds(start, end) -> Column:
    """``end - start`` in whole seconds; NULL when either side is NULL."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    secs = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_of_day(c) -> Column:
    """UTC hour 0-23 of a timestamp."""
    secs = F.unix_seconds(_col(c))
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def utc_hour_start(c) -> Column:
    """The start of the UTC hour holding the timestamp."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def date_text(date_col) -> Column:
    """``yyyy-MM-dd`` text of a DateType column."""
    return F.date_format(_col(date_col), "yyyy-MM-dd")


def month_text(date_col) -> Column:
    """``yyyy-MM`` text of a DateType column."""
    return F.date_format(_col(date_col), "yyyy-MM")


def day_hour_text(date_col, hour_col) -> Column:
    """``yyyy-MM-dd_HH`` label of a day and an hour."""
    return F.concat(date_text(date_col), F.lit("_"), F.lpad(_col(hour_col).cast("string"), 2, "0"))
