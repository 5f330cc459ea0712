"""Parsing of the loosely formatted text some sources deliver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day, optionally padded, optionally followed by h:m:s and a fraction.
LOOSE_TIMESTAMP = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.\d+)?)?$"
# An optionally signed decimal number without exponent.
DECIMAL_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"

# Exact decimal type for sensor readings: 26 digits before the point and 12 after it.
READING_DECIMAL = "decimal(38,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_timestamp(c) -> Column:
    """Parse ``y-M-d[ H:m:s[.f]]`` text as a UTC instant, fraction dropped.

    A bare date means midnight.  Any other text, NULL, or an impossible date
    (such as ``0000-00-00``) gives NULL; nothing raises.  One pattern validates
    the text, one split yields its numeric fields.
    """
    text = _col(c)
    parts = F.split(text, r"[- :.]")

    def part(i: int) -> Column:
        return F.coalesce(F.get(parts, i).cast("int"), F.lit(0)) if i >= 3 else F.get(parts, i).cast("int")

    ts = F.try_make_timestamp(part(0), part(1), part(2), part(3), part(4), part(5), F.lit("UTC"))
    # make_timestamp would roll a 60th second into the next minute; it is not a valid time.
    return F.when(text.rlike(LOOSE_TIMESTAMP) & (part(5) < 60), ts)


def timestamp_text(ts_col) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text of an instant in UTC."""
    ts = _col(ts_col)
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    tod = F.pmod(secs, F.lit(86400))
    return F.when(ts.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d", F.date_format(day, "yyyy-MM-dd"),
        F.floor(tod / 3600).cast("int"), F.floor(F.pmod(tod, F.lit(3600)) / 60).cast("int"),
        F.pmod(tod, F.lit(60)).cast("int")))


def decimal_reading(c) -> Column:
    """Exact value of a measurement given as text, or NULL when it is not a
    decimal number once spaces are trimmed (NULL, empty, ``n/a``, ``-``...)."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast(READING_DECIMAL))


def double_reading(c) -> Column:
    """As :func:`decimal_reading`, as a double."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))


_SCIENTIFIC = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def plain_number_text(c) -> Column:
    """Text of a double in plain positional notation (never ``1.0E-4``).

    Spark's double-to-text gives the shortest digits that identify the value;
    moving the decimal point in text keeps that exactness, so parsing the result
    returns the same double.
    """
    text = _col(c).cast("string")
    sign = F.regexp_extract(text, _SCIENTIFIC, 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(text, _SCIENTIFIC, 2),
                                       F.regexp_extract(text, _SCIENTIFIC, 3)), "0+$", "")
    exp = F.regexp_extract(text, _SCIENTIFIC, 4).cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, F.rpad(digits, exp + 1, "0"))
    split = F.concat(sign, F.substring(digits, F.lit(1), exp + 1), F.lit("."),
                     F.substring(digits, exp + 2, F.lit(400)))
    positional = F.when(exp < 0, small).when(F.length(digits) <= exp + 1, whole).otherwise(split)
    return F.when(text.rlike(_SCIENTIFIC), positional).otherwise(text)
