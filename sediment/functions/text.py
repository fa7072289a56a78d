"""Column expressions for typing landed text.

Landed values are text exactly as the source wrote them. Typing is strict:
a value either matches the pattern of its type or becomes NULL, so a bad
field never fails a job and never turns into a different number. All of these
are built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign and digits only: ' 2', '2.0' and 'n/a' are not integers.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Plain decimal text such as '59.98', '0.0', '7' or '.5'; no exponent, no words.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# 'YYYY-MM-DD HH:MM:SS', optionally with a fraction, or with 'T' for the space.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
SHA256_HEX = r"^[0-9a-f]{64}\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; any other text, spaces included, is kept."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def int_from_text(c: Column | str) -> Column:
    """INT from an optional sign and digits within range, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(T.IntegerType()))


def double_from_text(c: Column | str) -> Column:
    """DOUBLE from plain decimal text, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(T.DoubleType()))


def timestamp_from_text(c: Column | str) -> Column:
    """UTC timestamp from 'YYYY-MM-DD HH:MM:SS[.f]' (or 'T' for the space), else NULL.

    Impossible dates such as '0000-00-00 00:00:00' do not parse either.
    """
    c = col_of(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast(T.TimestampType()))


def type_text(c: Column | str, kind: str) -> Column:
    """Type one landed value by its contract kind (blank text is NULL first)."""
    c = blank_to_null(c)
    if kind == "string":
        return c
    if kind == "id":
        return F.when(c.rlike(INTEGER_TEXT), c.try_cast(T.LongType()))
    if kind == "int":
        return F.when(c.rlike(INTEGER_TEXT), c.try_cast(T.IntegerType()))
    if kind == "float":
        return double_from_text(c)
    if kind == "timestamp":
        return timestamp_from_text(c)
    raise ValueError(f"unknown column kind {kind!r}")


def sha256_hex(c: Column | str) -> Column:
    """Unsalted lower-case SHA-256 hex of the UTF-8 text; blank and NULL stay NULL."""
    c = blank_to_null(c)
    return F.sha2(c.cast("string"), 256)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(col_of(c))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact minutes from one timestamp to another, as a double."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(60_000_000.0)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero, as reports quote figures (not banker's rounding)."""
    return F.round(col_of(c).cast("decimal(38,10)"), digits).cast("double")


def at_time_of_day(day: Column | str, hhmm: str) -> Column:
    """The UTC instant of a clock time on a date."""
    h, m = (int(x) for x in hhmm.split(":"))
    d = col_of(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(h), F.lit(m), F.lit(0))
