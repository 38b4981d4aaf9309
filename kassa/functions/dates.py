"""Calendar parts and text forms of a transaction time, all in UTC.

Every function here gives the same answer in any session time zone: calendar
parts come from the instant's epoch value, never from the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000

# English weekday abbreviations, Sunday first (the order of dayofweek 1..7).
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
# English month abbreviations, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(_c(ts))


def from_epoch_millis(ms: Column | str) -> Column:
    """The instant ``ms`` milliseconds after 1970-01-01 UTC."""
    return F.timestamp_millis(_c(ms))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(MILLIS_PER_DAY * 1000)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts)).cast("int")


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts)).cast("int")


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def _seconds_of_day(ts: Column | str) -> Column:
    return F.pmod(F.floor(F.unix_micros(_c(ts)) / F.lit(1_000_000)), F.lit(86_400))


def _hms(ts: Column | str) -> Column:
    sod = _seconds_of_day(ts)
    return F.concat_ws(
        ":",
        _two(F.floor(sod / 3600)),
        _two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        _two(F.pmod(sod, F.lit(60))),
    )


def date_text(ts: Column | str) -> Column:
    """Readable UTC text such as ``Wed Jan 31 10:00:00 UTC 2024``."""
    d = utc_date(ts)
    weekday = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(d))
    month = F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(d))
    return F.concat_ws(
        " ",
        weekday,
        month,
        _two(F.dayofmonth(d)),
        _hms(ts),
        F.lit("UTC"),
        F.format_string("%04d", F.year(d)),
    )


def date_iso(ts: Column | str) -> Column:
    """ISO text in UTC with no fraction, such as ``2024-01-31T10:00:00``."""
    d = utc_date(ts)
    return F.concat(
        F.format_string("%04d", F.year(d)),
        F.lit("-"),
        _two(F.month(d)),
        F.lit("-"),
        _two(F.dayofmonth(d)),
        F.lit("T"),
        _hms(ts),
    )
