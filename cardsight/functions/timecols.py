"""Time arithmetic on UTC instants, exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000
# A year is the fixed mean Gregorian year of 365.2425 days (31,556,952 s),
# not a calendar year.
MICROS_PER_YEAR = 31_556_952 * 1_000_000

# Text form of event times in messages and transaction ids.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def days_between(later, earlier) -> Column:
    """Signed, fractional days from `earlier` to `later` (86,400 s days)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_DAY))


def years_between(later, earlier) -> Column:
    """Signed, fractional years of 365.2425 days from `earlier` to `later`."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_YEAR))


def interval_days(later, earlier) -> Column:
    """Subtract two timestamps into an interval, then give its seconds / 86,400."""
    seconds = (_col(later) - _col(earlier)).cast("decimal(20,6)").cast("double")
    return seconds / F.lit(86_400.0)


def year_month(ts) -> Column:
    """Partition label: UTC year and unpadded month, e.g. '2024-7' (session zone UTC)."""
    return F.date_format(_col(ts), "yyyy-M")


def to_epoch_millis(ts) -> Column:
    """Timestamp to whole Unix milliseconds, dropping sub-millisecond digits."""
    return F.unix_millis(_col(ts))


def from_epoch_millis(ms) -> Column:
    """Unix milliseconds back to a timestamp floored to the whole second."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def timestamp_text(ts) -> Column:
    """Event time as 'yyyy-MM-dd HH:mm:ss' text in UTC."""
    return F.date_format(_col(ts), TIMESTAMP_TEXT_FORMAT)


def parse_timestamp_text(text) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read as UTC; null when it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(TIMESTAMP_TEXT_FORMAT))


def parse_card_expiry(text) -> Column:
    """'MM/yy' or 'M/yy' card expiry (trimmed) to midnight UTC on the first of that
    month in year 2000 + yy; null for anything else, months outside 1-12 included."""
    t = F.trim(_col(text))
    m = F.regexp_extract(t, r"^([0-9]{1,2})/([0-9]{2})$", 1)
    y = F.regexp_extract(t, r"^([0-9]{1,2})/([0-9]{2})$", 2)
    ok = (m != "") & (m.cast("int").between(1, 12))
    return F.when(ok, F.make_timestamp(
        F.lit(2000) + y.cast("int"), m.cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)")))
