"""Calendar and clock expressions that are UTC whatever the session time zone.

Day, hour and minute boundaries are computed from epoch microseconds, so the
results do not move when a session runs in another zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Zone-less ISO-8601 text with optional fraction of up to six digits.
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"


def utc(ts: str) -> _dt.datetime:
    """Parse ``'2018-01-01 00:00:00'`` as an aware UTC datetime (for literals)."""
    return _dt.datetime.fromisoformat(ts).replace(tzinfo=_dt.timezone.utc)


def ts_literal(ts: str) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock text."""
    return F.lit(utc(ts)).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def next_month(ts: Column) -> Column:
    """Start of the UTC calendar month after the one holding ``ts``."""
    first = F.add_months(F.trunc(utc_date(ts), "month"), 1)
    return F.timestamp_micros(F.unix_date(first).cast("long") * F.lit(MICROS_PER_DAY))


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def ceil_to(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned interval ``(t - seconds, t]`` holding ``ts``."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.ceil(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def parse_utc_text(text: Column) -> Column:
    """Read zone-less ISO-8601 text as a UTC instant; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(ISO_UTC_PATTERN))


def utc_text(ts: Column) -> Column:
    """Zone-less ISO-8601 UTC text with microseconds, e.g. ``2024-03-05T00:00:07.000000``."""
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    secs = F.floor(micros_of_day / F.lit(MICROS_PER_SECOND))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        day,
        (secs / 3600).cast("int"),
        F.pmod(secs / 60, F.lit(60)).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
        F.pmod(micros_of_day, F.lit(MICROS_PER_SECOND)).cast("int"),
    )
