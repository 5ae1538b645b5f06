"""UTC time arithmetic, independent of the session time zone. Durations are in microseconds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Length of the hour-aligned tumbling windows (slots) used to compare sensors.
SLOT = 10 * MINUTE


def resolve_now(now: Column | str | None) -> Column:
    """Return ``now``, or the current time as a literal so it stays consistent across queries."""
    return F.lit(datetime.now(timezone.utc) if now is None else now).cast("timestamp")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round down. The result is exact for every ``bigint``."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(ts: Column | str, duration: int) -> Column:
    """Return the number of whole periods from the Unix epoch to ``ts``."""
    return floor_div(F.unix_micros(ts), duration)


def period_start(ts: Column | str, duration: int) -> Column:
    """Round ``ts`` down to a multiple of ``duration``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(duration)))


def shifted(ts: Column | str, duration: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + duration)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def collect_nearby_days(df: DataFrame, ts: str, margin: int) -> set[int]:
    """Collect the distinct epoch days within ``margin`` of any row's ``ts``."""
    days = F.sequence(
        *(period_index(shifted(ts, offset), DAY) for offset in (-margin, margin))
    )
    return set(
        df.select(F.explode(days).alias("day")).agg(F.collect_set("day")).first()[0]
    )


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")


def minute_label(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyyMMddHHmm``.

    The first 8, 10 and 11 characters identify the day, hour and slot, respectively.
    """
    day = utc_day(ts)
    minute = F.pmod(period_index(ts, MINUTE), F.lit(24 * 60))
    date_digits = (
        F.year(day).cast("long") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    )
    time_digits = F.floor(minute / 60) * 100 + minute % 60
    return F.lpad((date_digits * 10_000 + time_digits).cast("string"), 12, "0")
