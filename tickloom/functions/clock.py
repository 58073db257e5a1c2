"""UTC time arithmetic on epoch integers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def truncating_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards zero. Unlike ``/``, this is exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor))


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def ceil_to(value: Column, step: int) -> Column:
    """Round an integer up to a multiple of ``step``."""
    return value + F.pmod(-value, F.lit(step))


def floor_div(value: Column, step: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return truncating_div(floor_to(value, step), step)


def ceil_div(value: Column, step: int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return truncating_div(ceil_to(value, step), step)


def bucket_end(ts: Column | str, width_ms: int) -> Column:
    """Return the end of the bucket ``(end - width, end]`` that contains ``ts``."""
    return F.timestamp_micros(ceil_to(F.unix_micros(ts), width_ms * 1000))


def bucket_start(ts: Column | str, width_ms: int) -> Column:
    """Return the start of the bucket ``(start, start + width]`` that contains ``ts``."""
    return add_millis(bucket_end(ts, width_ms), -width_ms)


def period_start(ts: Column | str, period_ms: int) -> Column:
    """Truncate ``ts`` to the start of its minute, hour or other period ``[start, start + period)``."""
    return F.timestamp_millis(floor_to(F.unix_millis(ts), period_ms))


def add_millis(ts: Column | str, ms: Column | int) -> Column:
    """Add ``ms`` milliseconds to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(ms).cast("long") * 1000)


def epoch_day(ts: Column | str) -> Column:
    """Return days since the epoch, which is a cheaper grouping key than a date string."""
    return floor_div(F.unix_millis(ts), DAY_MS).cast("int")


def format_epoch_day(day: Column | str) -> Column:
    """Format an epoch day as ``YYYY-MM-DD``."""
    return F.date_from_unix_date(day).cast("string")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date as ``YYYY-MM-DD``."""
    return format_epoch_day(epoch_day(ts))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour as an integer from 0 to 23."""
    return F.pmod(floor_div(F.unix_millis(ts), HOUR_MS), F.lit(24)).cast("int")


def date_hour_partition_columns(ts: Column | str) -> dict[str, Column]:
    """Return the ``date`` and zero-padded ``hour`` partition columns for ``ts``."""
    return {
        "date": utc_date(ts),
        "hour": F.lpad(hour_of_day(ts).cast("string"), 2, "0"),
    }


def assume_utc(ts_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    since_epoch = ts_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))
