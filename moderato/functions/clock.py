"""Timestamp arithmetic in epoch microseconds, so results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    greatest,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3600

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def seconds_to_micros(seconds: float) -> int:
    return round(seconds * MICROS_PER_SECOND)


def micros_to_datetime(epoch_micros: int | None) -> datetime | None:
    """Convert a collected `unix_micros` value to a UTC datetime."""
    return (
        None if epoch_micros is None else _EPOCH + timedelta(microseconds=epoch_micros)
    )


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime | None) -> Column:
    """Build a timestamp literal from a datetime."""
    return lit(dt and to_utc(dt)).cast("timestamp")


def add_seconds(ts: Column | str, seconds: float) -> Column:
    return timestamp_micros(unix_micros(ts) + seconds_to_micros(seconds))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def floor_to(ts: Column | str, step_s: float) -> Column:
    """The last multiple of the step that is not after `ts`."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(seconds_to_micros(step_s)))
    )


def ceil_to(ts: Column | str, step_s: float) -> Column:
    """The first multiple of the step that is not before `ts`."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(
        epoch_micros + pmod(-epoch_micros, lit(seconds_to_micros(step_s)))
    )


def next_step_boundary(ts: Column | str, step_s: float) -> Column:
    """The first multiple of the step that is strictly after `ts`."""
    return add_seconds(floor_to(ts, step_s), step_s)


def clamp_after_epoch(ts: Column | str) -> Column:
    """Clamp `ts` to at least 1 s after the epoch. A watermark starts at the epoch and would drop earlier rows."""
    return greatest(ts, timestamp_seconds(lit(1)))


def in_trailing_window(ts: Column, range_s: float, as_of: datetime | None) -> Column:
    """Check whether `ts` is in (as_of - range_s, as_of]. Both bounds are constant-folded for predicate pushdown."""
    return (ts > add_seconds(timestamp_literal(as_of), -range_s)) & (
        ts <= timestamp_literal(as_of)
    )


def format_utc(ts: Column | str) -> Column:
    """Format as ISO 8601 in UTC with microseconds and no zone suffix, e.g. 2025-03-01T20:00:05.120000."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    # date_format would interpret the value in the session time zone, where it may fall in a DST gap.
    json_array = to_json(
        array(utc_ntz), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return btrim(json_array, lit('["]'))
