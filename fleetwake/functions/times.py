"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.values import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def _seconds_to_micros(seconds: Column | int) -> Column:
    return F.lit(seconds).cast("long") * MICROS_PER_SECOND


def _floor_micros(ts: ColumnOrName, seconds: int) -> Column:
    return F.unix_micros(ts) - F.pmod(F.unix_micros(ts), _seconds_to_micros(seconds))


def time_slot(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned slot of length ``seconds`` that contains ``ts``."""
    return F.call_function(
        "div", _floor_micros(ts, seconds), _seconds_to_micros(seconds)
    )


def slot_start(slot: ColumnOrName, seconds: int) -> Column:
    """Return the start timestamp for a slot index from :func:`time_slot`."""
    return F.timestamp_micros(as_column(slot) * _seconds_to_micros(seconds))


def floor_time(ts: ColumnOrName, seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``seconds``."""
    return F.timestamp_micros(_floor_micros(ts, seconds))


def shift_time(ts: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + _seconds_to_micros(seconds))


def seconds_between(start_ts: ColumnOrName, end_ts: ColumnOrName) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / MICROS_PER_SECOND


def clock_phase(ts: ColumnOrName) -> Column:
    """Return the microsecond within the second.

    This phase is constant for a tracker, so it can be used to distinguish trackers.
    """
    return F.pmod(F.unix_micros(ts), _seconds_to_micros(1))


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(time_slot(ts, HOUR), F.lit(24))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(time_slot(ts, DAY).cast("int"))


def format_utc(ts: ColumnOrName) -> Column:
    """Format ``ts`` in UTC with second precision, e.g. ``2025-03-07T08:15:00``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ts = F.timestamp_add("SECOND", time_slot(ts, 1), epoch)
    return F.translate(utc_ts.cast("string"), " ", "T")


def midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal."""
    return F.lit(datetime.combine(day, time(), UTC))


def seconds_between_sql(start_ts: str, end_ts: str) -> str:
    """Build DuckDB SQL for :func:`seconds_between`."""
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) / 1e6)"
