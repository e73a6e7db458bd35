"""UTC date and time functions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from lakeweir.functions.columns import ColumnOrName, column

MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(_to_utc(dt))


def run_id(run_time: datetime) -> str:
    """Derive a deterministic run ID from the run time, so a restarted job gets the same ID."""
    return f"{_to_utc(run_time):%Y%m%dT%H%M%S}"


def parse(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z``, returning null if the date or time is invalid."""
    text = column(text)
    return when(~text.startswith("0000"), text.try_cast("timestamp"))


def add_interval(time: ColumnOrName, interval: timedelta) -> Column:
    return timestamp_micros(unix_micros(time) + interval // MICROSECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from start to end, rounded toward negative infinity."""
    return unix_seconds(_difference(start, end))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole milliseconds from start to end, rounded toward negative infinity."""
    return unix_millis(_difference(start, end))


def epoch_period(time: ColumnOrName, period: timedelta) -> Column:
    """Return the number of whole periods since the Unix epoch."""
    micros = unix_micros(time)
    period_micros = lit(period // MICROSECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def truncate_to_hour(time: ColumnOrName) -> Column:
    return timestamp_seconds(epoch_period(time, timedelta(hours=1)) * 3600)


def to_date(time: ColumnOrName) -> Column:
    return date_from_unix_date(epoch_period(time, timedelta(days=1)).cast("int"))


def format_month(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring_index(to_date(time).cast("string"), "-", 2)


def format_compact_date(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMdd``."""
    return replace(to_date(time).cast("string"), lit("-"))


def format_compact_time(time: ColumnOrName) -> Column:
    """Format a timestamp as ``HHmmss``."""
    return concat(*_time_parts(time))


def iso_millis(time: ColumnOrName) -> Column:
    """Text like ``2024-02-03T08:15:00.123Z``, cut to milliseconds."""
    time_of_day = concat_ws(":", *_time_parts(time))
    millis = _zero_pad(pmod(unix_millis(time), lit(1000)), 3)
    return concat(
        to_date(time).cast("string"), lit("T"), time_of_day, lit("."), millis, lit("Z")
    )


def _to_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def _difference(start: ColumnOrName, end: ColumnOrName) -> Column:
    return timestamp_micros(unix_micros(end) - unix_micros(start))


def _time_parts(time: ColumnOrName) -> list[Column]:
    second_of_day = pmod(unix_seconds(time), lit(86400))
    return [
        _zero_pad(part, 2)
        for part in (
            floor(second_of_day / 3600),
            floor(second_of_day / 60) % 60,
            second_of_day % 60,
        )
    ]


def _zero_pad(number: Column, digits: int) -> Column:
    return lpad(number.cast("string"), digits, "0")
