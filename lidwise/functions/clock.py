"""Arithmetic on logger timestamps (``timestamp_ntz``).

``timestampdiff``, ``date_trunc`` and ``date_format`` convert these using the session time zone,
which shifts timestamps that fall in a daylight-saving gap. This module uses intervals instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lidwise.functions import ColumnOrName, as_column
from lidwise.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400


def clock_time(text: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def seconds(num_seconds: float) -> Column:
    """Return an interval literal to add to or subtract from a timestamp."""
    if num_seconds < 0:
        raise ValueError(f"A length of time cannot be negative: {num_seconds}")
    return F.expr(f"INTERVAL '{num_seconds:.6f}' SECOND")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.call_function("div", as_column(end) - as_column(start), seconds(1e-6))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def to_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(clock_time("1970-01-01"), timestamp)


def from_micros(micros: ColumnOrName) -> Column:
    return clock_time("1970-01-01") + seconds(1e-6) * as_column(micros)


def time_block(timestamp: ColumnOrName, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor_div(to_micros(timestamp), width_seconds * MICROS_PER_SECOND)


def block_start(block: ColumnOrName, width_seconds: int) -> Column:
    return from_micros(as_column(block) * (width_seconds * MICROS_PER_SECOND))


def floor_time(timestamp: ColumnOrName, width_seconds: int) -> Column:
    return block_start(time_block(timestamp, width_seconds), width_seconds)


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the whole-second boundaries crossed, e.g. 2 from 0.9 s to 2.1 s."""
    return time_block(end, 1) - time_block(start, 1)


def calendar_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(calendar_date(timestamp), "month")
