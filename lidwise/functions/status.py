"""Chamber status predicates and the sort key for readings.

Readings are ordered by time, then status: null, negative, zero, positive and NaN. A *tick* encodes
that order as an integer sort key, with four ticks per microsecond. Active readings have odd ticks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lidwise.functions import ColumnOrName, as_column
from lidwise.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from lidwise.functions.numbers import floor_div


def has_key() -> Column:
    """Return whether the reading has the chamber id and timestamp required for ordering."""
    return F.expr("chamber_id IS NOT NULL AND reading_time IS NOT NULL")


def is_active(status: ColumnOrName = "chamber_status") -> Column:
    """Return whether the lid is known to be closed: any non-null, nonzero status, including NaN."""
    return F.coalesce(as_column(status) != 0, F.lit(False))


def is_not_idle(status: ColumnOrName = "chamber_status") -> Column:
    """Return the activity flag for extracted rows, which treats a null status as active."""
    return ~as_column(status).eqNullSafe(0.0)


def tick() -> Column:
    """Return the tick of a reading with a non-null timestamp.

    Converting the timestamp to a number is the most expensive per-row step. Making the tick
    non-nullable stops Catalyst from recomputing it for the null checks it infers from joins.
    """
    status_rank = F.expr(
        "CASE WHEN chamber_status > 0 THEN 3 WHEN chamber_status = 0 THEN 2"
        " WHEN chamber_status < 0 THEN 1 ELSE 0 END"
    )
    return F.coalesce(to_micros("reading_time") * 4 + status_rank, F.lit(0))


def tick_time(tick_col: str) -> Column:
    return from_micros(F.shiftright(tick_col, 2))


def tick_block(tick_col: str, width_seconds: int) -> Column:
    """Return the tick's time bucket, equivalent to ``time_block`` of its timestamp."""
    return F.coalesce(
        floor_div(tick_col, 4 * MICROS_PER_SECOND * width_seconds), F.lit(0)
    )
