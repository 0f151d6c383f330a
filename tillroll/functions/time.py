"""Time differences on timestamp_ntz columns."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """Exact seconds from `start` to `end`, as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1e6


def days_between(start, end) -> Column:
    """Fractional days from `start` to `end` (seconds / 86400)."""
    return seconds_between(start, end) / 86400.0


def whole_days_between(start, end) -> Column:
    """Whole elapsed 24-hour days from `start` to `end`, truncated toward zero.

    23:00 to 01:00 the next day is 0 days; 1.5 days backwards is -1.
    """
    return F.timestamp_diff("DAY", _col(start), _col(end))


# Before any valid time, so that the packed key is never negative.
_EPOCH = datetime(1, 1, 1)
_ID_SPAN = Decimal(10**20)
_ID_TOP = Decimal(2**63 - 1)


def latest_then_lowest(ts, ident) -> Column:
    """An orderable decimal key: later `ts` first, then lower `ident`.

    max() of this key picks the latest time and, among rows at that time,
    the lowest id.  Keeping it one decimal(38,0) lets Spark aggregate it with
    a hash aggregate (a struct or string max falls back to sort-based
    aggregation).  lowest_id_of() recovers the id.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))
    return micros.cast("decimal(38,0)") * F.lit(_ID_SPAN) + (
        F.lit(_ID_TOP) - _col(ident).cast("decimal(38,0)")
    )


def lowest_id_of(key) -> Column:
    """The id packed into a latest_then_lowest() key."""
    return (F.lit(_ID_TOP) - _col(key) % F.lit(_ID_SPAN)).cast("bigint")
