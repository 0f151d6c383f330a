"""Running counts and next-event lookups along a per-key timeline.

A plain window `PARTITION BY customer ORDER BY time` sends all of a customer's
rows to one task; a shared house card holding a large share of all receipts
then becomes one huge sort.  These helpers split each key's timeline by
calendar day: a window partitioned by (key, day) does the work inside each day,
and a small per-(key, day) summary, one row per key and day, stitches the days
together.  No task sees more than one key's single day of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = "_timeline_day"


def preceding_weight(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    tiebreak: list[str],
    weight: str,
    name: str,
    descending: bool = False,
) -> DataFrame:
    """Add `name` = sum of `weight` over rows of the same `keys` strictly
    before this row in the order (time_col, *tiebreak), ascending or
    descending.  Rows must be unique on keys + [time_col] + tiebreak.
    """

    def _dir(c):
        return F.col(c).desc() if descending else F.col(c).asc()

    dated = df.withColumn(_DAY, F.to_date(time_col))
    day_totals = dated.groupBy(*keys, _DAY).agg(F.sum(weight).alias("_day_weight"))
    before_day = Window.partitionBy(*keys).orderBy(_dir(_DAY)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    day_offsets = day_totals.select(
        *keys,
        _DAY,
        F.coalesce(F.sum("_day_weight").over(before_day), F.lit(0)).alias("_day_offset"),
    )
    within_day = Window.partitionBy(*keys, _DAY).orderBy(
        _dir(time_col), *[_dir(c) for c in tiebreak]
    ).rowsBetween(Window.unboundedPreceding, -1)
    joined = dated.join(day_offsets, [*keys, _DAY])
    before = F.col("_day_offset") + F.coalesce(F.sum(weight).over(within_day), F.lit(0))
    return joined.select(
        *[c for c in joined.columns if c not in (_DAY, "_day_offset")], before.alias(name)
    )


def timeline_position(df: DataFrame, keys: list[str], time_col: str, before: str, upto: str, day: str | None = None) -> DataFrame:
    """Add `before` = rows of the same `keys` strictly earlier than this
    row's time and `upto` = rows at or before it (ties share both values).

    With `day`, the row's calendar day is added under that name; the result is
    partitioned by `keys` and it, which an aggregate by both can use.

    Every row is kept.  Counts inside a day come from RANGE windows over
    (keys, day), which share one partitioning; earlier days add a per-day
    offset.
    """
    dated = df.withColumn(_DAY, F.to_date(time_col))
    day_totals = dated.groupBy(*keys, _DAY).agg(F.count(F.lit(1)).alias("_day_rows"))
    before_day = Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = day_totals.select(
        *keys, _DAY, F.coalesce(F.sum("_day_rows").over(before_day), F.lit(0)).alias("_day_offset")
    )
    in_day = Window.partitionBy(*keys, _DAY).orderBy(time_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_time = Window.partitionBy(*keys, _DAY, time_col)
    # Counted before the join, which needs no other order of the rows than the windows.
    counted = dated.select("*", F.count(F.lit(1)).over(in_day).alias("_upto"), F.count(F.lit(1)).over(same_time).alias("_same"))
    joined = counted.join(day_offsets, [*keys, _DAY])
    upto_col = F.col("_day_offset") + F.col("_upto")
    return joined.select(
        *df.columns,
        (upto_col - F.col("_same")).alias(before),
        upto_col.alias(upto),
        *([F.col(_DAY).alias(day)] if day else []),
    )


def next_later_time(df: DataFrame, keys: list[str], time_col: str, name: str) -> DataFrame:
    """(keys, time_col, name): for each distinct time of `keys` that has a
    strictly later one, `name` = the next later time.

    Inside a day the next time comes from `lead` over (keys, day); for the
    last time of a day it is the first time of the key's next day with
    purchases, read from a per-(keys, day) summary.  The two parts are
    unioned, so the large side is never joined back.
    """
    times = df.select(*keys, time_col).distinct().withColumn(_DAY, F.to_date(time_col))
    in_day = Window.partitionBy(*keys, _DAY).orderBy(time_col)
    within = times.select(*keys, time_col, F.lead(time_col).over(in_day).alias(name)).where(
        F.col(name).isNotNull()
    )
    days = times.groupBy(*keys, _DAY).agg(
        F.min(time_col).alias("_day_first"), F.max(time_col).alias("_day_last")
    )
    by_day = Window.partitionBy(*keys).orderBy(_DAY)
    across = days.select(
        *keys, F.col("_day_last").alias(time_col), F.lead("_day_first").over(by_day).alias(name)
    ).where(F.col(name).isNotNull())
    return within.unionByName(across)
