"""Exact global row numbers without a single-partition window.

`row_number() OVER (ORDER BY ...)` with no PARTITION BY moves every row into
one task.  Here the rows are range-partitioned on the sort key (Spark samples
the bounds), sorted within each partition and numbered in sort order; each
partition's offset is the row count of all partitions before it.  The offsets
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.

The rows are used twice, for counts and for numbering, and another run could
draw other range bounds.  So they are written to a shared folder with their
places, and both uses read exactly those; a lost executor changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import default_partitions
from tillroll.sources.staging import stored

_PID = "_rank_partition"
_POS = "_rank_position"
_OFF = "_rank_offset"
_TOTAL = "_rank_total"


def global_row_number(
    df: DataFrame,
    order: list[Column],
    name: str,
    total_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add `name` = 1-based position of each row in `order`.

    `order` must be a total order (end it with a unique key) so that the
    numbering, and any recomputation after a lost executor, is deterministic.
    If `total_name` is given, the row count of `df` is added under that name.
    """
    n = partitions or default_partitions(df.sparkSession)
    ranged = stored(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        # Ids increase in row order within a partition, from partition_id << 33.
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        ),
        "ranking",
    )
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rank_count"))
    every = Window.orderBy(_PID)
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("_rank_count").over(every.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFF),
        F.sum("_rank_count").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(_TOTAL),
    )
    out = ranged.join(F.broadcast(offsets), _PID).withColumn(
        name, F.col(_OFF) + F.col(_POS) + 1
    )
    if total_name:
        out = out.withColumnRenamed(_TOTAL, total_name)
    return out.drop(_PID, _POS, _OFF, _TOTAL)


def row_number_within(
    df: DataFrame, group: str, order: list[Column], name: str, total_name: str | None = None
) -> DataFrame:
    """Add `name` = 1-based position of each row among those of its `group`.

    For few groups of any size, such as months: a group is spread over tasks
    like all rows, and one row per group is broadcast.
    """
    numbered = global_row_number(df, [F.col(group).asc(), *order], name)
    size = total_name or _TOTAL
    groups = numbered.groupBy(group).agg(F.min(name).alias(_OFF), F.count(F.lit(1)).alias(size))
    out = numbered.join(F.broadcast(groups), group).withColumn(name, F.col(name) - F.col(_OFF) + 1).drop(_OFF)
    return out if total_name else out.drop(size)
