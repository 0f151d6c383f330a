"""Tasks of bounded size, whatever the data compress to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.session import default_partitions

ROWS_A_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """The number of partitions `spread` makes of `rows` rows; None if it leaves them as they are."""
    tasks = -(-rows // ROWS_A_TASK)
    return max(tasks, default_partitions(spark)) if tasks > spark.sparkContext.defaultParallelism else None


def spread(df: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """`df` partitioned by `keys`, so that a task gets about ROWS_A_TASK of its `rows` rows.

    Adaptive execution merges partitions by their compressed size.  Ids and times
    compress so well that a merged partition can hold many millions of rows, which a
    sort or an aggregate then keeps in memory.  A number of partitions that is given
    stays as it is; few rows are left to adaptive execution.
    """
    tasks = tasks_for(df.sparkSession, rows)
    return df.repartition(tasks, *keys) if tasks else df
