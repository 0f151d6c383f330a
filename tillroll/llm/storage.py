"""Row numbers and column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.staging import run_dir, stored

__all__ = ["fresh_fields", "fresh_name", "numbered", "row_numbers", "run_dir", "stored", "without_rows"]


def fresh_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fresh_fields(df: DataFrame, fields: list[T.StructField]) -> list[T.StructField]:
    """`fields`, each under a name that no column of `df` has."""
    return [T.StructField(fresh_name(df, f.name), f.dataType) for f in fields]


def row_numbers(column: str | None = None) -> Column:
    """The numbers in `column`, or without one new numbers for rows about to be stored.

    A new number comes from the row's place in its scan partition.  Another scan
    of the same files may be split differently, as when an executor joins or is
    lost, so new numbers mean nothing outside the table they are stored in.
    """
    return F.monotonically_increasing_id() if column is None else F.col(f"`{column}`")


def numbered(df: DataFrame, name: str, job: str) -> DataFrame:
    """`df`, stored with a number for each row, so that repeated rows can be told apart.

    All reads of the result agree on the numbers, so it can be joined by them.
    """
    return stored(df.withColumn(name, row_numbers()), job)


def without_rows(df: DataFrame, name: str, dropped: DataFrame) -> DataFrame:
    """The rows of `df` whose number in column `name` is not in the column `row` of `dropped`, without the numbers."""
    return df.join(dropped.select(F.col("row").alias(name)), name, "left_anti").drop(name)
