"""Rows at given places of a global order, found without sorting.

A cut such as "the first tenth of all customers" needs one row, not a ranking.
Each pass counts the rows that may still hold a place in a histogram of at most
BUCKETS + 1 rows, and goes on with the bucket that holds it.  Passes only read;
no row moves to another task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

BUCKETS = 4096
# So many candidates are sorted on the driver.
FEW_ROWS = 10_000


def rows_at(df: DataFrame, order: list[Column], places: list[int]) -> list[tuple | None]:
    """The `order` values of the rows at `places`, counted from 1, in ascending order.

    `order` are numbers, never NULL; negate one to sort it descending.  Rows equal
    in all of them share their values.  A place below 1 gives None, one beyond the
    end the last row's values.

    `df` is read several times: pass a stored table.
    """
    names = [f"_{i}" for i in range(len(order))]
    rows = df.select(*[c.alias(n) for c, n in zip(order, names)])
    exact = [isinstance(f.dataType, IntegralType) for f in rows.schema]

    def search(rows: DataFrame, column: int, places: list[int]) -> list[tuple]:
        """`places`, which rise, among the candidates `rows`, equal in all columns before `column`."""
        name = names[column]
        count, low, high = rows.agg(F.count(F.lit(1)), F.min(name), F.max(name)).first()
        if count <= FEW_ROWS:
            sorted_rows = sorted(map(tuple, rows.collect()))
            return [sorted_rows[min(p, count) - 1] if count else None for p in places]
        if low == high:
            if column + 1 < len(names):
                return search(rows, column + 1, places)
            return [tuple(rows.first())] * len(places)
        # Rounding keeps the order of values, and the lowest and highest always part.
        value, least = F.col(name), F.lit(low)
        if exact[column]:
            value, least = value.cast("decimal(38,0)"), least.cast("decimal(38,0)")
        bucket = F.floor((value - least).cast("double") / float(high - low) * BUCKETS)
        parts = rows.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"), F.min(name).alias("low"), F.max(name).alias("high"))
        found, before = [], 0
        for part in parts.orderBy("b").collect():
            here = [min(p, count) - before for p in places if before < min(p, count) <= before + part.n]
            if here:
                found += search(rows.where(F.col(name).between(part.low, part.high)), column, here)
            before += part.n
        return found

    wanted = sorted({p for p in places if p > 0})
    at = dict(zip(wanted, search(rows, 0, wanted))) if wanted else {}
    return [at.get(p) for p in places]


def up_to(order: list[Column], row: tuple | None) -> Column:
    """Whether a row stands at or before `row`, one of `rows_at`, in `order`."""
    if row is None:
        return F.lit(False)
    before = [reduce(and_, [c == v for c, v in zip(order[:i], row)], order[i] < row[i]) for i in range(len(order))]
    same = reduce(and_, [c == v for c, v in zip(order, row)])
    return reduce(lambda a, b: a | b, before, same)
