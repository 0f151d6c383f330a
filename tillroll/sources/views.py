"""Materialise the five analysis views as tables.

The lines are written first and read back, and every other view is computed
from that table: the receipts are joined once per refresh, and the written
table also cuts the plan's lineage.  It is bucketed by receipt, as the join leaves
it, so the purchase history is summed up where the lines are, whenever a view
reads it, and is neither shuffled nor stored beside its own view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators import tasks_for
from tillroll.plans.customers import customers
from tillroll.plans.facts import common_data, history_detail, purchase_history
from tillroll.plans.groups import periods_and_groups
from tillroll.sources.tables import bucketed_version, read_table, write_version

VIEWS = ("common_data", "purchase_history", "periods", "groups", "customers")


def refresh_views(ds, root: str) -> DataFrame:
    """Rebuild the five views as new table versions under `root`.

    Fails before writing anything if the analysis time is not valid.
    Returns (view_name, rows).
    """
    spark = ds.spark
    as_of = ds.as_of
    counts = []
    buckets = tasks_for(spark, ds.checks.count()) or spark.sparkContext.defaultParallelism
    with bucketed_version(common_data(ds, as_of), root, "common_data", "transaction_id", buckets) as lines:
        history = history_detail(lines)
        write_version(purchase_history(history), root, "purchase_history")
        periods, groups = periods_and_groups(history, as_of)
        write_version(periods, root, "periods")
        write_version(groups, root, "groups")
        write_version(customers(lines, as_of), root, "customers")
    for name in VIEWS:
        counts.append((name, read_table(spark, root, name).count()))
    return spark.createDataFrame(counts, "view_name string, rows bigint")
