"""Purchase history kept current while receipt lines arrive.

Each arriving line is joined to its static partners and stored as one
contribution row (the history keys and exact measures) by an append-only
file sink; no state store is needed.  The history is the sum of the stored
contributions per key, so it equals the batch history whatever the arrival
order, and a line is counted once because the sink commits each batch once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.facts import HISTORY_KEYS, common_data, purchase_history, receipt_owners
from tillroll.sources.staging import stored

CONTRIBUTION_SCHEMA = (
    "customer_id bigint, transaction_id bigint, transaction_datetime timestamp_ntz, group_id bigint, "
    "cost_exact decimal(38,18), sku_summ decimal(20,10), sku_summ_paid decimal(20,10)"
)


def line_contributions(ds, lines_stream: DataFrame, as_of: datetime) -> DataFrame:
    """Lines of the stream joined to the static tables, as common-data rows.

    Receipts are joined to their customers once, before the stream starts.
    """
    return common_data(ds.with_tables(checks=lines_stream), as_of, stored(receipt_owners(ds), "receipt-owners"))


def contribution_rows(lines: DataFrame) -> DataFrame:
    """The history keys and summable measures of each line."""
    return lines.select(
        *HISTORY_KEYS,
        (F.col("sku_amount") * F.col("sku_purchase_price")).alias("cost_exact"),
        "sku_summ",
        "sku_summ_paid",
    )


def read_contributions(spark: SparkSession, path: str) -> DataFrame:
    """The contributions stored so far; none before the first line has arrived."""
    return spark.read.schema(CONTRIBUTION_SCHEMA).parquet(path)


def history_from_contributions(contributions: DataFrame) -> DataFrame:
    """Fold stored contributions into the purchase-history view."""
    return purchase_history(
        contributions.groupBy(*HISTORY_KEYS).agg(
            F.sum("cost_exact").alias("cost_exact"),
            F.sum("sku_summ").cast("decimal(38,10)").alias("group_summ"),
            F.sum("sku_summ_paid").cast("decimal(38,10)").alias("group_summ_paid"),
        )
    )


def start_history_stream(ds, lines_stream: DataFrame, contributions_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the query that stores line contributions; returns its handle."""
    trigger = trigger or {"availableNow": True}
    rows = contribution_rows(line_contributions(ds, lines_stream, ds.as_of))
    return (
        rows.writeStream.format("parquet").option("path", contributions_path)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
