"""Customer segments kept current while receipts and lines both arrive.

Receipts and lines are stored as they arrive, each by its own append-only file
sink, which commits every batch once.  Neither stream keeps state, so a line can
wait for its receipt, or a receipt for its lines, however long.  The customers
table is computed from all that has arrived (its rankings need every customer)
and written as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.dataset import Dataset
from tillroll.plans.customers import customers
from tillroll.schemas import SCHEMAS

ARRIVING = ("receipts", "checks")


def start_customer_streams(
    receipts_stream: DataFrame, lines_stream: DataFrame, root: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start the two queries that store receipts and lines under `root`; returns their handles."""
    return [
        stream.writeStream.format("parquet").option("path", f"{root}/{table}")
        .option("checkpointLocation", f"{root}/_checkpoints/{table}")
        .trigger(**(trigger or {"availableNow": True})).start()
        for table, stream in zip(ARRIVING, (receipts_stream, lines_stream))
    ]


def arrived_customers(ds: Dataset, root: str) -> DataFrame:
    """The customer view over the receipts and lines stored under `root`.

    A line counts once both it and its receipt have arrived; copies of a receipt
    count as one.  The other tables are those of `ds`.
    """
    stored = {t: ds.spark.read.schema(SCHEMAS[t]).parquet(f"{root}/{t}") for t in ARRIVING}
    return customers(ds.with_tables(**stored).lines, ds.as_of)
