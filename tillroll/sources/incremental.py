"""Append receipts and their lines batch by batch, exactly once.

Layout under `root`:

- receipts/attempt=<token>/ and checks/attempt=<token>/ hold each batch's
  appended rows, one folder per load attempt;
- _ledger/ holds one row per committed batch: its id, its attempt, and the first
  and last transaction_id among the receipts and among the lines it appended.

A batch's data becomes visible only when its ledger row is written, the last
step of a load.  A load stopped half-way leaves an attempt folder that no
ledger row names; readers ignore it and the batch is loaded again under a
new attempt.  A batch already in the ledger is skipped, so reruns add
nothing.  Receipt ids already stored, and repeats within a batch, are not
appended.  Lines may arrive after their receipt.  If a batch sends a stored
receipt again, its lines count as repeated as often as they are stored already;
only those beyond that are appended.

A batch is compared only with attempts whose ids overlap its own.  As tills number
receipts in order, those are few, however many batches are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import SCHEMAS
from tillroll.session import run_token
from tillroll.sources.staging import stored
from tillroll.sources.tables import path_exists

_SPAN = "struct<first: bigint, last: bigint>"
LEDGER_SCHEMA = f"batch_id string, attempt string, receipts {_SPAN}, checks {_SPAN}"


def _span(rows: DataFrame) -> Row:
    """The first and last transaction_id of `rows`; both None if there is none."""
    return rows.agg(F.min("transaction_id").alias("first"), F.max("transaction_id").alias("last")).first()


class ReceiptStore:
    """Stored receipts and lines under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def ledger(self) -> DataFrame:
        path = f"{self.root}/_ledger"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(path)

    def _read(self, table: str, entries: list[Row]) -> DataFrame:
        """What the batches of these ledger rows appended to `table`."""
        if not entries:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*[f"{self.root}/{table}/attempt={e.attempt}" for e in entries])

    def _overlapping(self, rows: DataFrame, table: str, entries: list[Row]) -> list[Row]:
        """Ledger rows of batches whose ids in `table` overlap those of `rows`."""
        ids = _span(rows) if entries else None
        if not ids or ids.first is None:
            return []
        # A ledger row written before spans were kept has none: its batch may hold any id.
        overlaps = lambda span: span is None or span.first is not None and span.first <= ids.last and ids.first <= span.last
        return [e for e in entries if overlaps(e[table])]

    def receipts(self) -> DataFrame:
        return self._read("receipts", self.ledger().collect())

    def lines(self) -> DataFrame:
        return self._read("checks", self.ledger().collect())

    def loaded_batches(self) -> set[str]:
        return {e.batch_id for e in self.ledger().collect()}

    def _append(self, table: str, attempt: str, rows: DataFrame) -> Column:
        """Write what `attempt` appends to `table`; returns the span of its ids,
        noted while writing, so that nothing is read again."""
        ids = Observation()
        ends = [F.min("transaction_id").alias("first"), F.max("transaction_id").alias("last")]
        rows.observe(ids, *ends).write.parquet(f"{self.root}/{table}/attempt={attempt}")
        return F.struct(*[F.lit(ids.get[end]).cast("bigint").alias(end) for end in ("first", "last")]).alias(table)

    def load_batch(self, batch_id: str, receipts: DataFrame, lines: DataFrame) -> bool:
        """Append one batch; False if it was loaded before (nothing changes)."""
        entries = self.ledger().collect()  # one row per batch: metadata, not data
        if any(e.batch_id == batch_id for e in entries):
            return False
        new_receipts = receipts.select(SCHEMAS["receipts"].fieldNames()).dropDuplicates(["transaction_id"])
        new_lines = lines.select(SCHEMAS["checks"].fieldNames())
        if near := self._overlapping(receipts, "receipts", entries):
            ids = receipts.select("transaction_id")
            resent = stored(self._read("receipts", near).select("transaction_id").join(ids, "transaction_id", "left_semi"), "resent-receipts")
            new_receipts = new_receipts.join(resent, "transaction_id", "left_anti")
            known = self._read("checks", self._overlapping(resent, "checks", entries)).join(resent, "transaction_id", "left_semi")
            late = new_lines.join(resent, "transaction_id", "left_semi").exceptAll(known)
            new_lines = new_lines.join(resent, "transaction_id", "left_anti").unionByName(late)
        attempt = run_token()
        spans = [self._append(table, attempt, rows) for table, rows in (("receipts", new_receipts), ("checks", new_lines))]
        entry = self.spark.range(0, 1, numPartitions=1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), *spans)
        entry.write.mode("append").parquet(f"{self.root}/_ledger")
        return True
