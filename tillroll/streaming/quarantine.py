"""Check receipt lines as they arrive; hold back incomplete or orphan lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import REQUIRED, SCHEMAS
from tillroll.session import run_token
from tillroll.sources.tables import path_exists

LINE_COLUMNS = SCHEMAS["checks"].fieldNames()


def classify_lines(lines: DataFrame, receipts: DataFrame, sku: DataFrame) -> DataFrame:
    """Add `reason`: 'required' (a NULL field), 'unknown_sku' (SKU not in
    the catalogue) or 'no_receipt' (no receipt with its id), the first that
    applies; NULL for an accepted line.  Other columns stay.
    """
    known_sku = sku.select("sku_id").distinct().withColumn("_known_sku", F.lit(True))
    # Only the ids these lines name, so that a small batch doesn't shuffle all receipts.
    named = lines.select("transaction_id").distinct()
    receipt_ids = receipts.select("transaction_id").join(named, "transaction_id", "left_semi").distinct().withColumn("_has_receipt", F.lit(True))
    missing = None
    for c in REQUIRED["checks"]:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    joined = lines.join(known_sku, "sku_id", "left").join(receipt_ids, "transaction_id", "left")
    reason = (
        F.when(missing, "required")
        .when(F.col("_known_sku").isNull(), "unknown_sku")
        .when(F.col("_has_receipt").isNull(), "no_receipt")
    )
    return joined.select(*lines.columns, reason.alias("reason"))


class LineStore:
    """Accepted and quarantined receipt lines under one root folder.

    Every run writes its lines once, to lines/run=<token>, split into accepted
    and held ones.  Its last step is one ledger row, under ledger/batch=<batch>,
    that names the run: lines of a run without one don't count, so a run that was
    stopped has no effect.  A release tests all held lines again in a new run; its
    row ends the count of lines held by earlier runs.  A batch looks up and writes
    only its own row, however many came before.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _ledger(self, entry: str = "") -> DataFrame:
        path, schema = f"{self.root}/ledger{entry}", "run string, release boolean"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _read(self, accepted: bool, runs: DataFrame) -> DataFrame:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["checks"]) + ", reason string, held_for string"
        if not path_exists(self.spark, f"{self.root}/lines"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema + ", run string, accepted boolean").parquet(f"{self.root}/lines")
        return rows.where(F.col("accepted") == accepted).join(runs, "run", "left_semi").drop("run", "accepted")

    def _held(self) -> DataFrame:
        # Run names rise with time.
        released = self._ledger().where("release").agg(F.max("run")).first()[0]
        return self._read(False, self._ledger().where(F.col("run") >= (released or "")).select("run"))

    def accepted(self) -> DataFrame:
        return self._read(True, self._ledger().select("run")).select(LINE_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Lines held back, with the reason."""
        return self._held().select(*LINE_COLUMNS, "reason")

    def _commit(self, classified: DataFrame, batch: str | None = None) -> str:
        """Write a run's lines, then its ledger row; without a batch it is a release."""
        run = run_token()
        rows = classified.withColumn("accepted", F.col("reason").isNull())
        rows.write.partitionBy("accepted").parquet(f"{self.root}/lines/run={run}")
        row = self.spark.createDataFrame([(run, batch is None)], "run string, release boolean")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger/batch={batch or 'release-' + run}")
        return run

    def add(self, batch: str, lines: DataFrame, receipts: DataFrame, sku: DataFrame) -> bool:
        """Check and store a batch of new lines; False if it was stored before."""
        if self._ledger(f"/batch={batch}").first():
            return False
        found = classify_lines(lines.select(LINE_COLUMNS), receipts, sku)
        self._commit(found.withColumn("held_for", F.col("reason")), batch)
        return True

    def release(self, receipts: DataFrame, sku: DataFrame) -> DataFrame:
        """Check the held lines again and accept those that pass now.

        Returns, per reason for which lines were first held: held before,
        released and remaining.
        """
        run = self._commit(classify_lines(self._held().drop("reason"), receipts, sku))
        this = self._ledger(f"/batch=release-{run}").select("run")
        rows = self._read(True, this).unionByName(self._read(False, this))
        return rows.groupBy(F.col("held_for").alias("reason")).agg(
            F.count(F.lit(1)).alias("held"),
            F.count_if(F.col("reason").isNull()).alias("released"),
            F.count_if(F.col("reason").isNotNull()).alias("remaining"),
        )


def start_line_quarantine(
    lines_stream: DataFrame, receipts: DataFrame, sku: DataFrame, root: str, trigger: dict | None = None
):
    """Start the query that checks arriving lines into the LineStore at `root`.

    Each micro-batch is checked and written once; the store ignores one that is
    repeated after a stop.  Returns the StreamingQuery handle.
    """

    def store(batch: DataFrame, number: int) -> None:
        LineStore(batch.sparkSession, root).add(str(number), batch, receipts, sku)

    return (
        lines_stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True})).start()
    )
