"""Session settings the jobs rely on, and where jobs may write."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the plans are written against: adaptive execution re-plans joins
# from runtime sizes and splits skewed shuffle partitions (one shared card can
# carry a large share of all receipts); UTC keeps timestamp arithmetic on the
# wall clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

OUTPUT_DIR_CONF = "spark.tillroll.outputDir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write into.

    `spark.tillroll.outputDir` if set, else the cluster's checkpoint folder
    (`spark.checkpoint.dir`).  Both must name storage every executor can reach.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared output folder: set spark.checkpoint.dir or " + OUTPUT_DIR_CONF
        )
    return root.rstrip("/")


def run_token() -> str:
    """A sortable, unique name for one run's output folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of `job`."""
    return f"{shared_root(spark)}/tillroll/{job}/run-{run_token()}"


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
