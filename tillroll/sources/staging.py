"""Intermediate tables in the shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import new_run_dir, shared_root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the cluster's shared folder.

    Only a single-process session without such a folder gets a temporary one;
    a cluster without it is an error.
    """
    try:
        shared_root(spark)
    except RuntimeError:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return new_run_dir(spark, job)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    Zstandard takes about a third less room than the default codec.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
