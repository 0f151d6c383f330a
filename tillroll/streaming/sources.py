"""Streaming readers for the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream `<folder>/<table>.parquet`, one file or a folder in which files arrive.

    The declared schema is used, never inferred.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only if it is named by a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/[{table[0]}]{table[1:]}.parquet")
