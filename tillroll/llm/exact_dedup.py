"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import fresh_name, numbered, row_numbers, run_dir, stored, without_rows
from tillroll.session import default_partitions


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z lower-cased and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


class DigestIndex:
    """The digests of all texts kept so far, bucketed and sorted by digest.

    The index is a folder of Parquet files that outlives the session.  New
    entries are found with a sort-merge anti-join, for which only they are
    shuffled, and then appended.  `buckets` must be the same each time a folder
    is opened.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, doc_id BIGINT, row BIGINT, load STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.read.table(self.table)

    def add(self, rows: DataFrame, load: str) -> None:
        """Append the digests of `rows` (digest, doc_id, row) that are not indexed.

        Of rows with equal digests the one with the largest doc_id enters; a null
        doc_id is below all others.  Copies collapse before the shuffle.
        """
        order = F.coalesce("doc_id", F.lit(-(2**63)))
        first = rows.groupBy("digest").agg(F.max("doc_id").alias("doc_id"), F.max_by("row", order).alias("row"))
        new = first.join(self.entries().select("digest").hint("merge"), "digest", "left_anti")
        (
            new.select("digest", "doc_id", "row", F.lit(load).alias("load"))
            .repartition(self.buckets, "digest")
            .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
            .option("path", self.path).saveAsTable(self.table)
        )
        self.spark.catalog.refreshTable(self.table)


def exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, text: str = "text", doc_id: str = "doc_id", row: str | None = None
) -> DataFrame:
    """For every row of `docs`, which equal text stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Texts that `index` already holds are duplicates of their entry.  Of
    the others the row with the largest doc_id stays, and one of them where rows
    repeat a doc_id.  To that end the upper half of the ids is loaded first and
    the rest is deduplicated against it.

    Returns row (its number, that in the column `row` if given), doc_id, keep_id, group_size (equal texts in
    `docs`), kept and digest.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    index = index or DigestIndex(spark, run_dir(spark, "digest-index"), default_partitions(spark))
    load = uuid.uuid4().hex
    rows = stored(
        docs.select(
            row_numbers(row).alias("row"), F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
            F.unhex(F.sha2(lower_ascii(F.col(f"`{text}`")), 256)).alias("digest"),
        ),
        "digests",
    )
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = F.lit(None if low is None else (low + high) // 2).cast("long")
    newer = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    index.add(rows.where(newer), load)
    index.add(rows.where(~newer), load)

    # One row per digest, written so that the join below has two plain sides:
    # adaptive execution can then split a digest that many rows share.
    groups = stored(
        rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
        .join(index.entries().withColumnsRenamed({"doc_id": "keep_id", "row": "keep_row"}), "digest"),
        "digest-groups",
    )
    return rows.join(groups, "digest").select(
        "row", "doc_id", "keep_id", "group_size",
        ((F.col("load") == load) & (F.col("row") == F.col("keep_row"))).alias("kept"), "digest",
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`docs` with one row of each group of equal texts, columns unchanged."""
    row = fresh_name(docs, "_row")
    rows = numbered(docs, row, "digests")
    return without_rows(rows, row, exact_duplicates(rows, text=text, doc_id=doc_id, row=row).where("NOT kept"))
