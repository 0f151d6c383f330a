"""Per-SKU measures from the store price list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.staging import stored


def sku_max_margin(stores: DataFrame) -> DataFrame:
    """Largest retail - purchase price of each SKU over all its price rows."""
    return (
        stores.where(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(
            F.max(F.col("sku_retail_price") - F.col("sku_purchase_price")).alias(
                "sku_max_margin"
            )
        )
    )


def sku_price_summary(sku: DataFrame, stores: DataFrame) -> DataFrame:
    """Per SKU with a group and a price row: its share of the group's price
    rows that name a store, its largest margin, and the extreme
    (retail - purchase) / retail rates over rows with a non-zero retail price.
    """
    retail = F.col("sku_retail_price")
    rate = F.when(retail != 0, (retail - F.col("sku_purchase_price")) / retail)
    per_sku = (
        sku.where(F.col("group_id").isNotNull())
        .select("sku_id", "sku_name", "group_id")
        .join(stores, "sku_id")
        .groupBy("sku_id", "sku_name", "group_id")
        .agg(
            F.count("transaction_store_id").alias("_store_rows"),
            F.max(retail - F.col("sku_purchase_price")).alias("sku_max_margin"),
            F.min(rate).alias("_min_margin_rate"),
            F.max(rate).alias("_max_margin_rate"),
        )
    )
    group_rows = F.sum("_store_rows").over(Window.partitionBy("group_id"))
    return per_sku.withColumn(
        "sku_group_share",
        F.when(group_rows != 0, F.col("_store_rows") / group_rows),
    )


def sku_group_share(sku: DataFrame, stores: DataFrame) -> DataFrame:
    """Each SKU's share of its group's price-list rows that name a store."""
    return sku_price_summary(sku, stores).select("sku_id", "group_id", "sku_group_share")


def sku_bought_together(checks: DataFrame) -> DataFrame:
    """Pairs of SKUs that share receipts, and how much more often than by chance.

    A receipt's SKUs form a set, which the catalogue bounds.  Pairs are counted
    together with each SKU paired with itself, which gives its own receipts.
    lift = baskets * all receipts / (baskets_a * baskets_b).
    """
    known = checks.where(F.col("transaction_id").isNotNull())
    baskets = known.groupBy("transaction_id").agg(F.sort_array(F.collect_set("sku_id")).alias("skus"))
    partners = F.slice("skus", F.col("at") + 1, F.size("skus"))
    pairs = stored(
        baskets.select("skus", F.posexplode("skus").alias("at", "sku_a")).select("sku_a", F.explode(partners).alias("sku_b"))
        .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("baskets")),
        "sku-pairs",
    )
    receipts = known.select("transaction_id").distinct().count()
    own = pairs.where("sku_a = sku_b")
    return (
        pairs.where("sku_a < sku_b")
        .join(own.select("sku_a", F.col("baskets").alias("baskets_a")), "sku_a")
        .join(own.select("sku_b", F.col("baskets").alias("baskets_b")), "sku_b")
        .select(
            "sku_a", "sku_b", "baskets", "baskets_a", "baskets_b",
            (F.col("baskets").cast("double") * receipts / F.col("baskets_a") / F.col("baskets_b")).alias("lift"),
        )
    )
