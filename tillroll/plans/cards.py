"""How loyalty cards are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import seconds_between

# For comparison: each receipt of a clashing pair, found by joining cards to themselves.
SHARED_CARDS = """
WITH r AS (SELECT DISTINCT ON (transaction_id) * FROM receipts),
c AS (
  SELECT DISTINCT a.transaction_id FROM r a JOIN r b
  ON a.customer_card_id = b.customer_card_id AND a.transaction_store_id <> b.transaction_store_id
  AND b.transaction_datetime BETWEEN a.transaction_datetime - INTERVAL 10 MINUTE AND a.transaction_datetime + INTERVAL 10 MINUTE
)
SELECT customer_card_id, count(*) AS receipts, count(c.transaction_id) AS clashing,
  count(DISTINCT transaction_store_id) AS stores, min(transaction_datetime) FILTER (c.transaction_id IS NOT NULL) AS first_clash
FROM r LEFT JOIN c USING (transaction_id) GROUP BY customer_card_id HAVING count(c.transaction_id) > 0
"""


def shared_cards(receipts: DataFrame, minutes: int = 10) -> DataFrame:
    """Cards with receipts in two stores at most `minutes` apart.

    Several people or the tills share such a card, and it distorts every customer
    measure.  Returns per card its receipts, how many of them clash, its stores and
    the first clash.  Copies of a receipt count once; one without a store clashes
    with nothing.

    Another store is near if the lowest or highest store within reach is not the
    receipt's own.  A card's timeline is cut into hours, and receipts near an edge
    are looked at from the next hour too, so a card with a third of all receipts is
    many small windows.
    """
    reach = minutes * 60
    hour = max(3600, reach)
    once = receipts.select("transaction_id", "customer_card_id", "transaction_store_id", "transaction_datetime").dropDuplicates(["transaction_id"])
    at = once.withColumn("_at", seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "transaction_datetime"))
    slot = lambda seconds: F.floor((F.col("_at") + seconds) / hour)
    seen = at.withColumn("_own", slot(0)).withColumn("_slot", F.explode(F.array_distinct(F.array(slot(-reach), slot(0), slot(reach)))))
    near = Window.partitionBy("customer_card_id", "_slot").orderBy("_at").rangeBetween(-reach, reach)
    store = F.col("transaction_store_id")
    clash = F.coalesce((F.min(store).over(near) != store) | (F.max(store).over(near) != store), F.lit(False))
    return (
        seen.withColumn("_clash", clash).where("_own = _slot")
        .groupBy("customer_card_id", "transaction_store_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("_clash").alias("clashing"), F.min(F.when(F.col("_clash"), F.col("transaction_datetime"))).alias("first"))
        .groupBy("customer_card_id")
        .agg(
            F.sum("n").alias("receipts"), F.sum("clashing").alias("clashing"),
            F.count("transaction_store_id").alias("stores"), F.min("first").alias("first_clash"),
        )
        .where("clashing > 0")
    )
