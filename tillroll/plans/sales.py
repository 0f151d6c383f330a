"""Sales figures over all receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import spread

# For comparison: every subtotal counted from the lines themselves.
SALES_REPORT = """
WITH r AS (SELECT DISTINCT ON (transaction_id) * FROM receipts),
l AS (
  SELECT date_trunc('month', transaction_datetime)::DATE AS month, transaction_store_id, group_id, c.*, customer_card_id
  FROM checks c LEFT JOIN r USING (transaction_id) LEFT JOIN sku USING (sku_id)
)
SELECT grouping(month) = 1 AS all_months, grouping(transaction_store_id) = 1 AS all_stores, grouping(group_id) = 1 AS all_groups,
  month, transaction_store_id, group_id, count(*) AS lines, count(DISTINCT transaction_id) AS receipts,
  count(DISTINCT customer_card_id) AS cards, sum(sku_summ) AS summ, sum(sku_summ_paid) AS summ_paid
FROM l GROUP BY CUBE (month, transaction_store_id, group_id)
"""

# Orders of month, store and group, and how many of the first keys a subtotal keeps:
# three sorts of a card's rows serve all kinds of subtotals.
CARD_ORDERS = [((0, 1, 2), (2, 1, 0)), ((1, 2, 0), (2, 1)), ((2, 0, 1), (2, 1))]


def sales_report(checks: DataFrame, receipts: DataFrame, sku: DataFrame) -> DataFrame:
    """Lines, receipts, cards and sums by month, store and product group, with all subtotals.

    Every line counts, also one whose receipt or SKU is unknown; what is unknown is
    NULL.  `all_months`, `all_stores` and `all_groups` tell a subtotal from that.
    Copies of a receipt count once.

    Lines are summed per receipt and group first.  One of a receipt's groups is marked,
    so the subtotals over groups count receipts by adding up marks.  Cards are counted
    in the same way: for each kind of subtotal, one row of every card in it is marked.
    So the subtotals are made from one row per month, store and group.
    """
    count = checks.count()
    total = lambda *names: [F.sum(c).alias(c) for c in names]
    sums = ["lines", "sku_summ", "sku_summ_paid"]
    parts = (
        spread(checks, count, "transaction_id").join(sku.select("sku_id", "group_id"), "sku_id", "left")
        .withColumn("lines", F.lit(1).cast("long")).groupBy("transaction_id", "group_id").agg(*total(*sums))
    )
    heads = receipts.dropDuplicates(["transaction_id"]).select(
        "transaction_id", F.trunc("transaction_datetime", "month").alias("month"), "transaction_store_id", "customer_card_id"
    )
    place = F.row_number().over(Window.partitionBy("transaction_id").orderBy("group_id"))
    keys = ["month", "transaction_store_id", "group_id"]
    by_card = (
        parts.join(heads, "transaction_id", "left").withColumn("first", (place == 1).cast("long"))
        .groupBy(*keys, "customer_card_id")
        .agg(*total(*sums), F.count(F.lit(1)).alias("parts"), F.sum("first").alias("first"))
    )
    # A card has at most one row per month, store and group here.
    marked = spread(by_card, count, "customer_card_id").withColumn("cards_0", F.col("customer_card_id").isNotNull().cast("long"))
    marks = {0: "cards_0"}
    for order, kept in CARD_ORDERS:
        for n in kept:
            # The bits of grouping_id() are set for the keys that a subtotal sums over.
            summed = sum(4 >> i for i in order[n:])
            marks[summed] = f"cards_{summed}"
            names = [keys[i] for i in order]
            one = F.row_number().over(Window.partitionBy("customer_card_id", *names[:n]).orderBy(*names[n:])) == 1
            marked = marked.withColumn(marks[summed], (one & F.col("customer_card_id").isNotNull()).cast("long"))
    cells = marked.groupBy(*keys).agg(*total(*sums, "parts", "first", *marks.values()))
    cards = F.coalesce(*[F.when(F.grouping_id() == summed, F.sum(name)) for summed, name in marks.items()])
    money = lambda c, name: F.sum(c).cast("decimal(38,10)").alias(name)
    return cells.cube(*keys).agg(
        *[(F.grouping(k) == 1).alias(name) for k, name in zip(keys, ("all_months", "all_stores", "all_groups"))],
        F.sum("lines").alias("lines"),
        F.when(F.grouping("group_id") == 1, F.sum("first")).otherwise(F.sum("parts")).alias("receipts"),
        cards.alias("cards"),
        money("sku_summ", "summ"), money("sku_summ_paid", "summ_paid"),
    ).select("all_months", "all_stores", "all_groups", *keys, "lines", "receipts", "cards", "summ", "summ_paid")
