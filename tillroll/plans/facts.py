"""Receipt lines (common data) and purchase history.

Join order keeps the one skewed join at receipt level: cards are first joined
to the known customers (card level, small keys), receipts to that mapping (the
shared house card is one hot key here, which adaptive execution splits), and
only then the receipt headers to their lines on transaction_id, an even key.
The catalogue, groups and the store price list are fixed-size tables that
Spark broadcasts when its size estimate is below the broadcast threshold and
joins by shuffle otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import spread

LINE_COLUMNS = [
    "customer_id",
    "transaction_id",
    "transaction_datetime",
    "transaction_store_id",
    "transaction_summ",
    "group_id",
    "group_name",
    "sku_summ_paid",
    "sku_summ",
    "sku_discount",
    "sku_id",
    "sku_retail_price",
    "sku_purchase_price",
    "sku_amount",
    "analysis_formation",
]

HISTORY_KEYS = ["customer_id", "transaction_id", "transaction_datetime", "group_id"]


def receipt_owners(ds, rows: int | None = None) -> DataFrame:
    """One row per distinct receipt whose card belongs to a known customer.

    Tasks are sized for `rows` rows, by default the receipts.  Callers that join
    lines give their number, so that both sides are partitioned alike.
    """
    customers = ds.personal_data.select("customer_id").distinct()
    card_owner = ds.cards.select("customer_card_id", "customer_id").join(
        customers, "customer_id"
    )
    receipts = ds.receipts.select(
        "transaction_id",
        "customer_card_id",
        "transaction_summ",
        "transaction_datetime",
        "transaction_store_id",
    )
    # Rows sharing a transaction_id are copies; keep one.  Copies are rare, so
    # looking for them where receipts meet their cards would only fill memory.
    # Doing it after the card join leaves the result hash-partitioned on
    # transaction_id, which the join to the lines reuses.
    owned = receipts.join(card_owner, "customer_card_id")
    return spread(owned, ds.receipts.count() if rows is None else rows, "transaction_id").dropDuplicates(["transaction_id"])


def _with_partners(ds, checks: DataFrame, prices: DataFrame, owners: DataFrame) -> DataFrame:
    """Receipt lines joined to their SKU, group, receipt and price rows."""
    return (
        checks.join(ds.sku.select("sku_id", "group_id"), "sku_id")
        .join(ds.groups_sku.select("group_id", "group_name"), "group_id")
        .join(owners, "transaction_id")
        .join(prices, ["sku_id", "transaction_store_id"])
    )


def common_data(ds, as_of: datetime, owners: DataFrame | None = None) -> DataFrame:
    """One row per receipt line with every partner present.

    `owners` may hold `receipt_owners(ds)`, stored, for callers that join many
    batches of lines to the same receipts or need the lines of few receipts.

    Repeated lines and repeated price rows each give their own rows; a line
    missing a receipt, card, customer, SKU, group or price drops out.
    """
    prices = ds.stores.select(
        "transaction_store_id", "sku_id", "sku_purchase_price", "sku_retail_price"
    )
    checks = ds.checks
    # Lines for stored receipts may be a stream, or join few receipts where they are.
    if owners is None:
        count = checks.count()
        checks, owners = spread(checks, count, "transaction_id"), receipt_owners(ds, count)
    lines = _with_partners(ds, checks, prices, owners)
    return lines.withColumn("analysis_formation", F.lit(as_of).cast("timestamp_ntz")).select(LINE_COLUMNS)


def _discount_rate() -> Column:
    """A line's discount / summ, if it is discounted."""
    discount, summ = F.col("sku_discount"), F.col("sku_summ")
    return F.when((discount > 0) & (summ != 0), discount / summ)


def _margin_rate() -> Column:
    """(retail - purchase) / retail of a line or price row."""
    retail = F.col("sku_retail_price")
    return F.when(retail != 0, (retail - F.col("sku_purchase_price")) / retail)


def history_detail(lines: DataFrame) -> DataFrame:
    """Purchase history with the partial aggregates later metrics need.

    One row per (customer, receipt, time, group).  Besides cost and amounts it
    carries the line-level pieces of the discount and margin measures, and what
    customers' averages need, so no later step joins receipts to lines again:

    - lines, transaction_summ, transaction_store_id: the number of lines, and the
      receipt's total and store;
    - cost_exact: exact decimal sum of amount x purchase price;
    - nonneg_lines / discounted_lines: lines with discount >= 0 / > 0;
    - min_rate: smallest discount / summ among discounted lines (summ != 0);
    - max_margin_rate / min_margin_rate: extreme (retail - purchase) / retail
      among lines with a non-zero retail price.
    """
    discount = F.col("sku_discount")
    return lines.groupBy(*HISTORY_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("transaction_summ").alias("transaction_summ"),
        F.max("transaction_store_id").alias("transaction_store_id"),
        F.sum(F.col("sku_amount") * F.col("sku_purchase_price")).alias("cost_exact"),
        F.sum("sku_summ").cast("decimal(38,10)").alias("group_summ"),
        F.sum("sku_summ_paid").cast("decimal(38,10)").alias("group_summ_paid"),
        F.count_if(discount >= 0).alias("nonneg_lines"),
        F.count_if(discount > 0).alias("discounted_lines"),
        F.min(_discount_rate()).alias("min_rate"),
        F.max(_margin_rate()).alias("max_margin_rate"),
        F.min(_margin_rate()).alias("min_margin_rate"),
    )


def offer_history(ds) -> DataFrame:
    """The purchase history as far as offers with a margin share of 0 or more read it.

    Rows and columns are those of `history_detail`, without costs, amounts and the
    smallest margin rate; `has_margin` says whether a purchase has a cost and an
    amount paid.  Rates are taken from the lines and from the price list before
    lines move to their receipts, so the amounts stay where they are.
    """
    checks = ds.checks.select(
        "transaction_id",
        "sku_id",
        F.signum("sku_discount").cast("int").alias("_sign"),
        _discount_rate().alias("_rate"),
        F.col("sku_amount").isNotNull().alias("_has_amount"),
        F.col("sku_summ_paid").isNotNull().alias("_has_paid"),
    )
    prices = ds.stores.select(
        "transaction_store_id", "sku_id", _margin_rate().alias("_margin_rate"), F.col("sku_purchase_price").isNotNull().alias("_has_price")
    )
    count = ds.checks.count()
    lines = _with_partners(ds, spread(checks, count, "transaction_id"), prices, receipt_owners(ds, count))
    return lines.groupBy(*HISTORY_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("transaction_summ").alias("transaction_summ"),
        F.max("transaction_store_id").alias("transaction_store_id"),
        F.count_if(F.col("_sign") >= 0).alias("nonneg_lines"),
        F.count_if(F.col("_sign") > 0).alias("discounted_lines"),
        F.min("_rate").alias("min_rate"),
        F.max("_margin_rate").alias("max_margin_rate"),
        (F.max(F.col("_has_amount") & F.col("_has_price")) & F.max("_has_paid")).alias("has_margin"),
    )


def purchase_history(history: DataFrame) -> DataFrame:
    """The purchase-history view: cost, amount and amount paid per purchase."""
    return history.select(
        *HISTORY_KEYS,
        F.col("cost_exact").cast("double").alias("group_cost"),
        "group_summ",
        "group_summ_paid",
    )


def summed_checks() -> Column:
    """The receipt total, once for each line of a history row, exact."""
    return F.col("transaction_summ") * F.col("lines").cast("decimal(12,0)")


DROP_REASONS = ["no_receipt", "no_card", "no_customer", "no_sku", "no_group", "no_price"]


def common_data_dropped(ds) -> DataFrame:
    """Count the receipt lines common data leaves out, by first missing partner."""
    customers = ds.personal_data.select("customer_id").distinct().withColumn(
        "_has_customer", F.lit(True)
    )
    card_owner = ds.cards.select("customer_card_id", "customer_id").withColumn(
        "_has_card", F.lit(True)
    ).join(customers, "customer_id", "left")
    receipts = (
        ds.receipts.select("transaction_id", "customer_card_id", "transaction_store_id")
        .dropDuplicates(["transaction_id"])
        .join(card_owner, "customer_card_id", "left")
        .select(
            "transaction_id",
            "transaction_store_id",
            F.lit(True).alias("_has_receipt"),
            "_has_card",
            "_has_customer",
        )
    )
    groups = ds.groups_sku.select("group_id").distinct().withColumn("_has_group", F.lit(True))
    sku = (
        ds.sku.select("sku_id", "group_id")
        .join(groups, "group_id", "left")
        .select("sku_id", F.lit(True).alias("_has_sku"), "_has_group")
    )
    prices = (
        ds.stores.select("transaction_store_id", "sku_id")
        .where(F.col("transaction_store_id").isNotNull() & F.col("sku_id").isNotNull())
        .distinct()
        .withColumn("_has_price", F.lit(True))
    )
    flagged = (
        ds.checks.select("transaction_id", "sku_id")
        .join(receipts, "transaction_id", "left")
        .join(sku, "sku_id", "left")
        .join(prices, ["sku_id", "transaction_store_id"], "left")
    )
    reason = F.when(F.col("_has_receipt").isNull(), "no_receipt")
    for name, flag in [
        ("no_card", "_has_card"),
        ("no_customer", "_has_customer"),
        ("no_sku", "_has_sku"),
        ("no_group", "_has_group"),
        ("no_price", "_has_price"),
    ]:
        reason = reason.when(F.col(flag).isNull(), name)
    return (
        flagged.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
