"""Load-time rules as distributed checks that return the violating rows.

Each check reads a table once and reports (table_name, column_name, rule,
key_value, violations).  Key counts and reference checks aggregate before
they join, so a key held by many rows costs one row in the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import BOUNDED_TEXT, FOREIGN_KEYS, MAX_TEXT_LENGTH, PRIMARY_KEYS, REQUIRED, SCHEMAS

VIOLATION_SCHEMA = "table_name string, column_name string, rule string, key_value string, violations bigint"
VIOLATION_COLUMNS = ["table_name", "column_name", "rule", "key_value", "violations"]

# A name breaks the initial-capital rule when a lower-case letter starts a
# word (at the start or after any character that is not a letter or digit)
# or an upper-case letter follows a letter or digit.
NAME_CASE_PATTERN = r"(^|[^\p{L}\p{Nd}])\p{Ll}|[\p{L}\p{Nd}]\p{Lu}"
# E-mail address pattern, anchored at the true end of the string.
EMAIL_PATTERN = r"^[A-Za-z0-9._+%-]+@[A-Za-z0-9.-]+[.][A-Za-z]+\z"
# Phone: +7 and exactly ten ASCII digits.
PHONE_PATTERN = r"^\+7[0-9]{10}\z"


def _key_text(col: Column) -> Column:
    return col.cast("string")


def analysis_date_status(dates: DataFrame) -> DataFrame:
    """One row: rows, non_null, valid, as_of (the value when valid)."""
    value = F.col("analysis_formation")
    agg = dates.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("non_null"),
        F.max(value).alias("_value"),
    )
    valid = (F.col("rows") == 1) & (F.col("non_null") == 1)
    return agg.select(
        "rows", "non_null", valid.alias("valid"), F.when(valid, F.col("_value")).alias("as_of")
    )


def _violations(df: DataFrame, table: str, flags: list[tuple[str, str, Column]]) -> DataFrame:
    """Explode (column, rule) pairs whose condition holds, count per key."""
    key = SCHEMAS[table].fields[0].name
    hits = F.filter(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
                for c, r, cond in flags
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(_key_text(F.col(key)).alias("key_value"), F.explode(hits).alias("_hit"))
        .groupBy(F.col("_hit.column_name").alias("column_name"), F.col("_hit.rule").alias("rule"), "key_value")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(table).alias("table_name"), "column_name", "rule", "key_value", "violations")
    )


def required_flags(table: str) -> list[tuple[str, str, Column]]:
    flags = [(c, "required", F.col(c).isNull()) for c in REQUIRED[table]]
    flags += [
        (c, "too_long", F.length(F.col(c)) > MAX_TEXT_LENGTH) for c in BOUNDED_TEXT.get(table, [])
    ]
    return flags


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_required(ds) -> DataFrame:
    """NULLs in required columns and text over 255 characters, all tables."""
    frames = [
        _violations(ds.tables[t], t, required_flags(t))
        for t in SCHEMAS
        if required_flags(t)
    ]
    return _union(frames)


def check_primary_key(ds) -> DataFrame:
    """Key values that are NULL or held by two or more rows."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        counts = ds.tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("violations"))
        frames.append(
            counts.where(F.col(key).isNull() | (F.col("violations") > 1)).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.lit("primary_key").alias("rule"),
                _key_text(F.col(key)).alias("key_value"),
                "violations",
            )
        )
    return _union(frames)


def check_foreign_key(ds) -> DataFrame:
    """Non-NULL references with no parent row (valid or not)."""
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        counts = (
            ds.tables[child]
            .where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("violations"))
        )
        parents = ds.tables[parent].select(F.col(pcol).alias(col))
        frames.append(
            counts.join(parents, col, "left_anti").select(
                F.lit(child).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit("foreign_key").alias("rule"),
                _key_text(F.col(col)).alias("key_value"),
                "violations",
            )
        )
    return _union(frames)


def name_case_flags() -> list[tuple[str, str, Column]]:
    return [
        (c, "name_case", F.col(c).rlike(NAME_CASE_PATTERN))
        for c in ("customer_name", "customer_surname")
    ]


def email_flags() -> list[tuple[str, str, Column]]:
    c = "customer_primary_email"
    return [(c, "email", ~F.col(c).rlike(EMAIL_PATTERN))]


def phone_flags() -> list[tuple[str, str, Column]]:
    c = "customer_primary_phone"
    return [(c, "phone", ~F.col(c).rlike(PHONE_PATTERN))]


def check_name_case(ds) -> DataFrame:
    return _violations(ds.personal_data, "personal_data", name_case_flags())


def check_email(ds) -> DataFrame:
    return _violations(ds.personal_data, "personal_data", email_flags())


def check_phone(ds) -> DataFrame:
    return _violations(ds.personal_data, "personal_data", phone_flags())


def row_flags(table: str) -> list[tuple[str, str, Column]]:
    """Every row-level rule of `table` (NULL, length and format rules)."""
    flags = required_flags(table)
    if table == "personal_data":
        flags += name_case_flags() + email_flags() + phone_flags()
    return flags


def validate_dataset(ds) -> DataFrame:
    """All load-time rules over the eight tables, as one result.

    The row-level rules of each table run in one scan of it.
    """
    row_level = [_violations(ds.tables[t], t, row_flags(t)) for t in SCHEMAS if row_flags(t)]
    return _union(row_level + [check_primary_key(ds), check_foreign_key(ds)])


def check_analysis_date(ds) -> DataFrame:
    return analysis_date_status(ds.date_of_analysis_formation)


def check_price_duplicates(stores: DataFrame) -> DataFrame:
    """(store, SKU) pairs with two or more price rows."""
    return (
        stores.where(F.col("transaction_store_id").isNotNull() & F.col("sku_id").isNotNull())
        .groupBy("transaction_store_id", "sku_id")
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.count_distinct("sku_purchase_price", "sku_retail_price").alias("distinct_prices"),
        )
        .where(F.col("price_rows") > 1)
    )


def check_unmatched_lines(receipts: DataFrame, checks: DataFrame) -> DataFrame:
    """Receipt ids found only among the lines or only among the receipts."""
    line_counts = checks.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_lines"))
    receipt_ids = receipts.select("transaction_id").distinct().withColumn("_receipt", F.lit(True))
    both = line_counts.join(receipt_ids, "transaction_id", "full")
    return both.where(F.col("_lines").isNull() | F.col("_receipt").isNull()).select(
        "transaction_id",
        F.when(F.col("_receipt").isNull(), "line_without_receipt")
        .otherwise("receipt_without_lines")
        .alias("side"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def check_receipt_totals(receipts: DataFrame, checks: DataFrame) -> DataFrame:
    """Receipts whose total differs from the sum of their lines before discount.

    repeated_lines counts lines that repeat another one exactly, a frequent cause.
    Copies of a receipt count once; receipts without lines are left out.
    """
    distinct = checks.groupBy(*checks.columns).agg(F.sum("sku_summ").alias("_summ"), F.count(F.lit(1)).alias("_lines"))
    lines = distinct.groupBy("transaction_id").agg(
        F.sum("_summ").cast("decimal(38,10)").alias("lines_summ"),
        (F.sum("_lines") - F.count(F.lit(1))).alias("repeated_lines"),
    )
    totals = receipts.groupBy("transaction_id").agg(F.max("transaction_summ").alias("transaction_summ"))
    return (
        totals.join(lines, "transaction_id").where(F.col("transaction_summ") != F.col("lines_summ"))
        .select("transaction_id", "transaction_summ", "lines_summ", "repeated_lines")
    )
