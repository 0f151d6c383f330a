"""Declared schemas of the eight input tables, in file column order."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(20, 10)
PRICE = DecimalType(22, 13)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "personal_data": _schema(
        ("customer_id", LongType()),
        ("customer_name", StringType()),
        ("customer_surname", StringType()),
        ("customer_primary_email", StringType()),
        ("customer_primary_phone", StringType()),
    ),
    "cards": _schema(("customer_card_id", LongType()), ("customer_id", LongType())),
    "groups_sku": _schema(("group_id", LongType()), ("group_name", StringType())),
    "sku": _schema(
        ("sku_id", LongType()), ("sku_name", StringType()), ("group_id", LongType())
    ),
    "stores": _schema(
        ("transaction_store_id", LongType()),
        ("sku_id", LongType()),
        ("sku_purchase_price", PRICE),
        ("sku_retail_price", PRICE),
    ),
    "receipts": _schema(
        ("transaction_id", LongType()),
        ("customer_card_id", LongType()),
        ("transaction_summ", MONEY),
        ("transaction_datetime", TimestampNTZType()),
        ("transaction_store_id", LongType()),
    ),
    "checks": _schema(
        ("transaction_id", LongType()),
        ("sku_id", LongType()),
        ("sku_amount", MONEY),
        ("sku_summ", MONEY),
        ("sku_summ_paid", MONEY),
        ("sku_discount", MONEY),
    ),
    "date_of_analysis_formation": _schema(("analysis_formation", TimestampNTZType())),
}

# Columns that may never be NULL, per table.
REQUIRED = {
    "personal_data": [
        "customer_id",
        "customer_name",
        "customer_surname",
        "customer_primary_email",
        "customer_primary_phone",
    ],
    "cards": ["customer_card_id", "customer_id"],
    "groups_sku": ["group_id", "group_name"],
    "sku": ["sku_id", "sku_name"],
    "stores": ["sku_purchase_price", "sku_retail_price"],
    "receipts": [
        "transaction_id",
        "customer_card_id",
        "transaction_summ",
        "transaction_datetime",
        "transaction_store_id",
    ],
    "checks": [
        "transaction_id",
        "sku_id",
        "sku_amount",
        "sku_summ",
        "sku_summ_paid",
        "sku_discount",
    ],
    "date_of_analysis_formation": [],
}

# Text columns limited to 255 characters.
MAX_TEXT_LENGTH = 255
BOUNDED_TEXT = {
    "personal_data": [
        "customer_name",
        "customer_surname",
        "customer_primary_email",
        "customer_primary_phone",
    ],
    "groups_sku": ["group_name"],
    "sku": ["sku_name"],
}

# Primary keys of the keyed tables.
PRIMARY_KEYS = {
    "personal_data": "customer_id",
    "cards": "customer_card_id",
    "groups_sku": "group_id",
    "sku": "sku_id",
    "receipts": "transaction_id",
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("cards", "customer_id", "personal_data", "customer_id"),
    ("sku", "group_id", "groups_sku", "group_id"),
    ("stores", "sku_id", "sku", "sku_id"),
    ("receipts", "customer_card_id", "cards", "customer_card_id"),
    ("checks", "sku_id", "sku", "sku_id"),
]
