"""Small random retail tables crowded with edge cases, written as Parquet.

All rows are invented for the tests.  They include repeated rows and keys,
orphan references, NULL stores and groups, duplicate and zero prices,
receipts at the same second and across midnight, purchases after the
analysis time, negative and zero discounts, zero amounts and discounts that
land exactly on half a percent.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq

AS_OF = datetime(2022, 3, 15, 12, 0, 0)

ARROW = {
    "personal_data": pa.schema([("customer_id", pa.int64()), ("customer_name", pa.string()), ("customer_surname", pa.string()),
                                ("customer_primary_email", pa.string()), ("customer_primary_phone", pa.string())]),
    "cards": pa.schema([("customer_card_id", pa.int64()), ("customer_id", pa.int64())]),
    "groups_sku": pa.schema([("group_id", pa.int64()), ("group_name", pa.string())]),
    "sku": pa.schema([("sku_id", pa.int64()), ("sku_name", pa.string()), ("group_id", pa.int64())]),
    "stores": pa.schema([("transaction_store_id", pa.int64()), ("sku_id", pa.int64()),
                         ("sku_purchase_price", pa.decimal128(22, 13)), ("sku_retail_price", pa.decimal128(22, 13))]),
    "receipts": pa.schema([("transaction_id", pa.int64()), ("customer_card_id", pa.int64()), ("transaction_summ", pa.decimal128(20, 10)),
                           ("transaction_datetime", pa.timestamp("us")), ("transaction_store_id", pa.int64())]),
    "checks": pa.schema([("transaction_id", pa.int64()), ("sku_id", pa.int64()), ("sku_amount", pa.decimal128(20, 10)),
                         ("sku_summ", pa.decimal128(20, 10)), ("sku_summ_paid", pa.decimal128(20, 10)), ("sku_discount", pa.decimal128(20, 10))]),
    "date_of_analysis_formation": pa.schema([("analysis_formation", pa.timestamp("us"))]),
}


def q(x, places):
    return D(x).quantize(D(1).scaleb(-places))


def generate(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    people = [(i, f"Name{i}", f"Surname{i}", f"p{i}@example.com", f"+7{i:010d}") for i in range(1, 26)]
    people += [people[3], (5, "Name5", "Surname5", "other@example.com", "+70000000005")]
    cards = [(100 + i, 1 + (i % 22)) for i in range(30)] + [(200, 999)]
    groups = [(1, "Tea"), (2, "Bread"), (3, "Milk"), (4, "Tea"), (5, "Fruit")]
    sku = [(10 + i, f"Item {i}", 1 + i % 5) for i in range(15)] + [(40, "Loose item", None), (41, "Lost item", 9)]
    stores = []
    for store in (1, 2, 3):
        for s_id, _, _ in sku:
            if rng.random() < 0.8:
                retail = q(rng.choice([5, 10, 12.5, 20, 0.99]), 2)
                purchase = q(float(retail) * rng.choice([0.5, 0.6, 0.75, 0.9, 1.1]), 13)
                stores.append((store, s_id, purchase, retail))
    stores += [stores[0], (stores[1][0], stores[1][1], stores[1][2], stores[1][3] + 1), (None, 10, D(1), D(2)), (2, 11, D(1), D(0))]
    receipts, checks = [], []
    base = datetime(2022, 1, 1)
    txn = 1000
    for _ in range(160):
        txn += 1
        card = rng.choice([c for c, _ in cards] + [300])
        ts = base + timedelta(hours=rng.randrange(0, 24 * 80), minutes=rng.choice([0, 0, 30]))
        store = rng.choice([1, 2, 3, 1, 1, None] if rng.random() < 0.05 else [1, 2, 3, 1])
        lines = []
        for _ in range(rng.choice([1, 1, 2, 3, 4])):
            s_id = rng.choice([s for s, _, _ in sku] + [77])
            amount = q(rng.choice([1, 2, 3, 0.5, 1.25]), 3)
            summ = q(rng.choice([10, 20, 40, 15.5, 0, 100, 7.25]), 2)
            kind = rng.random()
            if kind < 0.4:
                disc = D(0)
            elif kind < 0.55:
                disc = q(summ * D("0.05"), 2)
            elif kind < 0.65:
                disc = q(summ * D("0.045"), 2)
            elif kind < 0.72:
                disc = q(summ * D("0.55"), 2)
            elif kind < 0.78:
                disc = q(summ * D("0.004"), 2)
            elif kind < 0.82:
                disc = D("-0.50")
            else:
                disc = q(summ * D(rng.choice(["0.1", "0.15", "0.2", "0.3"])), 2)
            lines.append((txn, s_id, amount, summ, summ - disc, disc))
        total = sum(l[3] for l in lines)
        receipts.append((txn, card, total, ts, store))
        checks += lines
        if rng.random() < 0.08:
            # A second receipt of the same card in the same second.
            txn += 1
            receipts.append((txn, card, D(10), ts, store))
            checks.append((txn, 10, D(1), D(10), D(10), D(0)))
    receipts += receipts[:3]
    checks += checks[:4] + [(5, 10, D(1), D(1), D(1), D(0))]
    return {
        "personal_data": people, "cards": cards, "groups_sku": groups, "sku": sku, "stores": stores,
        "receipts": receipts, "checks": checks, "date_of_analysis_formation": [(AS_OF,)],
    }


def write(folder: str, seed: int) -> str:
    for table, rows in generate(seed).items():
        schema = ARROW[table]
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), f"{folder}/{table}.parquet")
    return folder
