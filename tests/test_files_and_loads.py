"""Delimited files, folder import with quarantine, and batch receipt loads."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.example_data import example_dataset
from tillroll.schemas import SCHEMAS
from tillroll.sources.incremental import ReceiptStore


def fresh_dir():
    return tempfile.mkdtemp(prefix="tillroll-test-")


# Made-up values with every character the text dialect escapes.
AWKWARD = [
    (1, "Tab\there", "back\\slash\\", "line\nbreak\r", None),
    (2, "\\N", "", "a\\tb", "x\\\\ny"),
    (3, "Ünïcödé ☃", "  blanks  ", "semi;colon|pipe", "+70000000003"),
]


def test_receipt_store_batches_rerun_and_resume(spark):
    ds = example_dataset(spark)
    store = ReceiptStore(spark, fresh_dir())
    receipts, lines = ds.receipts, ds.checks
    jan = receipts.where(F.col("transaction_datetime") < datetime(2022, 2, 1))
    feb = receipts.where(F.col("transaction_datetime") >= datetime(2022, 2, 1))
    lines_of = lambda r: lines.join(r.select("transaction_id"), "transaction_id", "left_semi")
    # A repeated receipt within the batch is appended once.
    assert store.load_batch("2022-01", jan.unionByName(jan.limit(1)), lines_of(jan))
    # A stop after the data but before the ledger leaves an ignored attempt.
    lines_of(feb).write.parquet(f"{store.root}/checks/attempt=stopped")
    assert store.load_batch("2022-02", feb, lines_of(feb))
    assert not store.load_batch("2022-02", feb, lines_of(feb))
    assert sorted(r.transaction_id for r in store.receipts().collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert store.lines().count() == 10
    # A line that arrives after its receipt is kept.
    late = lines.limit(1)
    assert store.load_batch("late", feb.limit(0), late)
    assert store.lines().count() == 11


def test_late_lines_of_a_resent_receipt_are_kept(spark):
    ds = example_dataset(spark)
    store = ReceiptStore(spark, fresh_dir())
    rows = sorted(ds.checks.collect())
    table = lambda xs: spark.createDataFrame(xs, SCHEMAS["checks"])
    assert store.load_batch("first", ds.receipts, table(rows[1:]))
    # All receipts again, with a line that was missing and a second copy of a stored one.
    assert store.load_batch("again", ds.receipts, table([*rows, rows[-1]]))
    assert sorted(store.lines().collect()) == sorted([*rows, rows[-1]])
    assert store.receipts().count() == ds.receipts.count()
    assert store.load_batch("once more", ds.receipts, table(rows))
    assert store.lines().count() == len(rows) + 1


def test_a_batch_is_compared_only_with_overlapping_ones(spark):
    ds = example_dataset(spark)
    store = ReceiptStore(spark, fresh_dir())
    part = lambda table, low, high: getattr(ds, table).where(F.col("transaction_id").between(low, high))
    for low in (1, 3, 5):
        assert store.load_batch(f"from {low}", part("receipts", low, low + 1), part("checks", low, low + 1))
    assert store.load_batch("only lines", ds.receipts.limit(0), ds.checks.limit(0))
    entries = store.ledger().collect()
    near = lambda low, high: {e.batch_id for e in store._overlapping(part("receipts", low, high), "receipts", entries)}
    assert near(7, 7) == set() and near(4, 4) == {"from 3"} and near(2, 3) == {"from 1", "from 3"}
    # Batches of a ledger without spans are always compared.
    old = [Row(batch_id="old", receipts=None)]
    assert store._overlapping(part("receipts", 7, 7), "receipts", old) == old
    # A batch that spans all of them still adds only what is new.
    assert store.load_batch("all", ds.receipts, ds.checks)
    assert sorted(store.receipts().collect()) == sorted(ds.receipts.collect())
    assert sorted(store.lines().collect()) == sorted(ds.checks.collect())


def test_a_loaded_batch_is_not_read_again_for_its_span(spark, monkeypatch):
    ds = example_dataset(spark)
    store = ReceiptStore(spark, fresh_dir())
    monkeypatch.setattr(store, "_read", None)
    assert store.load_batch("first", ds.receipts, ds.checks)
    [entry] = store.ledger().collect()
    for table in ("receipts", "checks"):
        ids = [r.transaction_id for r in ds.tables[table].collect()]
        assert entry[table] == (min(ids), max(ids))
