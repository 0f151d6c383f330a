"""Streaming jobs end equal to the batch views, whatever the arrival order."""

import tempfile

import pytest

from tests.compare import assert_same_rows
from tests.example_data import AS_OF, example_dataset
from tillroll import jobs
from tillroll.dataset import TABLE_NAMES
from tillroll.plans.customers import customers
from tillroll.plans.facts import purchase_history
from tillroll.schemas import SCHEMAS
from tillroll.streaming.customers import arrived_customers, start_customer_streams
from tillroll.streaming.history import history_from_contributions, start_history_stream
from tillroll.streaming.quarantine import LineStore, start_line_quarantine


def _land_in_pieces(spark, rows, table, folder, pieces):
    """Write `rows` as several files, newest pieces first, to arrive one per trigger."""
    for i, chunk in enumerate(reversed([rows[j::pieces] for j in range(pieces)])):
        spark.createDataFrame(chunk, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def _stream_folder(spark, folder, table):
    return (
        spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(folder)
    )


def test_history_stream_equals_batch(spark):
    ds = example_dataset(spark)
    d = tempfile.mkdtemp(prefix="tillroll-stream-")
    _land_in_pieces(spark, [tuple(r) for r in ds.checks.collect()], "checks", f"{d}/landing", 3)
    start_history_stream(ds, _stream_folder(spark, f"{d}/landing", "checks"), f"{d}/contrib", f"{d}/ck").awaitTermination()
    got = history_from_contributions(spark.read.parquet(f"{d}/contrib"))
    expected = purchase_history(ds.history)
    assert_same_rows(got, expected.columns, [tuple(r) for r in expected.collect()])
    # Restarting on the same checkpoint adds nothing.
    start_history_stream(ds, _stream_folder(spark, f"{d}/landing", "checks"), f"{d}/contrib", f"{d}/ck").awaitTermination()
    assert history_from_contributions(spark.read.parquet(f"{d}/contrib")).count() == expected.count()


def test_customer_streams_any_order(spark):
    ds = example_dataset(spark)
    d = tempfile.mkdtemp(prefix="tillroll-stream-")
    receipts = [tuple(r) for r in ds.receipts.collect()]
    lines = [tuple(r) for r in ds.checks.collect()]

    def run():
        for query in start_customer_streams(
            _stream_folder(spark, f"{d}/receipts", "receipts"), _stream_folder(spark, f"{d}/checks", "checks"), f"{d}/out"
        ):
            query.awaitTermination()

    def check(receipts, lines):
        so_far = ds.with_tables(
            receipts=spark.createDataFrame(receipts, SCHEMAS["receipts"]), checks=spark.createDataFrame(lines, SCHEMAS["checks"])
        )
        expected = customers(so_far.lines, AS_OF)
        assert_same_rows(arrived_customers(ds, f"{d}/out"), expected.columns, [tuple(r) for r in expected.collect()])

    # All lines arrive before most receipts; a repeated receipt arrives too.
    _land_in_pieces(spark, receipts[:2] + receipts[:1], "receipts", f"{d}/receipts", 3)
    _land_in_pieces(spark, lines, "checks", f"{d}/checks", 2)
    run()
    check(receipts[:2], lines)
    # Restarted, the streams take only what arrived since.
    spark.createDataFrame(receipts[2:], SCHEMAS["receipts"]).write.parquet(f"{d}/receipts/part99")
    run()
    run()
    check(receipts, lines)


def test_line_quarantine(spark):
    from decimal import Decimal as D

    ds = example_dataset(spark)
    d = tempfile.mkdtemp(prefix="tillroll-stream-")
    lines = [tuple(r) for r in ds.checks.collect()] + [
        (99, 10, D(1), D(1), D(1), D(0)),
        (1, 777, D(1), D(1), D(1), D(0)),
        (1, 10, None, D(1), D(1), D(0)),
    ]
    _land_in_pieces(spark, lines, "checks", f"{d}/landing", 2)
    start = lambda: start_line_quarantine(
        _stream_folder(spark, f"{d}/landing", "checks"), ds.receipts, ds.sku, f"{d}/store"
    ).awaitTermination()
    start()
    store = LineStore(spark, f"{d}/store")
    held = lambda: sorted((r.transaction_id, r.sku_id, r.reason) for r in store.quarantined().collect())
    expected = [(1, 10, "required"), (1, 777, "unknown_sku"), (99, 10, "no_receipt")]
    assert held() == expected
    assert store.accepted().count() == 10

    # A restarted stream takes only what arrived since.
    spark.createDataFrame([(98, 10, D(1), D(1), D(1), D(0))], SCHEMAS["checks"]).write.parquet(f"{d}/landing/part99")
    start()
    assert held() == sorted([*expected, (98, 10, "no_receipt")])
    assert store.accepted().count() == 10

    # The receipt of one held line arrives late; its line is released once.
    late = ds.receipts.union(spark.createDataFrame([(99, 1, D(1), AS_OF, 1)], SCHEMAS["receipts"]))
    report = lambda: {r.reason: (r.held, r.released, r.remaining) for r in store.release(late, ds.sku).collect()}
    assert report() == {"required": (1, 0, 1), "unknown_sku": (1, 0, 1), "no_receipt": (2, 1, 1)}
    assert report() == {"required": (1, 0, 1), "unknown_sku": (1, 0, 1), "no_receipt": (1, 0, 1)}
    assert (99, 10) in {(r.transaction_id, r.sku_id) for r in store.accepted().collect()}
    assert store.accepted().count() == 11 and store.quarantined().count() == 3


def test_a_batch_writes_as_little_after_many_as_at_first(spark, tmp_path):
    ds, store = example_dataset(spark), LineStore(spark, str(tmp_path))
    line = ds.checks.limit(1)
    for batch in range(12):
        assert store.add(str(batch), line, ds.receipts, ds.sku)
    assert not store.add("3", line, ds.receipts, ds.sku)
    sizes = {sum(f.stat().st_size for f in folder.glob("*.parquet")) for folder in (tmp_path / "ledger").iterdir()}
    assert max(sizes) - min(sizes) < 20 and store.accepted().count() == 12
    # Lines of a run that stopped before its ledger row don't count.
    (next((tmp_path / "ledger").glob("batch=5")) / "_SUCCESS").unlink()
    assert not store.add("5", line, ds.receipts, ds.sku)
    ds.checks.selectExpr("*", "'x' AS reason", "'x' AS held_for").write.parquet(f"{tmp_path}/lines/run=stopped/accepted=false")
    assert store.quarantined().count() == 0


@pytest.mark.parametrize("lines", [None, 0])
def test_streams_read_tables_of_many_files(spark, sf001, tmp_path, lines):
    for table in TABLE_NAMES:
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        (rows if lines is None or table != "checks" else rows.limit(lines)).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for stream, batch in ((jobs.stream_purchase_history, jobs.purchase_history), (jobs.stream_customers, jobs.customers)):
        expected = batch(spark, str(tmp_path))
        assert (expected.count() > 0) == (lines is None)
        assert_same_rows(stream(spark, str(tmp_path)), expected.columns, [tuple(r) for r in expected.collect()])
    assert jobs.stream_line_quarantine(spark, str(tmp_path)).count() == jobs.stream_line_quarantine(spark, sf001).count() * (lines is None)
