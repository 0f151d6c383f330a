"""Distributed operators against brute-force Python on random data."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tillroll.operators import global_row_number, next_later_time, preceding_weight, rows_at, selection, up_to


def _random_times(rng, n_keys, n_rows):
    base = datetime(2022, 1, 1)
    rows = set()
    while len(rows) < n_rows:
        key = rng.randrange(n_keys)
        # Hours over a few days, so many rows share a day and some cross midnight.
        rows.add((key, base + timedelta(hours=rng.randrange(0, 24 * 6))))
    return sorted(rows)


def test_global_row_number_matches_sorted_order(spark):
    rng = random.Random(7)
    # Many ties in the value; the id breaks them.
    data = [(i, rng.randrange(5)) for i in range(500)]
    df = spark.createDataFrame(data, "id bigint, v bigint")
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "r", total_name="n", partitions=7)
    got = {r["id"]: (r["r"], r["n"]) for r in ranked.collect()}
    expected = sorted(data, key=lambda x: (-x[1], x[0]))
    assert {row[0]: (i + 1, len(data)) for i, row in enumerate(expected)} == got


@pytest.mark.parametrize("few,buckets", [(10_000, 4096), (3, 4), (0, 2)])
def test_rows_at_places_match_sorted_order(spark, monkeypatch, few, buckets):
    monkeypatch.setattr(selection, "FEW_ROWS", few)
    monkeypatch.setattr(selection, "BUCKETS", buckets)
    rng = random.Random(3)
    # Many ties, an outlier, ids at both ends of their range and repeated rows.
    data = [(rng.choice([0.1, 0.2, 0.3, 1e300, -5.0]), rng.choice([2**62, -(2**62), i, i // 2])) for i in range(60)]
    df = spark.createDataFrame(data + data[:3], "v double, id bigint")
    order = [-F.col("v"), F.col("id")]
    expected = sorted((-v, i) for v, i in data + data[:3])
    places = [0, 1, 7, 7, 30, 63, 99]
    found = rows_at(df, order, places)
    assert found == [None, *[expected[min(p, 63) - 1] for p in places[1:]]]
    for row in found[1:]:
        assert df.where(up_to(order, row)).count() == sum(e <= row for e in expected)
    assert df.where(up_to(order, None)).count() == 0
    assert rows_at(df.limit(0), order, [1]) == [None]


def test_preceding_weight_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(k, t, rng.randrange(1, 4)) for k, t in _random_times(rng, 4, 300)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, w bigint")
    for descending in (False, True):
        got = {
            (r["k"], r["ts"]): r["before"]
            for r in preceding_weight(df, ["k"], "ts", [], "w", "before", descending).collect()
        }
        for k, t, _ in rows:
            if descending:
                expected = sum(w for k2, t2, w in rows if k2 == k and t2 > t)
            else:
                expected = sum(w for k2, t2, w in rows if k2 == k and t2 < t)
            assert got[(k, t)] == expected


def test_preceding_weight_with_tiebreak(spark):
    base = datetime(2022, 1, 1, 23)
    rows = [(1, base, 5, 2), (1, base, 9, 1), (1, base + timedelta(hours=2), 1, 3), (2, base, 1, 4)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, id bigint, w bigint")
    got = {(r["k"], r["id"]): r["b"] for r in preceding_weight(df, ["k"], "ts", ["id"], "w", "b", True).collect()}
    # Newest first, then the larger id first.
    assert got == {(1, 1): 0, (1, 9): 3, (1, 5): 4, (2, 1): 0}


def test_next_later_time_matches_brute_force(spark):
    rng = random.Random(5)
    rows = _random_times(rng, 3, 200)
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz")
    # Repeated rows share their time; only times with a later one appear.
    result = next_later_time(df.unionByName(df.limit(20)), ["k"], "ts", "nxt").collect()
    got = {(r["k"], r["ts"]): r["nxt"] for r in result}
    assert len(got) == len(result)
    expected = {}
    for k, t in rows:
        later = [t2 for k2, t2 in rows if k2 == k and t2 > t]
        if later:
            expected[(k, t)] = min(later)
    assert got == expected


def test_timeline_position_matches_brute_force(spark):
    from tillroll.operators import timeline_position

    rng = random.Random(3)
    keys_times = _random_times(rng, 3, 150)
    # Repeat some rows so several rows share a time.
    rows = [(k, t, i) for i, (k, t) in enumerate(keys_times + keys_times[::7])]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, id bigint")
    got = {r["id"]: (r["b"], r["u"]) for r in timeline_position(df, ["k"], "ts", "b", "u").collect()}
    for k, t, i in rows:
        before = sum(1 for k2, t2, _ in rows if k2 == k and t2 < t)
        upto = sum(1 for k2, t2, _ in rows if k2 == k and t2 <= t)
        assert got[i] == (before, upto)


def test_tasks_have_a_bounded_number_of_rows(spark):
    from tillroll.operators.spread import ROWS_A_TASK, spread

    ids = spark.range(1000)
    assert spread(ids, 1000 * ROWS_A_TASK, "id").where("id >= 0").rdd.getNumPartitions() == 1000
    assert spread(ids, 1000, "id") is ids


def test_target_over_newest_lines_matches_brute_force(spark, monkeypatch):
    from decimal import Decimal

    from tillroll.plans import offers

    rng = random.Random(5)
    data = []
    for i, (customer, time) in enumerate(_random_times(rng, 4, 120)):
        total = Decimal(rng.choice([10, 20, 35]))
        data += [(customer, i, time, group, rng.randrange(1, 4), total) for group in range(rng.randrange(1, 3))]
    history = spark.createDataFrame(
        data, "customer_id bigint, transaction_id bigint, transaction_datetime timestamp_ntz, group_id bigint, lines bigint, transaction_summ decimal(20,10)"
    )
    looked_at = {}
    write = offers.stored
    monkeypatch.setattr(offers, "stored", lambda df, job: looked_at.setdefault(job, write(df, job)))
    for n in (2, 8, 30, 1000):
        looked_at.clear()
        got = {r[0]: r[1] for r in offers.target_check_quantity(history, n, 2).collect()}
        # At most one day of a customer is read receipt by receipt.
        days = [r[0] for r in looked_at["split-days"].select("customer_id").collect()]
        assert len(days) == len(set(days)) and (n < 1000 or not days)
        for customer in range(4):
            lines = [r[5] for r in sorted(data, key=lambda r: (r[2], r[1]), reverse=True) if r[0] == customer for _ in range(r[4])][: n - 1]
            assert got[customer] == pytest.approx(float(sum(lines)) / len(lines) * 2)
