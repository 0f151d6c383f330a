"""Segment history, campaign results, SKU pairs and receipt totals against plain counts."""

import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal as D
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tests.example_data import AS_OF, example_dataset
from tillroll import Dataset, jobs
from tillroll.plans import cards, offers
from tillroll.plans.catalogue import sku_bought_together
from tillroll.plans.customers import customers, monthly_segments, segment_moves
from tillroll.schemas import SCHEMAS

RECEIPT_TOTALS = """
SELECT transaction_id, max(r.transaction_summ) AS transaction_summ, s AS lines_summ, n - d AS repeated_lines
FROM receipts r JOIN (
  SELECT transaction_id, sum(sku_summ) AS s, count(*) AS n, count(DISTINCT checks) AS d FROM checks GROUP BY ALL
) USING (transaction_id) WHERE r.transaction_summ <> s GROUP BY ALL"""


def segments_at(lines, day):
    """The customer view as it was at the start of `day`."""
    t = datetime(day.year, day.month, day.day)
    seen = customers(lines.where(lines.transaction_datetime <= t), t)
    return {r.customer_id: r.customer_segment for r in seen.collect()}


@pytest.mark.parametrize("midnight", [False, True])
def test_monthly_segments(spark, midnight):
    ds = example_dataset(spark)
    if midnight:  # a purchase exactly at a snapshot counts in it, and the earliest has none
        rows = [tuple(r) for r in ds.receipts.collect()]
        rows = [(t, c, s, datetime(2021, 11, 1) if t == 1 else datetime(2022, 1, 1) if t == 2 else at, x) for t, c, s, at, x in rows]
        ds = ds.with_tables(receipts=spark.createDataFrame(rows, SCHEMAS["receipts"]))
    days = [date(2021, 12, 1), date(2022, 1, 1), date(2022, 2, 1)] if midnight else [date(2022, 2, 1)]
    expected = {day: segments_at(ds.lines, day) for day in days}
    found = monthly_segments(ds.lines, AS_OF)
    assert {(r.snapshot_date, r.customer_id, r.customer_segment) for r in found.collect()} == {
        (day, c, s) for day, at in expected.items() for c, s in at.items()
    }
    moves, before = Counter(), {}
    for day in days:
        moves.update((day, before.get(c, 0), s) for c, s in expected[day].items())
        before = expected[day]
    assert {tuple(r)[:3]: r.customers for r in segment_moves(found).collect()} == dict(moves)


def test_monthly_segments_on_tables(spark, sf001, tmp_path):
    moves = jobs.customer_segment_moves(spark, sf001, str(tmp_path)).collect()
    ds = Dataset.from_parquet(spark, sf001)
    day = date(2021, 6, 1)
    stored = spark.read.parquet(f"{tmp_path}/customer_segments").where(f"snapshot_date = '{day}'")
    assert {r.customer_id: r.customer_segment for r in stored.collect()} == segments_at(ds.lines, day)
    arrived = Counter()
    left = Counter()
    for r in moves:
        arrived[r.snapshot_date, r.segment] += r.customers
        if r.previous_segment:
            month = r.snapshot_date.replace(day=1)
            previous = month.replace(year=month.year - 1, month=12) if month.month == 1 else month.replace(month=month.month - 1)
            left[previous, r.previous_segment] += r.customers
    last = max(r.snapshot_date for r in moves)
    assert left == Counter({k: n for k, n in arrived.items() if k[0] != last})


def test_sku_pairs(spark):
    ds = example_dataset(spark)
    rows = [tuple(r) for r in ds.checks.collect()]
    checks = spark.createDataFrame(rows + rows[:3] + [(None, 10, D(1), D(1), D(1), D(0)), (50, None, D(1), D(1), D(1), D(0))], SCHEMAS["checks"])
    baskets = {}
    for t, s, *_ in rows:
        baskets.setdefault(t, set()).add(s)
    own = Counter(s for b in baskets.values() for s in b)
    both = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    expected = [(a, b, n, own[a], own[b], n * (len(baskets) + 1) / own[a] / own[b]) for (a, b), n in both.items()]
    assert_same_rows(sku_bought_together(checks), ["sku_a", "sku_b", "baskets", "baskets_a", "baskets_b", "lift"], expected)
    assert sku_bought_together(checks.limit(0)).count() == 0


def test_campaign_results(spark):
    ds = example_dataset(spark)
    when = dict(start_date=None, end_date=None)
    rows = [
        dict(offer_type="average_check", customer_id=1, group_name="Tea", required_check_measure=40.0, offer_discount_depth=5),
        dict(offer_type="average_check", customer_id=1, group_name="Tea", required_check_measure=40.0, offer_discount_depth=5),
        dict(offer_type="visit_frequency", customer_id=2, group_name="Bread", required_transactions_count=2, offer_discount_depth=10),
        dict(offer_type="visit_frequency", customer_id=3, group_name="Tea", required_transactions_count=None, offer_discount_depth=10),
        dict(offer_type="cross_sell", customer_id=1, sku_name="Black tea", offer_discount_depth=5),
        dict(offer_type="cross_sell", customer_id=4, sku_name="Rye loaf", offer_discount_depth=5),
    ]
    schema = (
        "offer_type string, customer_id bigint, group_name string, sku_name string, required_check_measure double, "
        "required_transactions_count int, start_date timestamp_ntz, end_date timestamp_ntz, offer_discount_depth int"
    )
    campaign = spark.createDataFrame([when | r for r in rows], schema)
    found = offers.campaign_results(campaign, ds.lines, ds.sku, datetime(2022, 1, 15), datetime(2022, 1, 31))
    # Customer 1 bought receipt 3 (total 50, two lines) in the period, 2 bought receipt 5, 3 receipt 7.
    expected = {
        ("average_check", 1, "Tea", 5): (1, 50.0, None, True),
        ("visit_frequency", 2, "Bread", 10): (1, 12.0, D(10), False),
        ("visit_frequency", 3, "Tea", 10): (1, 10.0, D(9), False),
        ("cross_sell", 1, "Black tea", 5): None,
        ("cross_sell", 4, "Rye loaf", 5): (0, None, D(0), False),
    }
    got = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    lines = [r for r in ds.lines.collect() if r.customer_id == 1 and r.transaction_id == 3]
    check = sum(float(r.transaction_summ) for r in lines) / len(lines)
    tea = sum(r.sku_summ_paid for r in lines)
    black = [r.sku_summ_paid for r in lines if r.sku_id == 11]
    expected["average_check", 1, "Tea", 5] = (1, check, tea, True)
    expected["cross_sell", 1, "Black tea", 5] = (1, check, sum(black, D(0)), bool(black))
    assert got == expected


def test_cards_shared_across_hours_and_between_other_receipts(spark):
    at = lambda *t: datetime(2022, 1, 1, *t)
    rows = [(1, 7, 1, at(9, 55)), (2, 7, 1, at(10, 0)), (3, 7, 2, at(10, 5)), (3, 7, 2, at(10, 5)), (4, 7, None, at(10, 5)), (5, 7, 2, at(10, 10, 1))]
    rows += [(6, 8, 1, at(9, 0)), (7, 8, 2, at(9, 10, 1)), (8, 9, 1, at(23, 55)), (9, 9, 3, datetime(2022, 1, 2, 0, 5))]
    df = spark.createDataFrame([(t, c, D(1), d, s) for t, c, s, d in rows], SCHEMAS["receipts"])
    assert sorted(map(tuple, cards.shared_cards(df).collect())) == [(7, 5, 3, 2, at(9, 55)), (9, 2, 2, 2, at(23, 55))]


def test_period_of_purchases_includes_both_ends(spark):
    ds = example_dataset(spark)
    times = sorted(r.transaction_datetime for r in ds.receipts.collect())
    found = offers.within(ds.receipts, times[1], times[3]).collect()
    assert sorted(r.transaction_datetime for r in found) == times[1:4]
