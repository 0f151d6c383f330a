"""Households, mailing list, sales report and return forecast."""

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest
from tests.example_data import example_dataset
from tillroll import Dataset
from tillroll.plans import contacts, forecast, offers, sales
from tillroll.schemas import SCHEMAS


def people(spark, rows):
    fields = SCHEMAS["personal_data"].fieldNames()
    filled = [dict(customer_id=i, customer_name="A", customer_surname="B", customer_primary_email=e, customer_primary_phone=p) for i, e, p in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in filled], SCHEMAS["personal_data"])


def households(rows):
    """Merge groups until no value is in two of them."""
    home = {i: i for i, *_ in rows}
    values = {}
    for i, email, phone in rows:
        email = (email or "").strip(" \t\r\n").lower()
        digits = "".join(c for c in phone or "" if c in "0123456789")
        found = [email] if "@" in email else []
        found += [digits[1:]] if len(digits) == 11 and digits[0] in "78" else []
        for v in found:
            values.setdefault(v, set()).add(i)
    changed = True
    while changed:
        changed = False
        for group in values.values():
            least = min(home[i] for i in group)
            for i in group:
                changed |= home[i] != least
                home[i] = least
    return {(i, h, sum(x == h for x in home.values())) for i, h in home.items()}


def test_households(spark):
    # Made-up addresses and numbers.
    rows = [
        (5, "A@b.com ", None), (3, "\ta@B.com\n", "8 (012) 345-67-89"), (9, None, "+70123456789"), (9, "x@y.org", None), (2, "x@y.org", "12"),
        (7, "none", "12"), (8, "none", None), (8, "none", None), (10, "", "+60123456789"), (11, None, "60123456789"),
    ]
    rng = random.Random(3)
    rows += [(rng.randrange(100, 160), f"{rng.choice('abcdef')}{rng.randrange(12)}@x.net", f"+7{rng.randrange(60):010d}") for _ in range(60)]
    rows += [(1000 + i, "shop@shop.com", None) for i in range(300)]
    found = [tuple(r) for r in contacts.customer_households(people(spark, rows)).collect()]
    assert len(found) == len(set(found)) and set(found) == households(rows)
    assert contacts.customer_households(people(spark, rows[:0])).count() == 0


def test_mailing_list(spark):
    # Made-up addresses and numbers.
    ds = people(spark, [(1, "b@x.com", "123"), (1, "a@x.com", "+70000000002"), (1, "0 bad", "+70000000001"), (2, None, "8")])
    schema = (
        "offer_type string, customer_id bigint, group_name string, sku_name string, required_check_measure double, "
        "required_transactions_count int, start_date timestamp_ntz, end_date timestamp_ntz, offer_discount_depth int"
    )
    day = datetime(2022, 1, 1)
    tea = ("average_check", 1, "Tea", None, 40.0, None, None, None, 5)
    campaign = spark.createDataFrame([tea, tea, ("visit_frequency", 2, "Tea", None, None, 7, day, day, 10), ("cross_sell", 3, None, "Rye", None, None, None, None, 5)], schema)
    assert set(map(tuple, offers.campaign_mailing(campaign, ds).collect())) == {
        ("average_check", 1, "Tea", 5, 40.0, None, None, None, "a@x.com", "+70000000001"),
        ("visit_frequency", 2, "Tea", 10, None, 7, day, day, None, None),
        ("cross_sell", 3, "Rye", 5, None, None, None, None, None, None),
    }


def test_snapshots_know_only_the_past(spark):
    end = datetime(2022, 7, 1)
    days = {1: [0, 29, 30, 95], 2: [10], 3: [200, 201], 4: [-1]}
    lines = spark.createDataFrame(
        [(c, 100 * c + i, end - timedelta(days=d)) for c, ds in days.items() for i, d in enumerate(ds) for _ in range(2)],
        "customer_id long, transaction_id long, transaction_datetime timestamp_ntz",
    )
    expected = set()
    for c, ages in days.items():
        for back in range(4):
            past = [a - 30 * back for a in ages if a >= 30 * back]
            if past:
                came = int(any(30 * back - 30 <= a < 30 * back for a in ages)) if back else None
                expected.add((c, back, sum(a < 30 for a in past), len(past), min(past), max(past), came))
    found = forecast.purchase_snapshots(lines, end, snapshots=3)
    assert {tuple(r) for r in found.select("customer_id", "back", "receipts_1", "receipts", "since_last", "since_first", "returned").collect()} == expected
    young = forecast.customer_return_forecast(lines.where("customer_id = 2"), end).collect()
    assert [tuple(r) for r in young] == [(2, 0.5)]


def test_return_forecast(spark, sf01):
    ds = Dataset.from_parquet(spark, sf01)
    chance = {r.customer_id: r.return_probability for r in forecast.customer_return_forecast(ds.lines, ds.as_of).collect()}
    known = ds.with_tables(receipts=ds.receipts.where(ds.receipts.transaction_datetime <= ds.as_of))
    again = {r.customer_id: r.return_probability for r in forecast.customer_return_forecast(known.lines, ds.as_of).collect()}
    assert chance.keys() == again.keys() and all(abs(chance[c] - again[c]) < 0.01 for c in chance)
    later = ds.lines.where((ds.lines.transaction_datetime > ds.as_of) & (ds.lines.transaction_datetime <= ds.as_of + timedelta(days=30)))
    came = {r.customer_id for r in later.select("customer_id").distinct().collect()}
    yes, no = ([p for c, p in chance.items() if (c in came) == side] for side in (True, False))
    share = len(yes) / len(chance)
    error = (sum((1 - p) ** 2 for p in yes) + sum(p**2 for p in no)) / len(chance)
    pairs = sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))
    print("customers", len(chance), "share", share, "error", error / (share * (1 - share)), "pairs", pairs)
    assert error <= 0.8 * share * (1 - share) and pairs >= 0.85


def test_subtotals_are_made_from_cells_without_cards(spark):
    ds = example_dataset(spark)
    plan = sales.sales_report(ds.checks, ds.receipts, ds.sku)._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Expand" in line]
    assert copied and not any("customer_card_id" in line for line in copied)
