"""Load-time rules on invented rows, including awkward values."""

from datetime import datetime

import pytest

from tests.example_data import example_dataset
from tillroll.dataset import AnalysisDateError
from tillroll.plans import validation as val


def _violations(df):
    return sorted((r["table_name"], r["column_name"], r["rule"], r["key_value"], r["violations"]) for r in df.collect())


# Made-up customer rows for the tests, many deliberately malformed.
PEOPLE = [
    (1, "Анна-Мария", "Ole", "a.b@example.com", "+70000000001"),
    (2, "Анна-мария", "АННА", "A.B@EXAMPLE.COM", "+7000000000"),
    (3, " Лев ", "анна", "x@пример.рф", "8 (000) 000-00-00"),
    (4, "Ivan", "Petrov", "trail@example.com ", "+70000000004\n"),
    # A combining accent is not a letter, so the letter after it starts a word.
    (5, "Jo\u0301nas", "Li\u0301sa", "no-at-sign.example.com", "+700000000050"),
    (6, "Ann", None, None, None),
    (7, "A" * 256, "B", "ok@example.org", "+71234567890"),
]


@pytest.fixture(scope="module")
def ds(spark):
    return example_dataset(spark, personal_data=PEOPLE)


def test_name_case(ds):
    got = _violations(val.check_name_case(ds))
    assert got == [
        ("personal_data", "customer_name", "name_case", "2", 1),
        ("personal_data", "customer_name", "name_case", "5", 1),
        ("personal_data", "customer_name", "name_case", "7", 1),
        ("personal_data", "customer_surname", "name_case", "2", 1),
        ("personal_data", "customer_surname", "name_case", "3", 1),
        ("personal_data", "customer_surname", "name_case", "5", 1),
    ]


def test_email(ds):
    keys = [v[3] for v in _violations(val.check_email(ds))]
    assert keys == ["3", "4", "5"]


def test_phone(ds):
    keys = [v[3] for v in _violations(val.check_phone(ds))]
    assert keys == ["2", "3", "4", "5"]


def test_required_and_length(ds):
    got = [v for v in _violations(val.check_required(ds)) if v[0] == "personal_data"]
    assert got == [
        ("personal_data", "customer_name", "too_long", "7", 1),
        ("personal_data", "customer_primary_email", "required", "6", 1),
        ("personal_data", "customer_primary_phone", "required", "6", 1),
        ("personal_data", "customer_surname", "required", "6", 1),
    ]


def test_keys(spark):
    ds = example_dataset(
        spark,
        cards=[(1, 1), (1, 2), (3, 99), (4, None)],
        groups_sku=[(1, "Tea"), (None, "Bread")],
    )
    pk = _violations(val.check_primary_key(ds))
    assert ("cards", "customer_card_id", "primary_key", "1", 2) in pk
    assert ("groups_sku", "group_id", "primary_key", None, 1) in pk
    fk = _violations(val.check_foreign_key(ds))
    # Card 4's NULL customer passes; customer 99 does not exist.
    assert ("cards", "customer_id", "foreign_key", "99", 1) in fk
    assert not [v for v in fk if v[0] == "cards" and v[3] is None]
    everything = _violations(val.validate_dataset(ds))
    assert set(pk) <= set(everything) and set(fk) <= set(everything)


@pytest.mark.parametrize("dates", [[], [(None,)], [(datetime(2022, 1, 1),), (datetime(2022, 1, 2),)]])
def test_analysis_date_must_be_single(spark, dates):
    ds = example_dataset(spark, date_of_analysis_formation=dates)
    row = val.check_analysis_date(ds).first()
    assert row["valid"] is False and row["as_of"] is None
    with pytest.raises(AnalysisDateError):
        ds.lines


def test_price_duplicates_and_unmatched(spark):
    from decimal import Decimal as D

    ds = example_dataset(
        spark,
        stores=[(1, 10, D(6), D(10)), (1, 10, D("6.0"), D(10)), (1, 20, D(3), D(5)), (1, 20, D(3), D(6)), (None, 20, D(1), D(2))],
    )
    got = sorted(tuple(r) for r in val.check_price_duplicates(ds.stores).collect())
    assert got == [(1, 10, 2, 1), (1, 20, 2, 2)]
    ds2 = example_dataset(spark, checks=[(1, 10, D(1), D(1), D(1), D(0)), (99, 10, D(1), D(1), D(1), D(0)), (99, 10, D(1), D(1), D(1), D(0))])
    got = sorted(tuple(r) for r in val.check_unmatched_lines(ds2.receipts, ds2.checks).collect())
    assert got == [(2, "receipt_without_lines", 0), (3, "receipt_without_lines", 0), (4, "receipt_without_lines", 0),
                   (5, "receipt_without_lines", 0), (6, "receipt_without_lines", 0), (7, "receipt_without_lines", 0),
                   (99, "line_without_receipt", 2)]
