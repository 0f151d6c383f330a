"""A small invented data set with hand-derived expected results.

Four customers, two product groups, two stores.  All names, addresses and
amounts are made up for the tests.
"""

from datetime import datetime
from decimal import Decimal as D

from tillroll import Dataset
from tillroll.schemas import SCHEMAS

AS_OF = datetime(2022, 2, 1, 12, 0, 0)


def example_tables():
    personal = [
        (1, "Anna", "Ivanova", "anna@example.com", "+70000000001"),
        (2, "Boris", "Petrov", "boris@example.com", "+70000000002"),
        (3, "Vera", "Sidorova", "vera@example.com", "+70000000003"),
        (4, "Gleb", "Orlov", "gleb@example.com", "+70000000004"),
    ]
    cards = [(1, 1), (2, 1), (3, 2), (4, 3)]
    groups = [(1, "Tea"), (2, "Bread")]
    sku = [(10, "Green tea", 1), (11, "Black tea", 1), (20, "Rye loaf", 2), (30, "Gift bag", None)]
    stores = [
        (1, 10, D(6), D(10)),
        (1, 11, D(9), D(10)),
        (1, 20, D(3), D(5)),
        (2, 10, D(7), D(10)),
        (2, 20, D(4), D(5)),
    ]
    receipts = [
        (1, 1, D(30), datetime(2022, 1, 1, 10), 1),
        (2, 2, D(10), datetime(2022, 1, 11, 9), 1),
        (3, 1, D(50), datetime(2022, 1, 21, 10), 2),
        (4, 3, D(20), datetime(2022, 1, 5, 12), 2),
        (5, 3, D(12), datetime(2022, 1, 25, 12), 2),
        (6, 3, D(5), datetime(2022, 2, 3, 12), 1),
        (7, 4, D(10), datetime(2022, 1, 15, 12), 1),
    ]
    raw_lines = [
        (1, 10, 2, 20, "1.08"),
        (1, 20, 2, 10, "0"),
        (2, 11, 1, 10, "0"),
        (3, 10, 4, 40, "0"),
        (3, 11, 1, 10, "0"),
        (4, 20, 4, 20, "2.40"),
        (5, 20, 2, 10, "0"),
        (5, 30, 1, 2, "0"),
        (6, 20, 1, 5, "0"),
        (7, 10, 1, 10, "1"),
    ]
    checks = [
        (t, s, D(a), D(summ), D(summ) - D(disc), D(disc)) for t, s, a, summ, disc in raw_lines
    ]
    return {
        "personal_data": personal,
        "cards": cards,
        "groups_sku": groups,
        "sku": sku,
        "stores": stores,
        "receipts": receipts,
        "checks": checks,
        "date_of_analysis_formation": [(AS_OF,)],
    }


def example_dataset(spark, **replace) -> Dataset:
    rows = example_tables()
    rows.update(replace)
    return Dataset(spark, {t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()})
