"""Every analysis job equals its reference SQL on random edge-case tables."""

import pytest
from tests import random_tables

SEEDS = [1, 2]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {s: random_tables.write(str(tmp_path_factory.mktemp(f"random{s}")), s) for s in SEEDS}


@pytest.mark.parametrize("seed", SEEDS)
def test_offer_groups_equal_the_groups_view(spark, folders, seed):
    from pyspark.sql import functions as F

    from tillroll import Dataset
    from tillroll.plans import facts
    from tillroll.plans import groups as grp

    ds = Dataset.from_parquet(spark, folders[seed])
    # Invented gaps: purchases without any amount or payment have no margin.
    ds = ds.with_tables(checks=ds.checks.withColumns({
        "sku_amount": F.when(F.col("sku_id") % 5 != 0, F.col("sku_amount")),
        "sku_summ_paid": F.when(F.col("transaction_id") % 3 != 0, F.col("sku_summ_paid")),
    }))
    found = grp.offer_groups(facts.offer_history(ds), ds.as_of)
    detail = grp.groups_detail(ds.history, ds.as_of).select(found.columns)
    rows = found.collect()
    assert rows and set(rows) == set(detail.collect()) and len(rows) == detail.count()
