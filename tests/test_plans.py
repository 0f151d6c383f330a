"""Plan shape: no Python evaluation, no Cartesian products, filters pushed
to the scan, and no unpartitioned window over customer rows."""

import re

import pytest

from tillroll import jobs
from tillroll.operators import timeline_position
from tillroll.sources import staging

HEADLINE = ["common_data", "customers", "groups", "offers_average_check_quantity", "offers_visit_frequency", "offers_cross_sell"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_plan_shape(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    from tillroll import Dataset
    from tillroll.plans.groups import group_margin_period

    ds = Dataset.from_parquet(spark, sf001)
    plan = _plan(ds.receipts.where("transaction_datetime <= timestamp_ntz'2023-03-01 12:00:00'").select("transaction_id"))
    assert "PushedFilters: [IsNotNull(transaction_datetime), LessThanOrEqual(transaction_datetime" in plan
    assert re.search(r"ReadSchema: struct<transaction_id:bigint,transaction_datetime:timestamp_ntz>", plan)
    assert group_margin_period(ds.history, ds.as_of, 30).count() >= 0


def test_segments_neither_sort_nor_window_the_customers(spark, sf001):
    for job in (jobs.customers, jobs.customer_average_check_segment, jobs.customer_frequency_segment):
        plan = _plan(job(spark, sf001))
        assert not re.search(r"Sort|Window|Exchange", plan)


@pytest.mark.parametrize("name", ["offers_average_check_period", "offers_average_check_quantity", "offers_visit_frequency", "offer_campaign_summary"])
def test_offers_join_receipts_to_lines_once(spark, sf001, monkeypatch, name):
    scans = []
    write = staging.stored

    def counted(df, job):
        scans.append(_plan(df).count("checks.parquet"))
        return write(df, job)

    for module in ("plans.offers", "plans.customers", "jobs", "sources.staging"):
        monkeypatch.setattr(f"tillroll.{module}.stored", counted)
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert sum(scans) + plan.count("checks.parquet") == 1


def test_receipts_drop_their_copies_in_tasks_of_bounded_size(spark, monkeypatch):
    from tests.example_data import example_dataset
    from tillroll.operators import spread
    from tillroll.plans.facts import receipt_owners

    monkeypatch.setitem(spread.__globals__, "ROWS_A_TASK", 10)
    tasks = 10 * spark.sparkContext.defaultParallelism
    ds = example_dataset(spark)
    # Every receipt comes twice.
    copies = ds.receipts.where("transaction_id = 1").drop("transaction_id").crossJoin(spark.range(10 * tasks).selectExpr("id div 2 AS transaction_id"))
    owners = receipt_owners(ds.with_tables(receipts=copies))
    assert "keys=[transaction_id" not in _plan(owners).split("REPARTITION_BY_NUM")[1]
    assert owners.rdd.getNumPartitions() == tasks
    assert owners.count() == 5 * tasks


def test_groups_aggregate_the_history_once(spark, sf001):
    plan = _plan(jobs.groups(spark, sf001))
    # The history is read for its rows, for the rows per customer and day, and for the amounts,
    # which would make every shuffle of the timelines wider.
    assert plan.count("FileScan parquet") == 3


def test_offers_store_only_what_they_read_of_the_groups(spark, sf001, monkeypatch):
    written = {}
    write = staging.stored

    def noted(df, job):
        written[job] = df.columns
        return write(df, job)

    monkeypatch.setattr("tillroll.jobs.stored", noted)
    jobs.offer_reward(spark, sf001)
    # Amounts paid and margins would be summed up and moved for nothing.
    assert not {"_summ", "_paid", "_margin_until_as_of", "group_margin", "group_average_discount"} & set(written["groups"])


def test_purchase_history_of_refreshed_lines_moves_no_rows(spark, sf001, tmp_path, monkeypatch):
    from tillroll import Dataset
    from tillroll.sources import views

    plans = {}
    write = views.write_version

    def noted(df, root, name):
        plans[name] = _plan(df)
        return write(df, root, name)

    monkeypatch.setattr(views, "write_version", noted)
    tables = spark.catalog.listTables()
    views.refresh_views(Dataset.from_parquet(spark, sf001), str(tmp_path))
    assert "Exchange" not in plans["purchase_history"]
    assert spark.catalog.listTables() == tables


def test_offers_store_a_history_without_amounts(spark, sf001, monkeypatch):
    written = {}
    write = staging.stored

    def noted(df, job):
        written[job] = df.columns
        return write(df, job)

    monkeypatch.setattr("tillroll.jobs.stored", noted)
    jobs.offers_cross_sell(spark, sf001)
    assert not {"cost_exact", "group_summ", "group_summ_paid"} & set(written["history"])


def test_timeline_positions_sort_the_rows_once(spark):
    rows = spark.range(1000).selectExpr("id % 7 AS customer_id", "timestamp_ntz'2023-01-01 00:00:00' + make_interval(0, 0, 0, 0, id) AS at")
    plan = _plan(timeline_position(rows.hint("merge"), ["customer_id"], "at", "before", "upto"))
    # The rows, the days for their running count, and the days for the join.
    assert plan.count("Sort [") == 3
