"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame.

`folder` holds the eight tables as `<table>.parquet`.  Jobs with parameters
run with the defaults documented on each, which are the example settings of
the offer campaign; call the plan functions directly for other settings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.dataset import Dataset
from tillroll.session import new_run_dir
from tillroll.sources.staging import stored
from tillroll.sources.tables import read_table, write_version
from tillroll.plans import cards, catalogue, contacts, customers as cust, facts, forecast, groups as grp, offers as off, sales
from tillroll.plans import validation as val

# Example parameters of the three offer kinds.
AVERAGE_CHECK_EXAMPLE = dict(n=80, coef=1.30, max_churn=4, max_discount_share=80, margin_share=50)
AVERAGE_CHECK_PERIOD = (datetime(2022, 10, 2), datetime(2023, 3, 13))
VISIT_FREQUENCY_EXAMPLE = dict(
    first=datetime(2022, 8, 16), last=datetime(2022, 8, 18), added=6,
    max_churn=4, max_discount_share=50, margin_share=25,
)
CROSS_SELL_EXAMPLE = dict(
    n_groups=1, max_churn=2, max_stability=0.7, max_sku_share=80, margin_share=100
)


def _ds(spark: SparkSession, folder: str) -> Dataset:
    return Dataset.from_parquet(spark, folder)


# Facts

def common_data(spark, folder) -> DataFrame:
    return _ds(spark, folder).lines


def purchase_history(spark, folder) -> DataFrame:
    return facts.purchase_history(facts.history_detail(_ds(spark, folder).lines))


def common_data_dropped(spark, folder) -> DataFrame:
    return facts.common_data_dropped(_ds(spark, folder))


# Customers

def _lines_job(fn):
    def job(spark, folder):
        ds = _ds(spark, folder)
        return fn(ds.lines, ds.as_of)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


customer_average_check = _lines_job(cust.customer_average_check)
customer_average_check_segment = _lines_job(cust.customer_average_check_segment)
customer_frequency = _lines_job(cust.customer_frequency)
customer_frequency_segment = _lines_job(cust.customer_frequency_segment)
customer_inactive_period = _lines_job(cust.customer_inactive_period)
customer_churn_rate = _lines_job(cust.customer_churn_rate)
customer_churn_segment = _lines_job(cust.customer_churn_segment)
customer_segment = _lines_job(cust.customer_segment)
customer_primary_store = _lines_job(cust.customer_primary_store)
customers = _lines_job(cust.customers)


def customer_recent_stores(spark, folder) -> DataFrame:
    return cust.customer_recent_stores(_ds(spark, folder).lines)


def customer_loyal_store(spark, folder) -> DataFrame:
    return cust.customer_loyal_store(_ds(spark, folder).lines)


def customer_store_visits(spark, folder) -> DataFrame:
    """Lines and receipts per customer and store over the whole history."""
    return cust.customer_store_visits(_ds(spark, folder).lines)


def customer_retention(spark, folder) -> DataFrame:
    """Share of each month's new customers that still buys in later months."""
    return cust.customer_retention(_ds(spark, folder).lines)


def shared_cards(spark, folder) -> DataFrame:
    """Cards used in two stores within ten minutes."""
    return cards.shared_cards(_ds(spark, folder).receipts)


def customer_return_forecast(spark, folder) -> DataFrame:
    """Chance that each customer buys again within 30 days of the analysis time."""
    ds = _ds(spark, folder)
    return forecast.customer_return_forecast(ds.lines, ds.as_of)


def customer_households(spark, folder) -> DataFrame:
    """Customers who share an e-mail address or phone number."""
    return contacts.customer_households(_ds(spark, folder).personal_data)


def customer_segment_moves(spark, folder, target=None) -> DataFrame:
    """Store every month's customer segments; returns the moves between them.

    The table customer_segments under `target` gets a new version.
    """
    ds = _ds(spark, folder)
    root = target or new_run_dir(spark, "customer_segment_moves")
    write_version(cust.monthly_segments(ds.lines, ds.as_of), root, "customer_segments")
    return cust.segment_moves(read_table(spark, root, "customer_segments"))


def segment_summary(spark, folder) -> DataFrame:
    ds = _ds(spark, folder)
    return cust.segment_summary(cust.customers(ds.lines, ds.as_of))


# Periods and groups

def _history_job(fn):
    def job(spark, folder):
        ds = _ds(spark, folder)
        return fn(ds.history, ds.as_of)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


group_min_discount = _history_job(grp.group_min_discount)
group_purchase_span = _history_job(grp.group_purchase_span)
periods = _history_job(grp.periods)
group_affinity_index = _history_job(grp.group_affinity_index)
group_churn_rate = _history_job(grp.group_churn_rate)
group_purchase_intervals = _history_job(grp.group_purchase_intervals)
group_stability_index = _history_job(grp.group_stability_index)
group_discount_share = _history_job(grp.group_discount_share)
group_average_discount = _history_job(grp.group_average_discount)
groups = _history_job(grp.groups)


def group_margin_period(spark, folder) -> DataFrame:
    """Margin over all purchases up to the analysis time (days = NULL)."""
    ds = _ds(spark, folder)
    return grp.group_margin_period(ds.history, ds.as_of, None)


def group_margin_quantity(spark, folder) -> DataFrame:
    """Margin over all purchases up to the analysis time (n = NULL)."""
    ds = _ds(spark, folder)
    return grp.group_margin_quantity(ds.history, ds.as_of, None)


def group_margin(spark, folder) -> DataFrame:
    """The margin entry point with its defaults ('period', count NULL)."""
    ds = _ds(spark, folder)
    return grp.group_margin(ds.history, ds.as_of)


# Offers

def _offer_history(ds: Dataset) -> DataFrame:
    """What offers need of the purchase history, written once; fails before that without an analysis time."""
    _ = ds.as_of
    return stored(facts.offer_history(ds), "history")


def _offer_groups(history: DataFrame, ds: Dataset) -> DataFrame:
    """What offers need of the groups view, written once: they read it several times."""
    return stored(grp.offer_groups(history, ds.as_of), "groups")


def offer_reward(spark, folder) -> DataFrame:
    """Rewards under the average-check example limits (4, 80, 50)."""
    ds = _ds(spark, folder)
    p = AVERAGE_CHECK_EXAMPLE
    return off.offer_reward(
        _offer_groups(_offer_history(ds), ds), ds.groups_sku, p["max_churn"], p["max_discount_share"], p["margin_share"]
    )


def target_check_period(spark, folder) -> DataFrame:
    """Targets over the example period, resolved like the offer job, coef 1.3."""
    ds = _ds(spark, folder)
    earliest, _ = off.offer_scalars(ds.history)
    first, last = off.resolve_period(earliest, ds.as_of, *AVERAGE_CHECK_PERIOD)
    return off.target_check_period(ds.history, first, last, AVERAGE_CHECK_EXAMPLE["coef"])


def target_check_quantity(spark, folder) -> DataFrame:
    """Targets over each customer's newest 79 lines, coef 1.3."""
    ds = _ds(spark, folder)
    return off.target_check_quantity(ds.history, AVERAGE_CHECK_EXAMPLE["n"], AVERAGE_CHECK_EXAMPLE["coef"])


def offer_parameter_defaults(spark, folder) -> DataFrame:
    """Defaults resolved for the example period with a NULL line count."""
    ds = _ds(spark, folder)
    return off.offer_parameter_defaults(ds.history, ds.as_of, *AVERAGE_CHECK_PERIOD, None)


def offers_average_check_period(spark, folder) -> DataFrame:
    """Method 1 over the example period with the default coefficient and limits."""
    ds = _ds(spark, folder)
    history = _offer_history(ds)
    return off.offers_average_check_period(
        history, _offer_groups(history, ds), ds.groups_sku, ds.as_of, *AVERAGE_CHECK_PERIOD, 1, 1, 100, 100,
    )


def offers_average_check_quantity(spark, folder) -> DataFrame:
    """Method 2 with the example parameters (n 80, coef 1.3, limits 4, 80, 50)."""
    ds = _ds(spark, folder)
    history = _offer_history(ds)
    return off.offers_average_check_quantity(
        history, _offer_groups(history, ds), ds.groups_sku, **AVERAGE_CHECK_EXAMPLE
    )


def offers_average_check(spark, folder) -> DataFrame:
    """The entry point with all its defaults (method 1, whole history)."""
    ds = _ds(spark, folder)
    history = _offer_history(ds)
    return off.offers_average_check(history, _offer_groups(history, ds), ds.groups_sku, ds.as_of)


def offers_visit_frequency(spark, folder) -> DataFrame:
    """Visit-frequency offers with the example parameters."""
    ds = _ds(spark, folder)
    history = _offer_history(ds)
    active = cust.customer_stats(history, ds.as_of).where("customer_inactive_period IS NOT NULL")
    return off.offers_visit_frequency(
        active, _offer_groups(history, ds), ds.groups_sku, **VISIT_FREQUENCY_EXAMPLE
    )


def offers_cross_sell(spark, folder) -> DataFrame:
    """Cross-selling offers with the example parameters (1, 2, 0.7, 80, 100)."""
    ds = _ds(spark, folder)
    return off.offers_cross_sell(_offer_groups(_offer_history(ds), ds), ds.sku, ds.stores, **CROSS_SELL_EXAMPLE)


def sku_max_margin(spark, folder) -> DataFrame:
    return catalogue.sku_max_margin(_ds(spark, folder).stores)


def sku_group_share(spark, folder) -> DataFrame:
    ds = _ds(spark, folder)
    return catalogue.sku_group_share(ds.sku, ds.stores)


def sku_bought_together(spark, folder) -> DataFrame:
    """Pairs of SKUs on the same receipts, with their lift."""
    return catalogue.sku_bought_together(_ds(spark, folder).checks)


# Validation

def check_required(spark, folder) -> DataFrame:
    return val.check_required(_ds(spark, folder))


def check_primary_key(spark, folder) -> DataFrame:
    return val.check_primary_key(_ds(spark, folder))


def check_foreign_key(spark, folder) -> DataFrame:
    return val.check_foreign_key(_ds(spark, folder))


def check_name_case(spark, folder) -> DataFrame:
    return val.check_name_case(_ds(spark, folder))


def check_email(spark, folder) -> DataFrame:
    return val.check_email(_ds(spark, folder))


def check_phone(spark, folder) -> DataFrame:
    return val.check_phone(_ds(spark, folder))


def validate_dataset(spark, folder) -> DataFrame:
    return val.validate_dataset(_ds(spark, folder))


def check_analysis_date(spark, folder) -> DataFrame:
    return val.check_analysis_date(_ds(spark, folder))


def check_price_duplicates(spark, folder) -> DataFrame:
    return val.check_price_duplicates(_ds(spark, folder).stores)


def check_unmatched_lines(spark, folder) -> DataFrame:
    ds = _ds(spark, folder)
    return val.check_unmatched_lines(ds.receipts, ds.checks)


def check_receipt_totals(spark, folder) -> DataFrame:
    """Receipts whose total differs from the sum of their lines."""
    ds = _ds(spark, folder)
    return val.check_receipt_totals(ds.receipts, ds.checks)


# Files, tables and streams.  These jobs write under a fresh folder of the
# shared output root (spark.tillroll.outputDir, else spark.checkpoint.dir).
# Those with a `target` write there instead if it is given: a table is then
# replaced by its new version, and a stream goes on where it stopped.

def export_delimited(spark, folder) -> DataFrame:
    """Write personal_data as a tab-separated file; returns its lines."""
    from tillroll.sources.delimited import export_delimited as write

    path = f"{new_run_dir(spark, 'export_delimited')}/Personal_Data.tsv"
    write(_ds(spark, folder).personal_data, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def export_dataset(spark, folder) -> DataFrame:
    """Write all eight tables as .tsv and .csv files; returns line counts."""
    from tillroll.sources.dataset_io import export_dataset as write

    return write(spark, _ds(spark, folder).tables, new_run_dir(spark, "export_dataset"))


def refresh_views(spark, folder, target=None) -> DataFrame:
    """Materialise the five views; returns their row counts."""
    from tillroll.sources.views import refresh_views as refresh

    return refresh(_ds(spark, folder), target or new_run_dir(spark, "refresh_views"))


def _example_campaign(ds: Dataset) -> DataFrame:
    history = _offer_history(ds)
    detail = _offer_groups(history, ds)
    active = cust.customer_stats(history, ds.as_of).where("customer_inactive_period IS NOT NULL")
    return off.offer_campaign(
        off.offers_average_check_quantity(history, detail, ds.groups_sku, **AVERAGE_CHECK_EXAMPLE),
        off.offers_visit_frequency(active, detail, ds.groups_sku, **VISIT_FREQUENCY_EXAMPLE),
        off.offers_cross_sell(detail, ds.sku, ds.stores, **CROSS_SELL_EXAMPLE),
    )


def offer_campaign_summary(spark, folder) -> DataFrame:
    """Offers and customers per offer type and depth for the example campaign."""
    ds = _ds(spark, folder)
    return off.offer_campaign_summary(_example_campaign(ds))


def campaign_results(spark, folder) -> DataFrame:
    """Results of the example campaign over the dates of its visit offers."""
    ds = _ds(spark, folder)
    campaign = _example_campaign(ds)
    first, last = VISIT_FREQUENCY_EXAMPLE["first"], VISIT_FREQUENCY_EXAMPLE["last"]
    # The receipts of these dates are few, so they are chosen before the lines join them.
    owners = facts.receipt_owners(ds.with_tables(receipts=off.within(ds.receipts, first, last)))
    lines = facts.common_data(ds, ds.as_of, stored(owners, "campaign-receipts"))
    return off.campaign_results(campaign, lines, ds.sku, first, last)


def campaign_mailing(spark, folder) -> DataFrame:
    """Write the example campaign as a tab-separated mailing list; returns its rows."""
    from tillroll.sources.delimited import export_delimited as write

    ds = _ds(spark, folder)
    mailing = stored(off.campaign_mailing(_example_campaign(ds), ds.personal_data), "mailing")
    write(mailing, f"{new_run_dir(spark, 'campaign_mailing')}/Campaign_Mailing.tsv")
    return mailing


def sales_report(spark, folder, target=None) -> DataFrame:
    """Store sales by month, store and product group with all subtotals; returns
    the report.  The table sales_report under `target` gets a new version."""
    ds = _ds(spark, folder)
    root = target or new_run_dir(spark, "sales_report")
    write_version(sales.sales_report(ds.checks, ds.receipts, ds.sku), root, "sales_report")
    return read_table(spark, root, "sales_report")


def offer_campaign(spark, folder, target=None) -> DataFrame:
    """Publish the three offer kinds with their example parameters as one
    campaign table; returns the written table."""
    ds = _ds(spark, folder)
    campaign = _example_campaign(ds)
    root = target or new_run_dir(spark, "offer_campaign")
    write_version(campaign, root, "offer_campaign")
    return read_table(spark, root, "offer_campaign")


def stream_line_quarantine(spark, folder, target=None) -> DataFrame:
    """Stream the receipt lines through the line checks; returns the
    quarantined lines once the stream has caught up."""
    from tillroll.streaming.quarantine import LineStore, start_line_quarantine
    from tillroll.streaming.sources import table_stream

    ds = _ds(spark, folder)
    root = target or new_run_dir(spark, "stream_line_quarantine")
    start_line_quarantine(
        table_stream(spark, folder, "checks"), ds.receipts, ds.sku, root
    ).awaitTermination()
    return LineStore(spark, root).quarantined()


def stream_purchase_history(spark, folder, target=None) -> DataFrame:
    """Stream the receipt lines into stored history contributions and write
    the history they add up to as a table; returns that table."""
    from tillroll.streaming.history import history_from_contributions, read_contributions, start_history_stream
    from tillroll.streaming.sources import table_stream

    ds = _ds(spark, folder)
    root = target or new_run_dir(spark, "stream_purchase_history")
    start_history_stream(
        ds, table_stream(spark, folder, "checks"),
        f"{root}/contributions", f"{root}/_checkpoints/history",
    ).awaitTermination()
    write_version(history_from_contributions(read_contributions(spark, f"{root}/contributions")), root, "purchase_history")
    return read_table(spark, root, "purchase_history")


def stream_customers(spark, folder, target=None) -> DataFrame:
    """Stream receipts and lines into stored tables and write the customers
    table from what has arrived; returns that table."""
    from tillroll.streaming.customers import arrived_customers, start_customer_streams
    from tillroll.streaming.sources import table_stream

    root = target or new_run_dir(spark, "stream_customers")
    for query in start_customer_streams(
        table_stream(spark, folder, "receipts"),
        table_stream(spark, folder, "checks"),
        root,
    ):
        query.awaitTermination()
    write_version(arrived_customers(_ds(spark, folder), root), root, "customers")
    return read_table(spark, root, "customers")
