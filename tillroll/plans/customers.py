"""Customer metrics, the 27 segments and the primary store.

All per-customer measures come from one aggregate over the lines, which Spark
combines map-side, so a customer with a large share of the lines costs no
more than any other.  Segments need no ranking: the customers at their limits
are searched for, and all others are compared with them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    days_between,
    latest_then_lowest,
    lowest_id_of,
    safe_ratio,
    whole_days_between,
)
from tillroll.operators import row_number_within, rows_at, up_to
from tillroll.plans.facts import summed_checks
from tillroll.sources.staging import stored

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_average_check",
    "customer_average_check_segment",
    "customer_frequency",
    "customer_frequency_segment",
    "customer_inactive_period",
    "customer_churn_rate",
    "customer_churn_segment",
    "customer_segment",
    "customer_primary_store",
]


def customer_stats(lines: DataFrame, as_of: datetime) -> DataFrame:
    """One aggregate row per customer in `lines` with every raw measure.

    Averages and counts run over receipt lines: a receipt with k lines counts
    k times.  Only the inactivity looks at lines up to `as_of`.  Rows of
    `history_detail` serve as well as the lines they sum up.
    """
    ts = F.col("transaction_datetime")
    a = F.lit(as_of).cast("timestamp_ntz")
    summed = "lines" in lines.columns
    stats = lines.groupBy("customer_id").agg(
        F.sum(summed_checks() if summed else "transaction_summ").alias("_summ"),
        F.sum("lines" if summed else F.lit(1)).alias("_lines"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.max(F.when(ts <= a, ts)).alias("_last_until_as_of"),
        F.max(latest_then_lowest(ts, F.col("transaction_store_id"))).alias("_latest"),
    )
    return _with_measures(stats, F.col("_last_until_as_of"), a).select(
        "customer_id", *_MEASURES, lowest_id_of(F.col("_latest")).alias("customer_primary_store")
    )


_MEASURES = [
    "customer_average_check",
    "customer_frequency",
    "_frequency_rank_key",
    "customer_inactive_period",
    "customer_churn_rate",
]


def _with_measures(stats: DataFrame, last: Column, as_of: Column) -> DataFrame:
    """Add _MEASURES to rows with _summ, _lines, _first and _last; `last` is the
    latest purchase up to `as_of`."""
    return stats.withColumns(
        {
            "customer_average_check": F.col("_summ").cast("double") / F.col("_lines"),
            "customer_frequency": days_between("_first", "_last") / F.col("_lines"),
            # Whole days over lines: the ranking key of the frequency segment.
            "_frequency_rank_key": whole_days_between("_first", "_last").cast("double") / F.col("_lines"),
            "customer_inactive_period": days_between(last, as_of),
        }
    ).withColumn(
        "customer_churn_rate",
        safe_ratio(F.col("customer_inactive_period"), F.col("customer_frequency")),
    )


CHECK_LABELS = ("High", "Medium", "Low")
FREQUENCY_LABELS = ("Often", "Occasionally", "Rarely")


def _check_order() -> list[Column]:
    """Highest average check first; customers without one come last."""
    return [-F.coalesce("customer_average_check", F.lit(-1e300)), F.col("customer_id")]


def _frequency_order() -> list[Column]:
    return [F.coalesce("_frequency_rank_key", F.lit(-1e300)), F.col("customer_id")]


def _label(stats: DataFrame, order: list[Column], labels: tuple[str, str, str]) -> Column:
    """The first label for the first 10% of all customers in `order`, the second up to 35%."""
    n = stats.count()
    top, middle = (up_to(order, row) for row in rows_at(stats, order, [n * 10 // 100, n * 35 // 100]))
    return F.when(top, labels[0]).when(middle, labels[1]).otherwise(labels[2])


def _rank_label(rank: str, total: str, labels: tuple[str, str, str]) -> Column:
    r = F.col(rank) * 100
    n = F.col(total)
    return F.when(r <= n * 10, labels[0]).when(r <= n * 35, labels[1]).otherwise(labels[2])


def with_segments(stats: DataFrame, within: str | None = None) -> DataFrame:
    """Add the check, frequency and churn labels and the segment code.

    Ranks number all customers in `stats`, or those with the same value of
    `within`: check descending, whole-day frequency ascending, ties by
    customer_id.  rank*100 <= 10N is the top label, <= 35N the middle one.
    """
    if within is None:
        stats = stored(stats, "customer-stats")
        check, frequency = _label(stats, _check_order(), CHECK_LABELS), _label(stats, _frequency_order(), FREQUENCY_LABELS)
    else:
        stats = row_number_within(stats, within, _check_order(), "_check_rank", total_name="_customers")
        stats = row_number_within(stats, within, _frequency_order(), "_frequency_rank")
        check = _rank_label("_check_rank", "_customers", CHECK_LABELS)
        frequency = _rank_label("_frequency_rank", "_customers", FREQUENCY_LABELS)
    churn = F.col("customer_churn_rate")
    labelled = stats.select(
        "*",
        check.alias("customer_average_check_segment"),
        frequency.alias("customer_frequency_segment"),
        F.when(churn.between(0, 2), "Low")
        .when(churn.between(2, 5), "Medium")
        .otherwise("High")
        .alias("customer_churn_segment"),
    )
    code = (
        F.when(F.col("customer_churn_segment") == "Low", 1)
        .when(F.col("customer_churn_segment") == "Medium", 2)
        .otherwise(3)
        + F.when(F.col("customer_frequency_segment") == "Often", 6)
        .when(F.col("customer_frequency_segment") == "Occasionally", 3)
        .otherwise(0)
        + F.when(F.col("customer_average_check_segment") == "High", 18)
        .when(F.col("customer_average_check_segment") == "Medium", 9)
        .otherwise(0)
    )
    return labelled.withColumn("customer_segment", code.cast("int"))


def customers(lines: DataFrame, as_of: datetime) -> DataFrame:
    """The customer view: customers with a line at or before `as_of`.

    Ranks are taken over every customer in the lines before the others drop.
    """
    seg = with_segments(customer_stats(lines, as_of))
    return seg.where(F.col("customer_inactive_period").isNotNull()).select(CUSTOMER_COLUMNS)


def customer_average_check(lines: DataFrame, as_of: datetime) -> DataFrame:
    return customer_stats(lines, as_of).select("customer_id", "customer_average_check")


def customer_average_check_segment(lines: DataFrame, as_of: datetime) -> DataFrame:
    stats = stored(customer_stats(lines, as_of).select("customer_id", "customer_average_check"), "customer-checks")
    return stats.withColumn("customer_average_check_segment", _label(stats, _check_order(), CHECK_LABELS))


def customer_frequency(lines: DataFrame, as_of: datetime) -> DataFrame:
    return customer_stats(lines, as_of).select("customer_id", "customer_frequency")


def customer_frequency_segment(lines: DataFrame, as_of: datetime) -> DataFrame:
    stats = stored(customer_stats(lines, as_of).select("customer_id", "customer_frequency", "_frequency_rank_key"), "customer-frequencies")
    return stats.select("customer_id", "customer_frequency", _label(stats, _frequency_order(), FREQUENCY_LABELS).alias("customer_frequency_segment"))


def customer_inactive_period(lines: DataFrame, as_of: datetime) -> DataFrame:
    return (
        customer_stats(lines, as_of)
        .where(F.col("customer_inactive_period").isNotNull())
        .select("customer_id", "customer_inactive_period")
    )


def customer_churn_rate(lines: DataFrame, as_of: datetime) -> DataFrame:
    return (
        customer_stats(lines, as_of)
        .where(F.col("customer_inactive_period").isNotNull())
        .select("customer_id", "customer_churn_rate")
    )


def customer_churn_segment(lines: DataFrame, as_of: datetime) -> DataFrame:
    churn = F.col("customer_churn_rate")
    return customer_churn_rate(lines, as_of).withColumn(
        "customer_churn_segment",
        F.when(churn.between(0, 2), "Low").when(churn.between(2, 5), "Medium").otherwise("High"),
    )


def customer_segment(lines: DataFrame, as_of: datetime) -> DataFrame:
    return customers(lines, as_of).select("customer_id", "customer_segment")


def customer_primary_store(lines: DataFrame, as_of: datetime) -> DataFrame:
    """The store of the latest line; lowest store id among ties."""
    return customer_stats(lines, as_of).select("customer_id", "customer_primary_store")


def customer_recent_stores(lines: DataFrame) -> DataFrame:
    """Per customer and store, the number of recent lines bought there.

    A line is recent when fewer than three of the customer's lines are
    strictly later.  Only the customer's three newest distinct times can
    qualify, so a top-3 window (which Spark limits map-side, before the
    shuffle) finds them; the per-(customer, time, store) counts are then
    joined on (customer, time), an even key.
    """
    ts = "transaction_datetime"
    per_store = lines.groupBy("customer_id", ts, "transaction_store_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_time = per_store.groupBy("customer_id", ts).agg(F.sum("_n").alias("_n"))
    newest = Window.partitionBy("customer_id").orderBy(F.col(ts).desc())
    recent_times = (
        per_time.withColumn("_pos", F.row_number().over(newest))
        .where(F.col("_pos") <= 3)
        .withColumn(
            "_later",
            F.coalesce(
                F.sum("_n").over(newest.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .where(F.col("_later") < 3)
        .select("customer_id", ts)
    )
    return (
        per_store.join(recent_times, ["customer_id", ts])
        .groupBy("customer_id", "transaction_store_id")
        .agg(F.sum("_n").alias("count_of_stores"))
    )


def customer_loyal_store(lines: DataFrame) -> DataFrame:
    """Customers whose recent lines were all bought in one store."""
    return (
        customer_recent_stores(lines)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_stores"),
            F.min("transaction_store_id").alias("customer_primary_store"),
        )
        .where(F.col("_stores") == 1)
        .select("customer_id", "customer_primary_store")
    )


def segment_summary(customer_view: DataFrame) -> DataFrame:
    """Size and spend of each customer segment present."""
    return customer_view.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("customer_average_check").alias("mean_average_check"),
        F.avg("customer_churn_rate").alias("mean_churn_rate"),
    )


def customer_store_visits(lines: DataFrame) -> DataFrame:
    """Lines and distinct receipts of each customer in each store."""
    receipts = lines.groupBy("customer_id", "transaction_store_id", "transaction_id").agg(F.count(F.lit(1)).alias("n"))
    return receipts.groupBy("customer_id", "transaction_store_id").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("receipts")
    )


def monthly_segments(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Every customer's segment at the start of each month up to `as_of`.

    A snapshot ranks the customers with a purchase by then and knows no later
    one.  The lines are summed per customer and month once; running totals give
    each snapshot, so the work does not repeat with the number of months.
    Returns snapshot_date, customer_id and customer_segment.
    """
    ts = F.col("transaction_datetime")
    month = F.trunc(ts.cast("date"), "month")
    # The first snapshot that sees a purchase: midnight itself still counts.
    since = F.when(ts == month.cast("timestamp_ntz"), month).otherwise(F.add_months(month, 1))
    last = F.lit(as_of.date().replace(day=1))
    months = stored(
        lines.groupBy("customer_id", since.alias("_since")).agg(
            F.sum("transaction_summ").alias("_summ"), F.count(F.lit(1)).alias("_lines"),
            F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        ),
        "customer-months",
    )
    earliest = months.agg(F.min("_first")).first()[0]
    # A customer has at most one row per month here.
    by_month = Window.partitionBy("customer_id").orderBy("_since")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("_since").over(by_month), -1), last)
    totals = months.where(F.col("_since") <= last).select(
        "customer_id",
        F.sum("_summ").over(so_far).alias("_summ"), F.sum("_lines").over(so_far).alias("_lines"),
        F.min("_first").over(so_far).alias("_first"), F.max("_last").over(so_far).alias("_last"),
        "_since", until.alias("_until"),
    )
    snapshots = totals.select(
        "*", F.explode(F.sequence("_since", "_until", F.expr("INTERVAL 1 MONTH"))).alias("snapshot_date")
    ).where(F.col("snapshot_date").cast("timestamp_ntz") > F.lit(earliest).cast("timestamp_ntz"))
    measured = _with_measures(snapshots, F.col("_last"), F.col("snapshot_date").cast("timestamp_ntz"))
    return with_segments(measured.select("snapshot_date", "customer_id", *_MEASURES), "snapshot_date").select(
        "snapshot_date", "customer_id", "customer_segment"
    )


def segment_moves(segments: DataFrame) -> DataFrame:
    """How many customers went from one segment to another between snapshots.

    `segments` comes from `monthly_segments`, where a customer has every month
    after its first.  previous_segment is 0 for customers that are new.
    """
    before = F.lag("customer_segment", 1, 0).over(Window.partitionBy("customer_id").orderBy("snapshot_date"))
    return (
        segments.select("snapshot_date", before.alias("previous_segment"), F.col("customer_segment").alias("segment"))
        .groupBy("snapshot_date", "previous_segment", "segment").agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, the share that buys in each later one.

    One row per cohort and calendar month up to the latest in `lines`, also for
    months in which nobody of the cohort bought.
    """
    month = F.trunc(F.col("transaction_datetime").cast("date"), "month")
    # A customer has at most one row per month here.
    bought = lines.select("customer_id", month.alias("month")).distinct().select(
        F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month"), "month"
    )
    active = stored(bought.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active")), "cohorts")
    latest = active.agg(F.max("month")).first()[0]
    every = F.explode(F.sequence("cohort_month", F.lit(latest).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("active").alias("customers"), every)
    return cohorts.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "customers",
        F.coalesce("active", F.lit(0)).alias("active"), (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"),
    )
