"""Purchase periods and customer x product-group metrics.

Everything derives from the purchase history.  A pair's purchases are summed up
per calendar day and then per pair; running counts along each customer's
timeline, also split by day, give the affinity, and the gaps between a pair's
days the stability.  No range join, self-join or per-customer window over all of
a customer's rows is needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import safe_ratio, whole_days_between
from tillroll.operators import next_later_time, rows_at, spread, timeline_position, up_to
from tillroll.sources.staging import stored

PAIR = ["customer_id", "group_id"]
TS = "transaction_datetime"

PERIOD_COLUMNS = [
    "customer_id",
    "group_id",
    "first_group_purchase_date",
    "last_group_purchase_date",
    "group_purchase",
    "group_frequency",
    "group_min_discount",
]

GROUP_COLUMNS = [
    "customer_id",
    "group_id",
    "group_affinity_index",
    "group_churn_rate",
    "group_stability_index",
    "group_margin",
    "group_discount_share",
    "group_minimum_discount",
    "group_average_discount",
]


def purchase_margin():
    """Margin of one purchase, exact: both sides fit decimal(30,18) (values
    below 10^12), so the difference keeps all 18 decimals."""
    paid = F.col("group_summ_paid").cast("decimal(30,18)")
    return paid - F.col("cost_exact").cast("decimal(30,18)")


def _totals(as_of: datetime) -> list[tuple]:
    """Name, aggregate and input of each total over a pair's purchases."""
    ts = F.col(TS)
    until = ts <= F.lit(as_of).cast("timestamp_ntz")
    return [
        ("first_group_purchase_date", F.min, ts),
        ("last_group_purchase_date", F.max, ts),
        ("group_purchase", F.sum, F.lit(1)),
        ("_summ", F.sum, F.col("group_summ")),
        ("_paid", F.sum, F.col("group_summ_paid")),
        ("_margin_until_as_of", F.sum, F.when(until, purchase_margin())),
        ("_has_margin", F.max, until & purchase_margin().isNotNull()),
        ("_nonneg_lines", F.sum, F.col("nonneg_lines")),
        ("_discounted_lines", F.sum, F.col("discounted_lines")),
        ("_min_rate", F.min, F.col("min_rate")),
        ("_max_margin_rate", F.max, F.col("max_margin_rate")),
        ("_min_margin_rate", F.min, F.col("min_margin_rate")),
    ]


def _span_days():
    return whole_days_between("first_group_purchase_date", "last_group_purchase_date") + 1


def _frequency():
    return _span_days() / F.col("group_purchase")


def _min_discount():
    return F.coalesce(F.col("_min_rate"), F.lit(0))


def _churn_rate(as_of: datetime):
    return whole_days_between("last_group_purchase_date", F.lit(as_of).cast("timestamp_ntz")) / _frequency()


def _with_measures(stats: DataFrame, as_of: datetime) -> DataFrame:
    """Add the measures that a pair's totals give."""
    return stats.select(
        "*",
        _span_days().alias("_span_days"),
        _frequency().alias("group_frequency"),
        _min_discount().alias("_min_discount_exact"),
        _min_discount().cast("double").alias("group_min_discount"),
        _churn_rate(as_of).alias("group_churn_rate"),
        (F.col("_discounted_lines") / F.col("group_purchase")).alias("group_discount_share"),
        safe_ratio(F.col("_paid"), F.col("_summ")).alias("group_average_discount"),
        F.col("_margin_until_as_of").cast("double").alias("group_margin"),
    )


def pair_stats(history: DataFrame, as_of: datetime) -> DataFrame:
    """One row per (customer, group) in the history with the pair's measures.

    group_frequency = (whole days first..last + 1) / purchases.  The churn
    rate uses whole days from the last purchase to `as_of` and can be
    negative; the margin counts purchases up to `as_of` only.
    """
    return _with_measures(history.groupBy(*PAIR).agg(*[total(c).alias(name) for name, total, c in _totals(as_of)]), as_of)


def pair_timelines(history: DataFrame) -> DataFrame:
    """Per pair, the two measures that need the order of purchases, and the totals found on the way.

    group_affinity_index = purchases / the customer's history rows from the
    pair's first to its last purchase, read off as (rows up to the last) - (rows
    before the first).

    group_stability_index = mean of |gap - f| / f over the whole days between
    neighbouring purchase times, with f = S / n (S = span days + 1, n =
    purchases); NULL without a gap.  It equals sum |gap * n - S| / (S * gaps),
    summed in integers.  Gaps inside a day are 0 days, so only their number
    matters, and the gaps between days follow from one row per pair and day.

    Only ids, times and counts move here; amounts are summed up apart.
    """
    count = history.count()
    rows = history.select(*PAIR, TS, "nonneg_lines")
    placed = timeline_position(spread(rows, count, "customer_id", F.to_date(TS)), ["customer_id"], TS, "_rows_before", "_rows_upto", day="_day")
    totals = [
        ("_first", F.min, F.col(TS)),
        ("_last", F.max, F.col(TS)),
        ("_purchases", F.sum, F.lit(1)),
        ("_nonneg_lines", F.sum, F.col("nonneg_lines")),
        ("_before_first", F.min, F.col("_rows_before")),
        ("_upto_last", F.max, F.col("_rows_upto")),
    ]
    again = [total(name).alias(name) for name, total, _ in totals]
    days = (
        placed.groupBy(*PAIR, "_day", TS).agg(*[total(c).alias(name) for name, total, c in totals])
        .groupBy(*PAIR, "_day").agg(F.count(F.lit(1)).alias("_times"), *again)
    )
    # Most days have one purchase: differences, mostly 0 and 1, take less room on the way than times and positions.
    moved = days.select(
        *PAIR, "_first", "_purchases", "_nonneg_lines", "_times", "_before_first",
        (F.col("_last") - F.col("_first")).alias("_lasting"), (F.col("_upto_last") - F.col("_before_first")).alias("_among"),
    )
    placed_days = spread(moved, count, *PAIR).select(
        "*", (F.col("_first") + F.col("_lasting")).alias("_last"), (F.col("_before_first") + F.col("_among")).alias("_upto_last")
    )
    # A pair has at most one row per calendar day here.
    pair = Window.partitionBy(*PAIR)
    span = whole_days_between(F.min("_first").over(pair), F.max("_last").over(pair)) + 1
    gap = whole_days_between("_last", F.lead("_first").over(pair.orderBy("_first")))
    gaps = placed_days.select("*", span.alias("_span"), F.sum("_purchases").over(pair).alias("_n"), gap.alias("_gap"))
    between = F.coalesce(F.abs(F.col("_gap") * F.col("_n") - F.col("_span")), F.lit(0))
    stats = gaps.groupBy(*PAIR).agg(
        *again,
        F.max("_span").alias("_span"),
        F.sum(between + (F.col("_times") - 1) * F.col("_span")).alias("_deviation"),
        (F.sum("_times") - 1).alias("_gaps"),
    )
    return stats.select(
        *PAIR,
        F.col("_first").alias("first_group_purchase_date"),
        F.col("_last").alias("last_group_purchase_date"),
        F.col("_purchases").alias("group_purchase"),
        "_nonneg_lines",
        (F.col("_purchases") / (F.col("_upto_last") - F.col("_before_first"))).alias("group_affinity_index"),
        safe_ratio(F.col("_deviation"), F.col("_span").cast("double") * F.col("_gaps")).alias("group_stability_index"),
    )


def _in_periods():
    """Whether a pair has a line whose discount is not negative."""
    return F.col("_nonneg_lines") > 0


def periods_detail(history: DataFrame, as_of: datetime) -> DataFrame:
    """Pairs with at least one line whose discount is not negative."""
    return pair_stats(history, as_of).where(_in_periods())


def group_min_discount(history: DataFrame, as_of: datetime) -> DataFrame:
    return periods_detail(history, as_of).select(*PAIR, "group_min_discount")


def group_purchase_span(history: DataFrame, as_of: datetime) -> DataFrame:
    return pair_stats(history, as_of).select(
        *PAIR,
        "first_group_purchase_date",
        "last_group_purchase_date",
        "group_purchase",
        "group_frequency",
    )


def periods(history: DataFrame, as_of: datetime) -> DataFrame:
    """The periods view."""
    return periods_detail(history, as_of).select(PERIOD_COLUMNS)


def purchase_intervals(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair of `pairs` and distinct purchase time, whole days to the
    next later purchase time of the pair."""
    return next_later_time(history, PAIR, TS, "_next").select(
        *PAIR, TS, whole_days_between(TS, "_next").alias("purchase_interval")
    ).join(pairs.select(*PAIR), PAIR, "left_semi")


def pair_measures(history: DataFrame, as_of: datetime) -> DataFrame:
    """Every measure of each (customer, group), for the periods and the groups view.

    Times and counts come from the timelines, so only amounts are summed up beside
    them; totals that a caller drops are never computed.
    """
    timelines = pair_timelines(history)
    amounts = history.groupBy(*PAIR).agg(
        *[total(c).alias(name) for name, total, c in _totals(as_of) if name not in timelines.columns]
    )
    return _with_measures(timelines.join(amounts, PAIR), as_of).withColumn("group_minimum_discount", F.col("group_min_discount"))


def _in_groups():
    """Whether a pair is in the groups view: it has a non-negative discount line
    (periods), two distinct purchase times (stability), a discounted line and a
    purchase at or before the analysis time (margin)."""
    return _in_periods() & F.col("group_stability_index").isNotNull() & (F.col("_discounted_lines") > 0) & F.col("_has_margin")


def groups_detail(history: DataFrame, as_of: datetime) -> DataFrame:
    """The groups view plus the internal columns the offers need."""
    return pair_measures(history, as_of).where(_in_groups())


def offer_groups(history: DataFrame, as_of: datetime) -> DataFrame:
    """The rows of `groups_detail` with the measures that offers need, from `facts.offer_history`."""
    until = F.col(TS) <= F.lit(as_of).cast("timestamp_ntz")
    shared = ("_discounted_lines", "_min_rate", "_max_margin_rate")
    totals = history.groupBy(*PAIR).agg(
        *[total(c).alias(name) for name, total, c in _totals(as_of) if name in shared],
        F.max(until & F.col("has_margin")).alias("_has_margin"),
    )
    return pair_timelines(history).join(totals, PAIR).where(_in_groups()).select(
        *PAIR,
        "group_purchase",
        "group_affinity_index",
        _churn_rate(as_of).alias("group_churn_rate"),
        "group_stability_index",
        "_discounted_lines",
        _min_discount().alias("_min_discount_exact"),
        "_max_margin_rate",
    )


def periods_and_groups(history: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """The periods view and the groups view, from measures that are taken and stored once."""
    measures = F.struct(*[c for c in GROUP_COLUMNS if c not in PAIR])
    pairs = stored(
        pair_measures(history, as_of).where(_in_periods()).select(*PERIOD_COLUMNS, F.when(_in_groups(), measures).alias("_group")),
        "pairs",
    )
    return pairs.select(PERIOD_COLUMNS), pairs.where(F.col("_group").isNotNull()).select(*PAIR, "_group.*")


def groups(history: DataFrame, as_of: datetime) -> DataFrame:
    """The groups view."""
    return groups_detail(history, as_of).select(GROUP_COLUMNS)


def group_affinity_index(history: DataFrame, as_of: datetime) -> DataFrame:
    return pair_timelines(history).where(_in_periods()).select(*PAIR, "group_affinity_index")


def group_churn_rate(history: DataFrame, as_of: datetime) -> DataFrame:
    return periods_detail(history, as_of).select(*PAIR, "group_churn_rate")


def group_purchase_intervals(history: DataFrame, as_of: datetime) -> DataFrame:
    return purchase_intervals(history, periods_detail(history, as_of))


def group_stability_index(history: DataFrame, as_of: datetime) -> DataFrame:
    found = pair_timelines(history).where(_in_periods() & F.col("group_stability_index").isNotNull())
    return found.select(*PAIR, "group_stability_index")


def group_discount_share(history: DataFrame, as_of: datetime) -> DataFrame:
    return (
        periods_detail(history, as_of)
        .where(F.col("_discounted_lines") > 0)
        .select(*PAIR, "group_discount_share")
    )


def group_average_discount(history: DataFrame, as_of: datetime) -> DataFrame:
    return pair_stats(history, as_of).select(*PAIR, "group_average_discount")


def _margin(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR).agg(
        F.sum(purchase_margin()).cast("double").alias("group_margin")
    ).select(
        F.col("customer_id").alias("result_customer_id"),
        F.col("group_id").alias("result_group_id"),
        "group_margin",
    )


def group_margin_period(history: DataFrame, as_of: datetime, days: int | None = None) -> DataFrame:
    """Margin per pair over purchases up to `as_of` whose calendar date is at
    least date(as_of) - days; all purchases up to `as_of` when days is None."""
    a = F.lit(as_of).cast("timestamp_ntz")
    rows = history.where(F.col(TS) <= a)
    if days is not None:
        rows = rows.where(F.to_date(TS) >= F.date_sub(F.to_date(a), int(days)))
    return _margin(rows)


def group_margin_quantity(history: DataFrame, as_of: datetime, n: int | None = None) -> DataFrame:
    """Margin per pair over the newest `n` purchases up to `as_of`, counted
    across all customers (time desc, receipt desc, group asc)."""
    if n is not None and n < 0:
        raise ValueError("n must be >= 0 or None")
    a = F.lit(as_of).cast("timestamp_ntz")
    rows = history.where(F.col(TS) <= a)
    if n is not None:
        # The n-th newest purchase is searched for; nothing is sorted.
        order = [F.timestamp_diff("MICROSECOND", F.col(TS), a), -F.col("transaction_id"), F.col("group_id")]
        rows = rows.where(up_to(order, rows_at(rows, order, [n])[0]))
    return _margin(rows)


def group_margin(
    history: DataFrame, as_of: datetime, method: str = "period", count: int | None = None
) -> DataFrame:
    """Margin by method name: 'period' (days = count) or 'quantity' (n = count)."""
    if method == "period":
        return group_margin_period(history, as_of, count)
    if method == "quantity":
        return group_margin_quantity(history, as_of, count)
    raise ValueError(f"unknown margin method {method!r}; use 'period' or 'quantity'")
