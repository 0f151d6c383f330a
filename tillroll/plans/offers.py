"""Personal offers: raise the average check, raise visit frequency, cross-sell.

Targets, visit frequencies and the groups view all come from the same purchase
history (`facts.offer_history`), which a job stores once; the margin test uses
the extreme margin rates each (customer, group) carries.  So receipts are joined
to their lines once per job.
"""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import depth_from_rate, depth_from_rounded_rate
from tillroll.operators import preceding_weight
from tillroll.plans.catalogue import sku_price_summary
from tillroll.plans.contacts import valid_contacts
from tillroll.plans.facts import summed_checks
from tillroll.sources.staging import stored

TS = "transaction_datetime"

AVERAGE_CHECK_COLUMNS = [
    "customer_id",
    "group_name",
    "required_check_measure",
    "offer_discount_depth",
]
VISIT_COLUMNS = [
    "customer_id",
    "start_date",
    "end_date",
    "required_transactions_count",
    "group_name",
    "offer_discount_depth",
]

def _dec(x) -> Decimal:
    return Decimal(str(x))


def _scaled_rate(max_rate: str, min_rate: str, share, largest: bool):
    """The largest (or smallest) of rate * share over a pair's lines.

    rate * share is monotone in rate: increasing for share >= 0 and
    decreasing otherwise, so the extreme comes from one of the two carried
    extreme rates.  Rates are cut to +-10^9, far beyond any depth, so that the
    product keeps all their decimals.
    """
    share = _dec(share)
    use_max = (share >= 0) == largest
    rate = F.col(max_rate if use_max else min_rate)
    return F.greatest(F.lit(-(10**9)), F.least(F.lit(10**9), rate)).cast("decimal(25,15)") * F.lit(share)


def offer_reward(
    groups: DataFrame, group_names: DataFrame, max_churn, max_discount_share, margin_share
) -> DataFrame:
    """Per customer, the groups and discount depth to offer.

    depth = 5 * ceil(100 * d / 5) with d the minimum discount rounded half up
    to two decimals, d > 0.  A pair is kept when churn < max_churn, discount
    share < max_discount_share / 100 and some line of it has
    depth < (retail - purchase) * margin_share / retail.  Of the distinct
    (customer, group name, affinity, depth) kept, each customer keeps the
    rows with its highest affinity.  Input: `groups_detail` rows, or those of
    `offer_groups` if margin_share is 0 or more, and the
    group names (group_id, group_name), a catalogue-sized table.
    """
    depth = depth_from_rounded_rate(F.col("_min_discount_exact"))
    kept = (
        groups.join(group_names.select("group_id", "group_name"), "group_id")
        .withColumn("offer_discount_depth", depth)
        .where(F.round(F.col("_min_discount_exact"), 2) > 0)
        .where(F.col("group_churn_rate") < F.lit(float(max_churn)))
        .where(
            F.col("_discounted_lines") * 100
            < F.lit(_dec(max_discount_share)) * F.col("group_purchase")
        )
        .where(
            F.col("offer_discount_depth")
            < _scaled_rate("_max_margin_rate", "_min_margin_rate", margin_share, largest=True)
        )
        .select("customer_id", "group_name", "group_affinity_index", "offer_discount_depth")
        .distinct()
    )
    best = Window.partitionBy("customer_id")
    return (
        kept.withColumn("_best", F.max("group_affinity_index").over(best))
        .where(F.col("group_affinity_index") == F.col("_best"))
        .select("customer_id", "group_name", "offer_discount_depth")
    )


def within(purchases: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """The purchases in [first, last]."""
    return purchases.where(F.col(TS).between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))


def target_check_period(history: DataFrame, first: datetime, last: datetime, coef) -> DataFrame:
    """coef x the line-weighted mean check over purchases in [first, last]."""
    return within(history, first, last).groupBy("customer_id").agg(
        (F.sum(summed_checks()).cast("double") / F.sum("lines") * float(coef)).alias("required_check_measure")
    )


def _times(lines: Column, total: Column) -> Column:
    """A receipt total, once for each of `lines` lines, exact."""
    return total * lines.cast("decimal(12,0)")


def target_check_quantity(history: DataFrame, n: int, coef) -> DataFrame:
    """coef x the mean check over each customer's newest n - 1 lines.

    Lines are ordered by time desc, then receipt desc.  Most days count as a whole
    or not at all, so lines are summed up per day.  Only the day in which a
    customer's count is reached is looked at receipt by receipt, and only if its
    receipts differ in their totals: lines of one receipt share its total, so each
    receipt contributes min(k, room left) lines.
    """
    if n is None or n <= 1:
        return history.sparkSession.createDataFrame(
            [], "customer_id bigint, required_check_measure double"
        )
    keep = int(n) - 1
    dated = history.withColumn("_day", F.to_date(TS))
    days = dated.groupBy("customer_id", "_day").agg(
        F.sum("lines").alias("_lines"), F.sum(summed_checks()).alias("_summ"), F.max("transaction_summ").alias("_most")
    )
    later = Window.partitionBy("customer_id").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    room = F.lit(keep) - F.coalesce(F.sum("_lines").over(later), F.lit(0))
    whole = F.col("_lines") <= F.col("_room")
    # The sum reaches this product only if all receipts have the largest total.
    alike = F.col("_summ") == _times(F.col("_lines"), F.col("_most"))
    taken = stored(
        days.withColumn("_room", room)
        .where(F.col("_room") > 0)
        .groupBy("customer_id")
        .agg(
            F.sum(F.least("_lines", "_room")).alias("_taken"),
            F.sum(F.when(whole, F.col("_summ")).when(alike, _times(F.col("_room"), F.col("_most")))).alias("_summ"),
            F.max(F.when(~whole & ~alike, F.col("_day"))).alias("_day"),
            F.max(F.when(~whole & ~alike, F.col("_room"))).alias("_room"),
        ),
        "newest-lines",
    )
    # Stored, so Spark knows how few these days are when it chooses the join.
    split = stored(taken.where(F.col("_day").isNotNull()).select("customer_id", "_day", "_room"), "split-days")
    receipts = dated.join(split, ["customer_id", "_day"]).groupBy("customer_id", TS, "transaction_id").agg(
        F.sum("lines").alias("_k"), F.max("transaction_summ").alias("_total"), F.max("_room").alias("_room")
    )
    placed = preceding_weight(
        receipts, ["customer_id"], TS, ["transaction_id"], "_k", "_before", descending=True
    )
    part = F.greatest(F.lit(0), F.least(F.col("_k"), F.col("_room") - F.col("_before")))
    rest = placed.groupBy("customer_id").agg(F.sum(_times(part, F.col("_total"))).alias("_rest"))
    summ = F.coalesce("_summ", F.lit(0)) + F.coalesce("_rest", F.lit(0))
    return taken.join(rest, "customer_id", "left").select(
        "customer_id", (summ.cast("double") / F.col("_taken") * float(coef)).alias("required_check_measure")
    )


def resolve_period(
    earliest: datetime | None, as_of: datetime, first: datetime | None, last: datetime | None
) -> tuple[datetime, datetime]:
    """Apply the offer job's date defaults, in order; `earliest` is None without purchases."""
    if first is None or (earliest is not None and first < earliest) or (last is not None and first > last):
        first = earliest
    if last is None or last > as_of or (first is not None and last < first):
        last = as_of
    return first, last


def offer_scalars(history: DataFrame) -> tuple[datetime, int]:
    """(earliest purchase time, largest line count of any customer), one job."""
    per_customer = history.groupBy("customer_id").agg(
        F.sum("lines").alias("_lines"), F.min(TS).alias("_first")
    )
    row = per_customer.agg(F.min("_first").alias("e"), F.max("_lines").alias("m")).first()
    return row["e"], row["m"]


def offer_parameter_defaults(history: DataFrame, as_of: datetime, first=None, last=None, n=None) -> DataFrame:
    """The resolved date range and line count, as one row."""
    earliest, most = offer_scalars(history)
    first_date, last_date = resolve_period(earliest, as_of, first, last)
    count = most if n is None or n < 0 else n
    return history.sparkSession.createDataFrame(
        [(first_date, last_date, count)],
        "first_date timestamp_ntz, last_date timestamp_ntz, transactions bigint",
    )


def _join_targets(targets: DataFrame, reward: DataFrame) -> DataFrame:
    return targets.join(reward, "customer_id").select(AVERAGE_CHECK_COLUMNS)


def offers_average_check_period(
    history, groups, group_names, as_of, first=None, last=None, coef=1,
    max_churn=1, max_discount_share=100, margin_share=100,
) -> DataFrame:
    """Average-check offers with the target from a date range (method 1)."""
    earliest, _ = offer_scalars(history)
    first, last = resolve_period(earliest, as_of, first, last)
    return _join_targets(
        target_check_period(history, first, last, coef),
        offer_reward(groups, group_names, max_churn, max_discount_share, margin_share),
    )


def offers_average_check_quantity(
    history, groups, group_names, n=None, coef=1, max_churn=1, max_discount_share=100, margin_share=100
) -> DataFrame:
    """Average-check offers with the target from each customer's newest lines
    (method 2).  A NULL or negative n becomes the largest line count."""
    if n is None or n < 0:
        _, n = offer_scalars(history)
    return _join_targets(
        target_check_quantity(history, n, coef),
        offer_reward(groups, group_names, max_churn, max_discount_share, margin_share),
    )


def offers_average_check(
    history, groups, group_names, as_of, method=1, first=None, last=None, n=None, coef=1,
    max_churn=1, max_discount_share=100, margin_share=100,
) -> DataFrame:
    """Average-check offers; method 1 = date range, 2 = newest lines."""
    if method == 1:
        return offers_average_check_period(
            history, groups, group_names, as_of, first, last, coef, max_churn, max_discount_share, margin_share
        )
    if method == 2:
        return offers_average_check_quantity(
            history, groups, group_names, n, coef, max_churn, max_discount_share, margin_share
        )
    raise ValueError(f"unknown average-check method {method!r}; use 1 or 2")


def period_seconds(first: datetime, last: datetime) -> int:
    """Seconds from first to last, rounded half away from zero."""
    delta = last - first
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return int((Decimal(micros) / Decimal(1_000_000)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def offers_visit_frequency(
    customer_view: DataFrame, groups: DataFrame, group_names: DataFrame, first: datetime, last: datetime,
    added: int, max_churn, max_discount_share, margin_share,
) -> DataFrame:
    """Offers to raise visit frequency over [first, last].

    Required visits = seconds / customer_frequency / 86400, rounded half to
    even, plus `added`; NULL when the frequency is 0.  `customer_view` needs
    customer_id and customer_frequency for the customers of the customer
    view (those with a purchase up to the analysis time).
    """
    seconds = float(period_seconds(first, last))
    freq = F.col("customer_frequency")
    count = F.when(
        freq != 0, F.bround(F.lit(seconds) / freq / 86400.0).cast("int") + F.lit(int(added))
    )
    reward = offer_reward(groups, group_names, max_churn, max_discount_share, margin_share).distinct()
    return reward.join(customer_view.select("customer_id", "customer_frequency"), "customer_id").select(
        "customer_id",
        F.lit(first).cast("timestamp_ntz").alias("start_date"),
        F.lit(last).cast("timestamp_ntz").alias("end_date"),
        count.alias("required_transactions_count"),
        "group_name",
        "offer_discount_depth",
    )


def offers_cross_sell(
    groups: DataFrame, sku: DataFrame, stores: DataFrame,
    n_groups, max_churn, max_stability, max_sku_share, margin_share,
) -> DataFrame:
    """At most one SKU per customer from its lowest-numbered groups.

    Groups rank by group_id per customer before filtering.  Depths are multiples
    of 5, so of the SKUs that may be offered from the same depth on only the best
    counts.  Each group gets a list of these, best first, which has one entry per
    depth however many SKUs there are; a customer takes the first that its depth
    allows.  The lists are stored, so Spark knows their size when it chooses the
    join.
    """
    share = _dec(margin_share) / 100
    least_depth = _scaled_rate("_max_margin_rate", "_min_margin_rate", share, largest=False)
    step = F.ceil(F.greatest(least_depth, F.lit(0)) * F.lit(Decimal("0.2"))).cast("bigint") * 5
    ranked = stored(
        sku_price_summary(sku, stores)
        .where(F.col("sku_group_share") * 100 <= float(max_sku_share))
        .where(F.col("_min_margin_rate").isNotNull())
        .groupBy("group_id", step.alias("least_depth"))
        .agg(F.min(F.struct((-F.col("sku_max_margin")).alias("loss"), "sku_id", "sku_name")).alias("best"))
        .groupBy("group_id")
        .agg(F.array_sort(F.collect_list(F.struct("best.*", "least_depth"))).alias("_skus")),
        "group-skus",
    )
    rank = F.dense_rank().over(Window.partitionBy("customer_id").orderBy("group_id"))
    pairs = (
        groups.withColumn("_rank", rank)
        .where(F.col("_rank") <= int(n_groups))
        .where(F.col("group_churn_rate") <= float(max_churn))
        .where(F.col("group_stability_index") <= float(max_stability))
        .withColumn("offer_discount_depth", depth_from_rate(F.col("_min_discount_exact")))
        .select("customer_id", "group_id", "_rank", "offer_discount_depth")
    )
    allowed = F.filter("_skus", lambda x: x.least_depth <= F.col("offer_discount_depth"))
    return (
        pairs.join(ranked, "group_id")
        .withColumn("_sku", F.get(allowed, F.lit(0)))
        .where(F.col("_sku").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("_rank", F.col("_sku.sku_name").alias("name"), F.col("offer_discount_depth").alias("depth"))).alias("_pick"))
        .select("customer_id", F.col("_pick.name").alias("sku_name"), F.col("_pick.depth").alias("offer_discount_depth"))
    )


CAMPAIGN_COLUMNS = [
    "offer_type",
    "customer_id",
    "group_name",
    "sku_name",
    "required_check_measure",
    "required_transactions_count",
    "start_date",
    "end_date",
    "offer_discount_depth",
]


def offer_campaign(average_check: DataFrame, visit_frequency: DataFrame, cross_sell: DataFrame) -> DataFrame:
    """The three offer kinds as one table; columns a kind lacks are NULL."""
    typed = {
        "group_name": "string",
        "sku_name": "string",
        "required_check_measure": "double",
        "required_transactions_count": "int",
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
    }

    def shape(df: DataFrame, kind: str) -> DataFrame:
        cols = [F.lit(kind).alias("offer_type"), F.col("customer_id")]
        for name in CAMPAIGN_COLUMNS[2:-1]:
            cols.append(F.col(name) if name in df.columns else F.lit(None).cast(typed[name]).alias(name))
        cols.append(F.col("offer_discount_depth").cast("int").alias("offer_discount_depth"))
        return df.select(cols)

    return (
        shape(average_check, "average_check")
        .unionByName(shape(visit_frequency, "visit_frequency"))
        .unionByName(shape(cross_sell, "cross_sell"))
    )


def offer_campaign_summary(campaign: DataFrame) -> DataFrame:
    """Offers and distinct customers per offer type and discount depth, to
    size a campaign before it is sent."""
    return campaign.groupBy("offer_type", "offer_discount_depth").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("customer_id").alias("customers"),
    )


def distinct_offers(campaign: DataFrame) -> DataFrame:
    """Each offer once, with its terms; `offered` is the SKU or else the group."""
    terms = ["required_check_measure", "required_transactions_count", "start_date", "end_date"]
    return campaign.groupBy(
        "offer_type", "customer_id", F.coalesce("sku_name", "group_name").alias("offered"), "offer_discount_depth"
    ).agg(*[F.max(c).alias(c) for c in terms])


def campaign_mailing(campaign: DataFrame, personal_data: DataFrame) -> DataFrame:
    """Every offer once, with its terms and where to send it.

    Customers without a valid address or number keep their offers.
    """
    return distinct_offers(campaign).join(valid_contacts(personal_data), "customer_id", "left").select(
        "offer_type", "customer_id", "offered", "offer_discount_depth", "required_check_measure",
        "required_transactions_count", "start_date", "end_date", "email", "phone",
    )


def campaign_results(campaign: DataFrame, lines: DataFrame, sku: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """What each customer with an offer bought in [first, last], and whether the
    offer reached its target.

    An average-check offer is reached by the customer's mean check, a visit offer
    by the number of receipts, a cross-selling offer by buying the SKU.  Repeated
    offers count once; customers who stayed away keep their rows.
    """
    offers = distinct_offers(campaign).drop("start_date", "end_date")
    period = stored(
        within(lines, first, last).select("customer_id", "transaction_id", "transaction_summ", "group_name", "sku_id", "sku_summ_paid"),
        "campaign-lines",
    )
    # Receipts first, so that distinct ones are counted after a partial sum.
    visits = (
        period.groupBy("customer_id", "transaction_id")
        .agg(F.sum("transaction_summ").alias("_summ"), F.count(F.lit(1)).alias("_lines"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            (F.sum("_summ").cast("double") / F.sum("_lines")).alias("average_check"),
        )
    )
    # Each line counts for its group and for its SKU.
    names = F.explode(F.array(
        F.struct(F.lit(False).alias("_is_sku"), F.col("group_name").alias("offered")),
        F.struct(F.lit(True).alias("_is_sku"), F.col("sku_name").alias("offered")),
    ))
    bought = (
        period.join(sku.select("sku_id", "sku_name"), "sku_id")
        .select("customer_id", "sku_summ_paid", names.alias("_name"))
        .groupBy("customer_id", "_name._is_sku", "_name.offered")
        .agg(F.sum("sku_summ_paid").cast("decimal(38,10)").alias("_paid"), F.count(F.lit(1)).alias("_bought"))
    )
    reached = (
        F.when(F.col("offer_type") == "average_check", F.col("average_check") >= F.col("required_check_measure"))
        .when(F.col("offer_type") == "visit_frequency", F.col("receipts") >= F.col("required_transactions_count"))
        .otherwise(F.col("_bought") > 0)
    )
    return (
        offers.withColumn("_is_sku", F.col("offer_type") == "cross_sell")
        .join(visits, "customer_id", "left")
        .withColumn("receipts", F.coalesce("receipts", F.lit(0)))
        .join(bought, ["customer_id", "_is_sku", "offered"], "left")
        .select(
            "offer_type", "customer_id", "offered", "offer_discount_depth", "receipts", "average_check",
            F.coalesce("_paid", F.lit(0).cast("decimal(38,10)")).alias("offered_paid"),
            F.coalesce(reached, F.lit(False)).alias("reached"),
        )
    )
