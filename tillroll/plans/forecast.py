"""How likely customers are to buy again soon."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import seconds_between
from tillroll.sources.staging import stored

# Earlier times, one period apart, whose next period the model learns from.
SNAPSHOTS = 6
# Periods before a snapshot in which receipts are counted.
REACHES = (1, 2, 3, 6, 12)


def purchase_snapshots(lines: DataFrame, as_of: datetime, days: int = 30, snapshots: int = SNAPSHOTS) -> DataFrame:
    """What was known of each customer `back` periods of `days` days before `as_of`.

    Features are receipts in the periods before, receipts in all, periods with a
    purchase, and days since the first and last purchase.  `returned` tells whether
    the customer bought in the period that followed; for back = 0 it is NULL.  Lines
    after `as_of` are not read.
    """
    age = seconds_between(F.col("transaction_datetime"), F.lit(as_of).cast("timestamp_ntz")) / 86400
    periods = (
        lines.where(F.col("transaction_datetime") <= F.lit(as_of).cast("timestamp_ntz"))
        .groupBy("customer_id", "transaction_id").agg(F.min(age).alias("age"))
        .groupBy("customer_id", F.floor(F.col("age") / days).alias("period"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("age").alias("newest"), F.max("age").alias("oldest"))
    )
    # A period tells of the snapshots after it, and whether customers returned after the one before it.
    backs = F.sequence(F.lit(0), F.least(F.col("period") + 1, F.lit(snapshots)).cast("int"))
    seen = periods.withColumn("back", F.explode(backs))
    past = F.col("period") >= F.col("back")
    within = lambda k: F.sum(F.when(past & (F.col("period") < F.col("back") + k), F.col("n")).otherwise(0))
    return (
        seen.groupBy("customer_id", "back").agg(
            *[within(k).alias(f"receipts_{k}") for k in REACHES],
            F.sum(F.when(past, F.col("n"))).alias("receipts"), F.count_if(past).alias("periods"),
            (F.min(F.when(past, F.col("newest"))) - F.col("back") * days).alias("since_last"),
            (F.max(F.when(past, F.col("oldest"))) - F.col("back") * days).alias("since_first"),
            F.when(F.col("back") > 0, F.max((~past).cast("int"))).alias("returned"),
        )
        .where("receipts > 0")
    )


def customer_return_forecast(lines: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Per customer, the chance of a purchase in the `days` days after `as_of`.

    A logistic regression learns from earlier periods who came back, and judges by
    what is known at `as_of`; later purchases play no part.  Every customer with a
    purchase by then has a row.  If nobody bought more than `days` days ago there is
    nothing to learn from, and all chances are one half.
    """
    known = stored(purchase_snapshots(lines, as_of, days), "forecast")
    log = lambda c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    gap = F.col("since_first") / F.col("receipts")
    inputs = {
        **{c: log(c) for c in (*[f"receipts_{k}" for k in REACHES], "receipts", "periods", "since_last", "since_first")},
        # Days without a purchase against the customer's usual gap, and purchases due in the period.
        "overdue": F.log1p(F.col("since_last") / (gap + 1)),
        "due": F.log1p(days / (gap + 1)),
        "steady": F.col("periods") / (F.floor(F.col("since_first") / days) + 1),
        "recent": F.exp(-F.col("since_last") / days),
    }
    rows = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
        known.select("customer_id", "back", F.col("returned").cast("double").alias("label"), *[x.alias(c) for c, x in inputs.items()])
    )
    now, earlier = rows.where("back = 0"), rows.where("back > 0")
    if earlier.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("return_probability"))
    model = LogisticRegression(regParam=1e-4, maxIter=200, tol=1e-8).fit(earlier.select("features", "label"))
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("return_probability"))
