"""How customers can be reached, and which of them live together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.plans.validation import EMAIL_PATTERN, PHONE_PATTERN
from tillroll.sources.staging import stored


def valid_contacts(personal_data: DataFrame) -> DataFrame:
    """Per customer, one valid e-mail address and one valid phone number.

    Of several valid values the first in code-point order counts; without any the
    column is NULL.
    """
    first = lambda c, pattern: F.min(F.when(F.col(c).rlike(pattern), F.col(c)))
    return personal_data.groupBy("customer_id").agg(
        first("customer_primary_email", EMAIL_PATTERN).alias("email"),
        first("customer_primary_phone", PHONE_PATTERN).alias("phone"),
    )


def _shared_email(email: Column) -> Column:
    trimmed = F.btrim(email, F.lit(" \t\r\n"))
    return F.when(trimmed.rlike(EMAIL_PATTERN), F.lower(trimmed))


def _shared_phone(phone: Column) -> Column:
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(digits.rlike(r"^[78][0-9]{10}\z"), F.right(digits, F.lit(10)))


def customer_households(personal_data: DataFrame) -> DataFrame:
    """Customers joined by a common e-mail address or phone number.

    Two customers are linked if any of their rows agree in either, whatever the
    case of the address and the way the number is written.  A household is all
    customers that links join, directly or through others, and is named after its
    smallest customer_id; values that are no address or number link nobody.  Rows
    without a customer_id are left out.

    Everyone who has a value is linked to the smallest customer who has it, so a value
    that very many customers give costs one link each.
    """
    people = personal_data.where("customer_id IS NOT NULL")
    values = F.array_compact(F.array(_shared_email(F.col("customer_primary_email")), _shared_phone(F.col("customer_primary_phone"))))
    given = stored(people.select("customer_id", F.explode(values).alias("value")).distinct(), "households")
    least = stored(given.groupBy("value").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "households")
    linked = connected_components(given.join(least, "value").select("customer_id", "first"))
    member = stored(
        people.select("customer_id").distinct().join(linked.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("household_id")),
        "households",
    )
    sizes = member.groupBy("household_id").agg(F.count(F.lit(1)).alias("customers"))
    return member.join(sizes, "household_id").select("customer_id", "household_id", "customers")
