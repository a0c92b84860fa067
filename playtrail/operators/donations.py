"""Rankings of the people who donate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.columns import ts_lit
from playtrail.functions.ranking import group_row_number
from playtrail.operators.providers import parsed

PAYMENT = "donor_name string, amount_cents long, fee_cents long, currency string, is_donation boolean, anonymous boolean"
# A badge takes this much for every month since the donation.
BADGE_PER_MONTH = 5


def donor_rankings(payments: DataFrame, as_of) -> DataFrame:
    """Named donors of the year before ``as_of``: the ``recent`` donations and the ``biggest`` totals.

    ``payments`` holds ``user_id``, ``created`` and ``body``; amounts are
    stored after the fee and reported with it.  Totals are per donor and
    currency.  ``badge`` marks donors with a donation of at least 5 for each
    30 days begun since.
    """
    now = ts_lit(as_of)
    paid = parsed(payments.select("user_id", "created", "body"), PAYMENT).where(
        F.col("user_id").isNotNull() & F.col("is_donation") & ~F.coalesce("anonymous", F.lit(False))
        & (F.col("created") <= now) & (F.col("created") >= now - F.expr("interval 1 year"))
    )
    days = F.floor((F.unix_seconds(now) - F.unix_seconds("created")) / 86400)
    cents = F.col("amount_cents") + F.coalesce("fee_cents", F.lit(0))
    earned = cents / 100 / F.greatest(F.ceil(days / 30), F.lit(1)) >= BADGE_PER_MONTH
    gifts = paid.select("user_id", "donor_name", "currency", "created", cents.alias("cents"), earned.alias("earned"))
    recent = gifts.withColumn("badge", F.bool_or("earned").over(Window.partitionBy("user_id"))).drop("earned")
    recent = group_row_number(recent, [], [F.col("created").desc(), F.col("user_id"), F.col("cents").desc()], "rank", F.to_date("created"), False)
    totals = gifts.groupBy("user_id", "donor_name", "currency").agg(
        F.max("created").alias("created"), F.sum("cents").alias("cents"), F.bool_or("earned").alias("badge")
    )
    biggest = group_row_number(totals, [], [F.col("cents").desc(), F.col("user_id"), F.col("currency")], "rank", F.floor(F.col("cents") / 1000), False)
    both = recent.withColumn("ranking", F.lit("recent")).unionByName(biggest.withColumn("ranking", F.lit("biggest")))
    return both.select("ranking", "rank", "user_id", "donor_name", "currency", (F.col("cents") / 100).alias("donation"), "created", "badge")
