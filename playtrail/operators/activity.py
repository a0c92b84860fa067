"""Listening activity: listens per time bucket, and per weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.columns import in_window, ts_lit
from playtrail.functions.periods import Window, bucket_label_format, bucket_starts, bucket_table

_STEP = {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH", "year": "INTERVAL 1 YEAR"}


def _bucket_of(w: Window):
    return F.date_trunc(w.bucket, "listened_at")


def user_listening_activity(listens: DataFrame, w: Window) -> DataFrame:
    """Listens per bucket for every user active in ``[act_start, end)``, zero-filled.

    Counts are aggregated per (user, bucket) with map-side combining, then
    gathered into one small map per user (at most one entry per bucket of the
    period), and every bucket of the period is generated from that map.  No
    users x buckets join is planned, and a hot user costs no more than any other.
    """
    starts = bucket_starts(w)
    in_range = listens.where(in_window("listened_at", w.act_start, w.end))
    counts = in_range.groupBy("user_id", _bucket_of(w).alias("from_ts")).agg(F.count(F.lit(1)).alias("n"))
    per_user = counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("from_ts", "n"))).alias("m"))
    grid = per_user.select(
        "user_id",
        "m",
        F.explode(F.sequence(ts_lit(starts[0]), ts_lit(starts[-1]), F.expr(_STEP[w.bucket]))).alias("from_ts"),
    )
    return grid.select(
        "user_id",
        F.date_format("from_ts", bucket_label_format(w)).alias("time_range"),
        "from_ts",
        (F.col("from_ts") + F.expr(_STEP[w.bucket]) - F.expr("INTERVAL 1 SECOND")).alias("to_ts"),
        F.coalesce(F.element_at("m", F.col("from_ts")), F.lit(0)).cast("bigint").alias("listen_count"),
    )


def site_listening_activity(spark: SparkSession, listens: DataFrame, w: Window) -> DataFrame:
    """Site-wide listens per bucket, zero-filled, uncapped.

    The bucket calendar has at most a few hundred rows, so it is broadcast.
    """
    in_range = listens.where(in_window("listened_at", w.act_start, w.end))
    counts = in_range.groupBy(_bucket_of(w).alias("from_ts")).agg(F.count(F.lit(1)).alias("n"))
    cal = F.broadcast(bucket_table(spark, w))
    return cal.join(counts, "from_ts", "left").select(
        "time_range", "from_ts", "to_ts", F.coalesce("n", F.lit(0)).cast("bigint").alias("listen_count")
    )


def user_daily_activity(listens: DataFrame) -> DataFrame:
    """Listens per user, English weekday name and hour of day (UTC); empty cells absent."""
    return listens.groupBy(
        "user_id",
        F.date_format("listened_at", "EEEE").alias("day"),
        F.hour("listened_at").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("listen_count"))
