"""Invariants of jobs whose results have no single SQL statement."""

from collections import Counter

from pyspark.sql import functions as F

from playtrail.plans import listen_log, sessions
from playtrail.sources.tables import Tables
from tests.helpers import spark_rows


def test_dedupe_is_idempotent(spark, small_dir):
    fresh = listen_log.dedupe_new_listens(spark, small_dir)
    keys = fresh.select("listened_at", "user_id", "recording_msid")
    assert keys.count() == keys.distinct().count()


def test_sessions_match_plain_window(spark, odd_dir):
    """Month-chunked sessionizing equals one window over each user's listens."""
    from pyspark.sql import Window

    t = Tables(spark, odd_dir)
    got = sessions.listening_sessions(spark, odd_dir)
    rows = (
        t.listens.where(F.col("recording_mbid").isNotNull() & (F.col("recording_mbid") != ""))
        .join(t.recordings.select("recording_mbid", "length"), "recording_mbid", "left")
        .withColumn("duration", F.coalesce(F.floor(F.col("length") / 1000), F.lit(180)).cast("bigint"))
        .withColumn("ts", F.unix_seconds("listened_at"))
    )
    w = Window.partitionBy("user_id").orderBy("ts", "recording_msid", "created", "recording_mbid")
    d = rows.withColumn("tie", F.row_number().over(w))
    d = d.withColumn("difference", F.col("ts") - F.lag("ts").over(w) - F.lag("duration").over(w))
    w = Window.partitionBy("user_id").orderBy("ts", "recording_msid", "created", "recording_mbid", "tie")
    d = d.withColumn("next_difference", F.lead("difference").over(w))
    d = d.withColumn(
        "session_id",
        F.sum(F.coalesce((F.col("difference") > 300).cast("long"), F.lit(0))).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).withColumn("skipped", F.col("next_difference") < -30)
    want = d.select("user_id", "listened_at", "recording_msid", "recording_mbid", "duration", "difference", "session_id", "skipped")
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))


def test_activity_sums_to_listens(spark, small_dir):
    from playtrail.plans import activity

    got = activity.user_daily_activity(spark, small_dir).agg(F.sum("listen_count")).first()[0]
    charts_total = (
        activity.user_listening_activity(spark, small_dir, period="all_time").agg(F.sum("listen_count")).first()[0]
    )
    assert charts_total == Tables(spark, small_dir).listens.count()
    assert got <= charts_total


def test_with_scalar_attaches_typed_values(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from playtrail.functions.ranking import with_scalar

    rows = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 2, 3, 4, 5), None), (2, dt.datetime(2024, 5, 6), None)],
        "x long, ts timestamp, missing string",
    )
    agg = rows.agg(F.max("ts").alias("latest"), F.sum("x").alias("total"), F.max("missing").alias("none"))
    got = with_scalar(rows, agg).orderBy("x").collect()
    assert [(r.x, r.latest, r.total, r.none) for r in got] == [
        (1, dt.datetime(2025, 1, 2, 3, 4, 5), 3, None),
        (2, dt.datetime(2025, 1, 2, 3, 4, 5), 3, None),
    ]
    assert dict(with_scalar(rows, agg).dtypes)["latest"] == "timestamp"
    empty = rows.where(F.col("x") < 0)
    on_empty = with_scalar(rows, empty.agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("latest")))
    assert {(r.n, r.latest) for r in on_empty.collect()} == {(0, None)}
