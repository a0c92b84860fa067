"""Exports: listen dumps (full and incremental), personal archives, daily
feedback files and the published mapping dataset.

Each export is a DataFrame builder plus a publisher, which writes a new run
below a folder, lists it in the ledger there, and returns the rows read back.
Executors write their own part files in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.columns import ts_lit
from playtrail.sources import sinks
from playtrail.sources.tables import LISTEN_COLUMNS

JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _with_user_names(listens: DataFrame, users: DataFrame) -> DataFrame:
    names = users.select("user_id", "user_name")
    return listens.join(names, "user_id").select(*LISTEN_COLUMNS, "user_name")


def full_listen_dump(listens: DataFrame, users: DataFrame, end) -> DataFrame:
    """All listens up to ``end`` (inclusive) of users that still exist."""
    return _with_user_names(listens.where(F.col("listened_at") <= ts_lit(end)), users)


def incremental_listen_dump(listens: DataFrame, users: DataFrame, start, end) -> DataFrame:
    """Listens ingested in ``(start, end]``, whatever their event time."""
    return _with_user_names(
        listens.where((F.col("created") > ts_lit(start)) & (F.col("created") <= ts_lit(end))), users
    )


def _monthly(rows: DataFrame, time: str) -> DataFrame:
    """Rows gathered by month for writing: one file a month, or several where a month is large."""
    return rows.withColumns({"year": F.year(time), "month": F.month(time)}).hint("rebalance", "year", "month")


def _read_json(like: DataFrame, path: str) -> DataFrame:
    """JSON lines written by this module, with the columns of ``like``."""
    return like.sparkSession.read.schema(like.schema).option("timestampFormat", JSON_TIME).json(path).select(*like.columns)


def publish_listen_dump(dump: DataFrame, base: str, interval: str = "all", compression: str = "none") -> DataFrame:
    """JSON lines in a folder for each year and month of event time, and a Parquet copy.

    The ledger row of the run names the ``interval`` that it covers.
    """
    run_id = sinks.new_run_id()
    rows = sinks.stored(dump, f"{base}/parquet", run_id)
    sinks.write_run(_monthly(rows, "listened_at"), f"{base}/json", run_id, ["year", "month"], "json", timestampFormat=JSON_TIME, compression=compression)
    sinks.mark_complete(dump.sparkSession, base, run_id, [interval])
    return rows


# Remaining columns that order listens agreeing on time, text id and ingest time.
ARCHIVE_TIE_BREAK = [
    "artist_name",
    "release_name",
    "release_mbid",
    "recording_name",
    "recording_mbid",
    "artist_credit_id",
    "artist_credit_mbids",
]


# An account with more listens than this has them laid out in parts of about so many.
ARCHIVE_PART = 250_000


def user_listen_archive(listens: DataFrame, users: DataFrame) -> DataFrame:
    """Every user's own listens, numbered from 1 newest first.

    Listens move once, to where their user's archive is written.  Very active
    accounts are cut into parts of whole months, which lie apart; only those
    accounts have rows in the table of parts, so it stays small.
    """
    rows = _with_user_names(listens, users).withColumn("month", F.date_trunc("month", "listened_at"))
    order = [F.col("listened_at").desc(), F.col("recording_msid").asc(), F.col("created").asc()] + [
        F.col(c).asc_nulls_first() for c in ARCHIVE_TIE_BREAK
    ]
    account, part = Window.partitionBy("user_id"), Window.partitionBy("user_id", "part")
    months = rows.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("n")).withColumn("total", F.sum("n").over(account)).where(F.col("total") > ARCHIVE_PART)
    newer = F.sum("n").over(account.orderBy(F.desc("month"))) - F.col("n")
    parts = months.withColumn("newer", newer).withColumn("part", F.floor(F.col("newer") / ARCHIVE_PART)).select("user_id", "month", "part", F.min("newer").over(part).alias("newer"))
    laid = rows.join(F.broadcast(parts), ["user_id", "month"], "left").fillna(0, ["part", "newer"]).repartitionByRange("user_id", "part")
    return laid.select(*LISTEN_COLUMNS, "user_name", (F.row_number().over(part.orderBy(*order)) + F.col("newer")).cast("int").alias("pos"))


def publish_user_archives(archive: DataFrame, base: str, compression: str = "none") -> DataFrame:
    """One folder of JSON lines for each user, newest listen first.

    The rows are written from where ``user_listen_archive`` laid them: an
    archive is one file, or several in order where a user has very many listens.
    """
    run_id = sinks.new_run_id()
    ordered = archive.sortWithinPartitions("user_id", "pos")
    path = sinks.write_run(ordered, base, run_id, ["user_id"], "json", timestampFormat=JSON_TIME, compression=compression)
    sinks.mark_complete(archive.sparkSession, base, run_id)
    return _read_json(archive, path)


def feedback_export(current: DataFrame, users: DataFrame) -> DataFrame:
    """Current love/hate rows with user names and the UTC day of the change."""
    return current.join(users.select("user_id", "user_name"), "user_id").select(
        "user_name", "recording_msid", "recording_mbid", "score", "created", F.to_date("created").alias("day")
    )


def publish_feedback(rows: DataFrame, base: str) -> DataFrame:
    """JSON lines in a folder for each year, month and day of the change."""
    run_id = sinks.new_run_id()
    laid = rows.withColumns({"year": F.year("day"), "month": F.month("day"), "day_of_month": F.dayofmonth("day")})
    laid = laid.hint("rebalance", "year", "month", "day_of_month")
    path = sinks.write_run(laid, base, run_id, ["year", "month", "day_of_month"], "json", timestampFormat=JSON_TIME)
    sinks.mark_complete(rows.sparkSession, base, run_id)
    return _read_json(rows, path)


def mapping_dataset(auto_mapping: DataFrame, recordings: DataFrame) -> DataFrame:
    """Matched text ids with catalog names; ids missing from the catalog are left out."""
    names = recordings.select("recording_mbid", "recording_name", "artist_credit_name", "artist_mbids")
    return (
        auto_mapping.where(F.col("recording_mbid").isNotNull())
        .join(names, "recording_mbid")
        .select("recording_msid", "recording_mbid", "match_type", "recording_name", "artist_credit_name", "artist_mbids")
    )


def publish_dataset(df: DataFrame, base: str) -> DataFrame:
    """Publish a dataset as Parquet, JSON lines and CSV with a header (arrays
    comma-joined) under a new run, replacing the previous one for readers."""
    run_id = sinks.new_run_id()
    rows = sinks.stored(df, f"{base}/parquet", run_id)
    sinks.write_run(rows, f"{base}/json", run_id, fmt="json")
    flat = rows.select(
        *[
            F.array_join(F.col(f.name), ",").alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    sinks.write_run(flat, f"{base}/csv", run_id, fmt="csv", header="true")
    sinks.mark_complete(df.sparkSession, base, run_id)
    return rows


def current_ratings(changes: DataFrame) -> DataFrame:
    """Each user's current rating of each track: ``user_id``, ``recording_mbid``, ``rating``, ``created``.

    The latest change counts.  Of changes made at once, a rating counts before
    a withdrawal (a null ``rating``), then the alphabetically first one.
    Withdrawn ratings are left out.
    """
    first = F.struct((-F.unix_micros("created")).alias("age"), F.col("rating").isNull().alias("withdrawn"), "rating", "created")
    latest = changes.where("recording_mbid is not null").groupBy("user_id", "recording_mbid").agg(F.min(first).alias("c"))
    return latest.where("c.rating is not null").select("user_id", "recording_mbid", "c.rating", "c.created")


def rating_export(current: DataFrame, users: DataFrame) -> DataFrame:
    """Current ratings with user names and the UTC day of the rating."""
    return current.join(users.select("user_id", "user_name"), "user_id").select("user_name", "recording_mbid", "rating", "created", F.to_date("created").alias("day"))
