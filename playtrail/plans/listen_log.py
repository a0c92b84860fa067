"""Listen-log jobs over a data folder: validation, text ids, de-duplication,
totals, deletions, enrichment and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.columns import ts_lit
from playtrail.operators import catalog, listen_log, submissions
from playtrail.session import checkpoint_dir
from playtrail.sources import sinks
from playtrail.sources.listen_keys import LISTEN_KEY, ListenKeys
from playtrail.sources.sinks import mark_complete, new_run_id, stored
from playtrail.sources.tables import LISTEN_COLUMNS, Tables


def validate_submissions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The verdict on every submission, stored with its body.

    Valid submissions lie in one folder, ready for ingest, and rejected ones
    with their reasons in another.
    """
    base = out or f"{checkpoint_dir(spark)}/validated"
    verdicts = submissions.validate_submissions(Tables(spark, data_dir).listen_payloads, "received_at", "body")
    return sinks.published(verdicts, base, ["valid"]).drop("received_at", "body")


def assigned_listens(t: Tables) -> DataFrame:
    """Valid single and import submissions with their text ids."""
    valid = submissions.parsed_listens(t.listen_payloads).where(F.col("listen_type") != "playing_now")
    return listen_log.assign_msids(valid, t.msid_texts)


def assign_msids(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Text ids of all valid submissions; text seen for the first time is stored as rows for the text table."""
    t = Tables(spark, data_dir)
    base, run = out or f"{checkpoint_dir(spark)}/assigned", new_run_id()
    assigned = stored(assigned_listens(t), f"{base}/listens", run)
    stored(listen_log.new_text_rows(assigned).select(*t.msid_texts.columns), f"{base}/texts", run)
    mark_complete(spark, base, run)
    return assigned.select("payload_id", "recording_msid", "is_new")


def dedupe_new_listens(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Submitted listens that the log doesn't hold yet, stored by month for it to take in."""
    t = Tables(spark, data_dir)
    fresh = listen_log.dedupe_new_listens(assigned_listens(t), t.listens).withColumnsRenamed({"received_at": "created", "track_name": "recording_name"})
    columns = ["payload_id", *[c for c in LISTEN_COLUMNS if c in fresh.columns]]
    added = sinks.published(by_month(fresh.select(*columns)), out or f"{checkpoint_dir(spark)}/new-listens", ["year", "month"])
    return added.select("payload_id", "listened_at", "user_id", "recording_msid")


def user_listen_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every user's totals, counted anew and stored with the keys of all listens, for later runs to add to."""
    t = Tables(spark, data_dir)
    base, run = out or f"{checkpoint_dir(spark)}/totals", new_run_id()
    totals = stored(listen_log.user_listen_totals(t.listens, t.users), base, run)
    ListenKeys(spark, f"{base}/keys/{run}").add(t.listens, "first")
    mark_complete(spark, base, run)
    return totals


def add_to_listen_totals(spark: SparkSession, listens: DataFrame, part: str, base: str) -> DataFrame:
    """Stored totals after some more listens, of which only those not counted before add anything.

    ``part`` names the delivery.  One that was added before changes nothing,
    so a run that stopped midway is simply started again.
    """
    first = sinks.latest_run(spark, base)
    if first is None:
        raise ValueError(f"no totals were counted under {base}")
    later, keys = f"{base}/since/{first}", ListenKeys(spark, f"{base}/keys/{first}")
    if sinks.latest_run(spark, later, part) is None:
        newest = sinks.latest_run(spark, later, None)
        before = spark.read.parquet(f"{later}/runs/{newest}" if newest else f"{base}/runs/{first}")
        sinks.published(listen_log.fold_totals(before, keys.unseen(listens.select(*LISTEN_KEY), part)), later, parts=[part])
    keys.add(keys.unseen(listens.select(*LISTEN_KEY), part), part)
    return spark.read.parquet(f"{later}/runs/{sinks.latest_run(spark, later, None)}")


def apply_listen_deletes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The listen log without the listens that users asked to delete.

    Writes the new log, and the totals with those users' recomputed.
    """
    t = Tables(spark, data_dir)
    base, run = out or f"{checkpoint_dir(spark)}/deleted", new_run_id()
    kept = stored(by_month(listen_log.apply_deletes(t.listens, t.listen_deletes)), f"{base}/listens", run, ["year", "month"])
    totals = listen_log.user_listen_totals(t.listens, t.users)
    stored(listen_log.repair_totals(totals, kept, t.listen_deletes, t.users), f"{base}/totals", run)
    mark_complete(spark, base, run)
    return kept.select(*LISTEN_COLUMNS)


def by_month(listens: DataFrame) -> DataFrame:
    return listens.withColumns({"year": F.year("listened_at"), "month": F.month("listened_at")})


def purge_user_listens(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The listen log after users' requests to remove all their listens.

    Writes the new log and the repaired totals below ``out``, by default the
    shared checkpoint folder.
    """
    t = Tables(spark, data_dir)
    base, run = out or f"{checkpoint_dir(spark)}/purged", new_run_id()
    purges = listen_log.last_purges(t.table("user_events"))
    kept = stored(by_month(listen_log.purge_user_listens(t.listens, purges)), f"{base}/listens", run, ["year", "month"])
    stored(listen_log.repair_totals(listen_log.user_listen_totals(t.listens, t.users), kept, purges, t.users), f"{base}/totals", run)
    mark_complete(spark, base, run)
    return kept.select(*LISTEN_COLUMNS)


def nightly_store_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Take in waiting submissions, carry out deletions and purges, and return every user's totals.

    Writes below ``out`` (by default the shared checkpoint folder) the
    rejected submissions with their reasons, the new text rows, the new log by
    year and month, and the totals.  A run counts only once the ledger lists
    it, so one that stopped midway is simply started again.
    """
    t = Tables(spark, data_dir)
    base, run = out or f"{checkpoint_dir(spark)}/nightly", new_run_id()
    checked = submissions.parse_payloads(t.listen_payloads).withColumn("reason", submissions.rejection_reason(F.col("received_at")))
    rejected = checked.where(F.col("reason").isNotNull())
    stored(rejected.select("payload_id", "user_id", "listen_type", "received_at", "reason", "body"), f"{base}/rejected", run)
    assigned = stored(assigned_listens(t), f"{base}/assigned", run)
    stored(listen_log.new_text_rows(assigned).select(*t.msid_texts.columns), f"{base}/texts", run)

    fresh = listen_log.dedupe_new_listens(assigned, t.listens).withColumn("created", F.col("received_at")).withColumn("recording_name", F.col("track_name"))
    fresh = stored(fresh.select(*[c for c in LISTEN_COLUMNS if c in fresh.columns]), f"{base}/fresh", run)
    store = t.listens.unionByName(fresh, allowMissingColumns=True)
    kept = listen_log.purge_user_listens(listen_log.apply_deletes(store, t.listen_deletes), listen_log.last_purges(t.table("user_events")))
    kept = stored(by_month(kept), f"{base}/listens", run, ["year", "month"])
    totals = stored(listen_log.store_changes(store, kept, fresh, t.users), f"{base}/totals", run)
    mark_complete(spark, base, run)
    return totals


def crowd_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return listen_log.crowd_mapping(Tables(spark, data_dir).user_mapping)


def enrich_listens(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The listen fact table, written by year and month of event time."""
    t = Tables(spark, data_dir)
    ranks = catalog.rank_releases(t.releases, t.artists)
    rec_release = catalog.recording_release_redirect(t.releases, ranks).join(
        t.releases.select("release_mbid", "release_name"), "release_mbid"
    )
    facts = listen_log.enrich_listens(
        t.listens, t.msid_texts, t.auto_mapping, t.user_mapping, t.recordings, rec_release
    )
    return sinks.published(by_month(facts), out or f"{checkpoint_dir(spark)}/facts", ["year", "month"]).drop("year", "month")


def page_requests(users: DataFrame, before: str = "2025-01-01 00:00:00", after: str = "2024-01-01 00:00:00") -> DataFrame:
    """Two pages per user: the newest listens before a time, and the oldest after one."""
    a = users.select(
        F.lit("a").alias("page"), "user_id", F.lit(None).cast("timestamp").alias("min_ts"), ts_lit(before).alias("max_ts")
    )
    b = users.select(
        F.lit("b").alias("page"), "user_id", ts_lit(after).alias("min_ts"), F.lit(None).cast("timestamp").alias("max_ts")
    )
    return a.unionByName(b)


def listen_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listen_log.listen_pages(t.listens, page_requests(t.users))


def backfill_feedback_mbids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listen_log.backfill_mbids(t.feedback_log, t.auto_mapping)
