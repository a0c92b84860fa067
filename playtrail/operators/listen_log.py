"""Maintaining the listen log: text ids, de-duplication, per-user totals,
deletions, enrichment into the fact table, and paging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.columns import blank_to_null
from playtrail.functions.ranking import top_k
from playtrail.sources.listen_keys import LISTEN_KEY

TEXT_KEY = ["k_track", "k_artist", "k_release", "k_track_number", "k_duration"]


def _uuid_from_hex(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def text_key_of_submissions(listens: DataFrame) -> DataFrame:
    """The text tuple of a parsed submission; absent parts stay null."""
    return listens.select(
        "*",
        F.lower("track_name").alias("k_track"),
        F.lower("artist_name").alias("k_artist"),
        F.lower("release_name").alias("k_release"),
        F.col("track_number").alias("k_track_number"),
        F.col("duration_ms").cast("bigint").alias("k_duration"),
    )


def text_key_of_dictionary(texts: DataFrame) -> DataFrame:
    return texts.select(
        "*",
        F.lower("recording").alias("k_track"),
        F.lower("artist_credit").alias("k_artist"),
        F.lower("release").alias("k_release"),
        F.col("track_number").alias("k_track_number"),
        F.col("duration").cast("bigint").alias("k_duration"),
    )


def minted_msid() -> Column:
    """A new text id derived from the text tuple, so equal tuples get equal ids
    on every executor and every rerun."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("\u0001")) for k in TEXT_KEY]
    return _uuid_from_hex(F.substring(F.sha2(F.concat_ws("\u0000", *parts), 256), 1, 32))


def assign_msids(valid_listens: DataFrame, msid_texts: DataFrame) -> DataFrame:
    """``(payload_id, recording_msid, is_new)`` plus the key columns for each valid listen.

    An existing tuple reuses its earliest id (earliest ``submitted``, nulls
    last, then the least id); the dictionary is reduced to one row per tuple
    before the null-safe join, so a tuple stored under many ids costs nothing
    extra.
    """
    keyed = text_key_of_submissions(valid_listens)
    dictionary = (
        text_key_of_dictionary(msid_texts)
        .groupBy(*TEXT_KEY)
        .agg(F.min(F.struct(F.col("submitted").isNull(), F.col("submitted"), F.col("recording_msid"))).alias("best"))
        .select(*TEXT_KEY, F.col("best.recording_msid").alias("existing_msid"))
    )
    cond = [keyed[k].eqNullSafe(dictionary[k]) for k in TEXT_KEY]
    joined = keyed.join(dictionary, cond, "left").select(keyed["*"], dictionary["existing_msid"])
    return joined.withColumn("is_new", F.col("existing_msid").isNull()).withColumn(
        "recording_msid", F.coalesce("existing_msid", minted_msid())
    ).drop("existing_msid")


def new_text_rows(assigned: DataFrame) -> DataFrame:
    """Dictionary rows to add for the tuples seen for the first time."""
    fresh = assigned.where("is_new")
    first = top_k(fresh, ["recording_msid"], [F.col("received_at").asc(), F.col("payload_id").asc()], 1)
    return first.select(
        "recording_msid",
        F.col("track_name").alias("recording"),
        F.col("artist_name").alias("artist_credit"),
        F.col("release_name").alias("release"),
        "track_number",
        F.col("duration_ms").cast("int").alias("duration"),
        F.col("received_at").alias("submitted"),
    )


def dedupe_new_listens(assigned: DataFrame, stored: DataFrame) -> DataFrame:
    """Submitted listens whose key is neither stored nor earlier in the batch.

    The store is first cut down to keys the batch mentions with a semi-join
    (the batch side is small and broadcast by adaptive execution), so the
    anti-join never shuffles the whole store.
    """
    batch_first = top_k(assigned, LISTEN_KEY, [F.col("received_at").asc(), F.col("payload_id").asc()], 1).drop("rank")
    stored_keys = stored.select(*LISTEN_KEY).join(batch_first.select(*LISTEN_KEY), LISTEN_KEY, "left_semi")
    return batch_first.join(stored_keys, LISTEN_KEY, "left_anti")


def user_listen_totals(listens: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: distinct stored listens, first and last listen time; 0 for users without any."""
    keys = listens.select(*LISTEN_KEY).distinct()
    per_user = keys.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("listen_count"),
        F.min("listened_at").alias("first_listened_at"),
        F.max("listened_at").alias("last_listened_at"),
    )
    everyone = users.select("user_id").unionByName(per_user.select("user_id")).distinct()
    return everyone.join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("listen_count", F.lit(0)).cast("bigint").alias("listen_count"),
        "first_listened_at",
        "last_listened_at",
    )


def fold_totals(previous: DataFrame, new_listens: DataFrame) -> DataFrame:
    """Fold listens that weren't counted before into stored totals."""
    delta = (
        new_listens.select(*LISTEN_KEY)
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("listened_at").alias("first"),
            F.max("listened_at").alias("last"),
        )
    )
    both = previous.join(delta, "user_id", "full")
    return both.select(
        "user_id",
        (F.coalesce("listen_count", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("bigint").alias("listen_count"),
        F.least("first_listened_at", "first").alias("first_listened_at"),
        F.greatest("last_listened_at", "last").alias("last_listened_at"),
    )


def apply_deletes(listens: DataFrame, deletes: DataFrame) -> DataFrame:
    """Listens with no deletion request for their key; every copy of a deleted row goes."""
    requested = deletes.select(*LISTEN_KEY).distinct()
    return listens.join(requested, LISTEN_KEY, "left_anti").select(*listens.columns)


def last_purges(events: DataFrame) -> DataFrame:
    """The latest time up to which each user wants their listens removed."""
    return events.where(F.col("event_type") == "purge_listens").groupBy("user_id").agg(F.max("created").alias("purged_to"))


def purge_user_listens(listens: DataFrame, purges: DataFrame) -> DataFrame:
    """Listens but for those ingested up to their user's purge; old plays imported later stay."""
    kept = F.col("purged_to").isNull() | (F.col("created") > F.col("purged_to"))
    return listens.join(purges, "user_id", "left").where(kept).select(*listens.columns)


def store_changes(store: DataFrame, survivors: DataFrame, fresh: DataFrame, users: DataFrame) -> DataFrame:
    """Per user, totals of the surviving listens, and how many listens were added and removed.

    ``store`` is the log with the ``fresh`` listens, before removal.  A listen
    is a distinct key, however many rows repeat it.
    """
    before = store.select(*LISTEN_KEY).distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("before"))
    added = fresh.groupBy("user_id").agg(F.count(F.lit(1)).alias("added"))
    everyone = users.select("user_id").unionByName(before.select("user_id"))
    left = user_listen_totals(survivors, everyone)
    return left.join(before, "user_id", "left").join(added, "user_id", "left").select(
        *left.columns,
        F.coalesce("added", F.lit(0)).alias("added"),
        (F.coalesce("before", F.lit(0)) - F.col("listen_count")).alias("removed"),
    )


def repair_totals(totals: DataFrame, survivors: DataFrame, deletes: DataFrame, users: DataFrame) -> DataFrame:
    """Recompute totals only for users named in deletion requests."""
    affected = deletes.select("user_id").distinct()
    redone = user_listen_totals(
        survivors.join(affected, "user_id", "left_semi"), users.join(affected, "user_id", "left_semi")
    ).join(affected, "user_id", "left_semi")
    return totals.join(affected, "user_id", "left_anti").unionByName(redone)


def crowd_mapping(user_mapping: DataFrame, min_users: int = 3) -> DataFrame:
    """Per text id, the catalog id chosen by the most users, if at least ``min_users`` agree."""
    votes = user_mapping.groupBy("recording_msid", "recording_mbid").agg(
        F.count_distinct("user_id").alias("votes"), F.max("created").alias("newest")
    )
    candidates = votes.where(F.col("votes") >= min_users)
    best = top_k(
        candidates,
        ["recording_msid"],
        [F.col("votes").desc(), F.col("newest").desc(), F.col("recording_mbid").asc()],
        1,
    )
    return best.select("recording_msid", "recording_mbid", "votes")


def enrich_listens(
    listens: DataFrame,
    msid_texts: DataFrame,
    auto_mapping: DataFrame,
    user_mapping: DataFrame,
    recordings: DataFrame,
    recording_release: DataFrame,
) -> DataFrame:
    """The fact table from raw listen keys, submitted text and the mappings.

    Catalog id precedence: the listener's own manual mapping, then the
    automatic mapping, then the crowd choice.  A mapped row takes every
    catalog field and an unmapped row every submitted field, never a mix.
    The default (automatic or crowd) choice is resolved once per text id
    before touching the listens; adaptive execution splits the partitions of
    very widely played text ids in the joins.  Listens without a catalog id look
    up their own text id, which no recording has, and so spread over all tasks.
    """
    crowd = crowd_mapping(user_mapping).select("recording_msid", F.col("recording_mbid").alias("crowd_mbid"))
    auto = auto_mapping.where(F.col("recording_mbid").isNotNull()).select(
        "recording_msid", F.col("recording_mbid").alias("auto_mbid")
    )
    per_text = (
        msid_texts.select("recording_msid", "recording", "artist_credit", "release")
        .join(auto, "recording_msid", "left")
        .join(crowd, "recording_msid", "left")
        .select(
            "recording_msid",
            "recording",
            "artist_credit",
            "release",
            F.coalesce("auto_mbid", "crowd_mbid").alias("default_mbid"),
        )
    )
    own = user_mapping.select(
        "recording_msid", "user_id", F.col("recording_mbid").alias("own_mbid")
    ).dropDuplicates(["recording_msid", "user_id"])
    raw = listens.select("listened_at", "created", "user_id", "recording_msid")
    chosen = (
        raw.join(per_text, "recording_msid")
        .join(own, ["recording_msid", "user_id"], "left")
        .withColumn("mbid", F.coalesce("own_mbid", "default_mbid"))
    )
    catalog = recordings.select(
        F.col("recording_mbid").alias("mbid"),
        F.col("recording_name").alias("c_recording_name"),
        F.col("artist_credit_name").alias("c_artist_name"),
        F.col("artist_credit_id").alias("c_artist_credit_id"),
        F.col("artist_mbids").alias("c_artist_mbids"),
        F.lit(True).alias("mapped"),
    ).join(
        recording_release.select(
            F.col("recording_mbid").alias("mbid"), F.col("release_mbid").alias("c_release_mbid"), F.col("release_name").alias("c_release_name")
        ),
        "mbid",
        "left",
    )
    sought = chosen.withColumn("mbid", F.coalesce("mbid", F.concat(F.lit("text "), "recording_msid")))
    full = sought.join(catalog, "mbid", "left")
    m = F.col("mapped").isNotNull()
    return full.select(
        "listened_at",
        "created",
        "user_id",
        "recording_msid",
        F.when(m, F.col("c_artist_name")).otherwise(F.col("artist_credit")).alias("artist_name"),
        F.when(m, F.col("c_artist_credit_id")).alias("artist_credit_id"),
        F.when(m, F.col("c_release_name")).otherwise(F.col("release")).alias("release_name"),
        F.when(m, F.col("c_release_mbid")).alias("release_mbid"),
        F.when(m, F.col("c_recording_name")).otherwise(F.col("recording")).alias("recording_name"),
        F.when(m, F.col("mbid")).alias("recording_mbid"),
        F.when(m, F.col("c_artist_mbids")).alias("artist_credit_mbids"),
    )


def unique_listens(listens: DataFrame) -> DataFrame:
    """One row per stored key, the copy ingested first."""
    other = [c for c in listens.columns if c not in LISTEN_KEY]
    best = listens.groupBy(*LISTEN_KEY).agg(F.min(F.struct("created", *[c for c in other if c != "created"])).alias("r"))
    return best.select(*LISTEN_KEY, "r.*")


def listen_pages(listens: DataFrame, requests: DataFrame, limit: int = 25) -> DataFrame:
    """Pages of listens for many requests at once.

    ``requests`` holds ``(page, user_id, min_ts, max_ts)``; a page has the
    listens strictly between its bounds.  With only a lower bound the page
    holds the oldest ``limit`` listens, otherwise the newest; within a page
    position 1 is the newest.  The listens join their user's requests (a
    handful per user) and are cut per page by a window group limit.
    """
    uniq = unique_listens(listens.select("listened_at", "user_id", "recording_msid", "created", "recording_name"))
    joined = uniq.join(requests, "user_id").where(
        (F.col("min_ts").isNull() | (F.col("listened_at") > F.col("min_ts")))
        & (F.col("max_ts").isNull() | (F.col("listened_at") < F.col("max_ts")))
    )
    oldest_first = F.col("min_ts").isNotNull() & F.col("max_ts").isNull()
    sort_ts = F.when(oldest_first, -F.unix_micros("listened_at")).otherwise(F.unix_micros("listened_at"))
    sort_msid = F.when(oldest_first, F.col("recording_msid"))
    picked = top_k(
        joined.withColumn("s_ts", sort_ts).withColumn("s_old", sort_msid),
        ["page", "user_id"],
        [F.col("s_ts").desc(), F.col("s_old").desc_nulls_last(), F.col("recording_msid").asc()],
        limit,
        "pick",
    )
    w = Window.partitionBy("page", "user_id").orderBy(F.col("listened_at").desc(), F.col("recording_msid").asc())
    return picked.select(
        "page",
        "user_id",
        F.row_number().over(w).cast("int").alias("pos"),
        "listened_at",
        "recording_msid",
        "recording_name",
    )


def backfill_mbids(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Fill a missing ``recording_mbid`` from the automatic mapping of the row's text id."""
    known = mapping.where(F.col("recording_mbid").isNotNull()).select(
        "recording_msid", F.col("recording_mbid").alias("mapped_mbid")
    )
    return rows.join(known, "recording_msid", "left").select(
        *[
            F.coalesce("recording_mbid", "mapped_mbid").alias("recording_mbid") if c == "recording_mbid" else F.col(c)
            for c in rows.columns
        ]
    )
