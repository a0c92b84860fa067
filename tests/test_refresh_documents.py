"""Incremental document refresh: touched documents equal a full rebuild, and no
changed document is missed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from playtrail.operators import catalog
from playtrail.sources.tables import Tables


def full_documents(recordings, artists, releases):
    ranks = catalog.rank_releases(releases, artists)
    parts = [
        (catalog.recording_documents(recordings, releases, ranks), "recording", "recording_mbid"),
        (catalog.artist_documents(artists, releases), "artist", "artist_mbid"),
        (catalog.release_group_documents(releases, recordings, ranks), "release_group", "release_group_mbid"),
    ]
    out = None
    for docs, kind, key in parts:
        j = docs.select(F.lit(kind).alias("kind"), F.col(key).alias("mbid"), F.to_json(F.struct(*docs.columns)).alias("document"))
        out = j if out is None else out.unionByName(j)
    return {(r.kind, r.mbid): r.document for r in out.collect()}


def test_refresh_matches_full_rebuild(spark, small_dir):
    t = Tables(spark, small_dir)
    rel = t.releases.where(F.size("tracks") > 0).orderBy("release_mbid").first()
    rec = t.recordings.orderBy(F.col("recording_mbid").desc()).first()
    art = t.artists.where(F.col("artist_name") != "Various Artists").orderBy("artist_mbid").first()
    # Edited copies of the catalog: one release renamed and made earlier, one recording renamed, one artist renamed.
    releases = t.releases.withColumn(
        "release_name", F.when(F.col("release_mbid") == rel.release_mbid, F.lit("Edited Release")).otherwise(F.col("release_name"))
    ).withColumn("date_year", F.when(F.col("release_mbid") == rel.release_mbid, F.lit(1900)).otherwise(F.col("date_year")))
    recordings = t.recordings.withColumn(
        "recording_name", F.when(F.col("recording_mbid") == rec.recording_mbid, F.lit("Edited Title")).otherwise(F.col("recording_name"))
    )
    artists = t.artists.withColumn(
        "artist_name", F.when(F.col("artist_mbid") == art.artist_mbid, F.lit("Edited Artist")).otherwise(F.col("artist_name"))
    )
    now = dt.datetime(2025, 6, 1)
    changes = spark.createDataFrame(
        [("release", rel.release_mbid, now), ("recording", rec.recording_mbid, now), ("artist", art.artist_mbid, now),
         ("release", "some-old-change", dt.datetime(2020, 1, 1))],
        "entity string, mbid string, changed_at timestamp",
    )
    refreshed = {
        (r.kind, r.mbid): r.document
        for r in catalog.refresh_documents(changes, "2025-01-01 00:00:00", recordings, artists, releases).collect()
    }
    before = full_documents(t.recordings, t.artists, t.releases)
    after = full_documents(recordings, artists, releases)
    assert refreshed
    for key, doc in refreshed.items():
        assert after[key] == doc, key
    changed = {k for k in after if before.get(k) != after[k]}
    assert changed and changed <= set(refreshed)
    assert ("recording", rec.recording_mbid) in refreshed
    assert ("artist", art.artist_mbid) in refreshed
