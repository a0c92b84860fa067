"""Catalog jobs over a data folder: dimensions, release ranks, canonical
recordings, redirects and metadata documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators import catalog
from playtrail.session import checkpoint_dir
from playtrail.sources import sinks
from playtrail.sources.tables import Tables


def rank_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.rank_releases(t.releases, t.artists)


def canonical_recordings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The stored canonical table, keyed on artist and title."""
    return _store_canonical(Tables(spark, data_dir), out or f"{checkpoint_dir(spark)}/canonical", with_release=False)


def canonical_recordings_with_release(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The stored canonical table, keyed on artist, title and release name."""
    return _store_canonical(Tables(spark, data_dir), out or f"{checkpoint_dir(spark)}/canonical-with-release", with_release=True)


def _store_canonical(t: Tables, base: str, with_release: bool) -> DataFrame:
    ranks = catalog.rank_releases(t.releases, t.artists)
    return sinks.published(catalog.canonical_recordings(t.recordings, t.releases, ranks, with_release=with_release), base)


def canonical_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.canonical_redirects(t.recordings, t.releases, catalog.rank_releases(t.releases, t.artists))


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    canon = catalog.canonical_recordings(t.recordings, t.releases, catalog.rank_releases(t.releases, t.artists))
    return catalog.match_exact(t.msid_texts, canon)


def credit_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.credit_dims(t.recordings, t.releases)


def pick_cover_art(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.pick_cover_art(Tables(spark, data_dir).releases)


def release_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.release_dims(Tables(spark, data_dir).releases)


def recording_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.recording_tags(t.recordings, t.artists, t.releases)


def recording_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.recording_documents(t.recordings, t.releases, catalog.rank_releases(t.releases, t.artists))


def artist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.artist_documents(t.artists, t.releases)


def release_group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.release_group_documents(t.releases, t.recordings, catalog.rank_releases(t.releases, t.artists))


def resolve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical metadata for every distinct id pair named in feedback."""
    t = Tables(spark, data_dir)
    ranks = catalog.rank_releases(t.releases, t.artists)
    redirects = catalog.canonical_redirects(t.recordings, t.releases, ranks)
    pairs = t.feedback_log.select("recording_msid", "recording_mbid").distinct()
    return catalog.resolve_ids(pairs, redirects, t.recordings, t.msid_texts)


def _matching_inputs(t: Tables):
    from playtrail.operators import matching

    ranks = catalog.rank_releases(t.releases, t.artists)
    canonical = catalog.canonical_recordings(t.recordings, t.releases, ranks)
    docs = matching.catalog_documents(t.recordings, t.releases, ranks)
    return canonical, docs


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match of every text id, with the stage and distances that decided it."""
    from playtrail.operators import matching

    t = Tables(spark, data_dir)
    _, docs = _matching_inputs(t)
    return matching.match_fuzzy(t.msid_texts, docs, explain=True)


def update_mapping(spark: SparkSession, data_dir: str, now: str = "2025-07-01 00:00:00", out: str | None = None) -> DataFrame:
    """The refreshed mapping, stored as a whole; a run that stopped midway is simply started again."""
    from playtrail.operators import matching

    t = Tables(spark, data_dir)
    canonical, docs = _matching_inputs(t)
    mapping = matching.update_mapping(t.auto_mapping, t.msid_texts, canonical, docs, now)
    return sinks.published(mapping, out or f"{checkpoint_dir(spark)}/mapping")


def stale_mapping_job(spark: SparkSession, data_dir: str, now: str = "2025-07-01 00:00:00", out: str | None = None) -> DataFrame:
    """Rematch texts whose recording left the catalog, store the repaired mapping and return what changed.

    A new miss is tried again after a day, as in the mapping refresh.
    """
    from pyspark.sql import functions as F

    from playtrail.functions.columns import ts_lit
    from playtrail.operators import matching

    t = Tables(spark, data_dir)
    base = out or f"{checkpoint_dir(spark)}/mapping"
    canonical, docs = _matching_inputs(t)
    repaired = sinks.published(matching.rematch_stale(t.auto_mapping, t.msid_texts, canonical, docs, t.recordings), f"{base}-repairs")
    again = F.when(F.col("recording_mbid").isNull(), ts_lit(now) + F.expr(f"INTERVAL {matching.RETRY_FIRST_DAYS} DAYS"))
    rows = repaired.select("recording_msid", "recording_mbid", "match_type", ts_lit(now).alias("last_updated"), again.alias("check_again"))
    kept = t.auto_mapping.select(*rows.columns).join(repaired.select("recording_msid"), "recording_msid", "left_anti")
    sinks.published(kept.unionByName(rows), base)
    return repaired


def search_recordings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Search the canonical recordings with every submitted text as a query
    (title followed by artist credit), best ``k`` per text id."""
    from pyspark.sql import functions as F

    from playtrail.operators import search

    t = Tables(spark, data_dir)
    canonical = catalog.canonical_recordings(t.recordings, t.releases, catalog.rank_releases(t.releases, t.artists))
    rows = canonical.select(
        "recording_mbid", "release_mbid", "recording_name", "artist_credit_name", F.col("score").alias("release_rank")
    )
    queries = t.msid_texts.select(
        F.col("recording_msid").alias("query_id"), F.concat_ws(" ", "recording", "artist_credit").alias("text")
    )
    return search.search(queries, rows, k)
