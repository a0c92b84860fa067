"""Year-in-review jobs over a data folder (default year 2024)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators import year as y
from playtrail.session import checkpoint_dir
from playtrail.sources import sinks
from playtrail.sources.tables import Tables

YEAR = 2024


def year_listen_count(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return y.listen_count(y.in_year(Tables(spark, data_dir).listens, year))


def year_listening_time(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return y.listening_time(y.in_year(t.listens, year), t.recordings)


def year_busiest_weekday(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return y.busiest_weekday(y.in_year(Tables(spark, data_dir).listens, year))


def year_listens_per_day(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return y.listens_per_day(y.in_year(Tables(spark, data_dir).listens, year), year)


def year_top_entities(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return y.top_entities(y.in_year(t.listens, year), t.artists, t.recordings, t.releases)


def year_release_year_histogram(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return y.release_year_histogram(y.in_year(t.listens, year), t.releases)


def year_new_artist_count(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return y.new_artist_count(Tables(spark, data_dir).listens, year)


def year_top_genres(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return y.top_genres(y.in_year(t.listens, year), t.recordings, t.artists, t.releases)


def year_artist_map(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return y.artist_map(y.in_year(t.listens, year), t.artists)


def year_new_releases(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return y.new_releases(y.in_year(t.listens, year), t.releases, year)


def year_similar_users(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return y.similar_users_of_year(y.in_year(Tables(spark, data_dir).listens, year))


def year_top_discoveries(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return y.top_discoveries(t.listens, t.recordings, year)


def year_missed_recordings(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    similar = y.similar_users_of_year(y.in_year(t.listens, year))
    return y.missed_recordings(t.listens, similar, t.recordings, year)


def year_tracks(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return y.tracks(y.in_year(Tables(spark, data_dir).listens, year))


def year_report(spark: SparkSession, data_dir: str, year: int = YEAR, out: str | None = None) -> DataFrame:
    """One stored report for each user; a new run for the year replaces the last."""
    t = Tables(spark, data_dir)
    ly = y.in_year(t.listens, year)
    report = y.report(
        t.users,
        y.listen_count(ly),
        y.listening_time(ly, t.recordings),
        y.busiest_weekday(ly),
        y.new_artist_count(t.listens, year),
        y.similar_users_of_year(ly),
    )
    return sinks.published(report, out or f"{checkpoint_dir(spark)}/reports/{year}")
