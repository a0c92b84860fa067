"""Session and similarity jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.functions.periods import latest_listen
from playtrail.operators import recommend, sessions, similarity
from playtrail.sources.tables import Tables


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sessions.listening_sessions(t.listens, t.recordings)


def similar_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    kept = sessions.kept_session_listens(t.listens, t.recordings, latest_listen(t.listens))
    return sessions.similar_recordings(kept)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    kept = sessions.kept_session_listens(t.listens, t.recordings, latest_listen(t.listens))
    return sessions.similar_artists(kept, t.recordings)


def similarity_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.neighbors(similar_recordings(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return similarity.similar_users(recommend.interaction_matrix(t.listens, latest_listen(t.listens)))


def top_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return similarity.top_user_pairs(similar_users(spark, data_dir), t.users)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return similarity.tag_cooccurrence(similarity.entity_tag_sets(t.artists, t.recordings, t.releases))


def popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return similarity.popular_tags(similarity.entity_tag_sets(t.artists, t.recordings, t.releases))


def similar_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sets = similarity.entity_tag_sets(t.artists, t.recordings, t.releases)
    return similarity.similar_tags(similarity.tag_cooccurrence(sets), similarity.popular_tags(sets))


def compilation_artist_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return similarity.compilation_artist_relations(t.releases, t.recordings, t.artists)


def similar_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return similarity.similar_user_names(t.users, similar_users(spark, data_dir))
