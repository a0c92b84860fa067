"""Year in review: per-user statistics of one calendar year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.columns import blank_to_null, credit_ids, in_window
from playtrail.functions.periods import year_window
from playtrail.functions.ranking import competition_rank, top_k
from playtrail.operators import charts
from playtrail.operators.catalog import group_first_year, tag_votes
from playtrail.operators.recommend import diversify_playlist
from playtrail.operators.similarity import similar_users

YEAR_CHART_SIZE = 50
GENRES_KEPT = 25
DEFAULT_SECONDS = 180.0
SIMILAR_MIN_LISTENS = 50
DISCOVERY_MIN_PLAYS = 4
MISSED_NEIGHBOURS = 3
MISSED_KEPT = 200
TOP_CREDITS = 50


def _monday_first():
    """Monday-first position (0 = Monday) of Spark's dayofweek (1 = Sunday)."""
    return (F.dayofweek("listened_at") + 5) % 7


def in_year(listens: DataFrame, year: int) -> DataFrame:
    start, end = year_window(year)
    return listens.where(in_window("listened_at", start, end))


def listen_count(ly: DataFrame) -> DataFrame:
    return ly.groupBy("user_id").agg(F.count(F.lit(1)).alias("listen_count"))


def listening_time(ly: DataFrame, recordings: DataFrame) -> DataFrame:
    per = ly.groupBy("user_id", blank_to_null("recording_mbid").alias("recording_mbid")).agg(F.count(F.lit(1)).alias("n"))
    lengths = recordings.select("recording_mbid", "length")
    secs = F.coalesce(F.col("length") / 1000.0, F.lit(DEFAULT_SECONDS))
    return (
        per.join(lengths, "recording_mbid", "left")
        .groupBy("user_id")
        .agg(F.sum(F.col("n") * secs).cast("double").alias("listening_time"))
    )


def busiest_weekday(ly: DataFrame) -> DataFrame:
    per = ly.groupBy("user_id", _monday_first().alias("d"), F.date_format("listened_at", "EEEE").alias("day")).agg(
        F.count(F.lit(1)).alias("listen_count")
    )
    best = top_k(per, ["user_id"], [F.col("listen_count").desc(), F.col("d").asc()], 1)
    return best.select("user_id", "day", "listen_count")


def listens_per_day(ly: DataFrame, year: int) -> DataFrame:
    """Every day of the year for every user active in it, zero-filled.

    Counts are gathered into a map of at most 366 entries per user, and the
    calendar is generated from it, so no users x days join is planned.
    """
    per = ly.groupBy("user_id", F.to_date("listened_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    maps = per.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("m"))
    days = F.sequence(F.to_date(F.lit(f"{year:04d}-01-01")), F.to_date(F.lit(f"{year:04d}-12-31")))
    return maps.select("user_id", "m", F.explode(days).alias("day")).select(
        "user_id", "day", F.coalesce(F.element_at("m", F.col("day")), F.lit(0)).cast("bigint").alias("listen_count")
    )


def top_entities(ly: DataFrame, artists, recordings, releases, k: int = YEAR_CHART_SIZE) -> DataFrame:
    a = charts.user_top_artists(ly, artists, k).select(
        "user_id", F.lit("artists").alias("entity"), "rank", F.col("artist_name").alias("name"),
        F.col("artist_mbid").alias("mbid"), "listen_count", F.col("artists_count").alias("entity_count"),
    )
    r = charts.user_top_recordings(ly, recordings, k).select(
        "user_id", F.lit("recordings").alias("entity"), "rank", F.col("track_name").alias("name"),
        F.col("recording_mbid").alias("mbid"), "listen_count", F.col("recordings_count").alias("entity_count"),
    )
    g = charts.user_top_release_groups(ly, releases, k).select(
        "user_id", F.lit("release_groups").alias("entity"), "rank", F.col("release_group_name").alias("name"),
        F.col("release_group_mbid").alias("mbid"), "listen_count", F.col("groups_count").alias("entity_count"),
    )
    return a.unionByName(r).unionByName(g)


def release_year_histogram(ly: DataFrame, releases: DataFrame) -> DataFrame:
    per = ly.groupBy("user_id", blank_to_null("release_mbid").alias("release_mbid")).agg(F.count(F.lit(1)).alias("n"))
    years = releases.select("release_mbid", "release_group_mbid").join(group_first_year(releases), "release_group_mbid")
    return (
        per.join(years, "release_mbid")
        .where(F.col("first_release_year").isNotNull())
        .groupBy("user_id", F.col("first_release_year").cast("int").alias("release_year"))
        .agg(F.sum("n").alias("listen_count"))
    )


def new_artist_count(listens: DataFrame, year: int) -> DataFrame:
    """Artists whose first-ever listen by the user falls in the year."""
    start, end = year_window(year)
    firsts = (
        listens.groupBy("user_id", "artist_credit_mbids")
        .agg(F.min("listened_at").alias("t"))
        .select("user_id", "t", F.explode(credit_ids("artist_credit_mbids")).alias("artist_mbid"))
        .groupBy("user_id", "artist_mbid")
        .agg(F.min("t").alias("first"))
    )
    new = firsts.where(in_window("first", start, end)).groupBy("user_id").agg(F.count(F.lit(1)).alias("new_artists"))
    active = in_year(listens, year).select("user_id").distinct()
    return active.join(new, "user_id", "left").select(
        "user_id", F.coalesce("new_artists", F.lit(0)).cast("bigint").alias("new_artists")
    )


def top_genres(ly: DataFrame, recordings, artists, releases, k: int = GENRES_KEPT) -> DataFrame:
    votes = (
        tag_votes(recordings, artists, releases)
        .where(F.col("genre"))
        .groupBy("recording_mbid", F.col("tag").alias("genre"))
        .agg(F.sum("tag_count").alias("votes"))
    )
    plays = ly.groupBy("user_id", blank_to_null("recording_mbid").alias("recording_mbid")).agg(
        F.count(F.lit(1)).alias("n")
    ).join(recordings.select("recording_mbid"), "recording_mbid", "left_semi")
    per = plays.join(votes, "recording_mbid").groupBy("user_id", "genre").agg(
        F.sum(F.col("n") * F.col("votes")).alias("genre_count")
    )
    per = per.withColumn("total", F.sum("genre_count").over(Window.partitionBy("user_id")))
    ranked = competition_rank(per, ["user_id"], [F.col("genre_count").desc()])
    return ranked.where(F.col("rank") <= k).select(
        "user_id",
        "genre",
        "genre_count",
        F.try_divide(F.col("genre_count") * 100.0, F.col("total")).cast("double").alias("percent"),
        F.col("rank").cast("int").alias("rank"),
    )


def artist_map(ly: DataFrame, artists: DataFrame) -> DataFrame:
    per = ly.groupBy("user_id", "artist_credit_mbids").agg(F.count(F.lit(1)).alias("n"))
    credited = per.select("user_id", "n", F.explode(credit_ids("artist_credit_mbids")).alias("artist_mbid"))
    located = credited.join(
        artists.where(F.col("country_code").isNotNull()).select("artist_mbid", "country_code"), "artist_mbid"
    )
    per_artist = located.groupBy("user_id", "country_code", "artist_mbid").agg(F.sum("n").alias("n"))
    return per_artist.groupBy("user_id", "country_code").agg(
        F.count(F.lit(1)).alias("artist_count"), F.sum("n").alias("listen_count")
    )


def new_releases(ly: DataFrame, releases: DataFrame, year: int, k: int = TOP_CREDITS) -> DataFrame:
    credits = ly.where(F.col("artist_credit_mbids").isNotNull()).groupBy("user_id", "artist_credit_mbids").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = top_k(
        credits,
        ["user_id"],
        [F.col("n").desc(), F.array_join("artist_credit_mbids", ",").asc()],
        k,
        "r",
    )
    top_artists = top.select("user_id", F.explode("artist_credit_mbids").alias("artist_mbid")).distinct()
    from_year = group_first_year(releases).where(F.col("first_release_year") == year).select("release_group_mbid")
    release_artists = (
        releases.join(from_year, "release_group_mbid", "left_semi")
        .select("release_group_mbid", F.explode("artists.artist_mbid").alias("artist_mbid"))
        .distinct()
    )
    hits = top_artists.join(release_artists, "artist_mbid").select("user_id", "release_group_mbid").distinct()
    names = releases.groupBy("release_group_mbid").agg(
        F.min_by(F.struct("release_group_name", "artist_credit_name"), "release_mbid").alias("g")
    )
    return hits.join(names, "release_group_mbid").select(
        "user_id", "release_group_mbid", "g.release_group_name", "g.artist_credit_name"
    )


def year_playcounts(ly: DataFrame) -> DataFrame:
    mapped = ly.withColumn("recording_mbid", blank_to_null("recording_mbid")).where(F.col("recording_mbid").isNotNull())
    return mapped.groupBy("user_id", "recording_mbid").agg(F.count(F.lit(1)).alias("playcount"))


def similar_users_of_year(ly: DataFrame, k: int = 25) -> DataFrame:
    counts = year_playcounts(ly)
    active = counts.groupBy("user_id").agg(F.sum("playcount").alias("n")).where(F.col("n") > SIMILAR_MIN_LISTENS)
    return similar_users(counts.join(active.select("user_id"), "user_id", "left_semi"), k)


def top_discoveries(listens: DataFrame, recordings: DataFrame, year: int) -> DataFrame:
    start, end = year_window(year)
    mapped = listens.withColumn("recording_mbid", blank_to_null("recording_mbid")).where(F.col("recording_mbid").isNotNull())
    per = mapped.groupBy("user_id", "recording_mbid").agg(
        F.min("listened_at").alias("first"),
        F.count_if(in_window("listened_at", start, end)).alias("listen_count"),
    )
    found = per.where(in_window("first", start, end) & (F.col("listen_count") >= DISCOVERY_MIN_PLAYS)).join(
        recordings.select("recording_mbid"), "recording_mbid", "left_semi"
    )
    scored = found.select("user_id", "recording_mbid", F.col("listen_count").alias("score"))
    return diversify_playlist(scored, recordings, f"discoveries-{year}").select(
        "user_id", "recording_mbid", F.col("score").alias("listen_count")
    )


def missed_recordings(listens: DataFrame, similar: DataFrame, recordings: DataFrame, year: int) -> DataFrame:
    neighbours = top_k(
        similar, ["user_id"], [F.col("similarity").desc(), F.col("other_user_id").asc()], MISSED_NEIGHBOURS, "r"
    ).select("user_id", "other_user_id")
    plays = year_playcounts(in_year(listens, year)).withColumnRenamed("user_id", "other_user_id")
    candidates = neighbours.join(plays, "other_user_id").groupBy("user_id", "recording_mbid").agg(
        F.sum("playcount").alias("listen_count")
    )
    heard = (
        listens.withColumn("recording_mbid", blank_to_null("recording_mbid"))
        .where(F.col("recording_mbid").isNotNull())
        .select("user_id", "recording_mbid")
        .distinct()
    )
    unheard = candidates.join(heard, ["user_id", "recording_mbid"], "left_anti")
    ranked = competition_rank(unheard, ["user_id"], [F.col("listen_count").desc()], "r").where(
        F.col("r") <= MISSED_KEPT
    )
    scored = ranked.select("user_id", "recording_mbid", F.col("listen_count").alias("score"))
    return diversify_playlist(scored, recordings, f"missed-{year}").select(
        "user_id", "recording_mbid", F.col("score").alias("listen_count")
    )


def tracks(ly: DataFrame) -> DataFrame:
    return year_playcounts(ly).withColumnRenamed("playcount", "listen_count")


def report(
    users: DataFrame, counts: DataFrame, time: DataFrame, busiest: DataFrame, new_artists: DataFrame, similar: DataFrame
) -> DataFrame:
    """One row per user active in the year; similar users shown by name."""
    names = users.select(F.col("user_id").alias("other_user_id"), F.col("user_name").alias("other_name"))
    sims = (
        similar.join(names, "other_user_id")
        .groupBy("user_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct((-F.col("similarity")).alias("k"), F.col("other_user_id"), F.col("other_name")))
            ).alias("s")
        )
        .select("user_id", F.transform("s", lambda x: x["other_name"]).alias("similar_users"))
    )
    return (
        users.select("user_id", "user_name")
        .join(counts, "user_id")
        .join(time, "user_id", "left")
        .join(busiest.select("user_id", F.col("day").alias("busiest_day")), "user_id", "left")
        .join(new_artists, "user_id", "left")
        .join(sims, "user_id", "left")
        .select(
            "user_id",
            "user_name",
            "listen_count",
            "listening_time",
            "busiest_day",
            "new_artists",
            F.coalesce("similar_users", F.array().cast("array<string>")).alias("similar_users"),
        )
    )
