"""Collaborative-filtering recommendations and playlists.

The play-count matrix is a long table; dense ids are assigned without a
single-task window (chunked numbering).  Training is Spark ML's implicit ALS
with cross-validation; scoring streams all recordings past tiles of users.
Playlists are cut per user with a seeded MD5 order, so a rerun gives the same
playlist.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.columns import blank_to_null, ts_lit
from playtrail.functions.ranking import competition_rank, group_row_number, seeded_order, top_k

MATRIX_DAYS = 180
# The hyper-parameter grid searched by training.
GRID_RANKS = [100, 120]
GRID_ITERATIONS = [5, 10]
GRID_REG_PARAMS = [0.1, 10.0]
GRID_ALPHAS = [3.0]
SPLIT_SEED = 45
TRAIN_FRACTION = 5.0 / 6.0
FOLDS = 2
# Models fitted at a time; one alone has too few tasks to keep a cluster busy.
FITS_AT_ONCE = 4
RECOMMENDATIONS_PER_USER = 1000
PLAYLIST_SIZE = 50
PER_ARTIST = 2
# Users are dealt to so many tiles at least, and a tile holds so many users at most.
USER_TILES = 24
TILE_USERS = 16_384
# Users scored at a time within a tile.
SCORED_AT_ONCE = 1024


def matrix_window_start(latest) -> F.Column:
    """The 1st of the month holding ``latest`` minus 180 days."""
    return F.date_trunc("month", ts_lit(latest) - F.expr(f"INTERVAL {MATRIX_DAYS} DAYS"))


def interaction_matrix(listens: DataFrame, latest, min_listens: int = 0) -> DataFrame:
    """``(user_id, user_index, recording_mbid, recording_id, playcount)``."""
    rows = listens.where(
        (F.col("listened_at") >= matrix_window_start(latest)) & (F.col("listened_at") <= ts_lit(latest))
    ).withColumn("recording_mbid", blank_to_null("recording_mbid")).where(F.col("recording_mbid").isNotNull())
    counts = rows.groupBy("user_id", "recording_mbid").agg(F.count(F.lit(1)).alias("playcount"))
    active = counts.groupBy("user_id").agg(F.sum("playcount").alias("n")).where(F.col("n") > min_listens)
    counts = counts.join(active.select("user_id"), "user_id", "left_semi")
    users = group_row_number(
        active.select("user_id"), [], [F.col("user_id").asc()], "user_index", F.floor(F.col("user_id") / 65536)
    )
    recs = group_row_number(
        counts.select("recording_mbid").distinct(),
        [],
        [F.col("recording_mbid").asc()],
        "recording_id",
        F.substring("recording_mbid", 1, 2),
    )
    return counts.join(users, "user_id").join(recs, "recording_mbid").select(
        "user_id",
        F.col("user_index").cast("int").alias("user_index"),
        "recording_mbid",
        F.col("recording_id").cast("int").alias("recording_id"),
        "playcount",
    )


def matrix_summary(matrix: DataFrame) -> DataFrame:
    """Row counts stored alongside the matrix."""
    return matrix.agg(
        F.coalesce(F.sum("playcount"), F.lit(0)).alias("listens"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("recording_mbid").alias("recordings"),
        F.count(F.lit(1)).alias("playcounts"),
    )


def confidence_weights(matrix: DataFrame) -> DataFrame:
    n = F.col("playcount")
    t = F.when(n == 0, 0).when(n == 1, 20).otherwise(F.lit(30) + F.least(n, F.lit(20)))
    return matrix.select("user_index", "recording_id", "playcount", t.cast("float").alias("transformed_listencount"))


def _als(checkpoint_interval: int = 5) -> ALS:
    return ALS(
        userCol="user_index",
        itemCol="recording_id",
        ratingCol="transformed_listencount",
        implicitPrefs=True,
        coldStartStrategy="drop",
        nonnegative=False,
        seed=SPLIT_SEED,
        checkpointInterval=checkpoint_interval,
    )


def train_recommender(weights: DataFrame) -> tuple[DataFrame, ALSModel, float]:
    """Grid search with cross-validation; returns (grid metrics, best model, test rmse)."""
    spark = weights.sparkSession
    train, test = weights.randomSplit([TRAIN_FRACTION, 1 - TRAIN_FRACTION], seed=SPLIT_SEED)
    als = _als()
    grid = (
        ParamGridBuilder()
        .addGrid(als.rank, GRID_RANKS)
        .addGrid(als.maxIter, GRID_ITERATIONS)
        .addGrid(als.regParam, GRID_REG_PARAMS)
        .addGrid(als.alpha, GRID_ALPHAS)
        .build()
    )
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="transformed_listencount", predictionCol="prediction")
    cv = CrossValidator(estimator=als, estimatorParamMaps=grid, evaluator=evaluator, numFolds=FOLDS, seed=SPLIT_SEED, parallelism=FITS_AT_ONCE)
    fitted = cv.fit(train)
    rows = []
    for params, metric in zip(grid, fitted.avgMetrics):
        named = {p.name: v for p, v in params.items()}
        rows.append((int(named["rank"]), int(named["maxIter"]), float(named["regParam"]), float(named["alpha"]), float(metric)))
    best_i = min(range(len(rows)), key=lambda i: (rows[i][4], i))
    metrics = spark.createDataFrame(
        [r + (i == best_i,) for i, r in enumerate(rows)],
        "rank int, iterations int, reg_param double, alpha double, rmse double, best boolean",
    )
    model = fitted.bestModel
    test_rmse = evaluator.evaluate(model.transform(test))
    return metrics, model, float(test_rmse)


def last_listened(listens: DataFrame) -> DataFrame:
    mapped = listens.withColumn("recording_mbid", blank_to_null("recording_mbid")).where(F.col("recording_mbid").isNotNull())
    return mapped.groupBy("user_id", "recording_mbid").agg(F.max("listened_at").alias("latest_listened_at"))


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sortable(scores: np.ndarray, first: int) -> np.ndarray:
    """Scores and places, counted from ``first``, as integers: a higher score is larger, and of equal ones the earlier place."""
    bits = scores.view(np.int32)
    places = 0xFFFFFFFF - np.arange(first, first + scores.shape[1], dtype=np.int64)
    return ((bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) << 32) | places


def _best_of_tiles(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores for partitions that hold whole tiles, each with its users first and then all recordings.

    Only the users, their best ``k`` so far and the recordings' ids are kept in memory.
    """

    def ranked(users: list[pa.RecordBatch], best: np.ndarray, names: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        ids, recordings = np.concatenate([b.column("user_id").to_numpy() for b in users]), pa.concat_arrays(names)
        for at in range(0, len(ids), 64):
            keys = -np.sort(-best[at : at + 64], axis=1)
            bits = (keys >> 32).astype(np.int32)
            scores = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).view(np.float32).astype(np.float64).ravel()
            columns = [
                np.repeat(ids[at : at + 64], keys.shape[1]), recordings.take(pa.array((0xFFFFFFFF - (keys & 0xFFFFFFFF)).ravel())),
                scores, np.tile(np.arange(1, keys.shape[1] + 1, dtype=np.int32), len(keys)),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["user_id", "recording_mbid", "score", "rank"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, users, factors, best, names, seen = None, [], None, None, [], 0
        for batch in batches:
            marks = batch.column("tile").to_numpy() * 2 + batch.column("user_id").is_null().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1), len(marks)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if not part.num_rows:
                    continue
                if marks[start] // 2 != tile:
                    if users and names:
                        yield from ranked(users, best, names)
                    tile, users, factors, best, names, seen = marks[start] // 2, [], None, None, [], 0
                if marks[start] % 2 == 0:
                    users.append(part)
                elif users:
                    if factors is None:
                        factors = np.concatenate([_vectors(b) for b in users])
                        best = np.empty((len(factors), 0), dtype=np.int64)
                    vectors, kept = _vectors(part).T, []
                    for at in range(0, len(factors), SCORED_AT_ONCE):
                        keys = np.concatenate([best[at : at + SCORED_AT_ONCE], _sortable(factors[at : at + SCORED_AT_ONCE] @ vectors, seen)], axis=1)
                        kept.append(np.partition(keys, -k, axis=1)[:, -k:].copy() if keys.shape[1] > k else keys)
                    best = np.concatenate(kept)
                    names.append(part.column("recording_mbid"))
                    seen += part.num_rows
        if users and names:
            yield from ranked(users, best, names)

    return score


def recommend(model: ALSModel, matrix: DataFrame, last: DataFrame, k: int = RECOMMENDATIONS_PER_USER) -> DataFrame:
    """Each user's ``k`` recordings of the matrix with the highest scores; of equal ones, the first ids.

    Users are dealt to tiles, and every tile meets all recordings in one
    stream, so only final recommendations leave it.
    """
    users = matrix.select(F.col("user_index").alias("id"), "user_id").distinct()
    items = matrix.select(F.col("recording_id").alias("id"), "recording_mbid").distinct()
    tiles = max(USER_TILES, -(-users.count() // TILE_USERS))
    columns = ["tile", "user_id", "recording_mbid", "features"]
    listeners = model.userFactors.join(users, "id").select((F.col("id") % tiles).alias("tile"), "user_id", F.lit(None).cast("string").alias("recording_mbid"), "features")
    recordings = model.itemFactors.join(items, "id").select(F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), F.lit(None).cast("long").alias("user_id"), "recording_mbid", "features")
    laid = listeners.select(*columns).unionByName(recordings.select(*columns)).repartitionById(tiles, "tile")
    laid = laid.sortWithinPartitions("tile", F.col("user_id").asc_nulls_last(), "recording_mbid")
    ranked = laid.mapInArrow(_best_of_tiles(k), "user_id long, recording_mbid string, score double, rank int").where(~F.isnan("score"))
    return ranked.join(last, ["user_id", "recording_mbid"], "left").select("user_id", "recording_mbid", "score", "rank", "latest_listened_at")


def diversify_playlist(
    scored: DataFrame, recordings: DataFrame, seed: str, per_artist: int = PER_ARTIST, size: int = PLAYLIST_SIZE, without: DataFrame | None = None
) -> DataFrame:
    """From ``(user_id, recording_mbid, score)``: at most about ``per_artist``
    tracks per artist, then ``size`` tracks in a seeded random order.

    ``without`` holds ``(user_id, recording_mbid)`` pairs to leave out.  Tracks
    are gathered by user once, for all steps.
    """
    tracks = scored.join(recordings.select("recording_mbid", "artist_mbids"), "recording_mbid").repartition("user_id")
    if without is not None:
        unwanted = without.groupBy("user_id").agg(F.collect_set("recording_mbid").alias("unwanted"))
        tracks = tracks.join(unwanted, "user_id", "left").where(~F.coalesce(F.array_contains("unwanted", F.col("recording_mbid")), F.lit(False)))
    credited = tracks.select("user_id", "recording_mbid", "score", F.explode(F.array_distinct("artist_mbids")).alias("artist_mbid"))
    ranked = competition_rank(credited, ["user_id", "artist_mbid"], [F.col("score").desc()], "artist_rank")
    kept = (
        ranked.where(F.col("artist_rank") <= per_artist)
        .select("user_id", "recording_mbid", "score")
        .distinct()
        .withColumn("o", seeded_order(seed, "recording_mbid"))
    )
    picked = top_k(kept, ["user_id"], [F.col("o").asc(), F.col("recording_mbid").asc()], size, "pos")
    return picked.select("user_id", F.col("pos").cast("int").alias("pos"), "recording_mbid", "score")


def hated(current: DataFrame) -> DataFrame:
    return current.where((F.col("score") == -1) & F.col("recording_mbid").isNotNull()).select(
        "user_id", "recording_mbid"
    ).distinct()


def weekly_jams(recs: DataFrame, current: DataFrame, recordings: DataFrame, as_of: str) -> DataFrame:
    cut = F.date_trunc("day", ts_lit(as_of)) - F.expr("INTERVAL 60 DAYS")
    heard_before = recs.where(F.col("latest_listened_at") < cut)
    seed = "jams" + as_of[:10]
    return diversify_playlist(heard_before.select("user_id", "recording_mbid", "score"), recordings, seed, without=hated(current)).select(
        "user_id", "pos", "recording_mbid"
    )


def weekly_exploration(recs: DataFrame, current: DataFrame, recordings: DataFrame, as_of: str) -> DataFrame:
    never = recs.where(F.col("latest_listened_at").isNull())
    seed = "exploration" + as_of[:10]
    return diversify_playlist(never.select("user_id", "recording_mbid", "score"), recordings, seed, without=hated(current)).select(
        "user_id", "pos", "recording_mbid"
    )


def playlist_audience(users: DataFrame, as_of: str, weekday: int | None = 2) -> DataFrame:
    """Users whose local time at ``as_of`` is hour 0 of the given weekday, or of any day if it is None
    (Spark's ``dayofweek``: 1 Sunday, 2 Monday)."""
    zone = F.coalesce(F.col("timezone"), F.lit("GMT"))
    local = F.from_utc_timestamp(ts_lit(as_of), zone)
    at_midnight = users.select("user_id", zone.alias("zone"), local.alias("local")).where(F.hour("local") == 0)
    if weekday is not None:
        at_midnight = at_midnight.where(F.dayofweek("local") == weekday)
    return at_midnight.select("user_id", "zone", F.to_date("local").alias("local_date"))


def daily_playlist_audience(users: DataFrame, follows: DataFrame, as_of: str, maker: int) -> DataFrame:
    """Users whose local day has just begun and who follow the account that makes the daily playlists."""
    opted_in = follows.where((F.col("relationship_type") == "follow") & (F.col("user_1") == maker)).select(F.col("user_0").alias("user_id"))
    return playlist_audience(users, as_of, None).join(opted_in, "user_id", "left_semi")


def retain_playlists(playlists: DataFrame, keep: int = 2) -> DataFrame:
    """Newest ``keep`` generated playlists per user and kind; returns the ones to keep."""
    w = Window.partitionBy("user_id", "kind").orderBy(F.col("created").desc(), F.col("playlist_id").desc())
    return playlists.withColumn("r", F.row_number().over(w)).where(F.col("r") <= keep).drop("r")


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)
