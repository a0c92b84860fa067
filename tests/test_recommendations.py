"""Recommendations and playlists on play counts made up for the test."""

import numpy as np
import pytest

from playtrail.operators import recommend


@pytest.fixture(scope="module")
def trained(spark):
    """Play counts of 9 users; recordings 21 to 30 were played alike, so they score alike."""
    plays = [(u, r, 1 + (u * r) % 5) for u in range(1, 10) for r in range(1, 21) if (u + r) % 3] + [(1, r, 2) for r in range(21, 31)]
    matrix = spark.createDataFrame([(100 + u, u, f"r{r:02}", r, n) for u, r, n in plays], "user_id long, user_index int, recording_mbid string, recording_id int, playcount long").cache()
    return matrix, recommend._als().setRank(4).setMaxIter(2).fit(recommend.confidence_weights(matrix))


@pytest.mark.parametrize("tiles, at_once", [(24, 1024), (1, 2)])
def test_best_recordings_of_each_user(spark, trained, monkeypatch, tiles, at_once):
    matrix, model = trained
    monkeypatch.setattr(recommend, "USER_TILES", tiles)
    monkeypatch.setattr(recommend, "SCORED_AT_ONCE", at_once)
    last = spark.createDataFrame([], "user_id long, recording_mbid string, latest_listened_at timestamp")
    got = {}
    for r in recommend.recommend(model, matrix, last, 25).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.rank, r.recording_mbid, r.score))
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    alike = [f"r{r}" for r in range(21, 31)]
    assert len(got) == 9
    for user in model.userFactors.collect():
        rows = got[100 + user.id]
        best = sorted((float(np.dot(user.features, f)) for f in items.values()), reverse=True)[:25]
        assert [rank for rank, _, _ in rows] == list(range(1, 26))
        assert [score for _, _, score in rows] == pytest.approx(best, abs=1e-5)
        kept = [name for _, name, _ in rows if name in alike]
        assert kept == alike[: len(kept)]


def test_playlists_gather_tracks_by_user_once(spark):
    scored = spark.createDataFrame([(1, "a", 3.0), (1, "b", 2.0), (1, "c", 1.0), (2, "a", 1.0)], "user_id long, recording_mbid string, score double")
    recordings = spark.createDataFrame([("a", ["x"]), ("b", ["x"]), ("c", ["x", "y"])], "recording_mbid string, artist_mbids array<string>")
    unwanted = spark.createDataFrame([(1, "a"), (3, "b")], "user_id long, recording_mbid string")
    picked = recommend.diversify_playlist(scored, recordings, "seed", per_artist=1, without=unwanted)
    assert sorted((r.user_id, r.recording_mbid) for r in picked.collect()) == [(1, "b"), (1, "c"), (2, "a")]
    plan = picked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "hashpartitioning(user_id" in plan and "artist_mbid" not in "".join(x for x in plan.splitlines() if "Exchange" in x)
