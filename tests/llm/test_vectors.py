"""Vector operators against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from playtrail.llm import components as connected, top_products, vector_duplicates
from tests.llm.test_documents import components

VECTORS = "vec_id long, embedding array<float>, label int, vector string, key string"


def rows_of(rng, groups, wide, spread):
    out = []
    for _ in range(groups):
        centre = rng.standard_normal(wide)
        for _ in range(rng.integers(1, 6)):
            out.append((centre + spread * rng.standard_normal(wide) * rng.uniform(0, 1)).astype(np.float32).tolist())
    return out


@pytest.mark.parametrize("tile", [2048, 40])
def test_duplicate_vectors_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_duplicates, "TILE_ROWS", tile)
    rng = np.random.default_rng(1)
    vectors = rows_of(rng, 150, 32, 0.4)
    vectors += [vectors[3]] * 40 + [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0], (np.array(vectors[5]) * 3).tolist()]
    n = len(vectors)
    good = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    unit = [np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if g else None for v, g in zip(vectors, good)]
    links = [(a, b) for a in range(n) for b in range(a) if good[a] and good[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    count = np.bincount(np.array(links).ravel(), minlength=n)
    frame = spark.createDataFrame([(k, v, None, "x", "y") for k, v in enumerate(vectors)], VECTORS)
    got = {r.vec_id: r for r in vector_duplicates.duplicate_vectors(frame).collect()}
    assert [got[k].n_links for k in range(n)] == count.tolist()
    assert [got[k].component_id for k in range(n)] == components(n, links)
    assert vector_duplicates.duplicate_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("uneven", [False, True])
def test_top_products_equal_brute_force(spark, monkeypatch, uneven):
    monkeypatch.setattr(top_products, "BUCKET", 64)
    monkeypatch.setattr(top_products, "SEED_ROWS", 50)
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * np.array(rows_of(rng, 400, 16, 0.3)) / 4)
    if uneven:
        vectors = np.floor(vectors * rng.lognormal(0, 1.5, len(vectors))[:, None])
    vectors[100:140] = vectors[7]
    scores = vectors @ vectors.T
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(None, vectors[0].tolist()), (10_001, None), (10_050, [None] * 16)]
    got = top_products.top_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vec_id % 50 = 0", 5).collect()
    expected = []
    for q in range(0, len(vectors), 50):
        order = sorted((k for k in range(len(vectors)) if k != q), key=lambda k: (-scores[q, k], k))[:5]
        expected += [(q, r + 1, k, int(scores[q, k])) for r, k in enumerate(order)]
    assert sorted(map(tuple, got)) == expected


def test_repeated_query_rows_are_searched_once(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])]
    got = top_products.top_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vec_id % 50 = 0", 5).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 2, 2)]


def test_top_products_with_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, -1.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in top_products.top_products(few, "vec_id % 50 = 0", 5).collect()] == [(0, 1, 1, 1)]
    assert top_products.top_products(few.limit(0), "vec_id % 50 = 0", 5).count() == 0


@pytest.mark.parametrize("at_once", [1 << 20, 0])
def test_components_of_long_chains(spark, monkeypatch, at_once):
    monkeypatch.setattr(connected, "TASK_LINKS", at_once)
    rng = np.random.default_rng(3)
    links = [(k, k + 1) for k in range(0, 60)] + [(int(a), int(b)) for a, b in rng.integers(100, 400, (150, 2))] + [(None, 5)]
    rng.shuffle(links)
    got = {r.node: r.root for r in connected.connected_components(spark.createDataFrame([tuple(x) for x in links], "a long, b long").repartition(5), "a", "b").collect()}
    want = components(400, [x for x in links if None not in x])
    assert got == {k: root for k, root in enumerate(want) if root != k}
