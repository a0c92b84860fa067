"""Hard-negative mining against brute force, on vectors made up for the tests."""

import itertools

import numpy as np
import pytest

from playtrail.llm import hard_negatives

VECTORS = "vec_id long, label int, vector array<long>, score string, block string"


def test_the_curve_visits_neighbours_in_turn():
    for axes, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        place = hard_negatives.curve_position(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_all_rows_of_a_block():
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-50, 50, (200, 6)), rng.integers(-50, 50, (30, 6))
    low, high = hard_negatives.score_bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = anchors @ rows.T
    assert (scores >= low).all() and (scores <= high).all()


def plain(rows):
    out = []
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and None not in r[2]]
    for a, label, v in {r[0]: r for r in sorted(rows, reverse=True)}.values():
        if a % 100:
            continue
        scored = [(-sum(x * y for x, y in zip(v, w)), b, other) for b, other, w in rows if len(w) == len(v)]
        for s, p, _ in sorted(x for x in scored if x[2] == label and x[1] != a)[:5]:
            near = sorted(x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s)[:5]
            out += [(a, p, k, n, -s, -t) for k, (t, n, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [32_768, 50])
def test_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 5)
    rng = np.random.default_rng(2)
    centres = rng.integers(-90, 90, (12, 8))
    rows = [(k, int(rng.integers(3)), (centres[k % 12] + rng.integers(-25, 25, 8)).tolist()) for k in range(1500)]
    rows += [(k, 1, rows[7][2]) for k in range(1500, 1600)] + [(1700, 2, [0] * 8), (200, 1, rows[200][2]), (333, 0, rows[333][2])]
    rows += [(1800, None, [1] * 8), (1801, 1, None), (1802, 1, [1, None]), (None, 1, [1] * 8), (1900, 1, [3, 4]), (1901, 1, [3, 5]), (1902, 2, [3, 3])]
    got = hard_negatives.hard_negatives(spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS), "vec_id % 100 = 0")
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_few_rows(spark):
    few = spark.createDataFrame([(0, 1, [1, 2], "", ""), (1, 1, [2, 2], "", ""), (2, 2, [2, 2], "", "")], VECTORS)
    assert [tuple(r) for r in hard_negatives.hard_negatives(few, "vec_id % 100 = 0").collect()] == [(0, 1, 1, 2, 6, 6)]
    assert hard_negatives.hard_negatives(few.where("vec_id < 2"), "vec_id % 100 = 0").count() == 0
    assert hard_negatives.hard_negatives(few.limit(0), "vec_id % 100 = 0").count() == 0
