"""Removal of repeated lines against a plain version, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from playtrail.llm import repeated_lines

SPACE = "\t\n\x0b\x0c\r "


def plain(docs):
    key = lambda line: line.strip(SPACE).translate({k: k + 32 for k in range(65, 91)})
    owners = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            owners.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        known = lambda line: {d for d in owners[key(line)] if d is not None}
        kept = [x for x in lines if doc is None or len(key(x)) < 20 or len(known(x)) < 3 or max(known(x)) == doc]
        out.append((doc if doc is not None else -1, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("partitions", [1, 7])
def test_equal_to_a_plain_version(spark, partitions):
    rng = random.Random(1)
    common = ["a line that very many documents share", "Another Shared Line, Twenty Plus", "ünïcödé lines are counted in characters", "short line", "é" * 19, "é" * 20, ""]
    docs = []
    for k in range(400):
        lines = [rng.choice(["", "  "]) + rng.choice(common).swapcase() + rng.choice(["", "\r", " "]) if rng.random() < 0.6 else f"a line of its own, number {rng.randrange(300)}" for _ in range(rng.randrange(12))]
        docs.append((k, "\n".join(lines)))
    docs += [(400, None), (401, ""), (402, "\n\n"), (None, common[0]), (None, common[0] + "\nx"), (5, docs[5][1]), (6, common[0] + "\n" + common[0]), (403, (common[0] + "\n") * 2000)]
    docs += [(500, "this line stands in two documents"), (501, "this line stands in two documents"), (501, "THIS line stands in two documents\nand more")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("line", F.lit("clash")).withColumn("kept", F.lit("clash")).repartition(partitions)
    got = repeated_lines.without_repeated_lines(frame).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_lines, r.n_dropped, r.text) for r in got) == plain(docs)


def test_a_line_may_span_partitions_and_batches():
    import pyarrow as pa

    # Made-up rows of one line in documents 9 to 0, cut between partitions and batches at every place.
    rows = [(1, 1, doc, 0, 0) for doc in range(9, -1, -1)]
    batch = lambda part: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], names=["high", "low", "doc_id", "text_key", "line"])
    for cut in range(1, 10):
        for parts in ([[rows[:cut], rows[cut:]]], [[rows[:cut]], [rows[cut:]]]):
            states = {0: set(), 1: set(), 2: set()}
            for part in parts:
                for out in repeated_lines._told_apart(iter([batch(p) for p in part])):
                    for r in out.to_pylist():
                        states[r["state"]].add(r["doc_id"])
            assert 9 not in states[repeated_lines.DROPPED] and max(states[repeated_lines.HEAD]) == 9 and len(states[repeated_lines.HEAD]) >= 3
            assert states[repeated_lines.DROPPED] | states[repeated_lines.OPEN] >= set(range(9))


def test_nothing(spark):
    assert repeated_lines.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
