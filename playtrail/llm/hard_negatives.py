"""Hard negatives: rows of other labels that score just below an anchor's positives.

Candidates lie along a Hilbert curve in blocks, each stored as one row with the
least and greatest value of every coordinate (its zone map).  A score is an
inner product, so interval arithmetic over a zone map gives the lowest and
highest score that an anchor can reach in a block.  Each anchor looks for
scores in certain windows, and reads a block only where its range of scores
meets one.

Positives come first.  Their window begins at the score that an anchor already
reaches in its own block; windows for negatives then follow from the positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.workspace import Workspace

BLOCK_ROWS = 32_768
TILE_ANCHORS = 32_768
ZONES_AT_ONCE = 65_536
CURVE_SAMPLE = 10_000
CURVE_AXES, CURVE_BITS = 8, 7
STRIP = 256
EXACT = 2.0**53


def curve_position(grid: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points with whole coordinates below ``2 ** bits``.

    Coordinates are turned into the curve's transposed index by undoing, from
    the highest bit down, the exchanges and reflections of each sub-cube; the
    index is then read off bit by bit.
    """
    x = [c.astype(np.uint64) for c in grid.T]
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        top, rest = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for k in range(len(x)):
            reflected = (x[k] & top) > 0
            swapped = np.where(reflected, 0, (x[0] ^ x[k]) & rest).astype(np.uint64)
            x[0] = np.where(reflected, x[0] ^ rest, x[0] ^ swapped)
            x[k] = x[k] ^ swapped if k else x[0]
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn = np.where((x[-1] & np.uint64(1 << bit)) > 0, turn ^ np.uint64((1 << bit) - 1), turn)
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for c in x:
            place = (place << one) | (((c ^ turn) >> np.uint64(bit)) & one)
    return place.astype(np.int64)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _placed(vectors: DataFrame) -> DataFrame:
    """Vectors with their ``place`` on the curve over the coordinates that vary most.

    The curve is fitted to a sample of at most 10,000 rows; it decides how many
    blocks are read, never what is found.
    """
    sample = _matrix(vectors.select("vector").limit(CURVE_SAMPLE).toArrow().column(0).combine_chunks())
    axes = np.argsort(-sample.var(axis=0), kind="stable")[:CURVE_AXES]
    low, high = sample[:, axes].min(axis=0), sample[:, axes].max(axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                share = (_matrix(batch.column("vector"))[:, axes] - low) / np.maximum(high - low, 1)
                grid = np.clip(share * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
                yield batch.append_column("place", pa.array(curve_position(grid, CURVE_BITS)))

    return vectors.mapInArrow(place, "vec_id long, label long, anchor boolean, vector array<int>, place long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs the ordered rows of one partition into blocks with zone maps."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32

    def packed(table: pa.Table) -> pa.RecordBatch:
        nonlocal number
        number += 1
        ids, labels, anchors = (table.column(c).to_numpy() for c in ("vec_id", "label", "anchor"))
        rows = _matrix(table.column("vector").combine_chunks()).astype(np.int32)
        parts = [x.tobytes() for x in (ids, labels, anchors, rows, rows.min(axis=0), rows.max(axis=0))]
        return pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([x], pa.binary()) for x in parts)], names=["block", "ids", "labels", "anchors", "vectors", "low", "high"])

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BLOCK_ROWS:
            table = pa.Table.from_batches(held)
            whole = size - size % BLOCK_ROWS
            for start in range(0, whole, BLOCK_ROWS):
                yield packed(table.slice(start, BLOCK_ROWS))
            held, size = table.slice(whole).to_batches(), size - whole
    if size:
        yield packed(pa.Table.from_batches(held))


def _opened(ids: bytes, labels: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(labels, np.int64), np.frombuffer(vectors, np.int32).reshape(len(found), -1).astype(np.float64)


def _first_windows(k: int):
    """Anchors of each block, with the k-th best score among its rows of their label as the start of their window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, labels, vectors = _opened(row["ids"], row["labels"], row["vectors"])
            anchors = np.flatnonzero(np.frombuffer(row["anchors"], bool))
            least = []
            for at in anchors:
                scores = vectors[(labels == labels[at]) & (ids != ids[at])] @ vectors[at]
                least.append([float(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else -np.inf])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[anchors]), pa.array(labels[anchors]), pa.array(list(vectors[anchors].astype(np.int32)), pa.list_(pa.int32())), pa.array(least, pa.list_(pa.float64())), pa.array([[np.inf]] * len(anchors), pa.list_(pa.float64()))],
                names=["anchor_id", "label", "vector", "least", "most"],
            )

    return windows


def _reads(anchors: DataFrame, blocks: DataFrame, parts: int) -> DataFrame:
    """Which blocks each anchor has to read: ``anchor_id``, ``block`` and the anchor's ``part``.

    Zone maps are a small fraction of the data (one for each 32,768 vectors),
    and reach the tasks in portions of bounded size.
    """
    zones = blocks.select("block", "low", "high")
    portions = max(1, -(-zones.count() // ZONES_AT_ONCE))
    found = None
    for portion in range(portions):
        some = zones.where(F.pmod(F.xxhash64("block"), F.lit(portions)) == portion).toArrow()
        number = some.column("block").to_numpy()
        low, high = (np.frombuffer(b"".join(some.column(c).to_pylist()), np.int32).reshape(len(number), -1).astype(np.float64) for c in ("low", "high"))
        shared = anchors.sparkSession.sparkContext.broadcast((number, low, high))

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number, low, high = shared.value
            for batch in (batch.slice(k, STRIP) for batch in batches for k in range(0, batch.num_rows, STRIP)):
                worst, best = score_bounds(_matrix(batch.column("vector")), low, high)
                meets = np.zeros(worst.shape, bool)
                for k, (least, most) in enumerate(zip(batch.column("least").to_pylist(), batch.column("most").to_pylist())):
                    for x, y in zip(least, most):
                        meets[k] |= (best[k] >= x) & (worst[k] <= y) & (x <= y)
                who, where = np.nonzero(meets)
                yield pa.RecordBatch.from_arrays([batch.column("anchor_id").take(pa.array(who)), pa.array(number[where])], names=["anchor_id", "block"])

        part = anchors.select("anchor_id", "vector", "least", "most").mapInArrow(choose, "anchor_id long, block long")
        found = part if found is None else found.unionByName(part)
    return found.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(parts)))


def _searched(same_label: bool, k: int):
    """The best k rows of one block in each window of some anchors; ties go to the smaller id."""

    def search(anchors: pa.Table, block: pa.Table) -> pa.Table:
        ids, labels, vectors = _opened(*(block.column(c)[0].as_py() for c in ("ids", "labels", "vectors")))
        out = []
        for strip in (anchors.slice(k, STRIP) for k in range(0, anchors.num_rows, STRIP)):
            scores = _matrix(strip.column("vector").combine_chunks()) @ vectors.T
            for row, own, label, least, most in zip(scores, *(strip.column(c).to_pylist() for c in ("anchor_id", "label", "least", "most"))):
                fits = (labels == label) & (ids != own) if same_label else labels != label
                near = np.flatnonzero(fits & (row >= min(least)))
                for window, (x, y) in enumerate(zip(least, most), 1):
                    at = near[(row[near] >= x) & (row[near] <= y)]
                    if len(at) > k:
                        at = at[row[at] >= np.partition(row[at], len(at) - k)[len(at) - k]]
                    at = at[np.lexsort((ids[at], -row[at]))[:k]]
                    out.append((np.full(len(at), own), np.full(len(at), window), ids[at], row[at].astype(np.int64)))
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), columns)))

    return search


def best_in_windows(anchors: DataFrame, blocks: DataFrame, same_label: bool, k: int, work: Workspace) -> DataFrame:
    """For each window of each anchor, its ``k`` best rows: ``anchor_id``, ``window`` from 1, ``rank``, ``vec_id``, ``score``.

    Anchors are dealt into parts of bounded size, and a block meets only those
    parts in which some anchor needs it.
    """
    parts = max(1, -(-anchors.count() // TILE_ANCHORS))
    reads = work.keep(_reads(anchors, blocks, parts))
    left = reads.join(anchors, "anchor_id").withColumnsRenamed({"block": "needed", "part": "by"}).groupBy("needed", "by")
    right = blocks.select("block", "ids", "labels", "vectors").join(reads.select("block", "part").distinct(), "block").groupBy("block", "part")
    found = left.cogroup(right).applyInArrow(_searched(same_label, k), "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    best = work.keep(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    work.drop(reads)
    return best


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive, exactly.

    ``vectors`` has ``vec_id``, a whole-number ``label`` and ``vector``, an
    array of whole numbers; ``is_anchor`` is an SQL condition on ``vec_id``.
    An anchor's positives are the rows of its label with the highest inner
    product.  A positive's negatives are the rows of other labels that score
    from ``least_percent`` to 100 percent of the positive's score, highest
    first.  Ties go to the smaller id, and fewer candidates give fewer rows.
    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component take no part.  A row that
    repeats an id counts as one more candidate, but never for itself; an
    anchor id that repeats is searched once, by its least label and vector.
    Vectors only meet others of their length.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.expr(is_anchor).alias("anchor"), "vector")
    rows = rows.where("vec_id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    size = F.expr("aggregate(vector, 0D, (a, x) -> a + double(x) * x)")
    lengths = rows.groupBy(F.size("vector").alias("wide")).agg(F.max(size).alias("size")).collect()
    if any(r["size"] >= EXACT for r in lengths):
        raise ValueError("inner products of these vectors don't fit exact arithmetic")
    found = [_mined(rows.where(F.size("vector") == r["wide"]), positives, negatives, least_percent) for r in lengths]
    if not found:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for other in found[1:]:
        found[0] = found[0].unionByName(other)
    return found[0]


def _mined(rows: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    work = Workspace(rows.sparkSession)
    rows = rows.withColumn("vector", F.col("vector").cast("array<int>"))
    ordered = _placed(rows).repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    blocks = work.keep(ordered.drop("place").mapInArrow(_blocks, "block long, ids binary, labels binary, anchors binary, vectors binary, low binary, high binary"))
    first = blocks.select("ids", "labels", "anchors", "vectors").mapInArrow(_first_windows(positives), "anchor_id long, label long, vector array<int>, least array<double>, most array<double>")
    one = first.groupBy("anchor_id").agg(F.min(F.struct("label", "vector", "least", "most")).alias("a")).select("anchor_id", "a.*")
    anchors = work.keep(one)

    positive = best_in_windows(anchors, blocks, True, positives, work)
    windows = positive.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found")).select(
        "anchor_id",
        F.expr(f"transform(found, p -> double(({least_percent} * p.score + 99) div 100))").alias("least"),
        F.expr("transform(found, p -> double(p.score))").alias("most"),
    )
    negative = best_in_windows(work.keep(anchors.select("anchor_id", "label", "vector").join(windows, "anchor_id")), blocks, False, negatives, work)
    work.drop(blocks, anchors)
    named = positive.select("anchor_id", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negative.join(named, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
