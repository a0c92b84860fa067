"""Exact top-k search by inner product over vectors grouped by length.

Each task sorts its vectors by length and cuts them into buckets.  A query
needs a certain product to enter its best k; divided by the lengths of the
query and of the bucket's longest vector, that is the least cosine a vector of
the bucket must reach.  Above one, the bucket and all shorter ones are
skipped.  A high cosine confines the query's strongest coordinate to a narrow
range, which rules out most of the bucket; a low one leaves pruning by length.
What remains is multiplied exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.words import saved

BUCKET = 2048
TASK_ROWS = 65_536
QUERY_BLOCK = 8192
SEED_ROWS = 2048
COORDINATE_COSINE = 0.6
EXACT = 2.0**53


def bucket_candidates(query: np.ndarray, least: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of a bucket whose product with the query may reach ``least``.

    ``lengths`` falls from first to last.  A small slack absorbs rounding, so
    no vector that reaches the product is lost.
    """
    size = np.sqrt(query @ query)
    if least <= 0 or not size:
        return np.arange(len(vectors))
    cosine = least / (size * max(lengths[0], 1e-300)) - 1e-9
    if cosine > 1:
        return np.empty(0, np.int64)
    near = np.searchsorted(-lengths, -(least / size) * (1 - 1e-9), side="right")
    if cosine < COORDINATE_COSINE:
        return np.arange(near)
    # The vector lies within this angle of the query, and so its angle to an axis is known as closely.
    k = int(np.argmax(np.abs(query)))
    angle, reach = np.arccos(np.clip(query[k] / size, -1, 1)), np.arccos(min(cosine, 1.0)) + 1e-7
    low, high = np.cos(min(np.pi, angle + reach)), np.cos(max(0.0, angle - reach))
    share = vectors[:near, k] / np.maximum(lengths[:near], 1e-300)
    return np.flatnonzero((share >= low - 1e-9) & (share <= high + 1e-9))


def keep_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[scores >= cut], ids[scores >= cut]
    best = np.lexsort((ids, -scores))[:k]
    return scores[best], ids[best]


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal-length arrays as one matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _search_block(vectors: DataFrame, block: pa.Table, seeds: pa.Table, k: int) -> DataFrame:
    """The best k rows of every task for each query of one bounded block."""
    shared = vectors.sparkSession.sparkContext.broadcast((block.column(0).to_numpy(), _matrix(block.column(1).combine_chunks()), seeds.column(0).to_numpy(), _matrix(seeds.column(1).combine_chunks())))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, wanted, seed_ids, seed = shared.value
        reached = []
        for q, query in zip(queries, wanted):
            scores = (seed @ query)[seed_ids != q]
            reached.append(np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf)
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in queries]
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def look() -> None:
            ids, rows = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
            held.clear()
            lengths = np.sqrt((rows**2).sum(axis=1))
            order = np.argsort(-lengths, kind="stable")
            ids, rows, lengths = ids[order], rows[order], lengths[order]
            for start in range(0, len(ids), BUCKET):
                part = slice(start, start + BUCKET)
                own, inside, long = ids[part], rows[part], lengths[part]
                for n, (q, query) in enumerate(zip(queries, wanted)):
                    some = bucket_candidates(query, reached[n], inside, long)
                    if not len(some):
                        continue
                    scores = inside[some] @ query
                    good = (scores >= reached[n]) & (own[some] != q)
                    if good.any():
                        best[n] = keep_best(np.concatenate([best[n][0], scores[good]]), np.concatenate([best[n][1], own[some][good]]), k)
                        if len(best[n][0]) == k:
                            reached[n] = max(reached[n], best[n][0][-1])

        for batch in batches:
            if batch.num_rows:
                held.append((batch.column(0).to_numpy(), _matrix(batch.column(1))))
            if sum(len(x[0]) for x in held) >= TASK_ROWS:
                look()
        if held:
            look()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(queries, [len(x[0]) for x in best])), pa.array(np.concatenate([x[1] for x in best])), pa.array(np.concatenate([x[0] for x in best]).astype(np.int64))],
            names=["query_id", "vec_id", "score"],
        )

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: str, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each query its ``k`` rows with the highest inner product, exactly.

    ``vector_col`` holds arrays of whole numbers; ``is_query`` is an SQL
    condition on ``id_col``.  Columns: ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id, and fewer candidates give fewer
    rows.  Rows whose id or vector is null or holds a null take no part, nor
    do rows with the query's own id.  Vectors only meet others of their length.
    Repeated rows count each; a query id that repeats is searched once, by its
    least vector.

    Queries go to the tasks in blocks of a fixed size; the rows are read once
    for each block.  Products must stay below 2 ** 53, where they are exact.
    """
    valid = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    valid = saved(valid.where(f"vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)").withColumn("wide", F.size("vector")))
    highest = valid.agg(F.max(F.expr("aggregate(vector, 0D, (a, x) -> a + x * x)"))).first()[0]
    if highest is not None and highest >= EXACT:
        raise ValueError("inner products of these vectors don't fit exact arithmetic")
    found = None
    for wide in sorted(r.wide for r in valid.select("wide").distinct().collect()):
        same = valid.where(F.col("wide") == wide).select("vec_id", "vector")
        queries = same.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
        blocks = -(-queries.count() // QUERY_BLOCK)
        longest = F.expr("aggregate(vector, 0D, (a, x) -> a + x * x)")
        seeds = same.orderBy(longest.desc(), "vec_id").limit(SEED_ROWS).toArrow() if blocks else None
        for block in range(blocks):
            some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
            part = _search_block(same, some, seeds, k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
