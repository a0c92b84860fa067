"""A quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over twelve statistics
of a text.  Every partition sums its share of the normal equations, the sums
give ridge weights, and an isotonic curve turns raw scores into probabilities.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.words import byte_texts, saved, small_batches

FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
BINS = 1000
STATISTICS = 12
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_STOPS = b".,;:?'\"-"
_SPACES = b" \t\n\v\f\r"
_SYMBOLS = bytes(sorted(set(range(33, 127)) - set(_UPPER + _LOWER + _DIGITS + _STOPS)))


def statistics(text: bytes | None) -> list[float]:
    """Twelve numbers about a whole text; all 0 for a null or empty one."""
    if not text or text.isspace():
        return [0.0] * STATISTICS
    held = lambda kind: len(text) - len(text.translate(None, kind))
    words, lines = text.lower().split(), text.split(b"\n")
    upper, spaces = held(_UPPER), held(_SPACES)
    solid, n = max(len(text) - spaces, 1), len(words)
    counts = Counter(words)
    return [
        math.log(len(text)),
        solid / n,
        math.log(len(counts)) / math.log(n + 1),
        max(counts.values()) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        upper / solid,
        held(_LOWER) / solid,
        held(_DIGITS) / solid,
        held(_STOPS) / solid,
        held(_SYMBOLS) / solid,
        len(set(lines)) / len(lines),
        spaces / len(text),
    ]


def with_statistics(docs: DataFrame, id_col: str, text_col: str, row_col: str) -> DataFrame:
    """``id``, the array ``x`` of statistics and ``row`` for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [statistics(t) for t in byte_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64())), batch.column(2)], names=["id", "x", "row"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(row_col).alias("row"))
    return slim.mapInArrow(measure, f"id {slim.schema['id'].dataType.simpleString()}, x array<double>, row {slim.schema['row'].dataType.simpleString()}")


@dataclass
class QualityModel:
    """All that a score needs; a few thousand numbers."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -8, 8) @ self.directions + self.phases
        return np.hstack([np.cos(z) * math.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.steps, self.levels)


def isotonic(at: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest rising curve through weighted means: neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []
    for x, y, w in zip(at, mean, weight):
        pools.append([x * w, y * w, w])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, STATISTICS)


def fit(rows: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on rows of ``x``, ``label`` (0 or 1) and ``calibrate``.

    Rows marked ``calibrate`` shape the isotonic curve and no weight.  All
    rows count; what reaches the Spark driver has a fixed size.  Without rows
    every score is 0.5.
    """
    spark, rng = rows.sparkSession, np.random.default_rng(seed)
    each = [F.col("x")[k] for k in range(STATISTICS)]
    moments = rows.agg(*[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    moments = np.array([m or 0.0 for m in moments])
    model = QualityModel(
        moments[:STATISTICS], np.maximum(moments[STATISTICS:], 1e-3),
        rng.standard_normal((STATISTICS, FOURIER_FEATURES)) / KERNEL_WIDTH, rng.uniform(0, 2 * math.pi, FOURIER_FEATURES),
        np.zeros(FOURIER_FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )
    wide = FOURIER_FEATURES + 1
    start = spark.sparkContext.broadcast(model)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((wide, wide + 1))
        for batch in batches:
            for k in range(0, batch.num_rows, 4096):
                part = batch.slice(k, 4096)
                z = start.value.features(_matrix(part.column(0)))
                total += z.T @ np.column_stack([z, part.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([int(rng.integers(16))]), pa.array([total.tobytes()], pa.binary())], names=["part", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in table.column("sums"))
        return pa.table({"sums": pa.array([total.tobytes()], pa.binary())})

    learnt = rows.where("not calibrate").select("x", F.col("label").cast("double"))
    parts = learnt.mapInArrow(sums, "part long, sums binary").withColumn("part", F.spark_partition_id() % 16)
    total = sum((np.frombuffer(r.sums) for r in parts.groupBy("part").applyInArrow(merge, "sums binary").collect()), np.zeros(wide * (wide + 1))).reshape(wide, wide + 1)
    n = max(total[-1, -2], 1.0)
    model.weights = np.linalg.solve(total[:, :-1] / n + RIDGE / wide * np.eye(wide), total[:, -1] / n)

    fitted = spark.sparkContext.broadcast(model)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.round(fitted.value.raw(_matrix(batch.column(0))) * BINS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], names=["bin", "label"])

    curve = rows.where("calibrate").select("x", F.col("label").cast("double")).mapInArrow(bins, "bin int, label double")
    held = sorted(tuple(r) for r in curve.groupBy("bin").agg(F.avg("label"), F.count(F.lit(1))).collect())
    if held:
        at, mean, weight = (np.array(c, float) for c in zip(*held))
        model.steps, model.levels = isotonic(at / BINS, mean, weight)
    return model


def good_documents(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``threshold`` or more.

    The classifier is that of ``score_quality``.  Every row is judged by its
    own text as it is read, so ids may be null or repeat, and no text is moved.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).where(learn).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    rows = saved(with_statistics(docs, id_col, text_col, id_col).join(known, "id").withColumn("calibrate", F.pmod(F.xxhash64("id"), F.lit(5)) == 0))
    model = docs.sparkSession.sparkContext.broadcast(fit(rows))
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if batch.num_rows:
                scores = model.value.score(np.array([statistics(t) for t in byte_texts(batch.column(at))]))
                yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row of ``docs``; higher means label 1 is likelier.

    Labels are only read for documents that ``learn``, a condition on the id
    column, selects; a fifth of those shapes the calibration.  Scores depend
    on the text alone.  A null or empty text has all statistics at 0 and is
    scored by them.  Null labels are left out and repeated rows count each.
    ``row_col`` names a column to return in place of the id, for ids that are
    null or repeat.
    """
    row_col = row_col or id_col
    measured = saved(with_statistics(docs, id_col, text_col, row_col))
    known = labels.where(F.col(label_col).isin(0, 1)).where(learn).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    rows = saved(measured.join(known, "id").withColumn("calibrate", F.pmod(F.xxhash64("id"), F.lit(5)) == 0))
    model = docs.sparkSession.sparkContext.broadcast(fit(rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(model.value.score(_matrix(batch.column(1))))], names=["row", "score"])

    return measured.mapInArrow(score, f"row {measured.schema['row'].dataType.simpleString()}, score double").withColumnRenamed("row", row_col)
