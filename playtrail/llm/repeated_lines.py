"""Lines that repeat across documents, found by one sorted pass over their hashes.

The hashes of all lines are range-partitioned and sorted by line, then by
document from the largest id down, then by position.  The first rows of a line
are therefore those of the document that keeps it, and a stream over each
partition tells the rest apart without holding them.  A line that fills many
documents spreads over as many partitions as its rows need; only its first
rows in each partition wait for a small table that says how the line went on.

The result is a compressed bitmap of kept lines for every document that loses
any, so that no text is written but by whoever applies it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.words import byte_texts, small_batches
from playtrail.llm.workspace import Workspace

LEAST_POINTS = 20
LEAST_DOCUMENTS = 3
DROPPED, OPEN, HEAD = 0, 1, 2
LINE = "high long, low long"


def line_key(line: bytes) -> bytes:
    """The line without white space at its ends and with A-Z lower-cased."""
    return line.strip(b" \t\n\x0b\x0c\r").lower()


def _counts(key: bytes) -> bool:
    return len(key) >= LEAST_POINTS and (key.isascii() or len(key.decode()) >= LEAST_POINTS)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every line that is long enough: the line's hash, its document and its position."""
    for batch in small_batches(batches):
        hashes, owner, place = [], [], []
        for row, text in enumerate(byte_texts(batch.column(2))):
            for k, line in enumerate(text.split(b"\n")):
                key = line_key(line)
                if _counts(key):
                    hashes.append(xxhash.xxh3_128_digest(key))
                    owner.append(row)
                    place.append(k)
        halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        own = pa.array(owner, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), batch.column(0).take(own), batch.column(1).take(own), pa.array(place, pa.int32())],
            names=["high", "low", "doc_id", "text_key", "line"],
        )


def _told_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dropped lines of one sorted partition, and what is needed to decide about its first and last line.

    A line of a third document or later is dropped, since the first has a
    larger id.  One of a second document waits until a third comes.  The
    partition's first line may have begun in an earlier one, and its last may
    go on in a later one: their first two documents stay open, and the ids of
    their first three documents leave as heads.
    """
    line, runs, waiting, heads, out = None, 0, [], [], []

    def rows() -> pa.RecordBatch:
        columns = [pa.array(x, t) for x, t in zip(zip(*out), [pa.int64()] * 4 + [pa.int32()] * 2)]
        return pa.RecordBatch.from_arrays(columns, names=["high", "low", "doc_id", "text_key", "line", "state"])

    for batch in batches:
        for high, low, doc, text, place in zip(*(c.to_pylist() for c in batch.columns)):
            if (high, low) != line:
                if runs == 1:
                    out += [(*line, d, None, None, HEAD) for d in heads]
                line, runs, waiting, heads = (high, low), runs + 1, [], []
            if doc not in heads and len(heads) < LEAST_DOCUMENTS:
                heads.append(doc)
                if len(heads) == LEAST_DOCUMENTS:
                    out += [(*row, DROPPED) for row in waiting]
                    waiting = []
            row = (high, low, doc, text, place)
            if len(heads) == LEAST_DOCUMENTS:
                out.append((*row, DROPPED))
            elif runs == 1:
                out.append((*row, OPEN))
            elif len(heads) > 1:
                waiting.append(row)
        if out:
            yield rows()
            out = []
    out = [(*row, OPEN) for row in waiting] + [(*line, d, None, None, HEAD) for d in heads if line]
    if out:
        yield rows()


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for lines in batch.column(2):
            at = lines.values.to_numpy()
            kept = np.ones((int(at.max()) // 8 + 1) * 8, bool)
            kept[at] = False
            packed.append(zlib.compress(np.packbits(kept).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], names=["doc_id", "text_key", "kept"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def kept_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bitmaps of the lines that stay, for every document that loses some.

    Lines of at least 20 characters, compared without white space at their
    ends and in lower case, that stand in three documents or more are dropped
    everywhere except in the document with the largest id.  Columns:
    ``doc_id``, ``text_key`` (a hash of the text, since ids may repeat) and
    ``kept``: a zlib-compressed bitmap, one bit a line from the highest bit of
    the first byte; lines beyond its end stay.

    Rows that share an id count as one document.  Rows without an id count
    for nothing and lose nothing.
    """
    work = Workspace(docs.sparkSession)
    texts = _texts(docs, id_col, text_col).where("doc_id is not null")
    lines = work.keep(texts.mapInArrow(_hashed, f"{LINE}, doc_id long, text_key long, line int"))
    down = F.desc("doc_id")
    ordered = lines.repartitionByRange("high", "low", down, "text_key", "line").sortWithinPartitions("high", "low", down, "text_key", "line")
    found = work.keep(ordered.mapInArrow(_told_apart, f"{LINE}, doc_id long, text_key long, line int, state int"))
    work.drop(lines)
    owners = found.where(F.col("state") == HEAD).groupBy("high", "low").agg(F.max("doc_id").alias("owner"), F.count_distinct("doc_id").alias("n"))
    late = found.where(F.col("state") == OPEN).join(owners, ["high", "low"]).where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("doc_id") != F.col("owner")))
    places = ["doc_id", "text_key", "line"]
    dropped = found.where(F.col("state") == DROPPED).select(*places).unionByName(late.select(*places))
    kept = work.keep(dropped.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines")).mapInArrow(_bitmaps, "doc_id long, text_key long, kept binary"))
    work.drop(found)
    return kept


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        n, lost, texts = [], [], []
        for text, bitmap in zip(byte_texts(batch.column(1)), batch.column(2).to_pylist()):
            lines = text.split(b"\n")
            n.append(len(lines))
            if bitmap is not None:
                kept = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)]
                drop = set(np.flatnonzero(kept == 0).tolist())
                lines = [line for k, line in enumerate(lines) if k not in drop]
                text = b"\n".join(lines)
            lost.append(n[-1] - len(lines))
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(lost, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_lines", "n_dropped", "text"]
        )


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's remaining ``text``, with ``n_lines`` before and ``n_dropped``.

    Which lines go is said at ``kept_lines``.  A null text counts as empty; an
    empty text is one empty line.  A text that loses all its lines becomes
    empty.  Other columns are left out.
    """
    kept = kept_lines(docs, id_col, text_col)
    # Bitmaps grow with the documents, so the join is never planned as a broadcast.
    joined = _texts(docs, id_col, text_col).join(kept.hint("merge"), ["doc_id", "text_key"], "left").select("doc_id", "text", "kept")
    return joined.mapInArrow(_applied, "doc_id long, n_lines long, n_dropped long, text string")
