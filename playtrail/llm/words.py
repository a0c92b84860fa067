"""Words of a text, their hashes and counts, and saving intermediate tables.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A-Z lower-cased.  ``bytes.lower`` and
``bytes.split`` do exactly that on UTF-8.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.session import checkpoint_dir

SHINGLE_WORDS = 5
HELD_WORDS = 1_000_000
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def words_of(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes, or of one row if that is longer."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(batch.nbytes, 1))
        for k in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(k, rows)


def byte_texts(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of an Arrow string column, without decoding them."""
    return column.cast(pa.large_binary()).to_pylist()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of them make good hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word runs.

    A text of one to four words has its whole sequence as its only shingle; a
    text without words has none.
    """
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(len(h), SHINGLE_WORDS)
    runs = len(h) - width + 1
    total = np.full(runs, width, np.uint64)
    for k in range(width):
        total += h[k : k + runs] * _PLACES[k]
    return np.unique(mix(total))


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of one partition with their counts in training texts and in all; many words leave in several parts."""
    learnt, other = Counter(), Counter()

    def rows() -> pa.RecordBatch:
        words = list(learnt.keys() | other.keys())
        out = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array([learnt[w] for w in words], pa.int64()), pa.array([learnt[w] + other[w] for w in words], pa.int64())], names=["word", "learnt", "everywhere"])
        learnt.clear()
        other.clear()
        return out

    for batch in batches:
        for text, train in zip(byte_texts(batch.column(0)), batch.column(1).to_pylist()):
            (learnt if train else other).update(words_of(text))
            if len(learnt) + len(other) > HELD_WORDS:
                yield rows()
    yield rows()


def count_words(docs: DataFrame, text_col: str, train: Column) -> DataFrame:
    """Every distinct word with ``learnt``, its count in training texts, and ``everywhere``, in all texts."""
    parts = docs.select(F.col(text_col).alias("text"), train.alias("train")).mapInArrow(_count_words, "word string, learnt long, everywhere long")
    return parts.groupBy("word").agg(F.sum("learnt").alias("learnt"), F.sum("everywhere").alias("everywhere"))


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder, with their lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
