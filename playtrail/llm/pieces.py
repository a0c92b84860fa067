"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

A text becomes words marked by their leading spaces.  The distinct marked
words are sorted, which walks their trie depth first: a word keeps the best
scores of the prefix that it shares with the word before it and only works on
the rest.  The dictionary holds real spaces instead of the vocabulary's
marker, so a marker character inside a text is spelled in bytes and every text
decodes to itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.token_counts import in_batches, read_bytes
from playtrail.llm.words import small_batches

MARKER = "▁"
REMEMBERED = 200_000
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces with their ids and log scores, and the ids that spell single bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    spelled: list[bytes]
    longest: int = 0
    unknown: float = 0.0
    word: re.Pattern = field(default_factory=lambda: re.compile(r"\n| *[^ \n]+| +"))

    def __post_init__(self):
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        if any(re.search("[^ ] |\n.|.\n", x, re.S) for x in self.ids):
            self.word = re.compile(r"(?s).+")


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """The vocabulary of a ``.model`` file.

    A unigram model's scores are log probabilities and are used as they are.
    Other models only rank their pieces; a piece of rank r then gets the score
    -log(r + 2), after Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    content = read_bytes(spark, path)
    proto = sentencepiece_model_pb2.ModelProto.FromString(content)
    unigram = proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM
    model = SentencePieceProcessor(model_proto=content)
    ids, scores, byte_ids, spelled = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace(MARKER, " ")
        spelled.append(piece.encode())
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            spelled[i] = bytes([int(piece[3:5], 16)])
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled[i] = b""
        else:
            ids[piece] = i
            scores[piece] = model.get_score(i) if unigram else -math.log(2 - model.get_score(i))
    return Vocabulary(ids, scores, byte_ids, spelled)


def shared_prefix(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def best_cuts(words: Iterable[str], scores: dict[str, float], longest: int, unknown: float) -> Iterator[tuple[str, list[str]]]:
    """Each word with its best-scoring pieces; ``words`` must be sorted.

    ``best[j]`` and ``start[j]`` hold the best score of the first j characters
    and where its last piece starts.  They depend on those characters alone,
    so a word reuses them up to the end of the prefix shared with the word
    before.  A character without a piece costs ``unknown``.  On equal scores
    the longer last piece wins.
    """
    best, start, before, get = [0.0], [0], "", scores.get
    for word in words:
        kept = shared_prefix(before, word)
        del best[kept + 1 :], start[kept + 1 :]
        for j in range(kept + 1, len(word) + 1):
            top, at = -math.inf, j - 1
            for i in range(max(0, j - longest), j):
                score = get(word[i:j])
                if score is not None and best[i] + score > top:
                    top, at = best[i] + score, i
            if best[j - 1] + unknown > top:
                top, at = best[j - 1] + unknown, j - 1
            best.append(top)
            start.append(at)
        before, pieces, j = word, [], len(word)
        while j:
            pieces.append(word[start[j] : j])
            j = start[j]
        yield word, pieces[::-1]


def encode_words(words: Iterable[str], v: Vocabulary) -> Iterator[tuple[str, bytes]]:
    """Each sorted word with its piece ids as packed 32-bit integers."""
    for word, pieces in best_cuts(words, v.scores, v.longest, v.unknown):
        ids = []
        for piece in pieces:
            if piece in v.ids:
                ids.append(v.ids[piece])
            else:
                ids += [v.byte_ids[b] for b in piece.encode()]
        yield word, np.array(ids, np.int32).tobytes()


def decode_ids(ids: np.ndarray, spelled: list[bytes]) -> str:
    """The text that piece ids stand for, without the space that marked its first word."""
    return b"".join(map(spelled.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "piece_ids", restored_col: str = "restored") -> DataFrame:
    """The rows of ``docs`` with an array of piece ids, and whether decoding it gives the text again.

    A null or empty text gets an empty array, which stands for an empty text.
    Texts of any length are encoded whole.  Columns named like ``ids_col`` or
    ``restored_col`` are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rest = [c for c in docs.columns if c not in (ids_col, restored_col)]
    at = rest.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, known = shared.value, {}
        for batch in small_batches(batches):
            packed, restored = [], []
            for run in in_batches([x or "" for x in batch.column(at).to_pylist()]):
                marked = [v.word.findall(" " + x) if x else [] for x in run]
                if len(known) > REMEMBERED:
                    known.clear()
                known.update(encode_words(sorted({w for words in marked for w in words if w not in known}), v))
                done = [b"".join(map(known.__getitem__, words)) for words in marked]
                restored += [decode_ids(np.frombuffer(x, np.int32), v.spelled) == text for x, text in zip(done, run)]
                packed += done
            ends = np.cumsum([0, *[len(x) // 4 for x in packed]], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pa.array(restored, pa.bool_())], names=[*rest, ids_col, restored_col])

    slim = docs.select(*rest)
    schema = slim.withColumn(ids_col, F.array().cast("array<int>")).withColumn(restored_col, F.lit(True)).schema
    return slim.mapInArrow(encode, schema)


def decode_texts(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the text that an array of piece ids stands for.

    A null or empty array gives an empty text.  A column named like
    ``text_col`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.spelled)
    rest = [c for c in docs.columns if c != text_col]
    at = rest.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = shared.value
        for batch in small_batches(batches):
            ids = batch.column(at)
            texts = [decode_ids(x.values.to_numpy(zero_copy_only=False), spelled) if x.is_valid else "" for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*rest, text_col])

    slim = docs.select(*rest)
    return slim.mapInArrow(decode, slim.withColumn(text_col, F.lit("")).schema)
