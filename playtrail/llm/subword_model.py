"""Scoring texts with a unigram model over subwords that sums over all segmentations.

The probability of a word is the sum, over every way to cut it into pieces of
an existing vocabulary, of the product of the pieces' probabilities.  It is
worked out in log space from left to right, once for each distinct word of the
corpus; sorted words reuse the sums of the prefix they share.  A text's
probability is the product over its words and one end.

Piece probabilities start from the vocabulary's own scores and are fitted to
the training texts: every training word's best segmentation counts its pieces.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.pieces import Vocabulary, best_cuts, shared_prefix
from playtrail.llm.words import byte_texts, count_words, saved, small_batches, words_of

COMMON_WORDS = 100_000
PRIOR_WEIGHT = 1000.0


def lattice_scores(words: Iterable[str], scores: dict[str, float], byte_scores: list[float], longest: int) -> Iterator[tuple[str, float]]:
    """Each sorted word with the natural log of the summed probability of its segmentations.

    ``ahead[j]`` is that log for the first j characters.  A character without
    a piece of its own is spelled by its bytes.
    """
    ahead, before, get = [0.0], "", scores.get
    for word in words:
        kept = shared_prefix(before, word)
        del ahead[kept + 1 :]
        for j in range(kept + 1, len(word) + 1):
            terms = []
            for i in range(max(0, j - longest), j):
                score = get(word[i:j])
                if score is not None:
                    terms.append(ahead[i] + score)
            if word[j - 1] not in scores:
                terms.append(ahead[j - 1] + sum(byte_scores[b] for b in word[j - 1].encode()))
            top = max(terms)
            ahead.append(top if len(terms) == 1 else top + math.log(sum(math.exp(t - top) for t in terms)))
        before = word
        yield word, ahead[-1]


def common_words(table: DataFrame, most: int) -> DataFrame:
    """The words used most often, as many as fit in ``most`` with all words as frequent as they are.

    A histogram of frequencies on a log scale, a few hundred rows, gives the
    least frequency, so no task has to rank the whole table.
    """
    level = F.floor(8 * F.log2(F.col("everywhere")))
    histogram = sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True)
    held, least = 0, None
    for row in histogram:
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    return table.where(level >= least) if least is not None else table.limit(0)


def fit_pieces(words: DataFrame, vocabulary: Vocabulary, ends: int) -> tuple[dict[str, float], list[float], float]:
    """Natural log probabilities of the pieces, of single bytes, and of a text's end.

    Only one sum for each piece reaches the driver, so what is collected is
    bounded by the vocabulary's size.
    """
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, total = shared.value, Counter()
        for batch in batches:
            times = dict(zip((" " + w for w in batch.column(0).to_pylist()), batch.column(1).to_pylist()))
            for word, pieces in best_cuts(sorted(times), v.scores, v.longest, v.unknown):
                for piece in pieces:
                    total[piece if piece in v.ids else ""] += times[word]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], names=["piece", "n"])

    counts = words.where("learnt > 0").select("word", "learnt").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    seen = {r.piece: r.n for r in counts.toLocalIterator()}
    prior = {p: math.exp(s) for p, s in vocabulary.scores.items()}
    scale = PRIOR_WEIGHT / max(sum(prior.values()), 1e-300)
    weights = {p: seen.get(p, 0) + scale * x for p, x in prior.items()}
    spelled = seen.get("", 0) + 1.0
    total = sum(weights.values()) + spelled + ends + 1
    return {p: math.log(max(w, 1e-300) / total) for p, w in weights.items()}, [math.log(spelled / total / 256)] * 256, math.log((ends + 1) / total)


def score_texts(docs: DataFrame, vocabulary: Vocabulary, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its probability under the subword model and under word counts.

    ``train`` marks the texts to learn from.  Columns: the id, ``train``,
    ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word counts)
    and ``score`` (log10 probability by the lattice).  A null or empty text is
    one end.  Rows that repeat count each; other columns are left out.

    The most common words, a fixed number, are looked up where the texts are
    read.  All others leave as (row, word, count) and meet the word table in a
    join, so no table that grows with the corpus is sent to every executor.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(id_col).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_col).alias("text"))
    counted = saved(count_words(slim, "text", F.col("train")))
    ends = slim.where("train").count()
    seen = counted.where("learnt > 0").agg(F.sum("learnt"), F.count(F.lit(1))).first()
    tokens, kinds = (seen[0] or 0) + ends, seen[1] + (ends > 0)
    norm = math.log10(tokens + kinds + 1)
    scores, byte_scores, end_score = fit_pieces(counted, vocabulary, ends)
    model = spark.sparkContext.broadcast((scores, byte_scores, vocabulary.longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            found = dict(lattice_scores(sorted({" " + w for w in words}), *model.value))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([found[" " + w] / math.log(10) for w in words], pa.float64())], names=["word", "learnt", "everywhere", "score"])

    table = saved(counted.mapInArrow(weigh, "word string, learnt long, everywhere long, score double"))
    common = common_words(table, COMMON_WORDS).select("word", "learnt", "score").toArrow()
    lookup = spark.sparkContext.broadcast({w.encode(): (n, math.log10(n + 1) - norm, s) for w, n, s in zip(*(common.column(k).to_pylist() for k in range(3)))})
    end = (ends, math.log10(ends + 1) - norm, end_score / math.log(10))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lookup.value
        for batch in small_batches(batches):
            out = []
            for text in byte_texts(batch.column(2)):
                counts = Counter(words_of(text))
                n, seen, base, score, rare = 1, int(end[0] > 0), end[1], end[2], []
                for word, times in counts.items():
                    n += times
                    if word in known:
                        learnt, b, s = known[word]
                        seen += times * (learnt > 0)
                        base += times * b
                        score += times * s
                    else:
                        rare.append({"word": word.decode(), "times": times})
                out.append((n, seen, base, score, rare))
            n, seen, base, score, rare = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(seen, pa.int64()), pa.array(base, pa.float64()), pa.array(score, pa.float64()), pa.array(rare, pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())])))],
                names=["id", "train", "n_tokens", "n_known", "base", "score", "rare"],
            )

    kind = slim.schema["id"].dataType.simpleString()
    partial = saved(slim.mapInArrow(add_up, f"id {kind}, train boolean, n_tokens long, n_known long, base double, score double, rare array<struct<word: string, times: long>>").withColumn("row", F.monotonically_increasing_id()))
    rare = partial.select("row", F.explode("rare").alias("x")).select("row", "x.word", "x.times").join(table, "word")
    sums = rare.groupBy("row").agg(
        F.sum(F.when(F.col("learnt") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * (F.log10(F.col("learnt") + 1) - norm)).alias("rare_base"),
        F.sum(F.col("times") * F.col("score")).alias("rare_score"),
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return partial.drop("rare").join(sums, "row", "left").select(
        F.col("id").alias(id_col),
        "train",
        "n_tokens",
        (F.col("n_known") + zero("rare_known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rare_base")).alias("base_score"),
        (F.col("score") + zero("rare_score")).alias("score"),
    )
