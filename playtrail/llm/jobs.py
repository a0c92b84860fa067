"""Corpus jobs over a data folder: each binds its tables and runs one operator over all of their rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm import hard_negatives, mixing, near_duplicates as near, pieces, private_data, quality, repeated_lines, sharding, subword_model, token_counts, top_products, vector_duplicates

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.7
SHARDS = 16


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int, id_col: str = "doc_id") -> Column:
    """A stable split of documents: the remainder of the id's CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % divisor, F.lit(0))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the standard forms, and all spans.

    ``base_sha256`` digests the standard spans as kind:start:end, joined by
    commas; ``spans`` spells all spans in the same way.
    """
    found = private_data.find_private_data(_documents(spark, data_dir))
    spelled = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(standard, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(spelled("standard"), 256).alias("base_sha256"), spelled("spans").alias("spans"))


def vector_duplicates_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return vector_duplicates.duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.95)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return near.near_duplicates(_documents(spark, data_dir))


def subword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a subword model learnt from six sevenths of them."""
    vocabulary = pieces.read_vocabulary(spark, tokenizer_file(PIECE_MODEL))
    scored = subword_model.score_texts(_documents(spark, data_dir), vocabulary, _remainder(7) != 2)
    return scored.withColumn("held_out", ~F.col("train")).drop("train")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of 16 of equal bytes, and its place in it."""
    placed = sharding.shard_by_bytes(_documents(spark, data_dir), SHARDS)
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from three quarters of the labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = quality.score_quality(_documents(spark, data_dir), labels, _remainder(4) != 2)
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    rows, taken = mixing.mix_sources(_documents(spark, data_dir))
    words = taken.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return rows.join(words, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(_documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    return encoded_documents(_documents(spark, data_dir))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and ``restored``: whether decoding gives the text again."""
    vocabulary = pieces.read_vocabulary(docs.sparkSession, tokenizer_file(PIECE_MODEL))
    encoded = pieces.encode_texts(docs.select("doc_id", "text"), vocabulary)
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest integer inner product, for every fiftieth vector.

    Components become floor(256 * x).  Vectors with a null or a value that
    isn't finite take no part.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = vectors.where(finite).select("vec_id", F.expr("transform(embedding, x -> floor(256 * cast(x as double)))").alias("vector"))
    return top_products.top_products(whole, "vec_id % 50 = 0", 5)


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector, by integer inner product.

    Components become floor(256 * x).  Vectors with a null or a value that
    isn't finite take no part.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = vectors.where(finite).select("vec_id", "label", F.expr("transform(embedding, x -> floor(256 * cast(x as double)))").alias("vector"))
    return hard_negatives.hard_negatives(whole, "vec_id % 100 = 0")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after the removal of those that repeat across documents, with a digest of the rest."""
    left = repeated_lines.without_repeated_lines(_documents(spark, data_dir))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
