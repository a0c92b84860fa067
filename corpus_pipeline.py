"""A training-corpus pipeline: filter by quality, drop near duplicates, mask personal data, mix, encode.

Every stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns their piece ids.  ``run``
chains the stages and writes each result to the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm import jobs, mixing, near_duplicates as near, private_data, quality
from playtrail.llm.workspace import Workspace
from playtrail.session import checkpoint_dir


def numbered(docs: DataFrame) -> DataFrame:
    """The same rows with a number of their own in ``__row``, since ids may be null or repeat."""
    return Workspace(docs.sparkSession).keep(docs.withColumn("__row", F.monotonically_increasing_id()))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; labels of a quarter of the ids are never read.

    Every row is judged by its own text, whether its id is null, repeated or unique.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    learn = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    return quality.good_documents(docs, labels, learn, jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of near duplicates: one with the least id, or without an id if none has one."""
    rows = numbered(docs)
    groups = near.near_duplicates(rows, "__row").select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = rows.select("doc_id", "__row").join(groups, "__row").groupBy("component_id").agg(F.min_by("__row", order).alias("__row"))
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return private_data.mask_private_data(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document of the mix, checked by decoding them."""
    return jobs.encoded_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's rows."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
