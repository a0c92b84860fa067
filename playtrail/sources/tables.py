"""Reading the listen store and the catalog from a folder of Parquet tables.

Every table lives at ``<folder>/<name>.parquet``.  Timestamps written without a
zone are read as UTC instants, so every day, week and hour boundary in the
library is a UTC boundary.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven columns of the listen fact table, in their stored order.
LISTEN_COLUMNS = [
    "listened_at",
    "created",
    "user_id",
    "recording_msid",
    "artist_name",
    "artist_credit_id",
    "release_name",
    "release_mbid",
    "recording_name",
    "recording_mbid",
    "artist_credit_mbids",
]

LISTEN_SCHEMA = T.StructType(
    [
        T.StructField("listened_at", T.TimestampType(), False),
        T.StructField("created", T.TimestampType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("recording_msid", T.StringType(), False),
        T.StructField("artist_name", T.StringType(), False),
        T.StructField("artist_credit_id", T.LongType(), True),
        T.StructField("release_name", T.StringType(), True),
        T.StructField("release_mbid", T.StringType(), True),
        T.StructField("recording_name", T.StringType(), False),
        T.StructField("recording_mbid", T.StringType(), True),
        T.StructField("artist_credit_mbids", T.ArrayType(T.StringType()), True),
    ]
)


def use_utc(spark: SparkSession) -> None:
    """All calendar arithmetic in the library is in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def as_instants(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to instants (read as UTC wall clock)."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.select(
        *[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return as_instants(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


class Tables:
    """Lazily opened tables of one data folder.

    Each property is a plain DataFrame over the Parquet file, so column pruning
    and filter push-down reach the scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        use_utc(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def listens(self) -> DataFrame:
        return self.table("listens")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def listen_payloads(self) -> DataFrame:
        return self.table("listen_payloads")

    @cached_property
    def msid_texts(self) -> DataFrame:
        return self.table("msid_texts")

    @cached_property
    def auto_mapping(self) -> DataFrame:
        return self.table("auto_mapping")

    @cached_property
    def user_mapping(self) -> DataFrame:
        return self.table("user_mapping")

    @cached_property
    def listen_deletes(self) -> DataFrame:
        return self.table("listen_deletes")

    @cached_property
    def feedback_log(self) -> DataFrame:
        return self.table("feedback_log")

    @cached_property
    def follows(self) -> DataFrame:
        return self.table("follows")

    @cached_property
    def artists(self) -> DataFrame:
        return self.table("artists")

    @cached_property
    def recordings(self) -> DataFrame:
        return self.table("recordings")

    @cached_property
    def releases(self) -> DataFrame:
        return self.table("releases")
