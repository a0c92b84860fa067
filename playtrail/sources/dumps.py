"""Listen dumps: scanning the snapshot, loading a full dump, appending
incremental dumps once each, and importing JSON-lines and history files.

The snapshot is Parquet laid out by ``year`` and ``month`` of ``listened_at``,
so a time-window scan reads only the partitions that can hold the window.
Each load of a full dump writes a new snapshot folder and then a row of the
import ledger; readers take the folder that the newest such row names, so a
replacement is atomic for them.  Increments are kept beside the snapshots under
the full dump they follow, so loading that dump again loses none of them.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtrail.functions.columns import in_window, ts_lit
from playtrail.functions.ranking import with_scalar
from playtrail.sources.sinks import new_run_id, published, read_if_stored
from playtrail.sources.tables import LISTEN_COLUMNS, LISTEN_SCHEMA, as_instants

LEDGER_SCHEMA = "dump_id string, dump_type string, full_dump string, folder string, imported_at timestamp"
# Listen dumps carry this schema version; any other is refused.
LISTEN_DUMP_SCHEMA_VERSION = 1


def with_partitions(listens: DataFrame) -> DataFrame:
    """The listens in their fixed schema, with ``year`` and ``month`` of the event time (UTC)."""
    return listens.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTEN_SCHEMA.fields],
        F.year("listened_at").cast("int").alias("year"),
        F.month("listened_at").cast("int").alias("month"),
    )


def month_range_filter(start, end):
    """A predicate on the partition columns covering ``[start, end)``.

    Built from whole months (the start month through the month holding the
    end), so no partition that can hold the window is skipped.
    """
    cond = F.lit(True)
    ym = F.col("year") * 100 + F.col("month")
    if start is not None:
        s = start if isinstance(start, datetime) else datetime.fromisoformat(str(start))
        cond = cond & (ym >= s.year * 100 + s.month)
    if end is not None:
        e = end if isinstance(end, datetime) else datetime.fromisoformat(str(end))
        cond = cond & (ym <= e.year * 100 + e.month)
    return cond


def scan_listens(listens: DataFrame, start=None, end=None) -> DataFrame:
    """Listens with ``start <= listened_at < end`` (open where a bound is None),
    each row carrying the latest listen time of the whole table."""
    latest = listens.agg(F.max("listened_at").alias("latest_listened_at"))
    rows = listens
    if "year" in listens.columns and "month" in listens.columns:
        rows = rows.where(month_range_filter(start, end))
    rows = rows.where(in_window("listened_at", start, end)).select(*LISTEN_COLUMNS)
    return with_scalar(rows, latest)


def read_ledger(spark: SparkSession, base: str) -> DataFrame:
    ledger = read_if_stored(spark, f"{base.rstrip('/')}/ledger")
    return spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger


def _record(ledger_rows: DataFrame, base: str) -> None:
    stamped = ledger_rows.withColumn("imported_at", F.current_timestamp())
    stamped.coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/ledger")


def newest_full_dump(ledger: DataFrame) -> tuple[str, str] | None:
    """Id and snapshot folder of the full dump loaded last."""
    row = ledger.where("dump_type = 'full'").orderBy(F.desc("imported_at"), F.desc("folder")).first()
    return (row["dump_id"], row["folder"]) if row else None


def load_full_dump(spark: SparkSession, dump: DataFrame, base: str, dump_id: str) -> str:
    """Write a full dump as a new snapshot and record it; return the snapshot's folder.

    Loading a dump again gives another folder with the same rows, and the
    increments applied to it stay.  A load that stopped midway left no ledger
    row, and readers never see it.
    """
    folder = f"{base.rstrip('/')}/snapshots/{dump_id}/{new_run_id()}"
    with_partitions(dump).write.partitionBy("year", "month").parquet(folder)
    _record(spark.createDataFrame([(dump_id, "full", dump_id, folder)], "dump_id string, dump_type string, full_dump string, folder string"), base)
    return folder


def append_incremental_dumps(spark: SparkSession, base: str, increments: DataFrame, id_col: str = "dump_id") -> list[str]:
    """Apply the incremental dumps that follow the current full dump, each once.

    ``increments`` holds rows of any number of dumps, tagged with their id in
    ``id_col``.  Ids sort by time; dumps that aren't newer than the full dump
    are refused, since it holds their rows already, and so are dumps in the
    ledger.  One job writes the rest to a new folder, and the ledger rows that
    name it follow only then: after a stop in between, a
    rerun writes them anew and readers ignore the first attempt.  Returns the
    ids applied, in order.
    """
    ledger = read_ledger(spark, base)
    full = newest_full_dump(ledger)
    if full is None:
        raise ValueError(f"no full dump recorded under {base}")
    done = ledger.where((F.col("dump_type") == "incremental") & (F.col("full_dump") == full[0])).select("dump_id")
    fresh = increments.withColumn("dump_id", F.col(id_col).cast("string")).where(F.col("dump_id") > full[0]).join(done, "dump_id", "left_anti")
    ids = [r["dump_id"] for r in fresh.select("dump_id").distinct().orderBy("dump_id").collect()]
    if not ids:
        return []
    folder = f"{base.rstrip('/')}/increments/{full[0]}/{new_run_id()}"
    with_partitions(fresh).hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(folder)
    _record(spark.createDataFrame([(i, "incremental", full[0], folder) for i in ids], "dump_id string, dump_type string, full_dump string, folder string"), base)
    return ids


def current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The newest full dump with every increment applied to it, with ``year`` and ``month``."""
    ledger = read_ledger(spark, base)
    full = newest_full_dump(ledger)
    if full is None:
        raise ValueError(f"no full dump recorded under {base}")
    applied = ledger.where((F.col("dump_type") == "incremental") & (F.col("full_dump") == full[0]))
    folders = [full[1], *sorted(r["folder"] for r in applied.select("folder").distinct().collect())]
    parts = [as_instants(spark.read.parquet(f)).select(*LISTEN_COLUMNS, "year", "month") for f in folders]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Imports
# ---------------------------------------------------------------------------

JSON_LISTEN_SCHEMA = T.StructType(
    [
        T.StructField("schema_version", T.LongType()),
        T.StructField("listened_at", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("ts_since_epoch", T.LongType()),
        T.StructField("created", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("recording_msid", T.StringType()),
        T.StructField(
            "track_metadata",
            T.StructType(
                [
                    T.StructField("artist_name", T.StringType()),
                    T.StructField("track_name", T.StringType()),
                    T.StructField("release_name", T.StringType()),
                    T.StructField(
                        "mbid_mapping",
                        T.StructType(
                            [
                                T.StructField("recording_mbid", T.StringType()),
                                T.StructField("release_mbid", T.StringType()),
                                T.StructField("artist_mbids", T.ArrayType(T.StringType())),
                                T.StructField("artist_credit_id", T.LongType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)


class DumpRefused(ValueError):
    """A dump whose schema version is wrong or missing."""


def import_json_listens(spark: SparkSession, path: str, expected_version: int = LISTEN_DUMP_SCHEMA_VERSION) -> DataFrame:
    """JSON-lines listens to fact rows.  The whole dump is refused when any line
    has a missing or different ``schema_version``; the event time may be
    under ``listened_at``, ``timestamp`` or ``ts_since_epoch``."""
    raw = spark.read.schema(JSON_LISTEN_SCHEMA).json(path)
    bad = raw.where(F.col("schema_version").isNull() | (F.col("schema_version") != expected_version)).limit(1).count()
    if bad:
        raise DumpRefused(f"{path}: schema version missing or not {expected_version}")
    m = "track_metadata.mbid_mapping"
    return raw.select(
        F.timestamp_seconds(F.coalesce("listened_at", "timestamp", "ts_since_epoch")).alias("listened_at"),
        F.timestamp_seconds("created").alias("created"),
        "user_id",
        "recording_msid",
        F.col("track_metadata.artist_name").alias("artist_name"),
        F.col(f"{m}.artist_credit_id").alias("artist_credit_id"),
        F.col("track_metadata.release_name").alias("release_name"),
        F.col(f"{m}.release_mbid").alias("release_mbid"),
        F.col("track_metadata.track_name").alias("recording_name"),
        F.col(f"{m}.recording_mbid").alias("recording_mbid"),
        F.col(f"{m}.artist_mbids").alias("artist_credit_mbids"),
    )


RELEASE_COLUMNS = """release_mbid string, release_name string, release_group_mbid string, release_group_name string,
    primary_type string, secondary_type string, artist_credit_id long, artist_credit_name string,
    artists array<struct<artist_credit_name: string, join_phrase: string, artist_mbid: string>>,
    date_year int, date_month int, date_day int, country string, format string, status string,
    tracks array<struct<medium: int, position: int, recording_mbid: string>>"""


def import_json_releases(spark: SparkSession, path: str, base: str) -> DataFrame:
    """Catalog releases from a JSON-lines dump, which replace those imported before as a whole.

    The dump is read only with the columns above; a line that isn't a release
    refuses the dump, and readers keep the previous import.
    """
    return published(spark.read.schema(RELEASE_COLUMNS).option("mode", "FAILFAST").json(path), base)


def export_listens_json_lines(listens: DataFrame) -> DataFrame:
    """Fact rows in the JSON-lines dump shape read by ``import_json_listens``."""
    return listens.select(
        F.lit(LISTEN_DUMP_SCHEMA_VERSION).cast("long").alias("schema_version"),
        F.unix_seconds("listened_at").alias("listened_at"),
        F.unix_seconds("created").alias("created"),
        "user_id",
        "recording_msid",
        F.struct(
            "artist_name",
            F.col("recording_name").alias("track_name"),
            "release_name",
            F.struct(
                "recording_mbid", "release_mbid", F.col("artist_credit_mbids").alias("artist_mbids"), "artist_credit_id"
            ).alias("mbid_mapping"),
        ).alias("track_metadata"),
    )


LINES_AT_ONCE = 10_000


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of zstd files, in batches of bounded size; no file is ever unpacked as a whole."""
    import zstandard

    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            reader = zstandard.ZstdDecompressor().stream_reader(pa.py_buffer(content.as_buffer()), read_across_frames=True)
            lines = io.TextIOWrapper(reader, encoding="utf-8", newline="\n")
            while some := list(itertools.islice(lines, LINES_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()] * len(some)), pa.array([x.rstrip("\n") for x in some])], names=["path", "line"])


def import_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Per-user, compressed, headerless TSV history files to listen rows.

    Columns are the listen time in epoch seconds, a comma list of credited
    artist ids, the release id and the recording id.  The user id is the file
    name without extensions (or the value of a ``user_id=`` folder holding the
    file) and stays text, as in the historical corpus.  Spark reads gzip and
    plain files line by line; zstd files are held compressed by one task and
    unpacked as a stream.
    """
    files = spark.read.option("recursiveFileLookup", "true")
    name = F.element_at(F.split("path", "/"), -1)
    text = files.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")).where(~F.col("path").endswith(".zst"))
    packed = files.option("pathGlobFilter", "*.zst").format("binaryFile").load(path).select("path", "content")
    lines = text.unionByName(packed.mapInArrow(_unpacked, "path string, line string")).where(~name.rlike(r"^[._]") & (F.col("line") != ""))
    parts = lines.select("path", F.split("line", "\t").alias("f"))
    folder_user = F.regexp_extract("path", r"/user_id=([^/]+)/", 1)
    stem = F.regexp_extract(F.element_at(F.split("path", "/"), -1), r"^([^.]+)", 1)
    credit = F.element_at("f", 2)
    release = F.element_at("f", 3)
    recording = F.element_at("f", 4)
    return parts.select(
        F.when(folder_user != "", folder_user).otherwise(stem).alias("user_id"),
        F.timestamp_seconds(F.element_at("f", 1).cast("bigint")).alias("listened_at"),
        F.when(credit.isNotNull() & (credit != ""), F.split(credit, ",")).alias("artist_credit_mbids"),
        F.when(release != "", release).alias("release_mbid"),
        F.when(recording != "", recording).alias("recording_mbid"),
    )
