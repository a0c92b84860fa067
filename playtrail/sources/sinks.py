"""Writing results: whole-dataset replacement and run ledgers.

Plain Parquet has no transactional replace, so a result set is written to a
fresh folder named by its run id, and a ledger row recording the run is
appended only after the data write succeeded.  Readers take the newest run
in the ledger, so they never see a half-written or mixed result, and a failed
run can simply be retried under a new id.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_run(
    df: DataFrame,
    base: str,
    run_id: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    **options,
) -> str:
    """Write ``df`` to ``base/runs/<run_id>`` and return that path."""
    path = f"{base.rstrip('/')}/runs/{run_id}"
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def stored(df: DataFrame, base: str, run_id: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a run of ``base`` and return it read back.

    Rows are gathered by partition first: each gets one file, or a few where it is large.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    return df.sparkSession.read.parquet(write_run(df, base, run_id, partition_by))


def published(df: DataFrame, base: str, partition_by: Sequence[str] = (), parts: Sequence[str] = ("all",)) -> DataFrame:
    """Replace the stored result under ``base`` by ``df`` and return it read back, columns in order.

    Readers keep the previous run until the ledger lists the new one.
    """
    run_id = new_run_id()
    kept = stored(df, base, run_id, partition_by)
    mark_complete(df.sparkSession, base, run_id, parts)
    return kept.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None where nothing has been written yet.

    Any other failure is raised: a table that can't be read is not an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def mark_complete(spark: SparkSession, base: str, run_id: str, parts: Sequence[str] = ("all",)) -> None:
    """Append one ledger row per finished part (for example per period) of a run."""
    ledger = spark.createDataFrame([(run_id, p) for p in parts], "run_id string, part string").withColumn("completed_at", F.current_timestamp())
    ledger.coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/ledger")


def latest_run(spark: SparkSession, base: str, part: str | None = "all") -> str | None:
    """The newest completed run id of a part, or of any part if that is None; None if there is no run."""
    ledger = read_if_stored(spark, f"{base.rstrip('/')}/ledger")
    if ledger is None:
        return None
    row = (ledger if part is None else ledger.where(F.col("part") == part)).orderBy(F.col("completed_at").desc(), F.col("run_id").desc()).first()
    return row["run_id"] if row else None


class Stages:
    """The finished stages of a job's runs, so that a run that stopped goes on where it was.

    A run that isn't finished is taken up again; otherwise a new one begins.
    """

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark = spark
        self.path = f"{base.rstrip('/')}/stages"
        ledger = read_if_stored(spark, self.path)
        rows = [] if ledger is None else ledger.orderBy("run_id").collect()
        last = rows[-1]["run_id"] if rows else None
        self.done = {r["stage"]: r["result"] for r in rows if r["run_id"] == last}
        if last is None or "finished" in self.done:
            last, self.done = new_run_id(), {}
        self.run_id = last

    def once(self, stage: str, work: Callable[[], str]) -> str:
        """The result of a stage, such as the path it wrote; it is worked out unless this run has it."""
        if stage not in self.done:
            result = work()
            row = self.spark.createDataFrame([(self.run_id, stage, result)], "run_id string, stage string, result string")
            row.coalesce(1).write.mode("append").parquet(self.path)
            self.done[stage] = result
        return self.done[stage]

    def finish(self) -> None:
        self.once("finished", lambda: "")


def read_latest(spark: SparkSession, base: str, part: str = "all", fmt: str = "parquet") -> DataFrame | None:
    run = latest_run(spark, base, part)
    if run is None:
        return None
    return spark.read.format(fmt).load(f"{base.rstrip('/')}/runs/{run}")
