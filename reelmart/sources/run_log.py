"""Append-only job run log and the per-job state derived from it."""

import json
import time
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.dates import epoch_to_utc_date
from reelmart.schemas import JOB_RUNS
from reelmart.session import create_empty_df
from reelmart.sources.paths import StoragePath

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

_SCHEMA = StructType(list(JOB_RUNS)).add("landing", "long").add("details", "string")


class Progress(NamedTuple):
    """A job's source position: the highest ingestion timestamp and the last landed load seen."""

    watermark: int = 0
    landing: int = 0


def _max_successful(column: str) -> Column:
    return F.max(F.when(F.col("status") == SUCCESS, F.col(column)))


def _high_watermark(column: str) -> Column:
    return F.coalesce(_max_successful(column), F.lit(0)).alias(column)


def watermark(runs: DataFrame, job_id: str) -> int:
    """Return the highest ingestion timestamp read by the job's successful runs, or 0 if none."""
    return (
        runs.where(F.col("job_id") == job_id)
        .agg(_high_watermark("watermark"))
        .first()[0]
    )


def job_states(runs: DataFrame) -> DataFrame:
    """Return one row per job with its first run, last run, last success and watermark.

    The watermark advances only on success and never decreases, so failures and replays are safe.
    """
    states = runs.groupBy("job_id").agg(
        F.min("run_time").alias("first_run_time"),
        F.max(F.struct("run_time", "run_id", "status")).alias("last_run"),
        _max_successful("run_time").alias("last_success_time"),
        _high_watermark("watermark"),
    )
    return states.select(
        "job_id",
        "first_run_time",
        F.col("last_run.run_time").alias("last_run_time"),
        epoch_to_utc_date("last_run.run_time").cast("string").alias("last_run_date"),
        F.col("last_run.status").alias("last_run_status"),
        "last_success_time",
        epoch_to_utc_date("last_success_time")
        .cast("string")
        .alias("last_success_date"),
        "watermark",
    )


class RunLog:
    """A JSON Lines table with one directory per job and one file per run.

    Recording a run does not launch a Spark job, so it still works after executor failures.
    Concurrent jobs cannot conflict with each other.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = StoragePath(spark, path)

    def record(
        self,
        job_id: str,
        status: str,
        watermark: int | None = None,
        landing: int | None = None,
        **details: object,
    ) -> None:
        """Record a run ending at the current time. ``details`` holds its counts or error."""
        now_ns = time.time_ns()
        values = (
            now_ns,
            job_id,
            now_ns // 10**9,
            status,
            watermark,
            landing,
            json.dumps(details),
        )
        line = json.dumps(dict(zip(_SCHEMA.names, values)))
        (self._folder(job_id) / f"{now_ns}.json").create_text(line + "\n")

    def read(self, job_id: str | None = None) -> DataFrame:
        """Read the run history, optionally for a single job."""
        log_dir = self._root if job_id is None else self._folder(job_id)
        if not log_dir.exists():
            return create_empty_df(self.spark, _SCHEMA)
        return self.spark.read.json(
            log_dir.path, _SCHEMA, mode="FAILFAST", recursiveFileLookup=True
        )

    def progress(self, job_id: str) -> Progress:
        """Return the source position reached by the job's successful runs."""
        if not self._folder(job_id).exists():
            return Progress()
        return Progress(
            *self.read(job_id).agg(*map(_high_watermark, Progress._fields)).first()
        )

    def _folder(self, job_id: str) -> StoragePath:
        return self._root / f"job-{quote(job_id, safe='@')}"
