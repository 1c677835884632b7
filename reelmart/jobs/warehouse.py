"""Entry point for running jobs and reading their output tables."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.jobs import bronze, gold, silver
from reelmart.jobs.settings import (
    RUN_LOG,
    JobSettings,
    Overrides,
    SettingsError,
    load_settings,
)
from reelmart.jobs.withdrawals import Withdrawals
from reelmart.quality.gold import control_totals, published_totals
from reelmart.schemas import INGESTION_TIME
from reelmart.session import checkpoint
from reelmart.sources.loads import LoadTable
from reelmart.sources.run_log import FAILED, SKIPPED, SUCCESS, RunLog
from reelmart.sources.stored import StoredTable
from reelmart.star import (
    GOLD_TABLES,
    Star,
    build_distributors,
    build_facts,
    build_movies,
)

logger = logging.getLogger(__name__)

# Maps a job's ``task`` and write ``mode`` to the function that implements it.
TASKS = {
    "land_feed": {"append": bronze.land_feed},
    "land_lookups": {"append": bronze.land_lookups},
    "merge_loads": {
        "merge": silver.merge_loads,
        "replace": partial(silver.merge_loads, afresh=True),
    },
    "build_facts": {"replace": partial(gold.rebuild, build_facts)},
    "build_movies": {"replace": partial(gold.rebuild, build_movies)},
    "build_distributors": {"replace": partial(gold.rebuild, build_distributors)},
}

# Jobs whose tables are published to external consumers.
PUBLISHED = ("silver_revenues", "silver_metadata", *GOLD_TABLES)


class Warehouse:
    """The tables under ``root`` and the jobs that populate them. Assumes one writer per table."""

    def __init__(self, spark: SparkSession, root: str, *overrides: Overrides):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.jobs = load_settings(self.root, *overrides)
        self.log = RunLog(spark, f"{self.root}/{RUN_LOG}")
        self._overrides = overrides

    def with_settings(self, job_id: str, **values: object) -> "Warehouse":
        """Return a new instance for the same warehouse with one job's settings overridden."""
        return Warehouse(self.spark, self.root, *self._overrides, {job_id: values})

    def run(self, *job_ids: str) -> dict[str, dict]:
        """Run the given jobs (all by default) and return the metrics for each.

        A job starts once its dependencies have succeeded; independent jobs run concurrently.
        Every run is logged. A failure skips downstream jobs and is raised once the others have
        finished. Jobs are safe to rerun, so recover from an interruption by running again.
        """
        selected_ids = {self._job(job_id).job_id for job_id in job_ids or self.jobs}
        dependencies = {
            job_id: job.get("depends_on", []) for job_id, job in self.jobs.items()
        }
        ordered_jobs = [
            self._job(job_id)
            for job_id in TopologicalSorter(dependencies).static_order()
        ]
        futures: dict[str, Future] = {}
        with ThreadPoolExecutor(len(ordered_jobs)) as pool:
            for job in ordered_jobs:
                upstream = [
                    futures[upstream_id] for upstream_id in dependencies[job.job_id]
                ]
                run_job = inheritable_thread_target(self.spark)(self._run_after)
                futures[job.job_id] = pool.submit(
                    run_job, upstream, job, job.job_id in selected_ids
                )
        return {
            job_id: future.result()
            for job_id, future in futures.items()
            if job_id in selected_ids
        }

    def publish(self) -> DataFrame:
        """Refresh silver and gold, and return the totals as seen by a plain Parquet reader.

        Totals are computed eagerly from the table paths alone, so later refreshes don't change them.
        """
        self.run(*PUBLISHED)
        tables = {
            job_id: self.spark.read.parquet(self.table(job_id).path)
            for job_id in PUBLISHED
        }
        return checkpoint(published_totals(tables))

    def withdraw(self, timestamp: int, job_id: str = "silver_revenues") -> DataFrame:
        """Roll back one load from silver and gold, and return the change log of affected keys.

        Bronze is unchanged. If interrupted, this method or any regular run completes the rollback.
        Withdrawing the load again returns the same change log. Raises ``ValueError`` if bronze has
        no load with this timestamp.
        """
        job = self._job(job_id)
        if job["task"] != "merge_loads":
            raise SettingsError(
                f"job {job_id} merges no loads, so none can be withdrawn from it"
            )
        source = LoadTable(self.spark, job.path("source"), job.schema)
        if (
            source.read(after=timestamp - 1)
            .where(F.col(INGESTION_TIME) == timestamp)
            .isEmpty()
        ):
            raise ValueError(f"{source.path} has no load stamped {timestamp}")
        withdrawals = Withdrawals(self.table(job_id))
        withdrawals.record(timestamp)
        downstream_ids = (
            name
            for name, settings in self.jobs.items()
            if job_id in settings.get("depends_on", [])
        )
        self.run(job_id, *downstream_ids)
        return withdrawals.changes(timestamp)

    def table(self, job_id: str) -> LoadTable | StoredTable:
        """Return a job's target table."""
        job = self._job(job_id)
        if job["mode"] == "append":
            return LoadTable(self.spark, job.path("target"), job.schema)
        return StoredTable(self.spark, job.path("target"))

    def read(self, job_id: str) -> DataFrame:
        """Read the current rows of a job's target table."""
        return self.table(job_id).read()

    def star(self) -> Star:
        """Return a snapshot of gold, unaffected by later rebuilds. Raises if a table is missing."""
        return Star(*map(self.read, GOLD_TABLES))

    def reconcile(self) -> DataFrame:
        """Return control totals for every job's target table."""
        return control_totals({job_id: self.read(job_id) for job_id in self.jobs})

    def _job(self, job_id: str) -> JobSettings:
        if job_id not in self.jobs:
            raise SettingsError(
                f"no settings for job {job_id!r}; known are {list(self.jobs)}"
            )
        return self.jobs[job_id]

    def _run_after(
        self, upstream: list[Future], job: JobSettings, is_selected: bool
    ) -> dict:
        """Wait for ``upstream``, then run the job. An unselected job only propagates failures."""
        failures = [
            error for error in (future.exception() for future in upstream) if error
        ]
        if failures:
            if is_selected:
                self.log.record(job.job_id, SKIPPED)
            raise failures[0]
        if not is_selected:
            return {}
        try:
            task = job.choose("mode", job.choose("task", TASKS))
            metrics = task(self.spark, job)
        except Exception as error:
            logger.error("%s failed: %s", job.job_id, error)
            self.log.record(
                job.job_id, FAILED, error=f"{type(error).__name__}: {error}"
            )
            raise
        self.log.record(job.job_id, SUCCESS, **metrics)
        logger.info("%s succeeded: %s", job.job_id, metrics)
        return metrics
