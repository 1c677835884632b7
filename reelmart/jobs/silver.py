"""Silver job: upsert new bronze loads into a table with the latest row per key."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmart.jobs.settings import JobSettings
from reelmart.jobs.withdrawals import Withdrawals
from reelmart.operators.merge import BUCKETS, merge
from reelmart.schemas import INGESTION_TIME
from reelmart.sources.loads import LoadTable
from reelmart.sources.run_log import RunLog
from reelmart.sources.stored import StoredTable


def merge_loads(
    spark: SparkSession, job: JobSettings, afresh: bool = False
) -> dict[str, int | None]:
    """Merge loads newer than the last successful run's watermark and return the progress to log.

    The watermark is the maximum ingestion timestamp read, not wall-clock time, so a load that
    arrives mid-run is picked up by the next run. If a late-arriving load has an older timestamp,
    reading starts there, which is safe because the merge is idempotent. All loads are read if
    ``afresh`` is set or the table is missing. The ``up_to`` setting caps the timestamp to allow
    backfilling in batches. Withdrawn loads are excluded, and any of their rows still in the table
    are rolled back first.
    """
    bronze = LoadTable(spark, job.path("source"), job.schema)
    silver = StoredTable(spark, job.path("target"))
    keys, order_by = job["keys"], job["order_by"]
    afresh = not silver.prepare().version or afresh

    progress = RunLog(spark, job.run_log).progress(job.job_id)
    latest_landing, timestamps = bronze.landed_since(progress.landing)
    cursor = min([progress.watermark, *(timestamp - 1 for timestamp in timestamps)])
    is_in_range = F.lit(True)
    if job.get("up_to") is not None:
        # The watermark never decreases, so the upper bound must not be below it.
        is_in_range = F.col(INGESTION_TIME) <= max(job["up_to"], progress.watermark)

    withdrawals = Withdrawals(silver)
    for timestamp in withdrawals.outstanding():
        withdrawals.repair(timestamp, bronze.read().where(is_in_range), keys, order_by)
    loads_df = withdrawals.admitted(
        bronze.read(after=None if afresh else cursor).where(is_in_range)
    )

    if not afresh and loads_df.isEmpty():
        return {"inserted": 0, "updated": 0, "total": silver.describe().rows}
    layout = {
        "monthly_by": job.get("monthly_by"),
        "buckets": job.get("buckets", BUCKETS),
    }
    result = merge(
        silver,
        loads_df,
        keys,
        order_by,
        afresh=afresh,
        highest_of=[INGESTION_TIME],
        **layout
    )
    (watermark,) = result.highest
    counts = {
        "inserted": result.inserted,
        "updated": result.updated,
        "total": result.total,
    }
    return {"watermark": watermark, "landing": latest_landing, **counts}
