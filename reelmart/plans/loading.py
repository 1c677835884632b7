"""Individual ingestion steps: appends, incremental reads, upserts and validation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.dedup import deduplicate_by_key
from reelmart.operators.merge import merge
from reelmart.plans.export import JANUARY_1_2025, Export
from reelmart.schemas import QUARANTINE, REVENUE_KEY, REVENUE_LOADS, INGESTION_TIME
from reelmart.session import checkpoint, scratch_path
from reelmart.sources import run_log
from reelmart.sources.feed import FeedFormat, extract_data_lines
from reelmart.sources.files import FileTable
from reelmart.sources.loads import RECEIPT, LoadTable
from reelmart.sources.stored import StoredTable

logger = logging.getLogger(__name__)


def _write_in_two_batches(
    df: DataFrame, file_format: str, target: str | None, split_at: int
) -> DataFrame:
    spark = df.sparkSession
    table = FileTable(
        spark, target or scratch_path(spark, file_format), file_format, df.schema
    )
    table.append(df.where(F.col(INGESTION_TIME) < split_at))
    table.append(df.where(F.col(INGESTION_TIME) >= split_at))
    return table.read()


def append_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    split_at: int = JANUARY_1_2025,
) -> DataFrame:
    """Append revenue loads as CSV in two batches, split at ``split_at``, and read them back."""
    revenue_df = Export(spark, data_dir).table("revenue_loads")
    return _write_in_two_batches(revenue_df, "csv", target, split_at)


def append_jsonl(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    split_at: int = JANUARY_1_2025,
) -> DataFrame:
    """Append metadata loads as JSONL in two batches, split at ``split_at``, and read them back."""
    metadata_df = Export(spark, data_dir).table("metadata_loads")
    return _write_in_two_batches(metadata_df, "json", target, split_at)


def append_parquet(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append revenue loads and corrections to bronze, evolving the schema to fit the corrections.

    An existing ``target`` receives only the files it has not ingested, regardless of timestamp.
    """
    export = Export(spark, data_dir)
    bronze = LoadTable(spark, target or scratch_path(spark, "bronze"), REVENUE_LOADS)
    bronze.append_files(export.with_receipts("revenue_loads"))
    # Corrections span many ingestion timestamps. Rebalance to avoid writing a small file per task
    # and timestamp.
    corrections_df = export.with_receipts("revenue_corrections")
    bronze.append_files(
        corrections_df.hint("rebalance", INGESTION_TIME), files=corrections_df
    )
    return bronze.read()


def incremental_scan(
    spark: SparkSession,
    data_dir: str,
    bronze: str | None = None,
    job_id: str = "silver_revenues",
) -> DataFrame:
    """Read bronze loads ingested after a job's last successful run, pruning earlier partitions.

    The table is read in place, from the ``bronze`` path if given and from ``data_dir`` otherwise.
    """
    export = Export(spark, data_dir)
    watermark = run_log.watermark(export.table("job_runs"), job_id)
    table = LoadTable(spark, bronze or export.path("revenue_loads"), REVENUE_LOADS)
    return table.read(after=watermark)


def merge_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert revenue loads and corrections into silver. Corrections win timestamp ties."""
    export = Export(spark, data_dir)
    silver = StoredTable(spark, target or scratch_path(spark, "silver"))
    for name in ("revenue_loads", "revenue_corrections"):
        source_df = export.table(name)
        result = merge(
            silver,
            source_df,
            REVENUE_KEY,
            [INGESTION_TIME],
            monthly_by="date",
            incoming_wins_ties=True,
        )
        logger.info("merged %s: %s", name, result)
    return silver.read()


def dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate revenue loads, keeping the earliest record for each date and title."""
    revenue_df = Export(spark, data_dir).table("revenue_loads")
    return deduplicate_by_key(revenue_df, REVENUE_KEY, INGESTION_TIME, ascending=True)


def validate_revenue_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest valid feed lines and return the quarantined lines with their rejection reasons."""
    root = root or scratch_path(spark, "validation")
    bronze = LoadTable(spark, f"{root}/revenues", REVENUE_LOADS)
    quarantine = LoadTable(spark, f"{root}/quarantine", QUARANTINE)
    lines_df = extract_data_lines(Export(spark, data_dir).table("revenue_feed"))
    valid_df, rejected_df = FeedFormat(validate=True).sort_out(lines_df)
    files_df = checkpoint(lines_df.select(RECEIPT).distinct())
    num_rejected = quarantine.append_files(rejected_df, files_df)
    num_valid = bronze.append_files(valid_df, files_df)
    logger.info(
        "checked %d lines: %d landed, %d quarantined",
        num_valid + num_rejected,
        num_valid,
        num_rejected,
    )
    return quarantine.read().select("file_name", "line_no", "line", "reasons")


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's state: first run, last run, last successful run and watermark."""
    return run_log.job_states(Export(spark, data_dir).table("job_runs"))
