"""Revenue streams that ingest the feed into bronze, upsert silver and maintain daily totals."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.aggregates import total
from reelmart.functions.dates import parse_iso_date
from reelmart.jobs.bronze import land_scanned
from reelmart.jobs.withdrawals import Withdrawals
from reelmart.operators.dedup import get_precedence_columns
from reelmart.operators.merge import merge, month_partition
from reelmart.schemas import QUARANTINE, REVENUE_KEY, REVENUE_LOADS, INGESTION_TIME
from reelmart.sources.feed import FeedFormat, scan_lines
from reelmart.sources.loads import RECEIPT, LoadTable
from reelmart.sources.stored import StoredTable
from reelmart.streaming.file_stream import FileStream

logger = logging.getLogger(__name__)


def ingest_feed(
    spark: SparkSession,
    stream: FileStream,
    target: str,
    quarantine: str | None = None,
    feed: FeedFormat = FeedFormat(),
) -> StreamingQuery:
    """Ingest records from incoming CSV files into bronze exactly once."""
    bronze = LoadTable(spark, target, REVENUE_LOADS)
    quarantine_table = LoadTable(
        spark, quarantine or f"{bronze.path}_quarantine", QUARANTINE
    )
    bronze.prepare()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append(table: LoadTable, df: DataFrame, _: DataFrame) -> int:
            return table.append_batch(
                df.drop(RECEIPT), stream.identity(spark), batch_id
            )

        counts = land_scanned(
            batch_df, stream.source, feed, bronze, quarantine_table, append
        )
        logger.info("feed batch %s: %s", batch_id, counts)

    return stream.start(scan_lines(stream.reader(spark), stream.source), process_batch)


def upsert_revenues(
    spark: SparkSession, stream: FileStream, target: str
) -> StreamingQuery:
    """Upsert incoming bronze rows into silver, independent of arrival order and batch boundaries.

    Loads that have been withdrawn from the target are excluded.
    """
    silver = StoredTable(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        active_loads = Withdrawals(silver).admitted(batch_df)
        result = merge(
            silver, active_loads, REVENUE_KEY, [INGESTION_TIME], monthly_by="date"
        )
        logger.info("revenue batch %s: %s", batch_id, result)

    return stream.start(stream.parquet(spark, REVENUE_LOADS), process_batch)


def track_daily_revenue(
    spark: SparkSession, stream: FileStream, target: str, state: str | None = None
) -> StreamingQuery:
    """Maintain daily record counts and revenue, with restated rows replacing earlier amounts.

    A running sum cannot retract an amount, so the ``state`` table stores the latest amount per
    title and day. The months affected by each batch are re-aggregated from it.
    """
    totals_table = StoredTable(spark, target)
    state_table = StoredTable(spark, state or f"{totals_table.path}_amounts")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_months = merge(
            state_table, batch_df, REVENUE_KEY, [INGESTION_TIME], monthly_by="date"
        ).parts
        if not totals_table.describe().version:
            affected_months = None
        daily_totals = (
            state_table.read(affected_months)
            .groupBy("date")
            .agg(F.count("*").alias("records"), total("revenue").alias("revenue"))
            .withColumn("date", parse_iso_date("date"))
        )
        if affected_months is not None:
            daily_totals = daily_totals.unionByName(
                totals_table.read().where(
                    ~month_partition("date").isin(list(affected_months))
                )
            )
        totals_table.replace(daily_totals.hint("rebalance"))

    loads = stream.parquet(spark, REVENUE_LOADS).where(
        parse_iso_date("date").isNotNull()
    )
    precedence_columns = get_precedence_columns(
        loads, REVENUE_KEY, [INGESTION_TIME], ["revenue"]
    )
    return stream.start(loads.select(*REVENUE_KEY, *precedence_columns), process_batch)
