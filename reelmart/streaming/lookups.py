"""Lookup streams that queue new titles, upsert metadata and track quota usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.enrichment.answers import extract_hits, with_outcome
from reelmart.enrichment.backlog import DAILY_QUOTA, get_distinct_titles
from reelmart.functions.dates import epoch_to_utc_date
from reelmart.functions.payloads import ERROR, FOUND, NOT_FOUND, RATE_LIMITED
from reelmart.operators.merge import BUCKETS, merge
from reelmart.schemas import (
    LOOKUP_RESPONSES,
    METADATA_COLUMNS,
    METADATA_KEY,
    REVENUE_LOADS,
)
from reelmart.session import checkpoint, clone_session
from reelmart.sources.stored import StoredTable
from reelmart.streaming.file_stream import FileStream

_OUTCOME_COUNTS = {
    "found": FOUND,
    "not_found": NOT_FOUND,
    "rate_limited": RATE_LIMITED,
    "errors": ERROR,
}


def queue_new_titles(
    spark: SparkSession,
    stream: FileStream,
    target: str,
    metadata: DataFrame,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Enqueue each incoming title once, unless it was already in ``metadata`` at startup.

    The queue table doubles as the deduplication state: each batch reads the buckets for its titles
    and appends only the missing titles.
    """
    queue = StoredTable(spark, target)
    known_titles = checkpoint(get_distinct_titles(metadata))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_titles = checkpoint(
            get_distinct_titles(batch_df).join(known_titles, "title", "left_anti")
        )
        merge(queue, new_titles, METADATA_KEY, [], buckets=buckets)

    return stream.start(
        stream.parquet(spark, REVENUE_LOADS).select("title"), process_batch
    )


def upsert_metadata(
    spark: SparkSession, stream: FileStream, target: str, buckets: int = BUCKETS
) -> StreamingQuery:
    """Upsert the latest successful lookup, by request time, for each title the service returned."""
    table = StoredTable(spark, target)
    order_by = ["requested_at", "response_id"]
    hits = extract_hits(stream.parquet(spark, LOOKUP_RESPONSES)).where(
        F.isnotnull("title")
    )
    return stream.start(
        hits.select(*METADATA_COLUMNS, *order_by),
        lambda batch_df, _: merge(
            table, batch_df, METADATA_KEY, order_by, buckets=buckets
        ),
    )


def track_quota(
    spark: SparkSession, stream: FileStream, target: str, quota: int = DAILY_QUOTA
) -> StreamingQuery:
    """Maintain request and outcome counts per UTC day.

    Map-side partial aggregation reduces the shuffle and the state to one row per day.
    """
    table = StoredTable(spark, target)
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for name, outcome in _OUTCOME_COUNTS.items()
    ]
    # A query has one state store per shuffle partition, and the count is fixed on first start.
    stream_session = clone_session(spark, {"spark.sql.shuffle.partitions": "2"})
    daily_usage = (
        with_outcome(stream.parquet(stream_session, LOOKUP_RESPONSES))
        .groupBy(epoch_to_utc_date("requested_at").alias("request_date"))
        .agg(F.count("*").alias("requests"), *outcome_counts)
        .withColumn("over_quota", F.col("requests") > quota)
    )
    return stream.start(
        daily_usage, lambda batch_df, _: table.replace(batch_df), mode="complete"
    )
