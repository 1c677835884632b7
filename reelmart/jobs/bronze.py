"""Bronze jobs: ingest the revenue feed and lookup responses as timestamped loads."""

import logging
import os
import time
from collections.abc import Callable
from dataclasses import fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.enrichment.answers import extract_hits
from reelmart.enrichment.backlog import look_up, find_new_titles
from reelmart.functions.payloads import FOUND, NOT_FOUND
from reelmart.jobs.settings import JobSettings
from reelmart.operators.dedup import deduplicate_by_key
from reelmart.schemas import (
    LOOKUP_RESULTS,
    LOOKUP_HITS,
    LOOKUP_RESPONSES,
    METADATA_COLUMNS,
    QUARANTINE,
    REVENUE_LOADS,
    INGESTION_TIME,
)
from reelmart.sources.feed import (
    UNEXPECTED_HEADER,
    FeedFormat,
    list_feed_files,
    scan_lines,
    unexpected_headers,
)
from reelmart.sources.loads import LoadTable, with_ingestion_time
from reelmart.sources.lookup import HttpLookup, LookupService, RecordedLookup

logger = logging.getLogger(__name__)

LOOKUP = "lookup"

# Appends rows with ingestion metadata to a table, given their source files; returns the row count.
Append = Callable[[LoadTable, DataFrame, DataFrame], int]


def land_scanned(
    scanned_df: DataFrame,
    source: str,
    feed_format: FeedFormat,
    bronze: LoadTable,
    quarantine: LoadTable,
    append: Append = LoadTable.append_files,
) -> dict[str, int]:
    """Write each feed line from ``source`` once, to bronze or quarantine, and return the counts.

    Unexpected headers are also quarantined and logged. The quarantine is written first, so any
    file that has reached bronze is fully processed.
    """
    lines_df, headers_df = feed_format.split_headers(scanned_df, source)
    valid_df, rejected_df = feed_format.sort_out(
        lines_df, feed_format.further_columns(headers_df, bronze.schema().names)
    )
    unexpected_headers_df = unexpected_headers(headers_df)
    is_file_rejected = F.col("reasons") != UNEXPECTED_HEADER
    unexpected_count, rejected_count = unexpected_headers_df.agg(
        F.count("*"), F.count_if(is_file_rejected)
    ).first()
    if unexpected_count:
        message = (
            "%d files have an unexpected header and %d are rejected for it; see %s"
        )
        logger.warning(message, unexpected_count, rejected_count, quarantine.path)
    quarantined_count = append(
        quarantine, rejected_df.unionByName(unexpected_headers_df), headers_df
    )
    return _build_landing_metrics(
        append(bronze, valid_df, headers_df),
        quarantined_count,
        unexpected_count,
        rejected_count,
    )


def land_feed(spark: SparkSession, job: JobSettings) -> dict[str, int]:
    """Ingest new CSV files into bronze, each with its delivery timestamp."""
    bronze = LoadTable(spark, job.path("target"), job.schema)
    quarantine = LoadTable(spark, job.path("quarantine"), QUARANTINE)
    feed_format = FeedFormat(*(job[field.name] for field in fields(FeedFormat)))
    source = job.path("source")
    pending_paths = [
        file.path for file in bronze.unlanded(list_feed_files(spark, source)).collect()
    ]
    if not pending_paths:
        return _build_landing_metrics(0, 0, 0, 0)
    return land_scanned(
        scan_lines(spark.read, pending_paths), source, feed_format, bronze, quarantine
    )


def _build_landing_metrics(
    landed: int, quarantined: int, unexpected: int, rejected: int
) -> dict[str, int]:
    return {
        "checked": landed + quarantined,
        "landed": landed,
        "quarantined": quarantined,
        "unexpected_headers": unexpected,
        "rejected_files": rejected,
    }


def land_lookups(spark: SparkSession, job: JobSettings) -> dict[str, int]:
    """Look up titles without metadata, store the raw responses and append the hits as one load.

    The load timestamp is ``batch_time`` or the current time, and is always later than the previous
    one. Responses are persisted before they are flattened. A run that finds unprocessed responses
    only finishes ingesting them, without using more API quota.
    """
    bronze = LoadTable(spark, job.path("target"), job.schema)
    responses = LoadTable(spark, job.path("answers"), LOOKUP_RESULTS)
    bronze.prepare()
    responses.prepare()

    request_count = 0
    batch_time = responses.last_batch(LOOKUP)
    if batch_time <= (watermark := bronze.last_batch(LOOKUP)):
        batch_time = max(job.get("batch_time", int(time.time())), watermark + 1)
        titles_df = _get_pending_titles(spark, job, responses)
        fetched_df = look_up(
            titles_df, _build_lookup_service(spark, job), job["stop_at_refusal"]
        )
        request_count = responses.append_batch(
            with_ingestion_time(fetched_df, batch_time), LOOKUP, batch_time
        )
    changed_df = _filter_changed_hits(responses.read(after=watermark), bronze.read())
    return {
        "asked": request_count,
        "landed": bronze.append_batch(changed_df, LOOKUP, batch_time),
    }


def _filter_changed_hits(responses_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return hits that are new or differ from the latest stored hit for their requested title.

    A title returned with a different spelling is requested on every run, so its duplicates would
    otherwise accumulate.
    """
    compare_cols = ["requested_title", *METADATA_COLUMNS]
    hits_df = extract_hits(responses_df.where(F.col("outcome") == FOUND)).select(
        *LOOKUP_HITS.names
    )
    previous_df = existing_df.where(F.isnotnull("requested_title"))
    latest_df = deduplicate_by_key(
        previous_df, "requested_title", INGESTION_TIME
    ).select(F.struct(*compare_cols).alias("_last"))
    return hits_df.join(
        latest_df, F.struct(*compare_cols) == F.col("_last"), "left_anti"
    )


def _get_pending_titles(
    spark: SparkSession, job: JobSettings, responses: LoadTable
) -> DataFrame:
    """Return source titles missing from the job's target and all ``also_known`` tables.

    Misses and hits with a different spelling stay pending, and can starve new titles of quota.
    Disabling ``ask_again`` excludes titles that already have a found or not-found response.
    """
    revenues_df = LoadTable(spark, job.path("source"), REVENUE_LOADS).read()
    paths = map(job.resolve, [job["target"], *job.get("also_known", [])])
    known_dfs = [
        LoadTable(spark, path, job.schema).read_or_empty().select("title")
        for path in paths
    ]
    if not job["ask_again"]:
        resolved_df = responses.read().where(F.col("outcome").isin(FOUND, NOT_FOUND))
        known_dfs.append(resolved_df.select("requested_title"))
    return find_new_titles(revenues_df, reduce(DataFrame.union, known_dfs))


def _build_lookup_service(spark: SparkSession, job: JobSettings) -> LookupService:
    """Build the lookup service from its settings, or return a supplied instance unchanged."""
    service = job["service"]
    if not isinstance(service, dict):
        return service
    if "recorded" in service:
        path = job.resolve(service["recorded"])
        return RecordedLookup(spark.read.schema(LOOKUP_RESPONSES).parquet(path))
    options = dict(service)
    return HttpLookup(key=os.environ.get(options.pop("key_variable")), **options)
