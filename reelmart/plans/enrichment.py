"""Enrichment queries for metadata lookups, their responses and unmatched titles."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.enrichment import answers, attributes, backlog, spellings
from reelmart.operators.dedup import deduplicate_by_key
from reelmart.plans.export import Export
from reelmart.schemas import LOOKUP_RESULTS, METADATA_LOADS, INGESTION_TIME
from reelmart.sources.loads import LoadTable
from reelmart.sources.lookup import LookupService


def new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue titles with no metadata. A missing metadata table is treated as empty."""
    export = Export(spark, data_dir)
    metadata_df = LoadTable(
        spark, export.path("metadata_loads"), METADATA_LOADS
    ).read_or_empty()
    return backlog.find_new_titles(export.table("revenue_loads"), metadata_df)


def lookup_enrich(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    service: LookupService | None = None,
) -> DataFrame:
    """Look up new titles in order until rate limited, and return the outcome for each title.

    Replays the export's response log unless a ``service`` is given, such as a throttled
    ``HttpLookup``.
    """
    warehouse = Export(spark, data_dir).warehouse(root)
    job = warehouse.jobs["bronze_metadata"]
    settings = {"service": service or job["service"], "stop_at_refusal": True}
    warehouse.with_settings(job.job_id, **settings).run(job.job_id)
    results_df = LoadTable(spark, job.path("answers"), LOOKUP_RESULTS).read()
    latest_df = deduplicate_by_key(results_df, "requested_title", INGESTION_TIME)
    return backlog.get_lookup_outcomes(new_titles(spark, data_dir), latest_df)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged response as found, not_found, rate_limited or error."""
    responses_df = Export(spark, data_dir).table("lookup_responses")
    return answers.with_outcome(responses_df).select(
        "response_id", "requested_title", "outcome"
    )


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful lookup responses into metadata columns, with one per rating source."""
    return answers.extract_hits(
        Export(spark, data_dir).table("lookup_responses").drop("requested_at")
    )


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles that are stored, new, fetched and pending enrichment."""
    tables = ("revenue_loads", "metadata_loads", "lookup_responses")
    return backlog.count_backlog(*map(Export(spark, data_dir).table, tables))


def lookup_schedule(
    spark: SparkSession, data_dir: str, quota: int = backlog.DAILY_QUOTA
) -> DataFrame:
    """Schedule titles without metadata across daily runs, skipping known not-found titles."""
    responses_df = Export(spark, data_dir).table("lookup_responses")
    return backlog.build_lookup_schedule(
        new_titles(spark, data_dir), responses_df, quota
    )


def stale_metadata(
    spark: SparkSession, data_dir: str, max_age_days: int = 28
) -> DataFrame:
    """Return movies whose metadata was fetched early in their run, with revenue earned since."""
    export = Export(spark, data_dir)
    metadata_df = export.table("metadata_loads")
    return backlog.stale_metadata(export.days("revenue"), metadata_df, max_age_days)


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that the service spells differently. These consume quota on every run."""
    return spellings.find_title_mismatches(
        Export(spark, data_dir).table("lookup_responses")
    )


def title_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata titles that differ from an unenriched title by at most one character."""
    export = Export(spark, data_dir)
    return spellings.find_title_near_matches(
        *map(export.table, ("revenue_loads", "metadata_loads"))
    )


def title_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the title aliases that the service resolves to the same movie."""
    export = Export(spark, data_dir)
    return spellings.group_title_aliases(
        *map(export.table, ("metadata_loads", "lookup_responses"))
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the service's numeric strings, returning null for unparseable values."""
    return attributes.parse_numeric_attributes(
        Export(spark, data_dir).metadata(*attributes.NUMERIC_COLUMNS)
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie-to-genre bridge table."""
    return attributes.build_genre_bridge(Export(spark, data_dir).metadata("genre"))
