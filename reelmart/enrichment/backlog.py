"""Find titles that still need metadata and fetch it from the lookup service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.enrichment.answers import extract_hits, with_outcome
from reelmart.functions.aggregates import total
from reelmart.functions.dates import epoch_to_utc_date
from reelmart.functions.payloads import NOT_FOUND, RATE_LIMITED
from reelmart.operators.ranking import with_position
from reelmart.schemas import INGESTION_TIME
from reelmart.session import checkpoint
from reelmart.sources.lookup import LookupService, get_latest_responses

DAILY_QUOTA = 1_000
DEFERRED = "deferred"


def get_distinct_titles(df: DataFrame) -> DataFrame:
    """Return the distinct non-null titles."""
    return df.select("title").where(F.isnotnull("title")).distinct()


def find_new_titles(revenues: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the titles in ``revenues`` that have no exact match in ``metadata``."""
    return get_distinct_titles(revenues).join(
        get_distinct_titles(metadata), "title", "left_anti"
    )


def look_up(
    titles: DataFrame, service: LookupService, stop_at_refusal: bool
) -> DataFrame:
    """Look up each title and return ``(requested_title, payload, outcome)``.

    Write the result only once. With ``stop_at_refusal``, the run stops at the first rate-limited
    title in ascending order. Later titles are omitted from the result and remain pending.
    """
    responses = with_outcome(service.ask(titles, stop_at_refusal))
    if not stop_at_refusal:
        return responses
    responses = checkpoint(responses)
    rate_limited = responses.where(F.col("outcome") == RATE_LIMITED)
    cutoff_title = rate_limited.agg(F.min("requested_title")).first()[0]
    return (
        responses
        if cutoff_title is None
        else responses.where(F.col("requested_title") <= cutoff_title)
    )


def get_lookup_outcomes(titles: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each title's lookup outcome for a run, with the matched title and IMDb id if found."""
    outcomes = with_outcome(
        responses.select("requested_title", "payload"), ["title", "imdb_id"]
    )
    return (
        titles.withColumnRenamed("title", "requested_title")
        .join(outcomes.drop("payload"), "requested_title", "left")
        .fillna({"outcome": DEFERRED})
    )


def count_backlog(
    revenues: DataFrame, metadata: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one row with counts of revenue, stored, new, fetched and remaining titles."""
    found_titles = extract_hits(get_latest_responses(responses), []).withColumnRenamed(
        "requested_title", "title"
    )
    sources = {"shown": revenues, "stored": metadata, "found": found_titles}
    revenue_titles, stored_titles, found_titles = (
        df.select("title", F.lit(name).alias("source")) for name, df in sources.items()
    )
    is_new = F.col("shown") & ~F.col("stored")
    return (
        revenue_titles.union(stored_titles)
        .union(found_titles)
        .where(F.isnotnull("title"))
        .groupBy("title")
        .agg(*(F.bool_or(F.col("source") == name).alias(name) for name in sources))
        .agg(
            F.count_if("shown").alias("revenue_titles"),
            F.count_if("stored").alias("stored_titles"),
            F.count_if(is_new).alias("new_titles"),
            F.count_if(is_new & F.col("found")).alias("fetched"),
            F.count_if(is_new & ~F.col("found")).alias("remaining"),
        )
    )


def build_lookup_schedule(
    titles: DataFrame, responses: DataFrame, quota: int = DAILY_QUOTA
) -> DataFrame:
    """Batch titles into daily runs of ``quota`` requests, skipping any last reported not found."""
    outcomes = with_outcome(get_latest_responses(responses)).withColumnRenamed(
        "requested_title", "title"
    )
    pending = titles.join(
        outcomes.where(F.col("outcome") == NOT_FOUND), "title", "left_anti"
    )
    return with_position(pending, "title").withColumn(
        "run_no", F.ceil(F.col("position") / quota)
    )


def stale_metadata(
    revenues: DataFrame, metadata: DataFrame, max_age_days: int = 28
) -> DataFrame:
    """Return titles with revenue rows more than ``max_age_days`` after their last lookup.

    Stored metadata is never refreshed automatically, although ratings and grosses keep changing.
    """
    latest_lookups = metadata.groupBy("title").agg(
        epoch_to_utc_date(F.max(INGESTION_TIME)).alias("looked_up_on")
    )
    return (
        revenues.join(latest_lookups, "title")
        .where("date > looked_up_on")
        .groupBy("title", "looked_up_on")
        .agg(F.max("date").alias("last_date"), total("revenue").alias("revenue_since"))
        .where(F.datediff("last_date", "looked_up_on") > max_age_days)
    )
