"""Find titles that fail to join because the feed and the lookup service spell them differently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.enrichment.answers import extract_hits, with_outcome
from reelmart.enrichment.backlog import get_distinct_titles, find_new_titles
from reelmart.functions.display import UNKNOWN
from reelmart.functions.payloads import FOUND
from reelmart.operators.components import connected_components
from reelmart.operators.joins import skew_aware_join
from reelmart.operators.near_match import nearest_within_one_edit
from reelmart.session import checkpoint


def find_title_mismatches(responses: DataFrame) -> DataFrame:
    """Return titles whose latest hit has a different spelling, with their total request counts."""
    hit = F.when(
        F.col("outcome") == FOUND, F.struct("requested_at", "response_id", "title")
    )
    return (
        with_outcome(responses, ["title"])
        .groupBy("requested_title")
        .agg(
            F.max(hit)["title"].alias("returned_title"), F.count("*").alias("requests")
        )
        .where(F.col("returned_title") != F.col("requested_title"))
    )


def find_title_near_matches(revenues: DataFrame, metadata: DataFrame) -> DataFrame:
    """Match unenriched titles to stored titles within one edit, ignoring case and punctuation."""
    unenriched = find_new_titles(revenues, metadata)
    stored = get_distinct_titles(metadata)
    matches = nearest_within_one_edit(unenriched, stored, "title")
    return matches.withColumnRenamed("match", "stored_title")


def group_title_aliases(metadata: DataFrame, responses: DataFrame) -> DataFrame:
    """Group titles into connected components linked by lookups or shared IMDb ids.

    Titles that share an id are linked only to that id's minimum title, so a widely shared id
    produces one edge per title rather than one per pair.
    """
    stored = metadata.select("title", "imdb_id")
    hits = extract_hits(
        responses.select("requested_title", "payload"), ["title", "imdb_id"]
    )
    title_records = checkpoint(
        hits.unionByName(stored, allowMissingColumns=True).distinct()
    )

    titles_with_id = title_records.where(~F.col("imdb_id").isin("", UNKNOWN)).select(
        "imdb_id", "title"
    )
    min_titles = titles_with_id.groupBy("imdb_id").agg(F.min("title").alias("lowest"))
    id_edges = skew_aware_join(titles_with_id, min_titles, "imdb_id").select(
        "title", "lowest"
    )
    lookup_edges = title_records.select("requested_title", "title")
    components = connected_components(id_edges.union(lookup_edges).toDF("a", "b"))

    titles = lookup_edges.select(
        F.explode(F.array("requested_title", "title")).alias("title")
    )
    members = checkpoint(
        get_distinct_titles(titles)
        .join(components.withColumnRenamed("node", "title"), "title", "left")
        .withColumn("component", F.coalesce("component", "title"))
    )
    groups = members.groupBy("component").agg(
        F.min("title").alias("group_title"), F.count("*").alias("group_size")
    )
    return skew_aware_join(members, groups, "component").drop("component")
