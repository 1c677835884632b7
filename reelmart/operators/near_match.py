"""Fuzzy name matching within edit distance 1, without pairwise comparisons."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import normalize_name
from reelmart.operators.joins import skew_aware_join
from reelmart.session import checkpoint

# Matches any single character. Normalization strips it from the names themselves.
_WILDCARD = "?"

# Longer spans are bisected again before a pattern is generated for each position.
LONGEST_SPAN = 256


def nearest_within_one_edit(
    names_df: DataFrame, candidates_df: DataFrame, column: str
) -> DataFrame:
    """Return ``(column, match, distance)`` for names with a candidate within edit distance 1.

    Both inputs must hold distinct names, which are compared after normalization; ties go to the
    lexicographically smallest candidate. Each candidate is indexed by its text and by patterns
    with one character replaced by a wildcard. Each name looks up the patterns produced by one
    substitution, insertion or deletion. A pattern match guarantees the distance, so only the
    smallest candidate per pattern is kept and each lookup returns at most one row, regardless of
    how many names are similar.
    """
    combined_df = _prepare_join_side(names_df, column, is_candidate=False).union(
        _prepare_join_side(candidates_df, column, True)
    )
    texts_df = checkpoint(combined_df).where("folded <> ''")
    exact_df = texts_df.selectExpr(
        "name", "is_candidate", "folded AS pattern", "0 AS distance"
    )
    patterns_df = exact_df.unionByName(
        _generate_edit_patterns(_find_editable_spans(texts_df))
    )
    index_df = (
        patterns_df.where("is_candidate")
        .groupBy("pattern")
        .agg(F.min("name").alias("match"))
    )
    return (
        skew_aware_join(patterns_df.where("NOT is_candidate"), index_df, "pattern")
        .groupBy(F.col("name").alias(column))
        .agg(F.min(F.struct("distance", "match")).alias("nearest"))
        .select(column, "nearest.match", "nearest.distance")
    )


def _prepare_join_side(rows: DataFrame, column: str, is_candidate: bool) -> DataFrame:
    return rows.select(
        F.col(column).alias("name"),
        normalize_name(column).alias("folded"),
        F.lit(is_candidate).alias("is_candidate"),
    )


def _find_editable_spans(texts_df: DataFrame) -> DataFrame:
    """Find the spans in which one edit could produce a match on the other side of the join.

    ``start`` and ``end`` are offsets into a candidate of the given ``length``. A single edit leaves
    the surrounding prefix and suffix intact. Starting from the full text, spans are bisected, and
    a half is kept only if the other side has the same prefix and suffix around it.
    """
    text_length = F.length("folded")
    max_delta = F.when(F.col("is_candidate"), 0).otherwise(1)
    lengths = F.explode(F.sequence(text_length - max_delta, text_length + max_delta))
    spans_df = texts_df.withColumn("length", lengths).selectExpr(
        "*", "0 AS start", "length AS end"
    )
    is_long = F.col("end") - F.col("start") > LONGEST_SPAN
    short_span_dfs = []
    while not short_span_dfs or not spans_df.isEmpty():
        halves_df = checkpoint(_find_shared_halves(spans_df).repartition("name"))
        short_span_dfs.append(halves_df.where(~is_long))
        spans_df = halves_df.where(is_long)
    return reduce(DataFrame.union, short_span_dfs)


def _find_shared_halves(spans: DataFrame) -> DataFrame:
    def build_span(start: Column, end: Column) -> Column:
        prefix_and_suffix = F.left("folded", start), F.right(
            "folded", F.col("length") - end
        )
        context_hash = F.xxhash64("length", start, end, *prefix_and_suffix).alias(
            "context"
        )
        return F.struct(start.alias("start"), end.alias("end"), context_hash)

    start, end = F.col("start"), F.col("end")
    midpoint = F.shiftright(start + end, 1)
    both_halves = F.inline(
        F.array(build_span(start, midpoint), build_span(midpoint, end))
    )
    halves_df = spans.select("name", "folded", "is_candidate", "length", both_halves)
    on_both_sides = F.min("is_candidate") != F.max("is_candidate")
    texts_differ = F.min(F.xxhash64("folded")) != F.max(F.xxhash64("folded"))
    contexts_df = halves_df.groupBy("context").agg(
        (on_both_sides & texts_differ).alias("is_shared")
    )
    shared_df = contexts_df.where("is_shared")
    return skew_aware_join(halves_df, shared_df, "context", "left_semi").drop("context")


def _generate_edit_patterns(spans: DataFrame) -> DataFrame:
    """Generate the single-edit pattern of the candidate's length for each position in a span."""
    normalized = F.col("folded")
    pos = F.col("at")
    length_delta = F.col("length") - F.length("folded")
    replacement = F.when(length_delta >= 0, _WILDCARD).otherwise("")
    suffix_start = F.when(length_delta > 0, pos + 1).otherwise(pos + 2)
    return spans.withColumn("at", F.explode(F.sequence("start", "end"))).select(
        "name",
        "is_candidate",
        F.concat(
            F.left(normalized, pos), replacement, F.substr(normalized, suffix_start)
        ).alias("pattern"),
        F.lit(1).alias("distance"),
    )
