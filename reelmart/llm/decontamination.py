"""Detect benchmark contamination in an indexed training corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.positional_index import PositionalIndex, extract_terms
from reelmart.llm.spans import covered_length


def find_benchmark_overlap(
    index: PositionalIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Run a phrase search for every ``window``-word n-gram of the benchmark items.

    ``benchmark_df`` has columns ``(item_id, text)``; other columns are ignored. An item shorter
    than ``window`` is searched as a single phrase, and one with null text or no words yields no
    phrases. ``slop`` is the number of extra words allowed within a phrase match.

    Returns ``(doc_id, n_words, n_hit, item_ids, spans)`` for every indexed document. ``n_hit`` is
    the number of words covered by any match, ``item_ids`` holds the distinct matching item ids as
    sorted strings, and ``spans`` holds the ``(start, end)`` of each match. Items with a null id
    count toward ``n_hit`` but are not listed, and duplicate ids are listed once. If there are no
    items, every document is reported with no overlap.
    """
    terms = F.col("terms")
    starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice(terms, start, window))
    phrases_df = (
        benchmark_df.select(
            F.col("item_id").cast("string").alias("phrase_id"),
            extract_terms("text").alias("terms"),
        )
        .select("phrase_id", F.explode(ngrams).alias("terms"))
        .distinct()
    )
    matches_df = (
        index.search(phrases_df, slop)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("phrase_id")).alias("item_ids"),
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        )
    )
    return (
        index.documents()
        .join(matches_df, "doc_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
        )
        .select(
            "doc_id",
            "n_words",
            covered_length("spans").alias("n_hit"),
            "item_ids",
            "spans",
        )
    )
