"""Remove exact and near-duplicate lines, using only DataFrame expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import WORD, prepare_texts
from reelmart.llm.edit_join import find_near_duplicate_ids
from reelmart.llm.staging import settle


def dedup_lines(
    docs_df: DataFrame,
    edits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop every line that is within ``edits`` character edits of an earlier line in the input.

    Lines are split on line feeds and ordered by document id, then by position. The edit threshold
    does not scale with line length, so "No." is dropped as a near-duplicate of an earlier "Go.".
    Lines without words are always kept and never match other lines.

    Returns ``(doc_id, text, n_lines, removed_lines)``: the deduplicated text, the original line
    count, and the zero-based indices of the removed lines. Lines are never truncated, and a null or
    empty text has no lines. Rows with a null id are dropped, rows are deduplicated by id, and other
    columns are ignored. Empty input produces empty output.
    """
    texts_df = prepare_texts(docs_df, id_col, text_col)
    lines = F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())
    first_occurrences_df = settle(
        texts_df.select("doc_id", F.posexplode(lines).alias("number", "line"))
        .where(F.col("line").rlike(WORD))
        .groupBy("line")
        .agg(F.min(F.struct("doc_id", "number")).alias("id"))
    )
    duplicate_ids_df = find_near_duplicate_ids(first_occurrences_df, edits)
    originals_df = settle(
        first_occurrences_df.join(duplicate_ids_df, "id", "left_anti")
        .groupBy("id.doc_id")
        .agg(F.collect_list("id.number").alias("originals"))
    )
    indices = F.transform("lines", lambda _, i: i)
    indices_with_words = F.filter(indices, lambda i: F.col("lines")[i].rlike(WORD))
    deduped_lines = F.transform(
        F.array_except(indices, "removed_lines"), lambda i: F.col("lines")[i]
    )
    return (
        texts_df.join(originals_df, "doc_id", "left")
        .withColumn("lines", lines)
        .withColumn(
            "removed_lines",
            F.array_except(indices_with_words, F.coalesce("originals", F.array())),
        )
        .select(
            "doc_id",
            F.array_join(deduped_lines, "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            "removed_lines",
        )
    )
