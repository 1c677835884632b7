"""Document transformations and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the maximum ``text`` for each ID.

    The text is shuffled only if there are duplicate IDs.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    row_count, distinct_id_count = docs.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return docs
    max_row = F.max(F.struct("text", F.struct("*").alias("row")))["row"]
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def prepare_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(doc_id, text)`` rows deduplicated by integer ID, with null text as empty strings."""
    text = F.coalesce(text_col, F.lit(""))
    return deduplicate_by_id(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def assign_fold(doc_id: Column | str, num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the ID as a string, modulo ``num_folds``."""
    return F.crc32(F.concat_ws("", doc_id)) % num_folds


def uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in the open interval (0, 1), stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)
