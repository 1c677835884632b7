"""Small synthetic corpora and helpers for building test data."""

import os
import random
import re

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Éa\N{NO-BREAK SPACE}b \x00 \N{CLAPPER BOARD}\x1cx",
    "éa\N{NO-BREAK SPACE}b \x00 \N{CLAPPER BOARD}\x1cx",
    "la " * 90,
    "la li " * 60,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "key",
    "node",
    "spans",
    "size",
    "score",
    "label",
    "draw",
    "count",
    "offset",
    "line",
    "words",
    "shard",
    "position",
    "range",
    "unit",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential doc_ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(None).cast("int").alias(name) for name in CONFLICTING_COLUMNS)
    )


def with_dirty_data(docs: DataFrame) -> DataFrame:
    """Duplicate every third document, then add a row with a null doc_id and conflicting columns."""
    null_id_df = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    return with_conflicting_columns(
        docs.union(docs.where("doc_id % 3 = 0")).union(null_id_df)
    )


def fail_first_attempt(docs: DataFrame) -> DataFrame:
    """Return the rows unchanged, crashing each task's first attempt after it yields its output."""

    def yield_then_crash(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    return docs.mapInArrow(yield_then_crash, docs.schema)
