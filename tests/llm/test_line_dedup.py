"""Test the edit join and line deduplication, using Spark's levenshtein on all pairs as a reference."""

import random

import pytest
from pyspark.sql import functions as F

from reelmart.llm.edit_join import banded_distance, edit_join
from reelmart.llm.line_dedup import dedup_lines
from tests.compare import assert_rows, collect_sorted
from tests.llm.corpora import documents, with_dirty_data

LETTERS = "abcde é\N{CLAPPER BOARD}"


def generate_line_variants(rng, count):
    """Generate distinct lines of varying length, including empty, many only a few edits apart."""
    lines = {
        "",
        *("".join(rng.choices(LETTERS, k=length)) for length in (3, 9, 25, 90)),
    }
    while len(lines) < count:
        chars = list(rng.choice(sorted(lines)))
        position = rng.randrange(len(chars) + 1)
        chars[position : position + rng.randrange(2)] = rng.choices(
            LETTERS, k=rng.randrange(2)
        )
        lines.add("".join(chars))
    return rng.sample(sorted(lines), count)


@pytest.fixture(scope="module")
def lines(spark):
    return documents(spark, generate_line_variants(random.Random(1), 150)).toDF(
        "id", "line"
    )


@pytest.fixture(scope="module")
def pairs(lines):
    pairs_df = lines.toDF("earlier", "a").join(
        lines.toDF("later", "b"), F.col("earlier") < F.col("later")
    )
    return pairs_df.withColumn("distance", F.levenshtein("a", "b"))


@pytest.mark.parametrize("edits", [0, 1, 4, 30])
def test_banded_distance(pairs, edits):
    is_mismatch = banded_distance(F.col("a"), F.col("b"), edits) != F.least(
        "distance", F.lit(edits + 1)
    )
    assert pairs.where(is_mismatch).collect() == []


@pytest.mark.parametrize(("edits", "crowd"), [(1, 1000), (2, 1), (3, 5)])
def test_edit_join_finds_all_pairs_within_distance(lines, pairs, edits, crowd):
    expected_df = pairs.where(F.col("distance") <= edits).select(
        "earlier", "later", "distance"
    )
    assert_rows(edit_join(lines, edits, crowd), collect_sorted(expected_df))


def test_keeps_first_of_exact_or_near_duplicate_lines(spark, spread_out):
    long_line = "".join(random.Random(1).choices(LETTERS, k=100_000))
    texts = [
        "All rights reserved 2024.\nGo.\n\nGo.\n \nNo.",
        "All rights reserved 2025!\n\nAll rights reserved 1999.\nAll rights reserved 2025!!!\n",
        f"{long_line}\n{long_line[1:]}x\n{long_line}xyz",
        "Go.",
        None,
        "",
    ]
    assert sorted(dedup_lines(with_dirty_data(documents(spark, texts))).collect()) == [
        (0, "All rights reserved 2024.\nGo.\n\n ", 6, [3, 5]),
        (1, "\nAll rights reserved 1999.\n", 5, [0, 3]),
        (2, f"{long_line}\n{long_line}xyz", 3, [1]),
        (3, "", 1, [0]),
        (4, "", 0, []),
        (5, "", 0, []),
    ]


def test_short_and_long_lines_use_same_edit_threshold(spark):
    texts = [
        "Page 12 of 40\nAll rights kept\n \nx\nHome",
        "Page 13 of 40\nPage 27 of 40\nPage 38 of 41\nAll rights kept.\nyz\nHi\nHope!",
    ]
    assert sorted(dedup_lines(documents(spark, texts)).collect()) == [
        (0, texts[0], 5, []),
        (1, "Page 38 of 41", 7, [0, 1, 3, 4, 5, 6]),
    ]


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
