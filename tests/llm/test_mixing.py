"""Test source targets, the quota splitting tree and mixture sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelmart.llm.mixing import (
    MixConfig,
    apply_mix,
    compute_document_sizes,
    plan_mix,
    compute_source_targets,
)
from reelmart.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.compare import assert_rows, collect_sorted
from tests.llm.corpora import with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
WEIGHT_SCHEMA = "source string, weight int"


def test_source_shortfall_is_redistributed_iteratively(spark):
    sizes = [
        (1, "a", 10),
        (2, "b", 40),
        (3, "c", 100),
        (4, None, 100),
        (5, "e", 0),
        (6, "f", 50),
    ]
    weights = [
        ("a", 3),
        ("b", 2),
        ("c", 1),
        (None, 1),
        (None, 2),
        ("e", 5),
        ("f", 0),
        ("g", 9),
    ]
    targets = compute_source_targets(
        spark.createDataFrame(sizes, "doc_id long, source string, size long"),
        spark.createDataFrame(weights, WEIGHT_SCHEMA),
        max_epochs=2,
    )
    expected = [("a", 10, 20.0), ("b", 40, 80.0), ("c", 100, 50.0), (None, 100, 150.0)]
    assert_rows(targets, [*expected, ("e", 0, 0.0), ("f", 50, 0.0)])


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (F.lit(value).cast("long") for value in (20, 14, 9))
    observed = Counter(
        collect_sorted(
            spark.range(40_000).select(
                sample_hypergeometric(population, successes, draws, F.col("id"))
            )
        )
    )
    pmf = {
        (k,): math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9)
        for k in range(3, 10)
    }
    assert {k: count / 40_000 for k, count in observed.items()} == pytest.approx(
        pmf, abs=0.007
    )


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_split_quotas_preserves_totals_and_balances_shards(spark, shards):
    quotas = {"a": 60_001, "b": 40_000, "c": 3, "d": 0}
    allocations = collect_sorted(
        split_quotas(
            spark.createDataFrame(quotas.items(), "source string, quota long"), shards
        )
    )
    source_totals, shard_totals = Counter(), Counter()
    for shard, source, offset, count in allocations:
        assert offset == source_totals[source]
        source_totals[source] += count
        shard_totals[shard] += count
    assert source_totals == Counter(quotas)
    assert (
        len(shard_totals) == shards
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )
    if shards == 200:
        variance = (
            sum((row[3] - 200) ** 2 for row in allocations if row[1] == "b") / 200
        )
        assert variance == pytest.approx(500 * 0.4 * 0.6, rel=0.3)


def test_mix_meets_targets_in_every_shard_and_is_deterministic(spark, spread_out):
    rng = random.Random(1)
    sources = rng.choices(["big", "small", None], [6, 1, 3], k=1500)
    rows = [(n, source, "w " * rng.randrange(21)) for n, source in enumerate(sources)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    sizes = compute_document_sizes(docs)
    weights = spark.createDataFrame(
        [("big", 1), ("small", 1), (None, 1)], WEIGHT_SCHEMA
    )
    targets = compute_source_targets(sizes, weights, max_epochs=2)
    config = MixConfig(30, 3100)
    plan = collect_sorted(plan_mix(sizes, targets, config))
    assert_rows(plan_mix(sizes.repartition(5), targets, config), plan)

    sampled_words = Counter()
    by_shard = defaultdict(Counter)
    copies = Counter(row[0] for row in plan)
    for _, source, size, _, shard, _ in plan:
        sampled_words[source] += size
        by_shard[shard][source] += size
    assert sampled_words == pytest.approx(
        {source: target for source, _, target in collect_sorted(targets)}, abs=10
    )
    for source, expected_copies in {"big": {0, 1}, "small": {2}, None: {1, 2}}.items():
        assert {
            copies[n] for n, doc_source, text in rows if doc_source == source and text
        } == expected_copies
    assert sorted(by_shard) == list(range(5))
    for shard_words in by_shard.values():
        assert shard_words.total() == pytest.approx(sampled_words.total() / 5, rel=0.08)
        assert shard_words == pytest.approx(
            {source: n / 5 for source, n in sampled_words.items()}, rel=0.5
        )


def test_mix_handles_dirty_and_empty_input(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "z"),
        (2, "a", "w " * 200_000),
    ]
    blank_rows = [(3, "a", None), (4, "b", " ")]
    weights = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], WEIGHT_SCHEMA)
    for input_rows, expected in [
        (rows + blank_rows, rows * 2),
        (blank_rows, []),
        ([], []),
    ]:
        docs = with_conflicting_columns(
            spark.createDataFrame(input_rows, DOCUMENT_SCHEMA)
        )
        sizes = compute_document_sizes(docs)
        mixed_df = apply_mix(
            docs, plan_mix(sizes, compute_source_targets(sizes, weights, 5.0, 2))
        )
        assert_rows(mixed_df.select("doc_id", "source", "text"), expected)
        assert set(mixed_df.columns) == {*docs.columns, "epoch"}
