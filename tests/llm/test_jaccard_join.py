"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reelmart.llm import metric_join
from reelmart.llm.jaccard_join import _assign_regions, jaccard_join
from tests.compare import assert_rows
from tests.llm.brute_force import cluster_all_pairs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    fail_first_attempt,
    generate_words,
    with_dirty_data,
)


def generate_near_duplicates(rng):
    """Generate a loose cluster, a chain of cumulative edits, exact duplicates and a shared passage."""
    base = generate_words(rng, 90)
    passage = generate_words(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(70)]
    variant = generate_words(rng, 90)
    for _ in range(120):
        texts.append(
            variant := apply_random_edits(rng, variant, rng.choice([1, 1, 2, 3]))
        )
    texts += [passage + generate_words(rng, rng.randrange(30)) for _ in range(30)]
    texts += [generate_words(rng, rng.randrange(1, 40)) for _ in range(20)] + texts[::9]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_recursive_partitioning_finds_each_similar_pair_once(spark, spread_out):
    texts = generate_near_duplicates(random.Random(1)) + EDGE_CASE_TEXTS * 2
    assert_rows(
        jaccard_join(with_dirty_data(documents(spark, texts)), leaf_size=2),
        cluster_all_pairs(texts),
    )


def test_custom_threshold_and_shingle_size(spark):
    rng = random.Random(2)
    texts = [" ".join(generate_words(rng, rng.randrange(9), 7)) for _ in range(120)]
    actual_df = jaccard_join(
        documents(spark, texts), threshold=0.4, shingle_words=2, leaf_size=1
    )
    assert_rows(actual_df, cluster_all_pairs(texts, Fraction(2, 5), 2))


def test_long_texts_match_at_exact_threshold_despite_task_failures(spark):
    rng = random.Random(3)
    long_doc = generate_words(rng, 120_004, 10**6)
    texts = [
        " ".join(words)
        for words in (long_doc, long_doc[:90_004], long_doc[30_001:], list("abcdefgh"))
    ]
    texts.append("A B C D E F G")
    expected = [
        (0, 120_000, 0, 1),
        (1, 90_000, 0, 1),
        (2, 89_999, 2, 0),
        (3, 4, 3, 1),
        (4, 3, 3, 1),
    ]
    assert_rows(jaccard_join(fail_first_attempt(documents(spark, texts))), expected)


def test_tight_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "_compare", None)
    members = spark.range(500).selectExpr(
        "0L region",
        "id node",
        "2L copies",
        "array_append(sequence(-99L, -1L), id) shingles",
    )
    links = metric_join.join_regions(members, Fraction(3, 4), leaf_size=4)
    assert_rows(links, [(node, 0, 998) for node in range(500)])


def test_incidental_shared_shingles_do_not_merge_unrelated_clusters(spark):
    base_shingles = [
        list(range(100 * cluster, 100 * cluster + 30)) for cluster in range(100)
    ]
    shingle_sets = [
        (node, [*base_shingles[node // 2], -1 - (node + 1) // 2]) for node in range(200)
    ]
    shingle_sets += enumerate(base_shingles, 200)
    shingle_sets = spark.createDataFrame(
        shingle_sets, "node long, shingles array<long>"
    )
    by_region = shingle_sets.join(
        _assign_regions(shingle_sets, Fraction(3, 4)), "node"
    ).groupBy("region")
    assert_rows(
        by_region.agg(F.sort_array(F.collect_list("node"))).drop("region"),
        [([2 * cluster, 2 * cluster + 1, 200 + cluster],) for cluster in range(100)],
    )


def test_loose_cluster_has_bounded_disk_usage(spark, monkeypatch):
    rng = random.Random(4)
    base = generate_words(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randrange(1, 6))) for _ in range(300)
    ]
    materialized_counts, batch_sizes = [], []
    original_settle = metric_join.settle
    original_link_tiles = metric_join._link_tiles

    def settle_spy(df):
        materialized_df = original_settle(df)
        if "shingles" in df.columns:
            materialized_counts.append(materialized_df.count())
        return materialized_df

    def link_tiles_spy(tiles, threshold):
        batch_sizes.append(tiles.count())
        return original_link_tiles(tiles, threshold)

    monkeypatch.setattr(metric_join, "settle", settle_spy)
    monkeypatch.setattr(metric_join, "_link_tiles", link_tiles_spy)
    monkeypatch.setattr(metric_join, "_TASKS_PER_WAVE", 50)
    assert_rows(
        jaccard_join(documents(spark, texts), leaf_size=2), cluster_all_pairs(texts)
    )
    assert sum(materialized_counts) < 20 * len(texts)
    assert len(batch_sizes) > 1 and max(batch_sizes) < 8 * len(texts)


def test_document_ids_are_not_broadcast(spark, monkeypatch):
    broadcast_columns = set()
    original_broadcast = F.broadcast

    def broadcast_spy(df):
        broadcast_columns.update(df.columns)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    texts = ["a b c d e f g h", "a b c d e f g", "another text"]
    assert_rows(jaccard_join(documents(spark, texts)), cluster_all_pairs(texts))
    assert not broadcast_columns & {"node", "doc_id"}


def test_empty_input_and_invalid_threshold(spark):
    assert_rows(jaccard_join(documents(spark, [])), [])
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
