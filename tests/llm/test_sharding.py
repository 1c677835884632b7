"""Test rendezvous hashing: shard distribution, rebalancing and slot assignment."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.llm.sharding import assign_shards, assign_rendezvous_shard, write_shards
from tests.compare import assert_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    fail_first_attempt,
    with_dirty_data,
)


def get_shard_assignments(spark, *layouts):
    return collect_sorted(
        spark.range(20_000).select(
            *(assign_rendezvous_shard(F.col("id"), layout) for layout in layouts)
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard for (shard,) in get_shard_assignments(spark, {0: 1, 5: 2.5, 9: 6.5})
    )
    assert sizes == pytest.approx({0: 2000, 5: 5000, 9: 13_000}, rel=0.06)


def test_rebalancing_only_moves_records_to_or_from_changed_shard(spark):
    rows = get_shard_assignments(
        spark, 4, 5, {0: 1, 2: 1, 3: 1}, {0: 1, 1: 1, 2: 3, 3: 1}
    )
    for before, after_add, after_remove, after_reweight in rows:
        assert after_add in (before, 4) and after_reweight in (before, 2)
        assert (after_remove == before) == (before != 1)
    assert sum(row[1] == 4 for row in rows) == pytest.approx(4000, rel=0.06)


def test_slot_assignment_splits_skewed_key_across_partitions(
    spark, configure, spread_out
):
    configure({"spark.sql.shuffle.partitions": "12"})
    skewed_df = spark.range(6000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    assignments = collect_sorted(
        assign_shards(skewed_df, 3).select("shard", "slot", F.spark_partition_id())
    )
    sizes = Counter(row[0] for row in assignments)
    assert [row[:2] for row in assignments] == [
        (s, slot) for s in range(3) for slot in range(sizes[s])
    ]
    assert max(Counter(row[2] for row in assignments).values()) < 1000


def test_dirty_data_round_trips_through_shards(spark, tmp_path):
    docs = with_dirty_data(documents(spark, [*EDGE_CASE_TEXTS, "long " * 200_000]))
    write_shards(assign_shards(docs, 4), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(stored_df.drop("shard", "slot"), collect_sorted(docs.drop("shard")))
    assignment_columns = ["doc_id", "shard", "slot"]
    retried_df = assign_shards(
        fail_first_attempt(docs.select("doc_id").repartition(5)), 4
    )
    assert_rows(retried_df, collect_sorted(stored_df.select(assignment_columns)))
    assert_rows(assign_shards(documents(spark, []), 4), [])


@pytest.mark.parametrize("shards", [0, {}, {1: 0}, {1: float("nan")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_rendezvous_shard(F.col("id"), shards)
