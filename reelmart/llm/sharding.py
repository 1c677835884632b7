"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998) using only DataFrame expressions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.corpus import uniform
from reelmart.session import checkpoint

Shards = int | Mapping[int, float]


def assign_rendezvous_shard(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the shard with the highest rendezvous score for ``key``.

    ``shards`` is a count of equally weighted shards or a mapping from shard ID to weight. For a
    given seed, a shard's score depends only on the key, shard ID and weight, and shards are chosen
    in proportion to their weight. Adding, removing or reweighting a shard therefore only moves
    records into or out of that shard. Keys are hashed as strings, so widening the key type doesn't
    change assignments. Null is treated as a regular key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and weights must be positive"
        )
    scores = F.zip_with(
        F.lit(list(weights)),
        F.lit([float(weight) for weight in weights.values()]),
        lambda shard, weight: F.struct(
            (F.ln(uniform(F.lit(seed), key.cast("string"), shard)) / weight).alias(
                "bid"
            ),
            shard.alias("shard"),
        ),
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous 0-based index within the shard) and sort by them.

    Slots are ordered by a hash of the key, so each shard is in pseudorandom order. All rows are
    kept, including those with nulls. Rows with the same key, including null, get the same shard
    and adjacent slots in arbitrary order. Existing ``shard`` and ``slot`` columns are overwritten.
    Empty input returns an empty result. Slot assignment for a large shard or a skewed key is
    distributed across multiple tasks.
    """
    keyed = df.select(
        F.struct("*").alias("row"),
        assign_rendezvous_shard(F.col(key), shards, seed).alias("shard"),
        F.xxhash64(F.col(key).cast("string"), F.lit(seed)).alias("draw"),
        F.col(key).cast("string").alias("key"),
    )
    indexed = _assign_slots(keyed)
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return indexed.select(
        *(F.col("row")[name].alias(name) for name in data_cols), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new Parquet table partitioned by shard."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _assign_slots(keyed: DataFrame) -> DataFrame:
    """Range-partition the rows, number them per partition and add each partition's shard offset."""
    sort_cols = ["shard", "draw", "key"]
    partitioned = checkpoint(
        keyed.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "origin")
        .sortWithinPartitions(*sort_cols)
        .select(
            "row",
            "shard",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("counter"),
        )
    )
    running_total = F.sum("rows").over(Window.partitionBy("shard").orderBy("range"))
    # Small enough to broadcast: at most one row per range partition plus one per shard.
    offsets = (
        partitioned.groupBy("shard", "range")
        .agg(F.count("*").alias("rows"), F.min("counter").alias("first"))
        .select(
            "shard",
            "range",
            (running_total - F.col("rows") - F.col("first")).alias("shift"),
        )
    )
    return partitioned.join(F.broadcast(offsets), ["shard", "range"]).withColumn(
        "slot", F.col("counter") + F.col("shift")
    )
