"""Mix sources according to target weights, using only DataFrame expressions.

Each source's documents are shuffled with a seed, repeated if needed, and truncated at the source's
target word count. That stream is divided into equal-length blocks. A splitting tree allocates exact
block counts to the output shards. Each shard then takes its own range of a permutation of the
blocks and shuffles its documents. Only ids and sizes are shuffled until the plan is complete.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.corpus import word_count
from reelmart.llm.splitting_tree import split_quotas
from reelmart.session import checkpoint

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_STRIDE = 1_000_000_000_039


@dataclass(frozen=True)
class MixConfig:
    """Block and output shard sizes in words, and the random seed for all sampling."""

    block_words: int = 8192
    shard_words: int = 4_000_000
    seed: int = 0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return word counts ``(doc_id, source, size)`` from ``doc_id``, ``source`` and ``text``.

    A null text has size 0. Null sources and ids are treated as ordinary values. Rows with the same
    id and source count as one document: their sizes are summed and they are sampled together.
    """
    return checkpoint(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count("text")).alias("size"))
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float = 1.0, max_epochs: int = 1
) -> DataFrame:
    """Allocate ``budget`` times the total word count across sources by ``(source, weight)``.

    Returns ``(source, source_size, target)``. Each source is capped at ``max_epochs`` epochs, and
    any shortfall is redistributed to the others by weight. A source without a positive weight gets
    0, and multiple weights for one source are summed. The windows hold only one row per source.
    """
    weight = F.col("weight")
    source_size = F.col("source_size")
    sources = (
        sizes.select("source", "size")
        .unionByName(
            weights.select("source", "weight").where(weight > 0),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum(weight.cast("double")).alias("weight"),
        )
        .where(source_size.isNotNull())
    )
    capacity = (source_size * max_epochs).cast("double")
    global_window = Window.partitionBy()
    capacity_window = global_window.orderBy(
        (capacity / weight).asc_nulls_last(), "source"
    )
    preceding_capacity = F.sum(capacity).over(capacity_window) - capacity
    remaining_weight = F.sum(weight).over(
        capacity_window.orderBy((capacity / weight).desc(), F.desc("source"))
    )
    # Water-filling: the rate if all preceding sources are capped. The maximum is the actual rate.
    words_per_weight = (
        F.sum(source_size).over(global_window) * budget - preceding_capacity
    ) / remaining_weight
    target = F.when(
        weight > 0, F.least(capacity, weight * F.max("level").over(global_window))
    )
    return checkpoint(
        sources.withColumn("level", F.when(weight > 0, words_per_weight)).select(
            "source", "source_size", target.otherwise(0.0).alias("target")
        )
    )


def plan_mix(
    sizes: DataFrame, targets: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row ``(doc_id, source, size, epoch, shard, position)`` per sampled document copy.

    Each source's word count is within half a document of its target, and the sample counts of its
    documents differ by at most one. Documents with no words are skipped. ``position`` is the sort
    key within a shard. The plan depends only on the rows and the seed, not on input partitioning.
    """
    quotas = targets.withColumns(
        {
            "source": _null_safe_key("source"),
            "quota": F.ceil(F.col("target") / config.block_words),
        }
    ).where(F.col("quota") > 0)
    total_words = targets.agg(F.sum("target")).first()[0] or 0
    num_shards = max(1, math.ceil(total_words / config.shard_words))
    samples = _sample_copies(
        sizes.withColumn("source", _null_safe_key("source")), quotas, config
    )
    # Force a sort-merge join: the blocks are exploded from one row, so Spark would broadcast them.
    blocks = _assign_blocks_to_shards(quotas, num_shards, config.seed).hint("merge")
    return samples.join(blocks, ["source", "block"]).select(
        "doc_id",
        F.col("source.value").alias("source"),
        "size",
        "epoch",
        "shard",
        F.xxhash64("draw", "epoch", "shard").alias("position"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``docs`` rows once per sampled copy, with each shard shuffled within one partition.

    Adds ``epoch``, ``shard`` and ``position``, replacing existing columns with those names. Returns
    no rows if ``docs`` or ``plan`` is empty.
    """
    plan_cols = ("epoch", "shard", "position")
    passthrough_cols = [name for name in docs.columns if name.lower() not in plan_cols]
    join_key = F.struct("doc_id", "source").alias("unit")
    return (
        docs.select(join_key, F.struct("*").alias("row"))
        .join(plan.select(join_key, *plan_cols), "unit")
        .select(
            *(F.col("row")[name].alias(name) for name in passthrough_cols), *plan_cols
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )


def _null_safe_key(column: str) -> Column:
    """Wrap a column in a struct to make it a null-safe join key."""
    return F.struct(F.col(column).alias("value"))


def _sample_copies(sizes: DataFrame, quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Keep document copies whose midpoint is below the source target, and add the midpoint's block."""
    shuffled = sizes.where(F.col("size") > 0).withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "doc_id", "source")
    )
    epochs = F.sequence(
        F.lit(0), (F.ceil(F.col("target") / F.col("source_size")) - 1).cast("int")
    )
    midpoint = F.col("epoch") * F.col("source_size") + F.col("end") - F.col("size") / 2
    return (
        _with_cumulative_size(shuffled)
        .join(quotas, "source")
        .withColumn("epoch", F.explode(epochs))
        .where(midpoint < F.col("target"))
        .withColumn("block", F.floor(midpoint / config.block_words))
    )


def _with_cumulative_size(shuffled: DataFrame) -> DataFrame:
    """Add ``end``, the inclusive running word count per source, ordered by ``draw``.

    Running sums are computed within ranges of ``draw`` to spread a skewed source across all tasks.
    """
    num_partitions = int(shuffled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = shuffled.withColumn(
        "slice", F.shiftright("draw", 62 - num_partitions.bit_length())
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    ) - F.col("words")
    slice_offsets = (
        sliced.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .select("source", "slice", preceding_words.alias("start"))
    )
    running_size = F.sum("size").over(
        Window.partitionBy("source", "slice").orderBy("draw", "doc_id")
    )
    return sliced.join(slice_offsets, ["source", "slice"]).withColumn(
        "end", F.col("start") + running_size
    )


def _assign_blocks_to_shards(
    quotas: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return ``(source, block, shard)`` by mapping the splitting tree's ranges to permuted blocks."""
    quotas = quotas.select("source", "quota")
    ranks = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    permuted_rank = F.col("rank").cast("decimal(19)") * _STRIDE + F.xxhash64(
        F.lit(seed), "source"
    )
    return (
        split_quotas(quotas, num_shards, seed)
        .join(quotas, "source")
        .withColumn("rank", ranks)
        .select(
            "source",
            F.pmod(permuted_rank, F.col("quota")).cast("long").alias("block"),
            "shard",
        )
    )
