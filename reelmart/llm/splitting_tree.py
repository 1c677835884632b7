"""Allocate exact quotas to shards by recursive multivariate hypergeometric sampling.

The result has the same distribution as shuffling all blocks and splitting them into equal shards,
but only counts are sampled (Sanders et al., "Efficient parallel random sampling", 2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import uniform

# Number of tree levels between the repartitions that distribute nodes across the cluster.
_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Split each ``(source, quota)`` across ``n_shards`` shards whose totals differ by at most 1.

    Returns ``(shard, source, first, count)``: the shard is assigned the source's samples ``first``
    to ``first + count - 1``. A source's ranges are disjoint and cover its quota exactly. Each tree
    node is one row, with one entry per source allocated to it.
    """
    allocation = F.struct(
        "source", F.lit(0).cast("long").alias("first"), F.col("quota").alias("count")
    )
    nodes = quotas.where(F.col("quota") > 0).agg(
        F.lit(0).alias("shard"),
        F.lit(n_shards).alias("width"),
        F.sort_array(F.collect_list(allocation)).alias("holdings"),
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
        nodes = _split_nodes(nodes, seed)
    return nodes.select("shard", F.inline("holdings"))


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    The population has ``total`` items, including ``successes`` successes. Probabilities are
    computed from the ratio between consecutive outcomes, and one outcome is selected with the
    Gumbel-max trick. By Hoeffding's bound, the skipped tails have probability below 1e-21.
    """
    mean = draws.cast("double") * successes / total
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    low = F.greatest(F.lit(0), draws + successes - total, F.floor(mean - max_deviation))
    high = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_best(acc: Column, outcome: Column) -> Column:
        score = acc["log_p"] - F.ln(-F.ln(uniform(seed, outcome)))
        ratio = ((successes - outcome) / (outcome + 1)) * (
            (draws - outcome) / (total - successes - draws + outcome + 1)
        )
        best = F.greatest(
            acc["best"], F.struct(score.alias("bid"), outcome.alias("outcome"))
        )
        return F.struct((acc["log_p"] + F.ln(ratio)).alias("log_p"), best.alias("best"))

    null_best = F.lit(None).cast("struct<bid: double, outcome: long>")
    initial = F.struct(F.lit(0.0).alias("log_p"), null_best.alias("best"))
    return F.aggregate(F.sequence(low, high), initial, update_best)["best"]["outcome"]


def _sample_multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of items drawn from each category using sequential conditional draws."""

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(drawn: Column) -> Column:
            return F.struct(
                (acc["total"] - count).alias("total"),
                (acc["draws"] - drawn).alias("draws"),
                F.array_append(acc["drawn"], drawn).alias("drawn"),
            )

        drawn = sample_hypergeometric(
            acc["total"], count, acc["draws"], F.xxhash64(seed, acc["total"])
        )
        # A single-element array binds the sample to a lambda variable so it is evaluated once.
        return F.transform(F.array(drawn), update_state)[0]

    empty_array = F.array().cast("array<long>")
    initial = F.struct(
        total.alias("total"), draws.alias("draws"), empty_array.alias("drawn")
    )
    return F.aggregate(counts, initial, sample_category)["drawn"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node's shard range in half. A single-shard node is kept as its own right child."""
    shard, width, total, half = (
        F.col(name) for name in ("shard", "width", "total", "half")
    )
    counts = F.col("holdings.count")
    left_total = F.call_function("div", total * half, width)
    left_counts = _sample_multivariate_hypergeometric(
        counts, total, left_total, F.xxhash64(F.lit(seed), shard, width)
    )

    def allocate_left(allocation: Column, left_count: Column) -> Column:
        return allocation.withField("count", left_count)

    def allocate_right(allocation: Column, left_count: Column) -> Column:
        remainder = allocation.withField("count", allocation["count"] - left_count)
        return remainder.withField("first", allocation["first"] + left_count)

    def build_child(start: Column, n_shards: Column, allocations: Column) -> Column:
        non_empty = F.filter(allocations, lambda allocation: allocation["count"] > 0)
        return F.struct(
            start.alias("shard"), n_shards.alias("width"), non_empty.alias("holdings")
        )

    children = F.array(
        build_child(shard, half, F.zip_with("holdings", "drawn", allocate_left)),
        build_child(
            shard + half, width - half, F.zip_with("holdings", "drawn", allocate_right)
        ),
    )
    return (
        nodes.withColumn("half", F.shiftright(width, 1))
        .withColumn(
            "total", F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
        )
        .withColumn("drawn", left_counts)
        .select(F.inline(children))
        .where(width > 0)
    )
