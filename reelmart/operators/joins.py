"""Join helpers for broadcasting, Bloom filtering and handling key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    Triggers a count. ``df`` should be checkpointed and have narrow, fixed-width rows.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], words: int = 1 << 19
) -> DataFrame:
    """Keep rows whose ``keys`` may occur in ``keys_df``, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of at most ``words`` 64-bit words. It has no false
    negatives, but false positives increase with the number of keys, so an exact join must follow.
    Matching is null-safe, and the key types must be the same on both sides.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    word_idx = F.pmod(key_hash, F.lit(words))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 50)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_idx == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup just aggregated to one row per ``key``, splitting hot keys across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle. A side aggregated on
    the join key needs no further shuffle, which would leave a hot key in a single task. Adding the
    key's hash to the join keys forces a shuffle of that side without changing the result.
    """
    df, lookup_df = (
        side.withColumn("_key_hash", F.xxhash64(key)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, ["_key_hash", key], how).drop("_key_hash")
