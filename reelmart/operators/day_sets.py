"""Distinct dates per key, encoded as 64-day bitmasks to reduce shuffle size.

A plain distinct would shuffle one row per key and day, then shuffle them all again to group by key.
Dates tend to be consecutive, so there are far fewer bitmasks than dates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import parse_iso_date


def build_day_bitmasks(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Aggregate a day bitmask (``mask``) and row count (``rows``) per key and 64-day ``block``.

    Each invalid date string gets a null block and its own one-bit mask, keyed by ``invalid_text``.
    """
    block = F.shiftright("day", 6).alias("block")
    invalid_text = F.when(F.isnull("day"), F.col(date_col)).alias("invalid_text")
    mask = F.expr("bit_or(shiftleft(1L, coalesce(day & 63, 0)))")
    return (
        df.select(*keys, date_col, F.unix_date(parse_iso_date(date_col)).alias("day"))
        .groupBy(*keys, block, invalid_text)
        .agg(mask.alias("mask"), F.count("*").alias("rows"))
    )


def count_distinct_dates(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Count distinct date strings per key as ``records``, including null and invalid values."""
    masks_df = build_day_bitmasks(df, [key], date_col)
    return masks_df.groupBy(key).agg(F.sum(F.bit_count("mask")).alias("records"))


def get_distinct_valid_dates(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return each key's distinct valid ``date`` values, partitioned by key for window functions."""
    return (
        build_day_bitmasks(df, [key], date_col)
        .repartition(key)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where("block IS NOT NULL AND getbit(mask, bit) = 1")
        .select(key, F.expr("date_from_unix_date(block * 64 + bit) AS date"))
    )
