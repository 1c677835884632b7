"""Deterministic row deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.aggregates import total


def _names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def get_precedence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_cols: Sequence[str],
) -> list[str]:
    """Return the columns used to rank rows with the same key, in order of precedence.

    Ties in ``order_by`` are broken by the remaining columns in schema order. Columns ranked after
    all of ``output_cols`` cannot affect the output, so they are pruned and never read.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    return sort_cols[
        : max((sort_cols.index(name) + 1 for name in output_cols), default=0)
    ]


def deduplicate_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str],
    *,
    ascending: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each key's row with the highest ``order_by`` values, or the lowest if ``ascending``.

    Key comparison is null-safe. Ties are broken by the remaining columns in schema order,
    descending, and nulls always sort last, so the result is independent of partitioning and input
    order. ``columns`` limits the output to the keys and those columns.

    Spark plans the rank filter as a window group limit on both sides of the shuffle, so every map
    task emits at most one row per key, even for hot keys.
    """
    keys, order_by = _names(keys), _names(order_by)
    output_cols = df.columns if columns is None else [*keys, *columns]
    sort_cols = get_precedence_columns(
        df, keys, order_by, [name for name in output_cols if name not in keys]
    )
    if not sort_cols:
        return df.select(*output_cols).distinct()
    sort_exprs = [
        (
            F.asc_nulls_last(name)
            if ascending and name in order_by
            else F.desc_nulls_last(name)
        )
        for name in sort_cols
    ]
    if len(keys) > 1:
        # Spark's sort resolves most comparisons on an eight-byte prefix of the first column, where
        # a hash is far more selective than a date. A single key is left unhashed so that a
        # downstream join on it can reuse the shuffle.
        df = df.withColumn("_key_hash", F.xxhash64(*keys))
        keys = ["_key_hash", *keys]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs))
    return df.withColumn("_place", row_number).where("_place = 1").select(*output_cols)


def dedup_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the row counts before and after deduplicating by key."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
        .agg(total("_copies").alias("rows_before"), F.count("*").alias("rows_after"))
        .withColumn("removed", F.col("rows_before") - F.col("rows_after"))
    )
