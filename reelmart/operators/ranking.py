"""Top-k, row numbering and ranking operators that never sort a large group in a single task."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName
from reelmart.functions.aggregates import percent
from reelmart.session import checkpoint

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33

# Minimum log-scale bands per doubling of a value. Sessions with more shuffle partitions use more.
_MIN_BANDS = 4
_QUANTILES = 400


def top_k(
    df: DataFrame, k: int, *order_by: ColumnOrName, name: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(name), "*")


def top_k_with_share(df: DataFrame, k: int, measure: str, label: str) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, each with its percentage of the top-k total."""
    top_df = top_k(df, k, F.desc(measure), label)
    return top_df.withColumn(
        "share_pct", percent(measure, F.sum(measure).over(Window.partitionBy()))
    )


def top_k_per_group(
    df: DataFrame, group_col: str, k: int, *order_by: ColumnOrName
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a ``rank`` column.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies
    the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", row_number).where(F.col("rank") <= k)


def _count_preceding_rows(window: WindowSpec) -> Column:
    running_total = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_total - F.col("_rows")


def with_position(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a consecutive, 1-based ``position`` column. ``order_by`` must be a unique key.

    Range partitions are sorted and numbered in parallel, then offset by the row counts of the
    preceding partitions. Range boundaries are sampled, so a checkpoint ensures that the numbering
    and the offsets use the same partitioning.
    """
    numbered_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_id", _ROW_INDEX_BITS))
    # One row per shuffle partition, regardless of data volume.
    offsets_df = (
        numbered_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"))
        .select(
            "_range", _count_preceding_rows(Window.orderBy("_range")).alias("_offset")
        )
    )
    position = F.col("_offset") + F.col("_id").bitwiseAND(2**_ROW_INDEX_BITS - 1) + 1
    return numbered_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, position.alias("position")
    )


def find_heavy_hitters(df: DataFrame, value_col: str) -> list[int]:
    """Return the values that occur in more than about 0.5% of rows (at most 200 values)."""
    probabilities = F.expr(
        f"array({', '.join(f'{step / _QUANTILES}D' for step in range(_QUANTILES + 1))})"
    )
    quantiles = (
        df.agg(F.percentile_approx(value_col, probabilities, 10 * _QUANTILES)).first()[
            0
        ]
        or []
    )
    return sorted({low for low, high in pairwise(quantiles) if low == high})


def with_rank(
    df: DataFrame,
    group_col: str,
    value_col: str,
    salt_by: str,
    hot_values: Sequence[int],
) -> DataFrame:
    """Add each row's ``rank`` in its group: 1 plus the number of rows with a higher integer value.

    Rows are ranked within narrow value bands and offset by the row counts of the higher bands, so
    no window partition holds a whole group. Each of ``hot_values`` (see ``find_heavy_hitters``)
    gets its own band, whose rows need no sorting and are salted by ``salt_by``. ``hot_values``
    affects only partition balance, never the ranks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.col(value_col)
    magnitude = F.floor(
        F.log2(F.abs(value.cast("double")) + 1) * max(_MIN_BANDS, num_partitions // 50)
    )
    increments = (
        (value > hot).cast("int") + (value >= hot).cast("int") for hot in hot_values
    )
    sub_band = (
        F.aggregate(F.array(F.lit(0), *increments), F.lit(0), lambda acc, x: acc + x)
        if hot_values
        else 0
    )
    band = (
        F.signum(value).cast("long") * magnitude * (2 * len(hot_values) + 1) + sub_band
    )
    salt = F.when(
        value.isin(hot_values), F.pmod(F.xxhash64(salt_by), F.lit(num_partitions))
    ).otherwise(0)
    banded_df = df.withColumns({"_band": band, "_salt": salt})
    partition_cols = [group_col, "_band", "_salt"]

    band_window = Window.partitionBy(group_col).orderBy(F.desc("_band"))
    rank_offset = F.sum("count").over(
        band_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        banded_df.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, rank_offset.alias("_above"))
    )
    local_rank = F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(value.desc())
    )
    # An inner join would push null filters into only one branch and prevent exchange reuse.
    ranked_df = banded_df.withColumn("_within", local_rank).join(
        offsets_df, partition_cols, "left"
    )
    return ranked_df.select(
        *df.columns, (F.coalesce("_above", F.lit(0)) + F.col("_within")).alias("rank")
    )
