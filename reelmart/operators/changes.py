"""Change detection between consecutive versions of a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_changed_versions(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep each key's first version and every version in which ``tracked_cols`` changed.

    Adds a ``previous`` struct with the preceding version's timestamp and tracked values, or null
    for the first version. Comparisons are null-safe. ``df`` must have one row per key and
    timestamp, which bounds each key's window by the number of loads.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    previous_values = F.struct(
        *(F.col("previous")[name].alias(name) for name in tracked_cols)
    )
    return df.withColumn(
        "previous", F.lag(F.struct(time_col, *tracked_cols)).over(window)
    ).where(F.isnull("previous") | ~previous_values.eqNullSafe(F.struct(*tracked_cols)))
