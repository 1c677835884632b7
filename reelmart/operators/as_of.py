"""Point-in-time (as-of) joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    df: DataFrame, states_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left-join each row to its key's latest state at or before the row's timestamp.

    All values, including nulls, come from the same state row. Null keys and timestamps never match.
    Both sides are unioned into one window per key, so the work is linear and avoids a range join.
    Deduplicate each side by key and timestamp first, so that the window size is bounded by the
    number of distinct timestamps.
    """
    state_cols = [name for name in states_df.columns if name not in (key, time_col)]
    changes_df = states_df.dropna(subset=[key, time_col]).select(
        key, time_col, F.struct(*state_cols).alias("_change")
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(time_col, F.isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(changes_df, allowMissingColumns=True)
        .withColumn("_state", F.last("_change", ignorenulls=True).over(running_window))
        .where(F.isnull("_change"))
        .select(*df.columns, "_state.*")
    )
