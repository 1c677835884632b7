"""Helpers for staging intermediate results between the phases of an operator."""

from pyspark.sql import DataFrame

from reelmart.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from reelmart.session import (
    checkpoint,
    create_empty_df,
    clone_session,
    checkpoint_with_size_stats,
)

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "3500k",
    # An isolated session would start its own Python workers instead of reusing idle ones.
    "spark.sql.artifact.isolation.enabled": "false",
}


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files.

    Spark would otherwise keep those files until the next garbage collection, so a job would need
    enough disk space for all of its phases at once.
    """
    df = rows.select("*")
    checkpointed = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def prepare_lookup_table(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow lookup table before joining it to the texts.

    The table is broadcast if it has at most ``max_rows`` rows, which avoids shuffling the texts.
    """
    return broadcast_if_small(checkpoint_with_size_stats(settle(rows)), max_rows)


def with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    """Return ``docs`` in a cloned session that limits Arrow batches to a few megabytes.

    With long texts, Spark's default batch size leaves executors holding hundreds of megabytes of
    off-heap memory, which accumulates across chained operators. The caller's session is unchanged.
    """
    return create_empty_df(
        clone_session(docs.sparkSession, _SMALL_BATCH_CONF), docs.schema
    ).union(docs)
