"""Add expensive columns without re-evaluation caused by predicate pushdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference, which multiplies the cost of parsing. Filters on generator output are not pushed down.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))
