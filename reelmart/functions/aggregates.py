"""Aggregate expressions with the null handling shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName, as_column


def total(values: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def count_nulls(values: ColumnOrName) -> Column:
    """Count nulls. Empty strings and placeholders such as ``-`` are not treated as null."""
    return F.count_if(F.isnull(values))


def weighted_mean(values: ColumnOrName, weights: ColumnOrName) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    values = as_column(values)
    weights = as_column(weights)
    return F.try_divide(
        F.sum(values * weights), F.sum(F.when(values.isNotNull(), weights))
    )


def first_non_null(values: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the first non-null value by ``order_by`` (nulls last); break ties by lowest value."""
    values = as_column(values)
    order_by = as_column(order_by)
    sort_key = F.struct(order_by.isNull(), order_by, values.alias("value"))
    return F.min(F.when(values.isNotNull(), sort_key))["value"]


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def distinct_sketch(values: ColumnOrName) -> Column:
    """Build a HyperLogLog sketch of the non-null values (at most 16 KB, 0.8% standard error).

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(values), F.xxhash64(values)), 14)
