"""Completeness, referential integrity and reconciliation checks for the gold tables."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.aggregates import percent, total
from reelmart.functions.numbers import parse_grouped_integer
from reelmart.operators.joins import skew_aware_join
from reelmart.reports.selection import Selection

_NULLABLE_COLUMNS = ("revenue", "theaters", "distributor")


def data_quality_report(cells: DataFrame, selection: Selection) -> DataFrame:
    """Return one row with the three gold tables' row counts and the selection's completeness.

    Each dimension has one row per distinct value in the pre-aggregated ``cells``, including null.
    """
    is_selected = selection.condition()
    records = F.col("records")
    null_count_columns = [f"missing_{name}" for name in _NULLABLE_COLUMNS]
    count_exprs = {
        "fact_rows": records,
        "records": F.when(is_selected, records),
        "enriched_records": F.when(is_selected, records * F.col("is_enriched")),
        **{name: F.when(is_selected, F.col(name)) for name in null_count_columns},
    }
    enrichment_pct = F.coalesce(percent("enriched_records", "records"), F.lit(0.0))
    return cells.agg(
        F.count_distinct(F.struct("title")).alias("movie_rows"),
        F.count_distinct(F.struct("distributor")).alias("distributor_rows"),
        *(total(expr).alias(name) for name, expr in count_exprs.items()),
    ).select(
        "fact_rows",
        "movie_rows",
        "distributor_rows",
        "records",
        "enriched_records",
        enrichment_pct.alias("enrichment_pct"),
        *null_count_columns,
    )


def join_audit(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str = "_sk_movie",
    weight: str | None = None,
) -> DataFrame:
    """Count fact rows with (``both``) and without (``left_only``) a matching dimension row.

    The audited join is a left join, so ``right_only`` is always 0. For pre-aggregated facts,
    ``weight`` names the column holding the number of facts that each row represents.
    """
    dimension_keys = (
        dimension.select(join_key).distinct().withColumn("found", F.lit(True))
    )
    return (
        facts.groupBy(join_key)
        .agg(F.sum(weight or F.lit(1)).alias("facts"))
        .join(dimension_keys, join_key, "left")
        .agg(
            total(F.when(F.isnotnull("found"), F.col("facts"))).alias("both"),
            total(F.when(F.isnull("found"), F.col("facts"))).alias("left_only"),
            F.lit(0).cast("bigint").alias("right_only"),
        )
        .unpivot([], None, "tag", "records")
    )


def orphan_facts(
    facts: DataFrame, dimension: DataFrame, join_key: str = "_sk_movie"
) -> DataFrame:
    """Return the ``facts`` (full rows or distinct keys) that have no matching dimension row."""
    dimension_keys = dimension.select(join_key).distinct()
    return skew_aware_join(facts, dimension_keys, join_key, "left_anti").select(
        *facts.columns
    )


def gross_reconciliation(movies: DataFrame) -> DataFrame:
    """Reconcile each movie's summed daily revenue with the metadata service's lifetime gross."""
    reported_gross = F.col("reported_gross")
    return (
        movies.select(
            "title",
            "revenue",
            parse_grouped_integer("box_office", "$").alias("reported_gross"),
        )
        .where(reported_gross > 0)
        .withColumn("difference", reported_gross - F.col("revenue"))
        .withColumn("covered_pct", percent("revenue", reported_gross))
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row count, distinct titles and revenue per table for cross-layer reconciliation."""
    return _totals(
        tables, titles=(F.count_distinct, "title"), revenue=(total, "revenue")
    )


def published_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row count, revenue and enriched rows per table to detect leftover duplicates."""
    return _totals(tables, revenue=(total, "revenue"), enriched=(total, "is_enriched"))


def _totals(
    tables: Mapping[str, DataFrame], **metrics: tuple[Callable[[str], Column], str]
) -> DataFrame:
    """Compute each table's row count and metrics. A metric is null if its column is missing."""
    null_metric = F.lit(None).cast("bigint")
    totals = [
        df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            *(
                (agg_func(column) if column in df.columns else null_metric).alias(name)
                for name, (agg_func, column) in metrics.items()
            ),
        )
        for table_name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, totals)
