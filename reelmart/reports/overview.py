"""Reports across all dimensions: the row preview and the revenue cube."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.aggregates import total, weighted_mean
from reelmart.functions.dates import parse_iso_date
from reelmart.functions.keys import key_text
from reelmart.operators.ranking import top_k
from reelmart.star import with_metadata


def preview(rows: DataFrame, k: int = 20) -> DataFrame:
    """Return the first ``k`` rows by date and title, with a deterministic ``position``."""
    sort_order = map(F.asc_nulls_last, ("date", "title", "date_text"))
    return top_k(rows, k, *sort_order, name="position")


def build_preview_predicate(loads: DataFrame, k: int) -> Column:
    """Build a predicate on the raw date string that every preview row is guaranteed to satisfy.

    Each date has at least one row, so the first ``k`` rows fall on the first ``k`` valid dates.
    """
    valid_dates = (
        loads.select("date").distinct().where(parse_iso_date("date").isNotNull())
    )
    first_dates = valid_dates.orderBy("date").take(k)
    return (
        F.col("date") <= first_dates[-1][0]
        if first_dates and len(first_dates) == k
        else F.lit(True)
    )


def revenue_cube(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute a KPI cube over year, distributor and enrichment status; null keys mark subtotals.

    Daily rows are pre-aggregated per movie, so the metadata join and the cube's eight grouping sets
    process only a small fraction of the rows.
    """
    pre_aggregated = (
        rows.dropna(subset=["date", "distributor"])
        .groupBy("title", F.year("date").alias("year"), "distributor")
        .agg(
            F.count("*").alias("days"),
            F.sum("revenue").alias("takings"),
            F.sum(F.col("theaters").cast("double")).alias("theaters"),
            F.count("theaters").alias("theater_days"),
        )
    )
    return (
        with_metadata(pre_aggregated, metadata.select("title", "imdb_rating"))
        .cube("year", "distributor", "is_enriched")
        .agg(
            F.sum("days").alias("records"),
            total("takings").alias("revenue"),
            F.count_distinct(key_text("title")).alias("movies"),
            F.try_divide(F.sum("theaters"), F.sum("theater_days")).alias(
                "avg_theaters"
            ),
            weighted_mean("imdb_rating", "days").alias("avg_rating"),
        )
    )
