"""Sketch-based approximations of metrics that need a large shuffle to compute exactly."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.aggregates import distinct_sketch
from reelmart.functions.dates import parse_iso_date

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def daily_movie_sketches(loads_df: DataFrame) -> DataFrame:
    """Build an HLL sketch of titles per valid date. Bronze input needs no deduplication."""
    titles_df = loads_df.select(parse_iso_date("date").alias("date"), "title").dropna()
    return titles_df.groupBy("date").agg(distinct_sketch("title").alias("titles"))


def _estimate_distinct_movies() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("approx_movies")


def movies_between(
    sketches_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with the approximate distinct movie count for an inclusive date range."""
    return sketches_df.where(F.col("date").between(first_day, last_day)).agg(
        _estimate_distinct_movies()
    )


def movies_per_period(sketches_df: DataFrame) -> DataFrame:
    """Return approximate distinct movie counts per month, per year and overall (``all``)."""
    date_str = F.col("date").cast("string")
    periods = F.explode(F.array(date_str.substr(1, 7), date_str.substr(1, 4)))
    per_period_df = (
        sketches_df.withColumn("period", periods)
        .groupBy("period")
        .agg(_estimate_distinct_movies())
    )
    return per_period_df.unionByName(
        sketches_df.agg(F.lit("all").alias("period"), _estimate_distinct_movies())
    )


def revenue_quantiles(
    df: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return approximate quantiles of daily movie revenue for each distributor."""
    estimates = F.percentile_approx(
        "revenue", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        df.dropna(subset=["distributor", "revenue"])
        .groupBy("distributor")
        .agg(F.count("*").alias("records"), estimates.alias("estimates"))
        .select("distributor", "records", *quantile_cols)
    )
