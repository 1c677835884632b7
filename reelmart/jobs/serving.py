"""Define the dashboard charts and serve them individually from the gold tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.keys import hash_key
from reelmart.reports import distributors, genres, movies, trends
from reelmart.reports.selection import Selection
from reelmart.sources.stored import StoredTable
from reelmart.star import GOLD_TABLES, Star, with_dates, with_distributor, with_movie

_MOVIE_KEY = ("_sk_movie", "_has_title")
_DISTRIBUTOR_KEY = ("_sk_distributor", "_has_distributor")
_KPIS = (
    "total_revenue",
    "unique_movies",
    "avg_theaters",
    "avg_rating",
    "enrichment_pct",
)


@dataclass(frozen=True)
class Chart:
    """A chart definition: its report function, input aggregation ``grain`` and axis columns.

    The KPI summary has no axes. ``shows_distributor`` marks a movie-grain chart that needs
    distributor names.
    """

    draw: Callable[[DataFrame], DataFrame]
    grain: str
    axes: tuple[str, str] | None = None
    shows_distributor: bool = False

    def points(self, report: DataFrame) -> DataFrame:
        """Return the report's chart data points as ``(report, label, value)`` rows."""
        if self.axes:
            label_col, value_col = self.axes
            points_df = report.selectExpr(
                f"string({label_col}) AS label", f"double({value_col}) AS value"
            )
        else:
            points_df = report.unpivot([], list(_KPIS), "label", "value")
        return points_df.select(F.lit(self.draw.__name__).alias("report"), "*")


CHARTS = {
    chart.draw.__name__: chart
    for chart in (
        Chart(movies.kpi_summary, "movies"),
        Chart(trends.daily_revenue, "days", ("date", "revenue")),
        Chart(trends.monthly_revenue, "days", ("period", "revenue")),
        Chart(trends.weekday_revenue, "days", ("day_of_week", "revenue")),
        Chart(genres.top_genres_by_revenue, "movies", ("genre", "revenue")),
        Chart(genres.top_genres_by_rating, "movies", ("genre", "avg_rating")),
        Chart(genres.genre_distribution, "movies", ("genre", "share_pct")),
        Chart(
            distributors.top_distributors_by_revenue,
            "releases",
            ("distributor", "revenue"),
        ),
        Chart(
            distributors.top_distributors_by_movies,
            "releases",
            ("distributor", "movies"),
        ),
        Chart(
            distributors.distributor_market_share,
            "releases",
            ("distributor", "share_pct"),
        ),
        Chart(
            movies.top_movies_by_revenue,
            "movies",
            ("title", "revenue"),
            shows_distributor=True,
        ),
        Chart(movies.top_movies_by_rating, "movies", ("title", "imdb_rating")),
        Chart(movies.revenue_vs_rating, "movies", ("title", "revenue")),
        Chart(movies.enrichment_coverage, "movies", ("label", "records")),
    )
}


def serve_report(
    spark: SparkSession, gold_path: str, name: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute one of the ``CHARTS``, with all its columns, from the three tables in ``gold_path``.

    Reads no other data and writes nothing. Raises if a table is missing or the name is unknown.
    """
    if name not in CHARTS:
        raise ValueError(f"no report {name!r}; known are {list(CHARTS)}")
    star = Star(
        *(StoredTable(spark, f"{gold_path}/{table}").read() for table in GOLD_TABLES)
    )
    return CHARTS[name].draw(_aggregate_facts(star, CHARTS[name], selection))


def _aggregate_facts(star: Star, chart: Chart, selection: Selection) -> DataFrame:
    """Return the selected facts for the chart's grain, joining only the required dimensions.

    Facts are aggregated by key before the movie join to avoid skew from a dominant title. The daily
    grain can't be pre-aggregated this way, so it is joined to movies only to apply a movie filter.
    """
    conditions = selection.conditions()
    facts_df = _filter_facts(star, selection)
    movie_filter = conditions["enriched"] & conditions["genre"]
    if chart.grain == "days":
        return (
            with_movie(facts_df, star.movies).where(movie_filter)
            if selection.by_movie
            else facts_df
        )
    if chart.grain == "releases":
        totals_df = facts_df.groupBy(*_MOVIE_KEY, *_DISTRIBUTOR_KEY).agg(
            F.sum("revenue").alias("revenue")
        )
        totals_df = with_distributor(totals_df, star.distributors)
    else:
        input_df = (
            with_distributor(facts_df, star.distributors)
            if chart.shows_distributor
            else facts_df
        )
        totals_df = movies.movie_totals(input_df, by=_MOVIE_KEY)
    return with_movie(totals_df, star.movies).where(movie_filter)


def _filter_facts(star: Star, selection: Selection) -> DataFrame:
    """Filter facts by date range and distributor. Both predicates push down to the Parquet scan.

    A distributor's surrogate key is the hash of its name, so filtering on it needs no join.
    """
    facts_df = with_dates(star.facts).where(selection.conditions()["date_range"])
    if selection.distributor is None:
        return facts_df
    key, has_distributor = map(F.col, _DISTRIBUTOR_KEY)
    return facts_df.where(
        has_distributor & (key == hash_key(F.lit(selection.distributor)))
    )
