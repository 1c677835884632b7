"""Dashboard job: compute the charts and panels for one selection and publish them together."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from reelmart.jobs.serving import CHARTS
from reelmart.operators.ranking import with_position
from reelmart.quality.gold import data_quality_report
from reelmart.reports import movies, overview, trends
from reelmart.reports.selection import Selection, filter_cascade, filter_options
from reelmart.session import cached, checkpoint, map_concurrently
from reelmart.sources.swap import SwappedFolder
from reelmart.star import Star

# Reports displayed as tables or lists rather than charts.
PANELS = (
    "data_quality_report",
    "filter_options",
    "sample_rows",
    "top_movies_by_revenue",
    "top_movies_by_rating",
)
REPORTS = tuple(dict.fromkeys([*CHARTS, *PANELS, "filter_cascade"]))

_DAILY_COLUMNS = ("date", "title", "distributor", "revenue", "theaters")
_ATTRIBUTES = ("genre", "imdb_rating", "is_enriched")

_REPORT_FORMATTERS = {
    "kpi_summary": movies.kpi_texts,
    "top_movies_by_revenue": movies.with_texts,
    "top_movies_by_rating": movies.with_texts,
}
_DISPLAY_COLUMNS = {"revenue": "revenue_text", "avg_theaters": "theaters_text"}


class Dashboard:
    """A directory with one plain Parquet table per report, fully replaced on each refresh."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = SwappedFolder(spark, path)

    def refresh(
        self,
        star: Star,
        selection: Selection = Selection(),
        names: Collection[str] = REPORTS,
    ) -> None:
        """Write the named reports (all by default) from a single snapshot of the gold tables."""
        reports = _build_reports(star.wide(), selection, names)
        staging_path = self._folder.stage()
        map_concurrently(
            self.spark,
            lambda name: reports[name].write.parquet(f"{staging_path}/{name}"),
            reports,
        )
        schemas = {name: report.schema.jsonValue() for name, report in reports.items()}
        self._folder.replace(
            staging_path, {"schemas": schemas, "selection": repr(selection)}
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return the reports from the latest refresh with all their columns, keyed by name."""
        schemas = self._folder.description().get("schemas")
        if not schemas:
            raise FileNotFoundError(f"no dashboard at {self._folder.root}")
        (root,), _ = self._folder.locations()
        return {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{root}/{name}"
            )
            for name, schema in schemas.items()
        }

    def points(self) -> DataFrame:
        """Return the data points of all charts as ``(report, label, value)`` rows."""
        reports = self.reports()
        return reduce(
            DataFrame.union, (CHARTS[name].points(reports[name]) for name in CHARTS)
        )

    def cells(self) -> DataFrame:
        """Return the panels as ``(panel, position, field, value_number, value_text)`` rows.

        Nulls are included. A cell holds a number or a string, and both only when a number has
        formatted display text.
        """
        reports = self.reports()
        panels = (
            (_choice_cells if name == "filter_options" else _table_cells)(
                reports[name]
            ).select(F.lit(name).alias("panel"), "*")
            for name in PANELS
        )
        return reduce(DataFrame.union, panels)


def _build_reports(
    wide_df: DataFrame, selection: Selection, names: Collection[str]
) -> dict[str, DataFrame]:
    """Build the named reports with one scan of the selected rows and at most one full scan.

    Rows are pre-aggregated at a few grains, and each report is derived from one of the aggregates.
    """
    report_specs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
        name: (chart.grain, chart.draw) for name, chart in CHARTS.items()
    }
    for report in (filter_cascade, filter_options, data_quality_report):
        report_specs[report.__name__] = "cells", partial(report, selection=selection)
    report_specs["sample_rows"] = "first_rows", lambda df: df.drop("date_text", "genre")

    selected_df = wide_df.where(selection.condition()).select(
        "date_text", *_DAILY_COLUMNS, *_ATTRIBUTES
    )
    with cached(selected_df) as cached_df:
        aggregates = {
            "days": trends.daily_revenue(cached_df),
            "movies": movies.movie_totals(cached_df, *_ATTRIBUTES),
            "releases": cached_df.groupBy("title", "distributor").agg(
                F.sum("revenue").alias("revenue")
            ),
            "first_rows": overview.preview(cached_df),
            "cells": selection.summed(wide_df, "genre", "is_enriched"),
        }
        required_grains = sorted({report_specs[name][0] for name in names})
        checkpoints = map_concurrently(
            wide_df.sparkSession, checkpoint, map(aggregates.get, required_grains)
        )

    checkpoints_by_grain = dict(zip(required_grains, checkpoints))
    reports = {}
    for name in names:
        grain, build_report = report_specs[name]
        report = build_report(checkpoints_by_grain[grain])
        reports[name] = (
            _REPORT_FORMATTERS[name](report) if name in _REPORT_FORMATTERS else report
        )
    return reports


def _table_cells(report: DataFrame) -> DataFrame:
    """Unpivot a report to one row per cell. Position is the rank, or 1 for a single-row report."""

    def build_cell(field: StructField) -> Column:
        value, null_value = F.col(field.name), F.lit(None)
        number, text = (
            (value, null_value) if _is_numeric(field) else (null_value, value)
        )
        if _DISPLAY_COLUMNS.get(field.name) in report.columns:
            text = F.col(_DISPLAY_COLUMNS[field.name])
        return F.struct(*_build_cell_columns(F.lit(field.name), number, text))

    position_cols = [name for name in ("position", "rank") if name in report.columns]
    value_fields = (
        field
        for field in report.schema
        if field.name not in (*position_cols, *_DISPLAY_COLUMNS.values())
    )
    position = F.coalesce(*position_cols, F.lit(1)).alias("position")
    return report.select(position, F.inline(F.array(*map(build_cell, value_fields))))


def _choice_cells(options: DataFrame) -> DataFrame:
    """Build one cell per filter option, numbered within its kind without a single-task sort."""
    numbered_df = with_position(options, "kind", "value")
    # Safe to broadcast: there are only four kinds of filter option.
    offsets_df = F.broadcast(
        numbered_df.groupBy("kind").agg(F.min("position").alias("start"))
    )
    position = (F.col("position") - F.col("start") + 1).cast("int").alias("position")
    cell_cols = _build_cell_columns(F.col("kind"), F.lit(None), F.col("value"))
    return numbered_df.join(offsets_df, "kind").select(position, *cell_cols)


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _build_cell_columns(field: Column, number: Column, text: Column) -> list[Column]:
    return [
        field.alias("field"),
        number.cast("double").alias("value_number"),
        text.cast("string").alias("value_text"),
    ]
