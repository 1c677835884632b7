"""Build warehouse tables from an export by running their jobs, and return the stored results."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.jobs.dashboard import PANELS, Dashboard
from reelmart.jobs.serving import CHARTS, serve_report
from reelmart.jobs.warehouse import PUBLISHED, Warehouse
from reelmart.jobs.withdrawals import create_empty_changes
from reelmart.plans.export import JANUARY_1_2024, JANUARY_1_2025, JULY_1_2025, Export
from reelmart.reports.selection import Selection
from reelmart.schemas import METADATA_LOADS, REVENUE_KEY, INGESTION_TIME
from reelmart.star import FACT_COLUMNS

_LARGEST_DISTRIBUTOR = "Quillmarrow Pictures"
_YEAR_2024 = Selection(first_day=date(2024, 1, 1), last_day=date(2024, 12, 31))
_EARLY_2025 = Selection(first_day=date(2025, 1, 1), last_day=date(2025, 6, 30))

DRAMA_IN_2024 = replace(_YEAR_2024, genre="drama")
ONE_DISTRIBUTOR_IN_2024 = replace(_YEAR_2024, distributor=_LARGEST_DISTRIBUTOR)

# Report names by selection, simulating a dashboard session that opens every report once.
REPORT_REQUESTS = {
    Selection(genre="music"): ("daily_revenue", "monthly_revenue", "weekday_revenue"),
    Selection(distributor=_LARGEST_DISTRIBUTOR): (
        "top_genres_by_revenue",
        "top_genres_by_rating",
        "genre_distribution",
    ),
    Selection(enriched_only=True): (
        "top_distributors_by_revenue",
        "top_distributors_by_movies",
        "distributor_market_share",
    ),
    _EARLY_2025: (
        "top_movies_by_revenue",
        "top_movies_by_rating",
        "revenue_vs_rating",
        "enrichment_coverage",
    ),
    replace(
        _EARLY_2025, enriched_only=True, distributor=_LARGEST_DISTRIBUTOR, genre="music"
    ): ("kpi_summary",),
}


def _backfill(warehouse: Warehouse, job_id: str, split_at: int) -> DataFrame:
    warehouse.with_settings(job_id, up_to=split_at).run(job_id)
    warehouse.run(job_id)
    return warehouse.read(job_id)


def _build_gold(warehouse: Warehouse) -> Warehouse:
    warehouse.run(*PUBLISHED)
    return warehouse


def bronze_metadata(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Look up titles without metadata and ingest the matches as a single timestamped load."""
    warehouse = Export(spark, data_dir).warehouse(root)
    warehouse.run("bronze_metadata")
    return warehouse.read("bronze_metadata").select(
        "requested_title", *METADATA_LOADS.names
    )


def silver_revenues(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split_at: int = JANUARY_1_2025,
) -> DataFrame:
    """Backfill to ``split_at``, run incrementally, and return the latest row per date and title."""
    return _backfill(
        Export(spark, data_dir).warehouse(root), "silver_revenues", split_at
    )


def silver_metadata(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split_at: int = JANUARY_1_2025,
) -> DataFrame:
    """Backfill to ``split_at``, run incrementally, and return the latest metadata per title."""
    return _backfill(
        Export(spark, data_dir).warehouse(root), "silver_metadata", split_at
    )


def fact_revenues(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the fact table from silver, with hashed surrogate keys."""
    warehouse = Export(spark, data_dir).warehouse(root)
    warehouse.run("silver_revenues", "fact_revenues")
    return warehouse.read("fact_revenues").select(*FACT_COLUMNS)


def dim_movies(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the movie dimension: every revenue title, with its latest metadata if available."""
    warehouse = Export(spark, data_dir).warehouse(root)
    warehouse.run("silver_revenues", "silver_metadata", "dim_movies")
    return warehouse.read("dim_movies")


def dim_distributor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the distributor dimension from silver."""
    warehouse = Export(spark, data_dir).warehouse(root)
    warehouse.run("silver_revenues", "dim_distributor")
    return warehouse.read("dim_distributor")


def lookup_to_dim_movies(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Seed bronze with the export's metadata, then propagate new lookups to the movie dimension."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse(root)
    warehouse.table("bronze_metadata").append_files(
        export.with_receipts("metadata_loads")
    )
    bronze_target = warehouse.jobs["bronze_metadata"]["target"]
    warehouse = warehouse.with_settings("bronze_metadata", also_known=[])
    warehouse = warehouse.with_settings("silver_metadata", source=bronze_target)
    warehouse.run("silver_metadata")
    warehouse.run("silver_revenues", "bronze_metadata", "silver_metadata", "dim_movies")
    return warehouse.read("dim_movies")


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[int | None] = (JANUARY_1_2024, JANUARY_1_2025, None, None),
) -> DataFrame:
    """Refresh silver and gold per cutoff; return the totals a plain Parquet reader sees each time.

    Each refresh processes the new loads ingested before its cutoff, or all of them if it is None.
    """
    warehouse = Export(spark, data_dir).warehouse(root)
    refresh_totals = []
    for refresh_no, cutoff in enumerate(cutoffs, 1):
        up_to = None if cutoff is None else cutoff - 1
        bounded_warehouse = warehouse.with_settings("silver_revenues", up_to=up_to)
        totals = bounded_warehouse.with_settings(
            "silver_metadata", up_to=up_to
        ).publish()
        refresh_totals.append(totals.select(F.lit(refresh_no).alias("refresh_no"), "*"))
    return reduce(DataFrame.union, refresh_totals)


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    before: int = JULY_1_2025,
) -> DataFrame:
    """Build the warehouse, roll back the last revenue load before a timestamp; return the changes.

    Each key whose current row came from that load is restored from another load, or removed.
    """
    export = Export(spark, data_dir)
    warehouse = _build_gold(export.warehouse(root))
    loads = export.table("revenue_loads")
    ingestion_time = (
        loads.where(F.col(INGESTION_TIME) < before)
        .agg(F.max(INGESTION_TIME))
        .first()[0]
    )
    changes = (
        create_empty_changes(loads, REVENUE_KEY)
        if ingestion_time is None
        else warehouse.withdraw(ingestion_time)
    )
    return changes.select(
        *REVENUE_KEY,
        "action",
        "withdrawn_revenue",
        "id",
        "revenue",
        "theaters",
        "distributor",
        INGESTION_TIME,
    )


def star_join(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Join the three stored gold tables into the wide view and return its main columns."""
    wide_view = _build_gold(Export(spark, data_dir).warehouse(root)).star().wide(strict)
    return wide_view.select(
        "date_text",
        "title",
        "distributor",
        "revenue",
        "theaters",
        "date",
        "year",
        "month",
        "month_name",
        "day_of_week",
        "release_year",
        "genre",
        "imdb_rating",
        "is_enriched",
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    selection: Selection = DRAMA_IN_2024,
) -> DataFrame:
    """Materialize every dashboard report for one selection and return the chart data points."""
    warehouse = _build_gold(Export(spark, data_dir).warehouse(root))
    dashboard = Dashboard(spark, f"{warehouse.root}/dashboard")
    dashboard.refresh(warehouse.star(), selection)
    return dashboard.points()


def dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    selection: Selection = ONE_DISTRIBUTOR_IN_2024,
) -> DataFrame:
    """Materialize quality metrics, filter options, top movies and sample rows; return the cells."""
    warehouse = _build_gold(Export(spark, data_dir).warehouse(root))
    dashboard = Dashboard(spark, f"{warehouse.root}/panels")
    dashboard.refresh(warehouse.star(), selection, PANELS)
    return dashboard.cells()


def report_from_gold(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    requests: Mapping[Selection, Sequence[str]] = REPORT_REQUESTS,
) -> DataFrame:
    """Build gold, serve the reports requested for each selection, and return their data points."""
    gold_path = f"{_build_gold(Export(spark, data_dir).warehouse(root)).root}/gold"
    report_points = (
        CHARTS[name].points(serve_report(spark, gold_path, name, selection))
        for selection, report_names in requests.items()
        for name in report_names
    )
    return reduce(DataFrame.union, report_points)
