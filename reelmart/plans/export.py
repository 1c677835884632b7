"""Read access to the tables of an export."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.jobs.settings import RUN_LOG, load_settings
from reelmart.jobs.warehouse import Warehouse
from reelmart.jobs.withdrawals import Withdrawals
from reelmart.operators.day_sets import count_distinct_dates, get_distinct_valid_dates
from reelmart.operators.dedup import deduplicate_by_key
from reelmart.reports.movies import movie_totals
from reelmart.reports.selection import Selection
from reelmart.session import scratch_path
from reelmart.sources.loads import RECEIPT
from reelmart.sources.paths import StoragePath
from reelmart.star import with_dates, with_distributor, with_metadata, with_movie

TABLES = {
    "revenue_loads": schemas.REVENUE_LOADS,
    "revenue_feed": schemas.FEED_LINES,
    "revenue_corrections": schemas.REVENUE_CORRECTIONS,
    "metadata_loads": schemas.METADATA_LOADS,
    "lookup_responses": schemas.LOOKUP_RESPONSES,
    "job_runs": schemas.JOB_RUNS,
}

_WAREHOUSE_PATHS = {
    "revenue_loads": "bronze/revenues",
    "metadata_loads": "bronze/metadata",
    "lookup_responses": "lookup_responses",
}

# Default timestamps for the queries, as epoch seconds at midnight UTC.
JANUARY_1_2024 = 1_704_067_200
JANUARY_1_2025 = 1_735_689_600
JULY_1_2025 = 1_751_328_000
OCTOBER_1_2025 = 1_759_276_800
JANUARY_31_2026 = 1_769_817_600

LAYERS = ("bronze", "silver", "gold")


class Scope(TypedDict, total=False):
    """Keyword arguments accepted by every report; see ``Export``."""

    selection: Selection
    layer: str | None


@dataclass(frozen=True)
class Export:
    """Reader for a directory of raw tables. Only the requested columns are read.

    Current rows are filtered by ``selection`` and read from ``layer``: bronze is deduplicated on
    every read, while silver and gold are read as last written by their jobs. ``layer`` defaults to
    silver if the silver tables exist, and to bronze otherwise.
    """

    spark: SparkSession
    folder: str
    selection: Selection = Selection()
    layer: str | None = None
    conditions: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.layer not in (None, *LAYERS):
            raise ValueError(f"layer must be one of {LAYERS}")

    def where(self, **conditions: Column) -> "Export":
        """Return a copy of this export that filters the named tables on read."""
        return replace(self, conditions=conditions)

    def path(self, table: str) -> str:
        """Resolve a table's path. A warehouse root can also be read as an export of its tables."""
        root = StoragePath(self.spark, self.folder)
        export_path = root / f"{table}.parquet"
        if table in _WAREHOUSE_PATHS and not export_path.exists():
            warehouse_path = root / _WAREHOUSE_PATHS[table]
            if warehouse_path.exists():
                return warehouse_path.qualified()
        return export_path.qualified()

    def table(self, name: str) -> DataFrame:
        """Read a raw table. ``job_runs`` is read from the warehouse run log if one exists."""
        if (
            name == "job_runs"
            and StoragePath(self.spark, f"{self.folder}/{RUN_LOG}").exists()
        ):
            df = Warehouse(self.spark, self.folder).log.read()
        else:
            df = self.spark.read.schema(TABLES[name]).parquet(self.path(name))
        return self._narrowed(df.selectExpr(*TABLES[name].names), name)

    def with_receipts(self, name: str) -> DataFrame:
        """Read a table and add ``receipt``: the source file's path, size and modification time."""
        modified_at = F.unix_millis("_metadata.file_modification_time")
        file_fingerprint = F.concat_ws(
            " ", "_metadata.file_path", "_metadata.file_size", modified_at
        )
        return self.table(name).withColumn(RECEIPT, file_fingerprint)

    def versions(self, *columns: str) -> DataFrame:
        """Return rows for exactly the selected keys using the cheapest read. Keys may repeat."""
        if self._layer == "bronze" and self.selection == Selection():
            return self._admitted("revenue_loads", "silver_revenues")
        return self.revenues(*columns)

    def revenues(self, *columns: str) -> DataFrame:
        """Return the latest revenue record for each date string and title."""
        return self._selected(*schemas.REVENUE_KEY, *columns)

    def days(self, *columns: str) -> DataFrame:
        """Return the latest revenue records with parsed dates, as reports expect."""
        return with_dates(self.revenues(*columns))

    def takings(self) -> DataFrame:
        """Return only each record's date and revenue, which need no dimension join in gold."""
        return with_dates(self._selected("date", "revenue"))

    def reported_days(self) -> DataFrame:
        """Return each title's distinct valid dates. These do not require the latest version."""
        return get_distinct_valid_dates(self.versions(), "title", "date")

    def metadata(self, *columns: str) -> DataFrame:
        """Return the latest metadata for each non-null title."""
        if self._layer == "bronze":
            bronze_df = self._admitted("metadata_loads", "silver_metadata").where(
                F.isnotnull("title")
            )
            return deduplicate_by_key(
                bronze_df, schemas.METADATA_KEY, schemas.INGESTION_TIME, columns=columns
            )
        if self._layer == "silver":
            df = self._stored("silver_metadata").where(F.isnotnull("title"))
        else:
            df = self._stored("dim_movies").where("is_enriched = 1")
        return self._narrowed(df, "metadata_loads").select("title", *columns)

    def cells(self, selection: Selection, *columns: str) -> DataFrame:
        """Pre-aggregate daily records to the coarsest grain that ``selection`` allows.

        ``columns`` may name both revenue and metadata columns.
        """
        revenue_cols, metadata_cols = _split_columns_by_table(columns)
        return with_metadata(
            selection.summed(self.days(*revenue_cols)), self.metadata(*metadata_cols)
        )

    def movies(self, *columns: str) -> DataFrame:
        """Aggregate the given revenue columns per title and join the given metadata columns."""
        revenue_cols, metadata_cols = _split_columns_by_table(columns)
        if revenue_cols:
            totals_df = movie_totals(self.days(*revenue_cols))
        else:
            totals_df = count_distinct_dates(self.versions(), "title", "date")
        return with_metadata(totals_df, self.metadata(*metadata_cols))

    def warehouse(self, root: str | None = None) -> Warehouse:
        """Create a warehouse that uses the export's loads as bronze and replays its lookup log.

        It is located at ``root``, which defaults to a new directory under the session's shared
        scratch directory.
        """
        revenue_path = self.path("revenue_loads")
        metadata_path = self.path("metadata_loads")
        settings = {
            "bronze_metadata": {"source": revenue_path, "also_known": [metadata_path]},
            "silver_revenues": {"source": revenue_path},
            "silver_metadata": {"source": metadata_path},
        }
        root = root or scratch_path(self.spark, "warehouse")
        return Warehouse(self.spark, root, self.recorded_lookups(), settings)

    def recorded_lookups(self, batch_time: int = JANUARY_31_2026) -> dict[str, dict]:
        """Return warehouse settings that replay all lookups from the export's response log."""
        service = {"recorded": self.path("lookup_responses")}
        return {"bronze_metadata": {"service": service, "batch_time": batch_time}}

    @cached_property
    def _layer(self) -> str:
        if self.layer:
            return self.layer
        jobs = load_settings(self.folder)
        silver_paths = (
            jobs[job_id].path("target")
            for job_id in ("silver_revenues", "silver_metadata")
        )
        has_silver = all(
            StoragePath(self.spark, path).exists() for path in silver_paths
        )
        return "silver" if has_silver else "bronze"

    def _stored(self, job_id: str) -> DataFrame:
        return Warehouse(self.spark, self.folder).read(job_id)

    def _admitted(self, table: str, silver_job_id: str) -> DataFrame:
        """Read a bronze table, excluding loads that were withdrawn from its silver table."""
        silver_table = Warehouse(self.spark, self.folder).table(silver_job_id)
        return Withdrawals(silver_table).admitted(self.table(table))

    def _narrowed(self, df: DataFrame, table: str) -> DataFrame:
        return df.where(self.conditions[table]) if table in self.conditions else df

    def _current(self, columns: set[str]) -> DataFrame:
        """Return all current revenue records with at least the given columns."""
        if self._layer == "bronze":
            non_key_cols = sorted(columns.difference(schemas.REVENUE_KEY))
            bronze_df = self._admitted("revenue_loads", "silver_revenues")
            return deduplicate_by_key(
                bronze_df,
                schemas.REVENUE_KEY,
                schemas.INGESTION_TIME,
                columns=non_key_cols,
            )
        df = self._stored(
            "silver_revenues" if self._layer == "silver" else "fact_revenues"
        )
        if "title" in columns.difference(df.columns):
            df = with_movie(df, self._stored("dim_movies"))
        if "distributor" in columns.difference(df.columns):
            df = with_distributor(df, self._stored("dim_distributor"))
        return self._narrowed(df, "revenue_loads").select(*columns)

    def _selected(self, *columns: str) -> DataFrame:
        selection = self.selection
        if selection == Selection():
            return self._current({*columns}).select(*columns)
        is_required = {
            "title": selection.by_movie,
            "distributor": selection.distributor is not None,
        }
        df = with_dates(
            self._current({*columns, *filter(is_required.get, is_required)})
        )
        if selection.by_movie:
            df = with_metadata(df, self.metadata("genre"), skewed=True)
        filtered_df = df.where(selection.condition())
        return filtered_df.withColumn("date", F.col("date_text")).select(*columns)


def _split_columns_by_table(columns: Sequence[str]) -> tuple[list[str], list[str]]:
    revenue_cols = [name for name in columns if name in schemas.REVENUE_LOADS.names]
    return revenue_cols, [name for name in columns if name not in revenue_cols]
