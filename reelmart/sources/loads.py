"""The bronze layer: append-only Parquet tables of timestamped loads."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.dates import epoch_to_utc_date
from reelmart.schemas import INGESTION_TIME, INGESTION_DATE, merge_schemas
from reelmart.session import create_empty_df
from reelmart.sources.swap import SwappedFolder, write_and_count

# A receipt is the string ID of an input file. Each table stores the receipts of all ingested files.
RECEIPT = "receipt"

_RECEIPTS = "_receipts"
_LANDINGS = "_landings"


def with_ingestion_time(df: DataFrame, epoch_seconds: Column | int) -> DataFrame:
    """Add the ingestion time and its UTC date."""
    timestamp = F.lit(epoch_seconds).cast("bigint")
    return df.withColumns(
        {
            INGESTION_TIME: timestamp,
            INGESTION_DATE: epoch_to_utc_date(timestamp).cast("string"),
        }
    )


class LoadTable:
    """A plain Parquet table partitioned by ingestion time, readable by any Parquet reader.

    Each append is a commit (a *landing*). An interrupted commit either has no effect or is completed
    by the next writer, and earlier loads are never rewritten. Ingestion time does not identify a
    load: idempotency relies on file receipts or the batch ID.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self._declared = schema
        self._folder = SwappedFolder(spark, path, append_only=True)
        self._root = self._folder.root
        self.path = self._root.path

    def schema(self) -> StructType:
        """Return the declared columns, followed by any added through schema evolution."""
        schema_json = self._folder.description().get("schema")
        return merge_schemas(
            self._declared,
            StructType.fromJson(schema_json) if schema_json else StructType(),
        )

    def read(self, after: int | None = None) -> DataFrame:
        """Read all loads, or list and read only partitions newer than the ``after`` watermark."""
        if not self._root.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        schema = self.schema()
        reader = self.spark.read.schema(schema)
        paths = [self.path]
        if after is not None and (partitions := self._root.partitions(INGESTION_TIME)):
            reader = reader.option("basePath", self.path)
            paths = [
                path for timestamp, path in partitions.items() if timestamp > after
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = reader.parquet(*paths).select(*schema.names)
        return df if after is None else df.where(F.col(INGESTION_TIME) > after)

    def read_or_empty(self) -> DataFrame:
        """Read all loads, or return an empty DataFrame if the table does not exist yet."""
        return (
            self.read()
            if self._root.exists()
            else create_empty_df(self.spark, self._declared)
        )

    def prepare(self) -> None:
        """Create the table if needed and complete any interrupted commit."""
        self._root.create_folder()
        self._folder.finish()

    def append(self, df: DataFrame, receipts: Sequence[str] = ()) -> int:
        """Append timestamped rows, matching columns by name, and return the row count."""
        return self._land(df, receipts, {})

    def unlanded(self, files: DataFrame) -> DataFrame:
        """Return the rows of ``files`` whose ``receipt`` has not been recorded yet."""
        self.prepare()
        receipts_dir = self._root / _RECEIPTS
        if not receipts_dir.exists():
            return files
        ingested_df = self.spark.read.json(
            f"{receipts_dir}/*.json", f"{RECEIPT} string", mode="FAILFAST"
        )
        return files.join(ingested_df, RECEIPT, "left_anti")

    def append_files(self, df: DataFrame, files: DataFrame | None = None) -> int:
        """Append only rows from files with a new ``receipt``, so that reruns are idempotent.

        Pass ``files`` to supply the receipts if they are known without scanning ``df``.
        """
        receipts_df = (df if files is None else files).select(RECEIPT).distinct()
        new_receipts = [row[0] for row in self.unlanded(receipts_df).collect()]
        new_df = df.where(F.col(RECEIPT).isin(new_receipts)).drop(RECEIPT)
        if not new_receipts and set(new_df.columns) <= set(self.schema().names):
            return 0
        return self.append(new_df, new_receipts)

    def append_batch(self, df: DataFrame, source: str, batch_id: int) -> int:
        """Append a batch unless ``source`` has already committed this batch ID or a higher one."""
        self.prepare()
        if batch_id <= self.last_batch(source):
            return 0
        return self._land(df, (), {source: batch_id})

    def last_batch(self, source: str) -> int:
        """Return the last batch ID committed by ``source``, or -1 if there is none."""
        return self._folder.description().get("batches", {}).get(source, -1)

    def landed_since(self, commit_id: int) -> tuple[int, list[int]]:
        """Return the last completed commit ID and the ingestion times added after ``commit_id``."""
        last_commit_id = (
            self._folder.description().get("landings", 0) - self._folder.is_unfinished()
        )
        manifest_paths = (
            self._root / f"{_LANDINGS}/{n + 1}.json"
            for n in range(commit_id, last_commit_id)
        )
        return last_commit_id, [
            timestamp
            for path in manifest_paths
            for timestamp in json.loads(path.read_text())
        ]

    def _land(
        self, df: DataFrame, receipts: Sequence[str], new_batch_ids: dict[str, int]
    ) -> int:
        self.prepare()
        metadata = self._folder.description()
        schema = merge_schemas(self.schema(), df.schema)
        commit_id = metadata.get("landings", 0) + 1
        staging_dir = self._folder.stage()
        row_count = write_and_count(df, staging_dir, INGESTION_TIME)
        manifests = {
            f"{_LANDINGS}/{commit_id}.json": json.dumps(
                list(staging_dir.partitions(INGESTION_TIME))
            )
        }
        if receipts:
            lines = (json.dumps({RECEIPT: receipt}) for receipt in receipts)
            manifests[f"{_RECEIPTS}/{commit_id}.json"] = "\n".join(lines)
        for name, text in manifests.items():
            (staging_dir / name).create_text(text)
        batch_ids = metadata.get("batches", {}) | new_batch_ids
        new_metadata = {
            "schema": schema.jsonValue(),
            "landings": commit_id,
            "batches": batch_ids,
        }
        self._folder.extend(staging_dir, new_metadata, notes=list(manifests))
        return row_count
