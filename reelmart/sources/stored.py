"""Plain Parquet tables with full or file-level overwrites, used for silver, gold and reports."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.schemas import merge_schemas
from reelmart.session import create_empty_df
from reelmart.sources.paths import StoragePath
from reelmart.sources.swap import SwappedFolder, write_and_count

# Writes are partitioned by this integer column when it is present.
PARTITION_COLUMN = "stored_part"
FILE_COLUMN = "_file"


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata available without reading data files. A missing table has no ``version``.

    ``origin`` is writer-defined and holds the merge keys or the table's lineage.
    """

    version: str | None = None
    schema: StructType = field(default_factory=StructType)
    rows: int = 0
    origin: dict = field(default_factory=dict)


class StoredTable:
    """A Parquet table that stores only its current snapshot, so any Parquet reader can open it.

    An interrupted write leaves either the old or the new snapshot. A DataFrame from ``read`` is
    pinned to the files it listed: it fails if they are replaced and never mixes two snapshots.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = SwappedFolder(spark, path)
        self.path = self._folder.root.path

    def describe(self) -> TableMetadata:
        """Return the table metadata. Raise if the path holds anything other than a stored table."""
        if metadata := self._folder.description():
            return TableMetadata(
                **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
            )
        self._folder.refuse_foreign()
        return TableMetadata()

    def prepare(self) -> TableMetadata:
        """Complete any interrupted commit and return the metadata. For the table's writer only."""
        self._folder.finish()
        return self.describe()

    def parts(self) -> set[int]:
        """Return the partition values that have a directory. All other partitions are empty."""
        return {
            value
            for root in self._folder.locations()[0]
            for value in root.partitions(PARTITION_COLUMN)
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Raise if the table does not exist."""
        return self.read_with_files(partitions).drop(FILE_COLUMN)

    def read_with_files(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Like ``read``, but add each row's parent directory and file name as ``FILE_COLUMN``."""
        metadata = self.describe()
        if not metadata.version:
            raise FileNotFoundError(f"no table at {self.path}")
        roots, removed_files = self._folder.locations()
        paths = [root.path for root in roots]
        if partitions is not None or len(roots) > 1:
            partition_dirs = (
                entry
                for root in roots
                for entry in root.partitions(PARTITION_COLUMN).items()
            )
            paths = [
                path
                for value, path in partition_dirs
                if partitions is None or value in partitions
            ]
        if not paths:
            return create_empty_df(self.spark, metadata.schema).withColumn(
                FILE_COLUMN, F.lit("")
            )
        # Override the session settings: skipping a file would drop its rows from the next merge.
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        file_col = F.substring_index("_metadata.file_path", "/", -2).alias(FILE_COLUMN)
        df = (
            reader.schema(metadata.schema)
            .parquet(*paths)
            .select(*metadata.schema.names, file_col)
        )
        return (
            df.where(~F.col(FILE_COLUMN).isin(removed_files)) if removed_files else df
        )

    def replace(self, df: DataFrame, origin: dict | None = None) -> int:
        """Overwrite the whole table and return its new row count."""
        base_metadata = self.describe()
        staging_dir, row_count = self._write(df, base_metadata)
        self._folder.replace(
            staging_dir, _build_table_metadata(df, row_count, origin or {})
        )
        return row_count

    def exchange(
        self,
        files: Sequence[str],
        df: DataFrame,
        base_metadata: TableMetadata,
        removed_row_count: int,
    ) -> int:
        """Replace ``files`` of a partitioned table, holding ``removed_row_count`` rows, with ``df``.

        Return the table's new row count. Raise if its version no longer matches ``base_metadata``.
        """
        staging_dir, added_row_count = self._write(df, base_metadata)
        row_count = base_metadata.rows - removed_row_count + added_row_count
        self._folder.extend(
            staging_dir,
            _build_table_metadata(df, row_count, base_metadata.origin),
            files,
        )
        return row_count

    def _write(
        self, df: DataFrame, base_metadata: TableMetadata
    ) -> tuple[StoragePath, int]:
        staging_dir = self._folder.stage()
        is_partitioned = PARTITION_COLUMN in df.columns
        row_count = (
            write_and_count(df, staging_dir, PARTITION_COLUMN)
            if is_partitioned
            else write_and_count(df, staging_dir)
        )
        if is_partitioned and not row_count:
            # External readers need at least one file to infer the schema.
            df.drop(PARTITION_COLUMN).limit(0).write.parquet(
                f"{staging_dir}/{PARTITION_COLUMN}=0"
            )
        if self.describe().version != base_metadata.version:
            raise RuntimeError(f"another writer has changed {self.path}")
        return staging_dir, row_count


def _build_table_metadata(df: DataFrame, row_count: int, origin: dict) -> dict:
    schema = merge_schemas(StructType(), df.drop(PARTITION_COLUMN).schema)
    return {"schema": schema.jsonValue(), "rows": row_count, "origin": origin}
