"""Parquet, CSV and JSON Lines tables for exchanging data with other tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.schemas import merge_schemas

# Multiline CSV is not splittable, so a single task has to read each file in full.
CSV_ROWS_PER_FILE = 200_000

# By default, Spark's CSV data source trims values, escapes quotes with backslashes, drops NUL
# characters next to quotes and ends a record at any line break.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": True,
        "enforceSchema": False,
        "encoding": "UTF-8",
        "quoteAll": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": True,
        "maxRecordsPerFile": CSV_ROWS_PER_FILE,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class FileTable:
    """An append-only, file-based table with a declared schema.

    Values round-trip unchanged, except that CSV cannot distinguish empty strings from nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"unknown format {file_format!r}; use one of {list(FORMAT_OPTIONS)}"
            )
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._partition_by = list(partition_by) or None
        self._format = file_format

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, matching columns by name and filling missing ones with null."""
        undeclared_cols = merge_schemas(self.schema, df.schema).names[
            len(self.schema) :
        ]
        if undeclared_cols:
            raise ValueError(f"columns {undeclared_cols} are not in the table's schema")
        missing_cols = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self.schema
            if field.name not in df.columns
        }
        aligned_df = df.withColumns(missing_cols).select(*self.schema.names)
        writer = aligned_df.write.options(**FORMAT_OPTIONS[self._format])
        writer.save(self.path, self._format, "append", self._partition_by)

    def read(self) -> DataFrame:
        """Read all rows. The read fails if a file does not match the schema."""
        reader = self.spark.read.options(**FORMAT_OPTIONS[self._format])
        return reader.load(self.path, self._format, self.schema).select(
            *self.schema.names
        )
