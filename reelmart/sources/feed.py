"""Read the revenue CSV feed as lines and parse them into records.

A batch is a ``batch_time=<epoch seconds>`` directory of CSV files. In a feed without such
directories, each file is its own batch and its modification time is the batch time.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType

from reelmart.functions.csv_fields import parse_field, has_fields, split_fields
from reelmart.functions.dates import parse_iso_date
from reelmart.functions.numbers import parse_integer
from reelmart.operators.columns import with_column_no_pushdown
from reelmart.schemas import FEED_RECORD, REVENUE_LOADS
from reelmart.session import checkpoint
from reelmart.sources.headers import resolve_column_names, get_header_error
from reelmart.sources.loads import RECEIPT, with_ingestion_time
from reelmart.sources.paths import StoragePath

MALFORMED = "malformed"
REJECTED_FILE = "rejected_file"
UNEXPECTED_HEADER = "unexpected_header"

_NUMERIC_COLUMNS = [field.name for field in FEED_RECORD if field.dataType == LongType()]


def extract_data_lines(numbered_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines from numbered feed lines, and add the ``receipt`` file ID."""
    lines_df = numbered_df.where((F.col("line_no") > 1) & (F.col("line") != ""))
    return lines_df.withColumn(RECEIPT, F.concat_ws(" ", "batch_time", "file_name"))


def list_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``receipt`` of every feed file without opening it."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        "path",
        _file_metadata_columns(spark, path, F.col("_metadata"))[RECEIPT].alias(RECEIPT),
    )


def scan_lines(
    reader: DataFrameReader | DataStreamReader, source: str | list[str]
) -> DataFrame:
    """Read each undecoded ``line`` and its file metadata from a directory or a list of files.

    Spark's CSV reader would skip blank lines, even a blank header line, and repair broken quotes.
    """
    if isinstance(source, list):
        source = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in source]
    raw_df = reader.text(source, lineSep="\n", recursiveFileLookup=True)
    return raw_df.select(
        F.col("value").alias("line"), F.col("_metadata").alias("_file")
    )


def _file_metadata_columns(
    spark: SparkSession, feed_path: str, metadata: Column
) -> dict[str, Column]:
    """Return the file name, batch time and receipt columns.

    A receipt identifies a file by batch time, relative path and size. A late-arriving file in an old
    batch therefore counts as new, while moving the whole feed or redelivering a batch has no effect.
    """
    path = F.url_decode(F.replace(metadata["file_path"], F.lit("+"), F.lit("%2B")))
    partition_time = F.regexp_extract(path, r".*/batch_time=(-?[0-9]+)/", 1).try_cast(
        "bigint"
    )
    modified_at = metadata["file_modification_time"]
    file_name = F.substring_index(path, "/", -1)
    relative_path = F.substr(
        path, F.lit(len(StoragePath(spark, feed_path).qualified()) + 1)
    )
    return {
        "file_name": file_name,
        "batch_time": F.coalesce(partition_time, F.unix_seconds(modified_at)),
        RECEIPT: F.concat_ws(
            " ",
            F.coalesce(partition_time, F.unix_millis(modified_at)),
            relative_path,
            file_name,
            metadata["file_size"],
        ),
    }


@dataclass(frozen=True)
class FeedFormat:
    """CSV parsing and validation options for the feed.

    Fields are matched by position or, with ``by_name``, by the exact names in each file's header.
    In that mode, missing columns are null and extra columns extend the table schema: as integers if
    listed in ``whole_numbers``, otherwise as strings. A header that is malformed, has duplicate
    names or lacks the date or title then causes the whole file to be rejected.

    A line with the wrong number of well-formed fields is always rejected. With ``validate``, so is a
    record that lacks an ID, a valid date or a title. Empty fields, ``null_tokens`` and unparseable
    numbers become null.
    """

    delimiter: str = ","
    encoding: str = "UTF-8"
    null_tokens: Sequence[str] = ()
    validate: bool = False
    by_name: bool = False
    whole_numbers: Sequence[str] = ("tickets",)

    def split_headers(
        self, raw_df: DataFrame, feed_path: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split the output of ``scan_lines`` into non-empty data lines and per-file headers.

        A file's first line is always its header. Its ``reasons`` column is null if it lists the
        declared columns in order. Files are read once: a checkpoint materializes the lines and
        their IDs, which are assigned in scan order.
        """
        line_id = F.monotonically_increasing_id().alias("_number")
        numbered_df = checkpoint(
            raw_df.select("_file", line_id, self._decoded("line").alias("line"))
        )
        names = F.transform(
            self._fields(None), lambda name: F.nvl(parse_field(name), F.lit(""))
        )
        header_error = (
            get_header_error(F.col("_names"))
            if self.by_name
            else F.lit(None).cast("string")
        )
        is_unexpected = ~F.col("_names").eqNullSafe(F.lit(FEED_RECORD.names))
        headers_df = checkpoint(
            numbered_df.where("_file.file_block_start = 0")
            .groupBy("_file")
            .agg(
                F.min("_number").alias("_header"),
                F.min_by("line", "_number").alias("line"),
            )
            .withColumns(
                {
                    **_file_metadata_columns(
                        raw_df.sparkSession, feed_path, F.col("_file")
                    ),
                    "_names": names,
                }
            )
            .withColumn(
                "reasons",
                F.coalesce(header_error, F.when(is_unexpected, UNEXPECTED_HEADER)),
            )
            .withColumn("_names", F.when(header_error.isNull(), F.col("_names")))
        )
        file_cols = ["file_name", "batch_time", RECEIPT, "_names"]
        # Safe to broadcast: one short row per file is smaller than Spark's own file listing.
        files_df = F.broadcast(
            headers_df.select("_file.file_path", "_header", *file_cols)
        )
        lines_df = (
            numbered_df.select("_file.file_path", "_number", "line")
            .join(files_df, "file_path")
            .where((F.col("_number") != F.col("_header")) & (F.col("line") != ""))
        )
        return lines_df.select(*file_cols, "line"), headers_df.select(
            *file_cols, "line", "reasons"
        )

    def further_columns(
        self, headers_df: DataFrame, existing_cols: Collection[str]
    ) -> dict[str, str]:
        """Map each undeclared name in the accepted headers to its table column."""
        if not self.by_name:
            return {}
        extra_names_df = headers_df.select(
            F.explode(F.array_except("_names", F.lit(FEED_RECORD.names)))
        )
        return resolve_column_names(
            (row[0] for row in extra_names_df.distinct().collect()), existing_cols
        )

    def text_records(self, lines_df: DataFrame) -> DataFrame:
        """Return the well-formed lines with the six declared fields parsed as strings."""
        return self._well_formed(lines_df).drop("_fields")

    def sort_out(
        self, lines_df: DataFrame, extra_cols: Mapping[str, str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split lines into bronze rows and rejected lines with ``reasons``; both keep ``receipt``.

        Bronze rows have the declared columns, followed by those from ``further_columns``.
        """
        if self.validate:
            checked_df = self._with_reasons(lines_df)
            valid_df = checked_df.where("reasons = ''")
            rejected_df = checked_df.where("reasons <> ''")
        else:
            valid_df = self._well_formed(lines_df)
            rejected_df = lines_df.where(~self._is_well_formed()).withColumn(
                "reasons", self._unreadable()
            )
        typed_df = valid_df.withColumns(
            {name: parse_integer(name) for name in _NUMERIC_COLUMNS}
        )
        extra_exprs = (
            self._typed_value(name).alias(column)
            for name, column in (extra_cols or {}).items()
        )
        return (
            _with_batch_ingestion_time(typed_df).select(
                *REVENUE_LOADS.names, *extra_exprs, RECEIPT
            ),
            _with_batch_ingestion_time(
                rejected_df.select(*lines_df.columns, "reasons").drop("_names")
            ),
        )

    def _decoded(self, col_name: str) -> Column:
        if self.encoding.upper() == "UTF-8":
            text = F.make_valid_utf8(col_name)
        else:
            text = F.decode(F.col(col_name).cast("binary"), self.encoding)
        return F.rtrim(text, F.lit("\r"))

    def _fields(self, expected_count: int | None) -> Column:
        return F.when(
            has_fields("line", expected_count, self.delimiter),
            split_fields("line", self.delimiter),
        )

    def _is_well_formed(self) -> Column:
        if self.by_name:
            field_count_matches = F.array_size(self._fields(None)) == F.array_size(
                "_names"
            )
            return F.coalesce(field_count_matches, F.lit(False))
        return has_fields("line", len(FEED_RECORD), self.delimiter)

    def _unreadable(self) -> Column:
        """Return the rejection reason for a line that cannot be parsed."""
        if self.by_name:
            return F.when(F.isnull("_names"), REJECTED_FILE).otherwise(MALFORMED)
        return F.lit(MALFORMED)

    def _value(self, name: str) -> Column:
        if self.by_name:
            index = F.array_position("_names", name).cast("int") - 1
        else:
            index = FEED_RECORD.names.index(name)
        return parse_field(F.get("_fields", index), null_tokens=self.null_tokens)

    def _typed_value(self, name: str) -> Column:
        return (
            parse_integer(self._value(name))
            if name in self.whole_numbers
            else self._value(name)
        )

    def _with_fields(self, lines_df: DataFrame, fields: Column) -> DataFrame:
        values = {name: self._value(name) for name in FEED_RECORD.names}
        return lines_df.withColumn("_fields", fields).withColumns(values)

    def _well_formed(self, lines_df: DataFrame) -> DataFrame:
        well_formed_df = lines_df.where(self._is_well_formed())
        return self._with_fields(well_formed_df, split_fields("line", self.delimiter))

    def _with_reasons(self, lines_df: DataFrame) -> DataFrame:
        fields = F.when(self._is_well_formed(), split_fields("line", self.delimiter))
        validation_errors = F.concat_ws(
            ",",
            F.when(F.isnull("id"), "missing_id"),
            F.when(F.isnull("date"), "missing_date").when(
                parse_iso_date("date").isNull(), "bad_date"
            ),
            F.when(F.isnull("title"), "missing_title"),
        )
        reasons = F.when(F.isnull("_fields"), self._unreadable()).otherwise(
            validation_errors
        )
        return with_column_no_pushdown(
            self._with_fields(lines_df, fields), "reasons", reasons
        )


def unexpected_headers(headers_df: DataFrame) -> DataFrame:
    """Return the headers that differ from the declared schema, as rejected lines."""
    return _with_batch_ingestion_time(
        headers_df.where(F.isnotnull("reasons")).drop("_names")
    )


def _with_batch_ingestion_time(df: DataFrame) -> DataFrame:
    return with_ingestion_time(df, F.col("batch_time")).drop("batch_time")
