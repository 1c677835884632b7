"""Upsert into a stored table, keeping the latest record per key."""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName
from reelmart.functions.dates import parse_iso_date
from reelmart.operators.dedup import deduplicate_by_key, get_precedence_columns
from reelmart.operators.joins import bloom_prefilter
from reelmart.schemas import merge_schemas
from reelmart.session import checkpoint, create_empty_df
from reelmart.sources.stored import FILE_COLUMN, PARTITION_COLUMN, StoredTable

BUCKETS = 8

# Dates outside this range go to the undated partition, which bounds the number of partitions.
_YEAR_RANGE = (1900, 2099)
# Approximate size of one value in a compressed shuffle.
_VALUE_BYTES = 8
# Minimum row count that justifies a separate task and file, even if cores are idle.
_SMALL_ROW_COUNT = 20_000
# Rows sampled per task's worth of input to detect hot keys.
_NUM_SAMPLES = 100
# Checkpoints are uncompressed and cost a write and a read, so they are cheaper than a rescan only
# for a small fraction of the batch.
_SMALL_SHARE = 0.25


@dataclass(frozen=True)
class MergeResult:
    """Merge metrics. A matched key counts as updated even if the stored row is unchanged.

    ``parts`` lists the batch's partitions (months or buckets), or is None after a full overwrite.
    ``highest`` holds the batch's maximum, or None, for each column in ``highest_of``.
    """

    inserted: int
    updated: int
    total: int
    parts: tuple[int, ...] | None = None
    highest: tuple = ()


def month_partition(date: ColumnOrName) -> Column:
    """Return the monthly partition for a date: yyyyMM, or 0 if it is null or out of range."""
    return F.when(
        F.year(date).between(*_YEAR_RANGE), F.year(date) * 100 + F.month(date)
    ).otherwise(0)


@dataclass(frozen=True)
class _PartitionScheme:
    """Table partitioning, either by the month of a key column or by a hash bucket of the key."""

    keys: list[str]
    monthly_by: str | None
    buckets: int

    def with_part(self, rows: DataFrame) -> DataFrame:
        if self.monthly_by:
            parsed_df = rows.withColumn(
                PARTITION_COLUMN, parse_iso_date(self.monthly_by)
            )
            return parsed_df.withColumn(
                PARTITION_COLUMN, month_partition(PARTITION_COLUMN)
            )
        return rows.withColumn(
            PARTITION_COLUMN, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
        )

    def parts_of(self, rows: DataFrame) -> list[int]:
        return sorted(
            self.with_part(rows).agg(F.collect_set(PARTITION_COLUMN)).first()[0]
        )

    def order(self) -> list[str]:
        """Return the sort columns used when writing.

        The date sorts last so that each title's rows are contiguous. This improves compression and
        map-side partial aggregation for downstream per-title totals.
        """
        return [
            PARTITION_COLUMN,
            *sorted(self.keys, key=lambda name: name == self.monthly_by),
        ]

    def group_hash(self) -> Column:
        """Hash the key with its date truncated to the month, or the full key if bucketed."""
        columns = {name: F.col(name) for name in self.keys}
        if self.monthly_by:
            # Remove dd from yyyy-MM-dd. Other strings keep their suffixes and so hash separately.
            date = F.col(self.monthly_by).cast("string")
            columns[self.monthly_by] = F.overlay(date, F.lit(""), pos=9, len=2)
        return F.xxhash64(*columns.values())

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort to write few files per partition; AQE splits large partitions."""
        return (
            self.with_part(rows)
            .hint("rebalance", PARTITION_COLUMN)
            .sortWithinPartitions(*self.order())
        )

    def size_up(
        self, rows: DataFrame, order_by: Sequence[str], *highest_of: str
    ) -> tuple:
        """Count rows per partition and deduplicate skewed groups by key.

        Returns the rows, the counts before deduplication, and the maximum of each ``highest_of``
        column, computed in the same pass.
        """
        group_hash = self.group_hash()
        sampled_hash = F.when(
            F.rand(0) * _estimate_rows_per_task(rows) < _NUM_SAMPLES, group_hash
        )
        hot_hashes_agg = F.collect_list(
            F.when(F.col("count") > _NUM_SAMPLES / 4, F.col("code"))
        )
        max_cols = {f"highest_{name}": F.col(name) for name in highest_of}
        max_aggs = [F.max(name).alias(name) for name in max_cols]
        stats = (
            self.with_part(rows)
            .withColumns(max_cols)
            .select(PARTITION_COLUMN, sampled_hash.alias("code"), *max_cols)
            .groupBy(PARTITION_COLUMN, "code")
            .agg(F.count("*").alias("count"), *max_aggs)
            .groupBy(PARTITION_COLUMN)
            .agg(
                F.sum("count").alias("rows"), hot_hashes_agg.alias("crowded"), *max_aggs
            )
            .collect()
        )
        if hot_hashes := [hot_hash for row in stats for hot_hash in row.crowded]:
            deduped_df = deduplicate_by_key(
                rows.where(group_hash.isin(hot_hashes)), self.keys, order_by
            )
            rows = rows.where(~group_hash.isin(hot_hashes)).union(deduped_df)
        maxima = (
            max({row[name] for row in stats} - {None}, default=None)
            for name in max_cols
        )
        return rows, {row[PARTITION_COLUMN]: row.rows for row in stats}, *maxima

    def deal(self, rows: DataFrame, row_counts: Mapping[int, int]) -> DataFrame:
        """Repartition by an assigned ``_task``, given an upper bound on rows per table partition.

        Table partitions are concatenated and split into equal ranges, and a group's hash sets its
        offset within its partition. Range partitioning would need an extra scan to find these
        boundaries. Rows per task are bounded regardless of the session's shuffle partition count.
        """
        n_rows = sum(row_counts.values())
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            1,
            math.ceil(n_rows / _estimate_rows_per_task(rows)),
            min(n_cores, n_rows // _SMALL_ROW_COUNT),
        )
        lengths = {
            partition: count for partition, count in sorted(row_counts.items()) if count
        }
        starts = dict(zip(lengths, accumulate(lengths.values(), initial=0)))
        offset = _lookup_by_partition(starts) + F.pmod(
            self.group_hash(), _lookup_by_partition(lengths)
        )
        task_id = F.coalesce(F.floor(offset / (n_rows // n_tasks + 1)), F.lit(0)).cast(
            "int"
        )
        return (
            self.with_part(rows)
            .withColumn("_task", task_id)
            .repartitionById(n_tasks, "_task")
        )

    def best_rows(
        self, rows: DataFrame, order_by: Sequence[str], row_counts: Mapping[int, int]
    ) -> DataFrame:
        """Deduplicate by key and lay out the rows for writing, using one shuffle for both."""
        value_cols = [name for name in rows.columns if name not in self.keys]
        sort_exprs = map(
            F.desc_nulls_last,
            get_precedence_columns(rows, self.keys, order_by, value_cols) or self.keys,
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self.order(), "_task").orderBy(*sort_exprs)
        )
        ranked_df = self.deal(rows, row_counts).withColumn("_place", row_number)
        return ranked_df.where("_place = 1").drop("_place", "_task")


def merge(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    monthly_by: str | None = None,
    buckets: int = BUCKETS,
    incoming_wins_ties: bool = False,
    afresh: bool = False,
    highest_of: Sequence[str] = (),
) -> MergeResult:
    """Upsert ``batch``, keeping the entire row with the highest ``order_by`` values per key.

    Ties are broken by the remaining columns in schema order, descending, so the result is
    independent of how rows are batched. With ``incoming_wins_ties``, the batch takes precedence on
    ties, and ties within the batch follow its own column order. New columns are added to the
    schema and nothing is deleted. The merge is idempotent, and an interrupted merge loses no rows.

    The table is partitioned by the month of the key column ``monthly_by``, or otherwise into
    ``buckets`` by key hash. Only partitions touched by the batch are read, and only files with
    changed rows are rewritten; new keys go to new files. Rows in new partitions skip the
    comparison. Hot keys are deduplicated map-side before the shuffle.

    ``afresh`` overwrites the table, which is also how to change its keys or partitioning.
    ``highest_of`` lists columns whose batch maximum is reported, without an extra scan.
    """
    if monthly_by and monthly_by not in keys:
        raise ValueError(
            f"{monthly_by} must be part of the key, or rows could change month"
        )
    layout = _PartitionScheme(list(keys), monthly_by, buckets)
    metadata = table.prepare()
    if afresh or not metadata.version:
        batch, row_counts, *maxima = layout.size_up(batch, order_by, *highest_of)
        deduped_df = layout.best_rows(batch, order_by, row_counts)
        total = table.replace(deduped_df, asdict(layout))
        return MergeResult(
            inserted=total, updated=0, total=total, highest=tuple(maxima)
        )
    if metadata.origin != asdict(layout):
        raise ValueError(
            f"{table.path} is laid out as {metadata.origin}, not {asdict(layout)}"
        )

    schema = merge_schemas(metadata.schema, batch.schema)
    tiebreakers = batch.columns if incoming_wins_ties else []
    sort_cols = [
        name
        for name in dict.fromkeys([*order_by, *tiebreakers, *schema.names])
        if name not in keys
    ]
    precedence_cols = [
        name for name in sort_cols if name in order_by or not incoming_wins_ties
    ]
    aligned_df = create_empty_df(batch.sparkSession, schema).unionByName(
        batch, allowMissingColumns=True
    )
    batch, row_counts, *maxima = layout.size_up(aligned_df, sort_cols, *highest_of)
    partitions = sorted(row_counts)
    new_partitions = sorted(row_counts.keys() - table.parts())
    is_new_partition = F.col(PARTITION_COLUMN).isin(new_partitions)
    append_df = layout.with_part(batch).where(is_new_partition).drop(PARTITION_COLUMN)
    # _compare already deduplicates hot keys, so they need no separate scan here.
    upsert_df = (
        layout.with_part(aligned_df).where(~is_new_partition).drop(PARTITION_COLUMN)
    )
    if sum(
        row_counts[p] for p in row_counts.keys() - new_partitions
    ) < _SMALL_SHARE * sum(row_counts.values()):
        # These few late-arriving rows are used twice; checkpoint them to avoid rescanning the batch.
        upsert_df = checkpoint(upsert_df)
    existing_df = bloom_prefilter(table.read_with_files(partitions), upsert_df, keys)
    compared_df = checkpoint(
        _compare(upsert_df, existing_df, keys, sort_cols, precedence_cols)
    )

    file_stats = (
        layout.with_part(compared_df)
        .groupBy(PARTITION_COLUMN, FILE_COLUMN)
        .agg(F.count("*").alias("matched"), F.count_if("_wins").alias("changes"))
        .collect()
    )
    if any(row[PARTITION_COLUMN] not in partitions for row in file_stats):
        raise RuntimeError("the batch changed while it was merged; checkpoint it first")
    write_counts = Counter({p: row_counts[p] for p in new_partitions})
    for row in file_stats:
        write_counts[row[PARTITION_COLUMN]] += row.changes
    updated = sum(row.matched for row in file_stats if row[FILE_COLUMN])
    stale_files = {
        row[FILE_COLUMN]: row[PARTITION_COLUMN]
        for row in file_stats
        if row[FILE_COLUMN] and row.changes
    }
    total = metadata.rows
    if write_counts.total() or schema != metadata.schema:
        incoming_df = append_df.unionByName(
            compared_df.where("_wins"), allowMissingColumns=True
        )
        rewrite_df = _read_files(table, stale_files)
        combined_df = incoming_df.unionByName(
            rewrite_df, allowMissingColumns=True
        ).drop(FILE_COLUMN)
        rows_per_file = dict(rewrite_df.groupBy(FILE_COLUMN).count().collect())
        for file, count in rows_per_file.items():
            write_counts[stale_files[file]] += count
        deduped_df = layout.best_rows(combined_df, ["_wins", *sort_cols], write_counts)
        total = table.exchange(
            list(stale_files),
            deduped_df.drop("_wins"),
            metadata,
            sum(rows_per_file.values()),
        )
    return MergeResult(
        total - metadata.rows, updated, total, tuple(partitions), tuple(maxima)
    )


def compact(table: StoredTable) -> int:
    """Compact the small files left by repeated merges and return the table's row count."""
    df, origin = table.read(), table.describe().origin
    return table.replace(_PartitionScheme(**origin).arrange(df), origin)


def find_replacement_rows(
    table: StoredTable,
    retracted_df: DataFrame,
    history_df: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the rows that merging ``history_df`` would keep for the keys in ``retracted_df``.

    The history is prefiltered during the scan, so few rows for other keys are shuffled.
    """
    layout = _PartitionScheme(**table.describe().origin)
    pruned_df = (
        layout.with_part(history_df)
        .where(F.col(PARTITION_COLUMN).isin(layout.parts_of(retracted_df)))
        .drop(PARTITION_COLUMN)
    )
    pruned_df = bloom_prefilter(pruned_df, retracted_df, layout.keys)
    key = F.struct(*layout.keys)
    versions_df = pruned_df.join(
        retracted_df.select(key.alias("_key")), key == F.col("_key"), "left_semi"
    )
    return deduplicate_by_key(versions_df, layout.keys, order_by)


def retract(table: StoredTable, condition: Column, replacements_df: DataFrame) -> None:
    """Delete rows matching ``condition`` and insert ``replacements_df`` for some of their keys.

    Only files containing a matching row are rewritten. This is a no-op if no rows match.
    """
    metadata = table.prepare()
    layout = _PartitionScheme(**metadata.origin)
    retracted_df = layout.with_part(table.read_with_files().where(condition))
    stale_files = dict(
        retracted_df.select(FILE_COLUMN, PARTITION_COLUMN).distinct().collect()
    )
    if not stale_files:
        return
    rewrite_df = _read_files(table, stale_files)
    retained_df = rewrite_df.where(~condition.eqNullSafe(True)).drop(FILE_COLUMN)
    combined_df = retained_df.unionByName(replacements_df, allowMissingColumns=True)
    table.exchange(
        list(stale_files), layout.arrange(combined_df), metadata, rewrite_df.count()
    )


def _compare(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    ranked: Sequence[str],
    deciding: Sequence[str],
) -> DataFrame:
    """Return the top-ranked batch row per key, with the file of any matching stored row.

    ``_wins`` is true if the batch row is an insert or replaces the stored row.
    """
    values = F.struct(*ranked)
    is_incoming = F.isnull(FILE_COLUMN)
    new, old = (
        F.struct(*(F.col(side)[name] for name in deciding)) for side in ("_new", "_old")
    )
    should_upsert = F.isnull(FILE_COLUMN) | (new >= old) & (
        F.col("_new") != F.col("_old")
    )
    return (
        batch.unionByName(stored, allowMissingColumns=True)
        .groupBy(F.xxhash64(*keys), *keys)
        .agg(
            F.max(F.when(is_incoming, values)).alias("_new"),
            F.max(F.when(~is_incoming, values)).alias("_old"),
            F.max(FILE_COLUMN).alias(FILE_COLUMN),
        )
        .where(F.isnotnull("_new"))
        .select(*keys, "_new.*", FILE_COLUMN, should_upsert.alias("_wins"))
    )


def _lookup_by_partition(mapping: Mapping[int, int]) -> Column:
    """Look up each row's partition in ``mapping``, returning null if it is missing."""
    entries = ", ".join(f"{partition}, {value}" for partition, value in mapping.items())
    return F.expr(f"map({entries})").cast("map<bigint, bigint>")[
        F.col(PARTITION_COLUMN)
    ]


def _estimate_rows_per_task(rows: DataFrame) -> int:
    """Estimate how many rows fit in a shuffle partition of the AQE advisory size."""
    advisory_size = rows.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", advisory_size.lower()).groups()
    size_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return math.ceil(size_bytes / (_VALUE_BYTES * len(rows.columns)))


def _read_files(table: StoredTable, files: dict[str, int]) -> DataFrame:
    """Read the given data files. ``files`` maps each file to its partition."""
    return table.read_with_files(set(files.values())).where(
        F.col(FILE_COLUMN).isin(list(files))
    )
