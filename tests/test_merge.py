"""Test upserts into stored tables, including interrupted writes."""

import random
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from reelmart.operators import merge as merging
from reelmart.operators.dedup import deduplicate_by_key
from reelmart.operators.merge import compact, merge
from reelmart.sources.stored import FILE_COLUMN, PARTITION_COLUMN, StoredTable
from tests.compare import assert_rows, executed_plan, collect_sorted

REVENUE_SCHEMA = "date string, title string, revenue long, stamp long"
KEYS = ["date", "title"]
JANUARY, FEBRUARY = "2024-01-05", "2024-02-05"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table")


def list_data_files(table):
    return set(Path(table.path).glob("*/*.parquet"))


def upsert(table, rows, schema=REVENUE_SCHEMA, monthly_by="date", **options):
    batch_df = table.spark.createDataFrame(rows, schema)
    result = merge(table, batch_df, KEYS, ["stamp"], monthly_by=monthly_by, **options)
    return result.inserted, result.updated, result.total


@pytest.mark.parametrize("monthly_by", ["date", None])
def test_upsert_keeps_entire_latest_row_and_counts_every_match_as_updated(
    table, monthly_by
):
    first_batch = [
        (JANUARY, "a", 1, 5),
        (JANUARY, "a", 2, 4),
        (JANUARY, "b", 1, 5),
        (None, None, 1, 5),
    ]
    second_batch = [
        (JANUARY, "a", None, 6),
        (JANUARY, "b", 9, 4),
        (None, None, 2, 6),
        ("bad", "a", 3, 1),
    ]
    assert upsert(table, first_batch, monthly_by=monthly_by) == (3, 0, 3)
    assert upsert(table, second_batch, monthly_by=monthly_by) == (1, 3, 4)
    assert upsert(table, second_batch, monthly_by=monthly_by) == (0, 4, 4)
    assert upsert(table, [], monthly_by=monthly_by) == (0, 0, 4)
    assert_rows(
        table.read(),
        [second_batch[0], first_batch[2], second_batch[2], second_batch[3]],
    )


@pytest.mark.parametrize(("incoming_wins", "revenue"), [(True, 1), (False, 2)])
def test_tie_break_on_equal_timestamps_is_configurable(table, incoming_wins, revenue):
    upsert(table, [(JANUARY, "a", 2, 5)])
    upsert(table, [(JANUARY, "a", 1, 5)], incoming_wins_ties=incoming_wins)
    assert_rows(table.read(), [(JANUARY, "a", revenue, 5)])


def test_incremental_upserts_match_full_deduplication(spark, table):
    rng = random.Random(1)
    column_values = (
        [JANUARY, FEBRUARY, "bad", None],
        [None, *"abc"],
        [None, 1, 2, 3],
        [1, 2],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(90)]
    for start in range(3):
        upsert(table, rows[start::3])
    expected_df = deduplicate_by_key(
        spark.createDataFrame(rows, REVENUE_SCHEMA), KEYS, "stamp"
    )
    assert_rows(table.read(), collect_sorted(expected_df))


def test_schema_evolution_rewrites_only_affected_partitions(table):
    upsert(table, [(JANUARY, "a", 1, 1), (FEBRUARY, "a", 2, 1)])
    january_files = table.read([202401]).inputFiles()
    upsert(
        table,
        [(7, "a", 2, FEBRUARY)],
        "tickets long, title string, stamp long, date string",
    )
    assert table.read([202401]).inputFiles() == january_files
    assert_rows(table.read(), [(JANUARY, "a", 1, 1, None), (FEBRUARY, "a", None, 2, 7)])


@pytest.mark.parametrize("incoming_wins", [True, False])
def test_replayed_stale_and_new_rows_do_not_rewrite_existing_files(
    table, incoming_wins
):
    first_batch = [(JANUARY, "a", 1, 5), (JANUARY, None, None, 5)]
    upsert(table, first_batch)
    files = list_data_files(table)
    version = table.describe().version
    upsert(
        table, [*first_batch, (JANUARY, "a", 9, 4)], incoming_wins_ties=incoming_wins
    )
    assert (list_data_files(table), table.describe().version) == (files, version)
    upsert(
        table, [*first_batch, (JANUARY, "b", 2, 6)], incoming_wins_ties=incoming_wins
    )
    upsert(table, [(JANUARY, "b", 3, 7)], incoming_wins_ties=incoming_wins)
    assert files < list_data_files(table) and len(list_data_files(table)) == 2

    assert compact(table) == 3 and len(list_data_files(table)) == 1
    assert upsert(table, [(JANUARY, "b", 4, 8)]) == (0, 1, 3)
    assert_rows(
        table.spark.read.parquet(table.path).drop(PARTITION_COLUMN),
        [*first_batch, (JANUARY, "b", 4, 8)],
    )
    assert sorted(pd.read_parquet(table.path)["stamp"]) == [5, 5, 8]


def test_single_key_update_rewrites_one_bucket(table):
    upsert(table, [(JANUARY, str(n), n, 1) for n in range(100)], monthly_by=None)
    files_before = list_data_files(table)
    upsert(table, [(JANUARY, "7", 0, 2)], monthly_by=None)
    assert len(files_before) == len(list_data_files(table)) == merging.BUCKETS
    assert len(files_before - list_data_files(table)) == 1


def test_empty_table_is_readable_by_spark_and_pandas(table):
    assert upsert(table, []) == (0, 0, 0)
    assert (
        table.spark.read.parquet(table.path).count()
        == len(pd.read_parquet(table.path))
        == 0
    )


def test_large_partition_is_split_across_tasks(spark, table, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    batch_df = spark.range(8000, numPartitions=8).selectExpr(
        f"'{JANUARY}' date", "id title", "1 stamp"
    )
    merge(table, batch_df, KEYS, ["stamp"], monthly_by="date")
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(table)) < 2500
    )


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    batch_df = spark.createDataFrame(
        [(JANUARY, "placeholder", n, 1) for n in range(99)], REVENUE_SCHEMA
    )
    stored_df = batch_df.withColumn(FILE_COLUMN, F.lit("a file"))
    plan = executed_plan(
        merging._compare(batch_df, stored_df, KEYS, ["stamp"], ["stamp"])
    )
    (pre_shuffle_plan,) = plan.split("Exchange")[1:]
    assert "partial_max" in pre_shuffle_plan


def test_write_plan_has_a_single_shuffle(table, monkeypatch, spread_out):
    plans, original_write = [], StoredTable._write

    def write_spy(self, df, previous_metadata):
        plans.append(executed_plan(df))
        return original_write(self, df, previous_metadata)

    monkeypatch.setattr(StoredTable, "_write", write_spy)
    upsert(table, [(JANUARY, "a", 1, 1), (JANUARY, "a", 2, 2), (JANUARY, "b", 1, 1)])
    upsert(table, [(JANUARY, "b", 3, 3)])
    assert [plan.count("- Exchange ") for plan in plans] == [1, 1]
    assert_rows(table.read(), [(JANUARY, "a", 2, 2), (JANUARY, "b", 3, 3)])


def test_hot_key_is_deduplicated_early_to_avoid_skew(spark, table, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    batch_df = spark.range(2000).selectExpr(
        f"'{JANUARY}' date",
        "if(id < 9, string(id), NULL) title",
        "id revenue",
        "id % 3 stamp",
    )
    deduplicated_df, partition_sizes = merging._PartitionScheme(
        KEYS, "date", 1
    ).size_up(batch_df, ["stamp"])
    assert (deduplicated_df.count(), partition_sizes) == (10, {202401: 2000})
    merge(table, batch_df, KEYS, ["stamp"], monthly_by="date")
    other_rows = [(JANUARY, str(n), n, n % 3) for n in range(9)]
    assert_rows(table.read(), [(JANUARY, None, 1997, 2), *other_rows])


@pytest.mark.parametrize("monthly_by", ["date", None])
def test_initial_batch_is_scanned_once_to_count_and_once_to_write(
    spark, table, configure, counting, monthly_by
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    # The malformed dates are synthetic test data.
    dates = [
        JANUARY,
        "2024-01-06",
        FEBRUARY,
        "2024-02-30",
        "1500-03-01",
        "bad",
        "",
        None,
    ]
    keys = [
        (date, title) for date in dates for title in [None, "", *map(str, range(40))]
    ]
    latest_rows = [(*key, None, 2) for key in keys]
    rows = [*latest_rows, *((*key, 7, 1) for key in keys), *latest_rows]
    batch_df, rows_read = counting(spark.createDataFrame(rows, REVENUE_SCHEMA))
    merge(table, batch_df, KEYS, ["stamp"], monthly_by=monthly_by)
    assert rows_read.value == 2 * len(rows)
    assert_rows(table.read(), latest_rows)


def test_rewritten_partition_is_split_across_tasks_by_title(table, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    stored_rows = [
        (f"2024-01-{day}", str(n), n, 1) for n in range(600) for day in range(18, 22)
    ]
    updates = [(date, title, None, 2) for date, title, *_ in stored_rows[::4]]
    upsert(table, stored_rows)
    assert upsert(table, updates) == (0, 600, 2400)
    titles_per_file = [
        pq.ParquetFile(file).read()["title"].to_pylist()
        for file in list_data_files(table)
    ]
    assert (
        max(map(len, titles_per_file))
        < 600
        == sum(len(set(titles)) for titles in titles_per_file)
    )
    assert_rows(table.read(), [*updates, *(set(stored_rows) - set(stored_rows[::4]))])


@pytest.mark.parametrize(
    "date", ["concat('2024-01-', 10 + id % 19)", "concat('no date at ', id)"]
)
def test_frequent_title_does_not_cause_task_skew(spark, configure, date):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    batch_df = spark.range(4000).selectExpr(
        f"{date} date",
        "if(id % 5 = 0, 'Major', string(id)) title",
        "id revenue",
        "1 stamp",
    )
    scheme = merging._PartitionScheme(KEYS, "date", 1)
    task_sizes_df = (
        scheme.deal(*scheme.size_up(batch_df, ["stamp"]))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for _, count in task_sizes_df.collect()) < 400


def test_rows_are_kept_when_their_partition_size_is_unknown(spark):
    rows = [(JANUARY, "a", 1, 1), (FEBRUARY, "a", 2, 2), (FEBRUARY, "a", 3, 1)]
    batch_df = spark.createDataFrame(rows, REVENUE_SCHEMA)
    scheme = merging._PartitionScheme(KEYS, "date", 1)
    assert_rows(
        scheme.best_rows(batch_df, ["stamp"], {202401: 100_000}).drop(PARTITION_COLUMN),
        rows[:2],
    )


@pytest.fixture
def compared(monkeypatch):
    """Record how many incoming and stored rows each merge sorts and shuffles for comparison."""
    counts, original_compare = [], merging._compare

    def compare_spy(batch_df, stored_df, *args):
        counts.append((batch_df.count(), stored_df.count()))
        return original_compare(batch_df, stored_df, *args)

    monkeypatch.setattr(merging, "_compare", compare_spy)
    return counts


def test_rows_in_new_partition_skip_comparison(table, compared):
    upsert(table, [(JANUARY, "a", 1, 1)])
    batch = [(JANUARY, "a", 2, 2), (FEBRUARY, "a", 4, 2), (FEBRUARY, None, None, 2)]
    assert upsert(table, [*batch, (FEBRUARY, "a", 3, 2), (FEBRUARY, None, 9, 1)]) == (
        2,
        1,
        3,
    )
    assert compared == [(1, 1)]
    assert_rows(table.read(), batch)


def test_few_late_arriving_rows_add_only_one_batch_scan(spark, table, counting):
    stored_rows = [(JANUARY, "a", 1, 5), (JANUARY, None, 1, 5), (None, None, 1, 5)]
    upsert(table, stored_rows)
    applied_late_rows = [
        (JANUARY, None, None, 6),
        (None, None, 2, 5),
        (JANUARY, "", 3, 1),
    ]
    new_rows = [(FEBRUARY, str(n), n, 6) for n in range(40)]
    rows = [(JANUARY, "a", 9, 4), *applied_late_rows, *new_rows, *applied_late_rows]
    batch_df, rows_read = counting(spark.createDataFrame(rows, REVENUE_SCHEMA))
    result = merge(table, batch_df, KEYS, ["stamp"], monthly_by="date")
    assert (result.inserted, result.updated, rows_read.value) == (41, 3, 3 * len(rows))
    assert_rows(table.read(), [stored_rows[0], *applied_late_rows, *new_rows])


def test_batch_mostly_in_existing_partitions_is_not_checkpointed(table, monkeypatch):
    upsert(table, [(JANUARY, "a", 1, 1)])
    checkpoint_row_counts = []
    original_checkpoint = merging.checkpoint

    def checkpoint_spy(df):
        checkpoint_row_counts.append(df.count())
        return original_checkpoint(df)

    monkeypatch.setattr(merging, "checkpoint", checkpoint_spy)
    assert upsert(table, [(JANUARY, "a", 2, 2)] * 9 + [(FEBRUARY, "a", 1, 2)]) == (
        1,
        1,
        2,
    )
    assert checkpoint_row_counts == [1]


def test_unmatched_stored_rows_skip_comparison(table, compared):
    unmatched_rows = [(JANUARY, str(n), n, 1) for n in range(100)]
    upsert(table, [*unmatched_rows, (JANUARY, None, 1, 1)])
    assert upsert(table, [(JANUARY, None, 2, 2)]) == (0, 1, 101)
    assert compared == [(1, 1)]
    assert_rows(table.read(), [*unmatched_rows, (JANUARY, None, 2, 2)])


def test_history_is_filtered_to_removed_keys_before_shuffle(spark, table, spread_out):
    upsert(table, [(JANUARY, "7", 0, 999), (JANUARY, None, 0, 999)])
    history_df = spark.range(200).selectExpr(
        f"'{JANUARY}' date",
        "string(nullif(id % 100, 0)) title",
        "id revenue",
        "id stamp",
    )
    replacements_df = merging.find_replacement_rows(
        table, table.read(), history_df, ["stamp"]
    )
    assert_rows(replacements_df, [(JANUARY, "7", 107, 107), (JANUARY, None, 100, 100)])
    pre_shuffle_plan = (
        executed_plan(replacements_df).split("Range (")[0].split("Exchange")[-1]
    )
    assert "BroadcastHashJoin" in pre_shuffle_plan


@pytest.mark.parametrize("renames", range(8))
def test_upsert_is_atomic_when_interrupted_at_any_step(table, stopping_after, renames):
    stored_rows = [(JANUARY, "a", 1, 1), (JANUARY, "b", 1, 1)]
    batch = [(JANUARY, "a", 2, 2), (FEBRUARY, "a", 3, 2)]
    upsert(table, stored_rows)
    with stopping_after(renames):
        upsert(table, batch)
    assert_rows(table.read(), stored_rows if renames < 2 else [*batch, stored_rows[1]])
    assert upsert(table, batch)[2] == 3
    assert_rows(
        table.spark.read.parquet(table.path).drop(PARTITION_COLUMN),
        [*batch, stored_rows[1]],
    )


def test_rejects_batch_that_gains_a_partition_after_sizing(spark, table, monkeypatch):
    upsert(table, [(FEBRUARY, "a", 1, 1)])
    original_compare = merging._compare
    changed_df = spark.createDataFrame([(FEBRUARY, "a", 1, 2)], REVENUE_SCHEMA)
    monkeypatch.setattr(
        merging, "_compare", lambda _, *args: original_compare(changed_df, *args)
    )
    with pytest.raises(RuntimeError, match="batch changed"):
        upsert(table, [(JANUARY, "b", 1, 2)])
    assert_rows(table.read(), [(FEBRUARY, "a", 1, 1)])


def test_concurrent_writer_with_stale_version_fails(table):
    upsert(table, [(JANUARY, "a", 1, 1)])
    stale_metadata = table.describe()
    upsert(table, [(JANUARY, "b", 1, 1)])
    with pytest.raises(RuntimeError, match="another writer"):
        table.exchange(
            [], table.read().withColumn(PARTITION_COLUMN, F.lit(0)), stale_metadata, 3
        )
    assert table.read().count() == 2


@pytest.mark.parametrize("name", ["table", "table/part-0.parquet"])
def test_non_table_target_is_rejected_and_left_unchanged(table, tmp_path, name):
    unrelated_file = tmp_path / name
    unrelated_file.parent.mkdir(exist_ok=True)
    # Simulate a target that cannot be read as a table.
    unrelated_file.write_text("not Parquet")
    with pytest.raises(OSError, match="not a readable table"):
        upsert(table, [(JANUARY, "a", 1, 1)])
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [unrelated_file]


def test_upsert_into_corrupt_table_fails_without_changing_version(
    table, tmp_path, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    upsert(table, [(JANUARY, "a", 1, 1)])
    # Simulate a corrupt data file.
    next(tmp_path.rglob("part-*.parquet")).write_text("damaged")
    state_before = table.describe(), list_data_files(table)
    with pytest.raises(Py4JJavaError):
        upsert(table, [(JANUARY, "b", 1, 2)])
    assert (table.describe(), list_data_files(table)) == state_before


def test_merge_rejects_partitioning_and_column_type_changes(table):
    upsert(table, [(JANUARY, "a", 1, 1)])
    with pytest.raises(ValueError, match="laid out"):
        upsert(table, [], monthly_by=None)
    with pytest.raises(ValueError, match="part of the key"):
        upsert(table, [], monthly_by="stamp")
    with pytest.raises(ValueError, match="revenue is bigint"):
        upsert(table, [], REVENUE_SCHEMA.replace("revenue long", "revenue string"))
