"""Tests for file tables, bronze tables, feed parsing and the run log."""

import os
import random
from itertools import product

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.plans.loading import append_parquet, incremental_scan
from reelmart.schemas import REVENUE_CORRECTIONS, REVENUE_LOADS, INGESTION_TIME
from reelmart.sources.feed import FeedFormat, scan_lines
from reelmart.sources.files import FileTable
from reelmart.sources.loads import RECEIPT, LoadTable
from reelmart.sources.run_log import RunLog, job_states
from reelmart.sources.stored import StoredTable
from reelmart.sources.swap import SwappedFolder
from tests.compare import assert_rows
from tests.exports import (
    HEADER,
    write_feed_file,
    load,
    ingestion_values,
    write,
    write_rows,
)

TEXT_SCHEMA = StructType().add("a", "string").add("b", "string").add("n", "long")


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_appended_values_round_trip(spark, tmp_path, file_format):
    rng = random.Random(1)
    tokens = [
        *",\"\\\n\r\t #'é",
        "\r\n",
        '""',
        "NA",
        "null",
        "007",
        "\N{CLAPPER BOARD}",
        "\0",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    rows = [(random_text(), random_text(), n) for n in range(1_500)] + [
        (None, None, None),
        ("x" * 50_000, "", 1),
    ]
    table = FileTable(spark, tmp_path / "table", file_format, TEXT_SCHEMA)
    table.append(spark.createDataFrame(rows, TEXT_SCHEMA))
    table.append(spark.createDataFrame([(5, "only a")], "n long, a string"))
    if file_format == "csv":
        rows = [(a or None, b or None, n) for a, b, n in rows]
    assert_rows(table.read(), [*rows, ("only a", None, 5)])


def test_large_csv_append_is_read_in_multiple_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    df = spark.range(450_000, numPartitions=1)
    table = FileTable(spark, tmp_path, "csv", df.schema)
    table.append(df)
    by_partition = (
        table.read().selectExpr("spark_partition_id() task", "id").groupBy("task")
    )
    assert_rows(by_partition.count().drop("task"), [(200_000,), (200_000,), (50_000,)])
    assert table.read().distinct().count() == 450_000


@pytest.mark.parametrize("folder", ["", "missing"])
def test_unknown_format_is_rejected_whether_or_not_target_exists(
    spark, tmp_path, folder
):
    with pytest.raises(ValueError, match="unknown format"):
        FileTable(spark, tmp_path / folder, "xlsx", TEXT_SCHEMA)


def test_partition_column_keeps_declared_type_and_position(spark, tmp_path):
    table = FileTable(spark, tmp_path, "parquet", TEXT_SCHEMA, partition_by=["a"])
    table.append(spark.createDataFrame([("007", "x", 1)], TEXT_SCHEMA))
    assert (tmp_path / "a=007").is_dir()
    assert_rows(table.read(), [("007", "x", 1)])


def test_append_rejects_column_not_in_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="not in the table's schema"):
        FileTable(spark, tmp_path, "csv", TEXT_SCHEMA).append(spark.range(1))


@pytest.fixture
def bronze(spark, tmp_path):
    return LoadTable(spark, tmp_path / "bronze", REVENUE_LOADS)


def make_loads_df(spark, *ingestion_times):
    return spark.createDataFrame(
        [load("d", "t", 1, ts) for ts in ingestion_times], REVENUE_LOADS
    )


def collect_ingestion_times(df):
    return sorted(row[0] for row in df.select(INGESTION_TIME).collect())


def make_file_loads_df(spark, *ingestion_times):
    """Build one row per ingestion time, using that time as the source file identifier."""
    return make_loads_df(spark, *ingestion_times).withColumn(
        RECEIPT, F.col(INGESTION_TIME).cast("string")
    )


def test_each_file_is_ingested_once_regardless_of_ingestion_time(spark, bronze):
    assert bronze.read_or_empty().count() == 0
    assert bronze.append_files(make_file_loads_df(spark, 1, 1, 2)) == 3
    initial_files = set(bronze.read().inputFiles())
    assert bronze.append_files(make_file_loads_df(spark, 1, 2, 3)) == 1
    assert (
        bronze.append_files(
            make_file_loads_df(spark, 3).withColumn(RECEIPT, F.lit("another"))
        )
        == 1
    )
    assert initial_files < set(bronze.read().inputFiles())
    assert collect_ingestion_times(spark.read.parquet(bronze.path)) == [1, 1, 2, 3, 3]


def test_second_correction_batch_with_same_timestamp_is_ingested_once(spark, tmp_path):
    def make_correction_batch(row_id):
        return [(row_id, "t", "d", None, 1, 1, *ingestion_values(1))]

    export = write(
        tmp_path,
        revenue_loads=[load("d", "t", 1, 1)],
        revenue_corrections=make_correction_batch("x"),
    )
    target = str(tmp_path / "bronze")
    assert append_parquet(spark, export, target).count() == 2
    write_rows(
        tmp_path / "revenue_corrections.parquet",
        REVENUE_CORRECTIONS,
        make_correction_batch("y"),
    )
    for _ in range(2):
        corrections_df = append_parquet(spark, export, target).where("tickets = 1")
        assert_rows(corrections_df.select("id"), ["x", "y"])


def test_append_batch_is_idempotent(spark, bronze):
    appended_counts = [
        bronze.append_batch(make_loads_df(spark, 1), "stream", batch_id)
        for batch_id in (0, 0, 1, 1)
    ]
    assert appended_counts == [1, 0, 1, 0]
    assert collect_ingestion_times(bronze.read()) == [1, 1]


@pytest.mark.parametrize("renames", range(3, 12))
def test_interrupted_append_recovers_without_duplicates(
    spark, bronze, stopping_after, renames
):
    bronze.append(make_loads_df(spark, 2))
    with stopping_after(renames):
        bronze.append_files(make_file_loads_df(spark, 1, 2, 3))
    assert bronze.landed_since(0)[0] == 1
    bronze.append_files(make_file_loads_df(spark, 1, 2, 3))
    assert collect_ingestion_times(bronze.read()) == [1, 2, 2, 3]
    assert bronze.landed_since(1) == (2, [1, 2, 3])


def test_incremental_scan_prunes_partitions_up_to_watermark(spark, tmp_path):
    bronze = LoadTable(spark, tmp_path / "bronze/revenues", REVENUE_LOADS)
    bronze.append(make_loads_df(spark, 100, 200))
    RunLog(spark, tmp_path / "runs").record("silver_revenues", "success", 100)
    # Simulate a corrupt file.
    next(tmp_path.glob(f"bronze/revenues/{INGESTION_TIME}=100/part-*")).write_text(
        "damaged"
    )
    paths_before = set(tmp_path.rglob("*"))
    assert_rows(incremental_scan(spark, str(tmp_path)), [load("d", "t", 1, 200)])
    assert bronze.read(after=200).count() == 0
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("renames", range(1, 5))
def test_replace_leaves_no_stale_rows_after_interruption(
    spark, tmp_path, stopping_after, renames
):
    table = StoredTable(spark, tmp_path / "gold")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(spark.range(5)) == 5
    with stopping_after(renames):
        table.replace(spark.range(4))
    assert table.read().count() == (5 if renames < 2 else 4)
    table.prepare()
    assert table.replace(table.read().where("id < 2")) == 2
    assert_rows(spark.read.parquet(table.path), [(0,), (1,)])
    assert sorted(pd.read_parquet(table.path)["id"]) == [0, 1]
    assert len(SwappedFolder(spark, table.path).superseded()) == (
        2 if renames < 2 else 3
    )


def read_feed_lines(spark, path, feed_format=FeedFormat()):
    return feed_format.split_headers(scan_lines(spark.read, str(path)), str(path))[0]


def read_feed(spark, path, **options):
    feed_format = FeedFormat(**options)
    return [
        df.drop(RECEIPT)
        for df in feed_format.sort_out(read_feed_lines(spark, path, feed_format))
    ]


def test_malformed_line_does_not_affect_adjacent_lines(spark, tmp_path):
    # The truncated line is synthetic test data.
    lines = [
        '1,d,"a ""q"", b",12.0,,NA',
        '2,d,"cut of',
        '#3,d," x\r",n/a,"7",-',
        HEADER,
    ]
    write_feed_file(tmp_path, 86_400, *lines)
    valid_df, rejected_df = read_feed(spark, tmp_path)
    expected = [
        ("1", "d", 'a "q", b', 12, None, "NA"),
        ("#3", "d", " x\r", None, 7, "-"),
        ("id", "date", "title", None, None, "distributor"),
    ]
    assert_rows(valid_df, [(*row, 86_400, "1970-01-02") for row in expected])
    assert_rows(
        rejected_df, [("takings.csv", lines[1], "malformed", 86_400, "1970-01-02")]
    )


def test_reads_single_file_with_custom_format(spark, tmp_path):
    file = tmp_path / "takings.csv"
    file.write_bytes('any;header\r\nNA;"NA";"Amé;lie";5;6;x,y\r\n'.encode("latin-1"))
    os.utime(file, (90_000, 90_000))
    valid_df, _ = read_feed(
        spark, file, delimiter=";", encoding="ISO-8859-1", null_tokens=["NA"]
    )
    assert_rows(valid_df, [(None, None, "Amé;lie", 5, 6, "x,y", 90_000, "1970-01-02")])


def test_raw_lines_preserve_special_characters(spark, tmp_path):
    characters = ',"\\ \t\0#é\N{BYTE ORDER MARK}'
    lines = [
        "".join(prefix) + "x" + prefix[0] for prefix in product(characters, repeat=3)
    ]
    write_feed_file(tmp_path, 1, *lines)
    assert_rows(read_feed_lines(spark, tmp_path).select("line"), zip(lines))


def test_multi_partition_read_drops_only_header(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    write_feed_file(tmp_path, 1, *(f"{n},d,t,{n},1,x" for n in range(500)))
    valid_df, _ = read_feed(spark, tmp_path)
    assert valid_df.select(F.spark_partition_id()).distinct().count() > 5
    assert_rows(valid_df.select("revenue"), zip(range(500)))


def test_watermark_is_monotonic_and_advances_only_on_success(spark, tmp_path):
    log = RunLog(spark, tmp_path / "runs")
    job_id = "silver/a b@site1"
    assert log.progress(job_id).watermark == 0
    for status, watermark in [
        ("success", 5),
        ("success", 3),
        ("success", None),
        ("failed", 9),
    ]:
        log.record(job_id, status, watermark)
    log.record("other", "success", 99)
    assert log.progress(job_id).watermark == 5
    states_df = job_states(log.read()).select("job_id", "last_run_status", "watermark")
    assert_rows(states_df, [(job_id, "failed", 5), ("other", "success", 99)])


def test_failed_write_task_is_retried_without_loss_or_duplicates(spark, bronze):
    def crash_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    df = make_loads_df(spark, *[1, 2] * 50).mapInArrow(
        crash_on_first_attempt, REVENUE_LOADS
    )
    assert bronze.append(df) == 100
    assert collect_ingestion_times(bronze.read()) == [1] * 50 + [2] * 50
