"""Tests for load rollback and cleanup of superseded files, with hand-computed expected rows."""

import pandas as pd
import pytest

from reelmart.cli import main
from reelmart.jobs.settings import SettingsError
from reelmart.jobs.warehouse import Warehouse
from reelmart.plans.dashboard import kpi_summary
from reelmart.schemas import REVENUE_LOADS, INGESTION_TIME
from reelmart.sources import swap
from reelmart.sources.stored import StoredTable
from reelmart.streaming.file_stream import FileStream
from reelmart.streaming.revenues import upsert_revenues
from tests.compare import assert_rows
from tests.exports import load

LOADS = [
    load("2024-01-05", "Alpha", 10, 100),
    load("2024-01-05", "Alpha", 1_000, 200),
    load("2024-01-06", "Alpha", 2_000, 200),
    load("2024-01-06", "Alpha", 20, 300),
    load("2024-02-01", "Beta", 3_000, 200),
    load("2024-03-01", "Gamma", 40, 100),
    load(None, None, 5, 100),
    load(None, None, 5, 200),
]
EXPECTED_CHANGES = [
    ("Alpha", "restored", 1_000, 10, 100),
    ("Beta", "removed", 3_000, None, None),
    (None, "restored", 5, 5, 100),
]
REVENUES_AFTER_ROLLBACK = [5, 10, 20, 40]


@pytest.fixture
def landed(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.table("bronze_revenues").append(
        spark.createDataFrame(LOADS, REVENUE_LOADS)
    )
    warehouse.table("bronze_metadata").prepare()
    warehouse.run("silver_metadata")
    return warehouse


@pytest.fixture
def merged(landed):
    landed.run("silver_revenues")
    return landed


def select_change_columns(changes_df):
    return changes_df.select(
        "title", "action", "withdrawn_revenue", "revenue", INGESTION_TIME
    )


def revenues(warehouse, job_id):
    return sorted(pd.read_parquet(warehouse.table(job_id).path)["revenue"])


def test_rollback_permanently_removes_load_from_silver_and_gold(
    spark, merged, tmp_path
):
    merged.publish()
    bronze_paths = set(tmp_path.glob("bronze/**/*"))
    march_files = set(tmp_path.glob("silver/revenues/*=202403/*"))
    for _ in range(2):
        assert_rows(select_change_columns(merged.withdraw(200)), EXPECTED_CHANGES)
        assert (
            revenues(merged, "silver_revenues")
            == revenues(merged, "fact_revenues")
            == REVENUES_AFTER_ROLLBACK
        )
    assert_rows(
        merged.read("dim_movies").select("title"), zip([None, "Alpha", "Gamma"])
    )
    assert merged.table("silver_revenues").describe().rows == 4
    assert set(tmp_path.glob("bronze/**/*")) == bronze_paths
    assert (
        march_files and set(tmp_path.glob("silver/revenues/*=202403/*")) == march_files
    )

    merged.with_settings("silver_revenues", mode="replace").run("silver_revenues")
    replay_stream = FileStream(
        merged.table("bronze_revenues").path, str(tmp_path / "offsets")
    )
    upsert_revenues(
        spark, replay_stream, merged.table("silver_revenues").path
    ).awaitTermination()
    assert revenues(merged, "silver_revenues") == REVENUES_AFTER_ROLLBACK
    assert kpi_summary(spark, merged.root, layer="bronze").first().total_revenue == sum(
        REVENUES_AFTER_ROLLBACK
    )


def test_second_rollback_does_not_restore_previously_withdrawn_load(merged, capsys):
    merged.withdraw(200)
    assert_rows(
        select_change_columns(merged.withdraw(300)),
        [("Alpha", "removed", 20, None, None)],
    )
    main(["withdraw", merged.root, "100"])
    assert "Gamma|removed" in capsys.readouterr().out
    assert (
        revenues(merged, "silver_revenues") == revenues(merged, "fact_revenues") == []
    )


@pytest.mark.parametrize("renames", [0, 3, 8, 14])
def test_regular_run_completes_interrupted_rollback(merged, stopping_after, renames):
    with stopping_after(renames):
        merged.withdraw(200)
    merged.run("silver_revenues")
    assert revenues(merged, "silver_revenues") == REVENUES_AFTER_ROLLBACK
    assert_rows(select_change_columns(merged.withdraw(200)), EXPECTED_CHANGES)


def test_rollback_is_allowed_before_merge_but_not_before_ingestion(landed):
    with pytest.raises(ValueError, match="no load stamped 250"):
        landed.withdraw(250)
    with pytest.raises(SettingsError, match="merges no loads"):
        landed.withdraw(200, "fact_revenues")
    assert_rows(select_change_columns(landed.withdraw(200)), [])
    assert revenues(landed, "fact_revenues") == REVENUES_AFTER_ROLLBACK


def test_refreshes_within_one_run_leave_no_superseded_files(spark, merged, tmp_path):
    for ingestion_time in (400, 500):
        restated_df = spark.createDataFrame(
            [load("2024-01-05", "Alpha", ingestion_time, ingestion_time)], REVENUE_LOADS
        )
        merged.table("bronze_revenues").append(restated_df)
        merged.run("silver_revenues", "fact_revenues")
    assert revenues(merged, "fact_revenues") == [5, 20, 40, 500, 3_000]
    assert not list(tmp_path.glob("*/*.changes/**/*.parquet"))


def test_cleanup_retains_files_from_previous_runs_and_other_writers(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "gold")
    table.replace(spark.range(3))
    # Simulate a new run, which starts with no tracked files.
    swap._tracked_files.clear()
    previous_run_files = {file.name for file in tmp_path.glob("gold/*.parquet")}
    table.replace(spark.range(4))
    pd.DataFrame({"id": [9]}).to_parquet(tmp_path / "gold" / "part-other.parquet")
    table.replace(spark.range(5))
    retained_files = {file.name for file in tmp_path.glob("_gold.changes/**/*.parquet")}
    assert retained_files == previous_run_files | {"part-other.parquet"}
