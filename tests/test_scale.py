"""Physical plan checks for scalability problems that small datasets would not reveal."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reelmart.operators.components import connected_components
from reelmart.operators.joins import bloom_prefilter, skew_aware_join
from reelmart.plans.catalog import discover_queries
from reelmart.plans.export import Export
from reelmart.reports.charts import daily_chart
from reelmart.reports.selection import Selection
from reelmart.session import scratch_path, get_shared_dir
from reelmart.star import build_distributors, build_facts, with_dates, with_distributor
from tests.compare import executed_plan, collect_sorted


@pytest.fixture
def plan(spark, sample, configure, spread_out):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: executed_plan(discover_queries()[name](spark, sample))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("dedup_earliest", 1),
        ("duplicate_keys", 1),
        ("flatten_payloads", 0),
        ("daily_revenue", 3),
        ("restated_monthly_revenue", 2),
        ("run_coverage", 2),
        ("opening_week", 2),
        ("release_runs", 2),
        ("rating_history", 2),
        ("top_movies_by_revenue", 3),
        ("revenue_with_rating_as_of", 3),
        ("filter_cascade", 5),
        ("filter_options", 7),
        ("daily_chart", 6),
    ],
)
def test_queries_scan_tables_once_and_run_in_jvm(plan, name, shuffles):
    plan_text = plan(name)
    tables = re.findall(r"FileScan.*?(\w+)\.parquet", plan_text)
    assert len(tables) == len(set(tables)) > 0
    assert len(re.findall(r"- Exchange ", plan_text)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)


def test_deduplication_applies_group_limit_before_shuffle(plan):
    pre_shuffle_plan = plan("dedup_earliest").split("Exchange")[1]
    assert re.search(r"WindowGroupLimit .*, 1, Partial", pre_shuffle_plan)


def test_top_movies_per_distributor_applies_partial_group_limit(plan):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", plan("top_movies_per_distributor")
    )


def test_daily_chart_avoids_per_day_window_over_all_movies(plan):
    daily_window_sort_keys = re.findall(
        r"Window \[.*\], \[date#\d+\], \[(\w+)#", plan("daily_chart")
    )
    assert daily_window_sort_keys == ["_band"]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("run_gaps", ["date", "title"]),
        ("daily_revenue", ["id", "date", "title", "revenue", "_tf_ingestion_time"]),
    ],
)
def test_scan_prunes_unused_columns(plan, name, columns):
    assert (
        re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan(name)).group(1))
        == columns
    )


def test_title_filter_is_pushed_down(plan):
    assert "EqualTo(title,Untitled Preview)" in plan("title_history")


def test_payloads_are_parsed_once(plan):
    assert (
        len(
            re.findall(
                r"from_json\(ArrayType\(StructType\(StructField\(seal",
                plan("flatten_payloads"),
            )
        )
        == 1
    )


def test_date_range_is_pushed_down_to_fact_scan(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    warehouse = Export(spark, sample).warehouse()
    warehouse.run(
        *(job_id for job_id in warehouse.jobs if not job_id.startswith("bronze"))
    )
    march = Selection(first_day=date(2024, 3, 1), last_day=date(2024, 3, 31))
    plan_text = executed_plan(warehouse.star().wide().where(march.condition()))
    assert (
        "GreaterThanOrEqual(date,2024-03-01), LessThanOrEqual(date,2024-03-31)"
        in plan_text
    )


@pytest.fixture
def lopsided(spark, configure, spread_out):
    """Return skewed revenue rows (a third from one distributor), with AQE size thresholds lowered."""
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(18_000, numPartitions=6).selectExpr(
        "'2024-01-05' AS date",
        "md5(string(id)) AS title",
        "if(id % 3 = 0, 0, id) AS revenue",
        "id AS theaters",
        "if(id % 3 = 0, 'Major', string(id)) AS distributor",
    )


def test_distributor_join_splits_skewed_partition(lopsided):
    joined_df = with_distributor(build_facts(lopsided), build_distributors(lopsided))
    assert "skew=true" in executed_plan(joined_df)


def test_skew_aware_join_to_aggregate_splits_skewed_partition(lopsided):
    counts_df = lopsided.groupBy("distributor").count()
    assert "skew=true" not in executed_plan(lopsided.join(counts_df, "distributor"))
    assert "skew=true" in executed_plan(
        skew_aware_join(lopsided, counts_df, "distributor")
    )


def test_daily_chart_spreads_tied_ranks_across_partitions(lopsided):
    chart_df = daily_chart(with_dates(lopsided))
    partition_counts_df = chart_df.groupBy(F.spark_partition_id()).agg(F.count("rank"))
    assert max(count for _, count in partition_counts_df.collect()) < 6_000


def test_size_estimates_do_not_compound_across_iterations(spark):
    labels_df = connected_components(
        spark.range(200).selectExpr("id a", "id + 1 b"), 50
    )
    assert labels_df.select("component").distinct().count() == 1
    estimated_bytes = (
        labels_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert int(str(estimated_bytes)) < 10**30


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(5000).selectExpr(
        "nullif(id, 0) a", "nullif(string(id % 7), '0') b"
    )
    keys_df = df.where("a IS NULL OR a % 50 = 0")
    candidates = collect_sorted(
        bloom_prefilter(df, keys_df.union(keys_df), ["a", "b"], words=32)
    )
    assert (
        set(collect_sorted(keys_df)) <= set(candidates)
        and len(set(candidates)) == len(candidates) < 300
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_cluster_never_falls_back_to_local_directory():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
