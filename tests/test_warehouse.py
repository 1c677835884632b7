"""End-to-end job tests from CSV files to the dashboard, on data small enough to verify by hand."""

import json
import os
import shutil
from datetime import date

import pandas as pd
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from reelmart.cli import main
from reelmart.jobs.dashboard import Dashboard
from reelmart.jobs.serving import CHARTS, serve_report
from reelmart.jobs.settings import SettingsError
from reelmart.jobs.warehouse import Warehouse
from reelmart.plans.catalog import discover_queries
from reelmart.quality.gold import data_quality_report, join_audit
from reelmart.reports.selection import Selection
from reelmart.schemas import LOOKUP_RESPONSES, QUARANTINE, INGESTION_TIME
from reelmart.sources.loads import LoadTable
from reelmart.sources.run_log import RunLog, job_states
from tests.compare import assert_rows, executed_plan, collect_sorted
from tests.exports import HEADER, write_feed_file, write_rows

# Synthetic lookup service responses.
RESPONSES = {
    "Alpha": {
        "Title": "Alpha",
        "Year": "1999",
        "Genre": "Drama, Music",
        "imdbRating": "7.9",
        "Ratings": [{"Source": "Internet Movie Database", "Value": "8.0/10"}],
    },
    "Beta": {"Title": "Beta", "Year": "2001", "Genre": "Musical", "imdbRating": "5.0"},
    "Delta": {"Title": "DELTA", "Genre": "Drama", "imdbRating": "N/A"},
    "Gamma": {"Response": "False", "Error": "No such film."},
}

EXPECTED_CONTROL_TOTALS = [
    ("bronze_revenues", 6, 4, 900),
    ("bronze_metadata", 3, 3, None),
    ("silver_revenues", 5, 4, 800),
    ("silver_metadata", 3, 3, None),
    ("dim_distributor", 4, None, None),
    ("dim_movies", 4, 4, None),
    ("fact_revenues", 5, None, 800),
]


def prepare(spark, root) -> Warehouse:
    # The feed files, including the one malformed line, are synthetic test data.
    feed_dir = root / "feed"
    write_feed_file(
        feed_dir,
        100,
        "r1,2024-01-05,Alpha,100,10,Acme",
        "r2,2024-01-06,Alpha,200,20,Acme",
        "r3,2024-01-05,Beta,50,,-",
        "r4,2024-02-05,Gamma,,5,",
        "too,few,fields",
    )
    write_feed_file(
        feed_dir,
        200,
        "r5,2024-01-05,Alpha,150,12,Acme",
        "r6,2024-02-02,Delta,400,40,Bolt",
    )
    response_rows = [
        (n, title, 1, json.dumps(response))
        for n, (title, response) in enumerate(RESPONSES.items())
    ]
    write_rows(
        root / "lookup_responses" / "log.parquet", LOOKUP_RESPONSES, response_rows
    )
    return Warehouse(spark, root, {"bronze_metadata": {"batch_time": 300}})


@pytest.fixture
def warehouse(spark, tmp_path):
    return prepare(spark, tmp_path)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    warehouse = prepare(spark, tmp_path_factory.mktemp("warehouse"))
    warehouse.run()
    return warehouse


def get_job_statuses(warehouse) -> dict[str, str]:
    return dict(
        collect_sorted(
            job_states(warehouse.log.read()).select("job_id", "last_run_status")
        )
    )


def test_refresh_populates_all_layers_and_is_idempotent(refreshed):
    assert_rows(refreshed.reconcile(), EXPECTED_CONTROL_TOTALS)
    metrics = refreshed.run()
    assert (
        metrics["bronze_revenues"]["checked"]
        == metrics["fact_revenues"]["written"]
        == 0
    )
    assert metrics["bronze_metadata"] == {"asked": 2, "landed": 0}
    assert metrics["silver_revenues"] == {"inserted": 0, "updated": 0, "total": 5}
    assert_rows(refreshed.reconcile(), EXPECTED_CONTROL_TOTALS)
    assert get_job_statuses(refreshed) == dict.fromkeys(refreshed.jobs, "success")
    assert refreshed.log.progress("silver_revenues").watermark == 200


def test_plain_parquet_readers_see_only_current_rows(spark, warehouse, tmp_path):
    for run in range(3):
        write_feed_file(
            tmp_path / "feed", 400 + run, f"r7,2024-01-06,Alpha,{run},1,Acme"
        )
        warehouse.run("bronze_revenues", "silver_revenues", "fact_revenues")
    for path in (
        str(tmp_path / table) for table in ("silver/revenues", "gold/fact_revenues")
    ):
        assert_rows(
            spark.read.parquet(path).select("revenue"), zip([None, 2, 50, 150, 400])
        )
        assert pd.read_parquet(path)["revenue"].agg(["size", "sum"]).tolist() == [
            5,
            602,
        ]
    forced_metrics = warehouse.with_settings("fact_revenues", force=True).run(
        "fact_revenues"
    )
    assert forced_metrics == {"fact_revenues": {"total": 5, "written": 5}}


@pytest.mark.parametrize(
    ("name", "selection", "count"),
    [
        ("daily_revenue", Selection(), 4),
        ("daily_revenue", Selection(genre="Drama"), 2),
        ("top_movies_by_revenue", Selection(), 4),
        ("top_movies_by_rating", Selection(distributor="Acme"), 1),
        (
            "genre_distribution",
            Selection(first_day=date(2024, 1, 6), last_day=date(2024, 3, 1)),
            2,
        ),
        ("sample_rows", Selection(enriched_only=True), 3),
        ("run_coverage", Selection(distributor="-"), 1),
    ],
)
def test_reports_match_across_layers(spark, refreshed, name, selection, count):
    def build_report(layer):
        return discover_queries()[name](
            spark, refreshed.root, selection=selection, layer=layer
        )

    expected = collect_sorted(build_report("bronze"))
    assert len(expected) == count
    for report_df in map(build_report, (None, "gold")):
        assert "WindowGroupLimit" not in executed_plan(report_df)
        assert not any("/bronze/" in file for file in report_df.inputFiles())
        assert_rows(report_df, expected)


def test_dashboard_writes_filter_quality_and_sample_reports_for_selection(
    spark, refreshed, tmp_path
):
    def read_report(name):
        return spark.read.parquet(str(tmp_path / "dashboard" / name))

    Dashboard(spark, tmp_path / "dashboard").refresh(
        refreshed.star(), Selection(distributor="-")
    )
    assert_rows(
        read_report("filter_cascade").select("step", "records"),
        enumerate([5, 5, 5, 1, 1]),
    )
    date_bounds = [("date_min", "2024-01-05"), ("date_max", "2024-02-05")]
    distributors = [("distributor", name) for name in ("-", "Acme", "Bolt")]
    assert_rows(
        read_report("filter_options"),
        [*date_bounds, *distributors, ("genre", "Musical")],
    )
    assert_rows(read_report("data_quality_report"), [(5, 4, 4, 1, 1, 100.0, 0, 1, 0)])
    assert_rows(
        read_report("sample_rows"),
        [(1, date(2024, 1, 5), "Beta", "-", 50, None, 5.0, 1)],
    )
    assert read_report("top_movies_by_revenue").first()[-2:] == ("$0.00M", "N/A")


def test_served_report_needs_only_gold_and_matches_materialized_report(
    spark, refreshed, tmp_path
):
    gold_dir = shutil.copytree(f"{refreshed.root}/gold", tmp_path / "gold")
    selection = Selection(True, date(2024, 1, 6), date(2024, 3, 1), "Acme", "MUSIC")
    dashboard = Dashboard(spark, tmp_path / "dashboard")
    dashboard.refresh(refreshed.star(), selection, CHARTS)
    for name, stored_df in dashboard.reports().items():
        expected_df = stored_df.select(
            *(column for column in stored_df.columns if "_text" not in column)
        )
        served_df = serve_report(spark, gold_dir, name, selection)
        assert served_df.dtypes == expected_df.dtypes
        assert_rows(served_df, collect_sorted(expected_df))
    assert_rows(
        serve_report(spark, gold_dir, "kpi_summary", selection),
        [(200, 1, 20.0, 8.0, 100.0)],
    )


def test_serve_report_filters_distributor_without_join_and_rejects_invalid_input(
    spark, refreshed
):
    gold_dir = f"{refreshed.root}/gold"
    served_df = serve_report(
        spark, gold_dir, "daily_revenue", Selection(distributor="Bolt")
    )
    assert "Join" not in executed_plan(served_df)
    assert_rows(served_df, [(date(2024, 2, 2), 400)])
    with pytest.raises(FileNotFoundError, match="fact_revenues"):
        serve_report(spark, refreshed.root, "daily_revenue")
    with pytest.raises(ValueError, match="no report"):
        serve_report(spark, gold_dir, "yearly_revenue")


def test_dashboard_reports_match_expected_values(spark, refreshed, tmp_path):
    dashboard = Dashboard(spark, tmp_path / "dashboard")
    dashboard.refresh(refreshed.star())
    reports = dashboard.reports()
    formatted_kpis = "$0.0M", "4", "19", "7.0", "60%"
    assert_rows(reports["kpi_summary"], [(800, 4, 19.25, 7.0, 60.0, *formatted_kpis)])
    weekday_df = reports["weekday_revenue"].select("day_no", "revenue")
    assert_rows(weekday_df, enumerate([0, None, None, None, 600, 200, None], 1))
    assert_rows(
        reports["top_genres_by_revenue"],
        [(1, "Drama", 350), (2, "Music", 350), (3, "Musical", 50)],
    )
    assert_rows(
        reports["distributor_market_share"],
        [(1, "Bolt", 400, 50.0), (2, "Acme", 350, 43.75), (3, "-", 50, 6.25)],
    )
    assert_rows(
        reports["top_movies_by_revenue"].drop("revenue_text", "theaters_text"),
        [
            (1, "Delta", 400, 40.0, None, "Bolt"),
            (2, "Alpha", 350, 16.0, 8.0, "Acme"),
            (3, "Beta", 50, None, 5.0, "-"),
            (4, "Gamma", 0, 5.0, None, None),
        ],
    )
    assert_rows(
        reports["top_movies_by_rating"].drop("revenue_text"),
        [
            (1, "Alpha", 8.0, 350, "Drama, Music", 2024),
            (2, "Beta", 5.0, 50, "Musical", 2024),
        ],
    )


@pytest.mark.parametrize(
    ("selection", "records"),
    [
        (Selection(), 5),
        (Selection(enriched_only=True), 3),
        (Selection(first_day=date(2024, 2, 1)), 5),
        (Selection(first_day=date(2024, 1, 6), last_day=date(2024, 2, 2)), 2),
        (Selection(distributor="-"), 1),
        (Selection(genre="music"), 3),
        (Selection(genre="M.sic"), 0),
    ],
)
def test_filters_change_selected_count_but_not_table_counts(
    refreshed, selection, records
):
    aggregated_df = selection.summed(refreshed.star().wide(), "genre", "is_enriched")
    report = data_quality_report(aggregated_df, selection).first()
    assert report[:4] == (5, 4, 4, records)


def test_incremental_merge_includes_new_and_backdated_loads(warehouse, tmp_path):
    jobs = "bronze_revenues", "silver_revenues"
    bronze_metrics = warehouse.run(*jobs)["bronze_revenues"]
    line_counts = {"checked": 7, "landed": 6, "quarantined": 1}
    assert bronze_metrics == line_counts | {
        "unexpected_headers": 0,
        "rejected_files": 0,
    }

    write_feed_file(
        tmp_path / "feed",
        400,
        "r7,2024-01-06,Alpha,1,1,Acme",
        "r8,2024-03-01,Echo,2,1,Acme",
    )
    silver_metrics = warehouse.run(*jobs)["silver_revenues"]
    assert (
        silver_metrics["inserted"],
        silver_metrics["updated"],
        silver_metrics["watermark"],
    ) == (1, 1, 400)

    write_feed_file(
        tmp_path / "feed",
        300,
        "r9,2024-01-06,Alpha,9,1,Acme",
        "r0,2024-03-02,Echo,3,1,Acme",
    )
    warehouse.run(*jobs)
    latest_df = warehouse.read("silver_revenues").where("revenue < 10")
    assert_rows(latest_df.select("id"), [("r7",), ("r8",), ("r0",)])


def test_watermark_requires_no_extra_scan(warehouse, tmp_path, monkeypatch, counting):
    # The lines with no date or title are synthetic test data.
    write_feed_file(tmp_path / "feed", 300, "r7,,,9,1,Acme", "r7,,,9,1,Acme")
    write_feed_file(tmp_path / "feed", 400, "r7,,,1,1,Acme")
    warehouse.run("bronze_revenues")
    loads_df, rows_read = counting(warehouse.read("bronze_revenues"))
    monkeypatch.setattr(LoadTable, "read", lambda *_, **__: loads_df)
    ordered_by_revenue = warehouse.with_settings(
        "silver_revenues", order_by=["revenue"]
    )
    metrics = ordered_by_revenue.run("silver_revenues")["silver_revenues"]
    assert (metrics["watermark"], metrics["total"]) == (400, 6)
    assert warehouse.read("silver_revenues").where(f"{INGESTION_TIME} = 400").isEmpty()
    assert rows_read.value == 2 * 9


def test_watermark_does_not_advance_without_eligible_loads(warehouse):
    warehouse.run("bronze_revenues")
    cutoff_warehouse = warehouse.with_settings("silver_revenues", up_to=99)
    first_run, second_run = (
        cutoff_warehouse.run("silver_revenues")["silver_revenues"] for _ in range(2)
    )
    assert second_run == {"inserted": 0, "updated": 0, "total": 0}
    assert first_run == {"watermark": None, "landing": 1, **second_run}
    assert warehouse.run("silver_revenues")["silver_revenues"]["watermark"] == 200


def ingest_revenues(warehouse, **settings):
    configured_warehouse = warehouse.with_settings("bronze_revenues", **settings)
    return configured_warehouse.run("bronze_revenues")["bronze_revenues"]


def test_late_file_for_existing_batch_is_ingested_once(warehouse, tmp_path):
    ingest_revenues(warehouse)
    write_feed_file(
        tmp_path / "feed",
        100,
        "r7,2024-01-07,Alpha,1,1,Acme",
        name="rest [2] + 50%.csv",
    )
    assert [ingest_revenues(warehouse)["landed"] for _ in range(2)] == [1, 0]
    assert (
        warehouse.read("bronze_revenues").where(f"{INGESTION_TIME} = 100").count() == 5
    )


def test_files_with_same_mtime_and_overwritten_files_are_ingested_once(
    warehouse, tmp_path
):
    (tmp_path / "flat").mkdir()
    for name, row_id, mtime in [
        ("a.csv", 1, 500),
        ("b.csv", 2, 500),
        ("a.csv", 3, 600),
    ]:
        (tmp_path / "flat" / name).write_text(f"{HEADER}\n{row_id},d,t,1,1,x\n")
        os.utime(tmp_path / "flat" / name, (mtime, mtime))
        assert ingest_revenues(warehouse, source="flat")["landed"] == 1
    assert ingest_revenues(warehouse, source="flat")["checked"] == 0
    bronze_df = warehouse.read("bronze_revenues").select("id", INGESTION_TIME)
    assert_rows(bronze_df, [("1", 500), ("2", 500), ("3", 600)])


@pytest.mark.parametrize(
    ("by_name", "landed", "rejected"),
    [
        (
            False,
            [("1", 2, 300), ("3", 300, 2)],
            [("", "unexpected_header"), ("2,d,t,300,2,x,EUR", "malformed")],
        ),
        (
            True,
            [("1", 300, 2), ("2", 300, 2)],
            [("", "missing_key"), ("3,d,t,300,2,x", "rejected_file")],
        ),
    ],
)
def test_unexpected_headers_are_reported_without_data_loss(
    spark, tmp_path, by_name, landed, rejected
):
    # The invalid files are synthetic test data.
    feed_dir = tmp_path / "feed"
    swapped_header = "id,date,title,theaters,revenue,distributor"
    write_feed_file(feed_dir, 1, "1,d,t,2,300,x", header=swapped_header)
    write_feed_file(feed_dir, 2, "2,d,t,300,2,x,EUR", header=f"{HEADER},currency")
    write_feed_file(feed_dir, 3, "3,d,t,300,2,x", header="")
    write_feed_file(
        feed_dir,
        4,
        "   ",
        "",
        header="\N{BYTE ORDER MARK}" + HEADER.replace("id", '"id"'),
    )
    warehouse = Warehouse(spark, tmp_path)
    assert ingest_revenues(warehouse, by_name=by_name)["unexpected_headers"] == 3
    assert_rows(
        warehouse.read("bronze_revenues").select("id", "revenue", "theaters"), landed
    )
    quarantine_df = LoadTable(spark, tmp_path / "bronze/quarantine", QUARANTINE).read()
    headers = [
        (line, "unexpected_header") for line in (swapped_header, f"{HEADER},currency")
    ]
    assert_rows(
        quarantine_df.select("line", "reasons"),
        [*headers, *rejected, ("   ", "malformed")],
    )


def test_new_columns_evolve_bronze_schema_and_invalid_headers_reject_files(
    spark, tmp_path
):
    # The invalid files are synthetic test data.
    feed_dir = tmp_path / "feed"
    warehouse = Warehouse(spark, tmp_path)
    write_feed_file(feed_dir, 1, "t,d,7.0,x", "t,d,7", header="title,date,tickets,line")
    header_errors = {
        'date,"title': "malformed_header",
        "date,title,date": "repeated_name",
    }
    header_errors["Date,title"] = "missing_key"
    for header, reason in header_errors.items():
        write_feed_file(feed_dir, 1, "d,t", header=header, name=f"{reason}.csv")
    assert ingest_revenues(warehouse, by_name=True)["rejected_files"] == 3
    initial_files = set(warehouse.read("bronze_revenues").inputFiles())

    conflicting_header = f"date,title,,Line,Revenue,{INGESTION_TIME},a.`b,receipt"
    write_feed_file(
        feed_dir, 1, "d,u,1,2,3,4,5,6", header=conflicting_header, name="late.csv"
    )
    assert [ingest_revenues(warehouse, by_name=True)["landed"] for _ in range(2)] == [
        1,
        0,
    ]
    bronze_df = warehouse.read("bronze_revenues")
    assert initial_files < set(bronze_df.inputFiles())
    assert bronze_df.dtypes[8:10] == [("line", "string"), ("tickets", "bigint")]
    assert_rows(
        bronze_df.select("title", "revenue", INGESTION_TIME, *bronze_df.columns[8:]),
        [("t", None, 1, "x", 7, *[None] * 6), ("u", None, 1, None, None, *"123456")],
    )
    quarantine_df = LoadTable(spark, tmp_path / "bronze/quarantine", QUARANTINE).read()
    assert_rows(
        quarantine_df.where("reasons <> 'unexpected_header'").select("line", "reasons"),
        [
            *header_errors.items(),
            *[("d,t", "rejected_file")] * 3,
            ("t,d,7", "malformed"),
        ],
    )


def test_next_run_requests_failed_and_new_titles(warehouse, tmp_path):
    jobs = "bronze_revenues", "bronze_metadata"
    write_rows(tmp_path / "outage" / "log.parquet", LOOKUP_RESPONSES, [])
    outage_warehouse = warehouse.with_settings(
        "bronze_metadata", service={"recorded": "outage"}
    )
    assert outage_warehouse.run(*jobs)["bronze_metadata"] == {"asked": 4, "landed": 0}
    write_feed_file(tmp_path / "feed", 400, "r7,2024-03-01,Echo,2,1,Acme")
    assert warehouse.run(*jobs)["bronze_metadata"] == {"asked": 5, "landed": 3}
    assert_rows(warehouse.read("bronze_metadata").select(INGESTION_TIME), [(301,)] * 3)


def test_backfill_reads_each_load_once_and_rebuild_can_change_merge_key(warehouse):
    def run_merge(**settings):
        metrics = warehouse.with_settings("silver_revenues", **settings).run(
            "silver_revenues"
        )
        return [
            metrics["silver_revenues"][name]
            for name in ("watermark", "inserted", "updated")
        ]

    warehouse.run("bronze_revenues")
    assert run_merge(up_to=150) == [100, 4, 0]
    assert run_merge() == [200, 1, 1]
    assert run_merge(mode="replace", keys=["id"], monthly_by=None) == [200, 6, 0]
    assert warehouse.read("silver_revenues").count() == 6


def test_job_failure_skips_only_downstream_jobs(warehouse):
    failing_warehouse = warehouse.with_settings(
        "bronze_metadata", service={"recorded": "nowhere"}
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        failing_warehouse.run()
    incomplete_statuses = {
        "bronze_metadata": "failed",
        "silver_metadata": "skipped",
        "dim_movies": "skipped",
    }
    assert (
        get_job_statuses(warehouse)
        == dict.fromkeys(warehouse.jobs, "success") | incomplete_statuses
    )
    with pytest.raises(FileNotFoundError, match="dim_movies"):
        warehouse.star()
    warehouse.run()
    assert_rows(warehouse.reconcile(), EXPECTED_CONTROL_TOTALS)


def test_rerun_is_idempotent_when_success_was_not_logged(warehouse, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(RunLog, "record", lambda *_, **__: None)
        warehouse.run()
    warehouse.run()
    assert_rows(warehouse.reconcile(), EXPECTED_CONTROL_TOTALS)


def test_recovery_ingests_stored_responses_without_repeating_requests(
    warehouse, monkeypatch
):
    original_append_batch = LoadTable.append_batch

    def fail_on_metadata_append(table, *args):
        if table.path.endswith("metadata"):
            raise InterruptedError
        return original_append_batch(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LoadTable, "append_batch", fail_on_metadata_append)
        warehouse.run("bronze_revenues", "bronze_metadata")
    assert warehouse.run("bronze_metadata") == {
        "bronze_metadata": {"asked": 0, "landed": 3}
    }

    next_day_warehouse = warehouse.with_settings("bronze_metadata", batch_time=86_700)
    assert next_day_warehouse.run("bronze_metadata") == {
        "bronze_metadata": {"asked": 2, "landed": 0}
    }
    no_retry_warehouse = warehouse.with_settings(
        "bronze_metadata", batch_time=173_100, ask_again=False
    )
    assert no_retry_warehouse.run("bronze_metadata") == {
        "bronze_metadata": {"asked": 0, "landed": 0}
    }


def test_refresh_succeeds_unenriched_without_api_key(warehouse, monkeypatch):
    monkeypatch.delenv("MADE_UP_KEY", raising=False)
    service_config = {"url": "https://lookup.invalid/", "key_variable": "MADE_UP_KEY"}
    warehouse.with_settings("bronze_metadata", service=service_config).run()
    assert_rows(warehouse.read("dim_movies").select("is_enriched"), [(0,)] * 4)


@pytest.mark.parametrize(
    "values", [{"keys": None}, {"target": None}, {"mode": "append"}]
)
def test_missing_or_invalid_settings_fail_run(warehouse, values):
    with pytest.raises(SettingsError, match=next(iter(values))):
        warehouse.with_settings("silver_revenues", **values).run("silver_revenues")
    assert get_job_statuses(warehouse) == {"silver_revenues": "failed"}
    with pytest.raises(SettingsError, match="no settings"):
        warehouse.run("platinum")


def test_missing_source_raises_instead_of_reading_as_empty(warehouse):
    with pytest.raises(FileNotFoundError, match="bronce"):
        warehouse.with_settings("silver_revenues", source="bronce").run(
            "silver_revenues"
        )


def test_detects_stale_dimension_and_malformed_date(warehouse, tmp_path):
    warehouse.run()
    write_feed_file(tmp_path / "feed", 400, "r7,2024-02-30,Echo,1,1,Acme")
    warehouse.run("bronze_revenues", "silver_revenues", "fact_revenues")
    star = warehouse.star()
    audit_df = join_audit(star.facts, star.movies)
    assert_rows(audit_df, [("both", 5), ("left_only", 1), ("right_only", 0)])
    assert_rows(
        star.wide().where("date IS NULL").select("title", "is_enriched"), [(None, 0)]
    )
    with pytest.raises(SparkRuntimeException, match="malformed date"):
        star.wide(strict=True).collect()


def test_command_line(spark, refreshed, sample, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"dim_distributor": {"target": str(tmp_path / "elsewhere")}})
    )
    expected_output = {
        (
            "run",
            refreshed.root,
            "dim_distributor",
            "--settings",
            str(settings_path),
        ): '"total": 4',
        ("run", refreshed.root, "dim_movies"): '"total": 4',
        ("superseded", refreshed.table("dim_movies").path): "gold/_dim_movies.changes/",
        ("compact", refreshed.table("silver_revenues").path): "5 rows",
        (
            "query",
            "daily_revenue",
            refreshed.root,
            "--genre",
            "Drama",
        ): "2024-01-05|    150",
        ("query", "kpi_summary", refreshed.root, "--layer", "gold"): "800",
        (
            "report",
            f"{refreshed.root}/gold",
            "kpi_summary",
            "--distributor",
            "Acme",
        ): "350",
        ("status", refreshed.root): "success",
        ("reconcile", refreshed.root): "900",
        (
            "table",
            refreshed.root,
            "dim_distributor",
            "--settings",
            str(settings_path),
        ): "Bolt",
        ("dashboard", refreshed.root, "--distributor", "Acme"): "350",
        ("query", "weekday_revenue", sample): "Wednesday",
        ("query", "title_history", refreshed.root, "--set", "title=Delta"): "r6",
        (
            "query",
            "top_distributors_by_revenue",
            refreshed.root,
            "--set",
            "k=1",
        ): "Bolt",
        ("query", "filter_cascade", refreshed.root, "--distributor", "Acme"): "350",
        ("queries",): "Total revenue per day.",
    }
    for args, expected_text in expected_output.items():
        main(args)
        assert expected_text in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes only"):
        main(["query", "load_monitor", sample, "--genre", "Drama"])
    main(
        ["table", refreshed.root, "fact_revenues", "--output", str(tmp_path / "facts")]
    )
    assert spark.read.parquet(str(tmp_path / "facts")).count() == 5
