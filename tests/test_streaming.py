"""Test that streams match their batch results despite out-of-order data, a restart and a replay."""

import os
import random
from collections import defaultdict
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.cli import main
from reelmart.enrichment.answers import extract_hits, with_outcome
from reelmart.plans.export import TABLES, Export
from reelmart.plans.sql import load_statements
from reelmart.schemas import QUARANTINE, REVENUE_LOADS
from reelmart.sources.loads import LoadTable
from reelmart.sources.stored import StoredTable
from reelmart.streaming import lookups, revenues
from reelmart.streaming.file_stream import FileStream
from tests.compare import assert_rows, collect_sorted
from tests.exports import generate_edge_case_tables, write_feed_file, write_rows


class FailAfterWriteStream(FileStream):
    """Fails between a micro-batch's write and its checkpoint commit, so a restart replays it."""

    def start(self, df, write_batch, mode="append"):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError

        return super().start(df, write_then_fail, mode)


def run_with_restart(spark, start_query, source, target):
    stream_args = str(source), f"{target}-checkpoint", 1
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        start_query(
            spark, FailAfterWriteStream(*stream_args), str(target)
        ).awaitTermination()
    start_query(spark, FileStream(*stream_args), str(target)).awaitTermination()


@pytest.fixture
def stream(spark, tmp_path):
    """Provide a runner that streams an edge-case table as three files and returns the target path."""

    def run(start_query, table_name):
        rows = generate_edge_case_tables()[table_name]
        random.Random(1).shuffle(rows)
        for index in range(3):
            write_rows(
                tmp_path / "inbox" / f"{index}.parquet",
                TABLES[table_name],
                rows[index::3],
            )
        run_with_restart(spark, start_query, tmp_path / "inbox", tmp_path / "target")
        return str(tmp_path / "target")

    return run


def test_upsert_metadata_keeps_latest_hit_per_returned_title(spark, stream, awkward):
    metadata_df = StoredTable(
        spark, stream(lookups.upsert_metadata, "lookup_responses")
    ).read()
    hits_df = extract_hits(Export(spark, awkward).table("lookup_responses")).where(
        "title IS NOT NULL"
    )
    oldest_first = sorted(
        collect_sorted(hits_df.select(*metadata_df.columns)), key=lambda row: row[-2:]
    )
    assert_rows(metadata_df, {row[0]: row for row in oldest_first}.values())


def test_late_responses_are_counted_by_request_date(spark, stream, awkward):
    def start_query(*args):
        with patch.object(
            spark.conf, "set", side_effect=AssertionError("a shared setting changed")
        ):
            return lookups.track_quota(*args, quota=20)

    target = stream(start_query, "lookup_responses")
    outcomes_by_day = defaultdict(list)
    for response in with_outcome(
        Export(spark, awkward).table("lookup_responses")
    ).collect():
        outcomes_by_day[
            datetime.fromtimestamp(response.requested_at, UTC).date()
        ].append(response.outcome)
    outcome_types = "found", "not_found", "rate_limited", "error"
    expected = [
        (day, len(outcomes), *map(outcomes.count, outcome_types), len(outcomes) > 20)
        for day, outcomes in outcomes_by_day.items()
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert_rows(StoredTable(spark, target).read(), expected)


def test_feed_files_flow_through_bronze_into_silver_exactly_once(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    bronze_dir = tmp_path / "bronze"
    silver_dir = tmp_path / "silver"
    # The truncated line is synthetic test data.
    write_feed_file(
        feed_dir,
        200,
        "1,2024-01-05,a,5,1,x",
        '2,2024-01-05,"cut of',
        "1,2024-01-05,a,5,1,x",
    )
    run_with_restart(spark, revenues.ingest_feed, feed_dir, bronze_dir)
    write_feed_file(feed_dir, 200, "3,2024-01-05,b,7,1,x", name="rest.csv")
    write_feed_file(feed_dir, 100, "4,2024-01-05,a,9,1,x")
    os.utime(feed_dir / "batch_time=100" / "takings.csv", (100, 100))
    run_with_restart(spark, revenues.ingest_feed, feed_dir, bronze_dir)

    bronze_df = (
        LoadTable(spark, bronze_dir, REVENUE_LOADS)
        .read()
        .select("id", "_tf_ingestion_time")
    )
    assert_rows(bronze_df, [("1", 200), ("1", 200), ("3", 200), ("4", 100)])
    assert LoadTable(spark, f"{bronze_dir}_quarantine", QUARANTINE).read().count() == 1

    main(
        [
            "stream",
            "revenues",
            str(bronze_dir),
            str(silver_dir),
            "--checkpoint",
            str(tmp_path / "seen"),
        ]
    )
    silver_df = StoredTable(spark, silver_dir).read()
    assert_rows(silver_df.select("title", "revenue"), [("a", 5), ("b", 7)])
