"""Test analytical queries against hand-calculated results on a small synthetic dataset."""

from datetime import date

import pytest

from reelmart.plans.catalog import discover_queries
from tests.compare import assert_rows
from tests.exports import load, make_metadata_row, ingestion_values, write

# Load timestamps: midnight UTC on 6 January 2024, 1 March 2024 and 1 February 2025.
EARLY = 1_704_499_200
FIRST = 1_709_251_200
SECOND = 1_738_368_000
FRIDAY = date(2024, 1, 5)
NEXT_FRIDAY = date(2024, 1, 12)
RETURN = date(2024, 2, 19)

EXPECTED = {
    # Alpha's first weekend totals 150 + 50, tied with Beta; its second is down 25%.
    "weekend_chart": [
        (FRIDAY, "Alpha", 200, 1, 2, None),
        (FRIDAY, "Beta", 200, 1, 1, None),
        (NEXT_FRIDAY, "Alpha", 150, 1, 1, -25.0),
    ],
    # Alpha's four-day gap does not split its run. Beta's gap (7 January to 18 February) does.
    "release_runs": [
        ("Alpha", 1, FRIDAY, NEXT_FRIDAY, 3, 350, None),
        ("Beta", 1, date(2024, 1, 6), date(2024, 1, 6), 1, 200, None),
        ("Beta", 2, RETURN, RETURN, 1, 40, 43),
    ],
    "distributor_spellings": [("ACME", "Acme", 1, 150)],
    "correction_preview": [
        ("confirmed", 1, 0),
        ("new", 1, 7),
        ("restated", 1, 10),
        ("stale", 1, 0),
    ],
    # Beta's last revenue date is 44 days after its only metadata lookup.
    # Alpha's metadata was refreshed after its last revenue date.
    "stale_metadata": [("Beta", date(2024, 1, 6), RETURN, 40)],
    # Alpha's second load has the same rating in a different format, so it adds no version.
    "rating_history": [
        ("Alpha", 1, 7.0, None, None, EARLY, SECOND, False),
        ("Alpha", 2, 8.0, None, None, SECOND, None, True),
        ("Beta", 1, 5.0, None, None, EARLY, None, True),
    ],
    "revenue_change_log": [
        ("2024-01-05", "Alpha", SECOND, FIRST, 100, 150, 10, 10, "Acme", "Acme")
    ],
    "restated_monthly_revenue": [
        (2024, 1, 4, 4, 500, 550, 50),
        (2024, 2, 0, 1, 0, 40, 40),
    ],
    # The next Friday is day eight, so it falls outside the opening week.
    "opening_week": [
        ("Alpha", FRIDAY, 2, 200, 350, 1.75),
        ("Beta", date(2024, 1, 6), 1, 200, 240, 1.2),
    ],
    "talent_revenue": [
        ("director", "Ann", 2, 590),
        ("actors", "Ann", 1, 350),
        ("actors", "Bo", 1, 350),
    ],
    "merge_stats": [(FIRST, 5, 4, 4, 0, 4), (SECOND, 3, 3, 1, 2, 5)],
    # All rows are enriched and from 2024, so rolling up either dimension gives the same metrics.
    "revenue_cube": [
        (year, distributor, enriched, *metrics)
        for year in (2024, None)
        for enriched in (1, None)
        for distributor, *metrics in [
            ("Acme", 3, 400, 2, 20.0, 7.0),
            ("ACME", 1, 150, 1, None, 8.0),
            (None, 4, 550, 2, 20.0, 7.25),
        ]
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    def make_correction_row(title, revenue_date, revenue, ingested_at):
        return (
            "c",
            title,
            revenue_date,
            None,
            revenue,
            1,
            *ingestion_values(ingested_at),
        )

    return write(
        tmp_path_factory.mktemp("example"),
        revenue_loads=[
            load("2024-01-05", "Alpha", 100, FIRST, theaters=10, distributor="Acme"),
            load("2024-01-07", "Alpha", 50, FIRST, theaters=20, distributor="Acme"),
            load("2024-01-12", "Alpha", 150, FIRST, distributor="ACME"),
            load("2024-01-12", "Alpha", 150, FIRST, distributor="ACME"),
            load("2024-01-06", "Beta", 200, FIRST, theaters=30, distributor="Acme"),
            load("2024-01-05", "Alpha", 150, SECOND, theaters=10, distributor="Acme"),
            load("2024-01-06", "Beta", 200, SECOND, theaters=30, distributor="Acme"),
            load("2024-02-19", "Beta", 40, SECOND),
        ],
        revenue_corrections=[
            make_correction_row("Alpha", "2024-01-05", 999, FIRST),
            make_correction_row("Alpha", "2024-01-06", 7, FIRST),
            make_correction_row("Alpha", "2024-01-07", 60, FIRST),
            make_correction_row("Beta", "2024-01-06", 200, SECOND),
        ],
        metadata_loads=[
            make_metadata_row("Alpha", EARLY, imdb_rating="7.0/10", director="Cy"),
            make_metadata_row("Alpha", FIRST, imdb_rating="7"),
            make_metadata_row(
                "Alpha", SECOND, imdb_rating="8.0", director="Ann", actors="Ann, Bo, Bo"
            ),
            make_metadata_row(
                "Beta", EARLY, imdb_rating="5.0", director="Ann", writer="N/A"
            ),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example, name):
    assert_rows(discover_queries()[name](spark, example), EXPECTED[name])
