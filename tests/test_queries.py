"""Test every query against its reference SQL on generated data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmart.plans.catalog import discover_queries
from reelmart.plans.sql import load_statements
from tests.compare import assert_matches_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each is too small to use all cores."""

    def compare(name, export_dir):
        assert_matches_sql(
            discover_queries()[name](spark, export_dir), export_dir, STATEMENTS[name]
        )

    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["export"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, export): pool.submit(compare, name, request.getfixturevalue(export))
        for name, export in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, export):
    comparisons[name, export].result()
