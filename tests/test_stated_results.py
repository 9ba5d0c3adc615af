"""Every query with a reference SQL statement returns exactly the same results as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from changestats.plans.catalog import all_queries
from changestats.plans.expected import list_queries_with_sql
from tests.support import assert_matches_expected_sql

DATA_DIR_FIXTURES = ["awkward_dir", "sample_dir", "empty_dir"]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since query planning dominates runtime on small tables."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_expected_sql(
            all_queries()[name](spark, data_dir), name, data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_queries_with_sql())
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query_matches_reference_sql(comparisons, folder, name):
    comparisons[name, folder].result()
