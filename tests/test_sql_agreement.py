"""Tests that every query with a reference SQL statement returns the same result as that statement.

The edge-case dataset (awkward_dir) runs with settings that force the large-data code paths.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cytocohort.catalog import QUERIES, has_sql
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql

DATA_DIR_FIXTURES = ("trial_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    paths = {folder: request.getfixturevalue(folder) for folder in DATA_DIR_FIXTURES}
    sessions = dict.fromkeys(DATA_DIR_FIXTURES, spark) | {
        "awkward_dir": spark.newSession()
    }
    for key, value in LARGE_DATA_SETTINGS.items():
        sessions["awkward_dir"].conf.set(key, value)

    def compare_with_sql(name: str, folder: str) -> None:
        assert_matches_sql(
            QUERIES[name](sessions[folder], paths[folder]), paths[folder], name
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()
