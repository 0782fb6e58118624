"""Cross-check each entry point against its independent SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from ledgermend.catalog import entry_points
from ledgermend.tuning import BROADCAST_BYTES, SMALL_GROUP_ROWS
from tests.support import assert_matches_sql, settings

ENTRY_POINTS = entry_points()
ENTRY_POINTS_WITH_SQL = sorted(
    {file.stem for file in files("ledgermend").rglob("*.sql")} & {*ENTRY_POINTS}
)

# Force small tables through the large-data code paths, in a non-UTC session time zone.
LARGE_DATA_SETTINGS = {
    SMALL_GROUP_ROWS.key: "0",
    BROADCAST_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/New_York",
}


def run_selected_entry_points(request, spark, data_dir):
    """Run the entry points of selected tests that use the calling fixture; return futures by name.

    Single-threaded query planning dominates on small tables, so the jobs run concurrently.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]

    def run_entry_point(name):
        return ENTRY_POINTS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_entry_point, name) for name in names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_entry_points(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_entry_points(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_entry_points(request, spark, empty_dir)


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample, sample_dir, name):
    assert_matches_sql(on_sample[name].result(), sample_dir, name)


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(on_awkward, awkward_dir, name):
    result = on_awkward[name].result()
    assert len(result) > 0
    assert_matches_sql(result, awkward_dir, name)


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_handles_empty_tables(on_empty, empty_dir, name):
    result = on_empty[name].result()
    if name in ENTRY_POINTS_WITH_SQL:
        assert_matches_sql(result, empty_dir, name)
    else:
        assert len(result) == 0
