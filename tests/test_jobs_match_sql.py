"""Parity tests comparing each job that has a SQL equivalent to its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.rough_map import MessyMapGenerator
from tests.support import assert_matches_sql, assert_same_rows, write_source
from trailweave import duckdb_sql
from trailweave.jobs import discover_jobs

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & duckdb_sql.names())

CASES = [(name, setting) for setting in ("sample", "rough") for name in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def checks(request, spark, cramped, data_dir, tmp_path_factory):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def write_messy_source(seed):
        return write_source(
            tmp_path_factory.mktemp("rough"), **MessyMapGenerator(seed).tables()
        )

    settings = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "rough": (spark, write_messy_source(1)),
        "cramped": (cramped, write_messy_source(2)),
    }

    def check_parity(name, setting):
        session, source = settings[setting]
        assert_matches_sql(JOBS[name](session, source), name, source)

    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["setting"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check_parity, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other", [[[1.0]], [[1.0], [1.0], None], [[1.001], None], [[1.0], []]]
)
def test_assert_same_rows_detects_small_differences(other):
    table = pa.table({"values": [[1.0], None]})
    assert_same_rows(table, pa.table({"values": [None, [1.0 + 1e-12]]}))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table({"values": other}))
