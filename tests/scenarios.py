"""Helpers for scenario tests, which run concurrently as each is a series of small Spark jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest


class ScenarioRegistry(dict[str, Callable]):
    """Decorator that registers scenario functions by name.

    Each scenario takes a Spark session, a temporary directory and an output path inside it.
    """

    def __call__(self, scenario: Callable) -> Callable:
        return self.setdefault(scenario.__name__, scenario)

    def run(self, request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
        """Submit the selected scenarios to a thread pool and yield their futures by name.

        Use as the body of a fixture for a test parametrized by scenario ``name``.
        """
        spark, tmp_dirs = map(request.getfixturevalue, ("spark", "tmp_path_factory"))
        tests = (
            item for item in request.session.items if item.module is request.module
        )
        names = [
            t.callspec.params["name"]
            for t in tests
            if request.fixturename in t.fixturenames
        ]

        def execute(name: str, tmp_dir: Path) -> None:
            self[name](spark.newSession(), tmp_dir, str(tmp_dir / "output"))

        pool = ThreadPoolExecutor(6)
        yield {
            name: pool.submit(execute, name, tmp_dirs.mktemp("scenario"))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@contextmanager
def unreadable(output: str, **conditions: str) -> Iterator[None]:
    """Temporarily corrupt each table's Parquet files in which all rows match its condition."""
    backups = {}
    for table, condition in conditions.items():
        with duckdb.connect() as connection:
            matching_files = [
                file
                for file in Path(output, "data", table).rglob("*.parquet")
                if connection.sql(
                    f"SELECT bool_and({condition}) FROM '{file}'"
                ).fetchall()[0][0]
            ]
        assert matching_files, f"no file of {table} has only such rows"
        backups |= {file: file.read_bytes() for file in matching_files}
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in backups.items():
        file.write_bytes(content)
