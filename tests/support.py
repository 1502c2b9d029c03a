"""Test helpers for comparing results and building small input tables."""

import math
from collections.abc import Iterable
from datetime import datetime
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailweave import duckdb_sql
from trailweave.sources.schemas import HIGHWAY_TAGS, SCHEMAS, to_ddl

NOON = datetime(2024, 3, 4, 12)


def line(*points: tuple[float, float]) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in points]


def points(geometry: list) -> list[tuple[float, float]]:
    return [(point["x"], point["y"]) for point in geometry]


def member(
    relation_id: int, osm_id: int, geometry: list | None, **columns: Any
) -> dict:
    """Build a member row, defaulting to a main-line way of an unnamed local bicycle route."""
    key = {"relation_id": relation_id, "osm_id": osm_id, "role": "", "member_type": 1}
    tags = {
        "route": "bicycle",
        "geometry": geometry,
        "ref": "",
        "network": "lcn",
        "name": "",
    }
    return key | tags | columns


def highway(osm_id: int, geometry: list | None = None, **tags: str) -> dict:
    """Build a highway row, defaulting to a residential street with no other tags."""
    default_tags = dict.fromkeys(HIGHWAY_TAGS, "") | {"highway": "residential"}
    return {"osm_id": osm_id, "geometry": geometry} | default_tags | tags


def edit(seq: int, before: dict | None, after: dict | None, **columns: Any) -> dict:
    """Build a CDC event from the before and after images of a member or highway row."""
    op = "UPDATE" if before and after else "DELETE" if before else "INSERT"
    event = {
        "seq": seq,
        "batch_id": 1,
        "changed_at": NOON,
        "received_at": NOON,
        "op": op,
    }
    return (before or after) | event | {"before": before, "after": after} | columns


def node(node_id: int, lon: float | None, lat: float = 0) -> dict:
    return {"element_type": 0, "id": node_id, "lon": lon, "lat": lat}


def way(way_id: int, node_ids: Iterable[int | None], **tags: str | None) -> dict:
    return {"element_type": 1, "id": way_id, "node_ids": list(node_ids), "tags": tags}


def make_relation(
    relation_id: int, nodes=(), ways=(), relations=(), role: str = "", **tags: str
) -> dict:
    """Build an OSM relation, defaulting to an unnamed local bicycle route."""
    members = [
        {"member_type": member_type, "ref": ref, "role": role}
        for member_type, refs in enumerate([nodes, ways, relations])
        for ref in refs
    ]
    tags = {"type": "route", "route": "bicycle", "network": "lcn"} | tags
    return {"element_type": 2, "id": relation_id, "members": members, "tags": tags}


def make_diff(seq: int, action: str, element: dict) -> dict:
    timestamps = {"changed_at": NOON, "received_at": NOON}
    return element | timestamps | {"seq": seq, "batch_id": 1, "action": action}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting the given SQL expressions."""
    return sorted(map(tuple, df.selectExpr(*columns or "*").collect()))


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    table = pa.Table.from_pylist(rows, _arrow_schema(name))
    return spark.createDataFrame(table, to_ddl(SCHEMAS[name]))


def write_file(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _arrow_schema(name)), path)


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    """Write input tables to a source directory as Parquet and return its path."""
    for name, rows in tables.items():
        write_file(source_dir / f"{name}.parquet", name, rows)
    return str(source_dir)


def assert_matches_sql(actual: DataFrame | pa.Table, name: str, source: str) -> None:
    """Assert that a result matches the named DuckDB query run on a source directory."""
    with connect_duckdb(source) as connection:
        expected = connection.sql(duckdb_sql.load_statement(name)).to_arrow_table()
    assert_same_rows(
        actual.toArrow() if isinstance(actual, DataFrame) else actual, expected
    )


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection and load the input tables from a source directory.

    Tables are loaded through Arrow because DuckDB relies on Parquet statistics, which omit NaN.
    """
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source, f"{name}.parquet")
        if path.exists():
            connection.from_arrow(pq.read_table(path)).create(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    actual_only = _find_unmatched_rows(actual, expected)
    expected_only = _find_unmatched_rows(expected, actual)
    for actual_row, expected_row in zip(actual_only, expected_only):
        assert _is_close(
            actual_row, expected_row
        ), f"of {len(actual_only)} and {len(expected_only)} rows: {actual_row} != {expected_row}"
    assert len(actual_only) == len(expected_only)


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[name])))


def _normalize_type(column_type: pa.DataType) -> pa.DataType | list:
    return [
        _normalize_type(column_type.field(i).type)
        for i in range(column_type.num_fields)
    ] or column_type


def _find_unmatched_rows(table: pa.Table, other: pa.Table) -> list[dict]:
    """Return the sorted rows of `table` that have no exact match in `other`."""
    with duckdb.connect() as connection:
        connection.register("one", table).register("other", other)
        rows = (
            connection.sql("FROM one EXCEPT ALL FROM other")
            .to_arrow_table()
            .to_pylist()
        )
    return sorted(rows, key=_sort_key)


def _sort_key(value: Any) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 4))
    return (0,) if value is None else (2, value)


def _is_close(one: Any, other: Any) -> bool:
    if type(one) is not type(other):
        return False
    if isinstance(one, dict):
        return _is_close(list(one.items()), list(other.items()))
    if isinstance(one, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-6)
    return one == other
