"""Views that expose published tables under stable names in the Spark catalog.

Each version of a table is registered as an external table whose partitions point to its Parquet
directories. The stable name is a view, which is switched atomically to that table once it is
complete. Each range's bounding box is stored in extra partition columns, so the catalog itself
prunes partitions for bounding-box queries.

Marker files under ``views`` in the output directory record which schemas track it, regardless of
which application writes there.
"""

import hashlib
import re
from collections.abc import Sequence
from itertools import batched
from typing import TYPE_CHECKING

from trailweave.functions.sql import literal, struct
from trailweave.sources import files
from trailweave.sources.ranges import BBOX_FIELDS, RANGE_COLUMN
from trailweave.sources.schemas import to_ddl
from trailweave.sources.tables import TableSpec

if TYPE_CHECKING:
    from trailweave.sources.releases import Release

_PARTITION_BATCH_SIZE = 500


def view_name(schema: str, table: str) -> str:
    return f"{schema}.{table}_features"


def publish_views(release: "Release", schema: str, tables: Sequence[str]) -> None:
    """Create views in a schema for the given layers, tracking this release and all later ones."""
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise ValueError(f"{schema!r} is not a plain schema name")
    location = literal(f"{release.folder}/catalog/{schema}")
    release.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
    for table in tables:
        if not files.exists(
            release.spark, marker_path := f"{release.folder}/views/{schema}.{table}"
        ):
            files.create_json(
                release.spark, marker_path, {"view": view_name(schema, table)}
            )
    update_views(release)


def update_views(release: "Release") -> None:
    """Point the registered views at a release, skipping schemas missing from this catalog."""
    for marker_name in files.list_names(release.spark, f"{release.folder}/views"):
        schema, table = marker_name.split(".")
        if TableSpec(table) in release and release.spark.catalog.databaseExists(schema):
            _switch_view(release, schema, TableSpec(table))


def _switch_view(release: "Release", schema: str, table: TableSpec) -> None:
    """Repoint a view, keeping its previous table for in-flight queries and dropping older ones."""
    spark = release.spark
    view = view_name(schema, table.name)
    digest = hashlib.sha256(repr(release.paths(table)).encode()).hexdigest()[:16]
    target_table = f"{table.name}_state_{digest}"
    previous_table = None
    if spark.catalog.tableExists(view):
        previous_table = dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get(
            "state"
        )
    if target_table == previous_table:
        return
    columns = _create_external_table(release, table, f"{schema}.{target_table}")
    query = f"SELECT {', '.join(columns)} FROM {schema}.{target_table}"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
    spark.sql(f"ALTER VIEW {view} AS {query}")
    spark.sql(f"ALTER VIEW {view} SET TBLPROPERTIES ('state' = '{target_table}')")
    for row in spark.sql(
        f"SHOW TABLES IN {schema} LIKE '{table.name}_state_*'"
    ).collect():
        if row.tableName not in (target_table, previous_table):
            spark.sql(f"DROP TABLE {schema}.{row.tableName}")


def _create_external_table(
    release: "Release", table: TableSpec, name: str
) -> list[str]:
    """Register a table's current directories as an external table and return its view's columns."""
    empty_df = release.read(table, [])
    bboxes = release.boxes(table)
    bbox_columns = {field: f"reach_{field}" for field in BBOX_FIELDS}
    extra_columns = {RANGE_COLUMN: "bigint"} | dict.fromkeys(
        bbox_columns.values(), "double"
    )
    partition_columns = [
        *(column for column in empty_df.columns if column == "zoom"),
        *extra_columns,
    ]
    release.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(dict(empty_df.dtypes) | extra_columns)}) USING parquet
        PARTITIONED BY ({", ".join(partition_columns)})
        LOCATION {literal(f"{release.folder}/catalog/{name.replace('.', '/')}")}"""
    )

    def build_partition_clause(partition: str, path: str) -> str:
        bbox_specs = (
            f"{column} = '{value}'"
            for column, value in zip(bbox_columns.values(), bboxes[partition])
        )
        return f"PARTITION ({', '.join([*partition.split('/'), *bbox_specs])}) LOCATION {literal(path)}"

    for batch in batched(
        map(build_partition_clause, bboxes, release.paths(table, bboxes)),
        _PARTITION_BATCH_SIZE,
    ):
        release.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(batch)}")
    return [*empty_df.columns, f"{struct(**bbox_columns)} AS reach"]
