"""Tables bucketed and sorted by ``id``, so that joins can skip the shuffle and sort.

Spark reads bucketing metadata only from its catalog. The release stores that metadata, and each
application that reads the table registers it in its own catalog as an external table whose name
is derived from its path.
"""

import hashlib

from pyspark.sql import DataFrame

from trailweave.functions.sql import literal
from trailweave.operators.joins import BUCKETS
from trailweave.sources import files
from trailweave.sources.releases import Draft, Release
from trailweave.sources.schemas import to_ddl
from trailweave.sources.tables import TableSpec


def bucketed_table(name: str) -> TableSpec:
    """Return the spec under which the bucketed version of a table is published."""
    return TableSpec(f"bucketed_{name}")


def write_buckets(draft: Draft, name: str, df: DataFrame, num_buckets: int) -> None:
    """Write a table bucketed by ``id``, with one sorted file per bucket."""
    draft.write_document(
        bucketed_table(name).name, {"columns": dict(df.dtypes), "count": num_buckets}
    )
    table, path = _get_table_name_and_path(draft, name)
    writer = (
        df.repartition(num_buckets, "id").write.bucketBy(num_buckets, "id").sortBy("id")
    )
    writer.saveAsTable(table, "parquet", path=path)


def read_buckets(release: Release, name: str) -> DataFrame:
    """Register and read a bucketed table, with the bucket count in the ``id`` column's metadata."""
    metadata, (table, path) = release.document(
        bucketed_table(name).name
    ), _get_table_name_and_path(release, name)
    release.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({to_ddl(metadata["columns"])}) USING parquet
        CLUSTERED BY (id) SORTED BY (id) INTO {metadata["count"]} BUCKETS
        LOCATION {literal(path)}"""
    )
    return release.spark.table(table).withMetadata("id", {BUCKETS: metadata["count"]})


def _get_table_name_and_path(release: Release, name: str) -> tuple[str, str]:
    path = files.qualify_path(
        release.spark, f"{release.path(bucketed_table(name).name)}/rows"
    )
    return f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}", path
