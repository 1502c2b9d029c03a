"""Split a large extract into regional extracts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from trailweave.operators.regions import REGION_COLUMNS, assign_regions
from trailweave.plans import catalog
from trailweave.plans.extract.imports import EXTRACT_TABLES
from trailweave.session import run_concurrently
from trailweave.sources.inputs import read_inputs
from trailweave.sources.releases import publish
from trailweave.sources.scratch import snapshot


def extract_region_split(
    spark: SparkSession, source: str, output: str | None = None, zoom: int = 11
) -> DataFrame:
    """Publish one extract with complete ways per tile at ``zoom``, and list each one's elements.

    Use ``region_source`` to read one region as the source of another job. Elements assigned to no
    region are written to the ``unplaced_elements`` table.
    """
    assigned = assign_regions(*read_inputs(spark, source, *EXTRACT_TABLES), zoom)

    def write_regional_table(element_type: int) -> DataFrame:
        elements = snapshot(assigned[element_type]).frame
        draft.write(
            catalog.REGIONAL_TABLES[element_type], elements.where("inside IS NOT NULL")
        )
        return elements.where("inside IS NULL").selectExpr(
            f"{element_type} AS element_type", "id"
        )

    with publish(spark, output) as draft:
        unassigned = run_concurrently(
            spark,
            *(partial(write_regional_table, element_type) for element_type in assigned),
        )
        draft.write(catalog.UNPLACED_ELEMENTS, reduce(DataFrame.union, unassigned))
    contents = (
        draft.read(table).selectExpr(
            *REGION_COLUMNS, f"{element_type} AS element_type", "id", "inside"
        )
        for element_type, table in catalog.REGIONAL_TABLES.items()
    )
    return reduce(DataFrame.union, contents)


def region_source(output: str, tile_x: int, tile_y: int) -> str:
    """Return the source path for one region of a split, so a job reads only that partition."""
    return f"{output}/tile_x={tile_x}/tile_y={tile_y}"
