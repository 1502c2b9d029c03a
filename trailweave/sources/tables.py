"""Key and storage layout specifications for published tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from trailweave.sources.ranges import RangeOrder


@dataclass(frozen=True)
class TableSpec:
    """A published table's upsert key expressions, partitioning and sort order.

    ``layout`` maps each partition column to an integer expression. With an ``order``, partitions
    are further split into ranges of bounded size. Highly compressible rows cost more to rewrite
    than their size suggests, so such tables set ``share`` to use a fraction of that size limit.
    """

    name: str
    key: tuple[str, ...] = ()
    layout: dict[str, str] = field(default_factory=dict, hash=False)
    order: RangeOrder | None = None
    sort_by: str | None = None
    share: float = 1

    def with_key(self, df: DataFrame) -> DataFrame:
        """Add the key columns that are derived from the stored columns."""
        return df.selectExpr(
            "*", *(expr for expr in self.key if expr not in df.columns)
        )
