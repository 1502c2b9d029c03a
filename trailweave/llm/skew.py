"""Salted lookup joins and row numbering for skewed keys.

Rows are salted by the hash of their ``identity`` columns, with as many salt values (the ``slice``
column) as shuffle partitions. Steps that shuffle on the key alone see only one row per key and
salt. Both functions read ``df`` twice, so it should be materialised first.
"""

from pyspark.sql import DataFrame

_HASH_BITS = 31


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, identity: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have at most one row per key."""
    salted = _with_salt(df, identity)
    lookup_by_salt = salted.select(key, "slice").distinct().join(lookup_df, key)
    return salted.join(lookup_by_salt, [key, "slice"], "left").drop("slice")


def with_rank(df: DataFrame, key: str, identity: str) -> DataFrame:
    """Add ``rank``, a consecutive zero-based row number within each key.

    The order is pseudo-random, and independent of both the partitioning and the number of salts.
    """
    salted = _with_salt(df, identity)
    offset_expr = (
        f"sum(count) OVER (PARTITION BY {key} ORDER BY slice) - count AS earlier"
    )
    offsets = salted.groupBy(key, "slice").count().selectExpr(key, "slice", offset_expr)
    row_number_expr = f"row_number() OVER (PARTITION BY {key}, slice ORDER BY {_hash_expr(identity)}, {identity})"
    ranked = salted.join(offsets, [key, "slice"]).selectExpr(
        "*", f"earlier + {row_number_expr} - 1 AS rank"
    )
    return ranked.drop("slice", "earlier")


def _with_salt(df: DataFrame, identity: str) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.selectExpr(
        "*", f"shiftright({_hash_expr(identity)} * {num_salts}, {_HASH_BITS}) AS slice"
    )


def _hash_expr(identity: str) -> str:
    return f"shiftrightunsigned(xxhash64({identity}), {64 - _HASH_BITS})"
