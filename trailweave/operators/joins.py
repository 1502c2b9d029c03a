"""Equi-join helpers, including joins that handle skewed keys."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from trailweave.functions.sql import aliased_columns, struct
from trailweave.operators.bloom import split_by_bloom_filter
from trailweave.session import run_concurrently
from trailweave.settings import BLOCK_ROWS, PAIRS_PER_KEY
from trailweave.sources.scratch import KeySet, snapshot

# Metadata key that marks the column a table is bucketed by.
BUCKETS = "buckets"
# A key is considered hot if its count in the sample exceeds this threshold.
_HOT_KEY_SAMPLES = 100


def drop_keys(rows: DataFrame, keys: DataFrame | KeySet) -> DataFrame:
    """Anti-join ``rows`` against ``keys`` on the columns of ``keys``.

    A ``KeySet`` is broadcast if it is small. Otherwise its Bloom filter is broadcast, and only the
    rows that pass it are shuffled. The remaining rows come from a second scan of ``rows``.
    """
    if not isinstance(keys, KeySet):
        return rows.join(keys, keys.columns, "left_anti").selectExpr(*rows.columns)
    if keys.is_small:
        return drop_keys(rows, keys.join_side())
    candidates, unmatched = split_by_bloom_filter(rows, keys)
    return drop_keys(candidates, keys.join_side()).union(unmatched)


def keep_keys(rows: DataFrame, keys: DataFrame | KeySet) -> DataFrame:
    """Semi-join ``rows`` against ``keys``. As in ``drop_keys``, few unmatched rows are shuffled."""
    if not isinstance(keys, KeySet):
        return rows.join(keys, keys.columns, "left_semi").selectExpr(*rows.columns)
    return keep_keys(
        rows if keys.is_small else split_by_bloom_filter(rows, keys)[0],
        keys.join_side(),
    )


def split_by_key_uniqueness(
    rows: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and possible duplicates.

    Only key hashes are shuffled to detect duplicates. Null keys are treated as equal.
    """
    hashed = rows.selectExpr("*", _join_key_hash(key_columns))
    duplicate_hashes = snapshot(hashed.groupBy("key_digest").count().where("count > 1"))
    if not duplicate_hashes.rows:
        return rows, rows.limit(0)
    keys = duplicate_hashes.key_set("key_digest")
    return drop_keys(hashed, keys).drop("key_digest"), keep_keys(hashed, keys).drop(
        "key_digest"
    )


def drop_sparse_duplicates(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate wide rows with few duplicate keys, shuffling only the possible duplicates."""
    unique_rows, possible_duplicates = split_by_key_uniqueness(rows, key_columns)
    return unique_rows.union(possible_duplicates.dropDuplicates(list(key_columns)))


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of rows to a lookup table with one row per key, such as their own aggregate.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. Joining on the keys packed into a struct forces that shuffle on an aggregated side.
    """
    key_exprs = [_join_key_hash(keys), f"{struct(*keys)} AS packed_key"]
    lookup = table.selectExpr(
        *key_exprs, *(column for column in table.columns if column not in keys)
    )
    join_keys = ["key_digest", "packed_key"]
    return (
        rows.selectExpr("*", *key_exprs).join(lookup, join_keys, how).drop(*join_keys)
    )


def join_bucketed(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join rows to a large table with one row per key, which may be bucketed by that key.

    Bucketing avoids shuffling the table, but prevents AQE from splitting skewed partitions. Hot
    keys, with more rows than one task should hold, are found by sampling and joined separately.
    """
    if BUCKETS not in table.schema[key].metadata:
        return rows.join(table, key, "left")
    max_rows = BLOCK_ROWS.of(rows.sparkSession)
    sample_counts = (
        rows.select(key)
        .sample(min(1.0, _HOT_KEY_SAMPLES / max_rows), seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = snapshot(
        sample_counts.where(f"count > {min(max_rows, _HOT_KEY_SAMPLES)}")
    )
    if not hot_keys.rows:
        return rows.join(table, key, "left")
    non_null_rows = rows.where(f"{key} IS NOT NULL")
    hot_key_set = hot_keys.key_set(key)
    skewed_rows = keep_keys(non_null_rows, hot_key_set).union(
        rows.where(f"{key} IS NULL")
    )
    skewed_joined = skewed_rows.join(
        snapshot(keep_keys(table, hot_key_set)).keys(*table.columns), key, "left"
    )
    return (
        drop_keys(non_null_rows, hot_key_set)
        .join(table, key, "left")
        .union(skewed_joined)
    )


def spread_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Run a many-to-many join, salting keys that would produce too many pairs for one task.

    The cost of such a key is quadratic in its row count, so it overloads a task long before AQE
    detects skew by byte size. Its pairs are spread over a grid of salts instead: each row gets one
    salt for its own side and is replicated across every salt of the other. Both inputs are scanned
    twice, first to count rows per key.
    """
    spark = left.sparkSession
    max_pairs = PAIRS_PER_KEY.of(spark)
    left, right = (side.selectExpr("*", _join_key_hash(keys)) for side in (left, right))
    keys = ["key_digest", *keys]
    hot_keys = snapshot(
        left.selectExpr("key_digest", "true AS is_left")
        .union(right.selectExpr("key_digest", "false"))
        .groupBy("key_digest")
        .agg(
            *aliased_columns(lefts="count_if(is_left)", rights="count_if(NOT is_left)")
        )
        .where(f"greatest(lefts, 1D) * greatest(rights, 1D) > {max_pairs}")
        .selectExpr(
            "key_digest",
            f"ceil(lefts / {math.isqrt(max_pairs)}) AS left_parts",
            f"ceil(rights / {math.isqrt(max_pairs)}) AS right_parts",
        )
    )
    if not hot_keys.rows:
        return left.join(right, keys).drop("key_digest").where(condition)

    salted_keys = [*keys, "left_salt", "right_salt"]
    # An explicit partition count stops AQE from coalescing the small salted partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add_salts(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        return (
            rows.join(
                hot_keys.keys("key_digest", "left_parts", "right_parts"),
                "key_digest",
                "left",
            )
            .where(f"NOT {other_side}_parts <=> 0")
            .selectExpr(
                *rows.columns,
                f"pmod(xxhash64(*), coalesce({this_side}_parts, 1)) AS {this_side}_salt",
                f"explode(sequence(0, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_salt",
            )
            .repartition(num_partitions, *salted_keys)
        )

    pairs = add_salts(left, "left", "right").join(
        add_salts(right, "right", "left").hint("merge"), salted_keys
    )
    return pairs.drop("key_digest", "left_salt", "right_salt").where(condition)


def materialize_and_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialise inputs that are too costly to compute twice, then run ``spread_join``."""
    snapshots = run_concurrently(
        left.sparkSession, partial(snapshot, left), partial(snapshot, right)
    )
    return spread_join(*(side.frame for side in snapshots), keys)


def _join_key_hash(keys: Sequence[str]) -> str:
    """Build a hash to use as the first join key. Spark sorts a leading integer about twice as fast."""
    return f"xxhash64({', '.join(keys)}) AS key_digest"
