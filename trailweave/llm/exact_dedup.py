"""Exact document deduplication, ignoring whitespace, using counting quotient filters.

Each corpus partition counts its fingerprints in filters, which are then merged in a tree. A
fingerprint that occurs once proves its text is unique. Only the remaining candidates are shuffled
and compared byte by byte, so hash collisions add work but never drop a distinct document.
"""

import math
from itertools import pairwise

from pyspark.sql import DataFrame

from trailweave.functions.sql import aliased_columns
from trailweave.llm.corpus import map_groups, select_texts, exclude_ids
from trailweave.llm.kernels.quotient_filter import (
    FILTERS_SCHEMA,
    REPEATED_SCHEMA,
    build_filters,
    find_repeated,
    merge_filters,
)
from trailweave.sources.scratch import Snapshot, snapshot_to_parquet

FINGERPRINT_BITS = 56
FILTER_ROWS = 1_000_000
FAN_IN = 256

_MAX_FINGERPRINT_BITS = 60
_NORMALIZED_TEXT = r"binary(regexp_replace(string(text), r'[\x20\x09-\x0D]+', ''))"


def find_exact_duplicates(
    documents: DataFrame,
    fingerprint_bits: int = FINGERPRINT_BITS,
    filter_rows: int = FILTER_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Group duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256`` per row.

    Texts are compared and hashed with ASCII whitespace removed, so null, empty and blank texts form
    one group. Each group keeps the text with the most characters, breaking ties by lowest id.
    Repeated rows are each counted and reported. A filter holds at most about ``filter_rows``
    entries, and ``fan_in`` filters are merged at a time. Neither these settings nor
    ``fingerprint_bits`` affect the result.
    """
    if not 2 <= fingerprint_bits <= _MAX_FINGERPRINT_BITS:
        raise ValueError(f"fingerprints have 2 to {_MAX_FINGERPRINT_BITS} bits")
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("the fan-in is a power of two, and at least 2")
    corpus = select_texts(documents)
    digests = snapshot_to_parquet(
        corpus.selectExpr("doc_id", f"sha2({_NORMALIZED_TEXT}, 256) AS text_sha256")
    )
    groups = _verify_candidates(
        corpus,
        _find_duplicate_candidates(digests, fingerprint_bits, filter_rows, fan_in),
    )
    return digests.frame.join(groups, ["doc_id", "text_sha256"], "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, keeping one copy of repeated rows."""
    duplicate_ids = snapshot_to_parquet(
        find_exact_duplicates(documents)
        .where("group_size > 1")
        .groupBy("doc_id")
        .agg(*aliased_columns(kept="bool_or(kept)", copies="count(1)"))
        .where("NOT kept OR copies > 1"),
        repeated="count_if(kept)",
    )
    unique_docs = exclude_ids(documents, duplicate_ids)
    if not duplicate_ids.measures["repeated"]:
        return unique_docs
    repeated_docs = documents.join(
        duplicate_ids.where("kept").keys("doc_id"), "doc_id", "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id"]))


def merge_tree(
    df: DataFrame, fingerprint_bits: int, num_partitions: int, fan_in: int
) -> tuple[DataFrame, int]:
    """Tree-aggregate ``fingerprint, part`` rows into at most ``fan_in`` filters per shard.

    Returns the filters and their fingerprint width in bits.

    Splitting every partition into all shards at once would create ``num_partitions`` squared
    filters. Instead, each level divides the partition count and multiplies the shard count by the
    same factor, keeping the load per task constant. Each row ends up under ``part % fan_in``.
    """
    partition_bits = (num_partitions - 1).bit_length()
    bits_per_level = fan_in.bit_length() - 1
    unmerged_bits = reversed(range(0, max(partition_bits, 1), bits_per_level))
    levels = [
        (1 << bits, max(2, fingerprint_bits - partition_bits + bits))
        for bits in unmerged_bits
    ]
    filters = map_groups(df, "part", build_filters, FILTERS_SCHEMA, levels[0][1])
    for (num_branches, input_bits), (_, output_bits) in pairwise(levels):
        bucketed = filters.withColumn("part", filters["part"] % num_branches)
        nodes = bucketed.selectExpr("*", f"shard * {num_branches} + part AS node")
        filters = map_groups(
            nodes, "node", merge_filters, FILTERS_SCHEMA, input_bits, output_bits
        )
    return filters, levels[-1][1]


def _find_duplicate_candidates(
    digests: Snapshot, fingerprint_bits: int, filter_rows: int, fan_in: int
) -> Snapshot:
    """Return ``doc_id, fingerprint, part`` for documents whose fingerprint occurs more than once.

    ``part`` is a hash of the id, so it also salts later steps against skew from heavily duplicated
    texts.
    """
    parallelism = digests.frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(digests.rows / filter_rows))
    hash_prefix = (
        f"bigint(conv(left(text_sha256, {_MAX_FINGERPRINT_BITS // 4}), 16, 10))"
    )
    fingerprints = digests.frame.selectExpr(
        "doc_id",
        f"shiftright({hash_prefix}, {_MAX_FINGERPRINT_BITS - fingerprint_bits}) AS fingerprint",
        f"pmod(xxhash64(doc_id), {num_partitions}) AS part",
    )
    filters, low_bits = merge_tree(
        fingerprints.drop("doc_id"), fingerprint_bits, num_partitions, fan_in
    )
    repeated = map_groups(filters, "shard", find_repeated, REPEATED_SCHEMA, low_bits)
    candidates = fingerprints.selectExpr("*", f"part % {fan_in} AS branch").join(
        repeated.withColumnRenamed("part", "branch"),
        ["fingerprint", "branch"],
        "left_semi",
    )
    return snapshot_to_parquet(
        candidates.groupBy("doc_id", "part").agg(
            *aliased_columns(fingerprint="min(fingerprint)")
        )
    )


def _verify_candidates(corpus: DataFrame, candidates: Snapshot) -> DataFrame:
    """Group candidates by normalized text in two stages: within each ``part``, then globally."""
    partial_groups = snapshot_to_parquet(
        corpus.join(candidates.keys("doc_id", "fingerprint", "part"), "doc_id")
        .selectExpr(
            "doc_id",
            "fingerprint",
            "part",
            f"{_NORMALIZED_TEXT} AS content",
            "struct(-length(string(text)) AS shortness, doc_id) AS claim",
        )
        .groupBy("fingerprint", "part", "content")
        .agg(
            *aliased_columns(
                claim="min(claim)", copies="count(1)", members="collect_set(doc_id)"
            )
        )
    ).frame
    merged_groups = (
        partial_groups.groupBy("fingerprint", "content")
        .agg(
            *aliased_columns(
                best="min(claim)",
                group_size="sum(copies)",
                claims="collect_list(claim)",
            )
        )
        .selectExpr("*", "best.doc_id AS keep_id", "sha2(content, 256) AS text_sha256")
        .selectExpr("explode(claims) AS claim", "keep_id", "group_size", "text_sha256")
    )
    return merged_groups.join(
        partial_groups.select("claim", "members"), "claim"
    ).selectExpr("explode(members) AS doc_id", "text_sha256", "keep_id", "group_size")
