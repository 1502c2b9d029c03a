"""Assign documents to shards of near-equal byte size, using Karmarkar-Karp differencing.

Documents with identical text form a group that stays in one shard, so duplicates cannot leak from a
training shard into a held-out one. Each task balances one bounded block of groups. Larger corpora
are assigned in a few passes, from the largest groups to the smallest, with each pass correcting the
remaining imbalance. The final pass is a single block, so that small errors from parallel blocks do
not accumulate.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame

from trailweave.functions.sql import aliased_columns
from trailweave.llm.corpus import map_groups, select_texts
from trailweave.llm.kernels.differencing import PLACEMENT_SCHEMA, place_block
from trailweave.llm.skew import salted_lookup, with_rank
from trailweave.sources.scratch import snapshot_to_parquet

ROW_OVERHEAD = 16
GROUPS_PER_BLOCK = 100_000

# Factor by which the group limit grows from one pass to the next pass of smaller groups.
_GROWTH_FACTOR = 64


def assign_shards(
    documents: DataFrame, shards: int, block_groups: int = GROUPS_PER_BLOCK
) -> DataFrame:
    """Build the manifest ``doc_id, size, text_crc32, shard, slot``, with one row per input row.

    A document's size is its UTF-8 byte length plus ``ROW_OVERHEAD``. Null and empty texts form one
    group. A group larger than the average shard gets its own shard, and some shards stay empty if
    there are too few groups. ``slot`` numbers a shard's rows from 0 in a deterministic
    pseudo-random order; each duplicate row gets its own slot.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    doc_metadata = snapshot_to_parquet(
        select_texts(documents).selectExpr(
            "doc_id",
            f"octet_length(text) + {ROW_OVERHEAD}L AS size",
            "crc32(text) AS text_crc32",
            "unhex(sha2(text, 256)) AS group",
        )
    ).frame
    groups = snapshot_to_parquet(
        doc_metadata.groupBy("group").agg(*aliased_columns(size="sum(size)"))
    ).frame
    assignments = _assign_groups(groups, shards, block_groups).drop("size")
    sharded = snapshot_to_parquet(
        salted_lookup(doc_metadata, assignments, "group", identity="doc_id").drop(
            "group"
        )
    ).frame
    return with_rank(sharded, "shard", identity="doc_id").selectExpr(
        "doc_id", "size", "text_crc32", "shard", "rank AS slot"
    )


def write_shards(documents: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write ``slot, doc_id, text`` to a new directory as sorted Parquet, partitioned by shard."""
    distinct_texts = select_texts(documents).dropDuplicates(["doc_id"])
    sharded = manifest.join(distinct_texts, "doc_id").selectExpr(
        "shard", "slot", "doc_id", "string(text) AS text"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _assign_groups(groups: DataFrame, shards: int, block_groups: int) -> DataFrame:
    shard_loads, pass_assignments = [0] * shards, []
    for pass_groups in _split_into_passes(groups, block_groups):
        pass_bytes = pass_groups.agg(*aliased_columns(total="sum(size)")).first().total
        assignments = snapshot_to_parquet(
            map_groups(
                pass_groups,
                "block",
                place_block,
                PLACEMENT_SCHEMA,
                shard_loads,
                pass_bytes,
            )
        ).frame
        added_bytes = dict(assignments.groupBy("shard").sum("size").collect())
        shard_loads = [
            load + added_bytes.get(shard, 0) for shard, load in enumerate(shard_loads)
        ]
        pass_assignments.append(assignments)
    return reduce(DataFrame.union, pass_assignments)


def _split_into_passes(groups: DataFrame, block_groups: int) -> Iterator[DataFrame]:
    """Yield each pass's groups with a ``block`` column. Passes are split at power-of-two sizes."""
    groups = groups.selectExpr("*", "int(log2(size)) AS magnitude")
    counts = dict(groups.groupBy("magnitude").count().collect())
    tiers = [[]]
    cumulative_count = 0
    limit = block_groups
    for magnitude in sorted(counts, reverse=True):
        cumulative_count += counts[magnitude]
        if cumulative_count > limit and tiers[-1]:
            tiers.append([])
        while cumulative_count > limit:
            limit *= _GROWTH_FACTOR
        tiers[-1].append(magnitude)

    for tier in tiers:
        num_blocks = max(1, math.ceil(sum(map(counts.get, tier)) / block_groups))
        tier_groups = groups.where(groups["magnitude"].isin(tier)).selectExpr(
            "group", "size", f"pmod(xxhash64(group), {num_blocks}) AS block"
        )
        if tier is tiers[-1] and num_blocks > 1:
            yield from (tier_groups.where("block > 0"), tier_groups.where("block = 0"))
        else:
            yield tier_groups
