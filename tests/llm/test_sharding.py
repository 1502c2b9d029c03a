import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    collect_sorted_tuples,
    normalize_rows,
)
from trailweave.llm import queries
from trailweave.llm.kernels.differencing import balance_loads, partition_by_differencing
from trailweave.llm.sharding import assign_shards, write_shards


def validate_shard_loads(manifest: list, rows: list[tuple[int, str]]) -> list[int]:
    """Check sizes, slots and duplicate co-location, then return the sorted shard sizes in bytes."""
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert sorted(row[:3] for row in manifest) == sorted(expected)
    texts = dict(rows)
    shard_by_text = {}
    rows_by_shard = defaultdict(list)
    for row in manifest:
        assert shard_by_text.setdefault(texts[row.doc_id], row.shard) == row.shard
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return sorted(
        sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()
    )


def test_differencing_matches_textbook_examples():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0]), sizes)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0, 0]), sizes)) == [
        8,
        11,
        11,
    ]


def test_differencing_balances_existing_loads():
    assert partition_by_differencing([5, 3], [2, 100, 0]).tolist() == [2, 0]


def test_overloaded_subset_does_not_degrade_differencing_to_greedy():
    sizes = [8, 7, 6, 5, 4, 90]
    assert sorted(np.bincount(balance_loads(sizes, [70, 0, 0, 0]), sizes)) == [
        0,
        14,
        16,
        90,
    ]


def test_balances_skewed_groups_across_many_blocks(cramped):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(4, 1)) for _ in range(2_000)] + [
        25_000,
        18_000,
        9_000,
    ]
    texts = [f"{index}{'x' * size}" for index, size in enumerate(sizes)] + [
        "hot " * 50
    ] * 1_000
    rows = list(enumerate(texts))

    manifest = assign_shards(
        documents(cramped, rows), shards=7, block_groups=150
    ).collect()

    *other_loads, hot_load = validate_shard_loads(manifest, rows)
    assert hot_load == 1_000 * 216
    assert len(other_loads) == 6 and other_loads[-1] - other_loads[0] <= 20


def test_edge_case_rows_are_written_once_regardless_of_partitioning(
    spark, cramped, output
):
    df = documents(spark, make_edge_case_documents())
    manifest_df = assign_shards(df, shards=40)
    write_shards(df, manifest_df, output)

    assert (
        len(
            validate_shard_loads(
                manifest_df.collect(), normalize_rows(make_edge_case_documents())
            )
        )
        == 6
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output).select("doc_id", "text")
    ) == normalize_rows(make_edge_case_documents())
    assert collect_sorted_tuples(
        assign_shards(documents(cramped, make_edge_case_documents()[::-1]), 40)
    ) == collect_sorted_tuples(manifest_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), shards=3).isEmpty()


def test_query_balances_forty_shards(spark, sample, sample_rows):
    manifest = queries.shard_manifest(spark, sample).collect()
    loads = validate_shard_loads(manifest, sample_rows)
    assert {(row.law, row.shard, row.grown_shard) for row in manifest} == {
        ("bytes", shard, None) for shard in range(40)
    }
    assert loads[-1] - loads[0] < 0.001 * loads[0]


def test_query_loads_match_reference_differencing(spark, sample, sample_rows):
    counts = Counter(text for _, text in sample_rows)
    sizes = sorted((len(text.encode()) + 16) * n for text, n in counts.items())
    oversized = []
    while sizes[-1] * (40 - len(oversized)) >= sum(sizes):
        oversized.append(sizes.pop())
    heap = sorted(
        (-size, i, [0] * (39 - len(oversized)) + [size]) for i, size in enumerate(sizes)
    )
    for i in range(len(sizes), 2 * len(sizes) - 1):
        first = heapq.heappop(heap)[2]
        second = heapq.heappop(heap)[2]
        loads = sorted(map(sum, zip(first, reversed(second))))
        heapq.heappush(heap, (loads[0] - loads[-1], i, loads))
    manifest = queries.shard_manifest(spark, sample).collect()
    assert validate_shard_loads(manifest, sample_rows) == sorted(heap[0][2] + oversized)
