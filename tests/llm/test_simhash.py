import random

import pytest

from tests.llm import models
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    normalize_rows,
)
from trailweave.llm import queries
from trailweave.llm.kernels.hamming import simhash
from trailweave.llm.simhash import drop_near_duplicates, group_fingerprints


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def test_fingerprints_match_reference_for_short_and_edge_case_texts():
    texts = [
        "A",
        "a B",
        "a\x0bb  C",
        "a b c d",
        "a a a a a",
        "É é   x",
        generate_text(1, 70_000),
    ]
    for text in texts + [
        text for _, text in normalize_rows(make_edge_case_documents())
    ]:
        assert simhash(text.encode(), 3) == to_signed_int64(models.simhash(text))


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_connected_components_match_brute_force(cramped, distance):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(110):
        flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(
        zip(rng.sample(range(-500, 500), 180), values + [values[3]] * 60)
    )
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]

    df = cramped.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    components_df = group_fingerprints(df, distance, bucket_variants=3_000)

    components = dict(components_df.select("doc_id", "component_id").collect())
    assert components == models.hamming_components(fingerprints, distance)


def test_deduplication_keeps_min_id_per_group_and_preserves_schema(spark):
    text = generate_text(7, 3_000)
    df = documents(
        spark,
        [
            *make_edge_case_documents(),
            (8, text + " more"),
            (7, text),
            (9, generate_text(9, 99)),
        ],
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert [row[0] for row in collect_sorted_tuples(deduped_df)] == [
        -(2**63),
        1,
        2,
        2,
        3,
        7,
        9,
        2**63 - 1,
    ]


def test_query_matches_brute_force(spark, sample, sample_rows):
    fingerprints = {doc_id: models.simhash(text) for doc_id, text in sample_rows}
    components = models.hamming_components(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_sorted_tuples(queries.near_duplicates(spark, sample)) == expected
