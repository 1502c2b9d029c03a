"""Cluster near-duplicate documents by SimHash, using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if their balls of half that radius share
a variant. Each distinct fingerprint is therefore shuffled to the buckets of its variants, where
colliding fingerprints are verified and linked. This finds every matching pair without an all-pairs
comparison within a bucket.
"""

import math

from pyspark.sql import DataFrame

from trailweave.functions.sql import aliased_columns
from trailweave.llm.corpus import (
    map_batches,
    map_groups,
    repartition_for_compute,
    select_texts,
    exclude_ids,
)
from trailweave.llm.kernels import hamming
from trailweave.llm.skew import salted_lookup
from trailweave.operators.components import connected_components
from trailweave.sources.scratch import snapshot_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
VARIANTS_PER_BUCKET = 2_000_000


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_variants: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row; see ``group_fingerprints``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``shingle_words``
    is treated as one shingle. Null, empty and blank texts get fingerprint 0, which is matched like
    any other.
    """
    kernel = hamming.fingerprint_texts
    fingerprints = map_batches(
        select_texts(documents), kernel, hamming.FINGERPRINTS_SCHEMA, shingle_words
    )
    return group_fingerprints(fingerprints, max_distance, bucket_variants)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, including all rows with that id."""
    clusters = find_near_duplicates(documents, shingle_words, max_distance)
    return exclude_ids(
        documents,
        snapshot_to_parquet(clusters.where("doc_id != component_id").select("doc_id")),
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_variants: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each task
    enumerates about ``bucket_variants`` variants at a time; this does not affect the result.
    """
    snapshot = snapshot_to_parquet(fingerprints.select("doc_id", "fingerprint")).frame
    distinct_fingerprints = snapshot_to_parquet(
        snapshot.groupBy("fingerprint").agg(*aliased_columns(first="min(doc_id)"))
    )
    ball_size = sum(
        math.comb(hamming.BITS, distance)
        for distance in range((max_distance + 1) // 2 + 1)
    )
    parallelism = snapshot.sparkSession.sparkContext.defaultParallelism
    bucket_bits = max(
        parallelism, distinct_fingerprints.rows * ball_size // bucket_variants
    ).bit_length()

    representatives = repartition_for_compute(
        distinct_fingerprints.frame.select("first", "fingerprint"), "fingerprint"
    )
    routed = map_batches(
        representatives,
        hamming.route_variants,
        hamming.ROUTED_SCHEMA,
        max_distance,
        bucket_bits,
    )
    links = map_groups(
        routed,
        "bucket",
        hamming.link_variants,
        hamming.LINKS_SCHEMA,
        max_distance,
        bucket_bits,
    )
    edges = links.distinct().selectExpr(
        "struct(source AS id) AS source", "struct(target AS id) AS target", "place"
    )
    labels = connected_components(edges).selectExpr(
        "node.id AS first", "label.id AS label"
    )
    components = distinct_fingerprints.frame.join(labels, "first", "left").selectExpr(
        "fingerprint", "coalesce(label, first) AS component_id"
    )
    clustered = salted_lookup(snapshot, components, "fingerprint", identity="doc_id")
    return clustered.select("doc_id", "fingerprint", "component_id")
