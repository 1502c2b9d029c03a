"""SimHash fingerprinting and near-duplicate linking by bucketed Hamming ball intersection.

A *variant* is a fingerprint with some bits flipped. Its bucket key is its *XOR fold*: bit i of the
fold is the parity of bits i, i + width, i + 2 * width and so on. Each flip changes one bit of the
fold, so a Hamming ball covers few buckets, while fingerprints that share most of their bits are
still distributed across many.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from trailweave.kernels.arrays import expand_ranges
from trailweave.llm.kernels.batches import (
    Batches,
    iter_rows,
    iter_text_chunks,
    to_batches,
)

BITS = 64
SEED = 42

FINGERPRINTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()})
ROUTED_SCHEMA = FINGERPRINTS_SCHEMA.append(pa.field("bucket", pa.int64()))
LINKS_SCHEMA = pa.schema(
    {"source": pa.int64(), "target": pa.int64(), "place": pa.int64()}
)

_SHINGLES_PER_BATCH = 1 << 16
_ROUTES_PER_BATCH = 1 << 17
_OWNERS_PER_BATCH = 1 << 12


def fingerprint_texts(batches: Batches, shingle_words: int) -> Batches:
    rows = (
        (doc_id, simhash(text, shingle_words)) for doc_id, text in iter_rows(batches)
    )
    return to_batches(rows, FINGERPRINTS_SCHEMA)


def simhash(text: bytes, size: int) -> int:
    """Return the signed SimHash: the bitwise majority of the ``size``-word shingle hashes."""
    hashes = map(
        xxhash.xxh64_digest,
        chain.from_iterable(_iter_shingles(text, size)),
        repeat(SEED),
    )
    votes = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def route_variants(batches: Batches, distance: int, width: int) -> Batches:
    """Replicate each fingerprint to every bucket with a variant within ``ceil(distance / 2)``.

    One row represents all of a fingerprint's variants in a bucket; ``link_variants`` expands them.
    """
    masks = generate_flip_masks(width, (distance + 1) // 2)
    num_rows = max(1, _ROUTES_PER_BATCH // len(masks))
    for batch in batches:
        for start in range(0, batch.num_rows, num_rows):
            ids, fingerprints = (
                col.to_numpy() for col in batch.slice(start, num_rows).columns
            )
            buckets = (fold(fingerprints, width)[:, None] ^ masks).ravel()
            replicated = ids.repeat(len(masks)), fingerprints.repeat(len(masks))
            yield pa.record_batch([*replicated, buckets], ROUTED_SCHEMA)


def link_variants(bucket: pa.Table, distance: int, width: int) -> pa.Table:
    """Return edges between the fingerprints that share a variant in this bucket.

    Two fingerprints within ``distance`` have a midpoint in the inner Hamming ball of one (half the
    distance, rounded down) and the outer ball of the other (rounded up). Fingerprints that share a
    variant are linked only to the first one whose inner ball contains it. This yields the same
    connected components as linking all pairs.
    """
    bucket = bucket.sort_by("doc_id")
    ids = bucket["doc_id"].to_numpy()
    fingerprints = bucket["fingerprint"].to_numpy()
    deltas = fold(fingerprints, width) ^ bucket["bucket"][0].as_py()
    inner_rows, inner = _generate_variants(fingerprints, deltas, distance // 2, width)
    inner, first_idx = np.unique(inner, return_index=True)
    inner = pd.Index(inner)
    first_rows = inner_rows[first_idx]
    collisions = []
    for start in range(0, len(ids), _OWNERS_PER_BATCH):
        chunk = slice(start, start + _OWNERS_PER_BATCH)
        outer_rows, outer = _generate_variants(
            fingerprints[chunk], deltas[chunk], (distance + 1) // 2, width
        )
        hits = inner.get_indexer(outer)
        collisions.append(
            first_rows[hits[hits >= 0]] * len(ids) + start + outer_rows[hits >= 0]
        )
    left, right = np.divmod(np.unique(np.concatenate(collisions)), len(ids))
    pair_distances = np.bitwise_count(
        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
    )
    is_link = (left != right) & (pair_distances <= distance)
    low = np.minimum(left, right)[is_link]
    high = np.maximum(left, right)[is_link]
    return pa.table([ids[low], ids[high], fingerprints[low]], LINKS_SCHEMA)


def generate_flip_masks(num_bits: int, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` of the lowest ``num_bits`` bits set."""
    bit_masks = [1 << bit for bit in range(num_bits)]
    masks = [
        sum(combo)
        for count in range(radius + 1)
        for combo in combinations(bit_masks, count)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def fold(values: np.ndarray, width: int) -> np.ndarray:
    shifted = (values.view(np.uint64) >> shift for shift in range(0, BITS, width))
    return reduce(np.bitwise_xor, shifted).view(np.int64) & (1 << width) - 1


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles of each text chunk. Non-blank text under ``size`` words is one shingle."""
    words, count = [], 0
    for chunk in iter_text_chunks(text):
        new_words = chunk.lower().split()
        words, count = words[max(len(words) - size + 1, 0) :] + new_words, count + len(
            new_words
        )
        yield map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
        )
    if 0 < count < size:
        yield [b" ".join(words)]


def _generate_variants(
    fingerprints: np.ndarray, deltas: np.ndarray, radius: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row indices and values of the variants within ``radius``.

    Only includes variants whose XOR fold differs from the source fingerprint's by that row's delta.
    """
    masks = generate_flip_masks(BITS, radius)
    masks = masks[np.argsort(fold(masks, width))]
    start, stop = (
        np.searchsorted(fold(masks, width), deltas, side) for side in ("left", "right")
    )
    source_rows = np.repeat(np.arange(len(deltas)), stop - start)
    return (
        source_rows,
        fingerprints[source_rows] ^ masks[expand_ranges(start, stop - start)],
    )
