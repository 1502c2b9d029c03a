"""Merge the line pieces of one block into chains.

Piece i has endpoints 2i (head) and 2i + 1 (tail). A traversal that enters at e exits at e ^ 1.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trailweave.kernels.arrays import (
    Lines,
    expand_ranges,
    list_array,
    counts_to_offsets,
    concat_partition_batches,
)


def stitch_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge pieces whose endpoints share a joint key. Joints unmatched in this block stay open.

    Each chain takes its direction, id and fields from its root, the piece with the lowest id.
    Batches are merged incrementally, and only chains with an open joint are buffered for later
    batches. Memory use therefore stays low if adjacent pieces arrive close together.
    """
    pending = []

    def merge_batches(
        input_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (pieces := concat_partition_batches(input_batches)) is None:
            return
        chains = _stitch_pieces(pieces)
        is_open = (
            np.asarray(chains["joints"].flatten().is_valid()).reshape(-1, 2).any(axis=1)
        )
        pending.append(chains.filter(is_open))
        if not is_open.all():
            yield chains.filter(~is_open)

    for batch in batches:
        yield from merge_batches([batch])
        # Re-merge the buffer only once it has doubled in size, to keep the total work linear.
        if pending and sum(chains.nbytes for chains in pending) > 2 * pending[0].nbytes:
            yield from merge_batches(pending.pop() for _ in range(len(pending)))
    if len(pending) > 1:
        yield from merge_batches(pending.pop() for _ in range(len(pending)))
    yield from (chains for chains in pending if chains.num_rows)


def _stitch_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    pieces = pieces.sort_by("line_id")
    lines = Lines.from_arrow(pieces["geometry"]).without_repeats()
    joints = pieces["joints"].flatten()
    entry_ends, sizes, roots, is_ring = _walk(_pair_ends(joints, lines))

    bounds = counts_to_offsets(sizes)
    has_previous = np.ones(len(entry_ends), np.int64)
    has_previous[bounds[:-1]] = 0
    vertex_idx, vertex_offsets = _get_traversal_order(
        lines.offsets, entry_ends, skip=has_previous
    )
    way_counts = pieces["way_ids"].value_lengths().to_numpy()
    way_idx, way_offsets = _get_traversal_order(
        counts_to_offsets(way_counts), entry_ends, skip=0
    )

    root_pos = np.flatnonzero(entry_ends == 2 * np.repeat(roots, sizes))
    root_offsets = (
        vertex_offsets[root_pos] - has_previous[root_pos] - vertex_offsets[bounds[:-1]]
    )
    outer_ends = np.column_stack(
        [entry_ends[bounds[:-1]], entry_ends[bounds[1:] - 1] ^ 1]
    ).ravel()
    open_joints = joints.take(pa.array(outer_ends, mask=np.repeat(is_ring, 2)))
    chains = Lines(lines.x[vertex_idx], lines.y[vertex_idx], vertex_offsets[bounds])
    return pa.record_batch(
        {
            "line_id": pieces["line_id"].take(roots),
            "way_ids": list_array(
                way_offsets[bounds], pieces["way_ids"].flatten().take(way_idx)
            ),
            "geometry": chains.to_arrow(),
            "fields": pieces["fields"].take(roots),
            "joints": list_array(2 * np.arange(len(bounds)), open_joints),
            "anchor": (pieces["anchor"].to_numpy()[roots] + root_offsets).astype(
                np.int32
            ),
            "is_ring": is_ring,
        }
    )


def place_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain pieces like ``stitch_block``, using only their two endpoints and ``steps`` count.

    Return one row per piece, with its chain in the same format and its position in that chain.
    """
    pieces = concat_partition_batches(batches)
    if pieces is None:
        return
    pieces = pieces.sort_by("line_id")
    endpoints = Lines.from_arrow(pieces["geometry"])
    joints = pieces["joints"].flatten()
    entry_ends, sizes, roots, is_ring = _walk(_pair_ends(joints, endpoints))

    piece_idx = entry_ends // 2
    chain_idx = np.repeat(np.arange(len(sizes)), sizes)
    bounds = counts_to_offsets(sizes)
    step_offsets = counts_to_offsets(pieces["steps"].to_numpy()[piece_idx])
    starts = step_offsets[:-1] - step_offsets[bounds[chain_idx]]
    anchors = (
        starts[entry_ends == 2 * roots[chain_idx]] + pieces["anchor"].to_numpy()[roots]
    )
    outer_ends = np.column_stack(
        [entry_ends[bounds[:-1]], entry_ends[bounds[1:] - 1] ^ 1]
    )[chain_idx].ravel()
    pair_offsets = 2 * np.arange(len(entry_ends) + 1)
    open_joints = joints.take(
        pa.array(outer_ends, mask=np.repeat(is_ring[chain_idx], 2))
    )
    yield pa.record_batch(
        {
            "line_id": pieces["line_id"].take(roots[chain_idx]),
            "geometry": Lines(
                endpoints.x[outer_ends], endpoints.y[outer_ends], pair_offsets
            ).to_arrow(),
            "joints": list_array(pair_offsets, open_joints),
            "steps": np.diff(step_offsets[bounds])[chain_idx],
            "anchor": anchors[chain_idx],
            "is_ring": is_ring[chain_idx],
            "piece_id": pieces["line_id"].take(piece_idx),
            "piece_steps": np.diff(step_offsets),
            "start": starts,
            "is_reversed": entry_ends % 2 == 1,
        }
    )


def _pair_ends(joints: pa.Array, lines: Lines) -> np.ndarray:
    """Match each endpoint to the other one with the same joint and coordinates, or -1 if none."""
    end_idx = np.flatnonzero(joints.is_valid().to_numpy(zero_copy_only=False))
    vertex_idx = np.column_stack([lines.first, lines.last]).ravel()[end_idx]
    keys = [joints.drop_null().to_numpy(), lines.x[vertex_idx], lines.y[vertex_idx]]
    order = np.lexsort(keys)
    matches_next = np.logical_and.reduce(
        [key[order][:-1] == key[order][1:] for key in keys]
    )
    left = end_idx[order][:-1][matches_next]
    right = end_idx[order][1:][matches_next]
    matches = np.full(len(joints), -1)
    matches[left], matches[right] = right, left
    return matches


def _walk(matches: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return entry endpoints in traversal order, and each chain's size, root and ring flag."""
    heads = np.arange(0, len(matches), 2)
    last, _, min_end = _traverse_chains(matches)
    piece_roots = np.minimum(min_end[heads], min_end[heads + 1]) // 2
    roots, sizes = np.unique(piece_roots, return_counts=True)
    is_ring = matches[last[2 * roots] ^ 1] >= 0

    acyclic_matches = matches.copy()
    cut_ends = 2 * roots[is_ring]
    acyclic_matches[cut_ends] = acyclic_matches[matches[cut_ends]] = -1
    last, hops, _ = _traverse_chains(acyclic_matches)
    entry_ends = heads + (last[heads] != last[2 * piece_roots])
    return (
        entry_ends[np.lexsort([-hops[entry_ends], piece_roots])],
        sizes,
        roots,
        is_ring,
    )


def _traverse_chains(matches: np.ndarray) -> tuple[np.ndarray, ...]:
    """Traverse the chains by pointer doubling.

    For each entry endpoint, return the last one reached, the hop count and the lowest one visited.
    """
    min_end = np.arange(len(matches))
    successor = matches[min_end ^ 1]
    last = np.where(successor < 0, min_end, successor)
    hops = (successor >= 0).astype(np.int64)
    for _ in range(len(matches).bit_length()):
        min_end = np.minimum(min_end, min_end[last])
        hops = hops + hops[last]
        next_last = last[last]
        if np.array_equal(next_last, last):
            break
        last = next_last
    return last, hops, min_end


def _get_traversal_order(
    offsets: np.ndarray, entry_ends: np.ndarray, skip: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pieces' item indices in traversal order, and each piece's offset into them."""
    piece_idx = entry_ends // 2
    is_reversed = entry_ends % 2 == 1
    steps = np.where(is_reversed, -1, 1)
    starts = (
        np.where(is_reversed, offsets[piece_idx + 1] - 1, offsets[piece_idx])
        + skip * steps
    )
    counts = np.diff(offsets)[piece_idx] - skip
    return expand_ranges(starts, counts, steps), counts_to_offsets(counts)
