"""Sort suffixes to a fixed depth using prefix-free parsing (Boucher et al., 2019).

*Triggers* are content-defined windows selected by a rolling hash. A *phrase* extends from one
trigger to the end of the next. The distinct phrases form the *dictionary*, and their ranks in text
order form the *parse*. A text suffix is then a phrase suffix followed by a suffix of the parse.
These phrase suffixes are prefix-free, since each ends with its only trigger. Text suffixes can
therefore be sorted by the dictionary's suffix array, with ties broken by that of the parse.

A trigger's *excerpt* is the text covering all suffixes, truncated to the depth, that have it as
their first trigger. Equal suffixes always occur in excerpts with equal triggers.
"""

from collections import Counter, namedtuple
from collections.abc import Sequence
from itertools import chain, groupby, starmap
from operator import attrgetter, itemgetter, ne
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trailweave.kernels.arrays import expand_ranges, counts_to_offsets
from trailweave.llm.kernels.batches import (
    Batches,
    chunk_by_weight,
    position_in_run,
    iter_rows,
    run_starts,
    is_in_multi_row_run,
    to_batches,
    to_structs,
    values_of,
)

# Each row represents ``width`` consecutive suffixes of a document, beginning at ``start``.
_SUFFIX_FIELDS = {
    "doc_id": pa.int64(),
    "start": pa.int32(),
    "width": pa.int32(),
    "trigger": pa.int64(),
}
PARSE_SCHEMA = pa.schema(
    _SUFFIX_FIELDS
    | {"digest": pa.int64(), "place": pa.int32()}
    | {"is_shared": pa.bool_(), "is_repeated": pa.bool_(), "is_copy": pa.bool_()}
)
REPEAT_FLAGS_SCHEMA = pa.schema(
    _SUFFIX_FIELDS | {"digest": pa.int64(), "is_repeated": pa.bool_()}
)
EXCERPTS_SCHEMA = pa.schema(
    {
        "trigger": pa.int64(),
        "block": pa.int64(),
        "is_split": pa.bool_(),
        "start": pa.int32(),
        "is_repeated": pa.bool_(),
        "doc_id": pa.int64(),
        "excerpt": pa.binary(),
    }
)
REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
    }
)

_Excerpt = namedtuple("_Excerpt", EXCERPTS_SCHEMA.names)

_HASH_BASE = np.uint32(0x9E3779B1)
_TEXT_CHUNK_BYTES = 1 << 16
_PHRASES_PER_BATCH = 1 << 18
_EXCERPT_BYTES_PER_BATCH = 1 << 18


def find_triggers(
    data: bytes, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigger's text index and position in ``data``, the concatenated texts.

    A window is a trigger if its minimum rolling hash is its first or last. Unlike a modulo test on
    a single hash, this guarantees that any ``depth`` consecutive bytes contain a complete trigger.
    """
    gram_size = _gram_bytes(depth)
    window_size = trigger_window_bytes(depth)
    symbols = np.frombuffer(data.ljust(window_size), np.uint8)
    hashes = np.zeros(len(symbols) - gram_size + 1, np.uint32)
    for shift in range(gram_size):
        hashes += symbols[shift : shift + len(hashes)]
        hashes *= _HASH_BASE
    minima = hashes
    covered = 1
    grams_per_window = window_size - gram_size + 1
    while step := min(covered, grams_per_window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    positions = np.flatnonzero(
        (minima == hashes[: len(minima)]) | (minima == hashes[grams_per_window - 1 :])
    )
    text_idx = np.searchsorted(offsets[1:-1], positions, "right")
    in_bounds = positions + window_size <= offsets[text_idx + 1]
    return text_idx[in_bounds], positions[in_bounds]


def trigger_window_bytes(depth: int) -> int:
    """Return the largest window size that guarantees a trigger in every ``depth`` bytes."""
    return (depth + 1 + _gram_bytes(depth)) // 2


def parse_texts(batches: Batches, depth: int) -> Batches:
    """Parse ``doc_id, text`` rows into ``PARSE_SCHEMA`` rows with trigger and excerpt digests.

    Duplicates within a chunk of the partition are resolved locally. ``is_shared`` flags a trigger
    that recurs in the chunk, and ``is_repeated`` an excerpt that recurs byte for byte. ``is_copy``
    flags an excerpt's later occurrences, which are merged when adjacent. ``place`` is the row
    number per trigger within the chunk, so a frequent trigger contributes only one row per chunk
    to the cross-chunk comparison.
    """
    segments = (
        (doc_id, base, text[base : base + _TEXT_CHUNK_BYTES + depth - 1])
        for doc_id, text in iter_rows(batches)
        for base in range(0, len(text) - depth + 1, _TEXT_CHUNK_BYTES)
    )
    parsed = (
        _parse(batch, depth)
        for batch in chunk_by_weight(
            segments, lambda seg: len(seg[2]), _TEXT_CHUNK_BYTES
        )
    )
    for chunk in chunk_by_weight(
        parsed, lambda result: result[1].shape[1], _PHRASES_PER_BATCH
    ):
        texts, matrices = zip(*chunk)
        for matrix, base in zip(matrices, counts_to_offsets(list(map(len, texts)))):
            matrix[0] += base
        yield _classify_chunk(b"".join(texts), depth, *np.hstack(matrices))


def cut_excerpts(batches: Batches, depth: int) -> Batches:
    """Extract the requested excerpts from ``doc_id, text, wanted`` rows as ``EXCERPTS_SCHEMA``."""
    get_metadata = itemgetter(*EXCERPTS_SCHEMA.names[:-2])
    rows = (
        (*get_metadata(request), doc_id, excerpt)
        for doc_id, text, requests in iter_rows(batches)
        for request in requests
        if len(
            excerpt := text[
                request["start"] : request["start"] + request["width"] + depth - 1
            ]
        )
        >= depth
    )
    return to_batches(rows, EXCERPTS_SCHEMA)


def find_equal_suffixes(batches: Batches, depth: int) -> Batches:
    """Flag duplicate suffixes in ``EXCERPTS_SCHEMA`` rows, yielding ``REPEAT_FLAGS_SCHEMA`` rows.

    The input must be sorted by trigger and block. Duplicate excerpts, and suffixes equal to an
    adjacent suffix array entry, are flagged as repeated with a null digest. A block holding only
    some of its trigger's excerpts also emits the digest of each distinct suffix for comparison
    across blocks.
    """
    records = starmap(_Excerpt, iter_rows(batches))
    blocks = (
        list(rows) for _, rows in groupby(records, attrgetter("trigger", "block"))
    )
    for chunk in chunk_by_weight(
        blocks, lambda rows: len(rows) * depth, _EXCERPT_BYTES_PER_BATCH
    ):
        duplicates, unresolved = (
            list(chain(*rows)) for rows in zip(*map(_split_duplicate_excerpts, chunk))
        )
        duplicate_ranges = (
            (row.doc_id, row.start, len(row.excerpt) - depth + 1, row.trigger)
            for row in duplicates
        )
        yield from to_batches(
            ((*row, None, True) for row in duplicate_ranges), REPEAT_FLAGS_SCHEMA
        )
        if not unresolved:
            continue
        *columns, excerpts = zip(*unresolved)
        triggers, _, is_split, starts, was_repeated, doc_ids = map(np.array, columns)
        excerpt_idx, suffix_offsets, is_first = sort_suffixes(excerpts, depth)
        is_repeated = is_in_multi_row_run(is_first) | was_repeated[excerpt_idx]

        new_repeats = np.flatnonzero(is_repeated & ~was_repeated[excerpt_idx])
        new_repeats = new_repeats[
            np.lexsort((suffix_offsets[new_repeats], excerpt_idx[new_repeats]))
        ]
        runs = np.flatnonzero(
            run_starts(
                excerpt_idx[new_repeats],
                suffix_offsets[new_repeats] - np.arange(len(new_repeats)),
            )
        )
        digest_rows = np.flatnonzero(is_first & is_split[excerpt_idx])
        positions = (
            counts_to_offsets(list(map(len, excerpts)))[excerpt_idx[digest_rows]]
            + suffix_offsets[digest_rows]
        )
        digests = _digests(b"".join(excerpts), positions, positions + depth)
        for rows, widths, digest in (
            (
                new_repeats[runs],
                np.diff(runs, append=len(new_repeats)),
                pa.nulls(len(runs), pa.int64()),
            ),
            (digest_rows, np.ones_like(digest_rows), digests),
        ):
            source_idx = excerpt_idx[rows]
            suffix_columns = [
                doc_ids[source_idx],
                starts[source_idx] + suffix_offsets[rows],
                widths,
                triggers[source_idx],
            ]
            yield pa.record_batch(
                [*suffix_columns, digest, is_repeated[rows]], REPEAT_FLAGS_SCHEMA
            )


class SuffixArray(NamedTuple):
    """Sorted suffixes: excerpt index, offset in it, and whether each differs from the previous."""

    excerpt: np.ndarray
    skip: np.ndarray
    differs: np.ndarray


def sort_suffixes(excerpts: Sequence[bytes], depth: int) -> SuffixArray:
    """Sort suffixes starting at or before each excerpt's first trigger by their ``depth`` bytes."""
    data = b"".join(excerpts)
    offsets = counts_to_offsets(list(map(len, excerpts)))
    window_size = trigger_window_bytes(depth)
    text_idx, triggers = find_triggers(data, offsets, depth)
    first_triggers = triggers[run_starts(text_idx)]
    widths = np.minimum(first_triggers, offsets[1:] - depth) - offsets[:-1] + 1
    excerpt_idx = np.repeat(np.arange(len(widths)), widths)
    suffix_offsets = expand_ranges(0 * widths, widths)

    # Build the dictionary's suffix array for the phrases in which these suffixes start.
    phrase_ranks = _rank_slices(data, offsets[:-1], first_triggers + window_size)
    unique_idx = np.unique(phrase_ranks, return_index=True)[1]
    sizes = first_triggers[unique_idx] - offsets[unique_idx] + 1
    dictionary_ranks = _rank_slices(
        data,
        expand_ranges(offsets[unique_idx], sizes),
        np.repeat(first_triggers[unique_idx] + window_size, sizes),
    )
    phrase_suffix_ranks = dictionary_ranks[
        counts_to_offsets(sizes)[phrase_ranks[excerpt_idx]] + suffix_offsets
    ]

    # Build the parse's suffix array. Ranks are big-endian so that they sort numerically as bytes.
    is_last = np.roll(run_starts(text_idx), -1)
    stops = np.where(
        is_last, offsets[text_idx + 1], np.roll(triggers, -1) + window_size
    )
    parse = _rank_slices(data, triggers, stops).astype(">u4")
    boundaries = counts_to_offsets(np.bincount(text_idx)) * parse.itemsize
    parse_ranks = _rank_slices(parse.tobytes(), boundaries[:-1], boundaries[1:])

    order = np.lexsort((parse_ranks[excerpt_idx], phrase_suffix_ranks))
    excerpt_idx = excerpt_idx[order]
    suffix_offsets = suffix_offsets[order]
    is_first = run_starts(phrase_suffix_ranks[order])
    tied = np.flatnonzero(~is_first)
    current = first_triggers[excerpt_idx[tied]]
    previous = first_triggers[excerpt_idx[tied - 1]]
    bytes_before_trigger = current - offsets[excerpt_idx[tied]] - suffix_offsets[tied]
    is_first[tied] = (
        bytes_before_trigger + _common_prefix_lengths(data, current, previous, depth)
        < depth
    )
    return SuffixArray(excerpt_idx, suffix_offsets, is_first)


def remove_marked_spans(
    texts: pa.Array, marks: pa.Array, depth: int, whole_characters: bool
) -> pa.Array:
    """Remove ``depth`` bytes at each marked suffix and return the spans and the remaining text."""

    def remove_spans(text: bytes, text_marks: pa.ListScalar) -> tuple[list, bytes]:
        spans = (
            _merge_spans(text_marks.values, depth, len(text))
            if text_marks.is_valid
            else []
        )
        boundaries = [0, *chain.from_iterable(spans), len(text)]
        parts = (
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        if whole_characters and spans:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return spans, b"".join(parts)

    return to_structs(map(remove_spans, values_of(texts), marks), REMOVAL_RESULT_TYPE)


def _split_duplicate_excerpts(
    block: list[_Excerpt],
) -> tuple[list[_Excerpt], list[_Excerpt]]:
    """Return newly detected duplicates, and the distinct excerpts if they still need sorting."""
    counts = Counter(row.excerpt for row in block)
    duplicates = [
        row for row in block if counts[row.excerpt] > 1 and not row.is_repeated
    ]
    distinct = {row.excerpt: row for row in block}
    distinct |= {row.excerpt: row._replace(is_repeated=True) for row in duplicates}
    is_resolved = not block[0].is_split and all(
        row.is_repeated for row in distinct.values()
    )
    return duplicates, [] if is_resolved else list(distinct.values())


def _gram_bytes(depth: int) -> int:
    return min(8, max(1, depth // 4))


def _parse(
    segments: list[tuple[int, int, bytes]], depth: int
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated segments and a matrix with one column per trigger.

    Each column holds the excerpt's position in the concatenated data, its document ID, start and
    width, and the trigger and excerpt digests.
    """
    doc_ids, bases, texts = zip(*segments)
    data = b"".join(texts)
    offsets = counts_to_offsets(list(map(len, texts)))
    text_idx, triggers = find_triggers(data, offsets, depth)
    first = np.where(run_starts(text_idx), offsets[text_idx], np.roll(triggers, 1) + 1)
    last = np.minimum(triggers, offsets[text_idx + 1] - depth)
    text_idx, triggers, first, last = np.array([text_idx, triggers, first, last])[
        :, first <= last
    ]
    return data, np.array(
        [
            first,
            np.array(doc_ids)[text_idx],
            np.array(bases)[text_idx] + first - offsets[text_idx],
            last - first + 1,
            _digests(data, triggers, triggers + trigger_window_bytes(depth)),
            _digests(data, first, last + depth),
        ]
    )


def _classify_chunk(
    data: bytes,
    depth: int,
    positions: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray,
    triggers: np.ndarray,
    digests: np.ndarray,
) -> pa.RecordBatch:
    order = np.lexsort((digests, triggers))
    is_new_trigger = run_starts(triggers[order])
    is_new_excerpt = is_new_trigger | run_starts(digests[order])
    digest_matches = np.flatnonzero(~is_new_excerpt)
    for batch_idx in np.array_split(
        digest_matches, len(digest_matches) * depth // _EXCERPT_BYTES_PER_BATCH + 1
    ):
        current, previous = (
            _slices(data, positions[rows], positions[rows] + widths[rows] + depth - 1)
            for rows in (order[batch_idx], order[batch_idx - 1])
        )
        is_new_excerpt[batch_idx] = list(map(ne, current, previous))
    run_columns = [
        position_in_run(is_new_trigger),
        is_in_multi_row_run(is_new_trigger),
        is_in_multi_row_run(is_new_excerpt),
    ]
    inverse_order = np.argsort(order)
    *run_columns, is_copy = (
        column[inverse_order] for column in (*run_columns, ~is_new_excerpt)
    )

    is_adjacent = ~run_starts(doc_ids, starts - counts_to_offsets(widths)[:-1])
    rows = np.flatnonzero(~(is_adjacent & is_copy & np.roll(is_copy, 1)))
    suffix_columns = [doc_ids[rows], starts[rows], np.add.reduceat(widths, rows)]
    result_columns = [
        column[rows] for column in (triggers, digests, *run_columns, is_copy)
    ]
    return pa.record_batch(suffix_columns + result_columns, PARSE_SCHEMA)


def _slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]


def _digests(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    digests = map(xxhash.xxh3_64_digest, _slices(data, starts, stops))
    return np.frombuffer(b"".join(digests), np.int64)


def _rank_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each byte slice in lexicographic order."""
    slices = pa.array(_slices(data, starts, stops), pa.binary())
    return pc.rank(slices, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, up to ``max_length``."""
    pairs, inverse = np.unique(left * len(data) + right, return_inverse=True)
    symbols = np.frombuffer(data + bytes(max_length), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, max_length)
    is_equal = windows[pairs // len(data)] == windows[pairs % len(data)]
    return np.where(is_equal.all(axis=1), max_length, is_equal.argmin(axis=1))[inverse]


def _merge_spans(marks: pa.StructArray, depth: int, size: int) -> list[tuple[int, int]]:
    """Merge marks into disjoint spans, dropping marks that extend past ``size``.

    Out-of-bounds marks can only come from a different text with the same ID.
    """
    starts, widths = (column.to_numpy().astype(np.int64) for column in marks.flatten())
    stops = starts + widths + depth - 1
    starts = np.sort(starts[stops <= size])
    stops = np.sort(stops[stops <= size])
    is_span_start = starts > np.append(-1, stops)[:-1]
    return list(
        zip(starts[is_span_start].tolist(), stops[np.roll(is_span_start, -1)].tolist())
    )
