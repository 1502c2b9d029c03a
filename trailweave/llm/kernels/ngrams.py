"""Build a hash set of word n-grams from test items and scan other texts for matches.

A word is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Texts
are UTF-8, and normalization preserves byte offsets, so spans also apply to the original text.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailweave.kernels.arrays import counts_to_offsets
from trailweave.llm.kernels.batches import (
    CHUNK_BYTES,
    chunk_by_weight,
    to_structs,
    values_of,
)

HITS_TYPE = pa.struct(
    {
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)
SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), *HITS_TYPE, ("kept", pa.binary())]
)

# Memory per n-gram: its hash, start, stop and item index, plus its share of the bitmap.
BYTES_PER_NGRAM = 24

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32
    for byte in bytes(range(256)).lower()
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramSet(NamedTuple):
    """N-grams sorted by hash, each stored as a byte range of the items' normalized ``text``.

    ``present`` is a bitmap indexed by a hash's leading bits, which rejects most windows without a
    binary search. ``lengths`` holds the distinct n-gram lengths, in words.
    """

    text: bytes
    item_ids: pa.Array
    lengths: tuple[int, ...]
    present: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: Iterable[bytes], words: int) -> "NgramSet":
        """Index all n-grams of length ``words``. A shorter, non-empty item is a single n-gram."""
        normalized = [
            b" ".join(text.translate(_NORMALIZATION_TABLE).split()) + b" "
            for text in texts
        ]
        text = b"".join(normalized)
        starts, stops, word_hashes = _tokenize_and_hash(text)
        item_idx = np.searchsorted(
            np.cumsum(list(map(len, normalized))), starts, "right"
        )
        target_lengths = np.minimum(np.bincount(item_idx), words)[item_idx]
        lengths = tuple(np.unique(target_lengths).tolist())
        hashes = [np.empty(0, np.uint64)]
        locations = [np.empty((3, 0), np.int32)]
        for length, window_hashes in _window_hashes(word_hashes, lengths):
            first = np.flatnonzero(target_lengths[: len(window_hashes)] == length)
            first = first[item_idx[first] == item_idx[first + length - 1]]
            hashes.append(window_hashes[first])
            locations.append(
                np.int32([starts[first], stops[first + length - 1], item_idx[first]])
            )
        hashes = np.concatenate(hashes)
        locations = np.hstack(locations)
        bitmap = np.zeros(2 << len(hashes).bit_length(), np.uint8)
        np.bitwise_or.at(bitmap, *_get_bitmap_positions(hashes, bitmap))
        order = np.argsort(hashes)
        return cls(text, item_ids, lengths, bitmap, hashes[order], *locations[:, order])

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that are in the set."""
        byte_idx, bit_mask = _get_bitmap_positions(hashes, self.present)
        bitmap_hits = np.flatnonzero(self.present[byte_idx] & bit_mask)
        nearest = self.hashes.take(
            np.searchsorted(self.hashes, hashes[bitmap_hits]), mode="clip"
        )
        return bitmap_hits[nearest == hashes[bitmap_hits]]

    def items_with(self, ngram: bytes, ngram_hash: np.uint64) -> frozenset[int]:
        """Return the items containing the n-gram, comparing bytes to rule out hash collisions."""
        bounds = (
            self.hashes.searchsorted(ngram_hash, side) for side in ("left", "right")
        )
        return frozenset(
            int(self.items[i])
            for i in range(*bounds)
            if self.text[self.starts[i] : self.stops[i]] == ngram
        )


class _Document:
    """A text and its accumulated matches."""

    def __init__(self, text: bytes, earlier: dict | None):
        self.text = text
        self.normal = text.translate(_NORMALIZATION_TABLE)
        self.words = 0
        self.item_ids = set(earlier["item_ids"] if earlier else ())
        self.spans = (
            [(span["start"], span["stop"]) for span in earlier["spans"]]
            if earlier
            else []
        )
        self.items: set[frozenset[int]] = set()

    def slabs(self, overlap: int) -> Iterator["_Slab"]:
        """Yield word-aligned segments of about ``CHUNK_BYTES``, plus the next ``overlap`` words."""
        boundary_pattern = re.compile(rb"([^ ]*+)(?: ++[^ ]++){0,%d}" % overlap)
        start = 0
        while start < len(self.normal):
            match = boundary_pattern.match(self.normal, start + CHUNK_BYTES)
            yield _Slab(
                self,
                start,
                match.end(1) - start,
                self.normal[start : match.end()] + b" ",
            )
            start = match.end(1)

    def findings(self, ngrams: NgramSet, with_kept: bool) -> tuple:
        spans = _merged(self.spans)
        matched_ids = self.item_ids | {
            ngrams.item_ids[item].as_py() for item in set().union(*self.items)
        }
        n_hit = sum(len(self.normal[start:stop].split()) for start, stop in spans)
        boundaries = [0, *chain.from_iterable(spans), len(self.text)]
        unmatched = (
            self.text[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        kept_text = b"".join(unmatched) if with_kept and spans else None
        return self.words, n_hit, sorted(matched_ids - {None}), spans, kept_text


class _Slab(NamedTuple):
    """A document segment at offset ``base``. Words starting after ``size`` bytes are overlap."""

    document: _Document
    base: int
    size: int
    text: bytes


def scan_texts(
    texts: pa.Array, earlier: pa.Array, ngrams: NgramSet, with_kept: bool
) -> pa.Array:
    """Scan each text for n-gram matches and return ``SCAN_RESULT_TYPE`` structs.

    The ``earlier`` hits (``HITS_TYPE``) from other n-gram sets are merged into the results.
    """

    def iter_results() -> Iterator[tuple]:
        documents = map(_Document, values_of(texts), values_of(earlier))
        for chunk in chunk_by_weight(
            documents, lambda doc: len(doc.text) + 1, CHUNK_BYTES
        ):
            segments = (
                seg
                for doc in chunk
                for seg in doc.slabs(max(ngrams.lengths, default=1) - 1)
            )
            for batch in chunk_by_weight(segments, lambda seg: seg.size, CHUNK_BYTES):
                _scan(batch, ngrams)
            yield from (document.findings(ngrams, with_kept) for document in chunk)

    return to_structs(iter_results(), SCAN_RESULT_TYPE)


def _scan(segments: Sequence[_Slab], ngrams: NgramSet) -> None:
    """Look up every window's hash and record the exact matches on their documents."""
    data = b"".join(seg.text for seg in segments)
    offsets = counts_to_offsets([len(seg.text) for seg in segments])
    starts, stops, word_hashes = _tokenize_and_hash(data)
    ends = offsets[:-1] + [seg.size for seg in segments]
    for seg, count in zip(
        segments, starts.searchsorted(ends) - starts.searchsorted(offsets[:-1])
    ):
        seg.document.words += int(count)

    lookup_items = cache(ngrams.items_with)
    for length, hashes in _window_hashes(word_hashes, ngrams.lengths):
        first = ngrams.candidates(hashes)
        segment_idx = offsets[1:].searchsorted(starts[first], "right")
        spans = (
            np.array([starts[first], stops[first + length - 1]]) - offsets[segment_idx]
        )
        for i, ngram_hash, start, stop in zip(
            segment_idx, hashes[first], *spans.tolist()
        ):
            document, base, _, text = segments[i]
            ngram = b" ".join(text[start:stop].split())
            if stop < len(text) and (items := lookup_items(ngram, ngram_hash)):
                document.spans.append((base + start, base + stop))
                document.items.add(items)


def _tokenize_and_hash(normalized: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start, stop, and a hash of its length and first and last eight bytes."""
    padded = b" " + normalized + b" " * 8
    in_word = np.frombuffer(padded, np.uint8) != ord(" ")
    starts, stops = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    uint64_view = np.ndarray(len(normalized), "<u8", padded, offset=1, strides=1)
    sizes = (stops - starts).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(sizes, 8)
    head, tail = (
        uint64_view[pos] << excess_bits
        for pos in (starts, np.maximum(starts, stops - 8))
    )
    return starts, stops, _mix_hash(_mix_hash(head ^ sizes) + tail)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * _MULTIPLIER
    return values ^ values >> 29


def _window_hashes(
    words: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the hashes of all complete sliding windows of that many words."""
    hashes = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = (hashes[:-1] + words[length - 1 :]) * _MULTIPLIER
        if length in lengths:
            yield length, hashes


def _get_bitmap_positions(
    hashes: np.ndarray, bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte index and bit mask of each hash in a bitmap of 2^n bytes."""
    bit_idx = hashes >> (62 - len(bitmap).bit_length())
    return bit_idx >> 3, np.uint8(1) << (bit_idx & 7).astype(np.uint8)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged
