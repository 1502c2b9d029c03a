"""One-bit quantization of rotated vectors, with guaranteed bounds on inner products.

A code holds the sign bits of a rotated vector x. Interpreted as a unit vector u, it has *alignment*
a = <x, u> and leaves the residual x - a u (Gao and Long, 2024), which can be rotated and quantized
in turn. For any query vector q,

    <q, x> = a1 <q, u1> + a2 <q, u2> + ... + <q, residual>.

With q quantized to a few bit planes, each <q, u> is a sum of popcounts. The quantization error is
known, and by Cauchy-Schwarz the last term is at most |q| |residual|. The bounds are therefore
deterministic rather than probabilistic.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailweave.kernels.arrays import expand_ranges, list_array, counts_to_offsets
from trailweave.llm.kernels.batches import Batches, position_in_run, run_starts

MAX_SCORE = 2**63 - 1

ENCODED_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "label": pa.string(),
        "vector": pa.list_(pa.int64()),
        "codes": pa.list_(pa.int64()),
        "alignments": pa.list_(pa.float64()),
        "residual": pa.float64(),
    }
)
# The inclusive score range, ``low`` to ``high``, to search for an anchor-positive pair.
_BAND_TYPE = pa.struct(
    dict.fromkeys(["positive_id", "positive_score", "low", "high"], pa.int64())
)
MATCH_SCHEMA = pa.schema(
    {
        "anchor_id": pa.int64(),
        "band": _BAND_TYPE,
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)

_WORD_BITS = 64
_BIT_PLANES = 5
_ANCHOR_BATCH_SIZE = 64
_ROW_BATCH_SIZE = 512
_VALUES_PER_BATCH = 1 << 16
# Tolerance for floating-point rounding, relative to the product of the two vector norms.
_TOLERANCE = 1e-9


class Codes(NamedTuple):
    """Each vector's sign codes (``words[vector, code]``), their alignments and residual norm."""

    words: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, count: int, seed: int) -> "Codes":
        residuals = _pad_vectors(vectors)
        words = []
        alignments = []
        sqrt_dim = np.sqrt(residuals.shape[1])
        for code_idx in range(count):
            residuals = _rotate(residuals, code_idx, seed)
            words.append(_pack_bits(residuals > 0))
            alignments.append(np.abs(residuals).sum(axis=1) / sqrt_dim)
            residuals -= (
                np.where(residuals > 0, 1, -1) * alignments[-1][:, None] / sqrt_dim
            )
        return cls(
            np.stack(words, 1),
            np.stack(alignments, 1),
            np.linalg.norm(residuals, axis=1),
        )

    @classmethod
    def from_arrow(cls, rows: pa.RecordBatch) -> "Codes":
        alignments = _matrix(rows["alignments"])
        words = _matrix(rows["codes"]).view(np.uint64).reshape(*alignments.shape, -1)
        return cls(words, alignments, rows["residual"].to_numpy())


class _Rounded(NamedTuple):
    """Rotated anchors quantized as ``least + step * level``, with levels stored in bit planes.

    ``error`` bounds the quantization error of an inner product with any code.
    """

    planes: list[np.ndarray]
    least: np.ndarray
    step: np.ndarray
    total: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> "_Rounded":
        values = rotated / np.sqrt(rotated.shape[1])
        minimum = values.min(axis=1, keepdims=True)
        step = np.ptp(values, axis=1, keepdims=True) / (2**_BIT_PLANES - 1)
        levels = np.rint((values - minimum) / np.where(step > 0, step, 1)).astype(
            np.uint8
        )
        quantized = minimum + step * levels
        planes = [
            _pack_bits(levels >> plane & 1) for plane in reversed(range(_BIT_PLANES))
        ]
        error = np.abs(quantized - values).sum(axis=1, keepdims=True)
        return cls(planes, minimum, step, quantized.sum(axis=1, keepdims=True), error)

    def times(self, words: np.ndarray) -> np.ndarray:
        """Compute the inner product of every quantized anchor with every code."""
        level_sums = np.zeros((len(self.step), len(words)), np.int32)
        for plane in self.planes:
            level_sums <<= 1
            for anchor_words, code_words in zip(plane.T, words.T):
                level_sums += np.bitwise_count(anchor_words[:, None] & code_words)
        popcounts = np.bitwise_count(words).sum(axis=1)
        return 2 * self.step * level_sums + 2 * self.least * popcounts - self.total


class AnchorProbe:
    """Anchor vectors, rotated and quantized for comparison with ``count`` codes per row."""

    def __init__(self, vectors: np.ndarray, count: int, seed: int):
        rotated, self._rounded = _pad_vectors(vectors), []
        self._lengths = np.linalg.norm(rotated, axis=1, keepdims=True)
        for code_idx in range(count):
            rotated = _rotate(rotated, code_idx, seed)
            self._rounded.append(_Rounded.of(rotated))

    def intervals(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on ``compute_exact_scores`` for every anchor-row pair."""
        estimate = sum(
            quantized.times(codes.words[:, code_idx]) * codes.alignments[:, code_idx]
            for code_idx, quantized in enumerate(self._rounded)
        )
        errors = (
            np.hstack([quantized.error for quantized in self._rounded])
            + _TOLERANCE * self._lengths
        )
        radius = self._lengths * codes.residuals + errors @ codes.alignments.T
        return np.minimum(estimate - radius, MAX_SCORE), np.maximum(
            estimate + radius, -MAX_SCORE
        )


def encode_rows(batches: Batches, count: int, seed: int) -> Batches:
    """Encode ``vec_id, label, vector`` rows as ``ENCODED_SCHEMA`` batches."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            for rows in pa.table(batch.filter(dims == dim)).to_batches(_ROW_BATCH_SIZE):
                codes = Codes.of(_matrix(rows["vector"]), count, seed)
                list_columns = map(
                    _to_list_array, (codes.words.view(np.int64), codes.alignments)
                )
                yield pa.record_batch(
                    [*rows.columns, *list_columns, codes.residuals], ENCODED_SCHEMA
                )


def search_block(
    anchors: pa.Table, rows: pa.Table, same_label: bool, k: int, seed: int
) -> pa.Table:
    """Return the top k ``ENCODED_SCHEMA`` rows per anchor and score band, as ``MATCH_SCHEMA``."""
    rows, matches = _deduplicate_by_id(rows), []
    for anchor_batch in (
        _deduplicate_by_id(anchors).sort_by("label").to_batches(_ANCHOR_BATCH_SIZE)
    ):
        candidates = (
            rows.filter(pc.is_in(rows["label"], anchor_batch["label"]))
            if same_label
            else rows
        )
        if anchor_batch.num_rows and candidates.num_rows:
            matches.append(_search(anchor_batch, candidates, same_label, k, seed))
    return pa.Table.from_batches(matches, MATCH_SCHEMA)


def compute_exact_scores(
    anchors: np.ndarray, rows: np.ndarray, anchor_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute exact inner products for the given index pairs, clipped to +/- ``MAX_SCORE``."""
    max_norms = [np.linalg.norm(vectors, axis=1).max() for vectors in (anchors, rows)]
    if np.prod(max_norms) > MAX_SCORE / 2:
        anchors, rows = anchors.astype(object), rows.astype(object)
    scores = np.empty(len(row_idx), np.int64)
    batch_size = _VALUES_PER_BATCH // (rows.shape[1] + 1) + 1
    for start in range(0, len(row_idx), batch_size):
        pairs = slice(start, start + batch_size)
        products = np.einsum(
            "ij,ij->i", anchors[anchor_idx[pairs]], rows[row_idx[pairs]]
        )
        scores[pairs] = products.clip(-MAX_SCORE, MAX_SCORE)
    return scores


def _search(
    anchors: pa.RecordBatch, rows: pa.Table, same_label: bool, k: int, seed: int
) -> pa.RecordBatch:
    """Scan rows in ascending ID order. Once a band has k matches, only higher scores qualify."""
    anchor_ids = anchors["vec_id"].to_numpy()
    vectors = _matrix(anchors["vector"])
    probe = AnchorProbe(vectors, len(rows["alignments"][0]), seed)
    bands = anchors["bands"].flatten()
    band_counts = anchors["bands"].value_lengths().to_numpy()
    low, high = (bands.field(bound).to_numpy().copy() for bound in ("low", "high"))
    band_offsets = counts_to_offsets(band_counts)[:-1]
    top_k = np.empty((3, 0), np.int64)

    def encode_labels(batch: pa.RecordBatch) -> np.ndarray:
        return pc.index_in(batch["label"], anchors["label"]).fill_null(-1).to_numpy()

    labels = encode_labels(anchors)[:, None]
    max_scores = np.maximum.reduceat(high, band_offsets)[:, None]
    for row_batch in rows.to_batches(_ROW_BATCH_SIZE):
        ids = row_batch["vec_id"].to_numpy()
        is_eligible = ((labels == encode_labels(row_batch)) == same_label) & (
            anchor_ids[:, None] != ids
        )
        lower, upper = probe.intervals(Codes.from_arrow(row_batch))
        min_scores = np.minimum.reduceat(low, band_offsets)[:, None]
        anchor_idx, row_idx = np.nonzero(
            is_eligible & (upper >= min_scores) & (lower <= max_scores)
        )
        scores = compute_exact_scores(
            vectors, _matrix(row_batch["vector"]), anchor_idx, row_idx
        )

        band_idx = expand_ranges(band_offsets[anchor_idx], band_counts[anchor_idx])
        scored = np.vstack(
            [
                band_idx,
                np.repeat([ids[row_idx], scores], band_counts[anchor_idx], axis=1),
            ]
        )
        top_k = np.hstack(
            [
                top_k,
                scored[:, (low[band_idx] <= scored[2]) & (scored[2] <= high[band_idx])],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = position_in_run(run_starts(top_k[0]))
        full_bands, _, kth_scores = top_k[:, rank == k - 1]
        low[full_bands], top_k = (
            np.minimum(kth_scores, MAX_SCORE - 1) + 1,
            top_k[:, rank < k],
        )
    band_idx, *match_columns = top_k
    return pa.record_batch(
        [
            np.repeat(anchor_ids, band_counts)[band_idx],
            bands.take(band_idx),
            *match_columns,
        ],
        MATCH_SCHEMA,
    )


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    """Return one row per ID, sorted by ID, keeping the row with the lowest ``variant``."""
    rows = rows.sort_by([("vec_id", "ascending"), ("variant", "ascending")])
    return rows.filter(run_starts(rows["vec_id"].to_numpy())).combine_chunks()


def _rotate(vectors: np.ndarray, code_idx: int, seed: int) -> np.ndarray:
    """Apply a matrix-free random rotation: two rounds of sign flips and a Hartley transform."""
    for signs in np.random.default_rng([seed, code_idx]).choice(
        [-1, 1], (2, vectors.shape[1])
    ):
        spectrum = np.fft.fft(vectors * signs, norm="ortho")
        vectors = spectrum.real - spectrum.imag
    return vectors


def _pad_vectors(vectors: np.ndarray) -> np.ndarray:
    pad_width = -vectors.shape[1] % _WORD_BITS if vectors.shape[1] else _WORD_BITS
    return np.pad(vectors.astype(np.float64), ((0, 0), (0, pad_width)))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return list_array(np.arange(len(rows) + 1) * rows[0].size, pa.array(rows.ravel()))
