"""Counting quotient filters (Pandey, Bender, Johnson and Patro, 2017), built and merged in bulk.

A fingerprint's high bits, its *quotient*, select its home slot, and only the *remainder* is stored.
Remainders with the same quotient form a sorted run, starting at the home slot or the next free slot
after it. A filter can therefore enumerate its fingerprints in order, and filters of any size can be
merged losslessly.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailweave.kernels.arrays import expand_ranges, counts_to_offsets
from trailweave.llm.kernels.batches import position_in_run, run_starts

_MAX_LOAD_FACTOR = 0.95

FILTERS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "part": pa.int64(),
        "quotient_bits": pa.int32(),
        "remainder_bits": pa.int32(),
        "occupied": pa.binary(),
        "run_ends": pa.binary(),
        "is_digit": pa.binary(),
        "slots": pa.binary(),
    }
)
REPEATED_SCHEMA = pa.schema({"fingerprint": pa.int64(), "part": pa.int64()})


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints, stored as three bit vectors and a slot array.

    ``occupied`` marks the quotients that have a run, and ``run_ends`` the last slot of each run. A
    fingerprint that occurs once takes one slot. The count of additional occurrences is stored in
    the following slots, one digit per slot, and ``is_digit`` marks those counter slots.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    is_digit: bytes
    slots: bytes

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, n_bits: int
    ) -> "QuotientFilter":
        """Build a filter sized to fit sorted, distinct fingerprints of ``n_bits`` bits."""
        min_slots = int((len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD_FACTOR)
        quotient_bits = min(min_slots.bit_length(), n_bits - 1)
        remainder_bits = n_bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1
        n_digits = -(-np.frexp(counts - 1)[1] // remainder_bits)
        packed_offsets = counts_to_offsets(1 + n_digits)[:-1]
        positions = np.maximum.accumulate(quotients - packed_offsets) + packed_offsets
        digit_positions = expand_ranges(positions + 1, n_digits)

        slots = np.zeros((positions + n_digits).max(initial=0) + 1, "<i8")
        slots[positions] = fingerprints & mask
        shifts = (digit_positions - np.repeat(positions + 1, n_digits)) * remainder_bits
        slots[digit_positions] = np.repeat(counts - 1, n_digits) >> shifts & mask
        ends = (positions + n_digits)[np.roll(run_starts(quotients), -1)]
        slot_bytes = (
            slots.view(np.uint8)
            .reshape(-1, 8)[:, : _bits_to_bytes(remainder_bits)]
            .tobytes()
        )
        return cls(
            quotient_bits,
            remainder_bits,
            *map(_pack_bit_vector, (quotients, ends, digit_positions)),
            slot_bytes
        )

    @classmethod
    def merge(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters, summing counts. Equivalent to building one filter from all inputs."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, stable=True)
        group_starts = np.flatnonzero(run_starts(fingerprints[order]))
        n_bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.build(
            fingerprints[order][group_starts],
            np.add.reduceat(counts[order], group_starts),
            n_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        quotients = _find_set_bits(self.occupied)
        ends = _find_set_bits(self.run_ends)
        starts = np.maximum(quotients, np.append(0, ends + 1)[:-1])
        positions = expand_ranges(starts, ends - starts + 1)
        slot_bytes = np.frombuffer(self.slots, np.uint8).reshape(
            -1, _bits_to_bytes(self.remainder_bits)
        )
        values = np.pad(
            slot_bytes[positions], ((0, 0), (0, 8 - slot_bytes.shape[1]))
        ).view("<i8")[:, 0]

        is_remainder = ~np.isin(positions, _find_set_bits(self.is_digit))
        home_slots = np.repeat(quotients, ends - starts + 1)
        fingerprints = (home_slots << self.remainder_bits | values)[is_remainder]
        shifts = np.maximum(position_in_run(is_remainder) - 1, 0) * self.remainder_bits
        partial_counts = np.where(is_remainder, 1, values << shifts)
        return fingerprints, np.add.reduceat(
            partial_counts, np.flatnonzero(is_remainder)
        )


def build_filters(part: pa.Table, low_bits: int) -> pa.Table:
    """Build filters from one partition's fingerprints, sharded by the bits above ``low_bits``."""
    fingerprints, counts = np.unique(part["fingerprint"].to_numpy(), return_counts=True)
    return _build_shard_filters(fingerprints, counts, part["part"][0].as_py(), low_bits)


def merge_filters(node: pa.Table, low_bits: int, fewer_bits: int) -> pa.Table:
    """Merge filters with the same shard and partition, then split into narrower shards."""
    fingerprints, counts = QuotientFilter.merge(_deserialize_filters(node)).entries()
    high_bits = node["shard"][0].as_py() << low_bits
    return _build_shard_filters(
        fingerprints | high_bits, counts, node["part"][0].as_py(), fewer_bits
    )


def find_repeated(shard: pa.Table, low_bits: int) -> pa.Table:
    """Merge a shard's filters and return each partition's fingerprints with a total count > 1."""
    filters = _deserialize_filters(shard)
    fingerprints, counts = QuotientFilter.merge(filters).entries()
    fingerprints_by_part = (qf.entries()[0] for qf in filters)
    repeated = [
        values[counts[np.searchsorted(fingerprints, values)] > 1]
        for values in fingerprints_by_part
    ]
    high_bits = shard["shard"][0].as_py() << low_bits
    part_ids = np.repeat(shard["part"].to_numpy(), list(map(len, repeated)))
    return pa.table([np.concatenate(repeated) | high_bits, part_ids], REPEATED_SCHEMA)


def _build_shard_filters(
    fingerprints: np.ndarray, counts: np.ndarray, part: int, low_bits: int
) -> pa.Table:
    shards, local_fingerprints = np.divmod(fingerprints, 1 << low_bits)
    shard_starts = np.flatnonzero(run_starts(shards))
    rows = [
        (shard, part, *QuotientFilter.build(shard_fingerprints, shard_counts, low_bits))
        for shard, shard_fingerprints, shard_counts in zip(
            shards[shard_starts],
            np.split(local_fingerprints, shard_starts[1:]),
            np.split(counts, shard_starts[1:]),
        )
    ]
    return pa.table(list(zip(*rows)), FILTERS_SCHEMA)


def _deserialize_filters(rows: pa.Table) -> list[QuotientFilter]:
    return [
        QuotientFilter(**row) for row in rows.select(QuotientFilter._fields).to_pylist()
    ]


def _bits_to_bytes(n_bits: int) -> int:
    return -(-n_bits // 8)


def _pack_bit_vector(positions: np.ndarray) -> bytes:
    bits = np.zeros(positions.max(initial=0) + 1, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _find_set_bits(bit_vector: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bit_vector, np.uint8)))
