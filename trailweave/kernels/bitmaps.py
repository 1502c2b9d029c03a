"""Stateful stream deduplication, using one bitmap per range of sequence numbers."""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

RANGE_BITS = 14


def drop_seen(
    _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Deduplicate one range's rows by ``seq``. Full or sparse bitmaps compress to a tiny state."""
    seen = np.zeros(1 << RANGE_BITS, np.uint8)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8))
    for pdf in frames:
        bit_idx, row_idx = np.unique(
            pdf["seq"].to_numpy(np.int64) % len(seen), return_index=True
        )
        new_rows = pdf.iloc[row_idx[seen[bit_idx] == 0]]
        if len(new_rows):
            seen[bit_idx] = 1
            state.update((zlib.compress(np.packbits(seen)),))
            yield new_rows
