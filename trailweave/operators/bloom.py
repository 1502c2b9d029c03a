"""A Bloom filter on join keys, for key sets too large to broadcast directly.

The filter is split into blocks of eight words (Putze, Sanders and Singler, 2007): a key's hash
selects a block and one bit in each of its words. Each block is a row, so an aggregation builds the
filter and a broadcast join probes it, all in generated code. It uses about 3 bytes per key,
regardless of key width.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailweave.functions.sql import aliased_columns
from trailweave.settings import BLOOM_BYTES
from trailweave.sources.scratch import KeySet

_WORDS_PER_BLOCK = 8
# Size of a block in a broadcast table: its words, its index and the row overhead.
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 32
# The target load gives about 0.1% false positives. At the second value, the filter is saturated.
_KEYS_PER_BLOCK, _USELESS_KEYS_PER_BLOCK = 32, 192


def split_by_bloom_filter(df: DataFrame, keys: KeySet) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of ``keys``, without a shuffle.

    The filter is capped at ``BLOOM_BYTES``; beyond that, more keys raise the false positive rate.
    """
    max_blocks = BLOOM_BYTES.of(df.sparkSession) // _BLOCK_BYTES
    if keys.count >= max_blocks * _USELESS_KEYS_PER_BLOCK:
        return df, df.limit(0)
    num_blocks = min(max_blocks, math.ceil(keys.count / _KEYS_PER_BLOCK) or 1)

    # Cast keys to the probe side's types, since equal numbers of different types hash differently.
    dtypes = dict(df.dtypes)
    cast_keys = ", ".join(
        f"try_cast({column} AS {dtypes[column]})" for column in keys.frame.columns
    )
    hash_exprs = (
        f"pmod(xxhash64({cast_keys}), {num_blocks}) AS key_block",
        f"xxhash64(1, {cast_keys}) AS key_bits",
    )
    masks = {
        f"word_{i}": f"shiftleft(1L, int(shiftright(key_bits, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
    words = aliased_columns(**{word: f"bit_or({mask})" for word, mask in masks.items()})
    bloom = (
        keys.frame.selectExpr(*hash_exprs)
        .groupBy(*aliased_columns(bloom_block="key_block"))
        .agg(*words)
    )
    all_bits_set = " AND ".join(f"{word} & {mask} != 0" for word, mask in masks.items())
    join_condition = F.expr(f"key_block = bloom_block AND {all_bits_set}")
    hashed = df.selectExpr("*", *hash_exprs)
    candidates, unmatched = (
        hashed.join(bloom.hint("broadcast"), join_condition, join_type).drop(
            "key_block", "key_bits"
        )
        for join_type in ("left_semi", "left_anti")
    )
    return candidates, unmatched
