"""A blocked Bloom filter that drops non-matching rows before a join's shuffle.

A key sets one bit in each of the eight 64-bit words of one block, so a membership test is a single lookup
(Putze, Sanders and Singler, 2007). The filter is built and probed with built-in functions only.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tallyhouse.operators.relational import lookup_join

MAX_BYTES = 32 << 20
_WORDS = 8
_BLOCK_BYTES = 8 * _WORDS
_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``size`` blocks, stored sparsely as one row per non-empty block."""

    blocks: DataFrame
    size: int
    key: str

    @classmethod
    def of(
        cls, keys_df: DataFrame, key_col: str, max_bytes: int = MAX_BYTES
    ) -> BlockedBloomFilter:
        """Build a filter on ``key_col`` with a false positive rate of about 0.1%.

        The bit array is capped at ``max_bytes``, which makes it safe to broadcast. If the keys exceed
        that capacity, the false positive rate rises, but there are never false negatives.
        """
        required_blocks = math.ceil(keys_df.count() * _BITS_PER_KEY / 8 / _BLOCK_BYTES)
        num_blocks = max(1, min(required_blocks, max_bytes // _BLOCK_BYTES))
        word_aggs = [
            bit_or(_bit_mask(key_col, i)).alias(f"_word{i}") for i in range(_WORDS)
        ]
        return cls(
            keys_df.groupBy(_block(key_col, num_blocks).alias("_block")).agg(
                *word_aggs
            ),
            num_blocks,
            key_col,
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._probe(df, True)

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probe(df, False)

    def _probe(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        bit_checks = [
            col(f"_word{i}").bitwiseAND(_bit_mask(self.key, i)) != 0
            for i in range(_WORDS)
        ]
        joined_df = df.join(
            broadcast(self.blocks), _block(self.key, self.size) == col("_block"), "left"
        )
        return joined_df.where(
            coalesce(reduce(operator.and_, bit_checks), lit(False)) == keep_matches
        ).select(*df.columns)


def bloom_filtered_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Inner or semi join to a materialized ``lookup_df``, prefiltering ``df`` to reduce the shuffle when few rows match."""
    return lookup_join(
        BlockedBloomFilter.of(lookup_df, join_key).possible(df),
        lookup_df,
        [join_key],
        how,
    )


def _block(key_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(num_blocks))


def _bit_mask(key_col: str, word_index: int) -> Column:
    """Return the key's single-bit mask for one word, selected by six bits of a second hash."""
    return expr(
        f"shiftleft(1L, int(shiftright(xxhash64(1, {key_col}), {6 * word_index}) & 63))"
    )
