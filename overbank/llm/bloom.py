"""A blocked Bloom filter, built and probed with DataFrame operations."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

from overbank.sources.workspace import stage

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter where a key sets one bit in each of a block's eight 64-bit words, so a probe is one lookup."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls, df: DataFrame, key: str, bits_per_key: int, max_bytes: int
    ) -> "BlockedBloomFilter":
        """Build a filter on ``key``. Its size is capped at ``max_bytes``, at the cost of more false positives."""
        required_blocks = math.ceil(df.count() * bits_per_key / _BLOCK_BITS)
        block_count = max(1, min(required_blocks, 8 * max_bytes // _BLOCK_BITS))
        word_aggs = (
            bit_or(_bit_mask(index)).alias(word)
            for index, word in enumerate(_WORD_COLUMNS)
        )
        return cls(
            stage(
                _with_hash_and_block(df, key, block_count)
                .groupBy("_block")
                .agg(*word_aggs)
            ),
            block_count,
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return all rows whose ``key`` was inserted, plus any false positives, without a shuffle."""
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(_bit_mask(index)) != 0
                for index, word in enumerate(_WORD_COLUMNS)
            ),
        )
        joined = _with_hash_and_block(df, key, self.block_count).join(
            broadcast(self.blocks), "_block"
        )
        return joined.where(all_bits_set).select(df.columns)


def _with_hash_and_block(df: DataFrame, key: str, block_count: int) -> DataFrame:
    return df.withColumn("_hash", xxhash64(key)).withColumn(
        "_block", pmod(xxhash64("_hash"), block_count)
    )


def _bit_mask(word_index: int) -> Column:
    """Return the single-bit mask for a word, using six bits of the hash as the bit position."""
    return expr(f"shiftleft(1L, cast(shiftright(_hash, {6 * word_index}) & 63 AS int))")
