"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) implemented with DataFrame operations.

Each key hashes to one block of eight 64-bit words (a cache line) and sets one bit in each word. The
filter is a table of blocks, built with ``bit_or`` and probed with a broadcast join on the block index.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.joins import fits_broadcast, lookup_join
from linetally.sources.scratch import materialize

WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Caps the broadcast at 64 MiB. The false positive rate rises beyond 33 million keys.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class BloomFilter:
    """An approximate membership filter over the values of column ``key``, with no false negatives."""

    blocks: DataFrame
    n_blocks: int
    key: str

    @classmethod
    def of(cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS) -> BloomFilter:
        """Build the filter. Scans ``df`` twice: once to size the filter and once to populate it."""
        n_blocks = min(
            max_blocks,
            math.ceil((df.count() + 1) * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)),
        )
        words = [
            F.bit_or(_bit_mask(word)).alias(f"_word{word}")
            for word in range(WORDS_PER_BLOCK)
        ]
        return cls(
            materialize(
                _with_hash_columns(df, key, n_blocks).groupBy("_block").agg(*words)
            ),
            n_blocks,
            key,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by whether their key is possibly present or definitely absent, without a shuffle."""
        probed = _with_hash_columns(df, self.key, self.n_blocks).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        bits_set = [
            F.col(f"_word{word}").bitwiseAND(_bit_mask(word)) != 0
            for word in range(WORDS_PER_BLOCK)
        ]
        might_contain = F.coalesce(reduce(operator.and_, bits_set), F.lit(False))
        return probed.where(might_contain).select(*df.columns), probed.where(
            ~might_contain
        ).select(*df.columns)


def bloom_anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join against a table that few rows match. Rows rejected by the Bloom filter skip the shuffle.

    ``lookup_df`` is read several times and should be materialized.
    """
    lookup_df = lookup_df.select(*keys)
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, "left_anti")
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, keys)
    return lookup_join(candidates, lookup_df, keys, "left_anti").unionByName(unmatched)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup_df`` and rows that definitely do not, without shuffling it."""
    # Hashes depend on the data type, so cast the join keys on both sides to a common type.
    common_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = F.xxhash64(
        *[F.col(key).cast(common_schema[key].dataType) for key in keys]
    )
    bloom_filter = BloomFilter.of(lookup_df.select(key_hash.alias("_hash")), "_hash")
    candidates, unmatched = bloom_filter.split(df.withColumn("_hash", key_hash))
    return candidates.drop("_hash"), unmatched.drop("_hash")


def _with_hash_columns(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    key_hash = F.xxhash64(key)
    return df.withColumns(
        {"_block": F.pmod(key_hash, F.lit(n_blocks)), "_bits": F.xxhash64(key_hash)}
    )


def _bit_mask(word: int) -> Column:
    offset = F.shiftrightunsigned("_bits", 6 * word).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
