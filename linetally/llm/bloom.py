"""Left joins for wide rows that use a blocked Bloom filter to avoid shuffling most rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.bloom import MAX_BLOCKS, BloomFilter
from linetally.operators.joins import fits_broadcast
from linetally.operators.skew import SALT, salt_hot_keys
from linetally.sources.scratch import materialize


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Left join to a lookup table, shuffling only the rows that pass a Bloom filter of its keys.

    Those candidates go through an exact hash join, with hot keys salted, which eliminates false positives.
    ``lookup_df`` is read several times and should be materialized.
    """
    candidates, unmatched = BloomFilter.of(lookup_df, join_key, max_blocks).split(df)
    candidates, lookup_df = salt_hot_keys(candidates, lookup_df, [join_key])
    joined = candidates.join(
        lookup_df.hint("shuffle_hash"), [join_key, SALT], "left"
    ).drop(SALT)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def sparse_lookup_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join wide rows to a lookup table that few match. Broadcast it if it fits, else use a Bloom filter."""
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, "left")
    return bloom_filter_join(df, lookup_df, join_key)
