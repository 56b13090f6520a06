"""Exact-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.numbers import integer_divide
from linetally.session import shuffle_partitions


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / one_in)`` rows per stratum, adding ``stratum_size`` and ``weight``.

    Rows with the lowest hashes of the unique ``key`` are selected, so the sample does not depend on input
    partitioning or order. Hashes are uniform, so their leading bits split even the largest stratum into
    balanced buckets. Bucket counts identify which buckets contain sampled rows, and only those are sorted.
    """
    bucket_bits = shuffle_partitions(df.sparkSession).bit_length() + 4
    key_hash = F.xxhash64(F.lit(seed), key)
    hashed_df = df.withColumns(
        {
            "_stratum": F.struct(*strata),
            "_bucket": F.shiftright(key_hash, 64 - bucket_bits),
            "_ticket": key_hash,
        }
    )
    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("count").over(stratum_window)
    selected_buckets = (
        hashed_df.groupBy("_stratum", "_bucket")
        .count()
        .select(
            "_stratum",
            "_bucket",
            stratum_size.alias("stratum_size"),
            integer_divide(stratum_size + one_in - 1, one_in).alias("_wanted"),
            (
                F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col("count")
            ).alias("_ahead"),
        )
        .where(F.col("_ahead") < F.col("_wanted"))
    )
    rank = F.col("_ahead") + F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_ticket", key)
    )
    return (
        hashed_df.join(selected_buckets, ["_stratum", "_bucket"])
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= F.col("_wanted"))
        .select(
            *df.columns,
            "stratum_size",
            (F.col("stratum_size") / F.col("_wanted")).alias("weight")
        )
    )
