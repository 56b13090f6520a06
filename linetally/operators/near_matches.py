"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import shuffle_partitions


def single_edit_edges(
    df: DataFrame, node_col: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return edges ``(a, b)`` that connect exactly the rows reachable from each other through single edits.

    An edit inserts, deletes or substitutes one code point. Only rows with equal ``blocking_keys`` are
    matched. Rows must be unique on ``blocking_keys`` and ``text_col``.

    Each string is expanded into deletion variants: itself at ``cut`` 0, and the string without its i-th
    character at ``cut`` i. Strings with the same variant and cut differ by a substitution; a string equal
    to another's variant differs by a deletion. All strings sharing a variant and cut are one edit apart,
    so each is linked only to the lowest node id. The alphabet size bounds the size of each such group.
    """
    position, text = F.col("cut"), F.col(text_col)
    variant = F.concat(F.left(text, position - 1), F.substr(text, position + 1))
    # Two hashes form a 128-bit fingerprint: collisions are negligible and the size is fixed for any string.
    fingerprint = [
        F.xxhash64(F.lit(name), *blocking_keys, "variant").alias(name)
        for name in ("high", "low")
    ]
    variants = (
        df.repartition(shuffle_partitions(df.sparkSession), node_col)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(text))))
        .withColumn("variant", variant)
        .select(*fingerprint, "cut", F.col(node_col).alias("a"))
    )
    window = Window.partitionBy("high", "low").orderBy("cut")
    # A string equal to the variant is one edit from all others in the partition, so it can replace the lowest id.
    target_node = F.coalesce(
        F.min(F.when(position == 0, F.col("a"))).over(window),
        F.min("a").over(window.rangeBetween(Window.currentRow, Window.currentRow)),
    )
    return variants.select("a", target_node.alias("b")).where(F.col("a") != F.col("b"))
