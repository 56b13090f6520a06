"""Association rules over itemsets of up to three items, mined with Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth has no maximum itemset size, so a few large overlapping baskets make it enumerate
exponentially many itemsets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.joins import lookup_join
from linetally.sources.scratch import materialize


def distinct_baskets(
    owner_items: DataFrame, owner_col: str, item_col: str
) -> DataFrame:
    """Return each distinct basket as a sorted ``items`` array with its count of ``owners``.

    The caller must bound the basket size by filtering ``owner_items`` to a known set of items.
    """
    baskets = owner_items.groupBy(owner_col).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )
    return baskets.groupBy("items").agg(F.count("*").alias("owners"))


def association_rules(
    df: DataFrame, owner_col: str, item_col: str, min_owners: int, support_divisor: int
) -> DataFrame:
    """Mine rules ``(if_a, if_b, then, support, confidence, lift)``; ``if_b`` is null or greater than ``if_a``.

    An itemset is frequent if its support is at least ``min_owners`` and at least ``1 / support_divisor``
    of all owners. Infrequent items are pruned from baskets, identical baskets are deduplicated and
    weighted by count, and only frequent pairs are extended to triples.
    """
    owner_items = df.select(
        F.col(owner_col).alias("owner"), F.col(item_col).alias("item")
    ).dropna()
    n_owners = owner_items.select("owner").distinct().count()
    is_frequent = (F.col("support") >= min_owners) & (
        F.col("support") * support_divisor >= n_owners
    )

    def count_frequent(candidates: DataFrame, *item_cols: str) -> DataFrame:
        return (
            candidates.groupBy(*item_cols)
            .agg(F.sum("owners").alias("support"))
            .where(is_frequent)
        )

    singles = materialize(
        owner_items.groupBy("item")
        .agg(F.count_distinct("owner").alias("support"))
        .where(is_frequent)
    )
    baskets = distinct_baskets(
        lookup_join(owner_items, singles, ["item"], "left_semi"), "owner", "item"
    )
    basket_pairs = _explode_next_item(
        _explode_next_item(materialize(baskets.where(F.size("items") > 1)), "a"), "b"
    )
    pairs = materialize(count_frequent(basket_pairs, "a", "b"))
    triples = count_frequent(
        _explode_next_item(
            lookup_join(basket_pairs, pairs, ["a", "b"], "left_semi"), "c"
        ),
        "a",
        "b",
        "c",
    )

    a, b, c = F.col("a"), F.col("b"), F.col("c")
    rules = pairs.select(
        F.inline(F.array(_rule_struct([a], b), _rule_struct([b], a))), "support"
    ).unionByName(
        triples.select(
            F.inline(
                F.array(
                    _rule_struct([a, b], c),
                    _rule_struct([a, c], b),
                    _rule_struct([b, c], a),
                )
            ),
            "support",
        )
    )
    antecedents = singles.select(F.array("item"), "support").union(
        pairs.select(F.array(a, b), "support")
    )
    confidence = F.col("support") / F.col("given_support")
    return (
        rules.join(antecedents.toDF("given", "given_support"), "given")
        .join(singles.toDF("then", "then_support"), "then")
        .select(
            F.get("given", 0).alias("if_a"),
            F.get("given", 1).alias("if_b"),
            "then",
            "support",
            confidence.alias("confidence"),
            (confidence * n_owners / F.col("then_support")).alias("lift"),
        )
    )


def _explode_next_item(baskets: DataFrame, output_col: str) -> DataFrame:
    """Explode ``items`` into ``output_col``, leaving only the subsequent items in each row's ``items``."""
    exploded = baskets.select("*", F.posexplode("items").alias("index", output_col))
    return exploded.withColumn(
        "items", F.slice("items", F.col("index") + 2, F.size("items"))
    ).drop("index")


def _rule_struct(antecedent: list[Column], consequent: Column) -> Column:
    return F.struct(F.array(*antecedent).alias("given"), consequent.alias("then"))
