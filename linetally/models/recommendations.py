"""Offer recommendations based on co-occurrence in client baskets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.models import training
from linetally.operators.joins import lookup_join
from linetally.operators.ranking import top_per_group
from linetally.plans.rollups import drop_null_client_ids
from linetally.sources.scratch import materialize, output_folder
from linetally.sources.sinks import write_concurrently, replace_table
from linetally.sources.tables import Tables


def offer_recommendations(
    invoices: DataFrame, offers: DataFrame, output_dir: str, n: int = 3
) -> DataFrame:
    """For each client with a catalogue offer, recommend the top ``n`` catalogue offers they do not already hold.

    The model is the probability that an offer co-occurring with offer A is offer B. A client's score for B
    sums this over their own offers; popularity breaks ties and pads the list. For evaluation, held-out
    clients with multiple offers have the one with the highest id masked and reported as ``hidden_offer``.

    Basket size is bounded by the catalogue. Training and scoring both run on distinct baskets, of which
    there are far fewer than clients.
    """
    client_baskets = materialize(_build_client_baskets(invoices, offers))
    baskets = client_baskets.groupBy("basket").agg(F.count("*").alias("n_clients"))
    affinity, popularity = write_concurrently(
        invoices.sparkSession,
        [
            lambda: replace_table(
                _compute_affinity(baskets), f"{output_dir}/model/affinity"
            ),
            lambda: replace_table(
                _compute_popularity(baskets, offers), f"{output_dir}/model/popularity"
            ),
        ],
    )
    top_offers = materialize(
        _recommend(_with_popular_offers(baskets, popularity, n), affinity, n)
    )
    ranked = lookup_join(client_baskets, top_offers, ["basket"]).select(
        "id_cliente", "place", "id_oferta", "hidden_offer"
    )
    scores = replace_table(ranked, f"{output_dir}/scores")
    hidden_offer = F.col("hidden_offer")
    baseline_metrics = _with_popular_offers(
        client_baskets.where(hidden_offer.isNotNull()), popularity, n
    ).agg(
        F.count("*").alias("n_hidden"),
        F.count_if(F.array_contains("popular", hidden_offer)).alias(
            "n_found_by_popularity"
        ),
    )
    hit_count = scores.where(F.col("id_oferta") == hidden_offer).agg(F.count("*"))
    training.write_quality_metrics(
        baseline_metrics.withColumn("n_found", hit_count.scalar()), output_dir
    )
    return scores


def _build_client_baskets(invoices: DataFrame, offers: DataFrame) -> DataFrame:
    client_offers = lookup_join(
        drop_null_client_ids(invoices).select("id_cliente", "id_oferta"),
        offers,
        ["id_oferta"],
        "left_semi",
    )
    offer_ids = F.col("held")
    should_mask = training.held_out() & (F.size(offer_ids) > 1)
    return (
        client_offers.groupBy("id_cliente")
        .agg(F.sort_array(F.collect_set("id_oferta")).alias("held"))
        .select(
            "id_cliente",
            F.slice(offer_ids, 1, F.size(offer_ids) - should_mask.cast("int")).alias(
                "basket"
            ),
            F.when(should_mask, F.array_max(offer_ids)).alias("hidden_offer"),
        )
    )


def _compute_affinity(baskets: DataFrame) -> DataFrame:
    """Compute offer affinity, weighting pairs by 1 / (basket size - 1) so that large accounts do not dominate."""
    cooccurrences = (
        baskets.where(F.size("basket") > 1)
        .withColumn("held", F.explode("basket"))
        .withColumn("id_oferta", F.explode(F.array_remove("basket", F.col("held"))))
        .groupBy("held", "id_oferta")
        .agg(F.sum(F.col("n_clients") / (F.size("basket") - 1)).alias("votes"))
    )
    probability = F.col("votes") / F.sum("votes").over(Window.partitionBy("held"))
    # Decimal sums are order-independent, which keeps the ranking deterministic.
    return cooccurrences.select(
        "held", "id_oferta", probability.cast("decimal(10,9)").alias("chance")
    )


def _compute_popularity(baskets: DataFrame, offers: DataFrame) -> DataFrame:
    basket_offers = baskets.select(F.explode("basket").alias("id_oferta"), "n_clients")
    catalogue_offers = offers.select("id_oferta", F.lit(0).alias("n_clients"))
    return (
        basket_offers.unionByName(catalogue_offers)
        .groupBy("id_oferta")
        .agg(F.sum("n_clients").alias("n_holders"))
    )


def _with_popular_offers(
    baskets: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Add a ``popular`` column with the ``n`` most popular offers not in the row's basket."""
    n_candidates = n + (baskets.agg(F.max(F.size("basket"))).first()[0] or 0)
    top_offers = popularity.orderBy(F.desc("n_holders"), "id_oferta").limit(
        n_candidates
    )
    ranking = top_offers.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("n_holders"), "id_oferta")))[
            "id_oferta"
        ]
    )
    return baskets.withColumn(
        "popular", F.slice(F.array_except(ranking.scalar(), "basket"), 1, n)
    )


def _recommend(baskets: DataFrame, affinity: DataFrame, n: int) -> DataFrame:
    related_offers = lookup_join(
        baskets.select("basket", F.explode("basket").alias("held")), affinity, ["held"]
    )
    popular_offers = baskets.select(
        "basket", F.posexplode("popular").alias("popular_place", "id_oferta")
    )
    candidates = (
        related_offers.where(~F.array_contains("basket", F.col("id_oferta")))
        .unionByName(popular_offers, allowMissingColumns=True)
        .groupBy("basket", "id_oferta")
        .agg(
            F.sum("chance").alias("score"),
            F.min("popular_place").alias("popular_place"),
        )
    )
    order_by = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("popular_place"),
        "id_oferta",
    ]
    return top_per_group(candidates, ["basket"], order_by, n).select(
        "basket", "place", "id_oferta"
    )


def run_offer_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend three additional offers to every billed client."""
    tables = Tables.in_folder(spark, data_dir)
    return offer_recommendations(
        tables.current,
        tables.offers,
        output_folder(spark, output_dir, "recommendations"),
    )
