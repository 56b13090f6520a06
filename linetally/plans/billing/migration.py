"""Client transitions between main offers, and the projected offer mix.

A client's main offer in a month is the offer on their highest invoice, with ties broken by the lowest offer id.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators.markov import project_chain
from linetally.plans.rollups import union_invoice_months
from linetally.sources.scratch import materialize
from linetally.sources.tables import Tables


def offer_migration_matrix(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Count clients per main-offer transition, with their ``share`` of all clients with the same ``from_offer``.

    ``from_offer`` is null for new clients and ``to_offer`` is null for churned clients.
    """
    is_current = F.col("is_current")
    # Bitwise NOT reverses the id order without the overflow risk of negation.
    sort_key = F.struct("importe", F.bitwise_not("id_oferta"))
    transitions = (
        union_invoice_months(previous, current)
        .dropna(subset=["id_cliente", "id_oferta"])
        .groupBy("id_cliente")
        .agg(
            F.max_by("id_oferta", F.when(~is_current, sort_key)).alias("from_offer"),
            F.max_by("id_oferta", F.when(is_current, sort_key)).alias("to_offer"),
        )
        .groupBy("from_offer", "to_offer")
        .agg(F.count("*").alias("n_clients"))
    )
    from_offer_total = F.sum("n_clients").over(Window.partitionBy("from_offer"))
    return transitions.withColumn("share", F.col("n_clients") / from_offer_total)


def offer_mix_projection(
    previous: DataFrame, current: DataFrame, months: int = 12
) -> DataFrame:
    """Project the expected clients per main offer and month, assuming the latest transition and churn rates hold.

    No new clients are added. An offer that was no client's main offer in the previous month retains its clients.
    """
    matrix = materialize(offer_migration_matrix(previous, current))
    initial_mix = matrix.dropna(subset="to_offer").select(
        F.col("to_offer").alias("state"), F.col("n_clients").alias("mass")
    )
    transitions = matrix.dropna(subset="from_offer").select(
        F.col("from_offer").alias("state"),
        F.col("to_offer").alias("next_state"),
        "share",
    )
    return project_chain(initial_mix, transitions, months).toDF(
        "months_ahead", "id_oferta", "expected_clients"
    )


def run_offer_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between main offers from the previous month to the current one."""
    tables = Tables.in_folder(spark, data_dir)
    return offer_migration_matrix(tables.previous, tables.current)


def run_offer_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the distribution of current clients across main offers for twelve months."""
    tables = Tables.in_folder(spark, data_dir)
    return offer_mix_projection(tables.previous, tables.current)
