"""Survival analysis of client tenure until cancellation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.bands import with_age_band
from linetally.plans.clients.movements import client_tenures, is_usable_movement
from linetally.sources.tables import Tables


def client_survival_curve(clients: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves by age band for the ``existing`` and ``joined`` (new or reactivated) cohorts.

    The observation period runs from the first movement date to the last. Existing clients' tenures are
    measured from its start, and tenures still open at its end are right-censored. ``survival`` is the
    estimated fraction of tenures longer than ``n_days``. The result is empty if there are no valid movements.
    """
    day = F.col("momento").cast("date")
    period = movements.where(is_usable_movement()).agg(
        F.struct(F.min(day).alias("first"), F.max(day).alias("last"))
    )
    start_date = F.col("began").cast("date")
    end_date = F.col("ended").cast("date")
    cohort = F.when(start_date.isNull(), "existing").otherwise("joined")
    n_days = F.datediff(
        F.coalesce(end_date, "observed.last"), F.coalesce(start_date, "observed.first")
    )
    # Each window partition has one row per tenure length, so its size is bounded by the number of days observed.
    cohort_window = Window.partitionBy("cohort", "grupo_edad").orderBy("n_days")
    n_exits = F.col("n_cancelled") + F.col("n_censored")
    n_at_risk = F.sum(n_exits).over(cohort_window.orderBy(F.desc("n_days")))
    return (
        with_age_band(client_tenures(clients, movements))
        .withColumn("observed", period.scalar())
        .groupBy(cohort.alias("cohort"), "grupo_edad", n_days.alias("n_days"))
        .agg(
            F.count(end_date).alias("n_cancelled"),
            F.count_if(end_date.isNull()).alias("n_censored"),
        )
        .dropna(subset="n_days")
        .select(
            "cohort",
            "grupo_edad",
            "n_days",
            n_at_risk.alias("n_at_risk"),
            "n_cancelled",
            "n_censored",
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("n_cancelled") / F.col("n_at_risk")).over(
                cohort_window
            ),
        )
    )


def run_client_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for existing and newly joined clients by age band."""
    tables = Tables.in_folder(spark, data_dir)
    return client_survival_curve(tables.clients, tables.movements)
