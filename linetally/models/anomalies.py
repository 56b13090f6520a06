"""Anomaly scores for each client's usage profile relative to their age band."""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linetally.functions.bands import with_age_band
from linetally.functions.numbers import sum_columns
from linetally.plans.rollups import PROFILE, usage_profiles
from linetally.sources.inline import from_rows
from linetally.sources.scratch import materialize, output_folder
from linetally.sources.sinks import replace_table
from linetally.sources.tables import Tables

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47
MIN_DETERMINANT = 1e-12


def usage_anomaly_scores(
    usage: DataFrame, clients: DataFrame, output_dir: str
) -> DataFrame:
    """Compute each registered client's squared Mahalanobis distance from their age band's mean usage profile.

    The saved model holds each band's mean and population covariance. Scores are null for bands with a
    near-singular covariance matrix, such as those with only a few clients.
    """
    profiles = materialize(
        usage_profiles(usage)
        .join(with_age_band(clients), "id_cliente")
        .select("id_cliente", "grupo_edad", *PROFILE)
    )
    band_stats = profiles.groupBy("grupo_edad").agg(
        F.count("*").alias("n_clients"),
        F.array(*map(F.avg, PROFILE)).alias("mean"),
        F.array(
            *[
                F.array(*[F.covar_pop(*sorted([a, b])) for b in PROFILE])
                for a in PROFILE
            ]
        ).alias("covariance"),
    )
    bands = replace_table(band_stats, f"{output_dir}/model").collect()
    band_params = from_rows(
        usage.sparkSession,
        [(band.grupo_edad, band.mean, _inverse_covariance(band)) for band in bands],
        "grupo_edad int, mean array<double>, inverse array<array<double>>",
    )
    deviations = list(
        enumerate(
            F.col(name) - F.col("mean")[index] for index, name in enumerate(PROFILE)
        )
    )
    score = sum_columns(
        a * b * F.col("inverse")[i][j] for i, a in deviations for j, b in deviations
    )
    return (
        profiles.join(F.broadcast(band_params), "grupo_edad")
        .select("id_cliente", "grupo_edad", score.alias("score"))
        .withColumn("unusual", F.col("score") > ANOMALY_THRESHOLD)
    )


def _inverse_covariance(band: Row) -> list[list[float]] | None:
    covariance = np.array(band.covariance)
    return (
        np.linalg.inv(covariance).tolist()
        if np.linalg.det(covariance) >= MIN_DETERMINANT
        else None
    )


def run_usage_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a usage baseline per age band and score each client's deviation from it."""
    tables = Tables.in_folder(spark, data_dir)
    return usage_anomaly_scores(
        tables.usage, tables.clients, output_folder(spark, output_dir, "anomalies")
    )
