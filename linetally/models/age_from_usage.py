"""Infer the age band from usage for clients whose age is missing or implausible."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.bands import AGE_BAND_BOUNDARIES, assign_band, is_adult_age
from linetally.functions.numbers import total
from linetally.models import training
from linetally.plans.rollups import PROFILE, usage_profiles
from linetally.sources.scratch import materialize, output_folder
from linetally.sources.sinks import replace_table
from linetally.sources.tables import Tables


def age_band_from_usage(
    usage: DataFrame, clients: DataFrame, output_dir: str
) -> DataFrame:
    """Return a ``predicted_band`` for each registered client with usage, using multinomial logistic regression.

    The model is trained on the usage profiles of clients with a ``known_band``. The quality report
    compares its accuracy with a majority-class baseline.
    """
    # Add zero-usage indicators, since not using a service is a different signal from low usage.
    features = {name: F.col(name) for name in PROFILE} | {
        f"no_{name}": F.col(name) == 0 for name in PROFILE
    }
    age = F.col("edad")
    client_features = materialize(
        usage_profiles(usage)
        .join(clients, "id_cliente")
        .select(
            "id_cliente",
            training.held_out(),
            F.when(is_adult_age(age), assign_band(age, AGE_BAND_BOUNDARIES)).alias(
                "known_band"
            ),
            training.feature_array(features),
        )
    )
    train_df = (
        client_features.where(~F.col("held_out"))
        .withColumn("label", F.col("known_band") - 1)
        .dropna(subset="label")
    )
    estimator = LogisticRegression(family="multinomial", regParam=0.003, tol=1e-4)
    classes = range(len(AGE_BAND_BOUNDARIES) + 1)
    model = training.fit_and_store(
        estimator, train_df, len(features), prior=classes, path=f"{output_dir}/model"
    )
    predictions = training.predict(model, client_features, "label").withColumn(
        "predicted_band", F.col("label").cast("int") + 1
    )
    scores = replace_table(predictions.drop("inputs", "label"), f"{output_dir}/scores")
    training.write_quality_metrics(
        _compute_accuracy(scores.where("held_out").dropna(subset="known_band")),
        output_dir,
    )
    return scores


def _compute_accuracy(scores: DataFrame) -> DataFrame:
    band_counts = scores.groupBy("known_band").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("predicted_band") == F.col("known_band")).alias("n_right"),
    )
    return band_counts.agg(
        total("n").alias("n_held_out"),
        (F.sum("n_right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("commonest_band_share"),
    )


def run_age_band_from_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the age band classifier and predict a band for every client with usage."""
    tables = Tables.in_folder(spark, data_dir)
    return age_band_from_usage(
        tables.usage, tables.clients, output_folder(spark, output_dir, "age-from-usage")
    )
