"""Shared steps for the predictive models: holdout split, training, persistence and evaluation."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.sources.inline import from_rows
from linetally.sources.sinks import replace_table

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def held_out() -> Column:
    """Flag clients in the holdout set, which is excluded from training and used for evaluation."""
    return (F.col("id_cliente") % HOLDOUT_MODULUS == 0).alias("held_out")


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble numeric or boolean features into the array column ``inputs``, filling nulls with 0."""
    return F.array(
        *[F.coalesce(value.cast("double"), F.lit(0.0)) for value in features.values()]
    ).alias("inputs")


def fit_and_store(
    estimator: Estimator,
    examples: DataFrame,
    n_inputs: int,
    prior: Sequence[float],
    path: str,
) -> Model:
    """Fit on the columns ``inputs``, ``label`` and ``weight``, save the model and return the reloaded one.

    Adds one all-zero example for each label in ``prior``. These have a negligible effect on real data,
    but keep the fit well defined when the training set is empty or a class is missing.
    """
    prior_df = from_rows(
        examples.sparkSession,
        [([0.0] * n_inputs, float(label), 1.0) for label in prior],
        "inputs array<double>, label double, weight double",
    )
    weight = "weight" if "weight" in examples.columns else F.lit(1.0)
    train_df = examples.select("inputs", F.col("label").cast("double"), weight).toDF(
        *prior_df.columns
    )
    model = estimator.setWeightCol("weight").fit(
        _with_features(train_df.union(prior_df.coalesce(1)))
    )
    model.write().overwrite().save(path)
    return type(model).load(path)


def predict(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction from ``inputs`` as ``output_col``."""
    return model.transform(_with_features(df)).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


def predict_probability(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add a binary classifier's probability of label 1 from ``inputs`` as ``output_col``.

    The probability is rounded to six decimals because the last digits depend on task completion order.
    """
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(_with_features(df)).select(
        *df.columns, probability.alias(output_col)
    )


def area_under_roc(df: DataFrame, probability: Column, label: Column) -> DataFrame:
    """Return one row with ``n_held_out`` and ``auc``. The AUC is null unless both classes are present.

    Probabilities are rounded to four decimals, so the unpartitioned window sees at most 10,001 rows.
    """
    bins = df.groupBy(F.round(probability, 4).alias("step")).agg(
        F.count_if(label).cast("double").alias("positive"),
        F.count_if(~label).cast("double").alias("negative"),
    )
    positive = F.col("positive")
    negative = F.col("negative")
    negatives_below = F.sum(negative).over(Window.orderBy("step")) - negative / 2
    return bins.withColumn("wins", positive * negatives_below).agg(
        F.zeroifnull(F.sum(positive + negative)).cast("bigint").alias("n_held_out"),
        F.try_divide(F.sum("wins"), F.sum(positive) * F.sum(negative)).alias("auc"),
    )


def write_quality_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Write a single row of metrics to ``output_dir/quality`` and log it."""
    saved_metrics = replace_table(metrics, f"{output_dir}/quality")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "held-out quality in %s: %s", output_dir, saved_metrics.first().asDict()
        )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("inputs")))
