"""Churn prediction for billed clients."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.models import training
from linetally.models.client_facts import (
    age_features,
    build_client_facts,
    clipped_log1p,
)
from linetally.plans.rollups import is_continuing, is_new
from linetally.sources.schemas import DATA, MEASURES
from linetally.sources.scratch import materialize, output_folder
from linetally.sources.sinks import replace_table
from linetally.sources.tables import Tables


def cancellation_risk_model(facts: DataFrame, output_dir: str) -> DataFrame:
    """Predict each client's cancellation ``risk`` with logistic regression on ``build_client_facts`` output.

    Features cover age, billing changes and usage trends over the month. The quality report contains
    the area under the ROC curve.
    """
    features = _build_features()
    inputs = training.feature_array(features)
    client_features = materialize(
        facts.select("id_cliente", training.held_out(), "cancelled", inputs)
    )
    train_df = client_features.where(~F.col("held_out")).withColumn(
        "label", F.col("cancelled")
    )
    estimator = LogisticRegression(regParam=0.003, tol=1e-4)
    model = training.fit_and_store(
        estimator, train_df, len(features), prior=[0, 1], path=f"{output_dir}/model"
    )
    scores = replace_table(
        training.predict_probability(model, client_features, "risk").drop("inputs"),
        f"{output_dir}/scores",
    )
    metrics = training.area_under_roc(
        scores.where("held_out"), F.col("risk"), F.col("cancelled")
    )
    training.write_quality_metrics(metrics, output_dir)
    return scores


def _build_features() -> dict[str, Column]:
    bill_change = F.when(
        is_continuing(), F.col("amount_current") - F.col("amount_previous")
    )
    # Bound trends with tanh so that a single spike or a half-month of zero usage cannot dominate.
    trends = {
        f"trend_{measure}": F.tanh(
            F.log1p(f"late_{measure}") - F.log1p(f"early_{measure}")
        )
        for measure in MEASURES
    }
    return {
        **age_features(),
        "new": is_new(),
        "single_contract": F.col("n_current") == 1,
        "kept_an_offer": F.col("kept"),
        "price_rose": F.col("price_rose"),
        "price_fell": F.col("price_fell"),
        "bill_rose": bill_change > 0,
        "added_contract": is_continuing() & (F.col("n_current") > F.col("n_previous")),
        "bill": clipped_log1p("amount_current"),
        "data": clipped_log1p(f"early_{DATA}"),
        "no_late_usage": F.isnull(f"late_{DATA}"),
        **trends,
    }


def run_cancellation_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the churn model and score every billed client's cancellation risk."""
    facts = build_client_facts(Tables.in_folder(spark, data_dir))
    return cancellation_risk_model(
        facts, output_folder(spark, output_dir, "cancellation-risk")
    )
