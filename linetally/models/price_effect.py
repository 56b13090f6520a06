"""Estimate the treatment effect of a price rise on a client's churn probability."""

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.models import training
from linetally.models.client_facts import (
    age_features,
    build_client_facts,
    clipped_log1p,
)
from linetally.sources.schemas import DATA, MOBILE
from linetally.sources.scratch import materialize, output_folder
from linetally.sources.sinks import write_concurrently, replace_table
from linetally.sources.tables import Tables


def price_rise_churn_effect(
    facts: DataFrame, output_dir: str, propensity_margin: float = 0.01
) -> DataFrame:
    """Predict each billed client's churn probability with and without a price rise; ``effect`` is the difference.

    Only clients who retained an offer could have had a price rise, so the models are trained on them. They
    are flagged ``comparable``; scores for other clients are extrapolated. A logistic outcome model predicts
    cancellation from the covariates, the treatment (a price rise) and their interactions. A second model
    predicts the ``propensity`` score, for a doubly robust estimate of the average effect on held-out clients.
    That estimate clips propensities to ``[propensity_margin, 1 - propensity_margin]`` before dividing.

    Price rises are not randomly assigned. The effects are causal only to the extent that the covariates (age,
    last month's contracts and bill, early usage) explain treatment assignment. The usage trend is
    deliberately excluded because it may itself be a response to the price rise.
    """
    covariates = _build_covariates()
    client_features = materialize(
        facts.select(
            "id_cliente",
            training.held_out(),
            F.col("kept").alias("comparable"),
            "price_rose",
            "cancelled",
            training.feature_array(covariates).alias("traits"),
        )
    )
    train_df = client_features.where(F.col("comparable") & ~F.col("held_out"))

    def build_outcome_inputs(is_treated: Column) -> Column:
        treatment = is_treated.cast("double")
        return F.concat(
            "traits",
            F.array(
                treatment,
                *[F.col("traits")[i] * treatment for i in range(len(covariates))],
            ),
        )

    def fit_model(name: str, inputs: Column, n_inputs: int, label_col: str) -> Model:
        labelled = train_df.select(
            inputs.alias("inputs"), F.col(label_col).alias("label")
        )
        estimator = LogisticRegression(regParam=0.001, tol=1e-4)
        return training.fit_and_store(
            estimator,
            labelled,
            n_inputs,
            prior=[0, 1],
            path=f"{output_dir}/model/{name}",
        )

    outcome_model, propensity_model = write_concurrently(
        facts.sparkSession,
        [
            lambda: fit_model(
                "outcome",
                build_outcome_inputs(F.col("price_rose")),
                2 * len(covariates) + 1,
                "cancelled",
            ),
            lambda: fit_model(
                "propensity", F.col("traits"), len(covariates), "price_rose"
            ),
        ],
    )
    predictions = client_features
    for output_col, model, inputs in (
        ("propensity", propensity_model, F.col("traits")),
        ("risk_without_rise", outcome_model, build_outcome_inputs(F.lit(False))),
        ("risk_with_rise", outcome_model, build_outcome_inputs(F.lit(True))),
    ):
        predictions = training.predict_probability(
            model, predictions.withColumn("inputs", inputs), output_col
        )
    effect = F.col("risk_with_rise") - F.col("risk_without_rise")
    scores = replace_table(
        predictions.drop("traits", "inputs").withColumn("effect", effect),
        f"{output_dir}/scores",
    )
    held_out = scores.where(F.col("comparable") & F.col("held_out"))
    training.write_quality_metrics(
        _estimate_average_effects(held_out, propensity_margin), output_dir
    )
    return scores


def _build_covariates() -> dict[str, Column]:
    # New clients have no previous month, so fall back to the current month as their baseline.
    n_contracts = F.coalesce(F.nullifzero("n_previous"), "n_current")
    return {
        "age": age_features()["age"],
        "single_contract": n_contracts == 1,
        "contracts": F.log(n_contracts),
        "bill": clipped_log1p(F.coalesce("amount_previous", "amount_current")),
        "data": clipped_log1p(f"early_{DATA}"),
        "calls": clipped_log1p(f"early_{MOBILE}"),
    }


def _estimate_average_effects(scores: DataFrame, margin: float) -> DataFrame:
    """Compute the unadjusted, model-based and augmented inverse propensity weighted (AIPW) average effects."""
    is_treated = F.col("price_rose")
    cancelled = F.col("cancelled").cast("double")
    clipped_propensity = F.least(
        F.greatest("propensity", F.lit(margin)), F.lit(1 - margin)
    )
    correction = F.when(
        is_treated, (cancelled - F.col("risk_with_rise")) / clipped_propensity
    ).otherwise((F.col("risk_without_rise") - cancelled) / (1 - clipped_propensity))
    aipw_effect = F.col("effect") + correction
    return scores.agg(
        F.count("*").alias("n_held_out"),
        F.count_if(is_treated).alias("n_with_rise"),
        (
            F.avg(F.when(is_treated, cancelled)) - F.avg(F.when(~is_treated, cancelled))
        ).alias("raw_difference"),
        F.avg("effect").alias("model_effect"),
        F.avg(aipw_effect).alias("robust_effect"),
        F.try_divide(F.stddev(aipw_effect), F.sqrt(F.count("*"))).alias("std_error"),
    )


def run_price_rise_churn_effect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the effect of a price rise on each client's churn probability."""
    facts = build_client_facts(Tables.in_folder(spark, data_dir))
    return price_rise_churn_effect(
        facts, output_folder(spark, output_dir, "price-effect")
    )
