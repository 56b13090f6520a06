"""Mid-month forecast of each client's data usage for the rest of the month."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import filter_valid_dates, in_first_half, is_weekend
from linetally.models import training
from linetally.models.client_facts import age_features
from linetally.plans.billing.pricing import unlimited_clients
from linetally.plans.rollups import drop_null_client_ids
from linetally.sources.schemas import DATA
from linetally.sources.scratch import materialize, output_folder
from linetally.sources.sinks import replace_table
from linetally.sources.tables import Tables


def second_half_data_forecast(
    usage: DataFrame,
    clients: DataFrame,
    invoices: DataFrame,
    offers: DataFrame,
    output_dir: str,
    max_log_growth: float = 3.0,
    max_weight_mb: float = 5120.0,
) -> DataFrame:
    """Forecast mean data usage per record after day 15 (``predicted_mb``) for clients with first-half data.

    A linear model predicts log growth between the two halves of the month. Clients are weighted by
    volume, matching their contribution to the error in MB. Negative values are excluded. The quality
    report compares the mean absolute error with a naive baseline that carries the first half forward.

    Predicted log growth is clipped to +/- ``max_log_growth``. Sample weights are capped at
    ``max_weight_mb`` so that a single outlier record cannot dominate the fit.
    Set either limit to infinity to disable it.
    """
    features = _build_features()
    client_features = materialize(
        _aggregate_half_months(usage)
        .join(clients, "id_cliente", "left")
        .join(unlimited_clients(invoices, offers), "id_cliente", "left")
        .select(
            "id_cliente",
            training.held_out(),
            "first_half_mb",
            "actual_mb",
            training.feature_array(features),
        )
    )
    first_half_mb = F.col("first_half_mb")
    actual_mb = F.col("actual_mb")
    train_df = client_features.where(
        ~F.col("held_out") & actual_mb.isNotNull()
    ).withColumns(
        {
            "label": F.log1p(actual_mb) - F.log1p(first_half_mb),
            "weight": F.least(first_half_mb + 1, F.lit(max_weight_mb)),
        }
    )
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    model = training.fit_and_store(
        estimator, train_df, len(features), prior=[0], path=f"{output_dir}/model"
    )
    growth = F.exp(
        F.least(F.greatest("log_growth", F.lit(-max_log_growth)), F.lit(max_log_growth))
    )
    forecast = training.predict(model, client_features, "log_growth").withColumn(
        "predicted_mb", first_half_mb * growth
    )
    scores = replace_table(
        forecast.drop("inputs", "log_growth"), f"{output_dir}/scores"
    )
    metrics = scores.where(F.col("held_out") & actual_mb.isNotNull()).agg(
        F.count("*").alias("n_held_out"),
        F.avg(F.abs(F.col("predicted_mb") - actual_mb)).alias("mean_error_mb"),
        F.avg(F.abs(first_half_mb - actual_mb)).alias("unchanged_error_mb"),
    )
    training.write_quality_metrics(metrics, output_dir)
    return scores


def _aggregate_half_months(usage: DataFrame) -> DataFrame:
    is_first_half = F.col("early")
    data_mb = F.col(DATA)
    return (
        drop_null_client_ids(filter_valid_dates(usage.where(data_mb >= 0)))
        .withColumn("early", in_first_half("fecha"))
        .groupBy("id_cliente")
        .agg(
            F.avg(F.when(is_first_half, data_mb)).alias("first_half_mb"),
            F.avg(F.when(~is_first_half, data_mb)).alias("actual_mb"),
            F.avg(F.when(is_first_half, F.log1p(data_mb))).alias("mean_log_mb"),
            F.max(F.when(is_first_half, data_mb)).alias("peak_mb"),
            F.avg(F.when(is_first_half, is_weekend("fecha").cast("int"))).alias(
                "weekend_share"
            ),
        )
        .dropna(subset="first_half_mb")
    )


def _build_features() -> dict[str, Column]:
    log_mean_mb = F.log1p("first_half_mb")
    return {
        **age_features(),
        "unlimited": F.col("unlimited"),
        "unbilled": F.isnull("unlimited"),
        "level": log_mean_mb,
        # A mean driven by a few spikes is unlikely to carry over to the second half.
        "unevenness": log_mean_mb - F.col("mean_log_mb"),
        "peak": F.log1p("peak_mb") - log_mean_mb,
        "weekend_share": F.col("weekend_share"),
    }


def run_second_half_data_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each client's daily data usage for the second half of the month from the first half."""
    tables = Tables.in_folder(spark, data_dir)
    forecast_dir = output_folder(spark, output_dir, "data-forecast")
    return second_half_data_forecast(
        tables.usage, tables.clients, tables.current, tables.offers, forecast_dir
    )
