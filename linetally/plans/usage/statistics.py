"""Usage statistics: correlations, t-tests, quantiles and sigma-clipped baselines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.bands import is_adult_age, with_age_band
from linetally.functions.numbers import has_multiple_values
from linetally.operators.clipping import sigma_clip
from linetally.operators.joins import lookup_join
from linetally.plans.rollups import COUNTS, TOTALS, all_records, weekend_records
from linetally.sources.schemas import DATA, MEASURES, MOBILE
from linetally.sources.tables import Tables

PERCENTILES = (25, 50, 75, 90, 99)
# This size keeps the normalized rank error below 0.04% with 99% confidence.
SKETCH_SIZE = 8192


def usage_age_correlation(totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares regression of clients' mean usage on age, per measure.

    ``totals`` is the ``all_records`` rollup. Each client with a valid adult age is one observation,
    regardless of their record count. Undefined statistics are null.
    """
    observations = totals.join(clients.where(is_adult_age(F.col("edad"))), "id_cliente")

    def build_regression_aggs(measure: str) -> dict[str, Column]:
        mean_usage = _mean_per_record(measure)
        age = F.when(mean_usage.isNotNull(), F.col("edad"))
        pearson = F.try_divide(
            F.covar_pop(age, mean_usage), F.stddev_pop(age) * F.stddev_pop(mean_usage)
        )
        return {
            "n_clients": F.count(mean_usage),
            "correlation": F.when(
                has_multiple_values(age) & has_multiple_values(mean_usage), pearson
            ),
            "slope": F.when(has_multiple_values(age), F.regr_slope(mean_usage, age)),
            "intercept": F.when(
                has_multiple_values(age), F.regr_intercept(mean_usage, age)
            ),
        }

    return _aggregate_per_measure(
        observations, {measure: build_regression_aggs(measure) for measure in MEASURES}
    )


def weekend_sex_difference(weekend: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute Welch's t-statistic for women versus men on weekend data usage and mobile minutes.

    ``weekend`` is the ``weekend_records`` rollup. Each client is one observation, so that high-volume
    accounts and unequal sample sizes do not dominate the result.
    """

    def build_t_test_aggs(measure: str) -> dict[str, Column]:
        female_usage, male_usage = (
            F.when(F.col("sexo") == sex, _mean_per_record(measure))
            for sex in ("F", "M")
        )
        return {
            "n_f": F.count(female_usage),
            "n_m": F.count(male_usage),
            "mean_f": F.avg(female_usage),
            "mean_m": F.avg(male_usage),
            "std_error": F.sqrt(
                _variance_of_mean(female_usage) + _variance_of_mean(male_usage)
            ),
        }

    aggs_by_measure = {
        measure: build_t_test_aggs(measure) for measure in (DATA, MOBILE)
    }
    stats = _aggregate_per_measure(weekend.join(clients, "id_cliente"), aggs_by_measure)
    return stats.withColumn(
        "t_value", F.try_divide(F.col("mean_f") - F.col("mean_m"), "std_error")
    )


def approx_usage_quantiles(
    usage: DataFrame, clients: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each measure's percentiles per age band by merging KLL sketches instead of raw records."""
    sketch_aggs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_values"),
            F.kll_sketch_agg_bigint(measure, SKETCH_SIZE).alias("sketch"),
        )
        for measure in MEASURES
    ]
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    estimates = F.when(
        F.col("n_values") > 0, F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    )
    return (
        _join_age_bands(usage.select("id_cliente", *MEASURES), clients)
        .groupBy("grupo_edad")
        .agg(F.array(*sketch_aggs).alias("summaries"))
        .select("grupo_edad", F.inline("summaries"))
        .select("*", F.explode(estimates).alias("pct", "est_value"))
        .select("grupo_edad", "measure", "pct", "n_values", "est_value")
    )


def clipped_usage_baseline(
    usage: DataFrame, clients: DataFrame, sigmas: int = 3
) -> DataFrame:
    """Summarize per-record data usage by age band after sigma clipping.

    Outliers beyond ``sigmas`` standard deviations are removed iteratively until none remain.
    """
    clipped = sigma_clip(
        _join_age_bands(usage.select("id_cliente", DATA), clients),
        "grupo_edad",
        DATA,
        sigmas,
    )
    return clipped.toDF(
        "grupo_edad",
        "n_values",
        "n_kept",
        "n_rounds",
        "mean_mb",
        "stddev_mb",
        "max_kept_mb",
    )


def _join_age_bands(usage: DataFrame, clients: DataFrame) -> DataFrame:
    return lookup_join(
        usage, with_age_band(clients).select("id_cliente", "grupo_edad"), ["id_cliente"]
    )


def _mean_per_record(measure: str) -> Column:
    return F.try_divide(TOTALS[measure], COUNTS[measure])


def _variance_of_mean(value: Column) -> Column:
    return F.when(
        has_multiple_values(value), F.try_divide(F.var_samp(value), F.count(value))
    ).when(F.count(value) > 1, 0.0)


def _aggregate_per_measure(
    df: DataFrame, aggs_by_measure: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all measures in one pass, returning one row per measure even if the input is empty."""
    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            *[expr.alias(name) for name, expr in aggs.items()]
        )
        for measure, aggs in aggs_by_measure.items()
    ]
    return df.agg(F.array(*measure_structs).alias("results")).select(
        F.inline("results")
    )


def run_usage_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each usage measure and age."""
    tables = Tables.in_folder(spark, data_dir)
    return usage_age_correlation(all_records().of(tables.usage), tables.clients)


def run_weekend_sex_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether women and men differ in their weekend usage."""
    tables = Tables.in_folder(spark, data_dir)
    return weekend_sex_difference(weekend_records().of(tables.usage), tables.clients)


def run_approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of daily usage in each age band."""
    tables = Tables.in_folder(spark, data_dir)
    return approx_usage_quantiles(tables.usage, tables.clients)


def run_clipped_usage_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age band's baseline daily data usage, excluding outliers."""
    tables = Tables.in_folder(spark, data_dir)
    return clipped_usage_baseline(tables.usage, tables.clients)
