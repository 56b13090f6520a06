"""Stratified sampling of clients for a representative study panel."""

from pyspark.sql import DataFrame, SparkSession

from linetally.functions.bands import with_age_band
from linetally.operators.sampling import stratified_sample
from linetally.sources.tables import Tables


def stratified_client_sample(
    clients: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in`` of the clients, rounded up, from each stratum of age band and sex.

    ``weight`` is the number of clients each sampled client represents. The sample is deterministic for a given seed.
    """
    strata = ["grupo_edad", "sexo"]
    return stratified_sample(
        with_age_band(clients).select("id_cliente", *strata),
        "id_cliente",
        strata,
        one_in,
        seed,
    )


def run_stratified_client_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% sample, stratified by age band and sex."""
    return stratified_client_sample(Tables.in_folder(spark, data_dir).clients)
