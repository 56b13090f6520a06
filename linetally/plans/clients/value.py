"""Usage-based value scoring for single-contract clients.

``totals`` is always the result of the ``all_records`` rollup. Unregistered ids are included when comparing usage.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.numbers import weighted_score
from linetally.operators.ranking import with_ratios_to_max
from linetally.operators.skyline import skyline
from linetally.plans.rollups import TOTALS, all_records
from linetally.sources.schemas import DATA, LANDLINE, MOBILE, SMS
from linetally.sources.tables import Tables

# The weight of each measure in a client's score.
WEIGHTS = {DATA: 0.3, SMS: 0.1, MOBILE: 0.4, LANDLINE: 0.2}
# The output column for each measure after normalizing by its maximum across clients.
RATIOS = {
    DATA: "datos_moviles_0_1",
    SMS: "sms_0_1",
    MOBILE: "llamadas_movil_0_1",
    LANDLINE: "llamadas_fijo_0_1",
}


def single_contract_clients(invoices: DataFrame) -> DataFrame:
    """Return the client ids that have exactly one invoice with a non-null offer id."""
    counts = invoices.groupBy("id_cliente").agg(
        F.count("id_oferta").alias("n_contracts")
    )
    return counts.where(F.col("n_contracts") == 1).select("id_cliente")


def value_scores(
    client_totals: DataFrame, decimals: int, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Add the max-normalized usage totals (:data:`RATIOS`) and their weighted sum, ``coeficiente_cliente``.

    The score is null if any total is null or any maximum is 0.
    """
    scaled = with_ratios_to_max(
        client_totals, {RATIOS[measure]: TOTALS[measure] for measure in RATIOS}
    )
    score = weighted_score(
        {RATIOS[measure]: weight for measure, weight in weights.items()}, decimals
    )
    return scaled.withColumn("coeficiente_cliente", score)


def client_value_breakdown(
    totals: DataFrame,
    clients: DataFrame,
    invoices: DataFrame,
    decimals: int = 3,
    weights: Mapping[str, float] = WEIGHTS,
    ordered: bool = True,
) -> DataFrame:
    """Return each registered single-contract client's score and its four ratios, highest score first if ``ordered``."""
    # Rebalance so the max aggregation, the sort's range sampling and the sort itself all read this small
    # shuffle instead of the large upstream one.
    client_totals = totals.join(single_contract_clients(invoices), "id_cliente").hint(
        "rebalance"
    )
    scored = (
        value_scores(client_totals, decimals, weights)
        .join(clients, "id_cliente")
        .select("id_cliente", "nombre", "edad", *RATIOS.values(), "coeficiente_cliente")
    )
    return (
        scored.orderBy(F.desc("coeficiente_cliente"), "id_cliente")
        if ordered
        else scored
    )


def client_value_coefficient(
    totals: DataFrame,
    clients: DataFrame,
    invoices: DataFrame,
    weights: Mapping[str, float] = WEIGHTS,
    ordered: bool = True,
) -> DataFrame:
    """Return each registered single-contract client's score to two decimals, highest first if ``ordered``."""
    return client_value_breakdown(totals, clients, invoices, 2, weights, ordered).drop(
        *RATIOS.values()
    )


def undominated_clients(totals: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the skyline (Pareto frontier) of single-contract clients, maximizing the four usage totals.

    The result contains the top-scoring client for any positive weights. Null totals are treated as 0.
    """
    total_columns = list(TOTALS.values())
    client_totals = totals.join(single_contract_clients(invoices), "id_cliente").select(
        "id_cliente", *total_columns
    )
    return skyline(client_totals.fillna(0, total_columns), total_columns)


def run_client_value_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score single-contract clients by the weighted sum of their max-normalized usage."""
    tables = Tables.in_folder(spark, data_dir)
    return client_value_coefficient(
        all_records().of(tables.usage), tables.clients, tables.current
    )


def run_client_value_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the client score to three decimals, with its four components."""
    tables = Tables.in_folder(spark, data_dir)
    return client_value_breakdown(
        all_records().of(tables.usage), tables.clients, tables.current
    )


def run_undominated_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the single-contract clients on the Pareto frontier of the four usage measures."""
    tables = Tables.in_folder(spark, data_dir)
    return undominated_clients(all_records().of(tables.usage), tables.current)
