"""Offer analyses: monthly sales, component reach, cross-sell rules, upsell candidates and data overage."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.money import sum_amounts, round_to_cents
from linetally.functions.numbers import total
from linetally.functions.text import neutral_lower
from linetally.functions.units import MB_PER_GB, TWENTY_GB
from linetally.operators.itemsets import association_rules
from linetally.operators.joins import lookup_join
from linetally.operators.ordered import range_partition_groups, running_min
from linetally.plans.billing.pricing import (
    STANDARD_POLICY,
    PricePolicy,
    flag_unlimited,
    unlimited_offers,
)
from linetally.plans.rollups import (
    all_records,
    union_invoice_months,
    month_counts,
    drop_null_client_ids,
)
from linetally.sources.tables import Tables

# Description patterns for any mobile line, a line with an allowance in GB, and a line with unlimited data.
_MOBILE_LINE = r"(?iu)móvil"
_LIMITED_LINE = _MOBILE_LINE + r"[\s\pZ]+([0-9]+(?:[.,][0-9]+)?)[\s\pZ]*GB"
_UNLIMITED_LINE = _MOBILE_LINE + r"[^+]*datos[\s\pZ]+ilimitados"


def offer_month_comparison(
    offers: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Return contract counts and revenue in both months for every listed or billed offer.

    ``shortfall`` sums the difference from the list price over current invoices between 0 and that price.
    """
    amount = F.col("importe")
    list_price = F.col("list_price")
    n_current = F.col("n_current")
    catalogue = round_to_cents(offers).select("id_oferta", amount.alias("list_price"))
    price_points = (
        union_invoice_months(previous, current)
        .dropna(subset="id_oferta")
        .groupBy("id_oferta", "importe")
        .agg(*month_counts())
    )
    n_below_list = F.when((amount >= 0) & (amount < list_price), n_current)
    metrics = {
        "n_previous": F.sum("n_previous"),
        "revenue_previous": sum_amounts(amount * F.col("n_previous")),
        "n_current": F.sum(n_current),
        "revenue_current": sum_amounts(amount * n_current),
        "n_below_list": F.sum(n_below_list),
        "shortfall": sum_amounts((list_price - amount) * n_below_list),
    }
    sales = (
        lookup_join(price_points, catalogue, ["id_oferta"], "left")
        .groupBy("id_oferta")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return sales.join(
        catalogue.withColumn("listed", F.lit(True)), "id_oferta", "full"
    ).select(
        "id_oferta",
        F.col("listed").isNotNull().alias("listed"),
        list_price,
        *[F.zeroifnull(name).alias(name) for name in metrics],
    )


def offer_component_reach(offers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Count offers, contracts and clients per component, a ``+``-separated part of an offer description."""
    tokens = F.transform(
        F.split("descripcion", r"\+"), lambda token: neutral_lower(F.trim(token))
    )
    components = offers.select(
        "id_oferta", F.explode(F.array_except(tokens, F.lit([""]))).alias("component")
    )
    reach = (
        lookup_join(
            invoices.select("id_cliente", "id_oferta"), components, ["id_oferta"]
        )
        .groupBy("component")
        .agg(
            F.count("*").alias("n_contracts"),
            F.count_distinct("id_cliente").alias("n_clients"),
        )
    )
    offer_counts = components.groupBy("component").agg(F.count("*").alias("n_offers"))
    return offer_counts.join(reach, "component", "left").fillna(0)


def offer_bundle_rules(
    invoices: DataFrame, min_clients: int = 2, one_in: int = 1000
) -> DataFrame:
    """Mine cross-sell association rules with one or two antecedent offers, with confidence and lift.

    For minimum support, at least ``min_clients`` clients, and at least one in ``one_in``, must hold all a rule's offers.
    """
    rules = association_rules(invoices, "id_cliente", "id_oferta", min_clients, one_in)
    return rules.toDF(
        "if_offer_a", "if_offer_b", "then_offer", "n_clients", "confidence", "lift"
    )


def unlimited_upsell_candidates(
    usage_totals: DataFrame,
    invoices: DataFrame,
    offers: DataFrame,
    threshold_mb: int = TWENTY_GB,
    policy: PricePolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return billed clients who reach the threshold without an unlimited offer; ``usage_totals`` is ``all_records``.

    Each is matched with the cheapest unlimited offer that costs at least their highest invoice. Clients
    and offers are sorted together by descending price, and a running minimum selects that offer.
    """
    candidates = (
        flag_unlimited(round_to_cents(invoices), offers, policy)
        .groupBy("id_cliente")
        .agg(
            F.bool_or("unlimited").alias("unlimited"), F.max("importe").alias("importe")
        )
        .where(~F.col("unlimited"))
        .join(usage_totals.where(F.col("total_mb") >= threshold_mb), "id_cliente")
        .select("id_cliente", "total_mb", "importe")
    )
    upgrades = (
        round_to_cents(unlimited_offers(offers, policy))
        .dropna(subset="importe")
        .select("importe", F.struct("importe", "id_oferta").alias("offer"))
    )
    # Clients with a null price sort before every offer, and offers sort before clients at the same price.
    ordered_by_price = range_partition_groups(
        candidates.unionByName(upgrades, allowMissingColumns=True),
        by=[],
        order=[F.desc_nulls_first("importe"), F.asc_nulls_first("id_cliente")],
    )
    return (
        ordered_by_price.with_columns(cheapest=running_min("offer"))
        .rows.dropna(subset="id_cliente")
        .select(
            "id_cliente",
            "total_mb",
            F.col("importe").alias("top_importe"),
            F.col("cheapest.id_oferta").alias("suggested_offer"),
            F.col("cheapest.importe").alias("suggested_price"),
        )
    )


def data_allowance_overage(
    usage_totals: DataFrame, invoices: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return clients who exceeded their contracts' combined data allowance; ``usage_totals`` is ``all_records``.

    An offer's allowance is the sum of all ``Móvil <n> GB`` in its description, or 0 without a mobile line.
    A line with unlimited data cannot be exceeded. ``n_unknown`` counts the contracts whose allowance may be
    understated: their offer is not listed, has no description, or has a line without an amount.
    """
    description = F.col("descripcion")
    gb_matches = F.regexp_extract_all("descripcion", F.lit(_LIMITED_LINE))
    included_gb = F.aggregate(
        gb_matches,
        F.lit(0.0),
        lambda acc, x: acc + F.translate(x, ",", ".").cast("double"),
    )
    n_lines = F.regexp_count(description, F.lit(_MOBILE_LINE))
    allowances = offers.select(
        "id_oferta",
        F.when(description.rlike(_UNLIMITED_LINE), math.inf)
        .otherwise(included_gb * MB_PER_GB)
        .alias("included_mb"),
        ((F.trim(description) != "") & (n_lines == F.size(gb_matches))).alias("known"),
    )
    return (
        lookup_join(
            drop_null_client_ids(invoices).select("id_cliente", "id_oferta"),
            allowances,
            ["id_oferta"],
            "left",
        )
        .groupBy("id_cliente")
        .agg(
            F.count("*").alias("n_contracts"),
            F.count_if(~F.col("known").eqNullSafe(True)).alias("n_unknown"),
            total("included_mb").try_cast("bigint").alias("allowance_mb"),
        )
        .join(usage_totals.select("id_cliente", "total_mb"), "id_cliente")
        .withColumn("overage_mb", F.col("total_mb") - F.col("allowance_mb"))
        .where(F.col("overage_mb") > 0)
    )


def run_offer_month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's sales across the two months and against its list price."""
    tables = Tables.in_folder(spark, data_dir)
    return offer_month_comparison(tables.offers, tables.previous, tables.current)


def run_offer_component_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current contracts and clients for each offer component."""
    tables = Tables.in_folder(spark, data_dir)
    return offer_component_reach(tables.offers, tables.current)


def run_offer_bundle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offers that clients tend to hold together."""
    return offer_bundle_rules(Tables.in_folder(spark, data_dir).current)


def run_unlimited_upsell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an unlimited offer to clients who use 20 GB or more without one."""
    tables = Tables.in_folder(spark, data_dir)
    return unlimited_upsell_candidates(
        all_records().of(tables.usage), tables.current, tables.offers
    )


def run_data_allowance_overage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients who used more data than their offers include."""
    tables = Tables.in_folder(spark, data_dir)
    return data_allowance_overage(
        all_records().of(tables.usage), tables.current, tables.offers
    )
