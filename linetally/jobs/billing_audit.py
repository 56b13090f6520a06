"""Audit next month's billing run before it is released."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.money import sum_amounts
from linetally.operators.joins import flag_matches, lookup_join
from linetally.plans.clients.movements import current_clients
from linetally.plans.rollups import union_invoice_months
from linetally.sources.scratch import materialize, output_folder, scratch_scope
from linetally.sources.sinks import write_concurrently, replace_table
from linetally.sources.tables import Tables
from linetally.streaming.invoice_ingest import (
    parse_invoice_messages,
    clear_accepted_bodies,
)

_CLIENT_OFFER_KEYS = ["id_cliente", "id_oferta"]


def compare_with_baseline(
    run_invoices: DataFrame, baseline: DataFrame, active_clients: DataFrame
) -> DataFrame:
    """Reconcile the billing run's invoice counts and amounts with the baseline, per client and offer.

    For inactive clients, ``finding`` is ``closed``, or ``billed_inactive`` if the run bills them. For active clients
    it is the first match among ``missing``, ``unexpected``, ``count_differs``, ``amount_differs`` and ``agrees``.
    """
    in_run = F.col("is_current")
    amount = F.col("importe")
    totals = (
        union_invoice_months(
            baseline.select(*_CLIENT_OFFER_KEYS, "importe"),
            run_invoices.select(*_CLIENT_OFFER_KEYS, "importe"),
        )
        .dropna(subset=_CLIENT_OFFER_KEYS)
        .groupBy(*_CLIENT_OFFER_KEYS)
        .agg(
            F.count_if(~in_run).alias("n_baseline"),
            F.count_if(in_run).alias("n_run"),
            sum_amounts(F.when(~in_run, amount)).alias("amount_baseline"),
            sum_amounts(F.when(in_run, amount)).alias("amount_run"),
        )
    )
    n_baseline = F.col("n_baseline")
    n_run = F.col("n_run")
    finding = (
        F.when(
            ~F.col("active"), F.when(n_run == 0, "closed").otherwise("billed_inactive")
        )
        .when(n_run == 0, "missing")
        .when(n_baseline == 0, "unexpected")
        .when(n_baseline != n_run, "count_differs")
        .when(F.col("amount_baseline") != F.col("amount_run"), "amount_differs")
        .otherwise("agrees")
    )
    flagged = flag_matches(
        materialize(totals), active_clients, ["id_cliente"], "active"
    )
    return flagged.select(
        *_CLIENT_OFFER_KEYS,
        "active",
        *totals.columns[len(_CLIENT_OFFER_KEYS) :],
        finding.alias("finding"),
    )


def billing_run_audit(
    messages: DataFrame, baseline: DataFrame, active_clients: DataFrame, output_dir: str
) -> DataFrame:
    """Reconcile the billing run's messages with the current invoices, then write and return ``findings``.

    Each message is written once: to ``released`` if the finding for its client and offer is ``agrees``, to ``held``
    for any other finding, or to ``message_quarantine`` if it cannot be parsed. Baseline rows with a null client or
    offer ID go to ``baseline_quarantine``. A rerun overwrites all five tables.
    """
    spark = messages.sparkSession
    with scratch_scope(spark):
        parsed = materialize(
            clear_accepted_bodies(parse_invoice_messages(messages)).distinct()
        )
        run_invoices = parsed.where("accepted").drop("accepted", "cuerpo")
        findings = replace_table(
            compare_with_baseline(run_invoices, baseline, active_clients),
            f"{output_dir}/findings",
        )
        audited = materialize(
            lookup_join(
                run_invoices,
                findings.select(*_CLIENT_OFFER_KEYS, "finding"),
                _CLIENT_OFFER_KEYS,
            )
        )
        matches_baseline = F.col("finding") == "agrees"
        outputs = {
            "released": audited.where(matches_baseline).drop("finding"),
            "held": audited.where(~matches_baseline),
            "message_quarantine": parsed.where(~F.col("accepted")).select(
                *messages.columns
            ),
            "baseline_quarantine": baseline.where(
                F.isnull("id_cliente") | F.isnull("id_oferta")
            ),
        }
        write_concurrently(
            spark,
            [
                partial(replace_table, df, f"{output_dir}/{name}")
                for name, df in outputs.items()
            ],
        )
    return findings


def run_billing_run_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release the next billing run's invoices that match current contracts, and hold the rest."""
    tables = Tables.in_folder(spark, data_dir)
    output_path = output_folder(spark, output_dir, "billing-audit")
    active_clients = current_clients(tables.clients, tables.movements)
    return billing_run_audit(
        tables.invoice_messages, tables.current, active_clients, output_path
    )
