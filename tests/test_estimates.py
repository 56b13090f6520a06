"""Check that estimates and samples stay within their documented error bounds of the exact results."""

import bisect
import math
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally import Tables
from linetally.jobs import sketches
from linetally.plans.clients.panel import (
    run_stratified_client_sample,
    stratified_client_sample,
)
from linetally.plans.clients.resemblance import run_similar_usage_clients
from linetally.plans.usage.network import run_approx_heavy_accounts
from linetally.plans.usage.statistics import run_approx_usage_quantiles
from linetally.sources.schemas import MEASURES
from tests.support import (
    run_reference_query,
    run_reference_query_file,
    get_reference_profiles,
    rows_of,
)


def test_active_clients(result_of, any_tables):
    exact_rows = run_reference_query_file(any_tables, "exact_active_clients")
    estimates = rows_of(result_of(sketches.run_approx_active_clients, any_tables))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    assert all(
        abs(estimate[3] - exact[3]) <= max(2, 0.03 * exact[3])
        for estimate, exact in zip(estimates, exact_rows)
    )


def test_daily_sketches_are_stored_incrementally_and_merge_over_date_range(
    spark, tmp_path
):
    for day in (1, 2, 3, 2):
        clients_df = spark.range(100_000 * day, 100_000 * (day + 3)).toDF("id_cliente")
        usage_df = clients_df.withColumns(
            dict.fromkeys(MEASURES, F.lit(1)) | {"fecha": F.lit(f"2024-08-0{day}")}
        )
        sketches_df = sketches.store_daily_sketches(usage_df, str(tmp_path))
    n_records, estimate = sketches.estimate_active_clients_between(
        sketches_df, date(2024, 8, 1), date(2024, 8, 2)
    ).first()
    assert n_records == 600_000
    assert estimate == pytest.approx(400_000, rel=0.02)


def test_returning_clients(result_of, any_tables):
    exact_rows = run_reference_query_file(any_tables, "exact_returning_clients")
    estimates = rows_of(result_of(sketches.run_approx_returning_clients, any_tables))
    for (offer_id, *estimated_counts), (
        expected_offer_id,
        *exact_counts,
        union_size,
    ) in zip(estimates, exact_rows, strict=True):
        assert offer_id == expected_offer_id
        assert estimated_counts == pytest.approx(
            exact_counts, abs=max(2, 0.05 * union_size)
        )


def test_offer_sketches_compare_months_in_estimation_mode(spark, tmp_path):
    for month, start_id in (("2024-07", 0), ("2024-08", 200_000), ("2024-09", 900_000)):
        invoices_df = (
            spark.range(start_id, start_id + 300_000)
            .toDF("id_cliente")
            .withColumn("id_oferta", F.lit(1))
        )
        sketches.store_offer_sketches(invoices_df, month, str(tmp_path))
    sketches_df = sketches.read_offer_sketches(spark, str(tmp_path))
    _, *estimated_counts = sketches.approx_returning_clients(
        sketches_df, "2024-07", "2024-08"
    ).first()
    assert estimated_counts == pytest.approx(
        [300_000, 300_000, 100_000], abs=0.025 * 500_000
    )


def test_quantiles(result_of, any_tables):
    values_by_group = defaultdict(list)
    sql = "SELECT grupo_edad, mb, sms, mobile, landline FROM records JOIN clients USING (id_cliente)"
    for age_band, *measure_values in run_reference_query(any_tables, sql):
        for measure, value in zip(MEASURES, measure_values):
            if value is not None:
                values_by_group[age_band, measure].append(value)
    estimates = rows_of(result_of(run_approx_usage_quantiles, any_tables))
    assert [row[:3] for row in estimates] == [
        (*key, pct) for key in sorted(values_by_group) for pct in (25, 50, 75, 90, 99)
    ]
    for age_band, measure, pct, n, estimate in estimates:
        sorted_values = sorted(values_by_group[age_band, measure])
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        assert n == len(sorted_values) and min_rank <= max_rank
        assert min_rank - (0.002 * n + 1) <= n * pct / 100 <= max_rank + (0.002 * n + 1)


def test_all_null_measure_has_no_quantiles(spark, lone_client):
    assert {
        row.measure for row in run_approx_usage_quantiles(spark, lone_client).collect()
    } == set(MEASURES[:3])


def test_heavy_accounts(result_of, any_tables):
    exact_loads = {
        row[:2]: row[2:]
        for row in run_reference_query_file(any_tables, "exact_account_loads")
    }
    heavy_hitters = result_of(run_approx_heavy_accounts, any_tables).collect()
    assert len({row[:2] for row in heavy_hitters}) == len(heavy_hitters)
    assert {
        key for key, (load, total) in exact_loads.items() if 1000 * load >= total
    } <= {row[:2] for row in heavy_hitters}
    for day, client_id, estimate, day_total in heavy_hitters:
        load, total = exact_loads[day, client_id]
        assert (
            day_total == total
            and 2000 * load >= total
            and 2000 * abs(estimate - load) <= total
        )


def test_stratified_sample_draws_unbiased_ten_percent_per_stratum(
    result_of, any_tables
):
    strata = defaultdict(set)
    samples = defaultdict(list)
    for client_id, *stratum in run_reference_query(
        any_tables, "SELECT id_cliente, grupo_edad, sexo FROM clients"
    ):
        strata[tuple(stratum)].add(client_id)
    for row in result_of(run_stratified_client_sample, any_tables).collect():
        samples[row.grupo_edad, row.sexo].append(row)
    assert samples.keys() == strata.keys()
    for stratum, members in strata.items():
        k, median = math.ceil(len(members) / 10), statistics.median(members)
        sampled_ids = {row.id_cliente for row in samples[stratum]}
        assert len(samples[stratum]) == len(sampled_ids & members) == k
        assert {row[3:] for row in samples[stratum]} == {
            (len(members), len(members) / k)
        }
        assert (
            abs(sum(client_id <= median for client_id in sampled_ids) - k / 2)
            <= 2.5 * math.sqrt(k) + 1
        )


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark, awkward):
    sample_rows = rows_of(
        stratified_client_sample(Tables.in_folder(spark, awkward).clients)
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "17")
    repartitioned_df = Tables.in_folder(other_session, awkward).clients.repartition(
        5, "nombre"
    )
    assert rows_of(stratified_client_sample(repartitioned_df)) == sample_rows
    assert rows_of(stratified_client_sample(repartitioned_df, seed=1)) != sample_rows


def test_similar_clients_match_exact_nearest_neighbours(result_of, any_tables):
    profiles = get_reference_profiles(any_tables)
    billed_clients = run_reference_query(
        any_tables, "SELECT id_cliente, n_previous > 0 FROM billed WHERE n_current > 0"
    )
    continuing_ids = [
        client_id
        for client_id, billed_before in billed_clients
        if billed_before and client_id in profiles
    ]
    new_ids = [
        client_id
        for client_id, billed_before in billed_clients
        if not billed_before and client_id in profiles
    ]
    distances_by_client = defaultdict(list)
    for client_id, rank, neighbour_id, distance in rows_of(
        result_of(run_similar_usage_clients, any_tables)
    ):
        distances_by_client[client_id].append(distance)
        assert (
            rank == len(distances_by_client[client_id])
            and neighbour_id in continuing_ids
        )
        assert distance == pytest.approx(
            math.dist(profiles[client_id], profiles[neighbour_id])
        )
    assert sorted(distances_by_client) == (new_ids if continuing_ids else [])
    candidates = np.array([profiles[client_id] for client_id in continuing_ids])
    for client_id, distances in distances_by_client.items():
        assert distances == pytest.approx(
            np.sort(np.linalg.norm(candidates - profiles[client_id], axis=1))[:5]
        )
