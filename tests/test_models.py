"""Tests for model output completeness, holdout performance and label leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally import Tables
from linetally.models import segmentation
from linetally.models.age_from_usage import age_band_from_usage, run_age_band_from_usage
from linetally.models.anomalies import run_usage_anomaly_scores
from linetally.models.cancellation import (
    cancellation_risk_model,
    run_cancellation_risk_model,
)
from linetally.models.client_facts import build_client_facts
from linetally.models.data_forecast import run_second_half_data_forecast
from linetally.models.price_effect import run_price_rise_churn_effect
from linetally.models.recommendations import run_offer_recommendations
from linetally.models.training import held_out
from linetally.sources import schemas
from tests.support import (
    assert_same_rows,
    run_reference_query,
    run_reference_query_file,
    get_reference_profiles,
    get_dataset_path,
    rows_of,
    write_tables,
)


def read_quality_metrics(spark, folder):
    return spark.read.parquet(f"{folder}/quality").first()


def test_every_billed_client_gets_a_risk_score(result_of, any_tables):
    scores = rows_of(result_of(run_cancellation_risk_model, any_tables))
    assert [row[:3] for row in scores] == run_reference_query_file(
        any_tables, "cancellation_labels"
    )
    assert all(0 <= row[3] <= 1 for row in scores)


def test_risk_scores_meet_holdout_auc_threshold(spark, tmp_path):
    scores = (
        run_cancellation_risk_model(spark, get_dataset_path("sf0.1"), str(tmp_path))
        .where("held_out")
        .collect()
    )
    churned, retained = (
        np.array([row.risk for row in scores if row.cancelled == label])
        for label in (True, False)
    )
    auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert auc >= 0.72
    assert tuple(read_quality_metrics(spark, tmp_path)) == pytest.approx(
        (len(scores), auc), abs=1e-3
    )
    assert np.mean([row.risk for row in scores]) == pytest.approx(
        len(churned) / len(scores), abs=0.015
    )


def test_holdout_labels_do_not_leak_into_risk_scores(spark, awkward, tmp_path):
    facts = build_client_facts(Tables.in_folder(spark, awkward))
    flipped = facts.withColumn("cancelled", F.col("cancelled") != held_out())
    before, after = (
        cancellation_risk_model(df, str(tmp_path)).drop("cancelled").collect()
        for df in (facts, flipped)
    )
    assert_same_rows(before, after)


def test_every_billed_client_gets_a_price_effect(result_of, any_tables):
    scores = result_of(run_price_rise_churn_effect, any_tables)
    labels = rows_of(scores.select("id_cliente", "held_out", "cancelled"))
    assert labels == run_reference_query_file(any_tables, "cancellation_labels")
    assert all(
        row.effect == row.risk_with_rise - row.risk_without_rise
        for row in scores.collect()
    )


def test_simulated_price_effect_is_recovered_despite_confounding(spark, tmp_path):
    # Age is a confounder: young clients get more price rises, have higher baseline churn and are more price-sensitive.
    rng, n = np.random.default_rng(0), 30_000
    is_young = rng.random(n) < 0.5
    treated = rng.random(n) < np.where(is_young, 0.6, 0.15)
    churned = rng.random(n) < np.where(is_young, 0.3, 0.05) + treated * np.where(
        is_young, 0.2, 0.04
    )
    tables = {
        schemas.CLIENTS: [
            (i, "x", 22 if is_young[i] else 60, "F", "Uno", "Norte") for i in range(n)
        ],
        schemas.PREVIOUS_INVOICES: [(i, 1, 30.0, None) for i in range(n)],
        schemas.CURRENT_INVOICES: [
            (i, 1, 33.0 if treated[i] else 30.0, None) for i in range(n)
        ],
        schemas.MOVEMENTS: [
            (i, i, "baja", *[None] * 6) for i in range(n) if churned[i]
        ],
    }
    scores = run_price_rise_churn_effect(
        spark, write_tables(tmp_path / "data", tables), f"{tmp_path}/out"
    )
    effects = np.array(
        [effect for _, effect in rows_of(scores.select("id_cliente", "effect"))]
    )
    for stratum in (is_young, ~is_young):
        observed_effect = (
            churned[stratum & treated].mean() - churned[stratum & ~treated].mean()
        )
        assert effects[stratum].mean() == pytest.approx(observed_effect, abs=0.005)
    metrics = read_quality_metrics(spark, f"{tmp_path}/out")
    assert metrics.raw_difference > 0.25
    assert metrics.robust_effect == pytest.approx(0.12, abs=3 * metrics.std_error)


def test_every_client_with_usage_gets_a_predicted_age_band(result_of, any_tables):
    scores = rows_of(result_of(run_age_band_from_usage, any_tables))
    assert [row[:3] for row in scores] == run_reference_query_file(
        any_tables, "known_age_bands"
    )
    assert {row[3] for row in scores} <= {1, 2, 3, 4}


def test_age_band_model_beats_majority_class_baseline(spark, tmp_path):
    scores = (
        run_age_band_from_usage(spark, get_dataset_path("sf0.01"), str(tmp_path))
        .where("held_out")
        .dropna()
        .collect()
    )
    accuracy = np.mean([row.known_band == row.predicted_band for row in scores])
    baseline_accuracy = max(Counter(row.known_band for row in scores).values()) / len(
        scores
    )
    assert accuracy >= baseline_accuracy + 0.15
    assert tuple(read_quality_metrics(spark, tmp_path)) == pytest.approx(
        (len(scores), accuracy, baseline_accuracy)
    )


def test_holdout_ages_do_not_leak_into_predictions(spark, awkward, tmp_path):
    tables = Tables.in_folder(spark, awkward)
    perturbed_clients = tables.clients.withColumn(
        "edad", F.when(held_out(), 90).otherwise(F.col("edad"))
    )
    before, after = (
        rows_of(
            age_band_from_usage(tables.usage, clients, str(tmp_path)).drop("known_band")
        )
        for clients in (tables.clients, perturbed_clients)
    )
    assert before == after


def test_every_client_with_first_half_data_gets_a_forecast(result_of, any_tables):
    scores = result_of(run_second_half_data_forecast, any_tables).collect()
    assert_same_rows(
        [row[:4] for row in scores],
        run_reference_query_file(any_tables, "half_month_data_means"),
    )
    assert all(0 <= row.predicted_mb < np.inf for row in scores)


def test_forecast_beats_naive_first_half_baseline(spark, tmp_path):
    forecast = run_second_half_data_forecast(
        spark, get_dataset_path("sf0.1"), str(tmp_path)
    )
    first_half, actual, predicted = np.array(
        [row[2:] for row in forecast.where("held_out").dropna().collect()]
    ).T
    mae = np.abs(predicted - actual).mean()
    baseline_mae = np.abs(first_half - actual).mean()
    assert mae < 0.95 * baseline_mae
    assert tuple(read_quality_metrics(spark, tmp_path)) == pytest.approx(
        (len(actual), mae, baseline_mae)
    )


def split_holdout_offers(folder):
    sql = """SELECT id_cliente, list_sort(list(DISTINCT id_oferta)) FROM cur SEMI JOIN offers USING (id_oferta)
             WHERE id_cliente IS NOT NULL GROUP BY id_cliente"""
    return {
        client: (
            (offers[:-1], offers[-1])
            if client % 5 == 0 and len(offers) > 1
            else (offers, None)
        )
        for client, offers in run_reference_query(folder, sql)
    }


def test_every_subscriber_gets_up_to_three_new_catalog_offers(result_of, any_tables):
    splits = split_holdout_offers(any_tables)
    catalog = {row[0] for row in run_reference_query(any_tables, "FROM offers")}
    recommended = defaultdict(list)
    for client, rank, offer, holdout in rows_of(
        result_of(run_offer_recommendations, any_tables)
    ):
        recommended[client].append(offer)
        assert (rank, holdout) == (len(recommended[client]), splits[client][1])
    for client, (train, _) in splits.items():
        eligible = catalog - set(train)
        assert (
            len(recommended[client])
            == len(set(recommended[client]) & eligible)
            == min(3, len(eligible))
        )


def test_recommendations_beat_popularity_baseline_on_holdout_offers(spark, tmp_path):
    folder = get_dataset_path("sf0.1")
    splits = split_holdout_offers(folder).values()
    counts = Counter(offer for train, _ in splits for offer in train)
    popular = sorted(counts, key=lambda offer: (-counts[offer], offer))
    baseline_hits = [
        holdout in [o for o in popular if o not in train][:3]
        for train, holdout in splits
        if holdout
    ]
    n_hits = (
        run_offer_recommendations(spark, folder, str(tmp_path))
        .where("id_oferta = hidden_offer")
        .count()
    )
    assert n_hits >= 2 * sum(baseline_hits)
    assert read_quality_metrics(spark, tmp_path) == (
        len(baseline_hits),
        sum(baseline_hits),
        n_hits,
    )


def test_segments_are_consistent_with_reference_profiles(spark, any_tables, tmp_path):
    profiles = get_reference_profiles(any_tables)
    members = defaultdict(dict)
    assignments = rows_of(
        segmentation.run_usage_segments(spark, any_tables, str(tmp_path))
    )
    for client, segment, distance in assignments:
        members[segment][client] = distance
    assert [row[0] for row in assignments] == list(profiles)
    assert list(members) == list(range(1, min(5, len(set(profiles.values()))) + 1))
    assert len(
        {(profiles[client], segment) for client, segment, _ in assignments}
    ) == len(set(profiles.values()))
    for centroid in spark.read.parquet(f"{tmp_path}/model").collect():
        points = np.array([profiles[client] for client in members[centroid.segment]])
        assert (centroid.n_clients, centroid.mean_log_mb) == pytest.approx(
            (len(points), points[:, 0].mean())
        )
        distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
        assert list(members[centroid.segment].values()) == pytest.approx(distances)


def test_segments_explain_most_of_the_variance(spark):
    folder = get_dataset_path("sf0.01")
    inertia = sum(
        row.distance**2
        for row in segmentation.run_usage_segments(spark, folder).collect()
    )
    points = np.array(list(get_reference_profiles(folder).values()))
    assert inertia <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("n_profiles", [2, 5, 6])
def test_rare_profiles_get_separate_segments_in_skewed_data(
    spark, tmp_path, n_profiles
):
    usage = [
        (client, client if client < n_profiles else 0, 0, 0, 0, None)
        for client in range(3000)
    ]
    segments = segmentation.run_usage_segments(
        spark, write_tables(tmp_path, {schemas.USAGE: usage})
    )
    assert segments.select("segment").distinct().count() == min(5, n_profiles)


def test_empty_cluster_centroids_are_replaced(spark, awkward, monkeypatch):
    monkeypatch.setattr(
        segmentation,
        "_fit_centres",
        lambda *_: [[5.0, 0.0, 2.0, 2.0], [99.0] * 4, [0.0] * 4],
    )
    assert {
        row.segment for row in segmentation.run_usage_segments(spark, awkward).collect()
    } == {1, 2, 3, 4, 5}


def test_anomaly_scores_match_squared_mahalanobis_distance(result_of, any_tables):
    profiles = get_reference_profiles(any_tables)
    expected = []
    sql = "SELECT grupo_edad, list(id_cliente) FROM clients SEMI JOIN records USING (id_cliente) GROUP BY 1"
    for band, clients in run_reference_query(any_tables, sql):
        points = np.array([profiles[client] for client in clients])
        deviations = points - points.mean(axis=0)
        covariance = deviations.T @ deviations / len(points)
        for client, deviation in zip(clients, deviations):
            if np.linalg.det(covariance) < 1e-12:
                expected.append((client, band, None, None))
            else:
                score = float(deviation @ np.linalg.solve(covariance, deviation))
                expected.append((client, band, score, score > 18.47))
    assert_same_rows(
        result_of(run_usage_anomaly_scores, any_tables).collect(), expected
    )
