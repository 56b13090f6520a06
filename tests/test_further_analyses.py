"""Hand-computed test cases for analyses outside the monthly report. All rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from linetally.registry import runners
from linetally.sources.schemas import (
    CLIENTS,
    CURRENT_INVOICES,
    MOVEMENTS,
    OFFERS,
    PREVIOUS_INVOICES,
    USAGE,
)
from tests.support import rows_of, write_tables

DAY = "2024-08-31"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, tables: rows_of(
        runners()[name](spark, write_tables(tmp_path, tables))
    )


def build_data_usage_rows(volumes_mb):
    return [(client_id, mb, 0, 0, 0, DAY) for client_id, mb in enumerate(volumes_mb)]


def test_repriced_contracts_excludes_unchanged_amounts_before_pairing(run):
    tables = {
        PREVIOUS_INVOICES: [(1, 1, amount, DAY) for amount in (30.0, 30.0, 20.0)],
        CURRENT_INVOICES: [(1, 1, amount, DAY) for amount in (30.0, 31.0)],
    }
    assert run("repriced_contracts", tables) == [(1, 1, 1, 30, 31, 1)]


def test_empty_deciles_between_tied_clients_are_omitted(run):
    deciles = run("data_concentration_deciles", {USAGE: build_data_usage_rows([5, 5])})
    assert deciles == [(1, 1, 5, 5, 5, 0.5, 0.5), (6, 1, 5, 5, 5, 0.5, 1.0)]


@pytest.mark.parametrize(
    ("demands", "cap", "served", "n_capped"),
    [([1, 1], 0, 0, 2), ([15, 35, 50], 35, 85, 1), ([2, 49, 49], 41, 84, 2)],
)
def test_fair_cap_is_highest_that_meets_target(run, demands, cap, served, n_capped):
    caps = run("fair_daily_data_cap", {USAGE: build_data_usage_rows(demands)})
    assert caps == [(date(2024, 8, 31), sum(demands), cap, served, n_capped)]


def test_counts_only_charges_between_cancellation_and_reactivation(run):
    movements = [
        (1, 1, "baja", datetime(2024, 8, 10, 9)),
        (2, 1, "alta", datetime(2024, 8, 20, 9)),
    ]
    invoices = [(9, 1.0), (10, 2.0), (11, 4.0), (12, -8.0), (19, 16.0), (20, 32.0)]
    tables = {
        MOVEMENTS: [(*movement, *[None] * 5) for movement in movements],
        CURRENT_INVOICES: [
            (1, 1, amount, f"2024-08-{day:02}") for day, amount in invoices
        ],
    }
    assert run("billed_after_cancellation", tables) == [
        (1, date(2024, 8, 10), 2, Decimal(20), date(2024, 8, 19))
    ]


def test_allowances_are_summed_and_unknown_allowances_are_flagged(run):
    descriptions = [
        "Nube 200 GB + Móvil 1 GB",
        "Móvil con datos ilimitados",
        "Fibra + TV",
        "Móvil 1 GB + Móvil 2 GB",
    ]
    descriptions += [
        "Móvil básico",
        "Móvil 0,5 GB + Bono sin datos ilimitados",
        "Móvil 1000000 GB",
    ]
    offers_by_client = [[0], [0, 0], [0, 1], [0, 2], [3], [3], [0, 4, 99], [5], [6]]
    tables = {
        OFFERS: [
            (offer_id, description, 9.0)
            for offer_id, description in enumerate(descriptions)
        ],
        CURRENT_INVOICES: [
            (client_id, offer_id, 9.0, DAY)
            for client_id, offer_ids in enumerate(offers_by_client)
            for offer_id in offer_ids
        ],
        USAGE: build_data_usage_rows(
            [1024, 2050, 9999, 9000, 2000, 3073, 1025, 600, 2**30]
        ),
    }
    assert run("data_allowance_overage", tables) == [
        (1, 2, 0, 2048, 2050, 2),
        (3, 2, 0, 1024, 9000, 7976),
        (5, 1, 0, 3072, 3073, 1),
        (6, 3, 2, 1024, 1025, 1),
        (7, 1, 0, 512, 600, 88),
        (8, 1, 0, 1_024_000_000, 2**30, 2**30 - 1_024_000_000),
    ]


def test_extreme_usage_is_flagged_as_spike_without_overflow(run):
    extreme_mb = 4 * 10**18
    usage = [
        (1, mb, 0, 0, 0, f"2024-08-{day:02}")
        for day, mb in enumerate(
            [1, 2, 3, extreme_mb, extreme_mb, extreme_mb, 2000], start=1
        )
    ]
    spikes = [row[1:3] for row in run("usage_spike_days", {USAGE: usage})]
    assert spikes == [(date(2024, 8, 4), extreme_mb), (date(2024, 8, 5), extreme_mb)]


def test_reactivation_starts_new_tenure_and_open_tenures_are_censored(run):
    movements = [
        (1, "modificacion", 1),
        (1, "baja", 3),
        (1, "baja", 4),
        (1, "alta", 6),
        (2, "baja", 11),
    ]
    tables = {
        CLIENTS: [(client_id, None, 30, None, None, None) for client_id in range(1, 5)],
        MOVEMENTS: [
            (
                day,
                client_id,
                movement_type,
                datetime(2024, 8, day),
                None,
                20,
                *[None] * 3,
            )
            for client_id, movement_type, day in movements
        ],
    }
    assert run("client_survival_curve", tables) == [
        ("existing", 2, 2, 4, 1, 0, 0.75),
        ("existing", 2, 10, 3, 1, 2, 0.5),
        ("joined", 1, 5, 1, 0, 1, 1.0),
    ]


def test_tenfold_increase_in_measure_is_flagged_as_drift(run):
    scale_by_day = {"2024-08-01": 1, "2024-08-08": 10}
    usage = [
        (None, mb * scale, mb, 0, None, day)
        for day, scale in scale_by_day.items()
        for mb in range(1, 21)
    ]
    assert [
        row[3:]
        for row in run("usage_feed_drift", {USAGE: usage})
        if row[2] == date(2024, 8, 8)
    ] == [
        ("consumo_datos_mb", 20, 0, 20, 0, 0.9, True),
        ("minutos_llamadas_fijo", 0, 20, 0, 20, None, None),
        ("minutos_llamadas_movil", 20, 0, 20, 0, 0.0, False),
        ("sms_enviados", 20, 0, 20, 0, 0.0, False),
    ]


def test_previously_billed_client_with_new_id_is_flagged_as_rejoined(run):
    names = {
        1: "Ana Gil",
        2: "Ana Gel",
        3: "Ana Mel",
        4: "Ivo Paz",
        5: "ivo  paz",
        6: "Eva Sol",
        7: "Eva Sol",
    }
    tables = {
        CLIENTS: [
            (client_id, name, 30, None, "Uno", "Norte")
            for client_id, name in names.items()
        ],
        PREVIOUS_INVOICES: [(client_id, 1, 9.0, DAY) for client_id in (1, 5)],
        CURRENT_INVOICES: [(client_id, 1, 9.0, DAY) for client_id in (3, 4, 5, 6, 7)],
    }
    assert run("rejoined_clients", tables) == [(3, 1, False, 1, 9), (4, 5, True, 1, 9)]
