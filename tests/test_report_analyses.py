"""Tests for the monthly report analyses and their variants, using synthetic data with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from linetally import Tables
from linetally.plans import rollups
from linetally.plans.billing import contracts
from linetally.plans.clients import lifecycle, value
from linetally.plans.usage import heavy_users, segments
from linetally.sources import schemas
from tests.support import assert_same_rows, rows_of, write_tables

JULY, AUGUST = "2024-07-31", "2024-08-31"
THURSDAY_15 = "2024-08-15"
FRIDAY_16 = "2024-08-16"
SUNDAY_18 = "2024-08-18"
MONDAY_19 = "2024-08-19"

SAMPLE_TABLES = {
    schemas.CLIENTS: [
        (1, "Íñigo", 25, "M", "Uno", "Norte"),
        (2, "Berta", 17, "F", "Uno", "Norte"),
        (3, "Cloe", 26, "F", "Dos", "Norte"),
        (4, "Darío", None, None, None, None),
        (5, "Elsa", 65, "F", "Dos", "Norte"),
        (6, "Fito", 41, "M", "Dos", "Norte"),
    ],
    schemas.OFFERS: [
        (10, "Fibra con datos ilimitados + TV", 120.0),
        (20, "llamadas ilimitadas", 30.0),
    ],
    schemas.PREVIOUS_INVOICES: [
        (1, 10, 118.6, JULY),
        (1, 10, 118.6, JULY),
        (1, 20, 30.0, JULY),
        (2, 20, 30.0, JULY),
        (6, 20, 30.0, JULY),
        (99, 20, 1.0, JULY),
        (99, 20, 2.0, JULY),
    ],
    schemas.CURRENT_INVOICES: [
        (5, 20, 30.0, AUGUST),
        (1, 10, 118.60000000000001, AUGUST),
        (2, 20, 31.0, AUGUST),
        (3, 20, 10.0, AUGUST),
        (3, 10, 102.5, AUGUST),
        (4, 10, 40.5, AUGUST),
    ],
    schemas.USAGE: [
        (1, 10_000, 0, 40, 10, THURSDAY_15),
        (1, 480, 0, 60, 10, FRIDAY_16),
        (1, 0, 0, 0, 0, FRIDAY_16),
        (2, 10_000, 8, 50, 40, THURSDAY_15),
        (3, 30_000, 1, 5, 5, SUNDAY_18),
        (3, 1, 2, 7, None, MONDAY_19),
        (4, 5_240, 2, 25, 0, "sin fecha"),
        (4, 0, 0, 0, 0, SUNDAY_18),
    ],
}


@pytest.fixture(scope="module")
def company(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("company"), SAMPLE_TABLES)


def collect_amounts(priced_invoices):
    return [
        (row.id_cliente, str(row.importe), str(row.importe_dto))
        for row in priced_invoices.collect()
    ]


def test_multi_contract_clients(spark, company):
    assert rows_of(contracts.run_multi_contract_clients(spark, company)) == [
        (1, "Íñigo", 3)
    ]
    assert rows_of(contracts.run_multi_contract_client_count(spark, company)) == [
        (2, 1)
    ]


def test_age_band_means_are_computed_over_records(spark, company):
    means = [
        tuple(map(str, row))
        for row in segments.run_age_band_usage_means(spark, company).collect()
    ]
    assert means == [
        ("1", "5120.00", "2.00", "37.50", "15.00"),
        ("2", "15000.50", "1.50", "6.00", "5.00"),
        ("4", "2620.00", "1.00", "12.50", "0.00"),
    ]


def test_weekend_usage_covers_friday_to_sunday(spark, company):
    by_sex = rows_of(segments.run_weekend_usage_by_sex(spark, company))
    assert by_sex == [(None, 0, 0), ("F", 30_000, 5), ("M", 480, 60)]


def test_first_half_top_data_client_includes_ties(spark, company):
    top_clients = heavy_users.run_first_half_top_data_client(spark, company).collect()
    assert top_clients == [
        (1, "Íñigo", 25, 1, 10_000, 0),
        (2, "Berta", 17, 1, 10_000, 8),
    ]


def test_usage_join_does_not_inflate_new_client_invoice_amounts(spark, company):
    with_usage = [
        (3, "Cloe", Decimal("112.50"), 26, 17),
        (4, "Darío", Decimal("40.50"), None, 25),
    ]
    assert lifecycle.run_new_client_minutes(spark, company).collect() == with_usage
    tables = Tables.in_folder(spark, company)
    totals = rollups.all_records().of(tables.usage)
    result = lifecycle.new_client_minutes(
        totals, tables.clients, tables.previous, tables.current, keep_no_usage=True
    )
    assert result.collect() == [(5, "Elsa", Decimal("30.00"), 65, None), *with_usage]


def test_counts_zero_sms_records_and_days(spark, company):
    assert lifecycle.run_continuing_client_zero_sms(spark, company).collect() == [
        (1, "Íñigo", 25, 3)
    ]
    day_counts = lifecycle.run_continuing_client_days_without_sms(
        spark, company
    ).collect()
    assert day_counts == [(1, "Íñigo", 25, 2), (2, "Berta", 17, 0)]


def test_value_scores(spark, company):
    def get_scores(df):
        return [(row.id_cliente, str(row.coeficiente_cliente)) for row in df.collect()]

    assert get_scores(value.run_client_value_coefficient(spark, company)) == [
        (1, "0.80"),
        (2, "0.79"),
        (4, "0.28"),
    ]
    assert get_scores(value.run_client_value_breakdown(spark, company)) == [
        (1, "0.800"),
        (2, "0.786"),
        (4, "0.275"),
    ]


def test_value_score_is_null_when_measure_maximum_is_zero(spark, tmp_path):
    folder = write_tables(
        tmp_path, SAMPLE_TABLES | {schemas.USAGE: [(1, 5, 0, 5, 5, FRIDAY_16)]}
    )
    assert value.run_client_value_coefficient(spark, folder).collect() == [
        (1, "Íñigo", 25, None)
    ]


def test_20gb_threshold_reached_exactly_immediately_or_never(spark, company):
    threshold_dates = rows_of(heavy_users.run_band_top_three_20gb_date(spark, company))
    assert threshold_dates == [
        (1, date(2024, 8, 16), 20_480),
        (2, date(2024, 8, 18), 30_001),
        (4, None, 0),
    ]


def test_top_three_breaks_ties_by_lowest_client_id(spark, tmp_path):
    clients = [(client_id, "x", 30, "F", "Uno", "Norte") for client_id in range(1, 5)]
    records = [
        (1, 9000, THURSDAY_15),
        (2, 9000, THURSDAY_15),
        (4, 3000, FRIDAY_16),
        (3, 3000, MONDAY_19),
    ]
    usage = [(client_id, mb, 0, 0, 0, day) for client_id, mb, day in records]
    folder = write_tables(tmp_path, {schemas.CLIENTS: clients, schemas.USAGE: usage})
    assert rows_of(heavy_users.run_band_top_three_20gb_date(spark, folder)) == [
        (2, date(2024, 8, 19), 21_000)
    ]


def asc_nulls_first_key(number):
    """Return a sort key for ascending order with nulls first."""
    return number is not None, number


def desc_nulls_last_key(number):
    """Return a sort key for descending order with nulls last."""
    return number is None, -(number or 0)


def test_single_pass_rollups_match_individual_rollups(spark, awkward):
    usage = Tables.in_folder(spark, awkward).usage
    rollup_specs = [
        rollups.all_records(),
        rollups.weekend_records([6, 7]),
        rollups.first_half_records(2),
        rollups.zero_sms_records(),
    ]
    for rollup, result in zip(
        rollup_specs, rollups.compute_rollups(usage, *rollup_specs), strict=True
    ):
        assert result.dtypes == rollup.of(usage).dtypes
        assert_same_rows(result.collect(), rollup.of(usage).collect())
