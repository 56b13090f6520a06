"""Tests that jobs avoid redundant scans and shuffles of large tables while still handling edge-case rows."""

import random
import uuid
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from linetally import Tables
from linetally.jobs import monthly_report
from linetally.jobs.catalog_load import run_load_catalog_tables
from linetally.jobs.client_days import (
    CorrectedUsage,
    load_client_days,
    run_usage_corrections_merge,
)
from linetally.jobs.monthly_report import (
    PRICE_SECTIONS,
    SECTIONS,
    DEFAULT_RULES,
    usage_rollups,
)
from linetally.jobs.restatement import run_report_restatement
from linetally.operators.skew import KeyProfile
from linetally.plans.rollups import compute_rollups
from linetally.plans.usage.drift import run_usage_feed_drift
from linetally.sources import schemas
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    run_reference_query_file,
    sort_rows,
    rows_of,
    write_tables,
)

N_RECORDS = 30_000


@pytest.fixture
def large(spark, monkeypatch):
    """A session with automatic broadcast joins disabled that treats 10,000 rows as a large table."""
    monkeypatch.setattr("linetally.operators.skew.ROWS_PER_TASK", 5000)
    monkeypatch.setattr("linetally.operators.skew.PROBE_FRACTION", 0.05)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def busy_month(tmp_path_factory):
    """Synthetic usage for 97 clients and a wholesale account (a hot key with 20% of rows), plus a few corrections."""
    usage = [
        (
            n % 97 + 1 if n % 5 else 0,
            n * n % 1009,
            n % 11,
            n % 83,
            n % 37,
            f"2024-08-{n % 28 + 1:02}",
        )
        for n in range(N_RECORDS)
    ]
    tables = {
        schemas.USAGE: usage,
        schemas.CLIENTS: [
            (client, None, 30, "F", f"Provincia {client % 6}", "Norte")
            for client in range(98)
        ],
        schemas.CORRECTIONS: [
            (client, client, 5, 0, 0, 0, "2024-08-03", False, None)
            for client in (1, 2, 500)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("month"), tables)


def measure_rows_read(spark, action):
    """Run an action and return its input (``rows``) and shuffle read (``shuffled``) record counts."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = jvm_context.statusTracker()
    metrics = Counter()
    stages = {
        stage
        for job in tracker.getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    for stage in stages:
        if tracker.getStageInfo(stage).isDefined():
            attempt = jvm_context.statusStore().lastStageAttempt(stage)
            metrics.update(
                rows=attempt.inputRecords(), shuffled=attempt.shuffleReadRecords()
            )
    return metrics


def test_original_and_restated_reports_share_usage_scan(large, busy_month):
    metrics = measure_rows_read(
        large, lambda: run_report_restatement(large, busy_month).collect()
    )
    assert N_RECORDS < metrics["rows"] < 7.5 * N_RECORDS


def test_report_writes_results_without_global_sort(
    spark, awkward, tmp_path, monkeypatch
):
    original_write = monthly_report.replace_table
    plans = []

    def capture_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(df, path)

    monkeypatch.setattr(monthly_report, "replace_table", capture_plan_and_write)
    monthly_report.run_monthly_report_run(spark, awkward, str(tmp_path))
    assert ["rangepartitioning" in plan for plan in plans] == [False] * len(SECTIONS)


@pytest.mark.parametrize("database", [None, "typed_for_restating"])
def test_initial_restatement_writes_both_versions_for_edge_case_data(
    large, tmp_path, monkeypatch, database
):
    monkeypatch.setattr("linetally.operators.skew.ROWS_PER_TASK", 200)
    tables = make_edge_case_tables(seed=5)
    folder = write_tables(tmp_path / "data", tables)
    query_names = {schemas.CLIENTS: "restated_clients", schemas.USAGE: "restated_usage"}
    restated_tables = {
        table: run_reference_query_file(folder, name)
        for table, name in query_names.items()
    }
    versions = {
        "original": folder,
        "restated": write_tables(tmp_path / "restated", tables | restated_tables),
    }
    if database:
        run_load_catalog_tables(large, folder, database)
    run_report_restatement(large, folder, f"{tmp_path}/out", database)
    # Priced invoices keep their input date type, and the reference SQL only covers the type used in raw tables.
    for name in (
        section.name
        for section in SECTIONS
        if not (database and section in PRICE_SECTIONS)
    ):
        for version, input_dir in versions.items():
            assert_matches_sql(
                large.read.parquet(f"{tmp_path}/out/{version}/{name}"), name, input_dir
            )
        old, new = (
            Counter(run_reference_query_file(input_dir, name))
            for input_dir in versions.values()
        )
        changes = large.read.parquet(f"{tmp_path}/out/changes/{name}")
        for change, expected in (("withdrawn", old - new), ("added", new - old)):
            assert (
                Counter(
                    rows_of(changes.where(F.col("change") == change).drop("change"))
                )
                == expected
            )


@pytest.mark.parametrize(
    "later", ["true", "false", "pmod(hash(fecha, sms_enviados), 3) = 0"]
)
def test_incremental_rollups_match_full_recompute(spark, awkward, later):
    usage = Tables.in_folder(spark, awkward).usage
    rollups = usage_rollups(DEFAULT_RULES)
    results = compute_rollups(usage.where(~F.expr(later)), *rollups).including(
        usage.where(later)
    )
    for rollup, result in zip(rollups, results, strict=True):
        assert result.dtypes == rollup.of(usage).dtypes
        assert rows_of(result) == rows_of(rollup.of(usage))


def test_drift_shuffles_value_counts_only_once_after_aggregation(spark, tmp_path):
    usage = [
        (1, n, n, n, n, "2024-08-01" if n % 2 else "2024-08-08") for n in range(5000)
    ]
    folder = write_tables(tmp_path, {schemas.USAGE: usage})
    metrics = measure_rows_read(
        spark, lambda: run_usage_feed_drift(spark, folder).collect()
    )
    # Values are distinct, so none are combined. Each is shuffled once for counting and once to its block,
    # and half are also shuffled as the baseline.
    n_values = len(usage) * len(schemas.MEASURES)
    assert n_values < metrics["shuffled"] < 2.6 * n_values


@pytest.mark.parametrize("session", ["spark", "large"])
def test_drift_is_exact_across_blocks_and_for_edge_case_locations(
    request, session, tmp_path
):
    # Synthetic data with duplicate client IDs, partially null locations and values on block boundaries.
    regions = [
        (1, None, None),
        (1, None, None),
        (2, "Uno", None),
        (2, None, "Uno"),
        (3, "", ""),
        (4, "Uno", "Norte"),
    ]
    values = [
        None,
        -(2**63),
        -1025,
        -1024,
        -1,
        0,
        1,
        1023,
        1024,
        1025,
        2**53,
        2**53 + 1,
        2**63 - 1,
    ]
    choice = random.Random(0).choice
    days = ["2024-08-01", "2024-08-08", "2024-08-15", "2024-08-16", "2024-8-8", None]
    ids = [None, 1, 2, 3, 9]
    usage = [
        (
            choice(ids),
            choice(values),
            choice(values),
            choice(values[:5]),
            None,
            choice(days),
        )
        for _ in range(600)
    ]
    tables = {
        schemas.CLIENTS: [
            (client, None, None, None, province, country)
            for client, province, country in regions
        ],
        schemas.USAGE: [*usage, (4, None, None, None, None, "2024-08-23")],
    }
    folder = write_tables(tmp_path, tables)
    assert_matches_sql(
        run_usage_feed_drift(request.getfixturevalue(session), folder),
        "usage_feed_drift",
        folder,
    )


def test_corrected_usage_is_scanned_once_and_pruned_by_date(large, tmp_path):
    usage = [
        (client, 1, 0, 0, 0, f"2024-08-0{day}")
        for client in range(500)
        for day in (1, 2, 3, 4)
    ]
    corrections = [(1, 7, 99, 0, 0, 0, "2024-08-03", False, None)]
    folder = write_tables(
        tmp_path / "data", {schemas.USAGE: usage, schemas.CORRECTIONS: corrections}
    )
    run_usage_corrections_merge(large, folder, f"{tmp_path}/out")
    daily_usage = CorrectedUsage(large, f"{tmp_path}/out").read()
    assert measure_rows_read(large, daily_usage.collect)["rows"] == 2001
    assert (
        measure_rows_read(large, daily_usage.where("fecha = '2024-08-03'").collect)[
            "rows"
        ]
        == 501
    )


def test_corrections_merge_without_broadcast_matches_sql(large, any_tables):
    assert_matches_sql(
        run_usage_corrections_merge(large, any_tables),
        "usage_corrections_merge",
        any_tables,
    )


def test_load_scans_usage_once_before_aggregating_and_detects_hot_key(
    large, busy_month, tmp_path
):
    usage = Tables.in_folder(large, busy_month).usage
    first_run, rerun = (
        measure_rows_read(large, lambda: load_client_days(usage, str(tmp_path)))
        for _ in range(2)
    )
    assert N_RECORDS < first_run["rows"] < 3.3 * N_RECORDS
    assert N_RECORDS < rerun["rows"] < 1.3 * N_RECORDS
    # Map-side aggregation of the wholesale account saves more rows than all other shuffles add.
    assert first_run["shuffled"] < N_RECORDS


def test_key_profile_estimates_size_and_hot_keys_from_aggregated_sample(large):
    sample = large.range(1000).withColumn(
        "copies", F.when(F.col("id") == 7, 400).otherwise(2)
    )
    profile = KeyProfile.of(sample, ["id"], sample_count="copies")
    assert (profile.n_tasks, profile.is_large) == (10, True)
    assert rows_of(profile.split(sample)[0]) == [(7, 400)]


def test_load_quarantines_invalid_records_preserving_duplicates(large, tmp_path):
    # Synthetic records with deliberately invalid IDs and dates.
    no_client = [(None, 1, None, 0, -2, "2024-08-01")] * 3 + [
        (None, 1, 1, 1, 1, "2024-08-02"),
        (None,) * 6,
    ]
    bad_date = [(1, 5, 5, 5, 5, "2024-8-1")] * 2 + [
        (1, None, None, None, None, None),
        (2, 0, 0, 0, 0, ""),
    ]
    valid = [(1, None, None, None, None, "2024-08-01")] * 200
    usage = Tables.in_folder(
        large, write_tables(tmp_path, {schemas.USAGE: no_client + bad_date + valid})
    ).usage
    for _ in range(2):
        daily_usage = load_client_days(usage, f"{tmp_path}/out")
    assert rows_of(daily_usage) == [(1, date(2024, 8, 1), 200, None, None, None, None)]
    expected = [(*record, "no_client") for record in no_client] + [
        (*record, "bad_date") for record in bad_date
    ]
    assert rows_of(
        large.read.parquet(f"{tmp_path}/out/quarantine").drop("fingerprint")
    ) == sort_rows(expected)
