"""Tests that large tables increase the task count rather than the task size, without changing results."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linetally import Tables
from linetally.jobs.restatement import apply_usage_corrections
from linetally.operators.joins import lookup_join
from linetally.operators.tasks import sum_in_chunks
from linetally.plans.rollups import (
    all_records,
    client_days,
    daily_data,
    first_half_records,
    compute_rollups,
)
from linetally.registry import runners
from linetally.sources import schemas
from linetally.sources.inline import from_rows
from linetally.streaming.corrected_totals import CorrectedDayTotals
from linetally.streaming.data_alerts import DataAlerts
from tests.support import (
    assert_matches_sql,
    run_reference_query_file,
    rows_of,
    write_tables,
)

ROWS_PER_TASK = 200


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """A session with automatic broadcast joins disabled that treats a few thousand rows as a large table."""
    monkeypatch.setattr("linetally.operators.skew.ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr("linetally.operators.skew.PROBE_FRACTION", 0.5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def busy_day(tmp_path_factory):
    """One day of usage: one record for each of 3,000 clients, plus 1,000 for a wholesale account (the hot key)."""
    records = [(client, 1, 0, 0, 0, "2024-08-01") for client in range(1, 3001)]
    records += [(0, mb, 0, 0, 0, "2024-08-01") for mb in range(1000)]
    return write_tables(tmp_path_factory.mktemp("busy"), {schemas.USAGE: records})


def test_ledger_write_bounds_task_size_for_high_volume_day(
    small_tasks, busy_day, tmp_path
):
    totals = runners()["stream_corrected_day_totals"](
        small_tasks, busy_day, str(tmp_path)
    )
    assert rows_of(totals) == [(date(2024, 8, 1), 3001, 0, 3000 + sum(range(1000)))]
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("ledger/**/*.parquet")
        )
        < 3 * ROWS_PER_TASK
    )


def test_large_batches_match_sql_after_correction_and_compaction(
    small_tasks, awkward, tmp_path
):
    tables = Tables.in_folder(small_tasks, awkward)
    job = CorrectedDayTotals(small_tasks, str(tmp_path))
    job.ledger = replace(job.ledger, fold_every=1)
    entries = job.transform(tables.usage, tables.corrections)
    for batch_id in range(2):
        job.write_batch(
            entries.where(
                F.pmod(F.hash("recorded_mb", "id_correccion"), 2) == batch_id
            ),
            batch_id,
        )
    assert_matches_sql(job.result(), "stream_corrected_day_totals", awkward)


def max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.parametrize("rollup", [daily_data, client_days])
def test_daily_aggregation_bounds_task_size(small_tasks, busy_day, rollup):
    daily_usage = rollup(Tables.in_folder(small_tasks, busy_day).usage)
    assert max_partition_size(daily_usage) < 2 * ROWS_PER_TASK
    day = date(2024, 8, 1)
    expected = [
        (0, day, 1000, sum(range(1000))),
        *[(client, day, 1, 1) for client in range(1, 3001)],
    ]
    assert [row[:4] for row in rows_of(daily_usage)] == expected


@pytest.mark.parametrize("name", ["client_peak_data_day", "client_running_data_total"])
def test_daily_metrics_match_sql_on_large_table(small_tasks, awkward, name):
    assert_matches_sql(runners()[name](small_tasks, awkward), name, awkward)


def test_data_alerts_skip_map_side_aggregation(spark, busy_day, tmp_path):
    totals = DataAlerts(spark, str(tmp_path)).transform(
        Tables.in_folder(spark, busy_day).usage
    )
    plan_nodes = re.findall(
        "Aggregate|Exchange", totals._jdf.queryExecution().executedPlan().toString()
    )
    assert plan_nodes == ["Aggregate", "Aggregate", "Exchange"]


def test_sum_in_chunks_preaggregates_hot_key_without_overflow(spark):
    def sum_rows(rows):
        return rows_of(
            sum_in_chunks(
                from_rows(spark, rows, "k int, n bigint").coalesce(1),
                ["k"],
                "n",
                10_000,
            )
        )

    assert sum_rows([(1, 2)] * 20_000 + [(None, 3), (2, None)]) == [
        (None, 3),
        (1, 20_000),
        (1, 20_000),
        (2, None),
    ]
    assert sum_rows([(1, 2**62)] * 2) == [(1, 2**62)] * 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_bounds_task_size(small_tasks, busy_day, how):
    usage = Tables.in_folder(small_tasks, busy_day).usage
    lookup = small_tasks.range(0, 3000, 2).toDF("id_cliente")
    joined = lookup_join(usage, lookup, ["id_cliente"], how)
    assert max_partition_size(joined) < 2 * ROWS_PER_TASK
    assert rows_of(joined) == rows_of(usage.join(lookup, "id_cliente", how))


def test_peak_call_days_match_sql_on_large_table(small_tasks, awkward):
    assert_matches_sql(
        runners()["province_peak_call_day"](small_tasks, awkward),
        "province_peak_call_day",
        awkward,
    )


def test_restatement_does_not_shuffle_uncorrected_records(small_tasks, busy_day):
    withdrawals = [
        (client, client, 0, 0, 0, 0, "2024-08-01", True, None)
        for client in range(1, 11)
    ]
    corrections = from_rows(
        small_tasks, withdrawals, schemas.schema_of(schemas.CORRECTIONS)
    )
    usage = Tables.in_folder(small_tasks, busy_day).usage
    restated = apply_usage_corrections(usage, corrections)
    assert restated.count() == 3990
    # The input is a single file, so unshuffled records stay in the same partition.
    assert usage.rdd.getNumPartitions() == 1 and max_partition_size(restated) > 3900


def test_corrections_without_broadcast_match_sql(small_tasks, awkward):
    tables = Tables.in_folder(small_tasks, awkward)
    restated = apply_usage_corrections(tables.usage, tables.corrections).select(
        *tables.usage.columns
    )
    assert rows_of(restated) == run_reference_query_file(awkward, "restated_usage")


def test_rollups_bound_task_size_on_large_table(small_tasks, busy_day):
    usage = Tables.in_folder(small_tasks, busy_day).usage
    rollups = [all_records(), first_half_records()]
    results = compute_rollups(usage, *rollups)
    assert list(map(rows_of, results)) == [
        rows_of(rollup.of(usage)) for rollup in rollups
    ]
    assert (
        max(pq.read_metadata(path).num_rows for path in results[0].inputFiles())
        < 2 * ROWS_PER_TASK
    )
