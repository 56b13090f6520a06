"""Tests for batch job outputs and their consistency across restarts, reruns and incremental loads."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from linetally import Tables
from linetally.jobs import (
    billing_audit,
    catalog_load,
    client_days,
    erasure,
    file_ingest,
    register,
    release,
    rollover,
    sketches,
    validation,
)
from linetally.sources import schemas
from tests.support import assert_matches_sql, rows_of, write_tables


@pytest.fixture
def tables(spark, awkward):
    return Tables.in_folder(spark, awkward)


def split_into_batches_with_replay(df, key):
    """Split the rows into three batches regardless of event time, and replay the first batch at the end."""
    return [df.where(F.pmod(key, F.lit(3)) == bucket) for bucket in (2, 0, 1, 2)]


def test_catalog_load_overwrites_existing_data_and_orphaned_files(
    spark, awkward, empty, tables
):
    catalog_load.run_load_catalog_tables(spark, awkward, "loaded")
    # Dropping an external table leaves its files, simulating a load that failed before registering the table.
    spark.sql(f"DROP TABLE loaded.{schemas.USAGE}")
    assert_matches_sql(
        catalog_load.run_load_catalog_tables(spark, awkward, "loaded"),
        "load_catalog_tables",
        awkward,
    )
    assert rows_of(spark.table(f"loaded.{schemas.CLIENTS}")) == rows_of(tables.clients)
    invoices = spark.table(f"loaded.{schemas.CURRENT_INVOICES}")
    assert invoices.dtypes[2:] == [("importe", "decimal(17,2)"), ("fecha", "date")]
    assert {
        row.n_rows
        for row in catalog_load.run_load_catalog_tables(
            spark, empty, "loaded"
        ).collect()
    } == {0}


def test_file_ingest_is_idempotent(spark, awkward, tables, tmp_path):
    lines = tables.usage_lines
    file_ingest.usage_file_ingest(
        lines.where(F.col("fichero") == "día 1.csv"), str(tmp_path)
    )
    file_ingest.usage_file_ingest(lines, str(tmp_path))
    assert_matches_sql(
        file_ingest.usage_file_ingest(lines, str(tmp_path)),
        "usage_file_ingest",
        awkward,
    )
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert set(rows_of(quarantine.select(*lines.columns))) < set(rows_of(lines))
    reasons = {"blank", "header", "field_count", "bad_id", "bad_measure", "bad_date"}
    assert {row.status for row in quarantine.collect()} == reasons


def test_invoice_validation_outputs_reconcile_with_input(
    spark, awkward, tables, tmp_path
):
    for _ in range(2):
        validation.run_invoice_validation(spark, awkward, str(tmp_path))
    accepted, quarantine = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    )
    combined = accepted.unionByName(
        catalog_load.cast_column_types(quarantine.drop("faults"))
    ).drop("source_month")
    assert rows_of(combined) == rows_of(
        catalog_load.cast_column_types(tables.previous.union(tables.current))
    )
    assert accepted.dropna().count() == accepted.count() > 0
    assert quarantine.where(F.isnan("importe")).count() > 0


def test_usage_validation_outputs_reconcile_with_input(
    spark, awkward, tables, tmp_path
):
    for _ in range(2):
        validation.run_usage_validation(spark, awkward, str(tmp_path))
    accepted = spark.read.parquet(f"{tmp_path}/checked_usage/outcome=ok").drop(
        "bad_fecha"
    )
    assert dict(accepted.dtypes)["fecha"] == "date"
    assert accepted.dropna().distinct().count() == accepted.count()
    raw_date = F.coalesce(F.col("fecha").cast("string"), "bad_fecha")
    validated = spark.read.parquet(f"{tmp_path}/checked_usage")
    reconstructed = validated.withColumn("fecha", raw_date).select(tables.usage.columns)
    assert rows_of(reconstructed) == rows_of(tables.usage)


def test_client_normalization_is_idempotent(tables):
    normalized = register.tidy_clients(tables.clients).drop("changed")
    assert rows_of(register.tidy_clients(normalized)) == [
        (*row, False) for row in rows_of(normalized)
    ]


def test_register_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward, tables, tmp_path
):
    for batch in split_into_batches_with_replay(tables.movements, "id_movimiento"):
        client_register = register.ClientRegister(spark, str(tmp_path))
        client_register.start_from(tables.clients)
        client_register.apply(batch)
    assert_matches_sql(client_register.read(), "client_register_upsert", awkward)
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert {row.fault for row in quarantine} == {
        "no_client",
        "no_moment",
        "bad_operation",
    }
    assert len({row.id_movimiento for row in quarantine}) == len(quarantine)


def test_client_history_rerun_adds_no_versions(spark, awkward, tmp_path):
    register.run_client_history_intervals(spark, awkward, str(tmp_path))
    history = register.run_client_history_intervals(spark, awkward, str(tmp_path))
    assert_matches_sql(history, "client_history_intervals", awkward)


def test_corrections_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward, tables, tmp_path
):
    for batch in split_into_batches_with_replay(tables.corrections, "id_correccion"):
        corrected = client_days.CorrectedUsage(spark, str(tmp_path))
        client_days.load_client_days(tables.usage, str(tmp_path))
        corrected.apply(batch)
    assert_matches_sql(corrected.read(), "usage_corrections_merge", awkward)
    quarantine = spark.read.parquet(f"{tmp_path}/correction_quarantine").collect()
    assert len({row.id_correccion for row in quarantine}) == len(quarantine) > 0


def test_reloading_a_day_overwrites_only_its_partition(
    spark, awkward, tables, tmp_path
):
    def list_other_partition_files():
        return {
            path
            for path in (tmp_path / "client_days").rglob("*.parquet")
            if str(day) not in str(path)
        }

    day, folder = date(2024, 8, 14), str(tmp_path)
    client_days.load_client_days(tables.usage, folder)
    files = list_other_partition_files()
    n_quarantined = spark.read.parquet(f"{folder}/quarantine").count()

    emptied = client_days.reload_client_day(tables.usage.limit(0), folder, day)
    assert emptied.where(F.col("fecha") == day).isEmpty()
    assert_matches_sql(
        client_days.reload_client_day(tables.usage, folder, day),
        "client_day_table_write",
        awkward,
    )
    reloaded = client_days.load_client_days(
        tables.usage.where(F.col("fecha") == str(day)), folder
    )
    assert_matches_sql(reloaded, "client_day_table_write", awkward)
    assert list_other_partition_files() == files
    assert spark.read.parquet(f"{folder}/quarantine").count() == n_quarantined
    assert (
        n_quarantined + reloaded.agg(F.sum("n_records")).first()[0]
        == tables.usage.count()
    )


def test_rerun_merges_late_usage_and_preserves_corrections_and_unchanged_partitions(
    spark, tmp_path
):
    def run_merge(records):
        usage = [(1, mb, 0, 0, 0, f"2024-08-0{day}") for day, mb in records]
        corrections = [(1, 1, 99, 0, 0, 0, "2024-08-03", False, None)]
        folder = write_tables(
            tmp_path / "data", {schemas.USAGE: usage, schemas.CORRECTIONS: corrections}
        )
        rows = rows_of(
            client_days.run_usage_corrections_merge(spark, folder, f"{tmp_path}/out")
        )
        return [(row[1].day, row[2], row[-1]) for row in rows], set(
            tmp_path.glob("out/client_days/*08-04/*.parquet")
        )

    days, files = run_merge([(1, 5), (4, 1)])
    assert (
        days == [(1, 5, "original"), (3, 99, "inserted"), (4, 1, "original")] and files
    )
    expected = [
        (1, 12, "original"),
        (2, 2, "original"),
        (3, 99, "replaced"),
        (4, 1, "original"),
    ]
    assert run_merge([(1, 5), (4, 1), (1, 7), (2, 2), (3, 8)]) == (expected, files)


def test_daily_loads_quarantine_same_rows_as_full_load(spark, tmp_path):
    records = [
        (1, "2024-08-01"),
        (None, "2024-08-02"),
        (1, "sin fecha"),
        (1, "sin fecha"),
        (1, None),
    ]
    folder = write_tables(
        tmp_path / "data",
        {schemas.USAGE: [(client, 1, 1, 1, 1, day) for client, day in records]},
    )
    full_load = client_days.run_client_day_table_write(
        spark, folder, f"{tmp_path}/whole"
    )
    for day in (1, 2):
        daily_load = client_days.run_client_day_table_write(
            spark, folder, f"{tmp_path}/daily", date(2024, 8, day)
        )
    assert rows_of(daily_load) == rows_of(full_load)
    quarantines = [
        rows_of(spark.read.parquet(f"{tmp_path}/{name}/quarantine"))
        for name in ("daily", "whole")
    ]
    assert quarantines[0] == quarantines[1] and len(quarantines[0]) == 4


def test_client_days_can_be_loaded_from_a_typed_table(awkward, tables, tmp_path):
    stored = client_days.load_client_days(
        catalog_load.cast_column_types(tables.usage), str(tmp_path)
    )
    assert_matches_sql(stored, "client_day_table_write", awkward)


@pytest.mark.parametrize("stop_after", ["history/close=first", "previous", "current"])
def test_interrupted_month_close_resumes_idempotently(
    spark, awkward, tables, tmp_path, monkeypatch, stop_after
):
    original_replace_table = rollover.replace_table

    def write_then_interrupt(df, path, *partition_by):
        original_replace_table(df, path, *partition_by)
        if path.endswith(stop_after):
            raise InterruptedError

    rollover.InvoiceStore(spark, str(tmp_path)).start_from(
        tables.previous, tables.current
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rollover, "replace_table", write_then_interrupt)
        rollover.run_invoice_month_rollover(spark, awkward, str(tmp_path))
    with pytest.raises(RuntimeError, match="resume close=first"):
        rollover.run_invoice_month_rollover(
            spark, awkward, str(tmp_path), close_id="second"
        )
    for _ in range(2):
        summary = rollover.run_invoice_month_rollover(spark, awkward, str(tmp_path))
        assert_matches_sql(summary, "invoice_month_rollover", awkward)


def test_next_month_close_archives_only_the_new_month(spark, tables, tmp_path):
    store = rollover.InvoiceStore(spark, str(tmp_path))
    store.start_from(tables.previous, tables.current)
    store.close_month("2024-08")
    assert spark.read.parquet(f"{tmp_path}/current").dtypes == tables.current.dtypes
    september = tables.current.withColumn("fecha", F.lit("2024-09-30"))
    store.open_month(september)
    store.close_month("2024-09")
    all_invoices = tables.previous.union(tables.current).union(september)
    assert rows_of(catalog_load.cast_column_types(store.read("history"))) == rows_of(
        catalog_load.cast_column_types(all_invoices)
    )
    assert rows_of(catalog_load.cast_column_types(store.read("previous"))) == rows_of(
        catalog_load.cast_column_types(september)
    )
    assert store.read("current").isEmpty()


def write_invoice_tables(folder, **clients_by_month):
    """Write previous and current invoices for client IDs keyed by month (e.g. ``m07``) and return the folder."""
    months = [
        [(n, 1, 10.0, f"2024-{month[1:]}-28") for n in clients]
        for month, clients in clients_by_month.items()
    ]
    return write_tables(
        folder, dict(zip([schemas.PREVIOUS_INVOICES, schemas.CURRENT_INVOICES], months))
    )


def test_consecutive_months_are_closed_exactly_once(spark, tmp_path):
    def close_month(folder, close_id):
        summary = rollover.run_invoice_month_rollover(
            spark, folder, f"{tmp_path}/book", close_id
        )
        return [row[:3] for row in rows_of(summary)]

    august = write_invoice_tables(tmp_path / "a", m07=[1], m08=[1, 2])
    september = write_invoice_tables(tmp_path / "s", m08=[1, 2], m09=[1, 2, 3])
    close_month(august, "aug")
    history = [
        ("history", "2024-07", 1),
        ("history", "2024-08", 2),
        ("history", "2024-09", 3),
    ]
    expected = [*history, ("previous", "2024-09", 3)]
    assert close_month(september, "sep") == expected
    with pytest.raises(ValueError, match="2024-08 are archived already"):
        close_month(august, "again")
    with pytest.raises(ValueError, match="without invoices"):
        close_month(write_invoice_tables(tmp_path / "o", m09=[1], m10=[]), "oct")
    assert close_month(august, "aug") == close_month(september, "sep") == expected


def test_sketches_are_comparable_across_three_months_and_estimate_zero_for_empty_month(
    spark, tmp_path
):
    def get_estimates(month=None, **clients_by_month):
        folder = write_invoice_tables(tmp_path / "data", **clients_by_month)
        return rows_of(
            sketches.run_approx_returning_clients(spark, folder, output_path, month)
        )

    output_path = f"{tmp_path}/out"
    assert get_estimates(m07=[1, 2], m08=[1, 2]) == [(1, 2, 2, 2)]
    assert get_estimates(m08=[1, 2], m09=[2, 3, 4]) == [(1, 2, 3, 1)]
    stored_sketches = sketches.read_offer_sketches(spark, output_path)
    assert rows_of(
        sketches.approx_returning_clients(stored_sketches, "2024-07", "2024-09")
    ) == [(1, 2, 3, 1)]
    assert (
        get_estimates(m08=[1, 2], m09=[])
        == get_estimates("2024-08", m01=[1, 2], m02=[])
        == [(1, 2, 0, 0)]
    )


def test_every_message_is_released_held_or_quarantined_once(spark, tmp_path):
    def run_audit(messages):
        tables = {
            schemas.CLIENTS: [(client, *[None] * 5) for client in (1, 2)],
            schemas.CURRENT_INVOICES: [
                (client, 1, 10.0, None) for client in (1, 2, None)
            ],
            schemas.INVOICE_MESSAGES: messages,
        }
        billing_audit.run_billing_run_audit(
            spark, write_tables(tmp_path / "data", tables), f"{tmp_path}/out"
        )
        outputs = ("released", "held", "message_quarantine")
        return [
            spark.read.parquet(f"{tmp_path}/out/{name}").collect() for name in outputs
        ]

    def make_message(msg_id, client):
        return (
            msg_id,
            None,
            json.dumps(
                {
                    "id_cliente": client,
                    "id_oferta": 1,
                    "importe": 10,
                    "fecha": "2024-09-30",
                }
            ),
        )

    # The last message intentionally contains malformed JSON.
    messages = [
        make_message(1, 1),
        make_message(1, 1),
        make_message(2, 2),
        (9, None, "{ñ"),
    ]
    assert list(map(len, run_audit(messages))) == [2, 0, 1]
    released, held, quarantined = run_audit([*messages, make_message(3, 2)])
    assert [row.id_mensaje for row in released] == [1] and quarantined == [
        (9, None, "{ñ")
    ]
    assert sorted((row.id_mensaje, row.finding) for row in held) == [
        (2, "count_differs"),
        (3, "count_differs"),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/baseline_quarantine").collect() == [
        (None, 1, 10.0, None)
    ]


def test_completed_close_id_cannot_be_reused_for_another_month(
    spark, tmp_path_factory, tmp_path
):
    def close_month(day):
        folder = write_tables(
            tmp_path_factory.mktemp("month"),
            {schemas.CURRENT_INVOICES: [(1, 1, 10.0, day)]},
        )
        return rollover.run_invoice_month_rollover(spark, folder, str(tmp_path))

    close_month("2024-08-31")
    with pytest.raises(ValueError, match="2024-09 need a new close id"):
        close_month("2024-09-30")


def test_erasure_rerun_deletes_newly_cancelled_clients_from_existing_output(
    spark, tmp_path_factory, tmp_path
):
    # Three synthetic clients who cancel on consecutive days.
    clients = [(client, f"client {client}", *[None] * 4) for client in (1, 2, 3)]
    cancellations = [
        (client, client, "baja", datetime(2024, 8, client), *[None] * 5)
        for client in (1, 2, 3)
    ]
    for n_cancelled in (1, 2):
        input_tables = {
            schemas.CLIENTS: clients,
            schemas.MOVEMENTS: cancellations[:n_cancelled],
        }
        folder = write_tables(tmp_path_factory.mktemp("feed"), input_tables)
        audit = erasure.run_cancelled_client_erasure(spark, folder, str(tmp_path))
        assert (
            schemas.CLIENTS,
            4 - n_cancelled,
            1,
            0,
            3 - n_cancelled,
            3 - n_cancelled,
        ) in rows_of(audit)
    stored_ids = (
        spark.read.schema("id_cliente bigint")
        .option("recursiveFileLookup", "true")
        .parquet(str(tmp_path))
    )
    assert rows_of(stored_ids.dropna()) == [(3,)]
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 2 * len(erasure.TABLES)


def test_release_reconciles_client_counts_and_is_not_written_if_unsafe(
    spark, tables, tmp_path, monkeypatch
):
    released = release.deidentified_usage_release(
        tables.clients, tables.usage, f"{tmp_path}/safe", min_group=3
    )
    counts_by_level = dict(spark.read.parquet(f"{tmp_path}/safe/tally").collect())
    assert counts_by_level.pop(None, 0) == tables.clients.count() - released.count()
    assert (
        counts_by_level == dict(released.groupBy("coarsening").count().collect())
        and len(counts_by_level) > 2
    )

    assign_groups = release._place_in_groups
    monkeypatch.setattr(release, "_place_in_groups", lambda df, _: assign_groups(df, 1))
    with pytest.raises(release.UnsafeReleaseError):
        release.deidentified_usage_release(
            tables.clients, tables.usage, f"{tmp_path}/unsafe"
        )
    assert not (tmp_path / "unsafe").exists()
