"""Tests for the monthly report and the CLI."""

from collections import Counter

import pytest

from linetally.cli import main
from linetally.jobs import monthly_report
from linetally.jobs.catalog_load import run_load_catalog_tables
from linetally.jobs.monthly_report import SECTIONS, MonthlyReport
from linetally.jobs.restatement import run_report_restatement
from linetally.registry import runners, sql_definitions
from linetally.sources import schemas
from linetally.sources.catalog import register_external_tables
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    run_reference_query_file,
    query_duckdb,
    rows_of,
    write_tables,
)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr("linetally.cli.build_session", lambda *_: spark)
    return lambda *args: main(list(map(str, args)))


def expected_control_lines(folder):
    lines = []
    for number, section in enumerate(SECTIONS, start=1):
        sql = f"SELECT count(*), coalesce(sum({section.control}), 0) FROM ({sql_definitions()[section.name]})"
        lines.append((number, section.name, *query_duckdb(folder, sql)[1][0]))
    return lines


def test_report_is_recomputed_when_inputs_change(spark, tmp_path):
    for tables in ({}, make_edge_case_tables(seed=2)):
        folder = write_tables(tmp_path / "data", tables)
        report = monthly_report.run_monthly_report_run(
            spark, folder, f"{tmp_path}/report"
        )
        assert rows_of(report) == expected_control_lines(folder)


def test_report_on_typed_tables_matches_reference(spark, awkward, tmp_path):
    run_load_catalog_tables(spark, awkward, "typed_inputs")
    assert rows_of(
        MonthlyReport(spark, "typed_inputs", str(tmp_path)).run()
    ) == expected_control_lines(awkward)


def test_restatement_matches_report_on_restated_tables_and_preserves_original(
    spark, tmp_path
):
    tables = make_edge_case_tables(seed=4)
    folder = write_tables(tmp_path / "data", tables)
    database = register_external_tables(spark, folder, schemas.CORE_TABLES)
    empty_feed_result = run_report_restatement(
        spark, write_tables(tmp_path / "none", {}), f"{tmp_path}/out", database
    )
    assert {row[-2:] for row in rows_of(empty_feed_result)} == {(0, 0)}
    original_files = set(tmp_path.glob("out/original/*/*"))

    reference_queries = {
        schemas.CLIENTS: "restated_clients",
        schemas.USAGE: "restated_usage",
    }
    updated_tables = {
        table: run_reference_query_file(folder, name)
        for table, name in reference_queries.items()
    }
    restated_folder = write_tables(tmp_path / "restated", tables | updated_tables)
    expected = []
    for (number, name, _, old_total), (*_, new_total) in zip(
        expected_control_lines(folder), expected_control_lines(restated_folder)
    ):
        old_rows, new_rows = (
            Counter(run_reference_query_file(path, name))
            for path in (folder, restated_folder)
        )
        counts = [
            rows.total()
            for rows in (old_rows & new_rows, old_rows - new_rows, new_rows - old_rows)
        ]
        expected.append((number, name, old_total, new_total, *counts))

    assert rows_of(run_report_restatement(spark, folder, f"{tmp_path}/out")) == expected
    assert set(tmp_path.glob("out/original/*/*")) == original_files
    stored_usage = spark.table(f"{database}.restated_{schemas.USAGE}").select(
        *schemas.COLUMNS[schemas.USAGE]
    )
    assert rows_of(stored_usage) == updated_tables[schemas.USAGE]
    assert (
        spark.read.parquet(f"{tmp_path}/out/changes/age_band_usage_means").count()
        == sum(expected[3][-2:])
        > 0
    )


def test_missing_inputs_are_reported_before_any_write(spark, command, tmp_path, capsys):
    folder = write_tables(tmp_path / "data", {})
    database = register_external_tables(
        spark,
        folder,
        [schemas.CLIENTS, schemas.PREVIOUS_INVOICES, schemas.CURRENT_INVOICES],
    )
    spark.sql(
        f"CREATE TABLE {database}.{schemas.OFFERS} (id_oferta bigint, importe double) USING parquet"
    )
    assert (
        command("report", "--database", database, "--output", tmp_path / "report") == 1
    )
    assert (
        f"column {database}.ofertas.descripcion, table {database}.consumos_diarios"
        in capsys.readouterr().err
    )
    assert not (tmp_path / "report").exists()


def test_report_command_previews_every_analysis(
    spark, command, awkward, tmp_path, capsys
):
    database = register_external_tables(spark, awkward, schemas.CORE_TABLES)
    assert command("report", "--database", database, "--output", tmp_path) == 0
    stdout = capsys.readouterr().out
    assert all(
        f"{number}. {section.name}\n" in stdout
        for number, section in enumerate(SECTIONS, start=1)
    )
    assert stdout.count("only showing top 40 rows") == 2


def test_run_command_writes_result(spark, command, awkward, tmp_path):
    assert (
        command("run", "revenue_bridge", "--data", awkward, "--output", tmp_path) == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/revenue_bridge"), "revenue_bridge", awkward
    )


def test_run_command_rejects_unsupported_query_option(command, awkward, capsys):
    assert (
        command("run", "revenue_bridge", "--data", awkward, "--day", "2024-08-01") == 1
    )
    assert "does not take --day" in capsys.readouterr().err


def test_list_command_prints_registered_runners(command, capsys):
    assert command("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        runners()
    )
