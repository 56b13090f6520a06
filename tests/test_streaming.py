"""Tests for the streaming jobs with out-of-order data, multiple micro-batches, restarts and a crash."""

import json
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linetally.registry import runners
from linetally.sources import schemas
from linetally.sources.inline import from_rows
from linetally.sources.tables import stream_table
from linetally.streaming.data_alerts import DataAlerts
from linetally.streaming.invoice_ingest import InvoiceIngest, parse_invoice_messages
from tests.support import create_arrow_table, rows_of


class LandingZone:
    """An input directory that receives files one at a time, and the output directory of the job that reads it."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.data = base_dir / "landing"
        self.output = str(base_dir / "output")

    def deliver(self, table, rows):
        table_dir = self.data / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(table, rows), table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def run(self, job_name):
        return runners()[job_name](self.spark, str(self.data), self.output)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def record(day, mb=0, sms=0):
    return 1, mb, sms, 0, 0, f"2024-08-{day:02}"


def test_leaderboard_reads_invoices_once_and_stores_totals_only_for_eligible_clients(
    spark, landing
):
    landing.deliver(
        schemas.CURRENT_INVOICES, [(client, 1, 9.0, None) for client in (1, 2, 3, 3)]
    )
    for batch in (
        [(1, 4, 4, 4, 4, None), (3, 9, 9, 9, 9, None)],
        [(2, 8, 8, 8, 8, None), (4, 9, 9, 9, 9, None)],
    ):
        landing.deliver(schemas.USAGE, batch)
        rankings = rows_of(landing.run("stream_value_leaderboard"))
        landing.deliver(schemas.CURRENT_INVOICES, [(4, 1, 9.0, None)])
    assert rankings == [(1, 2, 1), (2, 1, Decimal("0.5"))]
    assert rows_of(
        spark.read.parquet(f"{landing.output}/totals").select("id_cliente", "version")
    ) == [(1, 0), (2, 1)]


def test_alert_is_emitted_immediately_and_late_record_updates_its_date(spark, landing):
    landing.deliver(schemas.USAGE, [record(10, mb=16_000), record(20, mb=384)])
    job = DataAlerts(spark, landing.output)
    query = job.start(
        stream_table(spark, str(landing.data), schemas.USAGE), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows_of(job.result()) == [(1, "2024-08", 16_384, date(2024, 8, 20))]
        landing.deliver(schemas.USAGE, [record(5, mb=4_096)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row[2:] for row in rows_of(job.result())] == [
        (16_384, date(2024, 8, 10)),
        (20_480, date(2024, 8, 20)),
    ]


def test_backlog_is_processed_in_multiple_batches(spark, landing):
    for day in (3, 1, 2):
        landing.deliver(schemas.USAGE, [record(day, mb=6_000)])
    job = DataAlerts(spark, landing.output)
    alerts = job.catch_up(
        stream_table(spark, str(landing.data), schemas.USAGE, batch_bytes=1)
    )
    assert rows_of(alerts) == [(1, "2024-08", 16_384, date(2024, 8, 3))]
    assert job.alerts.next_version() == 3


def test_late_records_merge_split_and_remove_zero_sms_spells(landing):
    def ingest_and_get_spells(records):
        landing.deliver(schemas.USAGE, records)
        return [
            (start.day, end.day)
            for _, start, end, _ in rows_of(landing.run("stream_zero_sms_spells"))
        ]

    assert ingest_and_get_spells([record(day) for day in (1, 2, 3, 5, 6, 7)]) == [
        (1, 3),
        (5, 7),
    ]
    assert ingest_and_get_spells([record(4)]) == [(1, 7)]
    assert ingest_and_get_spells([record(2, sms=1)]) == [(3, 7)]
    assert ingest_and_get_spells([record(5, sms=1)]) == []


def test_withdrawn_day_is_removed_and_not_restored_by_late_records(landing):
    landing.deliver(schemas.USAGE, [record(1, mb=5)])
    landing.deliver(schemas.CORRECTIONS, [])
    assert rows_of(landing.run("stream_corrected_day_totals")) == [
        (date(2024, 8, 1), 1, 0, 5)
    ]
    landing.deliver(schemas.CORRECTIONS, [(1, *record(1), True, None)])
    assert rows_of(landing.run("stream_corrected_day_totals")) == []
    for late_batch in ([record(1, mb=7)], []):
        landing.deliver(schemas.USAGE, late_batch)
        assert rows_of(landing.run("stream_corrected_day_totals")) == []


def test_quarantines_invalid_usage_preserving_duplicates(spark, landing):
    bad = [
        (None, 1, 1, 1, 1, None),
        (1, 1, 1, 1, 1, "ayer"),
        (1, 1, 1, 1, 1, "ayer"),
        (2, 1, 1, 1, 1, "2024-08-01"),
    ]
    landing.deliver(schemas.CLIENTS, [(1, "Ana", 30, "F", "Uno", "Norte")])
    landing.deliver(schemas.USAGE, [record(1), *bad])
    assert landing.run("stream_band_daily_usage").count() == 1
    quarantined_rows = rows_of(
        spark.read.parquet(f"{landing.output}/quarantine").drop("version")
    )
    reasons = ["no_client", "bad_date", "bad_date", "unknown_client"]
    assert quarantined_rows == [(*row, reason) for row, reason in zip(bad, reasons)]


def test_rejected_messages_keep_raw_body_and_are_deduplicated(spark, landing):
    for _ in range(2):
        landing.deliver(
            schemas.INVOICE_MESSAGES,
            [(1, None, "{ñ"), (1, None, "{ñ"), (2, None, None)],
        )
        landing.run("stream_invoice_ingest")
    assert rows_of(InvoiceIngest(spark, landing.output).quarantine.read()) == [
        (1, None, "{ñ"),
        (2, None, None),
    ]


def test_parser_accepts_only_standard_json_objects_with_valid_field_types(spark):
    # All message bodies, including the malformed ones, are synthetic.
    def body(extra="", **fields):
        fields = {
            "id_cliente": "1",
            "id_oferta": "-2",
            "importe": "1.005",
            "fecha": '"2024-09-30"',
        } | fields
        return (
            "{"
            + ",".join(f'"{name}":{text}' for name, text in fields.items() if text)
            + extra
            + "}"
        )

    accepted = {
        body(): "1.01",
        f" \n{body()}\t": "1.01",
        body(',"x":{"importe":[1,{"a":1,"a":2}]},"_seal":{}'): "1.01",
        body(',"importe":7', importe='"n/d"'): "7.00",
        body(',"importe":7', importe='{"a":1,"a":2}'): "7.00",
        body(',"\\u0069mporte":8'): "8.00",
        body(',"nota":' + json.dumps("é" * 100_000)): "1.01",
        body(importe="-1005e-3"): "-1.01",
        body(importe="1.00499999999999999999"): "1.00",
        body(importe="999999999999999.994"): "999999999999999.99",
        body(id_cliente="9223372036854775807"): "1.01",
    }
    rejected = [
        *[
            None,
            "",
            "null",
            "5",
            "[]",
            "{}",
            f"[{body()}]",
            body()[:-1],
            body() * 2,
            f"{body()},{body()}",
        ],
        *[body() + suffix for suffix in ("x", "]", ",", "}", "//", ',{"_seal":null}]')],
        *[
            body(extra)
            for extra in (
                ",",
                ',"x":NaN',
                ',"x":01',
                ',"x":"\n"',
                ',"x":"\\q"',
                ",x:1",
                ',"importe":null',
            )
        ],
        *[
            body(',"id_cliente":"1"'),
            body(',"fecha":5'),
            body().replace('"', "'"),
            body().replace("fecha", "Fecha"),
        ],
        *[
            body(id_cliente=text)
            for text in (
                "",
                "null",
                '"1"',
                "1.0",
                "1e2",
                "true",
                "[1]",
                "9223372036854775808",
            )
        ],
        *[body(importe=text) for text in ('"5"', "true", "Infinity", "+1", ".5")],
        *[body(importe=text) for text in ("1e15", "1e999", "999999999999999.995")],
        *[
            body(fecha=text)
            for text in ("20240930", '"2024-9-30"', '"2024-09-31"', '["2024-09-30"]')
        ],
    ]
    messages = from_rows(
        spark, [(text,) for text in [*accepted, *rejected]], "cuerpo string"
    ).repartition(2)
    parsed = parse_invoice_messages(messages).collect()
    assert {row.cuerpo: row.importe for row in parsed if row.accepted} == {
        k: Decimal(v) for k, v in accepted.items()
    }
    assert {row[1:] for row in parsed if not row.accepted} == {
        (False, None, None, None, None)
    }
