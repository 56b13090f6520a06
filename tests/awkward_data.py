"""Small input tables covering edge cases. All values, including the invalid ones, are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from linetally.sources import schemas

HOT_CLIENT = 7
INVALID_DATES = [
    None,
    "",
    "sin fecha",
    "05/08/2024",
    "2024-08-32",
    "2023-02-29",
    "2024-8-5",
    "20240805",
    "2024-08-05 00:00:00",
    " 2024-08-05",
    "2024-08-05\n",
    "2024-08-5 ",
    "0000-01-01",
]

_AGES = [None, -1, 0, 17, 18, 25, 26, 30, 30, 30, 40, 41, 65, 66, 120, 121, 999]
_NAMES = [
    None,
    "",
    " \t",
    "Ana Pí",
    "ana  pí",
    "Ana Pi",
    "Ana Pía",
    "An Pía",
    "Ana\xa0Pí",
    'O"Ñ,\nz 😀',
    'o"ñ, z',
]
_SEXES = ["M", "F", "M", "F", "m", " F", "X", "", None]
_PLACES = [("Norte", "Uno")] * 2 + [
    ("Norte", "Dos/é"),
    ("NORTE ", "Uno"),
    (None, "Uno"),
    ("Sur", None),
    ("", ""),
]
_AMOUNTS = [
    35.5,
    35.5,
    35.5,
    30.0,
    31.0,
    43.00000000000001,
    43.0,
    1.005,
    102.5,
    -35.5,
    0.0,
    -0.0,
    -0.004,
    None,
]
_INVALID_AMOUNTS = [float("nan"), float("inf"), 1e15, 9.5e14]
_OFFERS = [
    (1, "Fibra + Móvil con datos ilimitados", 43.0),
    (2, "fibra+ TV + tv +MÓVIL 1 GB + Nube 200 GB+", 31.0),
    (3, "Móvil con DATOS ILIMITADOS", 35.5),
    (4, "datos ilimitados", 43.0),
    (5, None, None),
    (6, "", 0.0),
    (7, "datos  ilimitados +\tTV", 102.5),
    (8, "Nunca vendida + datos ilimitados", 35.5),
    (9, "datos ilimitados sin precio", float("nan")),
]


def make_edge_case_tables(seed: int, size: int = 60) -> dict[str, list[tuple]]:
    """Generate tables for about ``size`` clients, with low cardinality so ties, duplicates and matches are common."""
    rng = random.Random(seed)

    def random_client_id() -> int | None:
        return rng.choice([HOT_CLIENT] * 6 + [None] + [rng.randint(-2, size + 5)] * 13)

    def random_date() -> str | None:
        if rng.random() < 0.08:
            return rng.choice(INVALID_DATES)
        # The date ranges span a month end, mid-month, and the boundary between two 64-day blocks.
        start_date = rng.choice(
            [date(2024, 7, 28), date(2024, 8, 12), date(2024, 8, 29)]
        )
        return (start_date + timedelta(rng.randrange(7))).isoformat()

    def random_usage_metrics() -> tuple:
        typical = rng.randrange(900)
        rare = rng.choice([20480, -20480, 7])
        data_usage = rng.choice(
            [None, 0, -300, 1, 100, 100, 512, 512, 1024, 5120, typical, rare]
        )
        return (
            data_usage,
            rng.choice([None, -1, 0, 0, 0, 0, 0, 0, 3]),
            *rng.choices([None, -5, 0, 0, 10, 20, 25], k=2),
        )

    def random_profile() -> tuple:
        return (
            rng.choice(_NAMES),
            rng.choice(_AGES),
            rng.choice(_SEXES),
            *rng.choice(_PLACES),
        )

    def random_timestamp() -> datetime | None:
        offset = timedelta(
            days=7 * rng.randrange(6), microseconds=rng.choice([0, 0, 1, -1])
        )
        return None if rng.random() < 0.08 else datetime(2024, 8, 1) + offset

    def random_invoice() -> tuple:
        amount = rng.choice(_INVALID_AMOUNTS if rng.random() < 0.06 else _AMOUNTS)
        return (
            random_client_id(),
            rng.choice([1, 1, 2, 2, 2, 3, 3, 4, 5, 7, 99, None]),
            amount,
            random_date(),
        )

    def random_usage_record() -> tuple:
        return random_client_id(), *random_usage_metrics(), random_date()

    def random_csv_line() -> str | None:
        text = ",".join(
            "" if value is None else str(value) for value in random_usage_record()
        )
        header = ",".join(schemas.COLUMNS[schemas.USAGE])
        malformed = [
            None,
            "",
            header,
            text + ",",
            "00" + text,
            "9" * 18 + text,
            " " + text,
            text[:9],
        ]
        return rng.choice([text] * 8 + malformed)

    def random_invoice_json() -> str | None:
        fields = dict(zip(schemas.COLUMNS[schemas.CURRENT_INVOICES], random_invoice()))
        text = json.dumps(fields)
        return rng.choice(
            [text] * 6
            + [
                None,
                "",
                "[]",
                text[:-1],
                text + "x",
                json.dumps(fields | {"importe": "5"}),
            ]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    common_profiles = [random_profile(), random_profile(), (None,) * 5]
    operations = [
        "alta",
        "alta",
        "modificacion",
        "modificacion",
        "baja",
        "baja",
        "BAJA",
        " alta",
        None,
    ]
    return {
        schemas.CLIENTS: [
            (i, *rng.choice([random_profile()] * 5 + common_profiles))
            for i in range(-1, size)
        ],
        schemas.OFFERS: _OFFERS,
        schemas.PREVIOUS_INVOICES: add_duplicates(
            [random_invoice() for _ in range(2 * size)]
        ),
        schemas.CURRENT_INVOICES: add_duplicates(
            [random_invoice() for _ in range(3 * size)]
        ),
        schemas.USAGE: add_duplicates(
            [random_usage_record() for _ in range(size * size // 2)]
        ),
        schemas.CORRECTIONS: add_duplicates(
            [
                (
                    i,
                    *random_usage_record(),
                    rng.choice([True, False, None]),
                    random_timestamp(),
                )
                for i in range(3 * size)
            ]
        ),
        schemas.MOVEMENTS: add_duplicates(
            [
                (
                    i,
                    random_client_id(),
                    rng.choice(operations),
                    random_timestamp(),
                    *rng.choice(common_profiles),
                )
                for i in range(4 * size)
            ]
        ),
        schemas.USAGE_LINES: [
            (i, f"día {i % 3}.csv", random_csv_line()) for i in range(3 * size)
        ],
        schemas.INVOICE_MESSAGES: add_duplicates(
            [(i, random_timestamp(), random_invoice_json()) for i in range(3 * size)]
        ),
    }
