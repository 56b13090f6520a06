"""Edge-case tests for column expressions."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linetally.functions.bands import AGE_BAND_BOUNDARIES, assign_band
from linetally.functions.dates import (
    in_first_half,
    is_weekend,
    iso_weekday,
    month_label,
    strict_date,
)
from linetally.functions.money import cents
from linetally.functions.numbers import divide_and_round, weighted_score
from linetally.functions.text import (
    safe_folder_name,
    neutral_lower,
    neutral_upper,
    squeeze,
)
from linetally.sources.inline import from_rows
from tests.awkward_data import INVALID_DATES


def evaluate(spark, column_fn, values, dtype):
    df = from_rows(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_invalid_dates_are_null(spark):
    assert set(evaluate(spark, strict_date, INVALID_DATES, "string")) == {None}


def test_strict_date_matches_python_on_fuzzed_dates(spark):
    def parse(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )
        except ValueError:
            return None

    # Fuzz valid dates: up to three characters are replaced, deleted or expanded to two characters.
    rng, texts = random.Random(0), []
    for _ in range(20_000):
        chars = list(
            rng.choice(
                ["2024-02-29", "1900-02-28", "0001-01-01", "9999-12-31", "1582-10-10"]
            )
        )
        for _ in range(rng.randrange(4)):
            chars[rng.randrange(10)] = rng.choice([*"0123459-+ T\t\n:\x00é٣", "", "01"])
        texts.append("".join(chars))
    assert evaluate(spark, strict_date, texts, "string") == list(map(parse, texts))


def test_calendar_functions(spark):
    thursday_to_monday = [date(2024, 8, day) for day in range(15, 20)]
    assert evaluate(spark, iso_weekday, thursday_to_monday, "date") == [4, 5, 6, 7, 1]
    assert evaluate(spark, is_weekend, thursday_to_monday, "date") == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert evaluate(spark, in_first_half, thursday_to_monday[:2], "date") == [
        True,
        False,
    ]
    assert evaluate(
        spark, month_label, [date(2024, 9, 1), date(33, 1, 31)], "date"
    ) == ["2024-09", "0033-01"]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.integers(-(10**9), 10**9).map(lambda n: n / 200),
        min_size=100,
    )
)
def test_amounts_round_half_up_from_decimal_representation(spark, amounts):
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert evaluate(spark, cents, amounts, "double") == expected


def test_non_finite_and_out_of_range_amounts_are_null(spark):
    assert (
        evaluate(spark, cents, [float("nan"), float("-inf"), 1e15, None], "double")
        == [None] * 4
    )


def test_age_bands_have_no_gaps(spark):
    ages = [-1, 17, 25, 26, 40, 40.5, 41, 65, 66, 999, None]
    assert evaluate(
        spark, lambda age: assign_band(age, AGE_BAND_BOUNDARIES), ages, "double"
    ) == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 4]
    assert evaluate(
        spark, lambda age: assign_band(age, [18], null_band=0), [17, 18, None], "int"
    ) == [1, 2, 0]


def test_quotients_round_half_away_from_zero(spark):
    quotients = evaluate(
        spark,
        lambda x: divide_and_round(x, F.lit(200)),
        [201, -201, 10**16 + 1],
        "bigint",
    )
    assert quotients == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("50000000000000.01"),
    ]
    assert evaluate(spark, lambda x: divide_and_round(x, F.lit(0)), [1], "bigint") == [
        None
    ]


def test_weighted_score_rounds_half_up_despite_floating_point_error(spark):
    assert 0.3 * 0.75 < 0.225
    assert evaluate(
        spark, lambda _: weighted_score({"x": 0.3}, 2), [0.75, None], "double"
    ) == [Decimal("0.23"), None]


def test_whitespace_and_case_normalisation(spark):
    assert evaluate(
        spark, squeeze, [" a \t\r\n b ", " \n", "a\xa0b", None], "string"
    ) == ["a b", None, "a\xa0b", None]
    words = ["Straße", "İi Iı", "ΟΔΟΣ", "ﬁn", "e\u0301"]
    assert evaluate(spark, neutral_upper, words, "string") == [
        word.upper() for word in words
    ]
    assert evaluate(spark, neutral_lower, words, "string") == [
        word.lower() for word in words
    ]


def test_folder_names_are_safe_and_distinct(spark):
    texts = ["Norte", None, "", "..", "a/b", "a b", "é" * 500, "no_country"]
    names = evaluate(
        spark, lambda text: safe_folder_name(text, "no_country"), texts, "string"
    )
    assert names[:2] == ["Norte", "no_country"]
    assert len(set(names)) == len(texts)
    assert all(re.fullmatch(r"[A-Za-z0-9_-]{1,60}", name) for name in names)
