import math
import sys
from datetime import date, datetime

import pytest
import regex
from pyspark.sql.functions import col, lit

from tallyhouse.frames import create_local_df
from tallyhouse.functions import numbers, text, times
from tallyhouse.functions.draws import Draws, row_fingerprint
from tallyhouse.functions.identifiers import ID_SPACE, permuted_id
from tests.support import assert_mean, assert_proportion, to_pandas_df


@pytest.fixture
def applied(spark):
    def evaluate(expression, data_type, values):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_nan_and_infinities_become_null_or_default(applied):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert applied(numbers.finite_or_null("x"), "DOUBLE", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert applied(numbers.finite_or_default("x", -1.0), "DOUBLE", values) == [
        1.5,
        -1,
        -1,
        -1,
        -1,
    ]


def test_parse_decimal_accepts_only_decimal_numbers(applied):
    valid = {
        "0.25": 0.25,
        " -3.1e-02 ": -0.031,
        "+1": 1.0,
        "1.": 1.0,
        ".5": 0.5,
        "1E3": 1000.0,
    }
    invalid = [
        "",
        ".",
        "1e",
        "inf",
        "NaN",
        "1e999",
        "0x1p3",
        "1d",
        "1f",
        "1,250.00",
        "12%",
        "\t1",
        "1\n",
        "1 2",
        None,
    ]
    assert applied(numbers.parse_decimal("x"), "STRING", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_rounding_scales_then_rounds_half_to_even(applied):
    assert applied(
        numbers.round_scaled("x", 2), "DOUBLE", [0.125, 0.375, 1.015, None]
    ) == [0.12, 0.38, 1.01, None]
    assert applied(
        numbers.round_clip("x", 0, 1, 3650), "DOUBLE", [-4.0, 2.5, 9e9, None]
    ) == [1, 2, 3650, None]


def test_flags_truncate_toward_zero(applied):
    values = [-1.0, -0.9, 0.9, 1.0, 1.99, 2.0, 1e300]
    assert applied(numbers.truncated_flag("x"), "DOUBLE", values) == [
        None,
        0,
        0,
        1,
        1,
        None,
        None,
    ]
    assert applied(numbers.threshold_flag("x"), "DOUBLE", [0.499, 0.5, None]) == [
        0,
        1,
        None,
    ]


def test_annuity_payment(applied):
    payment = numbers.annuity_payment(lit(10_000.0), "x", lit(12.0))
    assert applied(payment, "DOUBLE", [12.0, 0.0, -1.0, 1e300, 1e-300, None]) == [
        888.49,
        833.33,
        *[None] * 4,
    ]


def test_white_space_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert regex.findall(r"\p{White_Space}", all_chars) == list(text.WHITE_SPACE)


def test_clean_category_trims_only_surrounding_whitespace(applied):
    values = [f"{text.WHITE_SPACE}Auto Loan{text.WHITE_SPACE}", "ÄRA", " ", None]
    assert applied(text.clean_category("x"), "STRING", values) == [
        "auto loan",
        "ära",
        "",
        None,
    ]


def test_title_case_matches_python(applied):
    values = ["tech_services", " o'NEIL  mc-DONALD 3rd ", "élan", "", "__"]
    assert applied(text.title_case("x"), "STRING", values) == [
        value.title() for value in values
    ]


def test_null_markers_require_exact_match(applied):
    assert applied(text.null_markers("x"), "STRING", ["NA", "", " NA", "none"]) == [
        None,
        None,
        " NA",
        "none",
    ]


def test_map_values_returns_null_for_unmapped_values(applied):
    assert applied(
        text.map_values("x", {0: "legit", 1: "fraud"}), "INT", [1, 2, None]
    ) == ["fraud", None, None]


def test_timestamp_arithmetic_ignores_daylight_saving_time(applied):
    hours = times.hours_between(times.timestamp_ntz_literal(datetime(2025, 3, 9)), "x")
    assert applied(
        hours, "TIMESTAMP_NTZ", [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 10)]
    ) == [2.5, 24]
    assert applied(
        times.epoch_micros("x"),
        "TIMESTAMP_NTZ",
        [datetime(1969, 12, 31, 23, 59, 59, 999_999)],
    ) == [-1]


def test_due_dates_use_calendar_months(applied):
    due_date = times.day_in_later_month("x", lit(1), 15)
    assert applied(due_date, "DATE", [date(2024, 1, 31), date(2023, 12, 1)]) == [
        date(2024, 2, 15),
        date(2024, 1, 15),
    ]


def test_draws_match_expected_distributions_and_are_independent(spark):
    draws = Draws("id")
    columns = {
        "unit": draws["a"].unit(),
        "other_stream": draws["b"].unit(),
        "other_seed": Draws("id", 43)["a"].unit(),
        "normal": draws["c"].normal(5, 2),
        "exponential": draws["d"].exponential(3),
        "pareto": draws["e"].pareto(1.5),
        "die": draws["f"].integer(1, 6),
        "weighted": draws["g"].choice([0, 1, 2], weights=[1, 0, 3]),
    }
    samples = to_pandas_df(spark.range(100_000).withColumns(columns))
    assert_mean(samples.unit, 0.5, math.sqrt(1 / 12))
    assert_mean(samples.normal, 5, 2)
    assert_proportion(abs(samples.normal - 5) < 2, 0.682689)
    assert_mean(samples.exponential, 3, 3)
    assert_proportion(samples.pareto > 4, 1 / 8)
    assert_proportion(samples.weighted == 2, 0.75)
    assert (set(samples.die), set(samples.weighted)) == ({1, 2, 3, 4, 5, 6}, {0, 2})
    correlations = samples.rank().corr().to_numpy()
    assert (abs(correlations) > 5 / math.sqrt(len(samples))).sum() == len(
        samples.columns
    )


def test_row_fingerprint_distinguishes_null_positions(spark):
    df = create_local_df(
        spark,
        [(None, 1.0), (1.0, None), (math.nan, 0.0), (math.nan, -0.0)],
        "a DOUBLE, b DOUBLE",
    )
    null_a, null_b, positive_zero, negative_zero = (
        row[0] for row in df.select(row_fingerprint(["a", "b"])).collect()
    )
    assert null_a != null_b and positive_zero == negative_zero


def test_permuted_ids_are_unique_and_span_id_range(spark):
    ordinals_df = spark.range(300_000).union(spark.range(ID_SPACE - 1000, ID_SPACE))
    ids = to_pandas_df(
        ordinals_df.select(permuted_id(col("id"), "T", Draws("id")).alias("id"))
    ).id
    assert ids.is_unique
    parts = ids.str.extract(r"^T([1-9]\d*)-([1-9]\d*)$").astype(int)
    assert 100 <= parts[0].min() < 110 and 99_988 < parts[0].max() <= 99_998
    assert 10_000 <= parts[1].min() < 10_100 and 999_898 < parts[1].max() <= 999_998
