"""Test column functions against hand-computed values and pure-Python references. Corrupted text is synthetic."""

import unicodedata
from datetime import datetime
from itertools import groupby, product

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starwright.functions import datetimes, missing, numbers, text
from starwright.operators.date_guessing import infer_timestamps
from tests.builders import make_df

ALPHABET = (
    "abZ é'-3ßǅǆİıﬁЖжⒶⅧ中😀\u0301\t\n\r\x0b\x1c\x85\u00a0\u00ad\u2003\u2028\u200b\u3000"
)
TEXT_BATCHES = st.lists(st.text(ALPHABET, max_size=8), min_size=60, max_size=100)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def apply_column_function(spark, function, values, sql_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, cases, sql_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, sql_type)))
        == cases
    )


@HYPOTHESIS_SETTINGS
@given(TEXT_BATCHES)
def test_strip_and_is_blank_match_python(spark, values):
    assert apply_column_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]
    assert apply_column_function(spark, text.is_blank, values) == [
        not value.strip() for value in values
    ]


@HYPOTHESIS_SETTINGS
@given(TEXT_BATCHES)
def test_title_case_capitalizes_each_run_of_letters(spark, values):
    def reference_title_case(value):
        runs = [
            ("".join(run), is_alpha) for is_alpha, run in groupby(value, str.isalpha)
        ]
        return "".join(
            run[0].upper() + run[1:].lower() if is_alpha else run
            for run, is_alpha in runs
        )

    assert apply_column_function(spark, text.title_case, values) == [
        reference_title_case(value) for value in values
    ]


@HYPOTHESIS_SETTINGS
@given(TEXT_BATCHES)
def test_tidy_removes_invisible_characters_and_collapses_whitespace(spark, values):
    def reference_tidy(value):
        visible = "".join(
            char for char in value if unicodedata.category(char) not in ("Cc", "Cf")
        )
        return " ".join(visible.split()) or None

    assert apply_column_function(spark, text.tidy, values) == [
        reference_tidy(value) for value in values
    ]


def test_text_functions_handle_very_long_strings(spark):
    padded = " " * 50_000 + "o'x " * 20_000 + "\t" * 50_000 + "end\u00a0"
    assert apply_column_function(spark, text.strip, [padded]) == [padded.strip()]
    assert (
        apply_column_function(spark, text.title_case, [padded, padded.title()])
        == [padded.title()] * 2
    )
    assert apply_column_function(spark, text.tidy, ["a " * 50_000 + "z"]) == [
        "a " * 50_000 + "z"
    ]


def test_normalizes_names_for_comparison(spark):
    cases = {
        " Ána-María  O'Ñeil. ": "ana maria oneil",
        "Йо\u200bла": "йола",
        None: None,
    }
    assert_maps(spark, text.comparable, cases)


def test_missing_value_markers_require_exact_match(spark):
    cases = dict.fromkeys(
        [None, "", "\u00a0\t", "N/A", "1.#QNAN"], True
    ) | dict.fromkeys([" NA", "Na", "0"], False)
    assert_maps(spark, missing.is_missing, cases)
    df = make_df(spark, [("", "null", " ")], "a string, b string, c string")
    assert missing.nullify_missing_markers(df, df.columns).first() == (None, None, " ")
    assert_maps(
        spark, lambda col: missing.is_missing(col, ["?"]), {"?": True, "NA": False}
    )


def test_parse_number_accepts_either_decimal_separator(spark):
    valid = {
        "12,5": 12.5,
        "1,234": 1.234,
        "\u00a0-7. ": -7.0,
        "+,5": 0.5,
        "1E3": 1000.0,
        "1e-999": 0.0,
        "9" * 30: 1e30,
    }
    malformed = [
        "1.234,50",
        "12d",
        "$5",
        "inf",
        "Infinity",
        "1e999",
        "0x10",
        "٣",
        ".",
        "1e",
        "- 1",
        "1\n2",
    ]
    null_like = [None, "", " ", "nan"]
    assert_maps(
        spark, numbers.parse_number, valid | dict.fromkeys(malformed + null_like)
    )
    assert_maps(
        spark,
        numbers.is_malformed_number,
        {raw: raw in malformed for raw in [*valid, *malformed, *null_like]},
    )


def test_strict_number_parsing_raises_only_on_malformed_input(spark):
    assert_maps(
        spark, numbers.parse_number_strictly, {"12,5": 12.5, None: None, "N/A": None}
    )
    with pytest.raises(SparkRuntimeException, match="Malformed number: 1.234,50"):
        apply_column_function(spark, numbers.parse_number_strictly, ["1.234,50"])


def test_round_money_rounds_half_to_even_in_floating_point(spark):
    assert_maps(
        spark,
        numbers.round_money,
        {0.125: 0.12, 1.015: 1.01, 2.675: 2.68, -0.375: -0.38},
        "double",
    )


def test_parses_boolean_flags(spark):
    cases = {
        "TRUE": True,
        "Yes": True,
        "1": True,
        "no": False,
        "0": False,
        "y": None,
        "1.0": None,
        "yeſ": None,
    }
    assert_maps(spark, numbers.parse_flag, cases)


@pytest.mark.parametrize("day_first", [False, True])
def test_parse_timestamp_falls_back_to_alternate_day_month_order(spark, day_first):
    def resolve_date(first, second, year):
        for month, day in [(first, second), (second, first)][:: -1 if day_first else 1]:
            try:
                return datetime(year, month, day)
            except ValueError:
                continue
        return None

    parts = product(range(33), range(33), (2023, 2024))
    cases = {
        f"{first}/{second:02d}/{year}": resolve_date(first, second, year)
        for first, second, year in parts
    }
    assert_maps(
        spark, lambda col: datetimes.parse_timestamp(col, day_first=day_first), cases
    )


def test_parses_12_and_24_hour_times(spark):
    cases = {}
    for hour in range(26):
        cases[f"2024-03-10 {hour:02d}:30:00"] = (
            datetime(2024, 3, 10, hour, 30) if hour < 24 else None
        )
        for suffix, hour_offset in (("am", 0), ("PM", 12)):
            timestamp = datetime(2024, 12, 10, hour % 12 + hour_offset, 30)
            cases[f" 12-10-2024T{hour}:30 {suffix}\t"] = (
                timestamp if 1 <= hour <= 12 else None
            )
    assert_maps(spark, datetimes.parse_timestamp, cases)


def test_parse_timestamp_range_and_format_limits(spark):
    valid = {
        "1678/1/1": datetime(1678, 1, 1),
        "2261-12-31 23:59:59.999": datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "1677-12-31",
        "2262-01-01",
        "2024-25-04",
        "2024-01/02",
        "1/2/24",
        "2024-01-02 10",
        "2024-01-02 10:60",
        "2024-01-02  10:00",
        "2024-01-02 10:00.5",
        "2024-01-02 10:00PM",
        "2024-01-02T10:00:00Z",
        "x 2024-01-02",
        "2024-02-30 10:00:00",
    ]
    assert_maps(spark, datetimes.parse_timestamp, valid | dict.fromkeys(invalid))


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    cases = {"3/10/2024 2:30 AM": "2024-03-10 02:30:00"}
    assert_maps(
        spark,
        lambda col: datetimes.format_iso_timestamp(datetimes.parse_timestamp(col)),
        cases,
    )


def parse_timestamps(spark, values, day_first=False):
    df = infer_timestamps(
        make_df(spark, [(value,) for value in values], "value string"),
        "value",
        F.lit(day_first),
    )
    return {row.value: (row.local_time, row.utc_offset_minutes) for row in df.collect()}


def test_parses_free_form_dates(spark):
    inputs_by_timestamp = {
        datetime(2024, 3, 4): [
            "March 4, 2024",
            "Monday, the 4th of March 2024",
            "04-MAR-24",
            "4mar2024",
            "2024 Mar. 4",
            "20240304",
            "lunes, 4 de marzo de 2024",
            "3.4.2024",
            "3/4/24",
            "Mar 4 '24",
            "2024.03.04",
        ],
        datetime(2024, 3, 1): ["March 2024", "2024-03", "03/2024"],
        datetime(1999, 12, 31): ["31/12/99", "31 dic 99"],
        datetime(2024, 3, 4, 17): [
            "4 March 2024 at 5pm",
            "5:00 p.m. 3/4/2024",
            "20240304T170000",
            "3/4/2024 17:00",
        ],
        None: [
            None,
            "",
            "por confirmar",
            "30 February 2024",
            "May June 2024",
            "12",
            "3/4/2024 10:00 11:00",
            "17:00",
        ],
    }
    cases = {
        value: (timestamp, None)
        for timestamp, values in inputs_by_timestamp.items()
        for value in values
    }
    assert parse_timestamps(spark, cases) == cases


def test_parses_free_form_dates_with_utc_offsets_and_day_first(spark):
    timestamp = datetime(2024, 3, 4, 10, 30)
    cases = {
        "2024-03-04T10:30:00Z": (timestamp, 0),
        "2024-03-04T10:30:00.123+05:30": (timestamp, 330),
        "Mon, 04 Mar 2024 10:30:00 -0600": (timestamp, -360),
        "4.3.24 10:30 am GMT+2": (timestamp, 120),
        "10:30 04-03-2024": (timestamp, None),
    }
    assert parse_timestamps(spark, cases, day_first=True) == cases
