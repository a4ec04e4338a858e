"""Example-based tests for column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from wattloom.functions import numbers, times
from wattloom.functions.file_names import appliance_name, has_appliance_name
from wattloom.functions.markup import decode_entities


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of a dict to its value."""

    def assert_outputs(expression, examples, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in examples], f"value {input_type}"
        ).coalesce(1)
        results = (
            input_df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(examples, results)) == examples

    return assert_outputs


def test_extracts_appliance_from_file_name(check):
    examples = {
        "02_washing-machine.parquet.gzip": "washing-machine",
        "03_x.parquet.gzip": "fridge_1",
        "05_kimchi-fridge.parquet.gzip": "fridge_2",
        "09_air_cleaner.parquet.gzip": "air_cleaner",
        "00_total.1.parquet.gzip": "total",
        "01_TV (1).parquet.gzip": "TV (1)",
        "12_.tmp": "",
        "recovered.parquet.gzip": None,
        "03_nodot": None,
        "a.b_c": None,
    }
    check(lambda name: F.when(has_appliance_name(name), appliance_name(name)), examples)


def test_converts_epoch_milliseconds_to_local_time(check):
    examples = {
        1477926000067: datetime(2016, 11, 1, 0, 0, 0, 67_000),
        -1: datetime(1970, 1, 1, 8, 59, 59, 999_000),
    }
    check(lambda ms: times.to_local_time(ms, "Asia/Seoul"), examples, "long")


def test_dst_overlap_maps_both_instants_to_same_local_time(check):
    ambiguous_time = datetime(2024, 4, 7, 2, 30)
    check(
        lambda ms: times.to_local_time(ms, "Australia/Sydney"),
        {1712417400000: ambiguous_time, 1712421000000: ambiguous_time},
        "long",
    )


def test_hour_start_preserves_hour_in_session_time_zone_dst_gap(check):
    check(
        times.hour_start,
        {datetime(2024, 3, 10, 2, 59, 59): datetime(2024, 3, 10, 2)},
        "timestamp_ntz",
    )


def test_parses_twelve_hour_clock(check):
    examples = {
        "12:00 AM": datetime(2016, 11, 6, 0, 0),
        "12:30 PM": datetime(2016, 11, 6, 12, 30),
        "01:05 pm": datetime(2016, 11, 6, 13, 5),
        **dict.fromkeys(["13:00 PM", "0:30 AM", "1:00 PM ", "noon", None]),
    }
    check(
        lambda clock: times.parse_observation_time(F.lit("20161106"), clock), examples
    )


def test_date_keys_require_exactly_eight_digits(check):
    invalid = dict.fromkeys(["20230229", "2024229", "+20240229", "20240229\n", "old"])
    check(times.parse_date_key, {"20240229": date(2024, 2, 29), **invalid})


def test_classic_number_parsing_drops_signs_and_concatenates_digits(check):
    check(
        numbers.joined_digits,
        {
            "41 F": 41,
            "-4 F": 4,
            "3.5 mph": 35,
            "1,013": 1013,
            "calm": None,
            "9" * 11: None,
        },
    )
    check(
        numbers.unsigned_decimal,
        {"30.12 in": 30.12, "-1.5e3": 1.5, ".5": 0.5, "29.": 29.0, "none": None},
    )


def test_corrected_number_parsing_keeps_signs_and_truncates_toward_zero(check):
    examples = {
        "-4 F": -4,
        "-3.9": -3,
        "3.5 mph": 3,
        "1,013": 1013,
        "2147483647.5": 2**31 - 1,
        "2147483648": None,
    }
    check(numbers.signed_integer, examples)
    check(numbers.signed_decimal, {"1,016.4 hPa": 1016.4, "-.5": -0.5, "--": None})


def test_html_entities_are_decoded_once(check):
    examples = {
        "&deg;F &#176;F &#xB0;F": "°F °F °F",
        "&amp;lt;": "&lt;",
        "&apos;&hellip;&#128512;": "'…😀",
        "R&D &nosuch; &#xD800; &#99999999999;": "R&D &nosuch; &#xD800; &#99999999999;",
    }
    check(decode_entities, examples)
