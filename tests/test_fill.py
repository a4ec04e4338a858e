"""Test the gap-filling rules with hand-computed cases and property-based tests."""

from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_timestamp
from tests.support import rows
from wattloom.operators.fill import FILL_RULES, fill_past_only

ALL_HOURS = range(24)


def make_original_values(day, hours=ALL_HOURS):
    """Return a day's values by hour, before any gaps are introduced."""
    return {hour: 100 * day + hour for hour in hours}


def make_constant_values(value, hours=ALL_HOURS):
    return dict.fromkeys(hours, value)


PARTIAL_DAY = {2: {0: 202, 1: 202, 5: 204, 6: 204, 23: 222}}

# Each case is (number of days, expected adjacent-day fill values, expected nearest-day fill values).
CASES = {
    "partial day": (3, PARTIAL_DAY, PARTIAL_DAY),
    "empty day": (3, {2: make_constant_values(300)}, {2: make_original_values(1)}),
    "gap in the day before": (
        3,
        {1: {5: 104}, 2: make_constant_values(305) | make_original_values(1, range(5))},
        {1: {5: 104}, 2: make_original_values(1) | {5: 305}},
    ),
    "two empty days": (
        4,
        {2: make_constant_values(400), 3: make_original_values(4)},
        {2: make_original_values(1), 3: make_original_values(4)},
    ),
    "three empty days": (
        5,
        {
            2: make_constant_values(500),
            3: make_constant_values(500),
            4: make_original_values(5),
        },
        {
            2: make_original_values(1),
            3: make_original_values(1),
            4: make_original_values(5),
        },
    ),
    "short first day": (
        3,
        {1: make_constant_values(300, range(20, 24)), 3: {7: 306}},
        {1: make_original_values(2, range(20, 24)), 3: {7: 306}},
    ),
    "empty last day": (
        3,
        {3: make_constant_values(None)},
        {3: make_original_values(2)},
    ),
    "empty first day": (3, {1: make_original_values(2)}, {1: make_original_values(2)}),
    "no values": (
        2,
        {1: make_constant_values(None), 2: make_constant_values(None)},
        {1: make_constant_values(None), 2: make_constant_values(None)},
    ),
}


def filled(spark, rule, values: dict[tuple[str, datetime], int | None]) -> dict:
    """Apply a fill rule to a single integer column whose name requires quoting."""
    houses, timestamps = zip(*values)
    table = pa.table(
        {
            "house": houses,
            "ts": timestamps,
            "a-b.c": pa.array(values.values(), pa.int32()),
        }
    )
    hourly_df = spark.createDataFrame(
        table, "house string, ts timestamp_ntz, `a-b.c` int"
    )
    return {(house, ts): value for house, ts, value in rows(rule(hourly_df, ["a-b.c"]))}


@pytest.mark.parametrize("rule", ["adjacent_day", "nearest_day"])
def test_fill_matches_hand_computed_cases(spark, rule):
    values, expected = {}, {}
    for case, (num_days, adjacent_fills, nearest_fills) in CASES.items():
        expected_fills = adjacent_fills if rule == "adjacent_day" else nearest_fills
        for hour_offset in range(20 if case == "short first day" else 0, num_days * 24):
            day = hour_offset // 24 + 1
            hour = hour_offset % 24
            key = (case, make_timestamp(day, hour))
            is_gap = hour in expected_fills.get(day, {})
            values[key] = None if is_gap else make_original_values(day)[hour]
            expected[key] = expected_fills[day][hour] if is_gap else values[key]
    assert filled(spark, FILL_RULES[rule], values) == expected


SERIES = st.dictionaries(
    st.integers(0, 120), st.none() | st.integers(0, 99), min_size=20
)


@pytest.mark.parametrize("rule", FILL_RULES)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(series=SERIES)
def test_preserves_non_null_values_and_fills_gaps_from_same_house(spark, rule, series):
    house_values = {
        ("own", make_timestamp(hours=hour)): value for hour, value in series.items()
    }
    other_house_values = {
        ("other", make_timestamp(hours=hour)): 1000 for hour in range(120)
    }
    result = filled(spark, FILL_RULES[rule], house_values | other_house_values)
    assert result.keys() == (house_values | other_house_values).keys()
    assert all(
        result[key] in series.values() if value is None else result[key] == value
        for key, value in house_values.items()
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(series=SERIES)
def test_past_only_does_not_depend_on_later_rows(spark, series):
    earlier_hours = sorted(series)[: len(series) // 2]
    values = {
        ("whole", make_timestamp(hours=hour)): value for hour, value in series.items()
    }
    values |= {
        ("cut", make_timestamp(hours=hour)): series[hour] for hour in earlier_hours
    }
    result = filled(spark, fill_past_only, values)
    assert all(
        result["cut", make_timestamp(hours=hour)]
        == result["whole", make_timestamp(hours=hour)]
        for hour in earlier_hours
    )
