"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from wattloom.operators.fill import FILL_RULES
from wattloom.operators.readings import label_samples, rejected_samples
from wattloom.queries.catalog import QUERIES
from wattloom.schemas import NUMERIC_COLUMNS

# Expected scan and shuffle counts per query when no table is small enough to broadcast.
SCANS_AND_SHUFFLES = {
    "scan_meter_tree": (1, 0),
    "resample_hourly": (1, 3),
    "align_channels": (1, 3),
    "refresh_features": (1, 2),
    "fill_nearest_day": (1, 2),
    "meter_outages": (1, 2),
    "appliance_runs": (1, 3),
    "weather_calendar_gaps": (1, 2),
    "power_factor": (1, 1),
    "join_weather_asof": (3, 6),
}


@pytest.fixture
def plan_of(spark, capsys):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set(conf_key, -1)
    yield explain
    spark.conf.unset(conf_key)


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", SCANS_AND_SHUFFLES)
def test_plan_scans_inputs_once_and_stays_distributed(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert (
        parse_plan_operators(plan).count("Scan"),
        parse_plan_operators(plan).count("Exchange"),
    ) == SCANS_AND_SHUFFLES[name]
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["align_channels", "frozen_meters", "forward_fill", "first_per_hour"]
)
def test_deduplicates_before_first_shuffle(spark, awkward_dir, plan_of, name):
    operators = parse_plan_operators(plan_of(QUERIES[name](spark, awkward_dir)))
    assert operators[operators.index("Exchange") - 1] in (
        "HashAggregate",
        "WindowGroupLimit",
    )


@pytest.mark.parametrize(
    "name", ["appliance_runs", "frozen_meters", "time_weighted_energy"]
)
def test_first_window_is_partitioned_by_time_to_avoid_skew(
    spark, awkward_dir, plan_of, name
):
    first_window = re.search(
        r"windowspecdefinition\((.*?) ASC", plan_of(QUERIES[name](spark, awkward_dir))
    )[1]
    assert re.search(r"(date|hour)#", first_window)


def test_scan_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["meter_outages"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<house:string,file_name:string,timestamp_ms:bigint>" in plan
    )
    assert "IsNotNull(timestamp_ms)" in plan


def test_rejected_samples_pushes_down_both_predicates(awkward, plan_of):
    timestamp_filters, file_name_filters = re.findall(
        "PushedFilters: .*", plan_of(rejected_samples(awkward.samples()))
    )
    assert "IsNull(timestamp_ms)" in timestamp_filters
    assert "Not(StringContains(file_name,_))" in file_name_filters


@pytest.mark.parametrize("rule", FILL_RULES)
def test_filling_more_columns_adds_no_shuffles_sorts_or_windows(awkward, plan_of, rule):
    single_column_ops, multi_column_ops = (
        parse_plan_operators(plan_of(FILL_RULES[rule](awkward.hours(), columns)))
        for columns in (["ap_tv"], NUMERIC_COLUMNS)
    )
    assert all(
        single_column_ops.count(op) == multi_column_ops.count(op)
        for op in ("Exchange", "Sort", "Window")
    )


@pytest.mark.parametrize(
    "name", ["extract_html_table", "pending_fetches", "backfill_weather_gaps"]
)
def test_pages_are_parsed_once(spark, awkward_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, awkward_dir)).count("script|style") == 1


def test_asof_join_never_shuffles_by_house_alone(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["join_weather_asof"](spark, awkward_dir))
    assert not re.search(r"hashpartitioning\(house#\d+, \d+\)", plan)


def test_low_cardinality_categories_use_broadcast_joins(spark, awkward_dir, plan_of):
    assert (
        parse_plan_operators(
            plan_of(QUERIES["one_hot_encode"](spark, awkward_dir))
        ).count("BroadcastHashJoin")
        == 2
    )


def test_staging_labels_readings_and_rejects_in_one_scan(awkward, plan_of):
    assert (
        parse_plan_operators(plan_of(label_samples(awkward.samples()))).count("Scan")
        == 1
    )


def test_adjacent_day_fill_shares_lag_and_lead_across_columns(awkward, plan_of):
    plan = plan_of(FILL_RULES["adjacent_day"](awkward.hours(), NUMERIC_COLUMNS[:3]))
    assert (plan.count("lag(_day#"), plan.count("lead(_day#")) == (1, 1)
