"""Test sketches, clustering, nearest neighbours and learned thresholds against brute-force results."""

from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_timestamp, frame, sample
from tests.support import assert_matches_sql, run_sql
from wattloom.analytics import sketches
from wattloom.analytics.day_shapes import cluster_days
from wattloom.analytics.similar_houses import (
    CURVES_PER_GROUP,
    closer_pairs,
    find_nearest_neighbours,
    similar_houses,
)
from wattloom.analytics.thresholds import learn_on_thresholds, build_level_ranges
from wattloom.operators.readings import to_readings
from wattloom.queries import usage, usage_sql
from wattloom.queries.common_sql import LOADS
from wattloom.storage.workspace import materialize


def make_daily_curves_df(spark, curves):
    """Build a DataFrame with one house per curve, each with one day of hourly loads."""
    records = (
        {
            "house": f"{house:04d}",
            "ts": make_timestamp(hours=hour),
            "ap_total": float(load),
        }
        for house, curve in enumerate(curves)
        for hour, load in enumerate(curve)
    )
    return frame(spark, "hourly_archive", records).select("house", "ts", "ap_total")


def test_approx_quantiles_stay_within_rank_error_bound(spark, sample_dir):
    groups = (
        run_sql(f"FROM {usage_sql.POWERED_READINGS}", sample_dir)
        .to_pandas()
        .groupby(["house", "appliance"])
    )
    estimates = usage.approx_power_quantiles(spark, sample_dir).collect()
    assert len(estimates) == len(groups)
    for house, appliance, count, *quantiles in estimates:
        powers = groups.get_group((house, appliance)).active_power.to_numpy()
        assert count == len(powers)
        for probability, estimate in zip([0.05, 0.5, 0.95, 0.99], quantiles):
            assert estimate in powers
            assert (powers < estimate).sum() <= (probability + 0.005) * count + 1
            assert (powers <= estimate).sum() >= (probability - 0.005) * count - 1


def test_merged_sketches_count_distinct_houses_per_period(spark):
    active_houses_by_day = {2: range(6000), 3: range(3000, 9000), 7: range(5)}
    samples = [
        sample(make_timestamp(day), 50, "01_TV", house=str(house))
        for day, houses in active_houses_by_day.items()
        for house in houses
    ]
    samples += [sample(make_timestamp(1), 15, "01_TV"), sample(make_timestamp(1), 500)]
    sketches_df = sketches.build_daily_usage_sketches(
        to_readings(frame(spark, "meter_samples", samples))
    )
    actual = {
        (row.level, row.period_start.day): row[3:]
        for row in sketches.estimate_active_houses(sketches_df).collect()
    }
    expected = {
        ("day", 13): (6000, 6000),
        ("day", 14): (6000, 6000),
        ("day", 18): (5, 5),
        ("week", 11): (12000, 9000),
        ("week", 18): (5, 5),
        ("all", 13): (12005, 9000),
    }
    assert actual == {
        period: (on_count, pytest.approx(house_count, rel=0.05))
        for period, (on_count, house_count) in expected.items()
    }


def test_learned_thresholds_are_independent_of_range_size(awkward):
    readings_df = to_readings(awkward.samples())
    assert (
        build_level_ranges(readings_df, 2).select(F.max(F.size("levels"))).first()[0]
        == 2
    )
    thresholds_df = learn_on_thresholds(readings_df, range_levels=2)
    assert_matches_sql(
        thresholds_df.toArrow(), usage_sql.LEARN_ON_THRESHOLDS, awkward.root
    )


def test_pairs_per_house_stay_bounded_with_ten_times_as_many_noisy_curves(spark):
    def measure_pairs_per_house(num_houses):
        curves = np.random.default_rng(num_houses).normal(500, 10, (num_houses, 24))
        group_sizes = []

        def closer_pairs_spy(members, neighbours):
            members = materialize(members, "members")
            group_sizes.extend(
                members.groupBy("group").count().toArrow()["count"].to_pylist()
            )
            return closer_pairs(members, neighbours)

        points = pa.table(
            {"house": list(map(str, range(num_houses))), "curve": list(curves)}
        )
        with mock.patch(
            "wattloom.analytics.similar_houses.closer_pairs", closer_pairs_spy
        ):
            neighbours_pdf = (
                find_nearest_neighbours(
                    materialize(spark.createDataFrame(points), "curves"), 5, 4
                )
                .toArrow()
                .to_pandas()
            )
        kth_distances = np.array(
            [
                np.sort(np.linalg.norm(curves - curve, axis=1))[5]
                for curve in curves[:300]
            ]
        )
        subset_pdf = neighbours_pdf[neighbours_pdf.house.astype(int) < 300]
        assert (
            subset_pdf.distance <= kth_distances[subset_pdf.house.astype(int)] + 1e-9
        ).sum() >= 0.9 * 5 * 300
        assert max(group_sizes) <= CURVES_PER_GROUP
        return np.square(group_sizes).sum() / num_houses

    assert measure_pairs_per_house(20_000) < 2 * measure_pairs_per_house(2_000)


@pytest.mark.parametrize(
    ("options", "recall"), [({"group_curves": 64}, 0.95), ({}, 1.0)]
)
def test_similar_houses_meets_recall_target_against_brute_force(spark, options, recall):
    rng = np.random.default_rng(0)
    curves = rng.gamma(2, size=(900, 4)) @ rng.uniform(0, 100, (4, 24)) + rng.normal(
        0, 10, (900, 24)
    )
    curves[:300] = curves[0]
    distances = np.linalg.norm(curves[:, None] - curves, axis=2) + np.diag(
        [np.inf] * len(curves)
    )

    neighbours_pdf = (
        similar_houses(
            make_daily_curves_df(spark, [*curves, curves[0][:23]]), **options
        )
        .toArrow()
        .to_pandas()
    )
    house_ids = neighbours_pdf.house.astype(int)
    neighbour_ids = neighbours_pdf.neighbour.astype(int)
    assert (
        len(neighbours_pdf.drop_duplicates(["house", "neighbour"]))
        == len(neighbours_pdf)
        == 5 * len(curves)
    )
    assert np.allclose(neighbours_pdf.distance, distances[house_ids, neighbour_ids])
    assert (
        neighbours_pdf.distance <= np.sort(distances)[house_ids, 4] + 1e-9
    ).mean() >= recall
    assert list(
        neighbours_pdf.sort_values(["house", "distance", "neighbour"]).neighbour_rank
    ) == [1, 2, 3, 4, 5] * len(curves)


def test_small_input_returns_all_other_houses_as_neighbours(spark):
    assert (
        similar_houses(
            make_daily_curves_df(spark, [[1] * 24, [2] * 24, [900] * 24])
        ).count()
        == 6
    )


def test_day_clusters_converge_and_are_numbered_by_size(spark, sample_dir):
    loads_pdf = run_sql(
        f"SELECT house, ts::DATE AS date, hour(ts) AS hour, ap_total FROM {LOADS}",
        sample_dir,
    ).to_pandas()
    days_pdf = loads_pdf.pivot(
        index=["house", "date"], columns="hour", values="ap_total"
    ).dropna()
    clusters_pdf = (
        usage.load_shape_clusters(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index(["house", "date"])
        .sort_index()
    )
    pd.testing.assert_index_equal(clusters_pdf.index, days_pdf.index)

    shapes = days_pdf.div(days_pdf.sum(axis=1), axis=0).to_numpy()
    labels = clusters_pdf.cluster.to_numpy()
    centroids = np.array(
        [shapes[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert np.allclose(clusters_pdf.distance, distances[np.arange(len(shapes)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (np.diff(np.bincount(labels)) <= 0).all()
    assert (clusters_pdf.distance**2).sum() <= 0.8 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_four_distinct_shapes_produce_four_clusters(spark, tmp_path):
    peak_curves = np.eye(24)[[0] * 200 + [6, 12, 18]]
    clusters_df = cluster_days(
        make_daily_curves_df(spark, [*peak_curves, [0] * 24, [1] * 23]), str(tmp_path)
    )
    assert dict(clusters_df.groupBy("cluster").count().collect()) == {
        0: 200,
        1: 1,
        2: 1,
        3: 1,
    }
    assert spark.read.parquet(f"{tmp_path}/centres.parquet").count() == 4
