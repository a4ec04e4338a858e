"""Data skipping tests: the bytes an update reads scale with the affected houses, not with the store size."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.builders import make_timestamp, frame, sample
from tests.support import assert_rows_equal, configured, list_data_files
from wattloom.channels import TOTAL
from wattloom.plans.features import FeatureSettings
from wattloom.plans.incremental import FeatureStore
from wattloom.sources import key_skipping
from wattloom.sources.key_skipping import KeyFilter, sorted_writer


def measure_bytes_read(spark, action) -> int:
    """Return the bytes read during an action, according to Hadoop's FileSystem statistics.

    The statistics omit the vectored reads Parquet uses to fetch exact byte ranges, so those are approximated
    by non-vectored reads with a small buffer.
    """
    small_buffer_conf = {"io.file.buffer.size": 512, "fs.file.impl.disable.cache": True}

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    with configured(
        spark, {"parquet.hadoop.vectored.io.enabled": False, **small_buffer_conf}
    ):
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before


def get_stored_bytes(directory) -> int:
    return sum(path.stat().st_size for path in list_data_files(directory))


def measure_update_bytes_read(spark, root, num_houses: int) -> int:
    """Return the bytes read when upserting one late sample for each of ten houses into a store of `num_houses` houses."""
    store = FeatureStore(
        spark, str(root), FeatureSettings(channels=[TOTAL]), house_buckets=2
    )
    empty_dfs = (frame(spark, "weather_raw", []), frame(spark, "houses", []))
    row_id = F.col("id")
    sample_columns = {
        "house": (row_id % num_houses).cast("string"),
        "timestamp_ms": sample(make_timestamp())["timestamp_ms"]
        + F.floor(row_id / num_houses) * 3_600_000,
        "file_name": F.lit(sample(make_timestamp())["file_name"]),
        "active_power": F.sin(row_id),
        "reactive_power": F.cos(row_id),
    }
    store.update(
        "first", spark.range(200 * num_houses).withColumns(sample_columns), *empty_dfs
    )
    late_df = frame(
        spark,
        "meter_samples",
        [
            sample(make_timestamp(), house=str(house))
            for house in range(0, num_houses, num_houses // 10)
        ],
    )
    bytes_read = measure_bytes_read(
        spark, lambda: store.update("late", late_df, *empty_dfs)
    )
    assert_rows_equal(
        store.read().filter("action = 'updated'").select("house"),
        late_df.select("house"),
    )
    return bytes_read


def test_update_bytes_read_grow_sublinearly_with_store_size(spark, tmp_path):
    bytes_read_small, bytes_read_large = (
        measure_update_bytes_read(spark, tmp_path / str(num_houses), num_houses)
        for num_houses in (300, 2400)
    )
    assert bytes_read_large < 2 * bytes_read_small
    assert bytes_read_large < 0.08 * get_stored_bytes(tmp_path / "2400")


@pytest.mark.parametrize(
    "limit", [key_skipping.MAX_LISTED_KEYS, 100], ids=["listed", "covered by ranges"]
)
def test_large_key_list_skips_row_groups(spark, tmp_path, limit):
    df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "string(100000 + id DIV 20) AS house", "sin(id) AS power"
    )
    sorted_writer(df, "house").parquet(f"{tmp_path}/table")
    boundary_keys_df = spark.range(-1000, 1000).selectExpr(
        "string(100000 + pmod(id, 50000)) AS house"
    )
    with mock.patch.object(key_skipping, "MAX_LISTED_KEYS", limit):
        count_df = KeyFilter(boundary_keys_df)(
            spark.read.parquet(f"{tmp_path}/table")
        ).select(F.count("power"))
    assert measure_bytes_read(
        spark, lambda: assert_rows_equal(count_df, [(40_000,)])
    ) < 0.3 * get_stored_bytes(tmp_path)


@pytest.mark.parametrize("limit", [2, 100])
def test_key_list_and_join_filters_select_same_rows(spark, limit):
    keys = ["", "it's", "back\\slash", "${spark.app.id}", "두\n줄", "%_"]
    houses_df = frame(
        spark, "houses", [{"house": house} for house in (*keys, None, "other", "its")]
    ).select("house")
    with mock.patch.object(key_skipping, "MAX_LISTED_KEYS", limit):
        filtered_df = KeyFilter(
            houses_df.filter("house IS NULL OR house NOT IN ('other', 'its')")
        )(houses_df)
        assert KeyFilter(houses_df.limit(0))(houses_df).isEmpty()
    assert_rows_equal(filtered_df, [(house,) for house in keys])


def test_drops_unmatched_keys_inside_covering_range(spark):
    houses_df = spark.range(3 * key_skipping.MAX_LISTED_KEYS).selectExpr(
        "string(id) AS house", "id % 2 AS is_odd"
    )
    filtered_df = KeyFilter(houses_df.filter("is_odd = 1").select("house"))(houses_df)
    assert_rows_equal(
        filtered_df.groupBy("is_odd").count(), [(1, houses_df.count() // 2)]
    )
