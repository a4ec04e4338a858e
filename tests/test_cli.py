"""Test that the CLI passes its options through to the jobs."""

import pytest

from tests.builders import (
    append_parquet_file,
    add_meter_file,
    make_timestamp,
    make_observation,
    page,
    sample,
    make_html_table,
)
from tests.support import assert_matches_sql, assert_rows_equal, run_sql
from wattloom.cli import main
from wattloom.queries import (
    features_sql,
    meters_sql,
    streams_sql,
    usage_sql,
    weather_sql,
)
from wattloom.streaming.catalog import JOB_NAMES


def get_stream_sql(job: str) -> str:
    return getattr(
        streams_sql,
        f"stream-{job}".replace("closed-hours", "late-samples")
        .replace("-", "_")
        .upper(),
    )


EXPECTED_EXPORT_SQL = {
    "merge-pages": weather_sql.MERGE_REFETCHED_WEATHER,
    "update-features --batch first": f"SELECT *, 'inserted' AS action FROM ({features_sql.HOURLY_FEATURES})",
    **{
        f"stream --job {job} --since 2024-03-04": get_stream_sql(job)
        for job in JOB_NAMES
    },
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command and returns its temporary output directory."""

    def run_command(name, source, *options):
        main([name, "--input", str(source), "--output", str(tmp_path / name), *options])
        return tmp_path / name

    return run_command


def read_distinct_csv_rows(spark, path, *columns):
    return (
        spark.read.csv(str(path), header=True, escape='"', multiLine=True)
        .select(*columns)
        .distinct()
    )


def test_stage_readings_accepts_time_zone(spark, tmp_path, run):
    append_parquet_file(tmp_path, "meter_samples", [sample(make_timestamp(hours=9))])
    output_dir = run("stage-readings", tmp_path, "--time-zone", "UTC")
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/staged").select("ts"), [(make_timestamp(),)]
    )


def test_fetch_manifest_accepts_url_template_and_reports_skipped_folders(
    spark, awkward_dir, run
):
    output_dir = run(
        "fetch-manifest",
        awkward_dir,
        "--url-template",
        "https://example.org/{date}?s={station}&x=a%20b",
    )
    urls = {
        row.url
        for row in read_distinct_csv_rows(
            spark, output_dir / "fetch_manifest.csv", "url"
        ).collect()
    }
    assert "https://example.org/2024-04-01?s=S1&x=a%20b" in urls
    reasons_df = read_distinct_csv_rows(
        spark, output_dir / "skipped_folders.csv", "reason"
    )
    assert_rows_equal(reasons_df, [("folder is no date",), ("house has no station",)])


def test_clean_weather_reads_saved_observations(spark, tmp_path, run):
    append_parquet_file(
        tmp_path,
        "weather_pages",
        [page(1, make_html_table([["1:00 PM", "-4 F"]], table_class="a.b (c)"))],
    )
    observations_dir = run(
        "pages-to-observations", tmp_path, "--table-class", "a.b (c)"
    )
    output_dir = run(
        "clean-weather", observations_dir / "weather_raw.csv", "--rules", "corrected"
    )
    assert_rows_equal(
        read_distinct_csv_rows(
            spark, output_dir / "clean_weather.csv", "ts", "temp_int"
        ),
        [("2024-03-11 13:00:00", "-4")],
    )


def test_refresh_features_applies_new_threshold_to_selected_houses(
    spark, awkward_dir, run
):
    features_path = (
        run("hourly-features", awkward_dir, "--houses", "00", "--threshold", "1e9")
        / "features.csv"
    )
    assert_rows_equal(
        read_distinct_csv_rows(spark, features_path, "house", "i_tv"), [("00", "0")]
    )
    refreshed_path = (
        run("refresh-features", features_path, "--threshold", "15")
        / "refreshed_features.csv"
    )
    assert_rows_equal(
        read_distinct_csv_rows(spark, refreshed_path, "house", "i_tv"),
        [("00", "0"), ("00", "1")],
    )


def test_feature_commands_accept_both_weather_layouts_and_custom_channels(
    spark, tmp_path, run
):
    append_parquet_file(
        tmp_path / "raw",
        "weather_raw",
        [make_observation(make_timestamp(), 0, temperature="-4 F")],
    )
    append_parquet_file(tmp_path, "houses", [{"house": "00", "station": "S1"}])
    for row in (sample(make_timestamp()), sample(make_timestamp(), 20, "03_x")):
        add_meter_file(tmp_path / "meter_tree", row)
    clean_weather_path = (
        run("clean-weather", tmp_path / "raw", "--rules", "corrected")
        / "clean_weather.csv"
    )
    channel_options = "--channels", "total", "fridge_1:cold.w:cold var:cooling"
    features_dir = run(
        "hourly-features",
        tmp_path,
        "--saved-weather",
        str(clean_weather_path),
        *channel_options,
    )
    assert_rows_equal(
        read_distinct_csv_rows(
            spark, features_dir / "features.csv", "temp_int", "`cold.w`", "cooling"
        ),
        [("-4", "20.0", "1")],
    )
    refreshed_dir = run(
        "refresh-features",
        features_dir / "features.csv",
        "--threshold",
        "20",
        *channel_options,
    )
    assert_rows_equal(
        read_distinct_csv_rows(
            spark, refreshed_dir / "refreshed_features.csv", "`cold.w`", "cooling"
        ),
        [("20.0", "0")],
    )

    (tmp_path / "S1.csv").write_text(
        ",Datetime,hour\n0,2024-03-11 00:00:00,0,-7,1,65,Fair,NW,7,0,30.1\n"
    )
    options = "--weather-files", f"{tmp_path}/S1.csv", "--stations", str(tmp_path)
    features_dir = run("features-from-files", tmp_path / "meter_tree", *options)
    assert_rows_equal(
        read_distinct_csv_rows(
            spark, features_dir / "features.csv", "temp_int", "ap_total"
        ),
        [("-7", "100.0")],
    )


def test_list_tree_accepts_custom_path_and_skips_excluded_name(spark, tmp_path, run):
    add_meter_file(tmp_path / "uploads", sample(make_timestamp()))
    add_meter_file(tmp_path / "uploads", sample(make_timestamp(), date_key="old"))
    files_df = spark.read.parquet(
        f"{run('list-tree', tmp_path / 'uploads', '--skip', 'old')}/files.parquet"
    )
    assert_rows_equal(
        files_df.select("file_path", "status", "records"),
        [("00/20240311/00_total.parquet.gzip", "usable", 1)],
    )


def test_predict_hour_rejects_model_requiring_recent_hours(spark, tmp_path):
    (tmp_path / "model/correction").mkdir(parents=True)
    with pytest.raises(SystemExit, match="--horizon week"):
        main(
            [
                "predict-hour",
                "--input",
                str(tmp_path),
                "--house",
                "00",
                "--hour",
                "2024-03-09T18:00",
            ]
        )


def test_predict_hour_uses_saved_models(spark, awkward_dir, run, capsys):
    output_dir = run(
        "forecast", awkward_dir, "--split", "2024-03-04", "--horizon", "week"
    )
    predictions_df = spark.read.parquet(f"{output_dir}/predictions.parquet").filter(
        "house = '00' AND ts = '2024-03-09 18:00'"
    )
    main(
        [
            "predict-hour",
            "--input",
            str(output_dir),
            "--house",
            "00",
            "--hour",
            "2024-03-09T18:00",
        ]
    )
    assert float(capsys.readouterr().out) == pytest.approx(
        predictions_df.first().predicted, abs=0.05
    )
    with pytest.raises(SystemExit, match="No model"):
        main(
            [
                "predict-hour",
                "--input",
                str(output_dir),
                "--house",
                "unknown",
                "--hour",
                "2024-03-09T18:00",
            ]
        )


def test_exports_stored_table_as_plain_parquet(spark, tmp_path, run):
    append_parquet_file(tmp_path, "meter_samples", [sample(make_timestamp(), 10)])
    for batch in ("first", "first", "second"):
        run("merge-hourly-power", tmp_path, "--batch", batch, "--export", str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/snapshot.parquet").select(
            "readings", "active_power"
        ),
        [(2, 10.0)],
    )


@pytest.mark.parametrize("command", EXPECTED_EXPORT_SQL)
def test_exported_tables_match_sql(spark, awkward_dir, tmp_path, run, command):
    name, *options = command.split()
    run(name, awkward_dir, *options, "--export", str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/snapshot.parquet").toArrow(),
        EXPECTED_EXPORT_SQL[command],
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        (
            "stage-arrivals --until 2024-04-02",
            "staged",
            "FROM meter_samples WHERE arrived_at < '2024-04-02'",
        ),
        ("full-rebuild --rules corrected", "features.csv", meters_sql.ALIGN_CHANNELS),
        (
            "extend-archive --history {input}",
            "hourly_archive.parquet",
            features_sql.EXTEND_ARCHIVE,
        ),
        ("patch-history", "patched_history.parquet", features_sql.PATCH_BY_KEY),
        ("export-houses", "house_history.csv", features_sql.EXPORT_HOUSE_CSV),
        (
            "forecast-from-raw --split 2024-04-04",
            "features.parquet",
            meters_sql.ALIGN_CHANNELS,
        ),
        ("query --name daily_energy", "daily_energy.parquet", usage_sql.DAILY_ENERGY),
    ],
    ids=lambda text: text.split()[0],
)
def test_other_commands_write_expected_row_counts(
    spark, awkward_dir, run, command, table, statement
):
    name, *options = (arg.format(input=awkward_dir) for arg in command.split())
    reader = spark.read.format("csv" if table.endswith(".csv") else "parquet")
    output_df = reader.load(
        str(run(name, awkward_dir, *options) / table),
        header=True,
        escape='"',
        multiLine=True,
    )
    assert output_df.count() == run_sql(statement, awkward_dir).num_rows > 0


def test_load_house_reads_data_staged_by_stream_tree_from_custom_path(
    spark, tmp_path, run
):
    for house in ("00", "07"):
        add_meter_file(
            tmp_path / "uploads", sample(make_timestamp(hours=9), house=house)
        )
    output_dir = run(
        "load-house",
        run("stream-tree", tmp_path / "uploads", "--time-zone", "UTC"),
        "--house",
        "07",
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/readings.parquet").select("house", "ts"),
        [("07", make_timestamp())],
    )


def test_training_matrix_accepts_custom_columns_and_reuses_fitted_dictionary(
    spark, tmp_path, run
):
    hourly_rows = [
        {"house": house, "ts": make_timestamp(hours=hour), "ap_tv": hour}
        for house, hour in (("b", 2), ("a", 10), ("a", 9))
    ]
    append_parquet_file(tmp_path / "old", "hourly_archive", hourly_rows)
    append_parquet_file(
        tmp_path / "new",
        "hourly_archive",
        [
            hourly_rows[1] | {"ts": make_timestamp(30, 10)},
            hourly_rows[0] | {"house": "c"},
        ],
    )
    split_options = "--split", "2024-04-01"
    fitted_dir = run(
        "training-matrix",
        tmp_path / "old",
        *split_options,
        "--numeric",
        "ap_tv",
        "--encode",
        "house+hour",
    )
    categories = [(0, None), (1, ["a", "9"]), (2, ["a", "10"]), (3, ["b", "2"])]
    assert_rows_equal(
        spark.read.parquet(f"{fitted_dir}/dictionary.parquet").drop("feature"),
        categories,
    )
    output_dir = run(
        "training-matrix", tmp_path / "new", *split_options, "--fitted", str(fitted_dir)
    )
    matrix_df = spark.read.parquet(f"{output_dir}/matrix.parquet").select(
        "is_training", "width", "indices", "entries"
    )
    assert_rows_equal(matrix_df, [(0, 4, [0, 2], [10.0, 1.0]), (1, 4, [0], [2.0])])
