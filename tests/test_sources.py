"""Tests for reading meter trees, HTML pages and CSV files. The unexpected and corrupt files are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    add_meter_file,
    make_arrow_table,
    make_timestamp,
    backdate,
    frame,
    sample,
    make_html_table,
)
from tests.support import assert_rows_equal
from wattloom.plans.ingest import scan_tree
from wattloom.queries import weather
from wattloom.queries.meters import (
    list_partitions,
    reconcile_meter_files,
    scan_meter_tree,
)
from wattloom.schemas import SchemaError
from wattloom.sources.csv_files import save_csv
from wattloom.sources.meter_tree import list_meter_tree
from wattloom.sources.tables import DataFolder
from wattloom.streaming.meters import HourlyPower

SAMPLES = [
    sample(make_timestamp(ms=67)),
    sample(make_timestamp(1), channel="01_TV (1)"),
    sample(make_timestamp(), channel="05_kimchi-fridge", house="07"),
    sample(make_timestamp(), channel="09_a+b 100%황", house="07"),
    sample(make_timestamp(), channel="recovered", house="07"),
]

# Valid Parquet files that Spark's file listing treats as hidden, or that have a nonstandard extension.
ODDLY_NAMED_SAMPLES = [
    sample(make_timestamp(), file_name="_TV.parquet.gzip"),
    sample(make_timestamp(), file_name=".01_TV.parquet.gzip", date_key="_20240311"),
    sample(make_timestamp(), file_name="01_TV.parquet.gzip.tmp"),
]
UNREAD_FILE_REASONS = {
    ".DS_Store": "skipped",
    "00/20240311/.DS_Store": "skipped",
    "00/20240311/notes.txt": "unreadable",
    "00/20240311/07_microwave.parquet.gzip": "empty",
    "00/old/20240311/00_total.parquet.gzip": "misplaced",
}


@pytest.fixture
def tree_dir(tmp_path) -> str:
    """Create a data folder with a meter tree of ``SAMPLES``, ``ODDLY_NAMED_SAMPLES`` and ``UNREAD_FILE_REASONS`` files."""
    root = tmp_path / "my data" / "meter_tree"
    for row in (
        *SAMPLES,
        *ODDLY_NAMED_SAMPLES,
        sample(make_timestamp(), date_key="old/20240311"),
    ):
        add_meter_file(root, row)
    for path, reason in UNREAD_FILE_REASONS.items():
        if reason != "misplaced":
            (root / path).write_text("" if reason == "empty" else "not Parquet")
    return str(root.parent)


def test_tree_scan_matches_equivalent_table_scan(spark, tree_dir, tmp_path):
    pq.write_table(
        make_arrow_table("meter_samples", SAMPLES + ODDLY_NAMED_SAMPLES),
        tmp_path / "meter_samples.parquet",
    )
    result = scan_meter_tree(spark, tree_dir).toArrow()
    assert_rows_equal(result, scan_meter_tree(spark, str(tmp_path)))
    assert result.num_rows == 7


def test_scan_accounts_for_every_file_and_resolves_columns_by_name(
    spark, tree_dir, tmp_path
):
    day_dir = Path(tree_dir, "meter_tree/00/20240311")
    pq.write_table(
        pa.table({"volts": [1], "active_power": [5.0], "timestamp": [0]}),
        day_dir / "08_heater.parquet",
    )
    pq.write_table(pa.table({"volts": [1, 2]}), day_dir / "10_other.parquet")
    readings_df = scan_tree(
        spark, f"{tree_dir}/meter_tree", str(tmp_path), "UTC"
    ).filter("appliance = 'heater'")
    assert_rows_equal(
        readings_df.select("ts", "active_power", "reactive_power"),
        [(datetime(1970, 1, 1), 5.0, None)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/unread_files.parquet").select(
            "file_path", "reason"
        ),
        UNREAD_FILE_REASONS.items(),
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_samples.parquet").select(
        "reason"
    )
    assert_rows_equal(
        rejected_df,
        [("no appliance in file name",), ("no valid time",), ("no valid time",)],
    )


def test_lists_only_selected_house_directories(spark, tree_dir):
    listed_files = list_meter_tree(
        spark, f"{tree_dir}/meter_tree", houses=["07", "07", "unknown"]
    ).collect()
    assert [row.file_path[:3] for row in listed_files] == ["07/"] * 3
    assert DataFolder(spark, tree_dir).samples(["07", "unknown"]).count() == 3


def test_tree_listing_includes_empty_and_hidden_files(spark, tree_dir):
    sample_files = [
        (row["house"], row["date_key"], row["file_name"])
        for row in SAMPLES + ODDLY_NAMED_SAMPLES
    ]
    unread_files = [
        ("00", "20240311", name) for name in ("notes.txt", "07_microwave.parquet.gzip")
    ]
    assert_rows_equal(
        list_partitions(spark, tree_dir).select("house", "date_key", "file_name"),
        sample_files + unread_files,
    )
    no_samples_df = (
        reconcile_meter_files(spark, tree_dir)
        .filter("status = 'no_samples'")
        .select("file_path", "size_bytes")
    )
    assert_rows_equal(no_samples_df, [("00/20240311/07_microwave.parquet.gzip", 0)])


def test_resumed_tree_stream_ingests_backdated_file(spark, tree_dir, tmp_path):
    job = HourlyPower(spark, f"{tmp_path}/job")
    stream = DataFolder(spark, tree_dir).stream("meter_samples")
    job.run(stream)
    backdate(
        add_meter_file(
            Path(tree_dir, "meter_tree"),
            sample(make_timestamp(), file_name="08_heater.parquet"),
        ),
        days=60,
    )
    appliances = ["total", "TV (1)", "fridge_2", "a+b 100%황", "heater"]
    assert_rows_equal(
        job.run(stream).select("appliance", "readings"),
        [("TV", 3), *((name, 1) for name in appliances)],
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " a ",
        'say "a", b',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#1",
        "황사",
        "null",
        "007",
    ]
    records = [
        {"house": value, "ts": datetime(2024, 3, 10, 2), "ap_total": 1e-7 / 3}
        for value in values
    ]
    hourly_df = frame(spark, "hourly_archive", records)
    assert_rows_equal(save_csv(hourly_df, f"{tmp_path}/hourly_archive.csv"), hourly_df)
    assert_rows_equal(
        DataFolder(spark, str(tmp_path)).table("hourly_archive"), hourly_df
    )


def test_csv_resolves_known_columns_by_header_and_infers_other_types(spark, tmp_path):
    path = tmp_path / "saved.csv"
    path.write_bytes(
        b",Datetime,ap_TV,house,temp_int,ap_heater\r\n0,2024-03-11T01:00:00,3,007,41.0,2.5\r\n"
    )
    archive_df = DataFolder(spark, str(path)).as_stored("hourly_archive")
    assert archive_df.columns == ["ts", "ap_tv", "house", "temp_int", "ap_heater"]
    assert [dtype for _, dtype in archive_df.dtypes] == [
        "timestamp_ntz",
        "double",
        "string",
        "int",
        "double",
    ]
    assert_rows_equal(archive_df, [(make_timestamp(hours=1), 3.0, "007", 41, 2.5)])


def test_csv_type_mismatch_raises(spark, tmp_path):
    (tmp_path / "hourly_archive.csv").write_text("house,temp_int\n00,warm\n")
    with pytest.raises(Exception, match="is no int: warm"):
        DataFolder(spark, str(tmp_path)).as_stored("hourly_archive").collect()


def make_csv_archive_df(spark, folder: Path, **contents_by_name: str):
    """Write CSV files with the given names and contents as the hourly archive, then read it back."""
    (folder / "hourly_archive.csv").mkdir(exist_ok=True)
    for name, content in contents_by_name.items():
        (folder / f"hourly_archive.csv/{name}.csv").write_text(content)
    return DataFolder(spark, str(folder)).as_stored("hourly_archive")


@pytest.mark.parametrize("first", ["number", "", '""'])
def test_csv_header_mismatch_across_files_raises(spark, tmp_path, first):
    base_csv = f"{first},house,ap_total,ap_TV\n0,00,9,1\n"
    reordered_csv = f"{first},house,ap_TV,ap_total\n0,01,1,9\n"
    assert_rows_equal(
        make_csv_archive_df(spark, tmp_path, a=base_csv, b=base_csv).select("ap_total"),
        [(9.0,), (9.0,)],
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        make_csv_archive_df(spark, tmp_path, c=reordered_csv).select("house").collect()


@pytest.mark.parametrize("line", ["0,00", "0,00,9,1"])
def test_csv_row_with_wrong_field_count_raises(spark, tmp_path, line):
    with pytest.raises(Exception, match="MALFORMED"):
        make_csv_archive_df(spark, tmp_path, a=f",house,ap_total\n{line}\n").select(
            "house"
        ).collect()


def test_multiple_single_site_files_require_house_id_in_file_name(spark, tmp_path):
    content = ",ap_total\n0,9\n"
    assert_rows_equal(
        make_csv_archive_df(spark, tmp_path, df_00=content, df_01=content),
        [("00", 9.0), ("01", 9.0)],
    )
    with pytest.raises(SchemaError, match="several files"):
        make_csv_archive_df(spark, tmp_path, nameless=content)


def test_reading_single_table_path_as_another_table_raises(spark, awkward_dir):
    with pytest.raises(SchemaError, match="weather_raw"):
        DataFolder(spark, f"{awkward_dir}/meter_samples.parquet").table("weather_raw")


def test_table_errors_identify_schema_mismatches_and_missing_files(spark, tmp_path):
    pq.write_table(pa.table({"house": [7]}), tmp_path / "houses.parquet")
    with pytest.raises(
        SchemaError, match="house should be string but is bigint; station .* is missing"
    ):
        DataFolder(spark, str(tmp_path)).checked_table("houses")
    with pytest.raises(FileNotFoundError, match="weather_raw.parquet, weather_raw.csv"):
        DataFolder(spark, str(tmp_path)).table("weather_raw")


def test_reads_fetched_pages_from_html_files(spark, tmp_path):
    (tmp_path / "page_tree/S 1").mkdir(parents=True)
    for name, temperature in (("20240311.html", "40 °F"), ("20240311.2.html", "41 °F")):
        (tmp_path / "page_tree/S 1" / name).write_text(
            make_html_table([["1:00 AM", temperature]]), encoding="utf-8"
        )
    result_df = weather.pages_to_observations(spark, str(tmp_path))
    expected = [("S 1", "20240311", "40 °F"), ("S 1", "20240311", "41 °F")]
    assert_rows_equal(
        result_df.dropDuplicates(["page_id"]).select(
            "station", "date_key", "temperature"
        ),
        expected,
    )


def test_reads_saved_weather_from_csv_files(spark, tmp_path):
    (tmp_path / "saved_weather").mkdir()
    content = b",Datetime,hour\r\n0,cut off\r\n1,2024-03-11 01:00:00,1,41,41,65,Fair,NW,7,0,30.12\r\n"
    (tmp_path / "saved_weather/S1.csv").write_bytes(content)
    result_df = weather.load_weather_csv(spark, str(tmp_path)).select(
        "station", "line_no", "ts", "pressure_float"
    )
    assert_rows_equal(result_df, [("S1", 2, make_timestamp(hours=1), 30.12)])


def test_single_site_raw_weather_accepts_original_page_headers(spark, tmp_path):
    header = ",Time,Temperature,Dew Point,Humidity,Wind,Wind Speed,Wind Gust,Pressure,Precip.,Condition,date"
    record = "3,1:00 AM,41 F,9 F,65 %,NW,7 mph,0 mph,30.1 in,0 in,Fair,20240311"
    (tmp_path / "site.csv").write_text(f"{header}\n{record}\n")
    cleaned_df = weather.clean_weather(spark, f"{tmp_path}/site.csv")
    assert_rows_equal(
        cleaned_df,
        [("00", 3, make_timestamp(hours=1), 1, 41, 41, 65, "Fair", "NW", 7, 0, 30.1)],
    )

    (tmp_path / "numbered.csv").write_text(f"{header},seq\n{record},8\n")
    assert_rows_equal(
        DataFolder(spark, f"{tmp_path}/numbered.csv")
        .table("weather_raw")
        .select("seq"),
        [(8,)],
    )
