"""Test that split reads of a large CSV file match a single-task read, using synthetic edge-case fields."""

import gzip
from random import Random

import pytest

from tests.support import assert_rows_equal, configured, task_sizes
from wattloom.sources.tables import DataFolder

HEADER = ",condition_cat,wind_direction_cat,guests"
FIELDS = [
    "",
    '""',
    "Fair",
    " a ",
    '5" nail',
    '"a,""b"",c"',
    '"two\nlines"',
    '"\r\n1,x,y,2\n\n"',
    '",\n"""',
    "황사",
]


def records(count, seed=0):
    rng = Random(seed)
    return [
        f"{index},{rng.choice(FIELDS)},{rng.choice(FIELDS)},{index}"
        for index in range(count)
    ]


def read(spark, folder, split_bytes="128m"):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        return DataFolder(spark, str(folder.parent)).as_stored("hourly_archive")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "my data/hourly_archive.csv").mkdir(parents=True)
    return tmp_path / "my data/hourly_archive.csv"


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\r"])
def test_split_read_preserves_rows_types_and_sites(spark, folder, line_break):
    multi_split_record = '7,"' + "1,x,y,2\n" * 600 + '",,7'
    lines = [HEADER, *records(500), "", multi_split_record, *records(500, 1)]
    (folder / "df_00.csv").write_text(
        line_break.join(lines), encoding="utf-8-sig", newline=""
    )
    (folder / "df_01.csv").write_text(f"{HEADER}\n0,small,,2.5\n")
    unsplit_df = read(spark, folder)
    split_df = read(spark, folder, 1499)
    assert len(task_sizes(split_df)) > 10 and split_df.dtypes == unsplit_df.dtypes
    assert_rows_equal(split_df, unsplit_df)
    assert unsplit_df.count() == 1002


@pytest.mark.parametrize(
    ("header", "line", "error"),
    [
        ("house,ap_total,ap_tv", "00,1", "MALFORMED"),
        ("house,ap_total,ap_tv", "00,1,2,3", "MALFORMED"),
        ("house,ap_total,ap_tv", "00,warm,2", "is no double: warm"),
        ("house,ap_tv,ap_total", "00,1,2", "CSV header does not conform"),
    ],
)
def test_split_read_validates_records_and_headers(spark, folder, header, line, error):
    (folder / "a.csv").write_text("house,ap_total,ap_tv\n" + "00,1,2\n" * 900)
    (folder / "b.csv").write_text(f"{header}\n" + "00,1,2\n" * 500 + f"{line}\n")
    with pytest.raises(Exception, match=error):
        read(spark, folder, 1000).select("ap_total").collect()


def test_compressed_file_is_not_split(spark, folder):
    (folder / "a.csv.gz").write_bytes(
        gzip.compress("\n".join([f"house{HEADER}", *records(3000)]).encode())
    )
    assert task_sizes(read(spark, folder, 1000)) == [3000]
