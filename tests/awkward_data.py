"""Small input tables with many edge cases. All data, including the malformed text, is synthetic.

Values are sampled from short lists of boundary values, so ties and exact threshold matches are common.
"""

from collections.abc import Iterator
from dataclasses import astuple
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import (
    append_parquet_file,
    make_observation,
    page,
    sample,
    make_html_table,
)
from wattloom.channels import CHANNELS
from wattloom.operators.pages import TABLE_CLASS
from wattloom.schemas import (
    CHANNEL_CATALOG,
    HOURLY_ARCHIVE,
    INT,
    NUMERIC_COLUMNS,
    PAGE_HEADERS,
)

STATIONS = {
    "00": "S1",
    "0": "S1",
    "": "S1",
    "a=b %41[x]": "S2",
    "07": None,
    "idle": "S3",
}

# DST transition dates for New York, Berlin and Sydney, plus dates around the late load.
_SAMPLE_DATES = [
    datetime(2024, 3, 10),
    datetime(2024, 3, 31),
    *(datetime(2024, 4, day) for day in (1, 3, 4, 7)),
]

_FILE_NAMES = [
    "00_total",
    "00_total.1",
    "01_TV",
    "11_tv",
    "05_kimchi-fridge",
    "09_air_cleaner",
    "12_",
    "recovered",
]
_POWER_VALUES = [
    None,
    float("nan"),
    -20.0,
    0.0,
    5.0,
    15.0,
    15.25,
    50.0,
    120.5,
    120.5,
    4000.0,
]
_STEPS_MS = [
    0,
    1,
    900_000,
    1_800_000,
    1_800_000,
    1_800_001,
    3_600_000,
    3_600_000,
    3_600_001,
    10_800_000,
]
_WEATHER_CELL_VALUES = [
    "41 F",
    "-4 F",
    "3.5 mph",
    "-0.5",
    "1,016.4 hPa",
    ".5",
    "29.",
    "1e3",
    "+7",
    "calm",
    "--",
    "99999999999",
    "٣",
]
_CATEGORIES = [
    "Fair",
    "fair",
    " Fair ",
    'Fog, "dense"',
    "황사",
    "a\\b",
    "#1",
    "two\nlines",
]
_INVALID_TIME_STRINGS = [
    "13:00 PM",
    "0:30 AM",
    "1:60 PM",
    " 1:00 PM",
    "1:00 PM\n",
    "1:0 PM",
    "1:00PM",
    "noon",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return shuffled rows for every input table, keyed by table name."""
    rng = Random(seed)
    samples = list(_generate_samples(rng))
    tables = {
        "meter_samples": samples,
        "meter_files": list(_generate_file_listing(samples)),
        "houses": [
            {"house": house, "station": station} for house, station in STATIONS.items()
        ],
        "channel_catalog": [
            dict(zip(CHANNEL_CATALOG.names, astuple(channel))) for channel in CHANNELS
        ],
        "weather_pages": list(_generate_pages(rng)),
        "weather_raw": list(_generate_raw_weather(rng)),
        "weather_csv": list(_generate_weather_lines()),
        "hourly_archive": list(_generate_archive(rng)),
        "hourly_patches": list(_generate_patches(rng)),
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Write the tables from ``generate_edge_case_tables`` to ``data_dir`` as Parquet."""
    for name, records in generate_edge_case_tables(seed).items():
        append_parquet_file(data_dir, name, records)


def _generate_samples(rng: Random) -> Iterator[dict]:
    for house in ("00", "0", "", "a=b %41[x]", "07", "unlisted"):
        for channel in (
            _FILE_NAMES
            if house == "00"
            else ["01_TV"] if house == "07" else ["00_total"]
        ):
            for day in _SAMPLE_DATES if house == "00" else _SAMPLE_DATES[1:]:
                ts, power = day, 15.0
                while ts < day + timedelta(hours=25):
                    power = power if rng.random() < 0.6 else rng.choice(_POWER_VALUES)
                    arrived_at = ts.replace(
                        minute=0, second=0, microsecond=0
                    ) + timedelta(hours=rng.choice([1, 24, 49, 49.001, 200]))
                    row = sample(
                        ts,
                        power,
                        channel,
                        house=house,
                        date_key=f"{day:%Y%m%d}",
                        arrived_at=arrived_at,
                    )
                    row["reactive_power"] = rng.choice(_POWER_VALUES)
                    yield from [row] * rng.choice([1, 1, 1, 2])
                    ts += timedelta(milliseconds=rng.choice(_STEPS_MS))
    yield sample(_SAMPLE_DATES[1], timestamp_ms=None)
    yield sample(_SAMPLE_DATES[1], house="untimed", timestamp_ms=None)
    yield sample(_SAMPLE_DATES[1], date_key="old")
    yield from (
        sample(_SAMPLE_DATES[1], file_name=name)
        for name in ("03_nodot", "a.b_c", "a.b_c.d", "103_x.y")
    )


def _generate_file_listing(samples: list[dict]) -> Iterator[dict]:
    paths = sorted(
        {f"{row['house']}/{row['date_key']}/{row['file_name']}" for row in samples}
    )[2:]
    paths += [
        ".DS_Store",
        "00/.DS_Store",
        "00/20240402/.DS_Store",
        "00/20240405/old/01_TV.parquet.gzip",
    ]
    paths += [
        "00/20240230/a",
        "00/2024041/a",
        "00/20240406",
        "00/20240401/메모.txt",
        "00/20240401/Z.parquet.gzip",
    ]
    return (
        {"file_path": path, "size_bytes": len(path), "modified_at": _SAMPLE_DATES[0]}
        for path in paths
    )


def _generate_raw_weather(rng: Random) -> Iterator[dict]:
    for station in ("S1", "S2"):
        for day, count in zip(
            _SAMPLE_DATES, rng.sample([1, 23, 23, 24, 25, 60], len(_SAMPLE_DATES))
        ):
            for seq in range(count):
                ts = day + timedelta(
                    hours=rng.randrange(24), minutes=rng.choice([0, 0, 0, 30, 53])
                )
                cells = {
                    name: rng.choice([*_WEATHER_CELL_VALUES, "", "N/A", None])
                    for name in list(PAGE_HEADERS.values())[1:]
                }
                cells["condition_text"] = rng.choice([*_CATEGORIES, "", None])
                yield from [make_observation(ts, seq, station=station, **cells)] * (
                    40 if (count, seq) == (60, 7) else 1
                )
    yield from [
        make_observation(_SAMPLE_DATES[0].replace(day=12, hour=2), 0, clock="02:00 am")
    ] * 2
    yield from (
        make_observation(_SAMPLE_DATES[0], 100 + seq, clock=time_str)
        for seq, time_str in enumerate(_INVALID_TIME_STRINGS)
    )
    yield from (
        make_observation(_SAMPLE_DATES[0], 0, date_key=key)
        for key in ("20240230", "2024031", "2024-03-10", "")
    )


def _generate_pages(rng: Random) -> Iterator[dict]:
    def generate_table(table_class: str = TABLE_CLASS) -> str:
        headers = ["Time", *rng.sample([*list(PAGE_HEADERS)[1:], "Precip."], 7)]
        rng.shuffle(headers)
        cell_values = [
            *_WEATHER_CELL_VALUES,
            "<span>41</span>&nbsp;<b>&deg;F</b><!-- <td> -->",
            " Rain\n &amp;amp; Mist ",
        ] * 3
        body = []
        for _ in range(rng.choice([0, 5, 45])):
            time_str = f"{rng.randint(1, 13)}:{rng.choice(['00', '00', '20', '40'])} {rng.choice(['AM', 'pm'])}"
            row = [
                (
                    time_str
                    if header == "Time"
                    else rng.choice([*cell_values, "", "&lt;NA&gt;"])
                )
                for header in headers
            ]
            body.append(row[: rng.choice([0, 3, *[8] * 20])])
        return make_html_table(body, headers, table_class)

    for page_id in rng.sample(range(1000), 36):
        markup = generate_table("mat-table") + generate_table() + generate_table()
        html = rng.choice(
            [
                markup,
                markup,
                markup,
                markup,
                generate_table()[:-9],
                generate_table(f"{TABLE_CLASS} other"),
                None,
            ]
        )
        station = rng.choice(["S1", "S2"])
        day = rng.choice([*_SAMPLE_DATES, datetime(2024, 4, 2)])
        yield page(
            page_id,
            html,
            station=station,
            date_key=f"{day:%Y%m%d}",
            fetched_at=rng.choice(_SAMPLE_DATES[-2:]),
        )


def _generate_weather_lines() -> Iterator[dict]:
    lines = [
        ",Datetime,hour",
        None,
        "",
        " ",
        "0,2024-03-10 02:00:00,2,-4,+3,50.0,Fair,NW,7,0,30.1",
        'x,2024-03-10T02:30:00,,,,,"Fog, ""dense""","",,,',
        '"1","2024-03-10 03:00:00","3",1,2,3, Fair ,a\\b,7,0,29.',
        "2,2024-03-10 03:00:00,3,1,2,3,Fair,NW,3.5,0,30",
        "3,2024-03-10 03:00:00,3,warm,2,3,Fair,NW,7,0,30",
        "4,2024-03-10 03:00:00,3,1,2,3,Fair,NW,7,99999999999,30",
        "5,2024-03-10 03:00:00,3,1,2,3,Fair,NW,7,0,30d",
        "6,2024-02-30 03:00:00,3,1,2,3,Fair,NW,7,0,30",
        "7,2024-03-10,3,1,2,3,Fair,NW,7,0,30",
        "8,,3,1,2,3,Fair,NW,7,0,30",
        "9,2024-03-10 03:00:00,3,1,2,3,Fair,NW,7,0",
        "10,2024-03-10 03:00:00,3,1,2,3,Fair,NW,7,0,30,",
    ]
    return (
        {"station": "S1", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines * 2)
    )


def _generate_archive(rng: Random) -> Iterator[dict]:
    for house in STATIONS:
        missing_columns = rng.sample(NUMERIC_COLUMNS[1:], 3) + (
            ["ap_total"] if house == "idle" else []
        )
        for day in range(14 if house != "07" else 3):
            hours = rng.choice(
                [range(24)] * 6 + [range(0), range(20, 24), range(0, 24, 2)]
            )
            null_rates = {
                name: 1 if name in missing_columns else rng.choice([0, 0, 0.2, 1])
                for name in NUMERIC_COLUMNS
            }
            for hour in hours:
                row = {
                    "house": house,
                    "ts": datetime(2024, 3, 10, hour) - timedelta(days=day),
                }
                row["condition_cat"] = rng.choice([*_CATEGORIES[day > 6 :], "", None])
                for name, null_rate in null_rates.items():
                    is_integer = HOURLY_ARCHIVE[name].dataType == INT
                    value = (
                        rng.randrange(-5, 90)
                        if is_integer
                        else rng.choice(_POWER_VALUES[2:]) + hour % 3
                    )
                    row[name] = (
                        value
                        if rng.random() >= null_rate
                        else None if is_integer else rng.choice(_POWER_VALUES[:2])
                    )
                yield from [row] * rng.choice([1, 1, 1, 3])


def _generate_patches(rng: Random) -> Iterator[dict]:
    for patch_id in range(120):
        yield {
            "patch_id": patch_id,
            "house": rng.choice(["00", "0", "unlisted"]),
            "ts": datetime(2024, 3, 10, 22)
            - timedelta(minutes=rng.choice([0, 30, 120, 1440])),
            "column_name": rng.choice(
                ["ap_total", "ap_total", "rp_tv", "AP_TOTAL", "temp_int"]
            ),
            "new_value": rng.choice(_POWER_VALUES),
            "issued_at": rng.choice(_SAMPLE_DATES[:2]),
        }
