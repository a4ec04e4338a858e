"""Declared schemas of the tables that the jobs read and write.

All timestamps are timezone-naive wall-clock times. House and station IDs are strings to preserve leading zeros.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wattloom.channels import CHANNELS, TOTAL, Channel

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when schema validation fails, such as on a missing column or a type mismatch."""


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types, in schema order."""
    return {field.name: field.dataType for field in schema}


def require_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` unless ``actual`` has every column in ``expected`` with a matching type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")


# Maps the headers of a weather page's observation table to raw column names.
PAGE_HEADERS = {
    "Time": "clock",
    "Temperature": "temperature",
    "Dew Point": "dew_point",
    "Humidity": "humidity",
    "Wind": "wind",
    "Wind Speed": "wind_speed",
    "Wind Gust": "wind_gust",
    "Pressure": "pressure",
    "Condition": "condition_text",
}

_WEATHER_TYPES = {
    "temp_int": INT,
    "dew_point_int": INT,
    "humidity_int": INT,
    "condition_cat": TEXT,
    "wind_direction_cat": TEXT,
    "wind_speed_int": INT,
    "wind_gust_int": INT,
    "pressure_float": DOUBLE,
}

RAW_CELLS = tuple(PAGE_HEADERS.values())
WEATHER_COLUMNS = tuple(_WEATHER_TYPES)
WEATHER_MEASURES = tuple(
    name for name, data_type in _WEATHER_TYPES.items() if data_type != TEXT
)
WEATHER_CATEGORIES = tuple(
    name for name, data_type in _WEATHER_TYPES.items() if data_type == TEXT
)
ACTIVE_COLUMNS = tuple(channel.active for channel in CHANNELS)
POWER_COLUMNS = tuple(
    name for channel in CHANNELS for name in (channel.active, channel.reactive)
)
NUMERIC_COLUMNS = (*POWER_COLUMNS, *WEATHER_MEASURES)

METER_FILE = struct(timestamp=LONG, active_power=DOUBLE, reactive_power=DOUBLE)
METER_SAMPLES = struct(
    house=TEXT,
    date_key=TEXT,
    file_name=TEXT,
    timestamp_ms=LONG,
    active_power=DOUBLE,
    reactive_power=DOUBLE,
    arrived_at=TIME,
)
METER_FILES = struct(file_path=TEXT, size_bytes=LONG, modified_at=TIME)
STAGED_READINGS = struct(
    house=TEXT,
    date_key=TEXT,
    appliance=TEXT,
    ts=TIME,
    timestamp_ms=LONG,
    active_power=DOUBLE,
    reactive_power=DOUBLE,
    arrived_at=TIME,
)
STAGED_SAMPLES = struct(
    **get_column_types(STAGED_READINGS), file_name=TEXT, reason=TEXT
)
HOUSES = struct(house=TEXT, station=TEXT)
CHANNEL_CATALOG = struct(
    appliance=TEXT, ap_column=TEXT, rp_column=TEXT, flag_column=TEXT
)

WEATHER_PAGES = struct(
    page_id=LONG, station=TEXT, date_key=TEXT, fetched_at=TIME, html=TEXT
)
WEATHER_RAW = struct(
    station=TEXT, seq=LONG, date_key=TEXT, **dict.fromkeys(RAW_CELLS, TEXT)
)
WEATHER_LINES = struct(station=TEXT, line_no=LONG, line_text=TEXT)
WEATHER_RECORD = struct(ts=TIME, hour=INT, **_WEATHER_TYPES)
CLEAN_WEATHER = struct(station=TEXT, seq=LONG, **get_column_types(WEATHER_RECORD))

HOURLY_ARCHIVE = struct(
    house=TEXT, ts=TIME, **dict.fromkeys(POWER_COLUMNS, DOUBLE), **_WEATHER_TYPES
)
HOURLY_PATCHES = struct(
    patch_id=LONG,
    house=TEXT,
    ts=TIME,
    column_name=TEXT,
    new_value=DOUBLE,
    issued_at=TIME,
)
CALENDAR = struct(date=DATE, month=INT, day=INT, hour=INT)


def feature_schema(channels: Sequence[Channel]) -> StructType:
    """Build the feature table schema for a channel map, which must include ``total`` and use unique column names."""
    if all(channel.appliance != TOTAL.appliance for channel in channels):
        raise SchemaError(
            f"A channel map needs the channel {TOTAL.appliance}, whose span the table covers."
        )
    columns = [
        ("house", TEXT),
        ("ts", TIME),
        *(
            (name, DOUBLE)
            for channel in channels
            for name in (channel.active, channel.reactive)
        ),
        *_WEATHER_TYPES.items(),
        *get_column_types(CALENDAR).items(),
        *((channel.flag, INT) for channel in channels if channel.flag),
    ]
    # Spark column names are case-insensitive, and the jobs reserve "station" and underscore-prefixed names.
    names = ["station", *(name.lower() for name, _ in columns)]
    invalid_names = sorted(
        {name for name in names if names.count(name) > 1 or name[:1] in ("", "_")}
    )
    if invalid_names:
        raise SchemaError(
            f"A channel map cannot use these column names: {invalid_names}"
        )
    return struct(**dict(columns))


HOURLY_FEATURES = feature_schema(CHANNELS)

INPUT_TABLES = {
    "meter_samples": METER_SAMPLES,
    "meter_files": METER_FILES,
    "houses": HOUSES,
    "channel_catalog": CHANNEL_CATALOG,
    "weather_pages": WEATHER_PAGES,
    "weather_raw": WEATHER_RAW,
    "weather_csv": WEATHER_LINES,
    "hourly_archive": HOURLY_ARCHIVE,
    "hourly_patches": HOURLY_PATCHES,
}
