"""Saved clean-weather CSV files, held as one table row per line so that bad lines can be set aside."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import evaluate_once
from wattloom.functions.numbers import strict_decimal, strict_integer
from wattloom.functions.times import parse_iso_time
from wattloom.schemas import DOUBLE, INT, TEXT, TIME, WEATHER_RECORD, struct

_HEADER_PREFIX = ",Datetime"
_RAW_RECORD_SCHEMA = struct(
    row_no=TEXT, **dict.fromkeys(WEATHER_RECORD.names, TEXT), malformed=TEXT
)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
_PARSERS = {TIME: parse_iso_time, INT: strict_integer, DOUBLE: strict_decimal}


def split_record_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` struct of strings, skipping headers and blank lines."""
    text = F.col("line_text")
    records = lines.filter((text != "") & ~text.startswith(_HEADER_PREFIX))
    return records.withColumn(
        "fields",
        evaluate_once(
            F.from_csv(text, _RAW_RECORD_SCHEMA.simpleString(), _CSV_OPTIONS)
        ),
    )


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Return the valid records as typed columns, with their ``station`` and ``line_no``."""
    return (
        _parse_records(lines)
        .filter(F.col("reason").isNull())
        .select("station", "line_no", *WEATHER_RECORD.names)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with a rejection ``reason``. Headers and blank lines are skipped."""
    return (
        _parse_records(lines)
        .filter(F.col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    fields = F.col("fields")
    typed_columns: dict[str, Column] = {}
    reason = F.when(fields["malformed"].isNotNull(), "wrong number of fields")
    reason = reason.when(fields["ts"].isNull(), "invalid ts")
    for field in WEATHER_RECORD:
        raw_value = fields[field.name]
        parser = _PARSERS.get(field.dataType)
        typed_columns[field.name] = parser(raw_value) if parser else raw_value
        if parser:
            reason = reason.when(
                raw_value.isNotNull() & F.col(field.name).isNull(),
                f"invalid {field.name}",
            )
    return (
        split_record_fields(lines)
        .withColumns(typed_columns)
        .withColumn("reason", reason)
    )
