"""Wall-clock time arithmetic and parsing.

These functions work with timezone-naive timestamps, so results do not depend on the system or session
time zone. ``date_trunc`` and ``try_to_timestamp`` are avoided because they do depend on it.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
EPOCH = date(1970, 1, 1)

# Epoch milliseconds for 0001-01-02 to 9999-12-31, a range that is representable in every time zone.
_EPOCH_MS_RANGE = (-62_135_510_400_000, 253_402_214_400_000)

_DATE_KEY = r"^[0-9]{8}\z"
_TWELVE_HOUR_CLOCK = r"^(0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]\z"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_valid_epoch_ms(epoch_ms: Column) -> Column:
    """Check whether epoch milliseconds are non-null and within the supported date range."""
    return epoch_ms.isNotNull() & epoch_ms.between(*_EPOCH_MS_RANGE)


def to_local_time(epoch_ms: Column, time_zone: str) -> Column:
    """Convert UTC epoch milliseconds to local time in ``time_zone``, preserving millisecond precision.

    ``convert_timezone`` is equivalent and more concise, but repeats the time zone lookup for every row.
    """
    local_ts = F.from_utc_timestamp(F.timestamp_millis(epoch_ms), time_zone)
    return F.timestamp_add(
        "MILLISECOND", F.unix_millis(local_ts), timestamp_ntz_lit(EPOCH)
    )


def start_of_day(ts: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return ts.cast("date").cast("timestamp_ntz")


def add_hours(ts: Column, hours: Column) -> Column:
    """Add wall-clock hours to a timestamp."""
    return F.timestamp_add("HOUR", hours, ts)


def shift_days(ts: Column, days: int) -> Column:
    """Shift a timestamp by ``days``, preserving the time of day."""
    return ts + F.lit(days * DAY)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(start_of_day(ts), F.hour(ts))


def hour_number(ts: Column) -> Column:
    """Return wall-clock hours since the epoch, for window frames and differences in hours."""
    return F.unix_date(ts.cast("date")) * HOURS_PER_DAY + F.hour(ts)


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.lit(MILLISECOND))


def week_start(ts: Column) -> Column:
    """Return the date of the Monday on or before a date or timestamp."""
    return F.trunc(ts.cast("date"), "week")


def month_key(ts: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(ts.cast("date").cast("string"), 1, 7)


def is_weekend(ts: Column) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return F.weekday(ts) >= 5


def parse_date_key(date_key: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` key as a date, or return null if it is invalid."""
    iso_date = F.concat_ws(
        "-", date_key.substr(1, 4), date_key.substr(5, 2), date_key.substr(7, 2)
    )
    return F.when(date_key.rlike(_DATE_KEY), iso_date.try_cast("date"))


def format_date_key(day: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` key."""
    return F.replace(day.cast("string"), F.lit("-"))


def parse_observation_time(date_key: Column, time_str: Column) -> Column:
    """Parse a ``yyyyMMdd`` key and a time such as ``1:00 PM`` as a timestamp, or return null if either is invalid."""
    hour = F.substring_index(time_str, ":", 1).try_cast("int") % 12
    is_pm = F.upper(time_str).endswith("PM").cast("int")
    minute = F.substring(time_str, -5, 2).try_cast("int")
    minute_of_day = (hour + 12 * is_pm) * 60 + minute
    return F.when(
        time_str.rlike(_TWELVE_HOUR_CLOCK),
        F.timestamp_add(
            "MINUTE", minute_of_day, start_of_day(parse_date_key(date_key))
        ),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` separator, or return null if it is invalid."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
