"""DuckDB reference SQL for the feature queries."""

from collections.abc import Callable, Sequence

from wattloom.channels import APPLIANCES, CHANNELS, Channel
from wattloom.queries.common_sql import HOURS, READINGS, cells, pivot_wide
from wattloom.queries.features import OWN_CHANNELS
from wattloom.queries.gaps_sql import adjacent_day, nearest_day
from wattloom.queries.meters_sql import align_channels
from wattloom.queries.weather_sql import (
    CURRENT_OBSERVATIONS,
    classic_weather,
    corrected_weather,
)
from wattloom.schemas import (
    HOURLY_ARCHIVE,
    NUMERIC_COLUMNS,
    POWER_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_MEASURES,
)

_CALENDAR = "ts::DATE AS date, month(ts) AS month, day(ts) AS day, hour(ts) AS hour"
_ROW_NO = "row_number() OVER (PARTITION BY house ORDER BY ts) - 1 AS row_no"
_WEATHER_BY_HOUR = (
    f"(SELECT * REPLACE (date_trunc('hour', ts) AS ts) FROM {corrected_weather()})"
)


def _flag_columns(channels: Sequence[Channel] = CHANNELS) -> str:
    return ", ".join(
        f"coalesce({c.active} > 15, false)::INT AS {c.flag}" for c in channels if c.flag
    )


def _build_features(
    hourly_sql: str,
    fill_fn: Callable[[str], str],
    channels: Sequence[Channel] = CHANNELS,
) -> str:
    power_columns = [
        name for channel in channels for name in (channel.active, channel.reactive)
    ]
    numeric_columns = (*power_columns, *WEATHER_MEASURES)
    return f"""(
        WITH unfilled AS {hourly_sql}
        SELECT house, ts, {", ".join([*power_columns, *WEATHER_COLUMNS])}, {_CALENDAR}, {_flag_columns(channels)}
        FROM {pivot_wide(fill_fn(cells("unfilled", numeric_columns)), "filled", numeric_columns)}
        JOIN (SELECT house, ts, condition_cat, wind_direction_cat FROM unfilled) USING (house, ts)
    )"""


def _with_weather(
    weather_sql: str,
    readings_sql: str = READINGS,
    channels: Sequence[Channel] = CHANNELS,
) -> str:
    return f"""(
        FROM {align_channels(readings_sql, channels)} LEFT JOIN houses USING (house) LEFT JOIN {weather_sql} USING (station, ts)
    )"""


def classic_features(
    weather_sql: str,
    readings_sql: str = READINGS,
    channels: Sequence[Channel] = CHANNELS,
) -> str:
    """Return SQL that builds the feature table from readings and cleaned weather using the classic rules."""
    deduplicated_sql = f"(FROM {weather_sql} QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY seq) = 1)"
    return _build_features(
        _with_weather(deduplicated_sql, readings_sql, channels), adjacent_day, channels
    )


def _one_hot(column: str) -> str:
    return f"""(
        SELECT coalesce(list((category IS NOT DISTINCT FROM h.{column})::INT ORDER BY category), [])
        FROM (SELECT DISTINCT {column} AS category FROM hourly_archive
              WHERE ts < DATE '2024-03-04' AND {column} IS NOT NULL)
    )"""


HOURLY_FEATURES = f"FROM {classic_features(classic_weather())}"

HOURLY_FEATURES_CORRECTED = (
    f"FROM {_build_features(_with_weather(_WEATHER_BY_HOUR), nearest_day)}"
)

FEATURES_OWN_CHANNELS = (
    f"FROM {classic_features(classic_weather(), channels=OWN_CHANNELS)}"
)

EXTEND_ARCHIVE = f"""
    SELECT house, ts, {", ".join(f"coalesce(n.{name}, o.{name}) AS {name}" for name in HOURLY_ARCHIVE.names[2:])},
           CASE WHEN is_new IS NULL THEN 'archived' WHEN is_old IS NULL THEN 'new' ELSE 'both' END AS origin
    FROM (SELECT *, true AS is_old FROM {HOURS}) o
    FULL JOIN (SELECT *, true AS is_new FROM {_with_weather(_WEATHER_BY_HOUR)}) n USING (house, ts)
"""

FULL_REBUILD = f"FROM {classic_features(classic_weather(CURRENT_OBSERVATIONS))}"

REFRESH_FEATURES = f"FROM {_build_features(HOURS, adjacent_day)}"

_ROW_CHANGED = " OR ".join(
    f"coalesce(abs(n.{name} - o.{name}) > 0.000001, n.{name} IS DISTINCT FROM o.{name})"
    for name in (*NUMERIC_COLUMNS, *(channel.flag for channel in APPLIANCES))
)
_ON_TIME_READINGS = f"(FROM {READINGS} WHERE arrived_at < TIMESTAMP '2024-04-05')"

UPDATE_FEATURES = f"""
    SELECT n.*, CASE WHEN o.house IS NULL THEN 'inserted' WHEN {_ROW_CHANGED} THEN 'updated'
                     ELSE 'unchanged' END AS action
    FROM {classic_features(classic_weather())} n
    LEFT JOIN {classic_features(classic_weather(), _ON_TIME_READINGS)} o ON o.house = n.house AND o.ts = n.ts
"""

JOIN_WEATHER = f"""
    SELECT house, ts, ap_total, station, seq, {", ".join(WEATHER_COLUMNS)} FROM {_with_weather(classic_weather())}
"""

JOIN_WEATHER_ASOF = f"""
    WITH r AS (SELECT *, row_number() OVER () AS reading FROM {READINGS} LEFT JOIN houses USING (house)
               WHERE appliance = 'total')
    SELECT house, r.ts, active_power, r.station, w.ts AS observed_at, temp_int, humidity_int, condition_cat
    FROM r LEFT JOIN {corrected_weather()} w
           ON w.station = r.station AND w.ts BETWEEN r.ts - INTERVAL 3 HOUR AND r.ts
    QUALIFY row_number() OVER (PARTITION BY reading ORDER BY w.ts DESC) = 1
"""

CALENDAR_FEATURES = f"SELECT house, ts, ap_total, {_CALENDAR} FROM {HOURS}"

ON_OFF_FLAGS = f"SELECT house, ts, {_flag_columns()} FROM {HOURS}"

ONE_HOT_ENCODE = f"""
    SELECT house, ts, {_one_hot("condition_cat")} AS condition_vec,
           {_one_hot("wind_direction_cat")} AS wind_direction_vec
    FROM {HOURS} h
"""

SPARSE_TRAINING_MATRIX = f"""
    WITH inputs AS MATERIALIZED (
        SELECT h.house, h.ts, (h.ts < DATE '2024-03-04')::INT AS is_training, h.ap_total AS target,
               [d.ap_total, w.ap_total, {", ".join(f"h.{name}" for name in WEATHER_MEASURES)}] AS numbers,
               [[isodow(h.ts)::VARCHAR], [h.condition_cat], [h.wind_direction_cat],
                [h.house, strftime(h.ts, '%H')]] AS labels
        FROM {HOURS} h LEFT JOIN {HOURS} d ON d.house = h.house AND d.ts = h.ts - INTERVAL 24 HOUR
        LEFT JOIN {HOURS} w ON w.house = h.house AND w.ts = h.ts - INTERVAL 168 HOUR
    ), labelled AS (
        SELECT house, ts, is_training, unnest(labels) AS label, generate_subscripts(labels, 1) AS block FROM inputs
    ), dictionary AS MATERIALIZED (
        SELECT block, label, 7 + row_number() OVER (ORDER BY block, label) AS place
        FROM labelled WHERE is_training = 1 AND label[1] IS NOT NULL GROUP BY block, label
    ), stored AS (
        SELECT house, ts, list(place::INT ORDER BY place) AS indices, list(entry ORDER BY place) AS entries
        FROM (SELECT house, ts, generate_subscripts(numbers, 1) - 1 AS place, unnest(numbers) AS entry FROM inputs
              UNION ALL SELECT house, ts, place, 1 FROM labelled JOIN dictionary USING (block, label))
        WHERE entry <> 0 GROUP BY house, ts)
    SELECT house, ts, is_training, target, (SELECT 8 + count(*) FROM dictionary)::INT AS width,
           coalesce(indices, []) AS indices, coalesce(entries, []) AS entries
    FROM inputs LEFT JOIN stored USING (house, ts)
"""

PATCH_BY_KEY = f"""
    WITH patched AS (
        SELECT house, ts, column_name, patch_id, if(patch_id IS NULL, v, if(isnan(new_value), NULL, new_value)) AS v
        FROM {cells(HOURS, POWER_COLUMNS)} LEFT JOIN hourly_patches USING (house, ts, column_name)
        QUALIFY row_number() OVER (PARTITION BY house, ts, column_name ORDER BY issued_at DESC, patch_id DESC) = 1)
    FROM {pivot_wide("patched", "v", POWER_COLUMNS)}
    JOIN (SELECT house, ts, count(patch_id) AS patched FROM patched GROUP BY ALL) USING (house, ts)
"""

SORT_BY_TIME = f"SELECT {_ROW_NO}, house, ts, ap_total FROM {HOURS}"

EXPORT_HOUSE_CSV = f"""
    SELECT {_ROW_NO}, * REPLACE (nullif(condition_cat, '') AS condition_cat,
                                 nullif(wind_direction_cat, '') AS wind_direction_cat)
    FROM {HOURS}
"""

WRITE_CSV_TABLE = "FROM weather_raw"
