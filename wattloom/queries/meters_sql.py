"""DuckDB reference SQL for the meter queries."""

from collections.abc import Sequence

from wattloom.channels import CHANNELS, Channel
from wattloom.queries.common_sql import APPLIANCE, KEY_DATE, READINGS, TIMED_SAMPLES

_TREE_FILES = """(
    SELECT file_path, size_bytes, parts[1] AS house, parts[2] AS date_key, parts[3] AS file_name
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM meter_files)
    WHERE len(parts) = 3 AND NOT list_contains(parts, '.DS_Store')
)"""


def align_channels(
    readings_sql: str = READINGS, channels: Sequence[Channel] = CHANNELS
) -> str:
    """Return SQL that pivots hourly channel means into columns, aligned to the whole-house channel's grid."""
    mean_exprs = ", ".join(
        f"avg({measure}) FILTER (appliance = '{channel.appliance}') AS {name}"
        for channel in channels
        for measure, name in (
            ("active_power", channel.active),
            ("reactive_power", channel.reactive),
        )
    )
    return f"""(
        WITH r AS (SELECT * REPLACE (date_trunc('hour', ts) AS ts) FROM {readings_sql}),
        grid AS (SELECT house, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
                 FROM r WHERE appliance = 'total' GROUP BY house)
        SELECT house, ts, {mean_exprs} FROM grid LEFT JOIN r USING (house, ts) GROUP BY house, ts
    )"""


SCAN_METER_TREE = f"""
    SELECT house, date_key, split_part(file_name, '_', 1) AS channel, appliance, ts,
           active_power, reactive_power
    FROM {READINGS}
"""

CHANNEL_FROM_PATH = f"""
    SELECT file_path, split_part(file_name, '_', 1) AS channel,
           regexp_extract(file_name, '_([^.]*)[.]', 1) AS channel_name
    FROM {_TREE_FILES} WHERE regexp_matches(file_name, '_.*[.]')
"""

LABEL_READINGS = f"""
    SELECT house, date_key, file_name, {APPLIANCE} AS appliance, timestamp_ms
    FROM meter_samples WHERE appliance IS NOT NULL
"""

EPOCH_TO_LOCAL_TIME = f"SELECT house, file_name, timestamp_ms, ts FROM {TIMED_SAMPLES}"

FILTER_APPLIANCE = f"""
    SELECT house, appliance, ts, active_power, reactive_power FROM {READINGS} WHERE appliance = 'TV'
"""

LIST_PARTITIONS = f"""
    SELECT house, date_key, file_name, {KEY_DATE} AS date,
           dense_rank() OVER (PARTITION BY house ORDER BY date_key) AS day_no,
           row_number() OVER (PARTITION BY house, date_key ORDER BY file_name) AS file_no, size_bytes
    FROM {_TREE_FILES}
"""

RECONCILE_METER_FILES = """
    WITH listed AS (FROM meter_files WHERE regexp_full_match(file_path, '([^/]*/){2}[^/]*[.]parquet[.]gzip')),
    loaded AS (SELECT house || '/' || date_key || '/' || file_name AS file_path, house, timestamp_ms
               FROM meter_samples)
    SELECT file_path,
           CASE WHEN size_bytes IS NULL THEN 'unlisted'
                WHEN count(house) > 0 THEN 'loaded' ELSE 'no_samples' END AS status,
           size_bytes, count(house) AS samples, count(house) - count(timestamp_ms) AS untimed
    FROM listed FULL JOIN loaded USING (file_path) GROUP BY file_path, size_bytes
"""

STAGE_READINGS = f"""
    WITH folders AS (SELECT house, date_key, count(*) AS samples FROM meter_samples GROUP BY ALL)
    SELECT house, date_key, count(ts) AS readings, samples - count(ts) AS rejected,
           count(DISTINCT appliance) AS appliances, min(ts) AS first_ts, max(ts) AS last_ts
    FROM folders LEFT JOIN {READINGS} USING (house, date_key) GROUP BY house, date_key, samples
"""

LOAD_HOUSE = f"""
    SELECT house, date_key, appliance, ts, active_power, reactive_power FROM {READINGS} WHERE house = '00'
"""

RESTAGE_LATE_UPLOADS = f"""
    SELECT house, date_key, count(*) FILTER (NOT late) AS readings_before, count(*) AS readings_after,
           CASE WHEN bool_and(late) THEN 'added' WHEN bool_or(late) THEN 'rewritten' ELSE 'kept' END AS action
    FROM (SELECT *, arrived_at >= TIMESTAMP '2024-04-05' AS late FROM {READINGS}) GROUP BY house, date_key
"""

UPSERT_HOURLY_POWER = f"""
    SELECT house, appliance, date_trunc('hour', ts) AS ts, count(*) AS readings,
           avg(active_power) AS active_power, avg(reactive_power) AS reactive_power,
           count(DISTINCT date_trunc('week', arrived_at)) AS batches
    FROM {READINGS} GROUP BY ALL
"""

RESAMPLE_HOURLY = f"""
    WITH r AS (SELECT * REPLACE (date_trunc('hour', ts) AS ts) FROM {READINGS}),
    grid AS (SELECT house, appliance, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
             FROM r GROUP BY house, appliance)
    SELECT house, appliance, ts, count(timestamp_ms) AS readings,
           avg(active_power) AS active_power, avg(reactive_power) AS reactive_power
    FROM grid LEFT JOIN r USING (house, appliance, ts) GROUP BY ALL
"""

RESAMPLE_BY_ZONE = f"""
    WITH zoned AS (SELECT *, unnest(['Europe/Berlin', 'Australia/Sydney']) AS zone_name
                   FROM {READINGS} WHERE appliance = 'total'),
    r AS (SELECT * REPLACE (
              date_trunc('hour', timezone(zone_name, timezone('UTC', epoch_ms(timestamp_ms)))) AS ts)
          FROM zoned),
    grid AS (SELECT zone_name, house, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
             FROM r GROUP BY zone_name, house)
    SELECT zone_name, house, ts, count(timestamp_ms) AS readings, avg(active_power) AS active_power
    FROM grid LEFT JOIN r USING (zone_name, house, ts) GROUP BY ALL
"""

ALIGN_CHANNELS = f"FROM {align_channels()}"

CHANNEL_INVENTORY = f"""
    WITH r AS {READINGS},
    channels AS (SELECT house, appliance FROM r
                 UNION SELECT house, unnest((SELECT list(appliance) FROM channel_catalog))
                       FROM (SELECT DISTINCT house FROM r))
    SELECT house, appliance,
           CASE WHEN count(ts) = 0 THEN 'absent'
                WHEN ap_column IS NULL THEN 'ignored' ELSE 'used' END AS status,
           ap_column, count(ts) AS readings, count(DISTINCT file_name) AS file_names,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM channels LEFT JOIN channel_catalog USING (appliance) LEFT JOIN r USING (house, appliance)
    GROUP BY house, appliance, ap_column
"""

REPEATED_SAMPLES = f"""
    SELECT house, appliance, ts, count(*) AS copies, count(DISTINCT [active_power, reactive_power]) AS variants,
           min(active_power) AS min_power, max(active_power) AS max_power
    FROM {READINGS} GROUP BY ALL HAVING count(*) >= 2
"""

METER_OUTAGES = f"""
    SELECT house, appliance, last_seen, next_seen, epoch_ms(next_seen) - epoch_ms(last_seen) AS gap_ms,
           date_diff('hour', last_seen, next_seen) - 1 AS empty_hours
    FROM (SELECT house, appliance, ts AS last_seen,
                 lead(ts) OVER (PARTITION BY house, appliance ORDER BY ts) AS next_seen
          FROM {READINGS})
    WHERE gap_ms > 3600000
"""

SHARED_OUTAGES = f"""
    WITH silences AS (
        SELECT station, ts, lead(ts) OVER (PARTITION BY house ORDER BY ts) AS next_ts
        FROM {TIMED_SAMPLES} JOIN houses USING (house) WHERE station IS NOT NULL
        QUALIFY next_ts > ts + INTERVAL 1 HOUR),
    edges AS (SELECT station, ts FROM silences UNION SELECT station, next_ts FROM silences),
    levels AS (
        SELECT e.station, e.ts, count(s.ts) AS silent
        FROM edges e LEFT JOIN silences s ON s.station = e.station AND s.ts <= e.ts AND e.ts < s.next_ts
        GROUP BY ALL),
    numbered AS (
        SELECT *, lead(ts) OVER w AS next_ts, count(*) FILTER (silent < 2) OVER w AS period
        FROM levels WINDOW w AS (PARTITION BY station ORDER BY ts))
    SELECT station, min(ts) AS start_ts, max(next_ts) AS end_ts, max(silent) AS peak_houses
    FROM numbered WHERE silent >= 2 GROUP BY station, period
"""

FROZEN_METERS = f"""
    WITH instants AS (SELECT house, ts, max(active_power) AS active_power FROM {READINGS}
                      WHERE appliance = 'total' AND active_power IS NOT NULL GROUP BY ALL),
    marked AS (
        SELECT *, active_power = lag(active_power) OVER w AND ts <= lag(ts) OVER w + INTERVAL 1 HOUR AS goes_on
        FROM instants WINDOW w AS (PARTITION BY house ORDER BY ts)),
    numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY house ORDER BY ts) AS run FROM marked)
    SELECT house, min(ts) AS start_ts, max(ts) AS end_ts, active_power, count(*) AS instants
    FROM numbered GROUP BY house, run, active_power HAVING end_ts >= start_ts + INTERVAL 2 HOUR
"""
