"""DuckDB reference SQL for the weather coverage queries."""

from wattloom.queries.common_sql import observations
from wattloom.queries.weather_sql import CELL_COLUMNS, PAGE_OBSERVATIONS

CLASSIFIED_OBSERVATIONS = f"""(
    SELECT *, CASE sign(count(*) OVER (PARTITION BY station, date) - 24)
                   WHEN -1 THEN 'short' WHEN 0 THEN 'exact' ELSE 'over' END AS day_class
    FROM {observations()}
)"""

DISTINCT_DAYS = f"SELECT DISTINCT station, date FROM {observations()}"

FIRST_TIME_PER_DAY = (
    f"SELECT station, date, min(ts) AS first_ts FROM {observations()} GROUP BY ALL"
)

COUNT_PER_DAY = f"""
    SELECT station, date, count(*) AS observations, day_class, count(DISTINCT hour) AS hours_covered,
           count(*) FILTER (minute(ts) <> 0) AS off_hour, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {CLASSIFIED_OBSERVATIONS} GROUP BY ALL
"""

COUNT_PER_HOUR = f"""
    SELECT station, date, hour, count(*) AS observations, min(minute(ts)) = 0 AS on_the_hour,
           min(seq) AS kept_seq, first(ts ORDER BY seq) AS kept_ts
    FROM {CLASSIFIED_OBSERVATIONS} WHERE day_class = 'over' GROUP BY station, date, hour
"""

FILTER_DAYS_BY_COUNT = f"""
    SELECT station, date, seq, ts, day_class FROM {CLASSIFIED_OBSERVATIONS} WHERE day_class <> 'exact'
"""

EXPECTED_SLOTS = f"""
    SELECT station, date, unnest(range(min(ts), min(ts) + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS ts, day_class
    FROM {CLASSIFIED_OBSERVATIONS} GROUP BY station, date, day_class
"""

RECONCILE_GRID = f"""
    SELECT station, ts, CASE WHEN bool_and(slot) THEN 'left_only' WHEN bool_or(slot) THEN 'both'
                             ELSE 'right_only' END AS side,
           count(*) FILTER (NOT slot) AS observations
    FROM (SELECT station, ts, true AS slot FROM ({EXPECTED_SLOTS})
          UNION ALL SELECT station, ts, false FROM {observations()})
    GROUP BY station, ts
"""

MISSING_HOURS = f"""
    SELECT station, date, ts FROM ({EXPECTED_SLOTS}) s
    WHERE day_class = 'over' AND NOT EXISTS (
        FROM {CLASSIFIED_OBSERVATIONS} o
        WHERE o.day_class = 'over' AND o.station = s.station AND o.date = s.ts::DATE AND o.hour = hour(s.ts))
"""

MISSING_TIMESTAMPS = f"""
    SELECT station, date, ts FROM ({EXPECTED_SLOTS}) s
    WHERE day_class = 'short' AND NOT EXISTS (
        FROM {CLASSIFIED_OBSERVATIONS} o WHERE o.day_class = 'short' AND o.station = s.station AND o.ts = s.ts)
"""

WEATHER_GAP_REPORT = f"""
    SELECT *, 'over' AS day_class FROM ({MISSING_HOURS}) UNION ALL SELECT *, 'short' FROM ({MISSING_TIMESTAMPS})
"""

WEATHER_CALENDAR_GAPS = f"""
    WITH o AS {observations()},
    grid AS (SELECT station, unnest(range(min(date), max(date) + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS ts
             FROM o GROUP BY station),
    gaps AS (FROM grid EXCEPT SELECT station, date_trunc('hour', ts) FROM o)
    SELECT g.station, g.ts, count(o.ts) AS day_observations
    FROM gaps g LEFT JOIN o ON o.station = g.station AND o.date = g.ts::DATE GROUP BY ALL
"""

BACKFILL_WEATHER_GAPS = f"""
    SELECT g.station, g.ts, page_id, seq, o.ts AS observed_at, {CELL_COLUMNS}
    FROM (SELECT DISTINCT station, ts FROM ({WEATHER_GAP_REPORT})) g
    LEFT JOIN {observations(PAGE_OBSERVATIONS)} o
           ON o.station = g.station AND o.date = g.ts::DATE AND o.hour = hour(g.ts)
    QUALIFY row_number() OVER (PARTITION BY g.station, g.ts
                               ORDER BY abs(minute(o.ts) - minute(g.ts)), fetched_at DESC, page_id DESC, seq) = 1
"""

WEATHER_CELL_AUDIT = """
    SELECT station, measure, count(*) AS cells, count(*) FILTER (coalesce(cell, '') IN ('', 'N/A')) AS missing,
           count(*) FILTER (cell NOT IN ('', 'N/A') AND NOT regexp_matches(cell, '[0-9]')) AS no_number,
           count(*) FILTER (starts_with(regexp_extract(cell, '-?[0-9]'), '-')) AS negative,
           count(*) FILTER (len(regexp_extract_all(cell, '[0-9]+')) >= 2) AS split_digits
    FROM weather_raw UNPIVOT INCLUDE NULLS (
        cell FOR measure IN (temperature, dew_point, humidity, wind_speed, wind_gust, pressure))
    GROUP BY ALL
"""
