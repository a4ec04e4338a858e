"""DuckDB reference SQL for the final output of the streaming queries, computed as one batch over all input."""

from wattloom.queries.common_sql import READINGS, TIMED_SAMPLES
from wattloom.queries.coverage_sql import CLASSIFIED_OBSERVATIONS
from wattloom.queries.forecasts_sql import HOUR_MEANS, TEST_LOADS
from wattloom.queries.usage_sql import POWERED_READINGS
from wattloom.queries.weather_sql import CURRENT_OBSERVATIONS, corrected_weather

STREAM_STAGE_READINGS = f"""
    SELECT house, date_key, appliance, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
           sum(active_power) AS power_sum
    FROM {READINGS} GROUP BY ALL
"""

STREAM_HOURLY_POWER = f"""
    SELECT *, if(appliance = 'total', NULL, coalesce(active_power > 15, false)::INT) AS is_on
    FROM (SELECT house, appliance, date_trunc('hour', ts) AS ts, count(*) AS readings,
                 avg(active_power) AS active_power, avg(reactive_power) AS reactive_power
          FROM {READINGS} GROUP BY ALL)
"""

STREAM_LATE_SAMPLES = f"""
    SELECT house, date_trunc('hour', ts) AS ts, count(*) FILTER (in_time) AS timely,
           count(*) FILTER (NOT in_time) AS late, avg(active_power) FILTER (in_time) AS active_power
    FROM (SELECT *, arrived_at <= date_trunc('hour', ts) + INTERVAL 49 HOUR AS in_time FROM {READINGS})
    WHERE appliance = 'total' GROUP BY ALL
"""

STREAM_LATEST_SAMPLES = f"""
    SELECT DISTINCT ON (house, appliance, ts) house, appliance, ts, active_power, reactive_power, arrived_at
    FROM {READINGS} ORDER BY arrived_at DESC, active_power DESC NULLS LAST, reactive_power DESC NULLS LAST
"""

STREAM_ROLLING_DEMAND = f"""
    SELECT house, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start, count(*) AS readings,
           avg(active_power) AS mean_w, max(active_power) AS peak_w
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {POWERED_READINGS} WHERE appliance = 'total')
    GROUP BY ALL
"""

STREAM_APPLIANCE_SWITCHES = f"""
    SELECT house, appliance, ts, lag(ts) OVER w AS previous_ts, is_on
    FROM (SELECT house, appliance, ts, bool_or(active_power > 15)::INT AS is_on FROM {POWERED_READINGS}
          WHERE appliance <> 'total' GROUP BY ALL)
    WINDOW w AS (PARTITION BY house, appliance ORDER BY ts) QUALIFY is_on <> lag(is_on) OVER w
"""

STREAM_METER_SESSIONS = f"""
    WITH marked AS (SELECT house, ts, ts > lag(ts) OVER (PARTITION BY house ORDER BY ts) + INTERVAL 1 HOUR AS starts
                    FROM {TIMED_SAMPLES}),
    numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY house ORDER BY ts) AS session FROM marked)
    SELECT house, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples FROM numbered GROUP BY house, session
"""

STREAM_CLEAN_WEATHER = (
    f"FROM {corrected_weather(CURRENT_OBSERVATIONS, 'station, page_id')}"
)

STREAM_WEATHER_COVERAGE = f"""
    SELECT * EXCLUDE (hours), [h::INT FOR h IN range(24) IF NOT list_contains(hours, h)] AS missing_hours
    FROM (SELECT station, date, count(*) AS observations, day_class, list(hour) AS hours
          FROM {CLASSIFIED_OBSERVATIONS} GROUP BY ALL)
"""

STREAM_POWER_WITH_WEATHER = f"""
    SELECT house, p.ts, active_power AS ap_total, h.station, w.ts AS observed_at,
           temp_int, humidity_int, condition_cat
    FROM ({STREAM_HOURLY_POWER}) p LEFT JOIN houses h USING (house)
    LEFT JOIN {corrected_weather()} w ON w.station = h.station AND date_trunc('hour', w.ts) = p.ts
    WHERE appliance = 'total'
"""

STREAM_FORECAST_ERRORS = f"""
    SELECT house, ts::DATE AS date, count(*) AS scored, sum(ap_total) / 1000 AS actual_kwh,
           sum(predicted) / 1000 AS predicted_kwh, avg(abs(ap_total - predicted)) AS mae
    FROM {TEST_LOADS} JOIN {HOUR_MEANS} USING (house, hour) GROUP BY ALL
"""
