"""DuckDB reference SQL for the usage queries with exact results."""

from wattloom.queries.common_sql import HOURS, LOADS, READINGS, cells
from wattloom.schemas import ACTIVE_COLUMNS, WEATHER_MEASURES

POWERED_READINGS = f"(FROM {READINGS} WHERE active_power IS NOT NULL)"

_APPLIANCE_HOURS = f"""(
    SELECT house, ts, column_name[4:] AS appliance, v FROM {cells(HOURS, ACTIVE_COLUMNS[1:])} WHERE v IS NOT NULL
)"""

DAILY_ENERGY = f"""
    SELECT house, appliance, hour::DATE AS date, count(*) AS known_hours, sum(power) / 1000 AS kwh,
           max(power) AS peak_w, if(appliance = 'total', NULL, count(*) FILTER (power > 15)) AS on_hours
    FROM (SELECT house, appliance, date_trunc('hour', ts) AS hour, avg(active_power) AS power
          FROM {POWERED_READINGS} GROUP BY ALL)
    GROUP BY house, appliance, date
"""

TIME_WEIGHTED_ENERGY = f"""
    WITH instants AS (SELECT house, appliance, ts, avg(active_power) AS power FROM {POWERED_READINGS} GROUP BY ALL),
    spans AS (SELECT *, lead(ts) OVER (PARTITION BY house, appliance ORDER BY ts) AS next_ts
              FROM instants QUALIFY next_ts IS NOT NULL),
    hours AS (SELECT *, unnest([date_trunc('hour', ts), date_trunc('hour', ts) + INTERVAL 1 HOUR]) AS hour FROM spans),
    pieces AS (SELECT *, epoch_ms(least(next_ts, ts + INTERVAL 30 MINUTE, hour + INTERVAL 1 HOUR))
                         - epoch_ms(greatest(ts, hour)) AS ms FROM hours)
    SELECT house, appliance, hour AS ts, sum(ms)::BIGINT AS covered_ms, sum(power * ms) / 3600000 AS watt_hours
    FROM pieces WHERE ms > 0 GROUP BY house, appliance, hour
"""

PEAK_DEMAND = f"""
    SELECT house, strftime(ts, '%Y-%m') AS month,
           row_number() OVER (PARTITION BY house, month ORDER BY demand_w DESC, ts) AS peak_rank,
           ts, demand_w, readings
    FROM (SELECT house, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(active_power) AS demand_w,
                 count(*) AS readings
          FROM {POWERED_READINGS} WHERE appliance = 'total' GROUP BY ALL)
    QUALIFY peak_rank <= 3
"""

POWER_FACTOR = f"""
    SELECT house, appliance, ts::DATE AS date, count(*) AS readings,
           sum(active_power) / sum(sqrt(active_power ** 2 + reactive_power ** 2)) AS power_factor,
           count(*) FILTER (reactive_power < 0) / count(*) AS leading_share
    FROM {READINGS} WHERE active_power > 15 AND reactive_power IS NOT NULL GROUP BY ALL
"""

_TOTALS = "count(DISTINCT house) AS house_count, count(*) AS known_hours, sum(ap_total) / 1000 AS kwh"

ENERGY_ROLLUP = f"""
    WITH h AS (SELECT *, strftime(ts, '%Y-%m') AS month FROM {LOADS} LEFT JOIN houses USING (house))
    SELECT 'house' AS level, station, house, month, {_TOTALS} FROM h GROUP BY station, house, month
    UNION ALL SELECT 'station', station, NULL, month, {_TOTALS} FROM h GROUP BY station, month
    UNION ALL SELECT 'month', NULL, NULL, month, {_TOTALS} FROM h GROUP BY month
    UNION ALL SELECT 'all', NULL, NULL, NULL, {_TOTALS} FROM h HAVING count(*) > 0
"""

STATION_PEAK_LOAD = f"""
    WITH h AS (SELECT *, ts::DATE AS date FROM {LOADS} JOIN houses USING (house) WHERE station IS NOT NULL),
    own AS (SELECT station, date, sum(peak) AS own_peaks_w
            FROM (SELECT station, date, house, max(ap_total) AS peak FROM h GROUP BY ALL) GROUP BY ALL),
    combined AS (SELECT station, date, ts AS peak_ts, sum(ap_total) AS peak_w, count(*) AS houses_at_peak
                 FROM h GROUP BY ALL)
    SELECT *, peak_w / nullif(own_peaks_w, 0) AS coincidence FROM combined JOIN own USING (station, date)
    QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY peak_w DESC, peak_ts) = 1
"""

LOAD_PROFILES = f"""
    SELECT house, if(isodow(ts) > 5, 'weekend', 'weekday') AS day_type, hour(ts) AS hour, count(*) AS days,
           avg(ap_total) AS mean_w, quantile_cont(ap_total, 0.1) AS p10_w, median(ap_total) AS median_w,
           quantile_cont(ap_total, 0.9) AS p90_w
    FROM {LOADS} GROUP BY ALL
"""

LOAD_ANOMALIES = f"""
    WITH h AS (SELECT house, ts, hour(ts) AS hour, ap_total FROM {LOADS}),
    usual AS (SELECT house, hour, median(ap_total) AS usual_w FROM h GROUP BY ALL HAVING count(*) >= 7),
    spread AS (SELECT house, hour, usual_w, median(abs(ap_total - usual_w)) AS spread_w
               FROM h JOIN usual USING (house, hour) GROUP BY ALL HAVING spread_w > 0)
    SELECT house, ts, ap_total, usual_w, spread_w, (ap_total - usual_w) / spread_w AS score
    FROM h JOIN spread USING (house, hour) WHERE score NOT BETWEEN -6 AND 6
"""

WEATHER_CORRELATION = f"""
    SELECT house, p.column_name AS power_column, w.column_name AS measure, count(*) AS pairs,
           if(count(DISTINCT p.v) > 1 AND count(DISTINCT w.v) > 1, corr(p.v, w.v), NULL) AS correlation
    FROM {cells(HOURS, ACTIVE_COLUMNS)} p JOIN {cells(HOURS, WEATHER_MEASURES)} w USING (house, ts)
    WHERE p.v IS NOT NULL AND w.v IS NOT NULL GROUP BY ALL
"""

TEMPERATURE_RESPONSE = f"""
    SELECT house, count(*) AS known_hours,
           if(count(DISTINCT cold) > 1, regr_intercept(ap_total, cold), NULL) AS base_w,
           if(count(DISTINCT cold) > 1, regr_slope(ap_total, cold), NULL) AS watts_per_degree,
           if(count(DISTINCT cold) > 1 AND count(DISTINCT ap_total) > 1, regr_r2(ap_total, cold), NULL) AS r2
    FROM (SELECT *, greatest(65 - temp_int::DOUBLE, 0) AS cold FROM {LOADS} WHERE temp_int IS NOT NULL)
    GROUP BY house
"""

ON_OFF_BY_THRESHOLD = f"""
    SELECT house, appliance, threshold, hour(ts) AS hour, count(*) AS known_hours,
           count(*) FILTER (v > threshold) AS on_hours, avg((v > threshold)::INT) AS on_share
    FROM (SELECT *, unnest([5, 15, 50]) AS threshold FROM {_APPLIANCE_HOURS}) GROUP BY ALL
"""

APPLIANCE_SHARES = f"""
    WITH totals AS (SELECT house, ts, ap_total, sum(ap_total) OVER (PARTITION BY house) AS whole FROM {LOADS}),
    joined AS (FROM totals LEFT JOIN {_APPLIANCE_HOURS} USING (house, ts)),
    parts AS (
        SELECT house, whole, appliance AS component, v FROM joined WHERE v IS NOT NULL
        UNION ALL
        SELECT house, whole, 'unmetered', ap_total - coalesce(sum(v), 0)
        FROM joined GROUP BY house, whole, ts, ap_total)
    SELECT house, component, count(*) AS known_hours, sum(v) / 1000 AS kwh,
           if(component = 'unmetered', NULL, coalesce(sum(v) FILTER (v <= 15), 0) / 1000) AS standby_kwh,
           sum(v) / nullif(whole, 0) AS share
    FROM parts GROUP BY house, whole, component
"""

APPLIANCE_CO_USAGE = f"""
    WITH h AS {_APPLIANCE_HOURS}
    SELECT house, a.appliance AS appliance_a, b.appliance AS appliance_b, count(*) AS known_hours,
           count(*) FILTER (a.v > 15) AS a_on, count(*) FILTER (b.v > 15) AS b_on,
           count(*) FILTER (a.v > 15 AND b.v > 15) AS both_on,
           both_on * known_hours / nullif(a_on * b_on, 0) AS lift
    FROM h a JOIN h b USING (house, ts) WHERE a.appliance < b.appliance GROUP BY house, a.appliance, b.appliance
"""

APPLIANCE_RUNS = f"""
    WITH instants AS (SELECT house, appliance, ts, max(active_power) AS power FROM {POWERED_READINGS}
                      WHERE appliance <> 'total' GROUP BY ALL),
    marked AS (SELECT *, lag(power) OVER w <= 15 OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE AS starts
               FROM instants WINDOW w AS (PARTITION BY house, appliance ORDER BY ts)),
    numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY house, appliance ORDER BY ts) AS run
                 FROM marked WHERE power > 15)
    SELECT house, appliance, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS instants,
           avg(power) AS mean_w, max(power) AS peak_w
    FROM numbered GROUP BY house, appliance, run
"""

LEARN_ON_THRESHOLDS = f"""
    WITH RECURSIVE r AS (SELECT house, appliance, active_power AS p FROM {POWERED_READINGS} WHERE appliance <> 'total'),
    steps AS (
        SELECT DISTINCT house, appliance, 0 AS step, 15::DOUBLE AS t FROM r
        UNION ALL
        SELECT house, appliance, step + 1, coalesce((avg(p) FILTER (p > t) + avg(p) FILTER (p <= t)) / 2, t)
        FROM steps JOIN r USING (house, appliance) WHERE step < 20 GROUP BY house, appliance, step, t)
    SELECT house, appliance, count(*) AS readings, t AS threshold_w, count(*) FILTER (p > t) AS on_readings,
           avg(p) FILTER (p > t) AS on_w, avg(p) FILTER (p <= t) AS off_w
    FROM steps JOIN r USING (house, appliance) WHERE step = 20 GROUP BY house, appliance, t
"""

APPROX_POWER_LEVELS = f"""
    SELECT appliance, level_w, on_readings, count(*) AS estimated_readings
    FROM (SELECT appliance, (active_power - active_power % 10)::BIGINT AS level_w,
                 count(*) OVER (PARTITION BY appliance) AS on_readings
          FROM {READINGS} WHERE appliance <> 'total' AND active_power > 15)
    GROUP BY ALL HAVING count(*) * 50 >= on_readings
"""
