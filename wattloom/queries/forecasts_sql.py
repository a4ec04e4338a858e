"""DuckDB reference SQL for the forecast queries that do not train a model."""

from wattloom.queries.common_sql import HOURS, LOADS

HOUR_MEANS = f"""(
    SELECT house, hour(ts) AS hour, avg(ap_total) AS predicted FROM {LOADS} WHERE ts < DATE '2024-03-04' GROUP BY ALL
)"""

TEST_LOADS = f"(SELECT house, ts, hour(ts) AS hour, ap_total FROM {LOADS} WHERE ts >= DATE '2024-03-04')"

FORECAST_INPUTS = f"""
    WITH past AS (SELECT house, ts + to_hours(age) AS ts, age, ap_total AS v
                  FROM (SELECT *, unnest(generate_series(1, 168)) AS age FROM {LOADS}))
    SELECT house, ts, ap_total, max(v) FILTER (age = 1) AS lag_1h, max(v) FILTER (age = 24) AS lag_24h,
           max(v) FILTER (age = 168) AS lag_168h, count(v) FILTER (age <= 24) AS known_24h,
           avg(v) FILTER (age <= 24) AS mean_24h, max(v) FILTER (age <= 24) AS max_24h, avg(v) AS mean_168h,
           hour(ts) AS hour, isodow(ts) AS weekday, month(ts) AS month
    FROM {HOURS} LEFT JOIN past USING (house, ts) GROUP BY house, ts, ap_total
"""

FORECAST_BASELINES = f"""
    WITH lags AS (SELECT *, unnest(['previous_hour', 'previous_day', 'previous_week']) AS method,
                         unnest([1, 24, 168]) AS age FROM {LOADS}),
    repeated AS (SELECT house, ts + to_hours(age) AS ts, method, ap_total AS predicted FROM lags),
    errors AS (
        SELECT house, method, predicted - ap_total AS error FROM {TEST_LOADS} JOIN repeated USING (house, ts)
        UNION ALL
        SELECT house, 'hour_mean', predicted - ap_total FROM {TEST_LOADS} JOIN {HOUR_MEANS} USING (house, hour))
    SELECT house, method, count(*) AS scored, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
           avg(error) AS bias
    FROM errors GROUP BY ALL
"""
