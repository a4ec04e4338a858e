"""DuckDB reference SQL for the gap queries, applying each step sequentially to long-format data."""

from wattloom.queries.common_sql import HOURS, cells, pivot_wide
from wattloom.schemas import ACTIVE_COLUMNS, NUMERIC_COLUMNS

_SERIES_PARTITION = "PARTITION BY house, column_name"
_DAY_PARTITION = f"{_SERIES_PARTITION}, ts::DATE"
_CELLS = cells(HOURS)
_ACTIVE_CELLS = cells(HOURS, ACTIVE_COLUMNS)
_IS_FILLABLE = f"v IS NULL AND count(v) OVER ({_SERIES_PARTITION}) > 0"


def _forward(value_expr: str, partition_by: str) -> str:
    return f"arg_max({value_expr}, ts) OVER ({partition_by} ORDER BY ts)"


def _backward_fill(value_expr: str, partition_by: str) -> str:
    return f"arg_min({value_expr}, ts) OVER ({partition_by} ORDER BY ts DESC)"


def adjacent_day(long: str) -> str:
    """Return SQL that adds the result of each stage of the classic fill rule: ``step1``, ``step2`` and ``filled``."""
    return f"""(
        WITH c AS (SELECT *, count(*) FILTER (v IS NULL) OVER ({_DAY_PARTITION}) AS nulls FROM {long}),
        forward AS (SELECT *, {_forward("v", _DAY_PARTITION)} AS carried FROM c WHERE nulls BETWEEN 1 AND 23),
        partial_days AS (SELECT house, column_name, ts, {_backward_fill("carried", _SERIES_PARTITION)} AS step1 FROM forward),
        yesterday AS (SELECT house, column_name, ts + INTERVAL 1 DAY AS ts, v AS before FROM c),
        tomorrow AS (SELECT house, column_name, ts - INTERVAL 1 DAY AS ts, v AS after FROM c),
        empty_days AS (
            SELECT house, column_name, ts,
                   CASE WHEN count(before) OVER ({_DAY_PARTITION}) = 24 THEN NULL
                        WHEN count(before) OVER ({_DAY_PARTITION} ORDER BY ts) = hour(ts) + 1 THEN before
                        WHEN before IS NULL THEN after END AS step2
            FROM c LEFT JOIN yesterday USING (house, column_name, ts)
                   LEFT JOIN tomorrow USING (house, column_name, ts)
            WHERE nulls = 24),
        merged AS (
            SELECT *, {_forward("coalesce(v, step1, step2)", _DAY_PARTITION)} AS carried
            FROM c LEFT JOIN partial_days USING (house, column_name, ts)
                   LEFT JOIN empty_days USING (house, column_name, ts))
        SELECT *, {_backward_fill("carried", _SERIES_PARTITION)} AS filled FROM merged
    )"""


def _nearest_same_hour(long: str) -> str:
    return f"""(
        WITH c AS {long},
        sources AS (
            SELECT c.house, c.column_name, c.ts, s.v AS nearest, date_diff('day', c.ts, s.ts) AS offset_days
            FROM c JOIN c s ON s.house = c.house AND s.column_name = c.column_name AND hour(s.ts) = hour(c.ts)
            WHERE c.v IS NULL AND s.v IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY c.house, c.column_name, c.ts
                                       ORDER BY abs(offset_days), offset_days) = 1)
        FROM c LEFT JOIN sources USING (house, column_name, ts)
    )"""


def nearest_day(long: str) -> str:
    """Return SQL that adds a ``filled`` column using the nearest-day rule."""
    return f"""(
        WITH two_steps AS (
            SELECT *, coalesce({_forward("v", _DAY_PARTITION)}, {_backward_fill("v", _DAY_PARTITION)}, nearest) AS step2
            FROM {_nearest_same_hour(long)}),
        forward AS (SELECT *, {_forward("step2", _DAY_PARTITION)} AS carried FROM two_steps)
        SELECT *, {_backward_fill("carried", _SERIES_PARTITION)} AS filled FROM forward
    )"""


def _fill_past_only(long: str) -> str:
    fill_exprs = ", ".join(
        _forward("v", partition_by)
        for partition_by in (
            _DAY_PARTITION,
            f"{_SERIES_PARTITION}, hour(ts)",
            _SERIES_PARTITION,
        )
    )
    return f"(SELECT *, coalesce({fill_exprs}) AS filled FROM {long})"


SELECT_NUMERIC = f"SELECT house, ts, {', '.join(NUMERIC_COLUMNS)} FROM {HOURS}"

DENSIFY_HOURS = f"""
    FROM (SELECT house, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
          FROM hourly_archive GROUP BY house)
    LEFT JOIN {HOURS} USING (house, ts)
"""

NULLS_PER_COLUMN = f"""
    SELECT column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(DISTINCT house) FILTER (v IS NULL) AS houses_with_nulls,
           count(DISTINCT house) - count(DISTINCT house) FILTER (v IS NOT NULL) AS houses_all_null
    FROM {_CELLS} GROUP BY column_name
"""

NULLS_PER_DAY = f"""
    SELECT house, column_name, ts::DATE AS date, count(*) AS row_count, count(*) - count(v) AS null_count,
           if(null_count = 24, 'empty', 'partial') AS day_class
    FROM {_CELLS} GROUP BY house, column_name, date HAVING null_count > 0
"""

FILTER_DAYS_BY_NULLS = f"""
    SELECT house, ts::DATE AS date, ts, ap_total, if(nulls = 24, 'empty', 'partial') AS day_class
    FROM (SELECT *, count(*) FILTER (ap_total IS NULL) OVER (PARTITION BY house, ts::DATE) AS nulls FROM {HOURS})
    WHERE nulls > 0
"""

SHIFT_TIME = f"""
    SELECT house, ts, ap_total, ts - INTERVAL 1 DAY AS ts_day_before, ts + INTERVAL 1 DAY AS ts_day_after
    FROM {HOURS}
"""

SAME_HOUR_LOOKUP = f"""
    WITH c AS (FROM {_ACTIVE_CELLS} QUALIFY count(v) OVER ({_SERIES_PARTITION}) > 0),
    yesterday AS (SELECT house, column_name, ts + INTERVAL 1 DAY AS ts, v AS day_before FROM c),
    tomorrow AS (SELECT house, column_name, ts - INTERVAL 1 DAY AS ts, v AS day_after FROM c)
    SELECT house, ts, column_name, v AS power, day_before, day_after
    FROM c LEFT JOIN yesterday USING (house, column_name, ts) LEFT JOIN tomorrow USING (house, column_name, ts)
"""

FORWARD_FILL = "FROM " + pivot_wide(
    f"(SELECT *, {_forward('v', _DAY_PARTITION)} AS filled FROM {_CELLS})", "filled"
)

BACKWARD_FILL = "FROM " + pivot_wide(
    f"(SELECT *, {_backward_fill('v', _SERIES_PARTITION)} AS filled FROM {_CELLS})",
    "filled",
)

FILL_PARTIAL_DAYS = "FROM " + pivot_wide(adjacent_day(_CELLS), "coalesce(v, step1)")

FILL_EMPTY_DAYS = "FROM " + pivot_wide(adjacent_day(_CELLS), "coalesce(v, step2)")

FILL_MISSING = "FROM " + pivot_wide(
    adjacent_day(cells(HOURS, ("ap_total",))), "filled", ("ap_total",)
)

FILL_MISSING_COLUMNS = "FROM " + pivot_wide(adjacent_day(_CELLS), "filled")

FILL_PROVENANCE = f"""
    SELECT house, ts, column_name, filled AS filled_value,
           list_position([step1 IS NOT NULL, step2 IS NOT NULL, filled IS NOT NULL], true) AS stage
    FROM {adjacent_day(_CELLS)} QUALIFY {_IS_FILLABLE}
"""

FILL_NEAREST_DAY = "FROM " + pivot_wide(nearest_day(_CELLS), "filled")

FILL_PAST_ONLY = "FROM " + pivot_wide(_fill_past_only(_CELLS), "filled")

FILL_WIDENING_SEARCH = f"""
    SELECT house, ts, column_name, nearest AS filled_value, offset_days
    FROM {_nearest_same_hour(_ACTIVE_CELLS)} QUALIFY {_IS_FILLABLE}
"""

FILL_BACKTEST = f"""
    WITH masked AS (SELECT house, ts, 'ap_total' AS column_name, ap_total AS truth,
                           if(day(ts) IN (10, 20, 30), NULL, ap_total) AS v FROM {HOURS}),
    trials AS (
        SELECT 'adjacent_day' AS strategy, house, v, truth, filled FROM {adjacent_day("(FROM masked)")}
        UNION ALL SELECT 'nearest_day', house, v, truth, filled FROM {nearest_day("(FROM masked)")}
        UNION ALL SELECT 'past_only', house, v, truth, filled FROM {_fill_past_only("masked")})
    SELECT strategy, house, count(*) AS hidden, count(filled) AS restored,
           avg(abs(filled - truth)) AS mae, sqrt(avg((filled - truth) ** 2)) AS rmse
    FROM trials WHERE v IS NULL AND truth IS NOT NULL GROUP BY ALL
"""
