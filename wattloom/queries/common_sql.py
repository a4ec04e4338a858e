"""DuckDB subqueries shared by the SQL statements in this package."""

from wattloom.schemas import (
    DOUBLE,
    HOURLY_ARCHIVE,
    NUMERIC_COLUMNS,
    POWER_COLUMNS,
    get_column_types,
)


def nan_to_null(*columns: str) -> str:
    """Return SELECT expressions that replace NaN with null in each column."""
    return ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)


TIMED_SAMPLES = f"""(
    SELECT * REPLACE ({nan_to_null("active_power", "reactive_power")}),
           timezone('Asia/Seoul', timezone('UTC', epoch_ms(timestamp_ms))) AS ts
    FROM meter_samples WHERE timestamp_ms IS NOT NULL
)"""

APPLIANCE = """
    CASE WHEN NOT regexp_matches(file_name, '_.*[.]') THEN NULL
         WHEN starts_with(file_name, '03_') THEN 'fridge_1'
         WHEN starts_with(file_name, '05_') THEN 'fridge_2'
         ELSE regexp_extract(file_name, '_([^.]*)[.]', 1) END
"""

READINGS = f"(FROM (SELECT *, {APPLIANCE} AS appliance FROM {TIMED_SAMPLES}) WHERE appliance IS NOT NULL)"

HOURS = f"(SELECT DISTINCT * REPLACE ({nan_to_null(*POWER_COLUMNS, 'pressure_float')}) FROM hourly_archive)"

LOADS = f"(FROM {HOURS} WHERE ap_total IS NOT NULL)"

KEY_DATE = "CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN try_strptime(date_key, '%Y%m%d')::DATE END"


def with_observation_time(relation: str) -> str:
    """Return a subquery that adds the parsed timestamp ``ts`` (null if invalid) to raw weather rows."""
    return f"""(
        SELECT *, CASE WHEN regexp_full_match(date_key, '[0-9]{{8}}')
                        AND regexp_full_match(upper(clock), '(0?[1-9]|1[012]):[0-9][0-9] [AP]M')
                       THEN try_strptime(date_key || ' ' || upper(clock), '%Y%m%d %I:%M %p') END AS ts
        FROM {relation}
    )"""


def observations(relation: str = "weather_raw") -> str:
    """Return a subquery of raw weather rows with a valid timestamp, adding ``date`` and ``hour``."""
    return f"(SELECT *, ts::DATE AS date, hour(ts) AS hour FROM {with_observation_time(relation)} WHERE ts IS NOT NULL)"


def cells(relation: str, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> str:
    """Return a subquery that unpivots an hourly table to ``house``, ``ts``, ``column_name`` and the value ``v``."""
    pairs = ", ".join(
        f"{{'column_name': '{name}', 'v': {name}::DOUBLE}}" for name in columns
    )
    return f"(SELECT house, ts, unnest([{pairs}], recursive := true) FROM {relation})"


def pivot_wide(
    relation: str, value_expr: str, columns: tuple[str, ...] = NUMERIC_COLUMNS
) -> str:
    """Return a subquery that pivots ``cells`` output back to wide format, taking values from ``value_expr``."""
    types = get_column_types(HOURLY_ARCHIVE)
    pivot_exprs = ", ".join(
        f"(max({value_expr}) FILTER (column_name = '{name}'))::{types.get(name, DOUBLE).simpleString()} AS {name}"
        for name in columns
    )
    return f"(SELECT house, ts, {pivot_exprs} FROM {relation} GROUP BY house, ts)"
