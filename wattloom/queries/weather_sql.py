"""DuckDB reference SQL for the weather queries.

DuckDB has no general HTML entity decoder, so the page queries handle only the entities used in weather pages.
"""

from wattloom.operators.tables import MISSING_MARKERS
from wattloom.queries.common_sql import KEY_DATE, observations, with_observation_time
from wattloom.schemas import PAGE_HEADERS, RAW_CELLS

CELL_COLUMNS = ", ".join(RAW_CELLS)

_NUMBER_PATTERN = "([0-9]+([.][0-9]*)?|[.][0-9]+)"


def _parse_digits(column: str) -> str:
    return (
        f"try_cast(array_to_string(regexp_extract_all({column}, '[0-9]'), '') AS INT)"
    )


def _parse_unsigned(column: str) -> str:
    return f"try_cast(regexp_extract({column}, '{_NUMBER_PATTERN}') AS DOUBLE)"


def _parse_signed(column: str) -> str:
    return f"try_cast(regexp_extract(replace({column}, ',', ''), '[-+]?{_NUMBER_PATTERN}') AS DOUBLE)"


def _parse_truncated_int(column: str) -> str:
    return f"try_cast(trunc({_parse_signed(column)}) AS INT)"


def _first_per_hour(raw_table: str) -> str:
    return f"(FROM {observations(raw_table)} QUALIFY row_number() OVER (PARTITION BY station, date, hour ORDER BY seq) = 1)"


_CORRECTED_COLUMNS = f"""
    seq, ts, hour, {_parse_truncated_int("temperature")} AS temp_int, {_parse_truncated_int("dew_point")} AS dew_point_int,
    {_parse_truncated_int("humidity")} AS humidity_int, condition_text AS condition_cat, wind AS wind_direction_cat,
    {_parse_truncated_int("wind_speed")} AS wind_speed_int, {_parse_truncated_int("wind_gust")} AS wind_gust_int,
    {_parse_signed("pressure")} AS pressure_float
"""


def classic_weather(raw_table: str = "weather_raw") -> str:
    """Build a subquery that cleans raw observations using the classic rules."""
    return f"""(
        SELECT station, seq, ts, hour, {_parse_digits("temperature")} AS temp_int, temp_int AS dew_point_int,
               {_parse_digits("humidity")} AS humidity_int, condition_text AS condition_cat,
               wind AS wind_direction_cat, {_parse_digits("wind_speed")} AS wind_speed_int,
               {_parse_digits("wind_gust")} AS wind_gust_int, {_parse_unsigned("pressure")} AS pressure_float
        FROM {observations(raw_table)}
        QUALIFY count(*) OVER (PARTITION BY station, date) <= 24
             OR row_number() OVER (PARTITION BY station, date, hour ORDER BY seq) = 1
    )"""


def corrected_weather(
    raw_table: str = "weather_raw", key_columns: str = "station"
) -> str:
    """Build a subquery that cleans raw observations using the corrected rules."""
    return f"(SELECT {key_columns}, {_CORRECTED_COLUMNS} FROM {_first_per_hour(raw_table)})"


_DAY_FOLDERS = f"""(
    SELECT DISTINCT split_part(file_path, '/', 1) AS house, split_part(file_path, '/', 2) AS date_key,
           {KEY_DATE} AS date
    FROM meter_files WHERE file_path LIKE '%/%/%'
)"""

_EXTRACT_CELL_TEXT = r"""
    lambda cell: cell.regexp_replace('<[^>]*>', '', 'g').regexp_replace('&deg;|&#176;', '°', 'g')
        .regexp_replace('(\s|\x{a0}|&nbsp;)+', ' ', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&').trim()
"""

_PAGE_ROWS = f"""(
    WITH tables AS (
        SELECT * EXCLUDE (html), regexp_extract(
            regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
            '(?s)<table[^>]* class="mat-table cdk-table mat-sort ng-star-inserted"[^>]*>(.*?)</table>', 1) AS body
        FROM weather_pages),
    split AS (
        SELECT * EXCLUDE (body),
               list_transform(regexp_extract_all(body, '(?s)<th( [^>]*)?>(.*?)</th>', 2), {_EXTRACT_CELL_TEXT}) AS headers,
               regexp_extract_all(body, '(?s)<tr.*?</tr>')[2:] AS lines
        FROM tables),
    lines AS (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS seq FROM split)
    SELECT *, list_transform(regexp_extract_all(line, '(?s)<td[^>]*>(.*?)</td>', 1), {_EXTRACT_CELL_TEXT}) AS cells
    FROM lines
)"""

_NAMED_CELLS = ", ".join(
    f"cells[list_position(headers, '{header}')] AS {name}"
    for header, name in PAGE_HEADERS.items()
)

PAGE_OBSERVATIONS = f"""(
    SELECT page_id, station, date_key, fetched_at, seq, {_NAMED_CELLS}
    FROM {_PAGE_ROWS} WHERE len(cells) = len(headers) AND NOT list_has_any(cells, {list(MISSING_MARKERS)})
)"""

CURRENT_OBSERVATIONS = f"""(
    FROM {PAGE_OBSERVATIONS}
    QUALIFY rank() OVER (PARTITION BY station, date_key ORDER BY fetched_at DESC, page_id DESC) = 1
)"""

_CSV_RECORDS = """(
    WITH split AS (
        SELECT station, line_no, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS f
        FROM weather_csv WHERE line_text <> '' AND NOT starts_with(line_text, ',Datetime'))
    SELECT *, CASE WHEN length(f[2]) = 19 THEN try_strptime(replace(f[2], 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM split
)"""

FETCH_MANIFEST = f"""
    SELECT station, date, 'https://weather.example/history/daily/' || station || '/date/' || date AS url,
           count(DISTINCT house) AS house_count
    FROM {_DAY_FOLDERS} JOIN houses USING (house)
    WHERE date IS NOT NULL AND station IS NOT NULL GROUP BY station, date
"""

PENDING_FETCHES = f"""
    SELECT station, date, url, count(page_id) AS attempts, max(fetched_at) AS last_fetched_at
    FROM (SELECT *, strftime(date, '%Y%m%d') AS date_key FROM ({FETCH_MANIFEST}))
    ANTI JOIN {PAGE_OBSERVATIONS} USING (station, date_key)
    LEFT JOIN weather_pages USING (station, date_key) GROUP BY ALL
"""

DATE_KEYS = f"""
    SELECT *, year(date) * 10000 + month(date) * 100 + day(date) AS date_number,
           strftime(date, '%Y-%m-%d') AS iso_date
    FROM {_DAY_FOLDERS}
"""

EXTRACT_HTML_TABLE = f"""
    SELECT page_id, seq, number - 1 AS column_no, headers[number] AS header, cells[number] AS cell
    FROM (SELECT *, generate_subscripts(cells, 1) AS number FROM {_PAGE_ROWS})
"""

PAGES_TO_OBSERVATIONS = f"SELECT * EXCLUDE (fetched_at) FROM {PAGE_OBSERVATIONS}"

MERGE_REFETCHED_WEATHER = f"""
    WITH fetched AS {CURRENT_OBSERVATIONS}
    SELECT DISTINCT station, date_key, seq, {CELL_COLUMNS}, NULL AS page_id, 'kept' AS action
    FROM weather_raw ANTI JOIN fetched USING (station, date_key)
    UNION ALL
    SELECT station, date_key, seq, {CELL_COLUMNS}, page_id,
           if(EXISTS (FROM weather_raw r WHERE r.station = f.station AND r.date_key = f.date_key),
              'replaced', 'added')
    FROM fetched f
"""

DROP_INCOMPLETE_ROWS = (
    f"FROM weather_raw WHERE COLUMNS({list(RAW_CELLS)}) NOT IN {MISSING_MARKERS}"
)

OBSERVATION_TIME = f"SELECT station, date_key, seq, clock, ts FROM {with_observation_time('weather_raw')}"

CLOCK_PARTS = (
    f"SELECT station, seq, ts, hour, minute(ts) AS minute FROM {observations()}"
)

FIRST_PER_HOUR = f"SELECT station, date, hour, seq, ts, {CELL_COLUMNS} FROM {_first_per_hour('weather_raw')}"

INTEGER_MEASURES = f"""
    SELECT station, date_key, seq, measure, cell, {_parse_digits("cell")} AS digits, {_parse_truncated_int("cell")} AS corrected
    FROM weather_raw
    UNPIVOT INCLUDE NULLS (cell FOR measure IN (temperature, dew_point, humidity, wind_speed, wind_gust))
"""

DECIMAL_MEASURES = f"""
    SELECT station, date_key, seq, pressure, {_parse_unsigned("pressure")} AS first_number,
           {_parse_signed("pressure")} AS corrected
    FROM weather_raw
"""

PROJECT_COLUMNS = f"SELECT station, {_CORRECTED_COLUMNS} FROM {observations()}"

CLEAN_WEATHER = f"FROM {classic_weather()}"

CLEAN_WEATHER_CORRECTED = f"FROM {corrected_weather()}"

LOAD_WEATHER_CSV = f"""
    SELECT station, line_no, ts, try_cast(f[3] AS INT) AS hour, try_cast(f[4] AS INT) AS temp_int,
           try_cast(f[5] AS INT) AS dew_point_int, try_cast(f[6] AS INT) AS humidity_int,
           f[7] AS condition_cat, f[8] AS wind_direction_cat, try_cast(f[9] AS INT) AS wind_speed_int,
           try_cast(f[10] AS INT) AS wind_gust_int, try_cast(f[11] AS DOUBLE) AS pressure_float
    FROM {_CSV_RECORDS}
    WHERE len(f) = 11 AND ts IS NOT NULL
      AND coalesce(regexp_full_match(f[11], '[-+]?{_NUMBER_PATTERN}([eE][-+]?[0-9]+)?'), true)
      AND list_bool_and([n IS NULL OR (regexp_full_match(n, '[-+]?[0-9]+([.]0)?') AND try_cast(n AS INT) IS NOT NULL)
                         FOR n IN f[3:6] || f[9:10]])
"""

ISO_TIME = f"SELECT station, line_no, f[2] AS time_text, ts FROM {_CSV_RECORDS}"

UNION_BATCHES = f"""
    SELECT origin, station, line_no, seq, * EXCLUDE (origin, station, line_no, seq)
    FROM (SELECT 'saved' AS origin, * FROM ({LOAD_WEATHER_CSV})
          UNION ALL BY NAME SELECT 'new' AS origin, * FROM {classic_weather()})
"""
