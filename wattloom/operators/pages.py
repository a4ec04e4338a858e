"""Parse stored weather pages into raw observations. Parsing uses native Spark functions and needs no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import evaluate_once
from wattloom.functions.markup import (
    after_table_tag,
    is_header_row,
    row_cells,
    extract_table_rows,
    until_table_end,
)
from wattloom.operators.tables import (
    all_present,
    first_row_per_key,
    ensure_min_parallelism,
)
from wattloom.schemas import PAGE_HEADERS

# CSS class of the HTML table that holds a page's observations.
TABLE_CLASS = "mat-table cdk-table mat-sort ng-star-inserted"

PAGE_COLUMNS = ("page_id", "station", "date_key", "fetched_at")
STATION_DAY_KEYS = ("station", "date_key")


def parse_pages(pages: DataFrame, table_class: str = TABLE_CLASS) -> DataFrame:
    """Replace each page's ``html`` with the ``headers`` and body ``rows`` of its first ``table_class`` table.

    ``problem`` explains why a page yields no observations, and is null for a valid page. The other
    operators in this module take this output, so a job that needs several of them parses only once.
    """
    remaining_html = F.col("_rest")
    table_html = F.col("_content")
    html_rows = F.col("_lines")
    headers, rows = F.col("headers"), F.col("rows")
    failure_reason = (
        F.when(F.col("html").isNull(), "no html")
        .when(remaining_html.isNull(), "no table")
        .when(table_html.isNull(), "unclosed table")
        .when(F.size(rows) == 0, "empty table")
        .when(~F.exists(rows, _is_complete), "no complete row")
    )
    return (
        ensure_min_parallelism(pages)
        .withColumn("_rest", after_table_tag(F.col("html"), table_class))
        .withColumn("_content", until_table_end(remaining_html))
        .withColumn("_lines", extract_table_rows(table_html))
        .withColumn(
            "headers",
            row_cells(
                F.coalesce(F.get(F.filter(html_rows, is_header_row), 0), F.lit(""))
            ),
        )
        .withColumn(
            "rows",
            F.transform(
                F.filter(html_rows, lambda row: ~is_header_row(row)), row_cells
            ),
        )
        .withColumn(
            "_table",
            evaluate_once(F.struct(headers, rows, failure_reason.alias("problem"))),
        )
        .select(*PAGE_COLUMNS, "_table.*")
    )


def explode_page_cells(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per body cell with its header, regardless of which columns the page has."""
    rows_df = parsed_pages.select(
        "page_id", "headers", F.posexplode("rows").alias("seq", "cells")
    )
    cells_df = rows_df.select(
        "page_id", "headers", "seq", F.posexplode("cells").alias("column_no", "cell")
    )
    header = F.get("headers", F.col("column_no")).alias("header")
    return cells_df.select(
        "page_id", F.col("seq").cast("long"), "column_no", header, "cell"
    )


def extract_page_observations(parsed_pages: DataFrame) -> DataFrame:
    """Extract each page's complete rows as raw observations; ``seq`` is the row index before filtering."""
    rows_df = parsed_pages.select(
        *PAGE_COLUMNS, "headers", F.posexplode("rows").alias("seq", "cells")
    )
    observation_exprs = (
        F.get("cells", (F.array_position("headers", header) - 1).cast("int")).alias(
            name
        )
        for header, name in PAGE_HEADERS.items()
    )
    return rows_df.filter(_is_complete(F.col("cells"))).select(
        *PAGE_COLUMNS, F.col("seq").cast("long"), *observation_exprs
    )


def failed_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages that yield no observations, each with a ``reason``."""
    return parsed_pages.filter(F.col("problem").isNotNull()).select(
        *PAGE_COLUMNS, F.col("problem").alias("reason")
    )


def get_latest_valid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the latest valid page per station and day, so a failed fetch never supersedes a successful one."""
    return first_row_per_key(
        parsed_pages.filter(F.col("problem").isNull()),
        STATION_DAY_KEYS,
        [page_version().desc()],
    )


def page_version() -> Column:
    """Return the sort key for fetches of the same station and day: fetch time, then page ID."""
    return F.struct("fetched_at", "page_id")


def _is_complete(cells: Column) -> Column:
    return (F.size(cells) >= F.greatest(F.size("headers"), F.lit(1))) & all_present(
        cells
    )
