"""Weather pipeline jobs, from the fetch manifest to the clean table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.concurrency import run_concurrently
from wattloom.operators import listing, pages, weather_lines
from wattloom.operators.feature_table import CLASSIC, CleaningRules
from wattloom.operators.pages import STATION_DAY_KEYS, TABLE_CLASS
from wattloom.operators.weather import rejected_observations
from wattloom.schemas import (
    CLEAN_WEATHER,
    LONG,
    RAW_CELLS,
    TEXT,
    TIME,
    require_schema,
    struct,
)
from wattloom.sources.csv_files import read_csv_headers, read_csv, save_csv
from wattloom.sources.parquet_files import save_parquet
from wattloom.sources.weather_files import read_weather_lines
from wattloom.storage.layered_table import LayeredTable
from wattloom.storage.workspace import cached


def write_fetch_manifest(
    meter_files: DataFrame,
    houses: DataFrame,
    output: str,
    url_template: str = listing.URL_TEMPLATE,
) -> DataFrame:
    """Save the page manifest for an external fetcher, and report day folders that map to no page."""
    saved, _ = run_concurrently(
        meter_files.sparkSession,
        lambda: save_csv(
            listing.fetch_manifest(meter_files, houses, url_template),
            f"{output}/fetch_manifest.csv",
        ),
        lambda: save_csv(
            listing.find_unfetchable_folders(meter_files, houses),
            f"{output}/skipped_folders.csv",
        ),
    )
    return saved


def write_observations(
    weather_pages: DataFrame,
    output: str,
    table_class: str = TABLE_CLASS,
    current_only: bool = False,
) -> DataFrame:
    """Save the raw observations parsed from the pages, and report pages that have none.

    With ``current_only``, use only the latest valid page per station and day.
    """
    with cached(pages.parse_pages(weather_pages, table_class)) as parsed:
        selected_pages = (
            pages.get_latest_valid_pages(parsed) if current_only else parsed
        )
        observations = pages.extract_page_observations(selected_pages).drop(
            "fetched_at"
        )
        saved = save_csv(observations, f"{output}/weather_raw.csv")
        save_parquet(pages.failed_pages(parsed), f"{output}/failed_pages.parquet")
    return saved


def write_clean_weather(
    raw: DataFrame, output: str, rules: CleaningRules = CLASSIC
) -> DataFrame:
    """Save the clean weather, and quarantine raw rows without a valid timestamp."""
    saved, _ = run_concurrently(
        raw.sparkSession,
        lambda: save_csv(rules.clean_weather(raw), f"{output}/clean_weather.csv"),
        lambda: quarantine_observations(raw, output),
    )
    return saved


def quarantine_observations(raw: DataFrame, output: str) -> DataFrame:
    """Save raw rows that lack a valid timestamp, with the rejection reason."""
    return save_parquet(
        rejected_observations(raw), f"{output}/rejected_observations.parquet"
    )


def load_weather_lines(lines: DataFrame, output: str) -> DataFrame:
    """Type the lines of saved clean-weather files, and quarantine the malformed ones."""
    save_parquet(
        weather_lines.rejected_lines(lines), f"{output}/rejected_lines.parquet"
    )
    return weather_lines.parse_valid_records(lines)


def load_saved_weather(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load clean weather from CSV: either ``write_clean_weather`` output or one ``<station>.csv`` per station.

    Only the first format has a ``station`` column. Malformed lines in the second are quarantined.
    """
    if "station" not in read_csv_headers(spark, path):
        return parse_clean_weather_lines(read_weather_lines(spark, path), output)
    saved = read_csv(spark, path, CLEAN_WEATHER)
    require_schema(saved.schema, CLEAN_WEATHER, path)
    return saved


def parse_clean_weather_lines(lines: DataFrame, output: str) -> DataFrame:
    """Return ``load_weather_lines`` output in the clean weather schema, using the line number as ``seq``."""
    return load_weather_lines(lines, output).withColumnRenamed("line_no", "seq")


class ObservationStore:
    """A table of raw observations in which a fetched page atomically replaces the rows for its station and day."""

    _SCHEMA = struct(
        station=TEXT,
        date_key=TEXT,
        seq=LONG,
        **dict.fromkeys(RAW_CELLS, TEXT),
        page_id=LONG,
        action=TEXT,
        fetched_at=TIME,
    )

    def __init__(self, spark: SparkSession, root: str):
        self._table = LayeredTable(spark, root, self._SCHEMA, STATION_DAY_KEYS)

    def seed(self, raw: DataFrame) -> None:
        """Seed an empty store with deduplicated raw observations. No-op if the store is already populated."""
        if self._table.is_new():
            lineage = {
                "page_id": F.lit(None).cast(LONG),
                "action": F.lit("kept"),
                "fetched_at": F.lit(None).cast(TIME),
            }
            self._table.put(raw.distinct().withColumns(lineage))

    def merge_pages(
        self, weather_pages: DataFrame, table_class: str = TABLE_CLASS
    ) -> None:
        """Upsert the latest valid page per station and day, unless that page or a newer one is already stored."""
        stored = (
            self._table.read()
            .select(*STATION_DAY_KEYS, "fetched_at", "page_id")
            .distinct()
        )
        stored_version = F.col("_stored")
        updates = (
            pages.extract_page_observations(
                pages.get_latest_valid_pages(
                    pages.parse_pages(weather_pages, table_class)
                )
            )
            .join(
                stored.select(*STATION_DAY_KEYS, pages.page_version().alias("_stored")),
                list(STATION_DAY_KEYS),
                "left",
            )
            .filter(
                stored_version["page_id"].isNull()
                | (pages.page_version() > stored_version)
            )
        )
        self._table.put(
            updates.withColumn(
                "action", F.when(stored_version.isNull(), "added").otherwise("replaced")
            )
        )

    def read(self) -> DataFrame:
        """Return the stored rows, each with its source page and the ``action`` that wrote it."""
        return self._table.read().drop("fetched_at")
