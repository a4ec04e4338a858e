"""Derive the file catalogue, weather fetch manifest and reconciliation reports from the meter directory listing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.file_names import has_appliance_name
from wattloom.functions.times import format_date_key, parse_date_key
from wattloom.operators.weather_joins import inner_join_station, with_station

URL_TEMPLATE = "https://weather.example/history/daily/{station}/date/{date}"
SKIPPED_NAME = ".DS_Store"


def tree_files(listing: DataFrame) -> DataFrame:
    """Return the files directly under a day folder, with their ``house``, ``date_key`` and ``file_name``."""
    segments = _path_segments()
    return listing.filter(
        (F.size(segments) == 3) & ~F.array_contains(segments, SKIPPED_NAME)
    ).withColumns(
        {
            "house": F.get(segments, 0),
            "date_key": F.get(segments, 1),
            "file_name": F.get(segments, 2),
        }
    )


def build_catalogue(listing: DataFrame) -> DataFrame:
    """Return ``tree_files`` with each house's days and each day's files numbered in sorted order."""
    house_window = Window.partitionBy("house").orderBy("date_key")
    day_window = Window.partitionBy("house", "date_key").orderBy("file_name")
    files_df = tree_files(listing)
    day_numbers_df = (
        files_df.select("house", "date_key")
        .distinct()
        .withColumn("day_no", F.row_number().over(house_window))
    )
    return files_df.join(day_numbers_df, ["house", "date_key"]).select(
        "house",
        "date_key",
        "file_name",
        parse_date_key(F.col("date_key")).alias("date"),
        "day_no",
        F.row_number().over(day_window).alias("file_no"),
        "size_bytes",
    )


def exclude_path_segment(listing: DataFrame, name: str = SKIPPED_NAME) -> DataFrame:
    """Drop files with a path segment that exactly matches ``name``."""
    return listing.filter(~F.array_contains(_path_segments(), name))


def with_file_status(inspected_files: DataFrame) -> DataFrame:
    """Add each file's ``depth`` and ``status``. ``records`` must be null unless the file is intact Parquet."""
    depth = F.size(_path_segments())
    status = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(F.col("records").isNull(), "unreadable")
        .when(depth != 3, "misplaced")
        .when(~has_appliance_name(F.substring_index("file_path", "/", -1)), "unnamed")
        .otherwise("usable")
    )
    return inspected_files.withColumns({"depth": depth, "status": status})


def number_files(inspected_files: DataFrame) -> DataFrame:
    """Build a report from ``with_file_status`` output, with ``file_no`` numbering each folder's files by name."""
    folder_window = Window.partitionBy(
        F.slice(_path_segments(), 1, F.col("depth") - 1)
    ).orderBy("file_path")
    file_no = F.row_number().over(folder_window).alias("file_no")
    return inspected_files.select(
        "file_path", "depth", file_no, "size_bytes", "status", "records"
    )


def unread_files(inspected_files: DataFrame) -> DataFrame:
    """Return the files in ``with_file_status`` output that are not ingested, each with a ``reason``."""
    reason = F.when(F.array_contains(_path_segments(), SKIPPED_NAME), "skipped").when(
        ~F.col("status").isin("usable", "unnamed"), F.col("status")
    )
    return inspected_files.select(
        "file_path", "size_bytes", reason.alias("reason")
    ).dropna(subset="reason")


def list_day_folders(listing: DataFrame) -> DataFrame:
    """List the non-empty second-level folders; ``date`` is null if the folder name is not a valid date."""
    segments = _path_segments()
    folders_df = listing.filter(F.size(segments) >= 3).select(
        F.get(segments, 0).alias("house"), F.get(segments, 1).alias("date_key")
    )
    return folders_df.distinct().withColumn("date", parse_date_key(F.col("date_key")))


def fetch_manifest(
    listing: DataFrame, houses: DataFrame, url_template: str = URL_TEMPLATE
) -> DataFrame:
    """Return the weather page URL and house count for every station and day with meter data.

    ``url_template`` supports the placeholders ``{station}`` and ``{date}`` (formatted as ``yyyy-MM-dd``).
    """
    url_format = url_template.replace("%", "%%").format(station="%1$s", date="%2$s")
    url = F.format_string(url_format, "station", F.col("date").cast("string"))
    house_days_df = inner_join_station(
        list_day_folders(listing).filter(F.col("date").isNotNull()), houses
    )
    pages_df = house_days_df.groupBy("station", "date").agg(
        F.count("*").alias("house_count")
    )
    return pages_df.select("station", "date", url.alias("url"), "house_count")


def find_unfetchable_folders(listing: DataFrame, houses: DataFrame) -> DataFrame:
    """Return the day folders that ``fetch_manifest`` excludes, each with a ``reason``."""
    reason = F.when(F.col("date").isNull(), "folder is no date").when(
        F.col("station").isNull(), "house has no station"
    )
    folders_df = with_station(list_day_folders(listing), houses)
    return folders_df.select("house", "date_key", reason.alias("reason")).dropna(
        subset="reason"
    )


def pending_fetches(manifest: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Return the manifest entries that have no usable fetch yet, with their attempt counts."""
    fetch_stats_df = parsed_pages.groupBy("station", "date_key").agg(
        F.count("*").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_if(F.col("problem").isNull()).alias("usable"),
    )
    return (
        manifest.withColumn("date_key", format_date_key(F.col("date")))
        .join(fetch_stats_df, ["station", "date_key"], "left")
        .fillna({"attempts": 0, "usable": 0})
        .filter("usable = 0")
        .select("station", "date", "url", "attempts", "last_fetched_at")
    )


def reconcile_files(listing: DataFrame, samples: DataFrame) -> DataFrame:
    """Reconcile the listing with the samples, marking each meter file ``loaded``, ``no_samples`` or ``unlisted``."""
    listed_df = listing.filter(
        (F.size(_path_segments()) == 3) & F.col("file_path").endswith(".parquet.gzip")
    )
    loaded_df = samples.groupBy(
        F.concat_ws("/", "house", "date_key", "file_name").alias("file_path")
    ).agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("timestamp_ms").isNull()).alias("untimed"),
    )
    status = (
        F.when(F.col("size_bytes").isNull(), "unlisted")
        .when(F.col("samples").isNull(), "no_samples")
        .otherwise("loaded")
    )
    return (
        listed_df.join(loaded_df, "file_path", "full")
        .select("file_path", status.alias("status"), "size_bytes", "samples", "untimed")
        .fillna({"samples": 0, "untimed": 0})
    )


def _path_segments() -> Column:
    return F.split("file_path", "/")
