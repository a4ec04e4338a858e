"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression costs more than planning a wide table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature build exceeds the default codegen cache size of 100 classes, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    app_name: str = "wattloom", conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Master, memory and shared directory come from ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list((_DEFAULTS | (conf_overrides or {})).items()))
    )
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(conf=conf).getOrCreate()
    )
