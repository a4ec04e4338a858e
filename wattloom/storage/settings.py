"""A guard against continuing stored work with other settings than it was begun with."""

import json

from pyspark.sql import SparkSession

from wattloom.storage import files


def pin_settings(spark: SparkSession, root: str, **settings: object) -> None:
    """Persist the settings under ``root`` on the first call, and raise ``ValueError`` if they differ later."""
    path = f"{root}/settings.json"
    requested_json = json.dumps(settings, default=str)
    if not files.exists(spark, path):
        files.write_text_atomically(spark, path, requested_json)
    pinned_json = files.read_text(spark, path)
    if json.loads(pinned_json) != json.loads(requested_json):
        raise ValueError(f"{root} was begun with other settings: {pinned_json}")
