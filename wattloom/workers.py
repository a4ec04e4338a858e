"""Environment setup that lets Python workers run this package's code."""

import os
from pathlib import Path

from pyspark.sql import SparkSession


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Make wattloom importable on local-mode workers via ``PYTHONPATH``. On a cluster, use ``--py-files``."""
    sc = spark.sparkContext
    source_root = str(Path(__file__).resolve().parents[1])
    existing_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and source_root not in existing_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, source_root])
