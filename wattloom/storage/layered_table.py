"""A merge-on-read Parquet table that upserts by key without rewriting unchanged rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.sources.parquet_files import read_parquet
from wattloom.storage.commit_log import CommitLog


class LayeredTable:
    """A table of atomically committed layers, where each key's rows come from the latest layer containing it.

    Suited to large tables with sparse updates. A read requires one join against the keys of the
    delta layers. All layers are compacted into one once their count reaches ``max_layers``.
    """

    max_layers = 16

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ):
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._log = CommitLog(spark, root)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return len(self._log) == 0

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        paths = [self._log.data_path(name) for name in self._layers()]
        if len(paths) <= 1:
            return read_parquet(self._spark, self._schema, *paths)
        base_df, *delta_dfs = (
            read_parquet(self._spark, self._schema, path).withColumn(
                "_layer", F.lit(layer_index)
            )
            for layer_index, path in enumerate(paths)
        )
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        latest_layer_df = changes_df.groupBy(*self._keys).agg(
            F.max("_layer").alias("_newest")
        )
        return (
            base_df.unionByName(changes_df)
            .join(latest_layer_df, self._keys, "left")
            .filter("_layer = coalesce(_newest, 0)")
            .select(*self._schema.names)
        )

    def put(self, df: DataFrame, batch: str | None = None) -> None:
        """Upsert ``df``, replacing all stored rows for its keys. Idempotent when a ``batch`` name is given."""
        if batch is not None and batch in self._log:
            return
        if len(self._layers()) >= self.max_layers:
            self.compact()
        self._stack(df, batch, beneath=self._layers())

    def compact(self) -> None:
        """Rewrite the current snapshot as a single layer."""
        self._stack(self.read(), None, beneath=[])

    def unused_folders(self) -> list[str]:
        """List folders outside the current snapshot. A retention job may delete them while no writer is active."""
        layers = self._layers()
        return [
            self._log.data_path(name)
            for name in self._log.data_names()
            if name not in layers
        ]

    def _layers(self) -> list[str]:
        return self._log.state().get("layers", [])

    def _stack(self, df: DataFrame, batch: str | None, beneath: list[str]) -> None:
        layer_name = self._log.new_data_name()
        df.select(*self._schema.names).write.parquet(self._log.data_path(layer_name))
        self._log.commit(batch or layer_name, {"layers": [*beneath, layer_name]})
