"""Cell-level corrections to an hourly table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.tables import first_row_per_key, nan_to_null

_ROW_KEYS = ["house", "ts"]


def apply_patches(
    hours: DataFrame, patches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply patches to ``columns`` and record the number of overwritten cells per row in ``patched``.

    Patches for the same cell are deduplicated by latest ``issued_at``, then highest ``patch_id``. A patch
    with a null or NaN value sets its cell to null.
    """
    applicable_df = nan_to_null(patches).filter(F.col("column_name").isin(*columns))
    latest_df = first_row_per_key(
        applicable_df,
        [*_ROW_KEYS, "column_name"],
        [F.desc("issued_at"), F.desc("patch_id")],
    )
    patch_map_agg = F.map_from_entries(
        F.collect_list(F.struct("column_name", "new_value"))
    )
    patch_map = F.col("_repairs")
    patched_exprs = {
        name: F.when(F.map_contains_key(patch_map, name), patch_map[name]).otherwise(
            F.col(name)
        )
        for name in columns
    }
    return (
        hours.join(
            latest_df.groupBy(*_ROW_KEYS).agg(patch_map_agg.alias("_repairs")),
            _ROW_KEYS,
            "left",
        )
        .withColumns(
            {
                **patched_exprs,
                "patched": F.when(patch_map.isNotNull(), F.size(patch_map)).otherwise(
                    0
                ),
            }
        )
        .drop("_repairs")
    )


def rejected_patches(
    hours: DataFrame, patches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the patches that target a missing row or a column outside ``columns``, each with a ``reason``."""
    row_keys_df = hours.select(*_ROW_KEYS, F.lit(True).alias("_found"))
    reason = F.when(~F.col("column_name").isin(*columns), "unknown column").when(
        F.col("_found").isNull(), "no such house and hour"
    )
    return (
        patches.join(row_keys_df, _ROW_KEYS, "left")
        .select(*patches.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )
