"""Window formulas over hourly time series of any length, applied to multiple columns at a time.

A series spanning fewer than ``BLOCK_DAYS`` is processed in a single task. A longer one, e.g. from a meter whose
clock was once decades off, is split into blocks of that many days. Values are propagated across blocks with a
segmented scan: each block is aggregated to its boundary value, and only those values are sorted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import quoted
from wattloom.functions.times import HOURS_PER_DAY
from wattloom.operators.tables import repartition_by_key
from wattloom.storage.workspace import materialize

BLOCK_DAYS = 1024

# Each task sorts its rows several times, with several intermediate results per cell. Spark sizes partitions by
# compressed bytes, which would leave a task with gigabytes to sort.
_CELLS_PER_TASK = 1 << 20

# Sorting also has a per-row overhead, so narrow tables are sized as if they had this many columns.
_MIN_WIDTH = 16

_CLOCK = ("unix_date(date(ts)) AS _day", "hour(ts) AS _hour")

# Look-ahead windows are expressed as look-back windows in descending order: Spark evaluates an UNBOUNDED
# PRECEDING frame incrementally, but recomputes an UNBOUNDED FOLLOWING frame for every row.
_SO_FAR = "ROWS UNBOUNDED PRECEDING"
_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_WINDOWS = {
    "earlier": "PARTITION BY {series} ORDER BY _day, _hour " + _SO_FAR,
    "later": "PARTITION BY {series} ORDER BY _day DESC, _hour DESC " + _SO_FAR,
    "whole_series": "PARTITION BY {series} ORDER BY _day DESC, _hour DESC " + _ALL,
    "earlier_that_day": "PARTITION BY {series}, _day ORDER BY _hour " + _SO_FAR,
    "whole_day": "PARTITION BY {series}, _day ORDER BY _hour " + _ALL,
    "same_hour": "PARTITION BY {series}, _hour ORDER BY _day",
    "same_hour_earlier": "PARTITION BY {series}, _hour ORDER BY _day " + _SO_FAR,
    "same_hour_later": "PARTITION BY {series}, _hour ORDER BY _day DESC " + _SO_FAR,
}

# Match the hour with a range predicate. As a third join key, it would make Spark reshuffle all rows.
_IN_PLACE = """_series = _place._series AND _block = _place._block
               AND _hour >= _place.first_hour AND _hour <= _place.last_hour"""


@dataclass(frozen=True)
class Formulas:
    """Applies the same SQL formulas to multiple columns.

    In a formula, ``{value}`` is the current column; other placeholders refer to windows or earlier formulas. A
    formula may read the current day and, until ``nearest`` is first called, the two adjacent days.
    """

    frame: DataFrame
    keys: Sequence[str]
    output: Sequence[str]
    names: dict[str, dict[str, str]]

    def let(self, **formulas: str) -> Self:
        """Compute named intermediate results for every column in one pass, reusing identical expressions."""
        aliased = self._naming(*formulas)
        expr_aliases = {}
        for bindings in aliased.names.values():
            for name, formula in formulas.items():
                bindings[name] = expr_aliases.setdefault(
                    (name, formula.format_map(bindings)), bindings[name]
                )
        new_columns = (
            f"{expr} AS {alias}" for (_, expr), alias in expr_aliases.items()
        )
        return replace(aliased, frame=self.frame.selectExpr("*", *new_columns))

    def nearest(self, window: str, **formulas: str) -> Self:
        """Compute each formula's nearest non-null result at any distance, including the current row.

        ``window`` is ``earlier``, ``later``, ``same_hour_earlier`` or ``same_hour_later``.
        """
        return self.let(
            **{
                name: f"last({formula}, true) OVER {{{window}}}"
                for name, formula in formulas.items()
            }
        )

    def table(self, formula: str) -> DataFrame:
        """Return the input table with each target column replaced by the formula's result."""
        exprs = {
            column: formula.format_map(bindings)
            for column, bindings in self.names.items()
        }
        return self.frame.selectExpr(
            *(f"{exprs.get(c, quoted(c))} AS {quoted(c)}" for c in self.output)
        )

    def missing_cells(self, **formulas: str) -> DataFrame:
        """Return one row per null cell with the formulas' results, skipping each series' all-null columns."""
        flagged = self._with_has_value().let(wanted="{value} IS NULL AND {has_value}")
        structs = (
            F.struct(
                F.lit(column).alias("column_name"),
                F.expr(f"{bindings['wanted']} AS _wanted"),
                *(
                    F.expr(f"{formula.format_map(bindings)} AS {name}")
                    for name, formula in formulas.items()
                ),
            )
            for column, bindings in flagged.names.items()
        )
        return (
            flagged.frame.select(*self.keys, "ts", F.inline(F.array(*structs)))
            .filter("_wanted")
            .drop("_wanted")
        )

    def _with_has_value(self) -> Self:
        return self.let(has_value="count({value}) OVER {whole_series} > 0")

    def _naming(self, *new_names: str) -> Self:
        names = {
            column: bindings | {name: f"_{name}_{index}" for name in new_names}
            for index, (column, bindings) in enumerate(self.names.items())
        }
        return replace(self, names=names)


class _BlockFormulas(Formulas):
    """``Formulas`` for series split into blocks, each padded with copies of its two adjacent days.

    Only block boundary values are materialized and shuffled; the rows are recomputed for each scan. Intermediate
    results make the rows many times wider, so reshuffling them would take gigabytes of memory per task.
    """

    def nearest(self, window: str, **formulas: str) -> Self:
        sources = self.let(
            **{f"{name}_source": formula for name, formula in formulas.items()}
        )
        aliased = sources._naming(*(f"{name}_beyond" for name in formulas))
        pairs = [
            (cols[f"{name}_source"], cols[f"{name}_beyond"])
            for cols in aliased.names.values()
            for name in formulas
        ]
        partition_keys = (
            ["_series", "_hour"] if window.startswith("same_hour") else ["_series"]
        )
        agg_func, direction = (
            ("min_by", "DESC") if window.endswith("later") else ("max_by", "ASC")
        )
        block_window = f"(PARTITION BY {', '.join(partition_keys)} ORDER BY _block {direction} {_BEFORE})"

        rows = sources.frame.filter("NOT _is_copy")
        boundary_aggs = (
            f"{agg_func}({col}, ts) FILTER (WHERE {col} IS NOT NULL) AS {col}"
            for col, _ in pairs
        )
        join_key = "struct(_series, _block, min(_hour) AS first_hour, max(_hour) AS last_hour) AS _place"
        boundaries = rows.groupBy(*partition_keys, "_block").agg(
            F.expr(join_key), *map(F.expr, boundary_aggs)
        )
        carry_exprs = (
            f"last({source}, true) OVER {block_window} AS {target}"
            for source, target in pairs
        )
        carry_values = materialize(
            boundaries.selectExpr("_place", *carry_exprs), "series-edges"
        )
        joined = rows.join(carry_values, F.expr(_IN_PLACE), "left").drop("_place")
        within_block = {
            name: f"last({{{name}_source}}, true) OVER {{{window}}}"
            for name in formulas
        }
        results = {
            name: f"coalesce({within_block[name]}, {{{name}_beyond}})"
            for name in formulas
        }
        return replace(aliased, frame=joined).let(**results)

    def table(self, formula: str) -> DataFrame:
        return Formulas.table(
            replace(self, frame=self.frame.filter("NOT _is_copy")), formula
        )

    def _with_has_value(self) -> Self:
        neighbors = self.nearest("earlier", any_earlier="{value}").nearest(
            "later", any_later="{value}"
        )
        return neighbors.let(
            has_value="coalesce({any_earlier}, {any_later}) IS NOT NULL"
        )


def apply_formulas(
    transform: Callable[[Formulas], DataFrame],
    hours: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Apply ``transform`` to every series. Eagerly computes the time span of each series.

    A short series ends up in a single partition; a long one is range-partitioned by time. The partition count
    scales with the hours spanned, so per-task memory does not grow with the table.
    """

    def build_formulas(
        formulas_cls: type[Formulas], frame: DataFrame, partition_keys: Sequence[str]
    ) -> Formulas:
        windows = {
            name: f"({window.format(series=', '.join(partition_keys))})"
            for name, window in _WINDOWS.items()
        }
        return formulas_cls(
            frame,
            keys,
            hours.columns,
            {name: {"value": quoted(name), **windows} for name in columns},
        )

    def estimate_tasks(days: int | None) -> int:
        return (days or 0) * HOURS_PER_DAY * max(
            len(hours.columns), _MIN_WIDTH
        ) // _CELLS_PER_TASK + 1

    def transform_short(rows: DataFrame, tasks: int) -> DataFrame:
        partitioned = repartition_by_key(rows, tasks, *keys).selectExpr("*", *_CLOCK)
        return transform(build_formulas(Formulas, partitioned, list(map(quoted, keys))))

    keyed = hours.withColumn("_series", F.struct(*keys))
    spans = keyed.groupBy(*keys).agg(
        F.date_diff(F.max("ts"), F.min("ts")).alias("_days")
    )
    is_long = F.col("_days") >= BLOCK_DAYS
    days = F.col("_days") + 1
    short_days, long_days = spans.select(
        F.sum(F.when(~is_long, days)), F.sum(F.when(is_long, days))
    ).first()
    if not long_days:
        return transform_short(hours, estimate_tasks(short_days))
    long_keys = materialize(
        spans.filter(is_long).select(F.struct(*keys).alias("_series")), "long-series"
    )
    tasks = max(_num_partitions(hours), estimate_tasks(long_days))
    blocks = _repartition_by_block(keyed.join(long_keys, "_series", "left_semi"), tasks)
    block_results = transform(
        build_formulas(_BlockFormulas, blocks, ["_series", "_block"])
    )
    long_rows = block_results.repartitionByRange(tasks, *keys, "ts")
    return transform_short(
        keyed.join(long_keys, "_series", "left_anti"), estimate_tasks(short_days)
    ).unionByName(long_rows)


def _repartition_by_block(hours: DataFrame, tasks: int) -> DataFrame:
    block, *adjacent = (
        F.floor((F.col("_day") + offset) / BLOCK_DAYS) for offset in (0, -1, 1)
    )
    padded = hours.selectExpr("*", *_CLOCK).withColumn(
        "_block", F.explode(F.array_distinct(F.array(block, *adjacent)))
    )
    return padded.withColumn("_is_copy", F.col("_block") != block).repartition(
        tasks, "_series", "_block"
    )


def _num_partitions(frame: DataFrame) -> int:
    """Return the shuffle partition count. Empty hours compress so well that Spark would otherwise use one task."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
