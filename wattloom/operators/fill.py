"""Gap filling for hourly series.

Every rule expects at most one row per series and hour-aligned ``ts``; hours may be missing.
Columns are filled independently, non-null values never change and no rows are added.

Each rule shuffles once, by series, then runs a few window passes that each cover all columns, so plan
depth does not grow with the column count. ``series_formulas`` splits very long series into blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.columns import quoted
from wattloom.operators.series_formulas import Formulas, apply_formulas

HOUSE_KEYS = ("house",)

FillRule = Callable[[DataFrame, Sequence[str]], DataFrame]


def forward_fill(
    hours: DataFrame, columns: Sequence[str], keys: Sequence[str] = HOUSE_KEYS
) -> DataFrame:
    """Fill nulls with the last non-null value from the same calendar day."""
    day_window = Window.partitionBy(*keys, F.to_date("ts")).orderBy("ts")
    return hours.withColumns(
        {
            name: F.last(quoted(name), ignorenulls=True).over(day_window)
            for name in columns
        }
    )


def backward_fill(
    hours: DataFrame, columns: Sequence[str], keys: Sequence[str] = HOUSE_KEYS
) -> DataFrame:
    """Fill nulls with the next non-null value in the series, with no distance limit."""
    return apply_formulas(
        lambda formulas: formulas.nearest("later", next="{value}").table("{next}"),
        hours,
        columns,
        keys,
    )


def fill_adjacent_day(
    hours: DataFrame, columns: Sequence[str], keys: Sequence[str] = HOUSE_KEYS
) -> DataFrame:
    """Fill gaps with the classic three-stage rule, which existing feature tables were built with.

    1. Days with 1 to 23 nulls: forward-fill within the day, then backward-fill across those days only.
    2. Days with 24 nulls: copy the original value at the same hour of an adjacent day. Use the next day
       for hours missing from the previous day, and the previous day for hours before its first gap.
       If the previous day has no gaps, nothing is copied.
    3. Remaining nulls: forward-fill within the day, then backward-fill across the series.
    """
    return apply_formulas(
        lambda formulas: _adjacent_day_formulas(formulas).table("{stage3}"),
        hours,
        columns,
        keys,
    )


def fill_partial_days(
    hours: DataFrame, columns: Sequence[str], keys: Sequence[str] = HOUSE_KEYS
) -> DataFrame:
    """Apply only stage 1 of ``fill_adjacent_day``."""
    return apply_formulas(
        lambda formulas: _partial_day_formulas(formulas).table(
            "coalesce({value}, {stage1})"
        ),
        hours,
        columns,
        keys,
    )


def fill_empty_days(
    hours: DataFrame, columns: Sequence[str], keys: Sequence[str] = HOUSE_KEYS
) -> DataFrame:
    """Apply only stage 2 of ``fill_adjacent_day``."""
    return apply_formulas(
        lambda formulas: _empty_day_formulas(formulas).table(
            "coalesce({value}, {stage2})"
        ),
        hours,
        columns,
        keys,
    )


def fill_provenance(
    hours: DataFrame, columns: Sequence[str], keys: Sequence[str] = HOUSE_KEYS
) -> DataFrame:
    """Return the value ``fill_adjacent_day`` imputes for each null cell and the stage that produces it."""

    def rule(formulas: Formulas) -> DataFrame:
        return _adjacent_day_formulas(formulas).missing_cells(
            filled_value="double({stage3})",
            stage="""CASE WHEN {stage1} IS NOT NULL THEN 1
                          WHEN {stage2} IS NOT NULL THEN 2
                          WHEN {stage3} IS NOT NULL THEN 3 END""",
        )

    return apply_formulas(rule, hours, columns, keys)


def fill_nearest_day(
    hours: DataFrame, columns: Sequence[str], keys: Sequence[str] = HOUSE_KEYS
) -> DataFrame:
    """Fill gaps with the recommended rule, which gives all-null days a daily profile rather than a constant.

    1. Days with any non-null value: forward-fill, then backward-fill, within the day.
    2. All-null days: copy the original value at the same hour of the nearest day, the earlier one on a tie.
    3. Remaining nulls: forward-fill within the day, then backward-fill across the series.
    """

    def rule(formulas: Formulas) -> DataFrame:
        return (
            _nearest_same_hour_formulas(formulas)
            .let(known_that_day="count({value}) OVER {whole_day}")
            .let(
                carried="last(if({known_that_day} > 0, {value}, {nearest}), true) OVER {earlier_that_day}"
            )
            .nearest("later", filled="{carried}")
            .table("{filled}")
        )

    return apply_formulas(rule, hours, columns, keys)


def fill_past_only(
    hours: DataFrame, columns: Sequence[str], keys: Sequence[str] = HOUSE_KEYS
) -> DataFrame:
    """Fill gaps from past values only, to avoid leaking future data into forecast inputs.

    Use the latest value from the same day, falling back to the latest at that hour of day, then the latest overall.
    """

    def rule(formulas: Formulas) -> DataFrame:
        return (
            formulas.nearest("same_hour_earlier", at_that_hour="{value}")
            .let(that_day="last({value}, true) OVER {earlier_that_day}")
            .nearest("earlier", latest="{value}")
            .table("coalesce({that_day}, {at_that_hour}, {latest})")
        )

    return apply_formulas(rule, hours, columns, keys)


def widening_search(
    hours: DataFrame, columns: Sequence[str], keys: Sequence[str] = HOUSE_KEYS
) -> DataFrame:
    """For each null cell, return the nearest non-null value at the same hour of day and its offset in days."""

    def rule(formulas: Formulas) -> DataFrame:
        return _nearest_same_hour_formulas(formulas).missing_cells(
            filled_value="double({nearest})", offset_days="{offset}"
        )

    return apply_formulas(rule, hours, columns, keys)


FILL_RULES: dict[str, FillRule] = {
    "adjacent_day": fill_adjacent_day,
    "nearest_day": fill_nearest_day,
    "past_only": fill_past_only,
}


def _adjacent_day_formulas(formulas: Formulas) -> Formulas:
    """Define all three stages. Stages 1 and 3 share one forward-fill pass, as they need it on different days."""
    return _partial_day_formulas(formulas).nearest(
        "later", stage3="coalesce({carried}, {stage1})"
    )


def _partial_day_formulas(formulas: Formulas) -> Formulas:
    """Define stages 1 and 2, and ``carried``, the value forward-filled within the day."""
    return (
        _empty_day_formulas(formulas)
        .let(carried="last(coalesce({value}, {stage2}), true) OVER {earlier_that_day}")
        .nearest("later", next_partial="if({partial}, {carried}, NULL)")
        .let(stage1="if({partial}, {next_partial}, NULL)")
    )


def _empty_day_formulas(formulas: Formulas) -> Formulas:
    """Define stage 2 and the ``partial`` day flag. Neither reads beyond the adjacent days."""
    return (
        formulas.let(
            previous_day="lag(_day) OVER {same_hour}",
            next_day="lead(_day) OVER {same_hour}",
            previous="lag({value}) OVER {same_hour}",
            next="lead({value}) OVER {same_hour}",
        )
        .let(
            before="if({previous_day} = _day - 1, {previous}, NULL)",
            after="if({next_day} = _day + 1, {next}, NULL)",
        )
        .let(
            nulls="count_if({value} IS NULL) OVER {whole_day}",
            first_gap_before="min(if({before} IS NULL, _hour, NULL)) OVER {whole_day}",
        )
        .let(
            partial="{nulls} > 0 AND {nulls} < 24",
            stage2="""CASE WHEN {nulls} < 24 THEN NULL
                           WHEN {before} IS NULL THEN {after}
                           WHEN _hour < {first_gap_before} THEN {before} END""",
        )
    )


def _nearest_same_hour_formulas(formulas: Formulas) -> Formulas:
    """Define the ``nearest`` non-null value at each row's hour of day, and its ``offset`` in days."""
    day_if_not_null = "if({value} IS NULL, NULL, _day)"
    return (
        formulas.nearest(
            "same_hour_earlier", before="{value}", day_before=day_if_not_null
        )
        .nearest("same_hour_later", after="{value}", day_after=day_if_not_null)
        .let(back="_day - {day_before}", ahead="{day_after} - _day")
        .let(offset="if({back} IS NULL OR {ahead} < {back}, {ahead}, -{back})")
        .let(nearest="if({offset} > 0, {after}, {before})")
    )
