"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier so that it can contain hyphens, dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expensive ``select`` or ``withColumn`` expression.

    Predicate pushdown inlines an expression into every filter, unless it is wrapped in a generator.
    """
    return F.explode(F.array(expr))


def clip(value: Column, limit: Column | float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
