"""Parse numbers from text such as ``41 °F``. All functions return null if no valid number is found."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSIGNED = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_SIGNED = rf"[+-]?{_UNSIGNED}"


def joined_digits(cell: Column) -> Column:
    """Concatenate all digits into one integer: ``-4 F`` gives 4 and ``3.5 mph`` gives 35."""
    return F.regexp_replace(cell, "[^0-9]+", "").try_cast("int")


def unsigned_decimal(cell: Column) -> Column:
    """Extract the first decimal number, without sign or exponent: ``1,016.4`` gives 1."""
    return F.regexp_extract(cell, _UNSIGNED, 0).try_cast("double")


def signed_decimal(cell: Column) -> Column:
    """Extract the first decimal number with its sign, ignoring commas: ``1,016.4 hPa`` gives 1016.4."""
    return F.regexp_extract(F.replace(cell, F.lit(",")), _SIGNED, 0).try_cast("double")


def signed_integer(cell: Column) -> Column:
    """Truncate ``signed_decimal`` toward zero: ``-4 F`` gives -4 and ``3.5 mph`` gives 3."""
    return signed_decimal(cell).try_cast("int")


def strict_integer(field: Column) -> Column:
    """Parse the entire field as an integer, allowing a trailing ``.0`` as in ``41.0``."""
    return F.regexp_extract(field, r"^([+-]?[0-9]+)(?:\.0)?\z", 1).try_cast("int")


def strict_decimal(field: Column) -> Column:
    """Parse the entire field as a decimal number."""
    return F.regexp_extract(field, rf"^{_SIGNED}(?:[eE][+-]?[0-9]+)?\z", 0).try_cast(
        "double"
    )
