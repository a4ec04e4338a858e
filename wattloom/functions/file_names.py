"""The parts of a meter file's name, such as ``02_washing-machine.parquet.gzip``.

These run once per raw sample, so they use plain string search and no regular expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.channels import RENAMED_CHANNELS


def channel_number(file_name: Column) -> Column:
    """Extract the channel number: the text before the first underscore."""
    return F.substring_index(file_name, "_", 1)


def has_appliance_name(file_name: Column) -> Column:
    """Check whether the file name has an underscore and a later dot to delimit an appliance name."""
    # Fast path for the standard suffix: avoids substring extraction and supports Parquet predicate pushdown.
    is_standard_name = file_name.contains("_") & file_name.endswith(".gzip")
    return is_standard_name | (
        (F.instr(file_name, "_") > 0) & _after_underscore(file_name).contains(".")
    )


def appliance_name(
    file_name: Column, name_overrides: Mapping[str, str] = RENAMED_CHANNELS
) -> Column:
    """Extract the appliance name from a file name that satisfies ``has_appliance_name``.

    Returns the text between the first underscore and the next dot, unless the channel is in ``name_overrides``.
    """
    name = F.substring_index(_after_underscore(file_name), ".", 1)
    for channel, new_name in name_overrides.items():
        name = F.when(file_name.startswith(f"{channel}_"), new_name).otherwise(name)
    return name


def _after_underscore(file_name: Column) -> Column:
    return F.substr(file_name, F.instr(file_name, "_") + 1)
