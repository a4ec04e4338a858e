"""The metered channels and the feature columns that they map to."""

from dataclasses import dataclass
from typing import Self


@dataclass(frozen=True)
class Channel:
    """A metered circuit's name in source files, with its mean power (W and var) and optional on/off flag columns."""

    appliance: str
    active: str
    reactive: str
    flag: str | None = None

    @classmethod
    def named(cls, appliance: str) -> Self:
        """Create an appliance channel with the default column names, such as ``ap_tv``, ``rp_tv`` and ``i_tv``."""
        return cls(
            appliance,
            *(
                f"{prefix}_{_to_column_suffix(appliance)}"
                for prefix in ("ap", "rp", "i")
            ),
        )

    @property
    def suffix(self) -> str:
        """The normalized appliance name used as the suffix of the default column names."""
        return _to_column_suffix(self.appliance)


def _to_column_suffix(appliance: str) -> str:
    return appliance.lower().replace("-", "_")


# Default channels in the feature table: the whole-house total and six appliances.
TOTAL = Channel("total", "ap_total", "rp_total")
APPLIANCES = (
    Channel.named("TV"),
    Channel.named("washing-machine"),
    Channel.named("rice-cooker"),
    Channel.named("water-purifier"),
    Channel.named("microwave"),
    Channel.named("kimchi-fridge"),
)
CHANNELS = (TOTAL, *APPLIANCES)

# Channel numbers that always meter a fridge, regardless of the file name.
RENAMED_CHANNELS = {"03": "fridge_1", "05": "fridge_2"}

# An appliance is on while it draws strictly more than this many watts.
ON_THRESHOLD_W = 15.0

# Local time zone for meter timestamps, unless a job overrides it.
DEFAULT_TIME_ZONE = "Asia/Seoul"
