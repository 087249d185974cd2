"""Feed definitions for the grid data service and their field-to-metric mappings."""

from collections.abc import Iterable
from typing import NamedTuple


class Feed(NamedTuple):
    """A feed's name, its two request parameters and its expected fields."""

    name: str
    chart_type: str
    areas: str
    field_names: tuple[str, ...]


# Maps each feed's source field names to metric column names.
FIELD_METRICS = {
    "generation": {"WIND_ACTUAL": "wind", "SOLAR_ACTUAL": "solar"},
    "demand": {"SYSTEM_DEMAND": "actual_demand"},
    "interconnection": {
        "INTER_EWIC": "inter_ewic",
        "INTER_GRNLK": "inter_grnlk",
        "INTER_NET_ROI": "interconnection",
    },
    "co2": {"CO2_EMISSIONS": "co2emission"},
}

# The service's request parameters for each feed.
DEFAULT_FEED_CATALOG = (
    Feed(
        "generation",
        "default",
        "solaractual,windactual",
        tuple(FIELD_METRICS["generation"]),
    ),
    Feed("demand", "demand", "demandactual", tuple(FIELD_METRICS["demand"])),
    Feed(
        "interconnection",
        "interconnection",
        "interconnection",
        tuple(FIELD_METRICS["interconnection"]),
    ),
    Feed("co2", "co2", "co2emission", tuple(FIELD_METRICS["co2"])),
)

# Feeds required before a day can be loaded into each table.
EMISSIONS_FEEDS = ("generation", "demand", "interconnection", "co2")
RATIO_FEEDS = ("generation", "demand", "interconnection")

LINK_METRICS = ("inter_ewic", "inter_grnlk")
POWER_METRICS = ("wind", "solar", "actual_demand", "interconnection")
EMISSIONS_METRICS = ("actual_demand", "interconnection", "solar", "wind", "co2emission")


def get_feed_metrics(feeds: Iterable[str]) -> tuple[str, ...]:
    """Return the metric column names for the given feeds."""
    return tuple(metric for feed in feeds for metric in FIELD_METRICS[feed].values())


ALL_METRICS = get_feed_metrics(FIELD_METRICS)
