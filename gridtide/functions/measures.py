"""Renewable and import measures for a wide-format series, and the status labels derived from them.

The measures read the columns ``wind``, ``solar``, ``actual_demand`` and ``interconnection``. A null
operand or zero demand yields null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from gridtide.functions.numbers import clip_upper, finite, safe_divide

# Exclusive lower bounds of the high and medium renewable ratio bands.
HIGH_RATIO_THRESHOLD = 0.6
MEDIUM_RATIO_THRESHOLD = 0.3

# Status labels used in the output tables and dashboards.
UNKNOWN = "Unknown"
HIGH_RENEWABLE = "High Renewable"
MEDIUM_RENEWABLE = "Medium Renewable"
LOW_RENEWABLE = "Low Renewable"
IMPORT = "Import"
EXPORT = "Export"
NEUTRAL = "Neutral"
HIGH_CARBON_RISK = "High Carbon Risk"
GREEN_EXPORT = "Green Export"
BALANCED = "Balanced"

# Duration of one reading, for converting MW to MWh.
HOURS_PER_READING = 0.25


def renewable_contribution() -> Column:
    """Return wind plus solar generation, in MW."""
    return finite(col("wind") + col("solar"))


def renewable_ratio() -> Column:
    """Return renewable generation divided by demand. The ratio exceeds 1 when generation exceeds demand."""
    return safe_divide(renewable_contribution(), col("actual_demand"))


def percent_of_demand(generation: Column) -> Column:
    """Return ``generation`` as a percentage of demand, capped at 100 with no lower bound."""
    return finite(
        clip_upper(safe_divide(generation, col("actual_demand")) * 100, 100.0)
    )


def renewable_percentage() -> Column:
    """Return the percentage of demand covered by wind and solar combined."""
    return percent_of_demand(renewable_contribution())


def import_dependency() -> Column:
    """Return net flow divided by demand, which is negative when exporting."""
    return safe_divide(col("interconnection"), col("actual_demand"))


def import_pct() -> Column:
    """Return import dependency as a signed, uncapped percentage."""
    return finite(import_dependency() * 100)


def is_complete() -> Column:
    """Check that a row has non-null generation and flow and positive demand, so every measure is defined."""
    has_inputs = (
        col("wind").isNotNull()
        & col("solar").isNotNull()
        & col("interconnection").isNotNull()
    )
    return has_inputs & (col("actual_demand") > 0)


def energy_status(
    ratio: Column,
    high: float = HIGH_RATIO_THRESHOLD,
    medium: float = MEDIUM_RATIO_THRESHOLD,
) -> Column:
    """Classify a renewable ratio as high, medium or low. A ratio equal to a threshold falls in the lower band."""
    return (
        when(ratio > high, HIGH_RENEWABLE)
        .when(ratio > medium, MEDIUM_RENEWABLE)
        .when(ratio <= medium, LOW_RENEWABLE)
        .otherwise(UNKNOWN)
    )


def interconnection_status(flow: Column) -> Column:
    """Classify a net flow as import, export or neutral."""
    return (
        when(flow > 0, IMPORT)
        .when(flow < 0, EXPORT)
        .when(flow == 0, NEUTRAL)
        .otherwise(UNKNOWN)
    )


def sustainability_status(
    ratio: Column,
    flow: Column,
    high: float = HIGH_RATIO_THRESHOLD,
    medium: float = MEDIUM_RATIO_THRESHOLD,
) -> Column:
    """Label imports at a low renewable ratio as high carbon risk, and exports at a high ratio as green export.

    All other rows, including those with null inputs, are labelled balanced.
    """
    return (
        when((flow > 0) & (ratio <= medium), HIGH_CARBON_RISK)
        .when((flow < 0) & (ratio > high), GREEN_EXPORT)
        .otherwise(BALANCED)
    )
