"""Column expressions for the sustainability score and its dashboard gauge."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

from gridtide.functions.measures import import_pct
from gridtide.functions.numbers import finite, safe_divide

# Exclusive lower bounds of the gauge's green and yellow score bands.
GREEN_THRESHOLD = 70
YELLOW_THRESHOLD = 40


def co2_norm(co2: Column, max_co2: Column) -> Column:
    """Normalise CO2 by its historical maximum. If the maximum is 0, return 0 even where CO2 is null."""
    return when(max_co2 == 0, 0.0).otherwise(safe_divide(co2, max_co2))


@dataclass(frozen=True)
class ScoreConfig:
    """Weights of the three score components, and the fallback score used when all raw scores are equal."""

    renewable_weight: float = 0.6
    import_weight: float = 0.2
    co2_weight: float = 0.2
    flat_score: float = 50.0

    def __post_init__(self) -> None:
        if min(self.renewable_weight, self.import_weight, self.co2_weight) < 0:
            raise ValueError("score weights must not be negative")

    def base(self) -> Column:
        """Return the row-level part of the raw score: weighted renewables minus weighted imports."""
        return (
            self.renewable_weight * col("renewable_percentage")
            - self.import_weight * import_pct()
        )

    def raw(self, base_score: Column, co2: Column, max_co2: Column) -> Column:
        """Return ``base_score`` minus the CO2 penalty, which is relative to the historical maximum CO2."""
        return finite(base_score - self.co2_weight * (co2_norm(co2, max_co2) * 100))

    def rescale(self, raw_score: Column, min_raw: Column, max_raw: Column) -> Column:
        """Min-max scale a raw score to 0-100. If the minimum equals the maximum, return ``flat_score``."""
        scaled_score = safe_divide(raw_score - min_raw, max_raw - min_raw) * 100
        return when(max_raw == min_raw, self.flat_score).otherwise(scaled_score)


DEFAULT_SCORE_CONFIG = ScoreConfig()


def gauge_colour(score: Column) -> Column:
    """Map an unrounded score to green, yellow or red."""
    return (
        when(score > GREEN_THRESHOLD, "green")
        .when(score > YELLOW_THRESHOLD, "yellow")
        .otherwise("red")
    )


def gauge_label(score: Column) -> Column:
    """Format a score like ``7.0%``, rounding half up."""
    return concat(score.cast("decimal(4, 1)").cast("string"), lit("%"))
