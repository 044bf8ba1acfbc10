"""Rating bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

HIGH, MIDDLE, LOW = "high", "middle", "low"
BAND_NAMES = (HIGH, MIDDLE, LOW)

# Default thresholds (inclusive): the low band's upper bound and the high band's lower bound.
LOW_MAX = 3
HIGH_MIN = 8


def score_to_band(
    score: Column, low_max: Column | int, high_min: Column | int
) -> Column:
    """Map a score to its band using the given thresholds. A null score maps to null."""
    return (
        when(score >= high_min, HIGH)
        .when(score > low_max, MIDDLE)
        .when(score <= low_max, LOW)
    )


@dataclass(frozen=True)
class Bands:
    """Band thresholds: low if score <= ``low_max``, high if >= ``high_min``, otherwise middle."""

    low_max: int = LOW_MAX
    high_min: int = HIGH_MIN

    def __post_init__(self) -> None:
        if self.low_max >= self.high_min:
            raise ValueError(
                f"low_max ({self.low_max}) must be below high_min ({self.high_min})"
            )

    def of(self, score: Column) -> Column:
        """Return the band for a score."""
        return score_to_band(score, self.low_max, self.high_min)

    def of_mean(self, total: Column, count: Column) -> Column:
        """Return the band for ``total / count``, comparing integers to avoid rounding errors."""
        return score_to_band(total, count * self.low_max, count * self.high_min)


DEFAULT_BANDS = Bands()
