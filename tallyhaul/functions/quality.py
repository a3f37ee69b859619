"""The three weighted quality metrics derived from the weekly store metrics table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.functions.measures import as_double, safe_divide


@dataclass(frozen=True)
class QualityMetric:
    """A weighted average computed from the ``<source>_value`` and ``<source>_weight`` columns.

    The metric is the ratio of two sums, ``points`` and ``weight``. Unlike an average of rates, the sums are additive
    and can be rolled up to any coarser grain. The weight of a null value still counts toward the denominator.
    """

    name: str
    source: str
    scale: int
    decimals: int

    @property
    def points(self) -> str:
        """Name of the column that holds the weighted sum of values."""
        return f"{self.source}_points"

    @property
    def weight(self) -> str:
        """Name of the column that holds the total weight."""
        return f"{self.source}_weight"

    def sums(self, copies: Column | int = 1) -> dict[str, Column]:
        """Return aggregates for the weighted sum and total weight, counting each row ``copies`` times."""
        weight = as_double(self.weight) * copies
        weighted_value = F.col(f"{self.source}_value") * weight
        return {self.points: F.sum(weighted_value), self.weight: F.sum(weight)}

    def exact(
        self, points_col: str | None = None, weight_col: str | None = None
    ) -> Column:
        """Compute the unrounded metric from the weighted sum and total weight."""
        return (
            safe_divide(points_col or self.points, weight_col or self.weight)
            * self.scale
        )

    def rounded(
        self, points_col: str | None = None, weight_col: str | None = None
    ) -> Column:
        """Compute the metric at the report's precision, rounding half away from zero."""
        return F.round(self.exact(points_col, weight_col), self.decimals)


ACCEPTANCE = QualityMetric("acceptance_rate", "acceptance", scale=100, decimals=1)
AVAILABILITY = QualityMetric("availability_rate", "active", scale=100, decimals=1)
RATING = QualityMetric("avg_rating", "rating", scale=1, decimals=3)
QUALITY_METRICS = (ACCEPTANCE, AVAILABILITY, RATING)


def quality_sums(copies: Column | int = 1) -> list[Column]:
    """Return the weighted sum and total weight aggregates for all three metrics."""
    return [
        total for metric in QUALITY_METRICS for total in named(**metric.sums(copies))
    ]


def rounded_quality_metrics() -> dict[str, Column]:
    """Return all three rounded metrics keyed by name, computed from the :func:`quality_sums` columns."""
    return {metric.name: metric.rounded() for metric in QUALITY_METRICS}
