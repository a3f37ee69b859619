"""Significance testing of estimated effects on orders, corrected for multiple comparisons."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhaul.functions.measures import safe_divide
from tallyhaul.sources.scratch import stash

SIGNIFICANCE_LEVEL = 0.05
# Standard errors below this are floating-point noise, e.g. when all stores behave identically.
_MIN_STANDARD_ERROR = 1e-9


def with_verdict(
    estimates: DataFrame, effect: Column, std_error: Column, sample_size: Column
) -> DataFrame:
    """Fill the null values of ``verdict`` with ``more_orders``, ``fewer_orders`` or ``unclear``.

    ``sample_size`` is the number of independent units used to estimate ``std_error``. A Bonferroni correction keeps
    the family-wise error rate across the whole table at about ``SIGNIFICANCE_LEVEL``.
    """
    estimates = stash(estimates)
    test_count = max(estimates.filter(F.col("verdict").isNull()).count(), 1)
    t = safe_divide(effect, F.greatest(std_error, F.lit(_MIN_STANDARD_ERROR)))
    dof = sample_size - 1
    # Wallace's (1959) normal approximation of Student's t.
    z = safe_divide(8 * dof + 1, 8 * dof + 3) * F.sqrt(
        dof * F.log1p(safe_divide(t**2, dof))
    )
    direction = F.when(effect > 0, "more_orders").otherwise("fewer_orders")
    verdict = F.when(
        z > -NormalDist().inv_cdf(SIGNIFICANCE_LEVEL / 2 / test_count), direction
    ).otherwise("unclear")
    return estimates.withColumn("verdict", F.coalesce("verdict", verdict))
