"""Approximate aggregates with precision settings shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values."""
    return F.hll_sketch_agg(value, _HLL_PRECISION)


def estimated_distinct(value: Column | str) -> Column:
    return F.hll_sketch_estimate(distinct_sketch(value))


def estimated_quantiles(
    value: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return a named column for each quantile, all estimated from a single sketch."""
    estimates = F.percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]
