"""Tail probabilities as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions.arrays import let

# Scale and coefficients from Abramowitz and Stegun, formula 26.2.17, accurate to 7.5e-8.
_NORMAL_SCALE = 0.2316419
_NORMAL_COEFFICIENTS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)
_MAX_FACTORIAL_INPUT = 20


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""

    def compute_tail(value: Column) -> Column:
        t = 1 / (1 + _NORMAL_SCALE * F.abs(value))
        polynomial = F.lit(0.0)
        for coefficient in reversed(_NORMAL_COEFFICIENTS):
            polynomial = (polynomial + coefficient) * t
        upper_tail = polynomial * F.exp(-value * value / 2) / math.sqrt(math.tau)
        return F.abs((value < 0).cast("double") - upper_tail)

    return let(z, compute_tail)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the probability that a chi-squared variable exceeds ``statistic`` (Wilson-Hilferty approximation)."""
    variance = 2 / (9 * degrees_of_freedom)
    return normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials`` by summing the binomial PMF.

    Terms far from the mean vanish in double precision and are skipped, which keeps the sum short even for
    billions of trials.
    """
    mean = trials * probability
    half_width = 40 * F.sqrt(trials * probability) + 200
    upper = F.least(successes, F.ceil(mean + half_width))
    lower = F.least(F.greatest(F.floor(mean - half_width), F.lit(0)), upper)

    def pmf(k: Column) -> Column:
        log_combinations = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return F.exp(
            log_combinations
            + k * math.log(probability)
            + (trials - k) * math.log1p(-probability)
        )

    return F.aggregate(
        F.sequence(lower, upper), F.lit(0.0), lambda acc, k: acc + pmf(k)
    )


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    stirling = (
        (x + 0.5) * F.log(x)
        - x
        + math.log(math.tau) / 2
        + 1 / (12 * x)
        - x**-3 / 360
        + x**-5 / 1260
    )
    return F.when(n <= _MAX_FACTORIAL_INPUT, F.log(F.factorial(n))).otherwise(stirling)
