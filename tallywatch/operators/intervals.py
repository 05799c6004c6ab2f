"""Interval overlap statistics, computed with a sweep line instead of a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.windows import Ordering, with_running


def overlap_profile(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute each key's ``total`` interval length, union length (``covered``), ``peak`` overlap and ``peak_at``.

    Intervals are half-open, ``[start_col, end_col)``, in epoch milliseconds, so adjacent
    intervals do not overlap. Empty and reversed intervals are ignored. ``peak_at`` is the
    earliest time at which the peak is reached.
    """
    endpoints = F.stack(F.lit(2), start_col, F.lit(1), end_col, F.lit(-1)).alias(
        "at", "change"
    )
    events = intervals.where(F.col(end_col) > F.col(start_col)).select(*keys, endpoints)
    deltas = events.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    open_counts = with_running(
        deltas,
        Ordering(keys, ["at"], block_bits=[17]),
        {"open": (F.sum, F.col("change"))},
    )

    # sum(end - start) equals sum(end) - sum(start), so the endpoints need not be paired.
    at = F.col("at").cast("decimal(20,0)")
    coverage_change = (F.col("open") > 0).cast("int") - (
        F.col("open") > F.col("change")
    ).cast("int")
    return open_counts.groupBy(*keys).agg(
        F.sum(-F.col("change") * at).try_cast("long").alias("total"),
        F.sum(-coverage_change * at).try_cast("long").alias("covered"),
        F.max("open").alias("peak"),
        F.max_by("at", F.struct("open", -F.col("at"))).alias("peak_at"),
    )
