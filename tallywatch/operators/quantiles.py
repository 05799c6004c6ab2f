"""Exact quantiles of integer columns in groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import split_by_group_size
from tallywatch.operators.windows import Ordering, with_running

Percentiles = Mapping[str, tuple[str, int]]

MAX_SORT_ROWS = 100_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Percentiles,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return one row per group, with a column for each ``name: (column, percent)`` in ``percentiles``.

    Uses the nearest-rank method: percentile p of n values has ascending rank ``ceil(p * n / 100)``,
    and percentile 0 is the minimum. Groups of up to ``max_sort_rows`` rows are sorted in a single task.
    Larger groups are reduced to a histogram whose cumulative counts are computed in parallel.
    ``df`` should be materialized, and neither keys nor values may be null.
    """
    columns = sorted({column for column, _ in percentiles.values()})
    small, large = split_by_group_size(df.select(*keys, *columns), keys, max_sort_rows)
    result = _percentiles_by_sorting(small, keys, columns, percentiles)
    return (
        result
        if large is None
        else result.unionByName(
            _percentiles_by_histogram(large, keys, columns, percentiles)
        )
    )


def _nearest_rank(count: Column, percent: int) -> Column:
    return F.greatest(F.ceil(count.cast("long") * percent / 100), F.lit(1))


def _percentiles_by_sorting(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], percentiles: Percentiles
) -> DataFrame:
    sorted_df = df.groupBy(*keys).agg(
        *(F.sort_array(F.collect_list(name)).alias(f"_{name}") for name in columns)
    )
    percentile_cols = [
        F.element_at(
            f"_{column}", _nearest_rank(F.size(f"_{column}"), percent).cast("int")
        ).alias(name)
        for name, (column, percent) in percentiles.items()
    ]
    return sorted_df.select(*keys, *percentile_cols)


def _percentiles_by_histogram(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], percentiles: Percentiles
) -> DataFrame:
    histogram = (
        df.unpivot(list(keys), list(columns), "_column", "_value")
        .groupBy(*keys, "_column", "_value")
        .count()
    )
    cumulative = with_running(
        histogram,
        Ordering([*keys, "_column"], ["_value"], block_bits=[16]),
        {"_reached": (F.sum, F.col("count"))},
        totals={"_count": "_reached"},
    )

    def get_percentile(column: str, percent: int) -> Column:
        meets_rank = (F.col("_column") == column) & (
            F.col("_reached") >= _nearest_rank(F.col("_count"), percent)
        )
        return F.min(F.when(meets_rank, F.col("_value")))

    return cumulative.groupBy(*keys).agg(
        *(get_percentile(*spec).alias(name) for name, spec in percentiles.items())
    )
