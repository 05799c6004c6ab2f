"""Top-N selection, latest-row deduplication and global ranking."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.operators.windows import AggregateFunction, Ordering, with_running
from tallywatch.storage import checkpoint

# monotonically_increasing_id() stores the row's index within its partition in these low bits, and the partition id above.
_ROW_ID_BITS = 33


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so even a very large group shuffles only ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per key. Like any top-1, it is reduced before the shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .where(F.col("_age") == 1)
        .drop("_age")
    )


def rank_globally(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: Mapping[str, tuple[AggregateFunction, Column]] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a global 1-based ``position`` and running ``measures`` without a single-partition sort.

    The partitions of a distributed sort serve as blocks. They are checkpointed because their
    range boundaries are sampled and could change on recomputation.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id())
    )
    by_partition = Ordering([], ["_row"], block_bits=[_ROW_ID_BITS])
    all_measures = {"position": (F.sum, F.lit(1)), **(measures or {})}
    return with_running(sorted_df, by_partition, all_measures, totals).drop("_row")
