"""Join and split helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.storage import checkpoint

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
NUM_SALTS = 32


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Measure ``df`` as JSON and add a broadcast hint if it fits in ``limit`` bytes; otherwise return it unchanged."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= limit else df


def salted_left_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join skewed ``facts`` to a much smaller ``lookup`` table that has one row per key.

    Each key's facts are spread over ``NUM_SALTS`` partitions by hashing ``salt_by``. Both join inputs come
    directly from a shuffle, so adaptive query execution can split any partition that is still too large.
    """
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    salted = facts.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALTS)))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def tiled_left_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], tile: Column
) -> DataFrame:
    """Left-join like ``salted_left_join`` when ``lookup`` is too large to replicate for every salt.

    ``tile`` splits each key's facts into buckets. The lookup row is replicated once per non-empty bucket,
    so a hot key is spread evenly and small keys add no overhead. ``facts`` is read twice, so it should
    be materialized.
    """
    tiled = facts.withColumn("_tile", tile)
    replicated = tiled.select(*keys, "_tile").distinct().join(lookup, list(keys))
    return tiled.join(replicated, [*keys, "_tile"], "left").drop("_tile")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``limit`` rows and larger groups (``None`` if there are none).

    Small groups fit in a single task; the caller handles large ones with a distributed algorithm.
    ``df`` is read more than once, so it should be materialized. Keys must not be null.
    """
    large_keys = checkpoint(
        df.groupBy(*keys).count().where(F.col("count") > limit).drop("count")
    )
    if large_keys.isEmpty():
        return df, None
    large_keys = broadcast_if_small(large_keys)
    return df.join(large_keys, list(keys), "left_anti"), df.join(
        large_keys, list(keys), "left_semi"
    )
