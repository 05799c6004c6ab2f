"""Persist the latest poll for each key across micro-batches.

A stateful function keyed by cluster would route all of a cluster's polls in a batch to a single
task, stalling backfills of high-volume clusters. Instead, the stored state rows are unioned with
the batch and processed with the same block-partitioned window that the batch reports use.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import tiled_left_join
from tallywatch.streaming.job import DeferredWrite
from tallywatch.streaming.sinks import KeyedTable
from tallywatch.telemetry.polls import (
    APPLICATION_KEYS,
    LagFunction,
    poll_order,
    with_previous,
)

# Rows containing a poll's listings are large, so keep the row count per bucket low.
POLLS_PER_BUCKET = 256

# At this limit, the broadcast keys and their latest poll IDs take a few megabytes.
_MAX_BROADCAST_KEYS = 100_000


class PollStateStore:
    """Per-key state stored under ``path``. Keys never expire, but inactive keys add no per-batch cost.

    Applying a lag function queues a state update in ``writes``. The state holds each key's latest row and the
    number of late or duplicate rows ``ignored`` for being at or below the key's high-water mark.
    """

    def __init__(self, path: str):
        self.path = path
        self.writes: list[DeferredWrite] = []

    def of(self, state_name: str) -> LagFunction:
        """Build a ``LagFunction`` that returns unprocessed rows, each with its ``previous`` row from any batch."""
        return partial(self._follow, f"{self.path}/{state_name}")

    def _follow(self, path: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        schema = df.withColumn("ignored", F.lit(0).cast("long")).schema
        bucket_keys = [key for key in keys if key in APPLICATION_KEYS]
        state_slice = KeyedTable(
            df.sparkSession, path, keys, schema, bucket_keys, POLLS_PER_BUCKET
        ).section(df)
        state_df = state_slice.rows.withColumn("handled", F.col("poll_id"))
        high_water_marks = state_df.select(*keys, "handled")
        if state_slice.size <= _MAX_BROADCAST_KEYS:
            incoming_df = df.join(F.broadcast(high_water_marks), list(keys), "left")
        else:
            incoming_df = tiled_left_join(
                df, high_water_marks, keys, poll_order(keys).block
            )
        is_new = F.col("handled").isNull() | (F.col("poll_id") > F.col("handled"))

        grouped = (
            incoming_df.withColumn("ignored", (~is_new).cast("long"))
            .unionByName(state_df)
            .groupBy(*keys)
        )
        latest_row = F.max_by(F.struct(*df.columns), "poll_id").alias("row")
        new_state_df = grouped.agg(latest_row, F.sum("ignored").alias("ignored"))
        self.writes.append(
            partial(state_slice.replace, new_state_df.select("row.*", "ignored"))
        )
        combined_df = incoming_df.where(is_new).unionByName(state_df.drop("ignored"))
        return with_previous(combined_df, keys).where(is_new).drop("handled")
