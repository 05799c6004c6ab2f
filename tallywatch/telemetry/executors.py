"""I/O and memory metrics derived from executor counters and gauges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.quantities import safe_ratio
from tallywatch.functions.times import utc_minute
from tallywatch.telemetry.listings import EXECUTORS
from tallywatch.telemetry.polls import (
    EXECUTOR_KEYS,
    LagFunction,
    decode_polls,
    entries,
    extract_observations,
    with_previous,
)

FLOW_COUNTERS = {
    "read": "total_input_bytes",
    "write": "total_output_bytes",
    "shuffle": "total_shuffle_write",
}
BYTE_COUNTERS = EXECUTORS.only(*FLOW_COUNTERS.values())


def exclude_driver(executors: DataFrame) -> DataFrame:
    """Filter out the driver's own entry from the executor list."""
    return executors.where(F.col("executor_id") != "driver")


def compute_byte_deltas(
    polls: DataFrame, lag_fn: LagFunction = with_previous
) -> DataFrame:
    """Compute each byte counter's increase since the executor's previous observation, or from 0 for the first.

    A counter that decreases emits no row, and its lower value becomes the new baseline.
    """
    lagged = lag_fn(exclude_driver(entries(polls, EXECUTORS)), EXECUTOR_KEYS)
    delta_cols = [
        (F.col(counter) - F.coalesce(F.col("previous")[counter], F.lit(0))).alias(flow)
        for flow, counter in FLOW_COUNTERS.items()
    ]
    deltas = lagged.unpivot(
        [*EXECUTOR_KEYS, "poll_id", "poll_ts"], delta_cols, "flow", "delta_bytes"
    )
    positive_deltas = deltas.where(F.col("delta_bytes") > 0)
    return positive_deltas.select(
        "cluster_id",
        "poll_id",
        "executor_id",
        "flow",
        "poll_ts",
        "app_id",
        "delta_bytes",
    )


def executor_flows(docs: DataFrame) -> DataFrame:
    """Return read, write and shuffle byte deltas for all recorded polls."""
    return compute_byte_deltas(decode_polls(docs, BYTE_COUNTERS))


def flow_throughput(deltas: DataFrame) -> DataFrame:
    """Sum each flow's byte deltas by cluster and UTC minute."""
    totals = (
        F.sum(F.when(F.col("flow") == flow, F.col("delta_bytes")).otherwise(0)).alias(
            f"{flow}_bytes"
        )
        for flow in FLOW_COUNTERS
    )
    by_minute = deltas.groupBy(
        "cluster_id", utc_minute("poll_ts").alias("minute_start")
    )
    return by_minute.agg(*totals, F.count("*").alias("flow_count"))


def executor_memory_peaks(docs: DataFrame, threshold_percent: int = 90) -> DataFrame:
    """Find each executor's peak memory (earliest on ties) and count readings at or above ``threshold_percent``."""
    used = F.col("memory_used")
    limit = F.col("max_memory")
    peaks = (
        extract_observations(docs, EXECUTORS.only("memory_used", "max_memory"))
        .groupBy(*EXECUTOR_KEYS)
        .agg(
            F.count("*").alias("sightings"),
            F.max(F.struct(used, -F.col("poll_id"), "poll_ts", limit)).alias("peak"),
            F.count_if((limit > 0) & (used * 100 >= limit * threshold_percent)).alias(
                "tight_sightings"
            ),
        )
    )
    return peaks.select(
        *EXECUTOR_KEYS,
        "sightings",
        F.col("peak.memory_used").alias("peak_bytes"),
        F.col("peak.poll_ts").alias("peak_ts"),
        "peak.max_memory",
        safe_ratio(F.col("peak.memory_used"), F.col("peak.max_memory")).alias(
            "peak_share"
        ),
        "tight_sightings",
    )
