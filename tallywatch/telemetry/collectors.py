"""Collector health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import micros_between, utc_date
from tallywatch.operators.windows import with_running
from tallywatch.storage import checkpoint
from tallywatch.telemetry.listings import DRIVER_LISTINGS, PODS
from tallywatch.telemetry.polls import (
    CLUSTER_KEYS,
    POLL_KEYS,
    parse_fetches,
    poll_order,
)


def poll_health(docs: DataFrame) -> DataFrame:
    """Report failed fetches, duplicate deliveries, maximum lag and out-of-order polls per cluster and UTC day.

    A poll counts towards ``overtaken_polls`` if a later poll of its cluster, from any day, was received first.
    """
    is_connected = F.col("app_id").isNotNull()
    failed_fetch_count = sum(
        (is_connected & F.col(listing.column).isNull()).cast("int")
        for listing in DRIVER_LISTINGS
    )
    deliveries = parse_fetches(
        docs, *(listing.only() for listing in (PODS, *DRIVER_LISTINGS))
    ).select(
        *POLL_KEYS,
        "received_ts",
        F.col("pods").isNull().alias("pods_failed"),
        is_connected.alias("connected"),
        failed_fetch_count.alias("failed_lists"),
    )
    polls = checkpoint(
        deliveries.groupBy(*deliveries.columns).agg(F.count("*").alias("copies"))
    )
    with_first_arrival = with_running(
        polls,
        poll_order(CLUSTER_KEYS).reversed(),
        {"first_arrival": (F.min, F.col("received_ts"))},
    )
    return with_first_arrival.groupBy(
        "cluster_id", utc_date("poll_ts").alias("poll_date")
    ).agg(
        F.count("*").alias("polls"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if("pods_failed").alias("failed_pod_fetches"),
        F.count_if("connected").alias("connected_polls"),
        F.sum("failed_lists").alias("failed_status_fetches"),
        F.count_if(F.col("first_arrival") < F.col("received_ts")).alias(
            "overtaken_polls"
        ),
        F.floor(F.max(micros_between("poll_ts", "received_ts")) / 1000).alias(
            "max_lag_ms"
        ),
    )
