"""Last known driver status for each cluster: connection, application, jobs, stages and executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import count_where, length_or_zero, sum_field
from tallywatch.telemetry.listings import DRIVER_LISTINGS


def get_last_known_state(
    polls: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Return each cluster's latest poll, latest application and latest successful fetch of each listing.

    Each field is tagged with its source poll ID, so merging new polls into ``previous_state`` is
    order-independent and idempotent.
    """
    is_connected = F.col("app_id").isNotNull()
    state_cols = {
        "poll": F.struct("poll_id", is_connected.alias("connected")),
        "application": F.when(is_connected, F.struct("poll_id", "app_id")),
        **{
            listing.column: _tag_successful_fetch(F.col(listing.column))
            for listing in DRIVER_LISTINGS
        },
    }
    state = polls.select(
        "cluster_id", *(column.alias(name) for name, column in state_cols.items())
    )
    if previous_state is not None:
        state = state.unionByName(previous_state)
    return state.groupBy("cluster_id").agg(
        *(F.max_by(name, f"{name}.poll_id").alias(name) for name in state_cols)
    )


def driver_status(driver_state: DataFrame) -> DataFrame:
    """Format the output of ``get_last_known_state`` for display.

    The last application is retained after a disconnect. Listings from other applications become empty arrays.
    """
    app_id = F.col("application.app_id")
    listing_cols = (
        F.when(F.col(f"{name}.app_id") == app_id, F.col(f"{name}.entries"))
        .otherwise(F.array())
        .alias(name)
        for name in (listing.column for listing in DRIVER_LISTINGS)
    )
    return driver_state.select(
        "cluster_id",
        F.col("poll.poll_id").alias("last_poll_id"),
        "poll.connected",
        app_id,
        *listing_cols,
    )


def summarise_driver_status(status: DataFrame) -> DataFrame:
    """Replace the arrays returned by ``driver_status`` with counts and total shuffle write bytes."""
    metrics = {
        "job_count": length_or_zero("jobs"),
        "stage_count": length_or_zero("stages"),
        "executor_count": length_or_zero("executors"),
        "complete_stages": count_where(
            "stages", lambda stage: stage["status"] == "COMPLETE"
        ),
        "shuffle_write_bytes": sum_field("executors", "total_shuffle_write"),
    }
    return status.withColumns(metrics).drop(
        *(listing.column for listing in DRIVER_LISTINGS)
    )


def _tag_successful_fetch(entries: Column) -> Column:
    return F.when(
        entries.isNotNull(), F.struct("poll_id", "app_id", entries.alias("entries"))
    )
