"""Collapse runs of consecutive polls into one row each. Gaps in poll IDs or timestamps do not end a run."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions.arrays import count_where
from tallywatch.functions.times import seconds_between, utc_date
from tallywatch.operators.quantiles import exact_percentiles
from tallywatch.operators.windows import (
    AggregateFunction,
    collapse_runs,
    with_lead,
    with_neighbours,
    with_running,
)
from tallywatch.storage import checkpoint
from tallywatch.telemetry.executors import exclude_driver
from tallywatch.telemetry.listings import EXECUTORS, STARTING_PHASES
from tallywatch.telemetry.polls import (
    CLUSTER_KEYS,
    EXECUTOR_KEYS,
    POLL_KEYS,
    decode_polls,
    pod_lists,
    poll_order,
    extract_observations,
    unnest,
)


def pod_lifecycles(docs: DataFrame) -> DataFrame:
    """Return one row per consecutive run of a pod name's observations, with startup latency, lifetime and last status."""
    return _pod_lifetimes(docs).drop("first_status")


def pod_startup_latency(docs: DataFrame) -> DataFrame:
    """Compute exact startup latency percentiles per UTC day and role.

    Only pods first observed in a starting phase are counted; ``started`` is the number that reached ``Running``.
    """
    latency_ms = F.round(F.col("startup_seconds") * 1000).cast("long")
    starting_pods = _pod_lifetimes(docs).where(
        F.col("first_status").isin(*STARTING_PHASES)
    )
    startups = checkpoint(
        starting_pods.select(
            utc_date("first_seen_ts").alias("start_date"),
            "role",
            latency_ms.alias("wait_ms"),
        )
    )
    group_keys = ["start_date", "role"]
    percentiles = {
        "p50_ms": ("wait_ms", 50),
        "p95_ms": ("wait_ms", 95),
        "max_ms": ("wait_ms", 100),
    }
    counts = startups.groupBy(*group_keys).agg(
        F.count("*").alias("pods"), F.count("wait_ms").alias("started")
    )
    return counts.join(
        exact_percentiles(startups.dropna(), group_keys, percentiles),
        group_keys,
        "left",
    )


def connection_sessions(docs: DataFrame) -> DataFrame:
    """Return each run of polls connected to one application, and whether a disconnect or a switch ended it."""
    aggregates = _time_span_aggregates() | {"polls": (F.sum, F.lit(1))}
    runs = collapse_runs(
        decode_polls(docs),
        poll_order(CLUSTER_KEYS),
        F.col("app_id"),
        aggregates,
        preview=F.struct("app_id"),
    )
    next_run = F.col("next_run")
    ended_by = (
        F.when(next_run.isNull(), "open")
        .when(next_run["app_id"].isNull(), "disconnect")
        .otherwise("switch")
    )
    sessions = runs.where(F.col("value").isNotNull()).select(
        "cluster_id", "poll_id", "value", *aggregates, ended_by
    )
    return sessions.toDF(
        "cluster_id", "first_poll_id", "app_id", *aggregates, "ended_by"
    )


def executor_scaling(docs: DataFrame) -> DataFrame:
    """Return each change in a cluster's running executor pod count, and how long the new count lasted."""

    def count_executors(*phases: str) -> Column:
        return count_where(
            "pods",
            lambda pod: (pod["role"] == "executor") & pod["status"].isin(*phases),
        )

    aggregates = {
        "poll_ts": (_first, F.col("poll_ts")),
        "pending": (_first, count_executors(*STARTING_PHASES)),
    }
    fetches = pod_lists(docs, "status", "role")
    runs = collapse_runs(
        fetches,
        poll_order(CLUSTER_KEYS),
        count_executors("Running"),
        aggregates,
        preview=F.struct("poll_ts"),
    )
    running_count = F.col("value")
    previous_count = F.coalesce("previous_run.expected", F.lit(0))
    return runs.where(running_count != previous_count).select(
        *POLL_KEYS,
        previous_count.alias("previous_running"),
        running_count.alias("running"),
        "pending",
        F.when(running_count > previous_count, "up")
        .otherwise("down")
        .alias("direction"),
        seconds_between("poll_ts", "next_run.poll_ts").alias("held_seconds"),
    )


def executor_idle_periods(docs: DataFrame, min_seconds: float = 120) -> DataFrame:
    """Return periods of at least ``min_seconds`` in which an active executor had no running or newly assigned tasks."""
    counters = EXECUTORS.only(
        "is_active", "active_tasks", "total_tasks", "total_shuffle_write"
    )
    is_idle = F.col("is_active") & (F.col("active_tasks") == 0)
    aggregates = _time_span_aggregates() | {
        "holds_shuffle": (_last, F.col("total_shuffle_write") > 0)
    }
    observations = exclude_driver(extract_observations(docs, counters))
    runs = collapse_runs(
        observations,
        poll_order(EXECUTOR_KEYS),
        F.when(is_idle, F.col("total_tasks")),
        aggregates,
    )
    idle_periods = runs.where(F.col("value").isNotNull()).select(
        *EXECUTOR_KEYS,
        F.col("poll_id").alias("first_poll_id"),
        "start_ts",
        "end_ts",
        seconds_between("start_ts", "end_ts").alias("idle_seconds"),
        "holds_shuffle",
    )
    return idle_periods.where(F.col("idle_seconds") >= min_seconds)


def storage_outages(docs: DataFrame) -> DataFrame:
    """Return runs of successful pod fetches with no running object store, with counts of the affected pods.

    Distinct counts cannot be merged from partial aggregates, so each fetch in an outage gets that outage's key.
    """

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "was_down": F.lag("down", default=False).over(window),
            "next_ts": F.lead("poll_ts").over(window),
        }

    order = poll_order(CLUSTER_KEYS)
    is_storage_up = F.exists(
        "pods", lambda pod: (pod["role"] == "minio") & (pod["status"] == "Running")
    )
    fetches = pod_lists(docs, "status", "role").withColumns(
        {"down": ~is_storage_up, "pods": F.when(~is_storage_up, F.col("pods"))}
    )
    outage_fetches = checkpoint(
        with_neighbours(
            fetches, order, build_lag_lead_columns, behind=1, ahead=1
        ).where("down")
    )
    labelled = with_running(
        outage_fetches,
        order,
        {"first_poll_id": (F.max, F.when(~F.col("was_down"), F.col("poll_id")))},
    )

    outage_keys = ["cluster_id", "first_poll_id"]
    grouped_pods = labelled.select(
        "*", F.posexplode_outer("pods").alias("place", "pod")
    ).groupBy(*outage_keys, "pod.name")
    pod_stats = grouped_pods.agg(
        F.min(F.struct("poll_id", "poll_ts")).alias("first"),
        F.max(F.struct("poll_id", "next_ts")).alias("last"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("polls_headed"),
        F.bool_or(
            (F.col("pod.role") == "executor") & (F.col("pod.status") == "Running")
        ).alias("exposed"),
        F.bool_or(F.col("pod.status") == "Failed").alias("failed"),
    )
    return pod_stats.groupBy(*outage_keys).agg(
        F.min("first")["poll_ts"].alias("start_ts"),
        F.max("last")["next_ts"].alias("recovered_ts"),
        F.sum("polls_headed").alias("polls"),
        F.count_if("exposed").alias("exposed_executors"),
        F.count_if("failed").alias("failed_pods"),
    )


def _pod_lifetimes(docs: DataFrame) -> DataFrame:
    """Group pod observations into lifetimes, each spanning consecutive successful fetches that include the pod."""
    fetches = with_lead(
        pod_lists(docs, "status", "role"),
        poll_order(CLUSTER_KEYS),
        "next",
        F.struct("poll_id", "poll_ts"),
    )
    aggregates = {
        "first_seen_ts": (_first, F.col("poll_ts")),
        "first_status": (_first, F.col("status")),
        "sightings": (F.sum, F.lit(1)),
        "running_ts": (
            _first_non_null,
            F.when(F.col("status") == "Running", F.col("poll_ts")),
        ),
        "final": (
            _last,
            F.struct("role", "status", F.col("next.poll_ts").alias("gone_ts")),
        ),
    }
    pod_order = poll_order(["cluster_id", "name"])
    lifetimes = collapse_runs(
        unnest(fetches, "pods"),
        pod_order,
        F.col("poll_id"),
        aggregates,
        expects=F.col("next.poll_id"),
    )
    return lifetimes.select(
        "cluster_id",
        "name",
        F.col("poll_id").alias("first_poll_id"),
        "first_seen_ts",
        "first_status",
        "sightings",
        "final.role",
        F.col("final.status").alias("last_status"),
        seconds_between("first_seen_ts", "running_ts").alias("startup_seconds"),
        "final.gone_ts",
        seconds_between("first_seen_ts", "final.gone_ts").alias("lifetime_seconds"),
    )


def _first(column: str) -> Column:
    return F.min_by(column, "poll_id")


def _first_non_null(column: str) -> Column:
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("poll_id")))


def _last(column: str) -> Column:
    return F.max_by(column, "poll_id")


def _time_span_aggregates() -> dict[str, tuple[AggregateFunction, Column]]:
    return {"start_ts": (_first, F.col("poll_ts")), "end_ts": (_last, F.col("poll_ts"))}
