"""Reconstruct each cluster's pod table over time.

A deleted pod is retained with status ``removing``, from the first successful fetch that omits it until
it reappears or a fetch's timestamp is more than the grace period after that one. This module does not
assume a fixed polling interval or a monotonic collector clock.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions.arrays import index_of, full_outer_join_arrays
from tallywatch.functions.quantities import format_bytes, safe_ratio
from tallywatch.operators.ranking import latest_per_key
from tallywatch.operators.windows import with_neighbours, with_running
from tallywatch.storage import Workspace, materialize_to_parquet
from tallywatch.telemetry.listings import EXECUTORS, PODS, STARTING_PHASES
from tallywatch.telemetry.polls import (
    CLUSTER_KEYS,
    POLL_KEYS,
    changed_entries,
    pod_lists,
    poll_order,
    extract_observations,
)

GRACE_PERIOD = timedelta(seconds=5)
REMOVING = "removing"
POD_TABLE = PODS.only("status", "role", "ready", "created")
LABELLED_PODS = PODS.only(*POD_TABLE.fields, "labels")

# Number of fetches after a deletion that the window covers. Removals pending longer are resolved iteratively.
_LOOK_AHEAD = 8
# Maximum array size when exploding long ranges of fetch numbers.
_BLOCK_SIZE = 4096


def pod_state(docs: DataFrame, grace: timedelta = GRACE_PERIOD) -> DataFrame:
    """Return the pod table as of every successful pod fetch."""
    rows = _pod_rows(pod_lists(docs, *POD_TABLE.fields), grace).where(
        F.col("name").isNotNull()
    )
    return rows.select("cluster_id", "poll_id", "name", "poll_ts", *POD_TABLE.fields)


def live_executor_pods(docs: DataFrame, grace: timedelta = GRACE_PERIOD) -> DataFrame:
    """Return each poll's executor pods that have not succeeded, including failed and ``removing`` pods."""
    rows = _pod_rows(pod_lists(docs, "status", "role", "ready"), grace).where(
        _is_live_executor()
    )
    return rows.select("cluster_id", "poll_id", "name", "poll_ts", "status", "ready")


def cluster_summary_aggregates() -> list[Column]:
    """Return pod table aggregates: live executor count, driver presence and whether the object store is running."""
    return [
        F.count_if(_is_live_executor()).alias("executor_pods"),
        (F.count_if(F.col("role").isin("jupyter", "driver")) > 0).alias(
            "driver_present"
        ),
        (
            F.count_if((F.col("role") == "minio") & (F.col("status") == "Running")) > 0
        ).alias("storage_running"),
    ]


def cluster_summary(docs: DataFrame, grace: timedelta = GRACE_PERIOD) -> DataFrame:
    """Compute ``cluster_summary_aggregates`` for every successful pod fetch, including empty ones."""
    return (
        _pod_rows(pod_lists(docs, "status", "role"), grace)
        .groupBy(*POLL_KEYS)
        .agg(*cluster_summary_aggregates())
    )


def executor_report(docs: DataFrame, grace: timedelta = GRACE_PERIOD) -> DataFrame:
    """Left join live executor pods to the same poll's executor metrics on their application and executor ID labels."""
    pods = _pod_rows(
        pod_lists(docs, "status", "role", "app_id", "executor_id"), grace
    ).where(_is_live_executor())
    metrics = extract_observations(docs, EXECUTORS).drop("poll_ts")
    status = F.col("status")
    active_tasks = F.col("active_tasks")
    activity = (
        F.when(status == REMOVING, "shutting down...")
        .when(active_tasks.isNotNull(), F.concat(active_tasks, F.lit(" active")))
        .when(status.isin(*STARTING_PHASES), "starting...")
        .otherwise("idle")
    )
    return pods.join(
        metrics, ["cluster_id", "poll_id", "app_id", "executor_id"], "left"
    ).select(
        "cluster_id",
        "poll_id",
        "name",
        "status",
        "executor_id",
        "total_tasks",
        "completed_tasks",
        safe_ratio(F.col("completed_tasks"), F.col("total_tasks")).alias("progress"),
        "total_input_bytes",
        "total_output_bytes",
        "total_shuffle_read",
        "total_shuffle_write",
        F.concat(
            format_bytes(F.col("memory_used")),
            F.lit(" / "),
            format_bytes(F.col("max_memory")),
        ).alias("memory"),
        activity.alias("activity"),
        ((status == "Running") & (F.coalesce(active_tasks, F.lit(0)) > 0)).alias(
            "busy"
        ),
    )


def get_latest_pod_states(
    fetch_pairs: DataFrame,
    previous_states: DataFrame | None = None,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Return each pod's state after the last fetch: present, ``removing`` since ``missed_ts``, or ``expired``.

    ``previous_states`` is the result from before ``fetch_pairs``. Its ``removing`` pods are rechecked for expiry.
    """
    running_aggs = {
        "clock": (F.max, F.col("poll_ts")),
        "final_poll_id": (F.max, F.col("poll_id")),
    }
    with_maxima = with_running(
        fetch_pairs, poll_order(CLUSTER_KEYS).reversed(), running_aggs
    )
    is_final = F.col("poll_id") == F.col("final_poll_id")
    is_deleted = F.col("after").isNull()
    states = (
        changed_entries(with_maxima, PODS, also=is_final)
        .where(is_final | is_deleted)
        .withColumn(
            "pod",
            F.coalesce("after", F.col("before").withField("status", F.lit(REMOVING))),
        )
        .select(
            "cluster_id",
            "pod.*",
            F.when(is_deleted, F.col("previous_poll_id"))
            .otherwise(F.col("poll_id"))
            .alias("last_seen_poll_id"),
            F.when(is_deleted, F.col("poll_ts")).alias("missed_ts"),
            "clock",
        )
    )
    if previous_states is not None:
        max_poll_ts = fetch_pairs.groupBy(*CLUSTER_KEYS).agg(
            F.max("poll_ts").alias("clock")
        )
        states = states.unionByName(
            previous_states.where(F.col("missed_ts").isNotNull()).join(
                max_poll_ts, "cluster_id"
            )
        )
    is_expired = F.coalesce(F.col("clock") > F.col("missed_ts") + grace, F.lit(False))
    return (
        latest_per_key(states, ["cluster_id", "name"], "last_seen_poll_id")
        .withColumn("expired", is_expired)
        .drop("clock")
    )


def _is_live_executor() -> Column:
    return (F.col("role") == "executor") & (F.col("status") != "Succeeded")


def _pod_rows(pod_fetches: DataFrame, grace: timedelta) -> DataFrame:
    """Return one row per fetch and pod in the table, plus a row with null pod fields for each empty fetch."""
    timeline = materialize_to_parquet(
        _build_fetch_timeline(pod_fetches), "pod-timeline"
    )
    deadline = F.col("poll_ts") + grace

    def ends_grace_period(fetch: Column) -> Column:
        return (fetch["poll_ts"] > deadline) | F.array_contains(
            fetch["returned"], F.col("pod.name")
        )

    end_index = index_of(F.transform("onwards", ends_grace_period), F.lit(True))
    removals = timeline.withColumn("pod", F.explode("vanished")).withColumn(
        "ends_at", F.nullif(end_index, F.lit(-1))
    )
    grace_fetches = F.slice("onwards", 1, F.coalesce("ends_at", F.lit(_LOOK_AHEAD)))
    retained = removals.select("cluster_id", "pod", F.inline(grace_fetches)).drop(
        "returned"
    )
    pending = removals.where(
        F.col("ends_at").isNull() & (F.size("onwards") > _LOOK_AHEAD)
    )
    if not pending.isEmpty():
        resolved = _resolve_pending_removals(
            pending.select("cluster_id", "poll_id", "pod", deadline.alias("deadline")),
            timeline,
        )
        retained = retained.unionByName(resolved)
    removing = retained.select(*POLL_KEYS, "pod.*").withColumn(
        "status", F.lit(REMOVING)
    )
    return timeline.select(*POLL_KEYS, F.inline_outer("pods")).unionByName(removing)


def _build_fetch_timeline(pod_fetches: DataFrame) -> DataFrame:
    """Add each fetch's newly deleted pods (``vanished``) and, if any, the look-ahead starting at it (``onwards``)."""
    fetch = F.struct("poll_id", "poll_ts", F.col("pods.name").alias("returned"))

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        look_ahead = F.collect_list(fetch).over(window.rowsBetween(0, _LOOK_AHEAD))
        return {"earlier_pods": F.lag("pods").over(window), "onwards": look_ahead}

    def with_reappeared_pods(later_fetch: Column) -> Column:
        return later_fetch.withField(
            "returned", F.array_intersect("vanished.name", later_fetch["returned"])
        )

    pairs = full_outer_join_arrays(F.col("earlier_pods"), F.col("pods"), PODS.key)
    deleted_pods = F.filter(pairs, lambda pair: pair["after"].isNull())["before"]
    windowed = with_neighbours(
        pod_fetches,
        poll_order(CLUSTER_KEYS),
        build_window_columns,
        behind=1,
        ahead=_LOOK_AHEAD,
    )
    with_deletions = windowed.withColumn(
        "vanished",
        F.when(F.col("earlier_pods.name") != F.col("pods.name"), deleted_pods),
    )
    look_ahead = F.when(
        F.array_size("vanished") > 0, F.transform("onwards", with_reappeared_pods)
    )
    return with_deletions.select(
        *POLL_KEYS, "pods", "vanished", look_ahead.alias("onwards")
    )


def _resolve_pending_removals(pending: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the fetches beyond the look-ahead window at which each deleted pod is still retained.

    Each iteration searches four times as far for the first fetch that is past the deadline, lists the pod again
    or does not exist. It stores one row per pending removal, and scans a constant multiple of its output rows.
    """
    pod_keys = ["cluster_id", "name"]
    with Workspace(pending.sparkSession, "grace-periods") as workspace:
        numbered = with_running(
            timeline.select(*POLL_KEYS),
            poll_order(CLUSTER_KEYS),
            {"turn": (F.sum, F.lit(1))},
        )
        fetches = workspace.table("fetches", numbered)
        pending = pending.withColumn("name", F.col("pod.name")).join(
            fetches.drop("poll_ts"), ["cluster_id", "poll_id"]
        )
        pending = workspace.table(
            "waits", pending.withColumnRenamed("turn", "missed").drop("poll_id")
        )
        listed_pods = timeline.select(
            "cluster_id", "poll_id", F.explode("pods.name").alias("name")
        )
        observations = workspace.table(
            "returns",
            listed_pods.join(pending.select(pod_keys).distinct(), pod_keys).withColumn(
                "back", F.lit(True)
            ),
        )

        ends_grace_period = (
            F.col("poll_id").isNull()
            | (F.col("poll_ts") > F.col("deadline"))
            | F.col("back")
        )
        end = F.min(F.when(ends_grace_period, F.col("turn"))).alias("end")
        resolved_dfs, offset = [], _LOOK_AHEAD
        while not pending.isEmpty():
            candidates = _explode_fetch_range(
                pending, F.col("missed") + offset, F.col("missed") + 4 * offset
            )
            joined = candidates.join(fetches, ["cluster_id", "turn"], "left").join(
                observations, [*pod_keys, "poll_id"], "left"
            )
            with_end = workspace.table(
                f"from {offset}", joined.groupBy(pending.columns).agg(end)
            )
            resolved_dfs.append(with_end.where(F.col("end").isNotNull()))
            pending, offset = (
                with_end.where(F.col("end").isNull()).drop("end"),
                4 * offset,
            )
        retained = _explode_fetch_range(
            reduce(DataFrame.union, resolved_dfs),
            F.col("missed") + _LOOK_AHEAD,
            F.col("end"),
        )
        return materialize_to_parquet(
            retained.join(fetches, ["cluster_id", "turn"]).select(*POLL_KEYS, "pod"),
            "long-waits",
        )


def _explode_fetch_range(removals: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each removal into one row per fetch number (``turn``) in ``[start, end)``. Requires ``end > start``."""
    blocks = removals.withColumn(
        "turn", F.explode(F.sequence(start, end - 1, F.lit(_BLOCK_SIZE)))
    )
    return blocks.withColumn(
        "turn",
        F.explode(F.sequence("turn", F.least(F.col("turn") + _BLOCK_SIZE, end) - 1)),
    )
