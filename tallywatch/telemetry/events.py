"""Detect events by comparing each poll with the previous one.

The detectors take decoded polls and a ``lag_fn`` that attaches the previous poll. Batch and streaming
jobs differ only in that argument, so both emit the same events by construction.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import evaluate_once
from tallywatch.functions.times import format_utc_time
from tallywatch.operators.ranking import top_n_per_group
from tallywatch.telemetry.listings import PODS, STAGES
from tallywatch.telemetry.polls import (
    APPLICATION_KEYS,
    CLUSTER_KEYS,
    POLL_KEYS,
    LagFunction,
    changed_entries,
    decode_polls,
    filter_successful_fetches,
    unnest,
    with_previous,
)

# The fields that must be decoded for the detectors.
POD_PHASES = PODS.only("status", "role")
STAGE_PROGRESS = STAGES.only("name", "status", "shuffle_write_bytes")

FEED_SCHEMA = (
    "cluster_id string, poll_id bigint, type string, entity string, poll_ts timestamp, "
    "clock string, action string, cause string, message string"
)

# Maps a pod's (role, new phase) to (action, message template). A phase of None means the pod was deleted.
POD_EVENTS = {
    ("driver", "Pending"): ("creating", "[PENDING] Driver Pod [%s] creating..."),
    ("driver", "Running"): ("started", "[DRIVER] Driver Pod [%s] started"),
    ("driver", "Succeeded"): ("completed", "[OK] Driver Pod [%s] completed"),
    ("driver", None): ("destroyed", "[OK] Driver Pod [%s] destroyed"),
    ("executor", "Pending"): ("creating", "[PENDING] Executor Pod [%s] creating..."),
    ("executor", "Running"): ("started", "[EXECUTOR] Executor Pod [%s] started"),
    ("executor", "Succeeded"): ("destroyed", "[OK] Executor Pod [%s] destroyed"),
    ("executor", None): ("destroyed", "[OK] Executor Pod [%s] destroyed"),
}
# (action, message template) for the remaining events.
POD_FAILED = ("failed", "[ERROR] Pod [%s] failed")
SHUFFLE_STARTED = (
    "triggered",
    "[SHUFFLE] Stage %s triggered — data exchange between executors",
)
STAGE_COMPLETED = ("completed", "[OK] Stage %s completed (%s)")
CONNECTED = ("connected", "[OK] Connected to Spark Driver API")
DISCONNECTED = ("disconnected", "[DISCONNECT] Spark Driver disconnected")

_POD_KEYS = ("cluster_id", "poll_id", "name", "poll_ts")
_STAGE_ATTEMPT_KEYS = ("cluster_id", "poll_id", "stage_id", "attempt_id")


def pair_pod_fetches(
    polls: DataFrame, lag_fn: LagFunction = with_previous
) -> DataFrame:
    """Pair each successful pod fetch with the ``previous`` successful fetch for the same cluster."""
    return lag_fn(filter_successful_fetches(polls, PODS), CLUSTER_KEYS)


def pod_changes(fetch_pairs: DataFrame) -> DataFrame:
    """Return all pod additions, phase changes and deletions. Non-reportable changes have a null action and message."""
    changes = changed_entries(fetch_pairs, PODS).where(
        ~F.col("before.status").eqNullSafe(F.col("after.status"))
    )
    pod = F.coalesce("after", "before")
    status = F.col("after.status")
    event_template = F.when(status == "Failed", F.lit(list(POD_FAILED)))
    for (role, phase), event in POD_EVENTS.items():
        event_template = event_template.when(
            (pod["role"] == role) & status.eqNullSafe(phase), F.lit(list(event))
        )
    return changes.select(
        *POLL_KEYS,
        "previous_poll_id",
        pod["name"].alias("name"),
        pod["role"].alias("role"),
        F.col("before.status").alias("previous_status"),
        status.alias("status"),
        event_template[0].alias("action"),
        F.when(status.isNull(), "absence").otherwise("change").alias("cause"),
        F.printf(event_template[1], pod["name"]).alias("message"),
    )


def reportable_pod_changes(fetch_pairs: DataFrame) -> DataFrame:
    """Return the pod changes that map to an event."""
    return (
        pod_changes(fetch_pairs)
        .where(F.col("action").isNotNull())
        .select(*_POD_KEYS, "role", "action", "cause", "message")
    )


def pod_events(polls: DataFrame, lag_fn: LagFunction = with_previous) -> DataFrame:
    """Detect lifecycle events for driver and executor pods, and failures for pods of any role."""
    return reportable_pod_changes(pair_pod_fetches(polls, lag_fn))


def stage_events(polls: DataFrame, lag_fn: LagFunction = with_previous) -> DataFrame:
    """Detect shuffle starts and stage attempt completions since the application's previous successful fetch.

    A shuffle start requires the previous fetch to list the attempt with zero shuffle bytes written. A
    completion is also emitted for an attempt that is already complete when first observed.
    """
    before, after = F.col("before"), F.col("after")
    stage_name = F.when(
        after["name"] == "", F.concat(F.lit("Stage "), after["stage_id"])
    ).otherwise(after["name"])
    shuffle_started = (before["shuffle_write_bytes"] == 0) & (
        after["shuffle_write_bytes"] > 0
    )
    completed = (after["status"] == "COMPLETE") & ~before["status"].eqNullSafe(
        "COMPLETE"
    )
    events = F.array(
        F.when(
            shuffle_started,
            _format_event(SHUFFLE_STARTED, after["stage_id"]).withField(
                "type", F.lit("shuffle")
            ),
        ),
        F.when(
            completed,
            _format_event(STAGE_COMPLETED, after["stage_id"], stage_name).withField(
                "type", F.lit("stage")
            ),
        ),
    )
    changes = changed_entries(
        lag_fn(filter_successful_fetches(polls, STAGES), APPLICATION_KEYS), STAGES
    )
    return unnest(
        changes.select(*POLL_KEYS, "app_id", "after.*", events.alias("raised")),
        "raised",
    )


def connection_events(
    polls: DataFrame, lag_fn: LagFunction = with_previous
) -> DataFrame:
    """Detect driver connects and disconnects. Clusters start disconnected; switching applications emits no event."""
    app_id = F.col("app_id")
    previous_app_id = F.col("previous.app_id")
    changes = lag_fn(polls.select(*POLL_KEYS, "app_id"), CLUSTER_KEYS).where(
        app_id.isNull() != previous_app_id.isNull()
    )
    event = F.when(app_id.isNotNull(), _format_event(CONNECTED)).otherwise(
        _format_event(DISCONNECTED)
    )
    return changes.select(
        *POLL_KEYS,
        F.coalesce(app_id, previous_app_id).alias("app_id"),
        event["action"].alias("action"),
        event["message"].alias("message"),
    )


def build_event_feed(
    pods: DataFrame | None = None,
    stages: DataFrame | None = None,
    connections: DataFrame | None = None,
) -> DataFrame:
    """Union the given detector outputs into one DataFrame with ``FEED_SCHEMA``."""
    attempt = F.format_string("%s/%s.%s", "app_id", "stage_id", "attempt_id")
    sources = [
        (pods, {"type": F.lit("pod"), "entity": F.col("name")}),
        (stages, {"entity": attempt, "cause": F.lit("change")}),
        (
            connections,
            {
                "type": F.lit("spark"),
                "entity": F.col("app_id"),
                "cause": F.lit("change"),
            },
        ),
    ]
    utc_time = format_utc_time("poll_ts").alias("clock")
    columns = [
        "cluster_id",
        "poll_id",
        "type",
        "entity",
        "poll_ts",
        utc_time,
        "action",
        "cause",
        "message",
    ]
    event_dfs = [
        events.withColumns(extra_cols).select(*columns)
        for events, extra_cols in sources
        if events is not None
    ]
    return reduce(DataFrame.unionByName, event_dfs)


def pod_transitions(docs: DataFrame) -> DataFrame:
    """Return reportable phase transitions. A pod that reappears has no previous status, so it is reported again."""
    changes = pod_changes(pair_pod_fetches(decode_polls(docs, POD_PHASES)))
    transitions = changes.where(
        (F.col("cause") == "change") & F.col("action").isNotNull()
    )
    return transitions.select(
        *_POD_KEYS, "role", "previous_status", "status", "action", "message"
    )


def pod_deletions(docs: DataFrame) -> DataFrame:
    """Return pods of any role present in one successful fetch but not the next, with the latter's timestamp."""
    deletions = pod_changes(pair_pod_fetches(decode_polls(docs, POD_PHASES))).where(
        F.col("cause") == "absence"
    )
    renamed = deletions.withColumnsRenamed(
        {"previous_poll_id": "last_seen_poll_id", "previous_status": "last_status"}
    )
    return renamed.select(
        *_POD_KEYS, "last_seen_poll_id", "role", "last_status", "message"
    )


def shuffle_starts(docs: DataFrame) -> DataFrame:
    """Return the polls at which a stage attempt's shuffle write bytes go from zero to positive."""
    starts = stage_events(decode_polls(docs, STAGE_PROGRESS)).where(
        F.col("type") == "shuffle"
    )
    return starts.select(
        *_STAGE_ATTEMPT_KEYS, "poll_ts", "app_id", "shuffle_write_bytes", "message"
    )


def stage_completions(docs: DataFrame) -> DataFrame:
    """Return the polls at which a stage attempt is newly observed as complete."""
    completions = stage_events(decode_polls(docs, STAGE_PROGRESS)).where(
        F.col("type") == "stage"
    )
    return completions.select(
        *_STAGE_ATTEMPT_KEYS, "poll_ts", "app_id", "name", "message"
    )


def connection_changes(docs: DataFrame) -> DataFrame:
    """Return the driver connect and disconnect events for each cluster's collector."""
    return connection_events(decode_polls(docs))


def event_feed(docs: DataFrame) -> DataFrame:
    """Return all pod, shuffle, stage and connection events. Each JSON column is scanned and parsed once."""
    driver_polls = decode_polls(docs, STAGE_PROGRESS)
    # Keep the successful-fetch filter from being pushed below the shuffle, so two detectors can reuse the exchange.
    stage_polls = driver_polls.withColumn(
        STAGES.column, evaluate_once(F.col(STAGES.column))
    )
    return build_event_feed(
        pods=pod_events(decode_polls(docs, POD_PHASES)),
        stages=stage_events(stage_polls),
        connections=connection_events(driver_polls),
    )


def recent_events(feed: DataFrame, n: int = 50) -> DataFrame:
    """Return the latest ``n`` events per cluster, with the most recent at ``position`` 1."""
    latest = top_n_per_group(
        feed, CLUSTER_KEYS, [F.desc("poll_id"), F.desc("type"), F.desc("entity")], n
    )
    return latest.select(
        "cluster_id",
        "position",
        *(name for name in feed.columns if name != "cluster_id"),
    )


def _format_event(event: tuple[str, str], *values: Column) -> Column:
    action, template = event
    return F.struct(
        F.lit(action).alias("action"),
        F.format_string(template, *values).alias("message"),
    )
