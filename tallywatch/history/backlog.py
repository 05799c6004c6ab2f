"""Task backlog analysis: periods when tasks were queued for cores, and executor scale-up during them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.history.tables import STAGE_ATTEMPT_KEY, History
from tallywatch.operators.skew import salted_left_join
from tallywatch.operators.windows import Ordering, with_running
from tallywatch.storage import checkpoint

_DELTA_COLUMNS = ("waiting", "tasks", "wait_ms", "executors", "added")


def task_waits(history: History) -> DataFrame:
    """Return first task attempts that waited between stage submission (``queued_ms``) and launch (``launch_ms``)."""
    queued_ms = F.coalesce("submission.submitted_ms", "completion.submitted_ms").alias(
        "queued_ms"
    )
    first_attempts_df = (
        history.tasks("task_attempt")
        .where(F.col("task_attempt") == 0)
        .select(*STAGE_ATTEMPT_KEY, "task_id", "launch_ms")
    )
    waits_df = salted_left_join(
        first_attempts_df,
        history.stage_attempts().select(*STAGE_ATTEMPT_KEY, queued_ms),
        STAGE_ATTEMPT_KEY,
        "task_id",
    )
    return waits_df.where(F.col("launch_ms") > F.col("queued_ms"))


def task_backlog_spells(history: History, min_duration_ms: int = 1000) -> DataFrame:
    """Return each continuous period in which an application had queued tasks, with initial and added executor counts.

    Uses a sweep line over the start and end events of task waits and executor lifetimes to avoid a range join.
    """
    history = history.parsed_once(
        ["tasks", "stage_submissions", "stages", "executors"], ["task_attempt"]
    )
    queued_ms = F.col("queued_ms")
    launch_ms = F.col("launch_ms")
    wait_events = F.array(
        _delta_event(queued_ms, waiting=1, tasks=1, wait_ms=launch_ms - queued_ms),
        _delta_event(launch_ms, waiting=-1),
    )
    removed_ms = F.when(
        F.col("removed_ms").isNotNull(), F.greatest("removed_ms", "added_ms")
    )
    executor_events = F.array(
        _delta_event(F.col("added_ms"), executors=1, added=1),
        _delta_event(removed_ms, executors=-1),
    )
    deltas_df = task_waits(history).select("app_id", F.inline(wait_events))
    deltas_df = deltas_df.union(
        history.added_executors().select("app_id", F.inline(executor_events))
    ).dropna()
    net_deltas_df = deltas_df.groupBy("app_id", "at").agg(
        *(F.sum(name).alias(name) for name in _DELTA_COLUMNS)
    )

    time_order = Ordering(["app_id"], ["at"], block_bits=[17])
    event_ms = F.col("at")
    queue_depth = F.col("queue")
    running_totals_df = with_running(
        net_deltas_df,
        time_order,
        {"queue": (F.sum, F.col("waiting")), "fleet": (F.sum, F.col("executors"))},
    )
    had_backlog = queue_depth > F.col("waiting")
    backlog_df = checkpoint(running_totals_df.where((queue_depth > 0) | had_backlog))
    sessionized_df = with_running(
        backlog_df, time_order, {"start_ms": (F.max, F.when(~had_backlog, event_ms))}
    )
    elapsed_ms = event_ms - F.col("start_ms")
    executors_added = F.when(had_backlog, F.col("added")).otherwise(0)
    periods_df = sessionized_df.groupBy(
        "app_id", F.timestamp_millis("start_ms").alias("start_ts")
    ).agg(
        F.max(elapsed_ms).alias("spell_ms"),
        F.sum("tasks").alias("tasks"),
        F.sum("wait_ms").alias("wait_ms"),
        F.max(queue_depth).alias("peak_waiting"),
        F.min_by("fleet", event_ms).alias("executors_at_start"),
        F.sum(executors_added).alias("executors_added"),
        F.min(F.when(executors_added > 0, elapsed_ms)).alias("scale_up_ms"),
    )
    return periods_df.where(F.col("spell_ms") >= min_duration_ms)


def _delta_event(event_ms: Column, **deltas: Column | int) -> Column:
    return F.struct(
        event_ms.alias("at"),
        *(
            F.lit(deltas.get(name, 0)).cast("long").alias(name)
            for name in _DELTA_COLUMNS
        )
    )
