"""Cluster capacity reports: core utilisation, call site profiling, job start delays and host reliability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.quantities import safe_ratio
from tallywatch.history.reviews import join_job_attempts
from tallywatch.history.tables import STAGE_ATTEMPT_KEY, History, task_failed
from tallywatch.operators.skew import salted_left_join, tiled_left_join
from tallywatch.storage import checkpoint

_HOUR_MS = 3_600_000


def allocation_efficiency(history: History) -> DataFrame:
    """Return allocated and used core hours of finished runs, by user, application name and allocation mode.

    An executor's cores count as allocated from when it is added until it is removed or its application ends.
    """
    executor_key = ["app_id", "executor_id"]
    group_cols = ["app_user", "app_name", "dynamic_allocation"]
    task_cols = ["executor_id", "duration_ms"]
    history = history.parsed_once(
        ["applications", "executors", "tasks"], [*group_cols, "cores", *task_cols]
    )
    tasks = history.tasks(*task_cols)
    usage = tasks.groupBy(*executor_key).agg(
        F.sum(F.greatest("duration_ms", F.lit(0))).alias("used_ms")
    )
    executors = history.added_executors("cores").join(usage, executor_key, "left")
    is_dynamic = F.lower("dynamic_allocation").eqNullSafe("true")
    runs = history.applications(*group_cols).withColumn(
        "dynamic_allocation", is_dynamic
    )
    finished = salted_left_join(executors, runs, ["app_id"], "executor_id").where(
        F.col("end_ms").isNotNull()
    )

    allocated_ms = F.sum(
        F.greatest(
            F.col("cores") * (F.coalesce("removed_ms", "end_ms") - F.col("added_ms")),
            F.lit(0),
        )
    )
    used_ms = F.coalesce(F.sum("used_ms"), F.lit(0))
    return finished.groupBy(*group_cols).agg(
        F.count_distinct("app_id").alias("runs"),
        F.count("*").alias("executors"),
        (allocated_ms / _HOUR_MS).alias("held_core_hours"),
        (used_ms / _HOUR_MS).alias("used_core_hours"),
        safe_ratio(used_ms, allocated_ms).alias("utilisation"),
    )


def call_site_profile(history: History) -> DataFrame:
    """Aggregate task time across all runs, by application name and call site (the stage name).

    Wasted time is the duration of unsuccessful tasks. Overhead is successful tasks' duration minus executor run time.
    """
    metric_cols = ["run_ms", "gc_ms", "cpu_ns"]
    history = history.parsed_once(
        ["applications", "stage_submissions", "stages", "tasks"],
        ["app_name", "stage_name", "duration_ms", *metric_cols],
    )
    succeeded = F.col("reason") == "Success"
    metric_exprs = {
        "tasks": F.lit(1),
        "task_ms": F.col("duration_ms"),
        "wasted_ms": F.when(~succeeded, F.col("duration_ms")).otherwise(0),
        **{
            name: F.when(succeeded, F.col(name)).otherwise(0)
            for name in ("run_ms", "gc_ms")
        },
        "cpu_ms": F.when(succeeded, F.col("cpu_ns") / 1e6).otherwise(0.0),
    }
    by_attempt = history.tasks("duration_ms", *metric_cols).groupBy(*STAGE_ATTEMPT_KEY)
    attempts = by_attempt.agg(
        *(F.sum(expr).alias(name) for name, expr in metric_exprs.items())
    )
    sum_exprs = [F.sum(name).alias(name) for name in metric_exprs]
    call_site = F.coalesce("completion.stage_name", "submission.stage_name").alias(
        "call_site"
    )
    by_run = attempts.join(
        history.stage_attempts("stage_name"), list(STAGE_ATTEMPT_KEY), "left"
    ).groupBy("app_id", call_site)
    with_app_name = salted_left_join(
        by_run.agg(*sum_exprs),
        history.applications("app_name"),
        ["app_id"],
        "call_site",
    )
    call_site_totals = with_app_name.groupBy("app_name", "call_site").agg(
        F.count("*").alias("runs"), *sum_exprs
    )
    return call_site_totals.withColumns(
        {
            "overhead_ms": F.col("task_ms") - F.col("wasted_ms") - F.col("run_ms"),
            "time_share": F.try_divide(
                "task_ms", F.sum("task_ms").over(Window.partitionBy("app_name"))
            ),
        }
    )


def job_start_delays(history: History) -> DataFrame:
    """Return the delay from submission to first task launch (e.g. executor startup) for each job that ran a task."""
    history = history.parsed_once(["jobs", "stage_submissions", "tasks"], ["stage_ids"])
    first_launches = (
        history.tasks()
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(F.min("launch_ms").alias("first_launch_ms"))
    )
    attempts = history.submitted_stages().join(first_launches, list(STAGE_ATTEMPT_KEY))
    job_stages = history.jobs("stage_ids").withColumn(
        "stage_id", F.explode("stage_ids")
    )
    delays = (
        join_job_attempts(job_stages, attempts)
        .groupBy(
            "app_id", "job_id", F.timestamp_millis("submitted_ms").alias("submitted_ts")
        )
        .agg(
            F.min(F.col("attempt.first_launch_ms") - F.col("submitted_ms")).alias(
                "wait_ms"
            )
        )
    )
    return delays.where(F.col("wait_ms").isNotNull())


def host_reliability(history: History, threshold: float = 3.0) -> DataFrame:
    """Compare each host's task failures with the number expected from its stage attempts' failure rates.

    This avoids flagging a host for running a faulty application. ``excess`` is the z-score of the failure
    count, assuming each attempt's failures are randomly distributed across its tasks; it is null for a host
    that never shared an attempt with mixed outcomes. ``suspect`` is true when ``excess`` exceeds ``threshold``.
    """
    host_counts = checkpoint(
        history.tasks("host")
        .where(F.col("host").isNotNull())
        .groupBy(*STAGE_ATTEMPT_KEY, "host")
        .agg(F.count("*").alias("tasks"), F.count_if(task_failed()).alias("failures"))
    )
    attempt_stats = host_counts.groupBy(*STAGE_ATTEMPT_KEY).agg(
        F.sum("tasks").alias("all_tasks"),
        (F.sum("failures") / F.sum("tasks")).alias("rate"),
    )
    tasks = F.col("tasks")
    all_tasks = F.col("all_tasks")
    failure_rate = F.col("rate")
    variance = (
        tasks
        * failure_rate
        * (1 - failure_rate)
        * F.try_divide(all_tasks - tasks, all_tasks - 1)
    )
    host_stats = (
        tiled_left_join(
            host_counts, attempt_stats, STAGE_ATTEMPT_KEY, F.hash("host") % 16
        )
        .groupBy("host")
        .agg(
            F.sum(tasks).alias("tasks"),
            F.sum("failures").alias("failures"),
            F.sum(tasks * failure_rate).alias("expected_failures"),
            safe_ratio(
                F.sum(F.col("failures") - tasks * failure_rate), F.sqrt(F.sum(variance))
            ).alias("excess"),
        )
    )
    return host_stats.withColumn(
        "suspect", F.coalesce(F.round("excess", 6) > threshold, F.lit(False))
    )
