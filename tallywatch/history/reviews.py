"""Summary reports for jobs, stages, executors and application runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions.quantities import safe_ratio
from tallywatch.history.tables import STAGE_ATTEMPT_KEY, BYTE_COUNTS, History
from tallywatch.operators.intervals import overlap_profile
from tallywatch.operators.skew import salted_left_join, tiled_left_join
from tallywatch.operators.windows import Ordering, with_neighbours
from tallywatch.storage import checkpoint


def stage_history(history: History) -> DataFrame:
    """Return each ended stage attempt's status and duration, with the count and byte totals of all its tasks."""
    stage_cols = ["stage_name", "planned_tasks", "failure_reason"]
    history = history.parsed_once(["stages", "tasks"], [*stage_cols, *BYTE_COUNTS])
    return _with_task_totals(history.ended_stages(*stage_cols), history).select(
        *STAGE_ATTEMPT_KEY,
        "stage_name",
        F.when(F.col("failure_reason").isNull(), "COMPLETE")
        .otherwise("FAILED")
        .alias("status"),
        "planned_tasks",
        (F.col("completed_ms") - F.col("submitted_ms")).alias("duration_ms"),
        "tasks",
        *BYTE_COUNTS,
    )


def join_job_attempts(job_stages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Left-join each job's stages to the attempts submitted while the job ran, as the struct ``attempt``.

    A stage that the job skipped, or reused from an earlier job, has a null ``attempt``.
    """
    attempt_submitted_ms = F.col("attempt.submitted_ms")
    join_conditions = [
        F.col("attempt.app_id") == F.col("app_id"),
        F.col("attempt.stage_id") == F.col("stage_id"),
        attempt_submitted_ms.between(
            F.col("submitted_ms"), F.coalesce("completed_ms", attempt_submitted_ms)
        ),
    ]
    return job_stages.join(
        attempts.select(F.struct("*").alias("attempt")), join_conditions, "left"
    )


def job_history(history: History) -> DataFrame:
    """Return each started job's status, duration and stage counts, with task and shuffle totals for the stages it ran."""
    history = history.parsed_once(
        ["jobs", "stages", "tasks"], ["succeeded", "stage_ids", "shuffle_write_bytes"]
    )
    status = (
        F.when(F.col("succeeded"), "SUCCEEDED")
        .when(~F.col("succeeded"), "FAILED")
        .otherwise("RUNNING")
    )
    job_stages = history.jobs("succeeded", "stage_ids").select(
        "app_id",
        "job_id",
        "submitted_ms",
        "completed_ms",
        status.alias("status"),
        F.size("stage_ids").cast("long").alias("stages_listed"),
        F.explode_outer("stage_ids").alias("stage_id"),
    )
    stages_run = F.count_distinct("attempt.stage_id")
    return (
        join_job_attempts(
            job_stages,
            _with_task_totals(history.ended_stages(), history, ["shuffle_write_bytes"]),
        )
        .groupBy(
            "app_id",
            "job_id",
            F.timestamp_millis("submitted_ms").alias("submitted_ts"),
            "status",
            (F.col("completed_ms") - F.col("submitted_ms")).alias("duration_ms"),
            "stages_listed",
        )
        .agg(
            stages_run.alias("stages_run"),
            (F.col("stages_listed") - stages_run).alias("stages_not_run"),
            *(
                F.coalesce(F.sum(f"attempt.{name}"), F.lit(0)).alias(name)
                for name in ("tasks", "shuffle_write_bytes")
            ),
        )
    )


def job_durations(history: History) -> DataFrame:
    """Return each finished job's timestamps, duration and result. Also supports a history built from streaming input."""
    return history.finished_jobs("succeeded").select(
        "app_id",
        "job_id",
        F.timestamp_millis("submitted_ms").alias("submitted_ts"),
        F.timestamp_millis("completed_ms").alias("completed_ts"),
        (F.col("completed_ms") - F.col("submitted_ms")).alias("duration_ms"),
        "succeeded",
    )


def executor_history(history: History) -> DataFrame:
    """Return each added executor's lifetime, removal reason, task totals and core utilisation."""
    agg_exprs = {
        "tasks": F.count("*"),
        "unsuccessful_tasks": F.count_if(F.col("reason") != "Success"),
        "task_ms": F.sum("duration_ms"),
        "gc_ms": F.sum("gc_ms"),
    }
    executor_key = ["app_id", "executor_id"]
    task_cols = ["executor_id", "duration_ms", "gc_ms"]
    executor_cols = ["cores", "removed_reason"]
    history = history.parsed_once(
        ["applications", "executors", "tasks"], [*task_cols, *executor_cols]
    )
    totals = (
        history.tasks(*task_cols)
        .groupBy(*executor_key)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    executors = (
        history.added_executors(*executor_cols)
        .join(totals, executor_key, "left")
        .fillna(0, list(agg_exprs))
    )
    ended_ms = F.coalesce("removed_ms", "end_ms")
    return salted_left_join(
        executors, history.applications(), ["app_id"], "executor_id"
    ).select(
        *executor_key,
        "cores",
        F.timestamp_millis("added_ms").alias("added_ts"),
        F.timestamp_millis(ended_ms).alias("ended_ts"),
        "removed_reason",
        *agg_exprs,
        safe_ratio(
            F.col("task_ms"), F.col("cores") * (ended_ms - F.col("added_ms"))
        ).alias("utilisation"),
    )


def stage_shuffle_exchange(history: History) -> DataFrame:
    """For each stage with parents, return the shuffle bytes they wrote and the bytes it read locally and remotely."""
    metric_cols = {
        "written": "shuffle_write_bytes",
        "remote": "remote_read_bytes",
        "local": "local_read_bytes",
    }
    history = history.parsed_once(
        ["stages", "tasks"], ["parent_ids", *metric_cols.values()]
    )
    by_stage = history.successful_tasks(*metric_cols.values()).groupBy(
        "app_id", F.col("stage_id").alias("source_id")
    )
    shuffle_totals = by_stage.agg(
        *(F.sum(column).alias(name) for name, column in metric_cols.items())
    )
    # Prepend the stage's own id to its parent ids so that a single join fetches the totals for all of them.
    source_ids = F.posexplode(F.array_prepend("parent_ids", F.col("stage_id"))).alias(
        "place", "source_id"
    )
    sources = (
        history.ended_stages("parent_ids")
        .where(F.size("parent_ids") > 0)
        .select("app_id", "stage_id", source_ids)
    )
    edges = sources.select(
        "app_id", "stage_id", "source_id", (F.col("place") > 0).alias("is_parent")
    ).distinct()

    def sum_if(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    is_parent = F.col("is_parent")
    remote_bytes = sum_if("remote", ~is_parent)
    local_bytes = sum_if("local", ~is_parent)
    return (
        tiled_left_join(
            checkpoint(edges),
            shuffle_totals,
            ["app_id", "source_id"],
            F.shiftright("stage_id", 16),
        )
        .groupBy("app_id", "stage_id")
        .agg(
            F.count_if(is_parent).alias("parents"),
            sum_if("written", is_parent).alias("written_bytes"),
            remote_bytes.alias("remote_bytes"),
            local_bytes.alias("local_bytes"),
            F.try_divide(remote_bytes, remote_bytes + local_bytes).alias(
                "remote_share"
            ),
        )
    )


def app_core_usage(history: History) -> DataFrame:
    """Return each application's peak and mean task concurrency."""
    return overlap_profile(
        history.tasks(), ["app_id"], "launch_ms", "finish_ms"
    ).select(
        "app_id",
        F.col("total").alias("task_ms"),
        F.col("covered").alias("busy_ms"),
        F.col("peak").alias("peak_tasks"),
        F.timestamp_millis("peak_at").alias("peak_ts"),
        (F.col("total") / F.col("covered")).alias("mean_tasks"),
    )


def app_run_regressions(
    history: History, lookback_runs: int = 5, slowdown_factor: float = 1.5
) -> DataFrame:
    """Compare each finished run's duration with the median of up to ``lookback_runs`` earlier runs of the same name."""

    def collect_prior_durations(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": F.sort_array(
                F.collect_list("duration_ms").over(
                    window.rowsBetween(-lookback_runs, -1)
                )
            )
        }

    duration = (F.col("end_ms") - F.col("start_ms")).alias("duration_ms")
    finished = (
        history.applications("app_name")
        .select("app_id", "app_name", "start_ms", duration)
        .dropna()
    )
    # Block sizes are about five hours and then two weeks, so most runs' lookback windows fit in a single block.
    ordering = Ordering(["app_name"], ["start_ms", "app_id"], block_bits=[24, 30])
    prior_count = F.size("earlier")
    middle_values = [
        F.get("earlier", F.shiftright(index, 1))
        for index in (prior_count - 1, prior_count)
    ]
    baseline = sum(middle_values) / 2
    return with_neighbours(
        finished, ordering, collect_prior_durations, behind=lookback_runs
    ).select(
        "app_id",
        "app_name",
        F.timestamp_millis("start_ms").alias("start_ts"),
        "duration_ms",
        prior_count.alias("earlier_runs"),
        baseline.alias("baseline_ms"),
        F.coalesce(
            F.col("duration_ms") > slowdown_factor * baseline, F.lit(False)
        ).alias("regressed"),
    )


def _with_task_totals(
    attempts: DataFrame, history: History, metric_cols: Sequence[str] = BYTE_COUNTS
) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in metric_cols)
    totals = (
        history.tasks(*metric_cols)
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(F.count("*").alias("tasks"), *sum_exprs)
    )
    return attempts.join(totals, list(STAGE_ATTEMPT_KEY), "left").fillna(
        0, ["tasks", *metric_cols]
    )
