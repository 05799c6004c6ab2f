"""Task skew, straggler and failure analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.sketches import estimated_quantiles
from tallywatch.functions.times import utc_date
from tallywatch.history.tables import STAGE_ATTEMPT_KEY, History
from tallywatch.operators.quantiles import exact_percentiles
from tallywatch.operators.skew import salted_left_join, tiled_left_join
from tallywatch.storage import checkpoint

_SUMMARY_PERCENTILES = {
    "min_ms": ("duration_ms", 0),
    "p25_ms": ("duration_ms", 25),
    "median_ms": ("duration_ms", 50),
    "p75_ms": ("duration_ms", 75),
    "max_ms": ("duration_ms", 100),
    "median_shuffle_read": ("shuffle_read_bytes", 50),
    "max_shuffle_read": ("shuffle_read_bytes", 100),
}


def stage_task_summary(history: History) -> DataFrame:
    """Return exact duration quartiles, shuffle read skew and disk spill for each stage attempt's successful tasks."""
    metric_cols = ["duration_ms", "shuffle_read_bytes", "disk_spill_bytes"]
    tasks = checkpoint(
        history.successful_tasks(*metric_cols).select(*STAGE_ATTEMPT_KEY, *metric_cols)
    )
    totals = tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(
        F.count("*").alias("tasks"), F.sum("disk_spill_bytes").alias("spilled")
    )
    return totals.join(
        exact_percentiles(tasks, STAGE_ATTEMPT_KEY, _SUMMARY_PERCENTILES),
        list(STAGE_ATTEMPT_KEY),
    ).select(
        *STAGE_ATTEMPT_KEY,
        "tasks",
        *_SUMMARY_PERCENTILES,
        F.try_divide("max_shuffle_read", "median_shuffle_read").alias("read_skew"),
        F.col("spilled").alias("disk_spill_bytes"),
    )


def straggler_tasks(history: History, factor: float = 1.5) -> DataFrame:
    """Return successful tasks that took more than ``factor`` times their stage attempt's median duration.

    The cause is ``data`` if the task also read more than ``factor`` times the median bytes, otherwise ``other``.
    """
    bytes_read = (F.col("input_bytes") + F.col("shuffle_read_bytes")).alias(
        "bytes_read"
    )
    successful_tasks = history.successful_tasks(
        "executor_id", "duration_ms", "input_bytes", "shuffle_read_bytes"
    )
    tasks = checkpoint(
        successful_tasks.select(
            *STAGE_ATTEMPT_KEY, "task_id", "executor_id", "duration_ms", bytes_read
        )
    )
    medians = exact_percentiles(
        tasks,
        STAGE_ATTEMPT_KEY,
        {"median_ms": ("duration_ms", 50), "median_bytes": ("bytes_read", 50)},
    )
    with_medians = tiled_left_join(
        tasks, medians, STAGE_ATTEMPT_KEY, F.shiftright("task_id", 16)
    )
    return with_medians.where(
        F.col("duration_ms") > factor * F.col("median_ms")
    ).select(
        "app_id",
        "task_id",
        "stage_id",
        "attempt_id",
        "executor_id",
        "duration_ms",
        "median_ms",
        "bytes_read",
        F.when(F.col("bytes_read") > factor * F.col("median_bytes"), "data")
        .otherwise("other")
        .alias("cause"),
    )


def task_failure_summary(history: History) -> DataFrame:
    """Aggregate unsuccessful tasks by application name, reason and error class, with time lost and retry recoveries."""
    succeeded = F.col("reason") == "Success"
    task_cols = ["task_index", "task_attempt", "error_class", "duration_ms"]
    history = history.parsed_once(["applications", "tasks"], ["app_name", *task_cols])
    tasks = history.tasks(*task_cols)
    # Most successes are first attempts (attempt 0), which cannot have recovered a failure, so filter them out.
    failed_or_retried = tasks.where(~succeeded | (F.col("task_attempt") > 0))
    task_attempts = failed_or_retried.groupBy(
        *STAGE_ATTEMPT_KEY, "task_index", "task_attempt", "reason", "error_class"
    ).agg(F.count("*").alias("tasks"), F.sum("duration_ms").alias("lost_ms"))
    successful_attempt = F.when(
        succeeded & F.col("task_index").isNotNull(), F.col("task_attempt")
    )
    is_recovered = F.max(successful_attempt).over(
        Window.partitionBy(*STAGE_ATTEMPT_KEY, "task_index")
    ) > F.col("task_attempt")
    failed = task_attempts.withColumn(
        "recovered", F.when(is_recovered, F.col("tasks")).otherwise(0)
    ).where(~succeeded)
    per_application = failed.groupBy("app_id", "reason", "error_class").agg(
        F.sum("tasks").alias("failures"),
        F.sum("lost_ms").alias("lost_ms"),
        F.sum("recovered").alias("recovered"),
    )
    return (
        per_application.join(history.applications("app_name"), "app_id", "left")
        .groupBy("app_name", "reason", "error_class")
        .agg(
            F.sum("failures").alias("failures"),
            F.count("*").alias("apps"),
            F.sum("lost_ms").alias("lost_ms"),
            F.sum("recovered").alias("recovered"),
        )
    )


def task_duration_quantiles_approx(history: History) -> DataFrame:
    """Return approximate duration percentiles of successful tasks, by application name and UTC day."""
    quantiles = estimated_quantiles(
        "duration_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    )
    history = history.parsed_once(
        ["applications", "tasks"], ["app_name", "duration_ms"]
    )
    tasks = history.successful_tasks("duration_ms")
    with_app_name = salted_left_join(
        tasks, history.applications("app_name"), ["app_id"], "task_id"
    )
    by_day = with_app_name.groupBy(
        "app_name", utc_date(F.timestamp_millis("finish_ms")).alias("finish_date")
    )
    return by_day.agg(F.count("*").alias("tasks"), *quantiles)
