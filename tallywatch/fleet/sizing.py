"""Executor count and executor memory recommendations for recurring applications."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.quantities import memory_setting_mib, safe_ratio
from tallywatch.history.backlog import task_waits
from tallywatch.history.tables import TABLES, History
from tallywatch.operators.intervals import overlap_profile
from tallywatch.storage import checkpoint
from tallywatch.telemetry.executors import exclude_driver
from tallywatch.telemetry.listings import EXECUTORS
from tallywatch.telemetry.polls import decode_deliveries, entries

_MAX_TIMESTAMP_MS = 1 << 62


@dataclass(frozen=True)
class SizingPolicy:
    """Tunable thresholds and utilization targets for sizing recommendations."""

    min_runs: int = 2
    runs_to_cover: float = 0.9
    target_core_use: float = 0.7
    backlog_to_serve: float = 0.25
    target_memory_use: float = 0.7
    tolerated_starved_share: float = 0.1
    memory_step_mib: int = 256
    min_memory_mib: int = 512


def build_run_profiles(poll_docs: DataFrame, history: History) -> DataFrame:
    """Profile each named run: requested and allocated resources, task concurrency, backlog and memory pressure."""
    pressure_cols = ["error_class", "disk_spill_bytes"]
    config_cols = ["app_name", "executor_cores", "executor_memory"]
    history = history.parsed_once(
        TABLES, [*pressure_cols, *config_cols, "task_attempt", "planned_tasks"]
    )
    tasks_df = checkpoint(
        history.tasks(*pressure_cols).select(
            "app_id", "launch_ms", "finish_ms", *pressure_cols
        )
    )
    concurrency_df = overlap_profile(
        tasks_df, ["app_id"], "launch_ms", "finish_ms"
    ).select(
        "app_id",
        "covered",
        (F.col("total") / F.col("covered")).alias("mean_tasks"),
        F.col("peak").alias("peak_tasks"),
    )
    wait_time_df = (
        task_waits(history)
        .groupBy("app_id")
        .agg(F.sum(F.col("launch_ms") - F.col("queued_ms")).alias("wait_ms"))
    )
    planned_tasks = F.greatest("submission.planned_tasks", "completion.planned_tasks")
    max_stage_tasks_df = (
        history.stage_attempts("planned_tasks")
        .groupBy("app_id")
        .agg(F.max(planned_tasks).alias("widest_stage"))
    )
    memory_pressure_df = tasks_df.groupBy("app_id").agg(
        F.bool_or(F.col("error_class").endswith("OutOfMemoryError")).alias("starved"),
        F.bool_or(F.col("disk_spill_bytes") > 0).alias("spilled"),
    )
    metrics_df = exclude_driver(
        entries(
            decode_deliveries(poll_docs, EXECUTORS.only("memory_used", "max_memory")),
            EXECUTORS,
        )
    )
    peak_memory_df = metrics_df.groupBy("app_id").agg(
        F.max(safe_ratio(F.col("memory_used"), F.col("max_memory"))).alias(
            "memory_share"
        )
    )
    app_config_df = history.applications(*config_cols).select(
        "app_id",
        "app_name",
        "start_ms",
        F.greatest(F.col("executor_cores").try_cast("int"), F.lit(1)).alias("cores"),
        memory_setting_mib(F.col("executor_memory")).alias("memory_mib"),
    )
    return (
        app_config_df.where(F.col("app_name").isNotNull())
        .join(concurrency_df, "app_id")
        .join(memory_pressure_df, "app_id")
        .join(_peak_executors(history), "app_id", "left")
        .join(peak_memory_df, "app_id", "left")
        .join(max_stage_tasks_df, "app_id", "left")
        .join(wait_time_df, "app_id", "left")
        .withColumn(
            "mean_waiting", F.coalesce(F.col("wait_ms") / F.col("covered"), F.lit(0.0))
        )
        .drop("wait_ms", "covered")
    )


def executor_sizing_advice(
    poll_docs: DataFrame, history: History, policy: SizingPolicy | None = None
) -> DataFrame:
    """Return the latest settings, observed metrics and recommended sizing for each recurring application name.

    Executors: enough cores to handle most runs' mean concurrency at the target utilization plus a fraction of the
    task backlog, capped at the run's maximum parallelism. Memory: polled peak usage scaled to the target
    utilization. If out-of-memory (OOM) errors are frequent, it is at least double the largest setting that hit one.
    It never drops below the current setting if polled metrics are missing, or if any task spilled or hit an OOM.
    """
    policy = policy or SizingPolicy()
    mean_waiting = F.col("mean_waiting")
    core_demand = (
        F.col("mean_tasks") / policy.target_core_use
        + policy.backlog_to_serve * mean_waiting
    )
    max_parallelism = F.greatest(
        "peak_tasks", F.when(mean_waiting > 0, F.col("widest_stage"))
    )

    def get_target_percentile(value: Column) -> Column:
        return F.percentile_approx(value, policy.runs_to_cover)

    def get_latest_setting(setting: str) -> Column:
        return F.max_by(
            setting, F.struct(F.col("memory_mib").isNotNull(), "start_ms", "app_id")
        )

    app_stats_df = (
        build_run_profiles(poll_docs, history)
        .groupBy("app_name")
        .agg(
            F.count("*").alias("runs"),
            F.count("memory_share").alias("polled_runs"),
            F.count_if("starved").alias("out_of_memory_runs"),
            F.count_if("spilled").alias("spilling_runs"),
            get_latest_setting("cores").alias("executor_cores"),
            get_latest_setting("memory_mib").alias("current_memory_mib"),
            F.percentile_approx("peak_executors", 0.5).alias("current_executors"),
            get_target_percentile(mean_waiting).alias("waiting_tasks"),
            get_target_percentile(F.least(core_demand, max_parallelism)).alias(
                "cores_needed"
            ),
            get_target_percentile(F.col("memory_share") * F.col("memory_mib")).alias(
                "used_mib"
            ),
            F.max(F.when(F.col("starved"), F.col("memory_mib"))).alias("starved_mib"),
        )
    )
    advised_executors = F.ceil(F.col("cores_needed") / F.col("executor_cores"))
    advised_memory = _recommend_memory(policy)
    return app_stats_df.where(F.col("runs") >= policy.min_runs).select(
        "app_name",
        "runs",
        "polled_runs",
        "out_of_memory_runs",
        "spilling_runs",
        "waiting_tasks",
        "executor_cores",
        "current_executors",
        advised_executors.alias("advised_executors"),
        _scaling_direction(F.col("current_executors"), advised_executors).alias(
            "executor_advice"
        ),
        "current_memory_mib",
        advised_memory.alias("advised_memory_mib"),
        _scaling_direction(F.col("current_memory_mib"), advised_memory).alias(
            "memory_advice"
        ),
    )


def _peak_executors(history: History) -> DataFrame:
    lifetimes_df = history.added_executors().withColumn(
        "removed_ms", F.coalesce("removed_ms", F.lit(_MAX_TIMESTAMP_MS))
    )
    concurrency_df = overlap_profile(lifetimes_df, ["app_id"], "added_ms", "removed_ms")
    return concurrency_df.select("app_id", F.col("peak").alias("peak_executors"))


def _recommend_memory(policy: SizingPolicy) -> Column:
    has_frequent_ooms = F.col(
        "out_of_memory_runs"
    ) > policy.tolerated_starved_share * F.col("runs")
    is_unsafe_to_reduce = F.col("used_mib").isNull() | (
        F.col("out_of_memory_runs") + F.col("spilling_runs") > 0
    )
    required_mib = F.greatest(
        F.col("used_mib") / policy.target_memory_use,
        F.when(has_frequent_ooms, 2 * F.col("starved_mib")),
        F.when(is_unsafe_to_reduce, F.col("current_memory_mib")),
    )
    rounded_mib = F.ceil(required_mib / policy.memory_step_mib) * policy.memory_step_mib
    return F.when(
        required_mib.isNotNull(), F.greatest(rounded_mib, F.lit(policy.min_memory_mib))
    )


def _scaling_direction(current: Column, advised: Column) -> Column:
    return (
        F.when(advised > current, "raise")
        .when(advised < current, "lower")
        .when(advised == current, "keep")
    )
