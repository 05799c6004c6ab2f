"""Live polling set against the event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.history.reviews import stage_history
from tallywatch.history.tables import STAGE_ATTEMPT_KEY, BYTE_COUNTS, History
from tallywatch.operators.ranking import latest_per_key
from tallywatch.operators.skew import tiled_left_join
from tallywatch.operators.windows import Ordering, with_running
from tallywatch.storage import checkpoint
from tallywatch.telemetry.listings import PODS, STAGES
from tallywatch.telemetry.polls import decode_deliveries, entries


def live_history_reconcile(docs: DataFrame, history: History) -> DataFrame:
    """Each stage attempt as last polled against its log record, for applications that both sides know."""
    compared = ("status", *BYTE_COUNTS)
    seen = entries(decode_deliveries(docs, STAGES.only(*compared)), STAGES)
    live = latest_per_key(seen, STAGE_ATTEMPT_KEY, "poll_id", "cluster_id").select(
        *STAGE_ATTEMPT_KEY, F.struct(*compared).alias("live")
    )
    logged = stage_history(history).select(
        *STAGE_ATTEMPT_KEY, F.struct(*compared).alias("log")
    )

    attempts = checkpoint(live.join(logged, list(STAGE_ATTEMPT_KEY), "full"))
    coverage = attempts.groupBy("app_id").agg(
        (F.least(F.count("live"), F.count("log")) > 0).alias("on_both_sides")
    )
    verdict = (
        F.when(F.col("log").isNull(), "live_only")
        .when(F.col("live").isNull(), "log_only")
        .when(F.col("live") == F.col("log"), "match")
        .otherwise("differs")
    )
    covered = tiled_left_join(
        attempts, coverage, ["app_id"], F.shiftright("stage_id", 14)
    ).where("on_both_sides")
    return covered.select(
        *STAGE_ATTEMPT_KEY,
        F.col("live.status").alias("live_status"),
        F.col("log.status").alias("log_status"),
        F.col("live.shuffle_write_bytes").alias("live_shuffle_write"),
        F.col("log.shuffle_write_bytes").alias("log_shuffle_write"),
        verdict.alias("verdict"),
    )


def failed_pod_impact(docs: DataFrame, history: History) -> DataFrame:
    """Each failed executor pod: why its executor was removed, the tasks lost, and the wait for another."""
    pods = entries(
        decode_deliveries(docs, PODS.only("status", "role", "app_id", "executor_id")),
        PODS,
    )
    first_failure = F.min_by(
        F.struct(F.col("poll_ts").alias("failed_ts"), "app_id", "executor_id"),
        "poll_id",
    )
    failed = (
        pods.where((F.col("role") == "executor") & (F.col("status") == "Failed"))
        .groupBy("cluster_id", "name")
        .agg(first_failure.alias("first"))
        .select("cluster_id", "name", "first.*")
    )
    executor = ["app_id", "executor_id"]
    history = history.parsed_once(
        ["executors", "tasks"], ["executor_id", "removed_reason"]
    )
    lost = (
        history.tasks("executor_id")
        .where(F.col("reason") == "ExecutorLostFailure")
        .groupBy(*executor)
        .count()
    )
    return (
        failed.join(_get_executor_removals(history), executor, "left")
        .join(lost, executor, "left")
        .select(
            *failed.columns,
            "removed_reason",
            F.coalesce("count", F.lit(0)).alias("lost_tasks"),
            "replacement_ms",
        )
    )


def _get_executor_removals(history: History) -> DataFrame:
    """Removed executors, each with the time until its application next added one."""
    moment = F.stack(
        F.lit(2), "added_ms", F.lit(True), "removed_ms", F.lit(False)
    ).alias("at_ms", "is_addition")
    executors = checkpoint(history.executors("removed_reason"))
    moments = executors.select("app_id", "executor_id", "removed_reason", moment)
    backwards = Ordering(
        ["app_id"], ["at_ms", "is_addition"], block_bits=[18], descending=True
    )
    next_addition = {
        "next_added_ms": (F.min, F.when(F.col("is_addition"), F.col("at_ms")))
    }
    removals = with_running(
        moments.dropna(subset="at_ms"), backwards, next_addition
    ).where(~F.col("is_addition"))
    wait = F.col("next_added_ms") - F.col("at_ms")
    return removals.select(
        "app_id", "executor_id", "removed_reason", wait.alias("replacement_ms")
    )
