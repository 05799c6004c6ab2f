"""Post-submission audit that determines each batch run's outcome from its driver pod and event log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.history.tables import History
from tallywatch.operators.skew import salted_left_join
from tallywatch.sources.tables import publish
from tallywatch.storage import Workspace
from tallywatch.telemetry.polls import APPLICATION_KEYS, CLUSTER_KEYS, pod_lists, unnest

MAX_WAIT = timedelta(seconds=600)


def audit_runs(
    docs: DataFrame, log_lines: DataFrame, target: str, max_wait: timedelta = MAX_WAIT
) -> DataFrame:
    """Overwrite and return ``<target>/submitted_runs``, with one row per application whose driver pod was observed.

    The outcome is ``succeeded`` or ``failed`` according to the driver's first terminal status, or ``crashed`` if it
    failed with an incomplete event log. An unfinished run is ``open`` if its driver is in the latest pod list and
    ``vanished`` otherwise. A run is ``overdue`` if it was observed running or finishing more than ``max_wait`` after
    it was first seen. Executors observed after the driver finished count as ``leftover_executors``.
    """
    with Workspace(docs.sparkSession, "run-audit") as workspace:
        pod_polls = workspace.table(
            "fetches", pod_lists(docs, "pos", "status", "role", "app_id")
        )
        pods = unnest(pod_polls, "pods").where(F.col("app_id").isNotNull())
        snapshot = F.struct("poll_id", "pos", "poll_ts", "status")
        drivers = pods.where(F.col("role") == "driver").withColumn("moment", snapshot)
        first_terminal = F.min(
            F.when(F.col("status").isin("Succeeded", "Failed"), F.col("moment"))
        )
        aggs = [
            F.min("moment").alias("first"),
            first_terminal.alias("finish"),
            F.max("poll_id").alias("last_poll_id"),
        ]
        runs = workspace.table("runs", drivers.groupBy(*APPLICATION_KEYS).agg(*aggs))

        during_run = F.col("finish").isNull() | (F.col("moment") <= F.col("finish"))
        is_overdue = during_run & (F.col("poll_ts") > F.col("first.poll_ts") + max_wait)
        drivers_by_app = salted_left_join(
            drivers, runs, APPLICATION_KEYS, "poll_id"
        ).groupBy(*APPLICATION_KEYS)
        executors = pods.where(F.col("role") == "executor").groupBy(
            *APPLICATION_KEYS, "name"
        )
        last_seen = salted_left_join(
            executors.agg(F.max("poll_id").alias("seen")),
            runs,
            APPLICATION_KEYS,
            "name",
        )
        leftover_count = F.count_if(F.col("seen") > F.col("finish.poll_id")).alias(
            "leftover_executors"
        )
        latest_polls = pod_polls.groupBy(*CLUSTER_KEYS).agg(
            F.max("poll_id").alias("latest_poll_id")
        )
        enriched_runs = (
            salted_left_join(runs, latest_polls, CLUSTER_KEYS, "app_id")
            .join(
                drivers_by_app.agg(F.bool_or(is_overdue).alias("overdue")),
                list(APPLICATION_KEYS),
            )
            .join(
                last_seen.groupBy(*APPLICATION_KEYS).agg(leftover_count),
                list(APPLICATION_KEYS),
                "left",
            )
            .join(_log_states(log_lines), "app_id", "left")
            .fillna({"log_state": "missing", "failed_jobs": 0, "leftover_executors": 0})
        )
        status = F.col("finish.status")
        outcome = (
            F.when(status == "Succeeded", "succeeded")
            .when(
                status == "Failed",
                F.when(F.col("log_state") == "incomplete", "crashed").otherwise(
                    "failed"
                ),
            )
            .when(F.col("last_poll_id") == F.col("latest_poll_id"), "open")
            .otherwise("vanished")
        )
        timestamps = F.col("first.poll_ts").alias("first_seen_ts"), F.col(
            "finish.poll_ts"
        ).alias("finished_ts")
        audit_columns = (
            "log_state",
            "failed_jobs",
            outcome.alias("outcome"),
            "overdue",
            "leftover_executors",
        )
        return publish(
            enriched_runs.select(*APPLICATION_KEYS, *timestamps, *audit_columns),
            f"{target}/submitted_runs",
        )


def _log_states(log_lines: DataFrame) -> DataFrame:
    history = History.from_lines(log_lines).parsed_once(
        ["applications", "jobs"], ["succeeded"]
    )
    failures = (
        history.jobs("succeeded")
        .groupBy("app_id")
        .agg(F.count_if(~F.col("succeeded")).alias("failed_jobs"))
    )
    logged_apps = (
        log_lines.select("app_id")
        .distinct()
        .join(history.applications(), "app_id", "left")
    )
    log_state = (
        F.when(F.col("end_ms").isNotNull(), "complete")
        .otherwise("incomplete")
        .alias("log_state")
    )
    return logged_apps.select("app_id", log_state).join(failures, "app_id", "left")
