"""Cluster state documents containing ``pods``, pod summary metrics, ``spark`` status and recent ``events``.

Document size is bounded by a few polls plus 50 events, regardless of how long the cluster has been monitored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.telemetry.driver_status import driver_status
from tallywatch.telemetry.events import recent_events
from tallywatch.telemetry.pod_table import LABELLED_PODS, cluster_summary_aggregates

EVENT_FIELDS = ("poll_id", "poll_ts", "clock", "type", "entity", "action", "message")

_ENTRY_SCHEMA = "struct<section string, entry string, status string, detail string, completed_tasks long, total_tasks long>"


def assemble_documents(
    driver_state: DataFrame, pods: DataFrame, feed: DataFrame
) -> DataFrame:
    """Build a document for each cluster in ``driver_state``, including its current pods and recent events."""
    status = driver_status(driver_state)
    spark_status = status.select(
        "cluster_id", F.struct(*status.columns[1:]).alias("spark")
    )
    pod_list = _collect_sorted("name", *LABELLED_PODS.fields).alias("pods")
    cluster_pods = pods.groupBy("cluster_id").agg(
        pod_list, *cluster_summary_aggregates()
    )
    cluster_events = (
        recent_events(feed)
        .groupBy("cluster_id")
        .agg(_collect_sorted("position", *EVENT_FIELDS).alias("events"))
    )
    return (
        spark_status.join(cluster_pods, "cluster_id", "left")
        .join(cluster_events, "cluster_id", "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in ("pods", "events")})
        .fillna({"executor_pods": 0, "driver_present": False, "storage_running": False})
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents into one row per pod, connection, job, stage attempt, executor and event."""

    def build_entry(
        section: str,
        name: Column,
        status: Column,
        detail=None,
        completed=None,
        total=None,
    ) -> Column:
        return F.struct(
            *map(F.lit, (section, name, status, detail, completed, total))
        ).cast(_ENTRY_SCHEMA)

    def build_job_entry(job: Column) -> Column:
        return build_entry(
            "job",
            job["job_id"],
            job["status"],
            None,
            job["num_completed_tasks"],
            job["num_tasks"],
        )

    def build_stage_entry(stage: Column) -> Column:
        attempt = F.concat_ws(".", stage["stage_id"], stage["attempt_id"])
        return build_entry(
            "stage",
            attempt,
            stage["status"],
            None,
            stage["num_complete_tasks"],
            stage["num_tasks"],
        )

    def build_executor_entry(executor: Column) -> Column:
        status = F.when(executor["is_active"], "active").otherwise("inactive")
        return build_entry(
            "executor",
            executor["executor_id"],
            status,
            None,
            executor["completed_tasks"],
            executor["total_tasks"],
        )

    connection_status = F.when(F.col("spark.connected"), "connected").otherwise(
        "disconnected"
    )
    entries = F.concat(
        F.transform(
            "pods",
            lambda pod: build_entry("pod", pod["name"], pod["status"], pod["labels"]),
        ),
        F.array(
            build_entry(
                "connection", F.lit("driver"), connection_status, F.col("spark.app_id")
            )
        ),
        F.transform("spark.jobs", build_job_entry),
        F.transform("spark.stages", build_stage_entry),
        F.transform("spark.executors", build_executor_entry),
        F.transform(
            "events",
            lambda event: build_entry(
                "event", event["position"], event["action"], event["message"]
            ),
        ),
    )
    return documents.select("cluster_id", F.inline(entries))


def _collect_sorted(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))
