"""Entry points for running the telemetry reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources.tables import read_raw
from tallywatch.telemetry import (
    anomalies,
    collectors,
    episodes,
    events,
    executors,
    pod_table,
    snapshots,
)


def _read_poll_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_raw(spark, sf_dir, "poll_docs")


def pod_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per poll and pod."""
    return snapshots.build_snapshot_table(
        _read_poll_docs(spark, sf_dir), "pod_snapshots"
    )


def job_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per poll and job."""
    return snapshots.build_snapshot_table(
        _read_poll_docs(spark, sf_dir), "job_snapshots"
    )


def stage_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per poll and stage attempt."""
    return snapshots.build_snapshot_table(
        _read_poll_docs(spark, sf_dir), "stage_snapshots"
    )


def executor_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per poll and executor."""
    return snapshots.build_snapshot_table(
        _read_poll_docs(spark, sf_dir), "executor_snapshots"
    )


def pod_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the role of each observed pod."""
    return snapshots.pod_roles(_read_poll_docs(spark, sf_dir))


def pod_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether all containers of each observed pod are ready."""
    return snapshots.pod_readiness(_read_poll_docs(spark, sf_dir))


def active_driver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pod to query for driver status at each poll."""
    return snapshots.active_driver(_read_poll_docs(spark, sf_dir))


def head_per_poll(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the application and the first 20 jobs and stages of each poll."""
    return snapshots.head_per_poll(_read_poll_docs(spark, sf_dir))


def app_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connection status, application, and job and stage counts at each poll."""
    return snapshots.app_summary(_read_poll_docs(spark, sf_dir))


def shuffle_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return shuffle volume and activity at each poll with a driver connection."""
    return snapshots.shuffle_summary(_read_poll_docs(spark, sf_dir))


def job_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running jobs and their stages at each poll."""
    return snapshots.job_progress(_read_poll_docs(spark, sf_dir))


def daily_pods_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate pod counts by day and role across all clusters."""
    return snapshots.daily_pods_approx(_read_poll_docs(spark, sf_dir))


def pod_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lifecycle events for pod phase transitions."""
    return events.pod_transitions(_read_poll_docs(spark, sf_dir))


def pod_deletions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pods deleted between two consecutive successful fetches."""
    return events.pod_deletions(_read_poll_docs(spark, sf_dir))


def shuffle_onsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the polls at which stages start writing shuffle data."""
    return events.shuffle_starts(_read_poll_docs(spark, sf_dir))


def stage_completions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the polls at which stages are newly observed as complete."""
    return events.stage_completions(_read_poll_docs(spark, sf_dir))


def connection_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each collector's driver connect and disconnect events."""
    return events.connection_changes(_read_poll_docs(spark, sf_dir))


def event_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all pod, shuffle, stage and connection events."""
    return events.event_feed(_read_poll_docs(spark, sf_dir))


def recent_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 50 events per cluster."""
    return events.recent_events(event_feed(spark, sf_dir))


def pod_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pod table at every successful fetch, retaining deleted pods for the grace period."""
    return pod_table.pod_state(_read_poll_docs(spark, sf_dir))


def live_executor_pods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the executor pods that have not succeeded at each poll."""
    return pod_table.live_executor_pods(_read_poll_docs(spark, sf_dir))


def cluster_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the executor count, driver presence and storage health at each poll."""
    return pod_table.cluster_summary(_read_poll_docs(spark, sf_dir))


def executor_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return live executor pods with their activity and their task, memory and I/O metrics."""
    return pod_table.executor_report(_read_poll_docs(spark, sf_dir))


def executor_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bytes read, written and shuffled between consecutive observations of each executor."""
    return executors.executor_flows(_read_poll_docs(spark, sf_dir))


def executor_memory_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each executor's peak memory usage relative to its limit."""
    return executors.executor_memory_peaks(_read_poll_docs(spark, sf_dir))


def executor_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score executors by how much they deviate from their peers."""
    return anomalies.executor_anomalies(_read_poll_docs(spark, sf_dir))


def pod_lifecycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pod lifecycles with startup latency, lifetime and final status."""
    return episodes.pod_lifecycles(_read_poll_docs(spark, sf_dir))


def connection_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sessions of continuous connection to a single application."""
    return episodes.connection_sessions(_read_poll_docs(spark, sf_dir))


def executor_scaling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scale-up and scale-down events based on the number of running executors."""
    return episodes.executor_scaling(_read_poll_docs(spark, sf_dir))


def executor_idle_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return executor idle periods of two minutes or longer."""
    return episodes.executor_idle_periods(_read_poll_docs(spark, sf_dir))


def storage_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return periods without a running object store."""
    return episodes.storage_outages(_read_poll_docs(spark, sf_dir))


def poll_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily failures, duplicates and lag for each cluster's collector."""
    return collectors.poll_health(_read_poll_docs(spark, sf_dir))


def pod_startup_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pod startup latency by day and role."""
    return episodes.pod_startup_latency(_read_poll_docs(spark, sf_dir))
