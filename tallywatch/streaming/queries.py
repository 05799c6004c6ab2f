"""Queries that run each streaming job by replaying a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.sources.archives import restore_order_files
from tallywatch.sources.tables import read_raw
from tallywatch.streaming import aggregates, watchers
from tallywatch.streaming.job import StreamJob
from tallywatch.streaming.replay import replay
from tallywatch.streaming.sales import SalesStream
from tallywatch.telemetry.polls import POLL_KEYS


def _replay_ordered_polls(
    job_type: type[watchers.PollJob], spark: SparkSession, sf_dir: str
) -> DataFrame:
    listing_columns = (listing.column for listing in job_type.listings)
    poll_docs = read_raw(spark, sf_dir, "poll_docs").select(
        *POLL_KEYS, "apps", *listing_columns
    )
    return replay(job_type, poll_docs, F.col("poll_id")).result()


def _replay_out_of_order_lines(
    job_type: type[StreamJob], spark: SparkSession, sf_dir: str
) -> DataFrame:
    lines = read_raw(spark, sf_dir, "event_log_lines")
    return replay(job_type, lines, F.xxhash64("app_id", "file_no", "line_no")).result()


def pod_watcher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls and return the incrementally maintained pod table for all clusters."""
    return _replay_ordered_polls(watchers.PodWatcher, spark, sf_dir)


def driver_status_watcher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls and return each cluster's latest driver status."""
    return _replay_ordered_polls(watchers.DriverStatusWatcher, spark, sf_dir)


def cluster_state_publisher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls and return the entries of each cluster's published state document."""
    return _replay_ordered_polls(watchers.StatePublisher, spark, sf_dir)


def event_feed_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls and return the JSON records delivered by the live event feed."""
    return _replay_ordered_polls(watchers.EventFeed, spark, sf_dir)


def pod_events_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls and return the emitted pod events."""
    return _replay_ordered_polls(watchers.PodEvents, spark, sf_dir)


def stage_events_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls and return the emitted shuffle start and stage completion events."""
    return _replay_ordered_polls(watchers.StageEvents, spark, sf_dir)


def connection_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls and return the emitted connect and disconnect events."""
    return _replay_ordered_polls(watchers.ConnectionEvents, spark, sf_dir)


def executor_flows_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls and return the emitted per-executor byte deltas."""
    return _replay_ordered_polls(watchers.ExecutorFlows, spark, sf_dir)


def flow_throughput_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls and return the bytes transferred per cluster per minute."""
    return _replay_ordered_polls(watchers.FlowThroughput, spark, sf_dir)


def pod_failure_alerts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls in arrival order and return the time windows with multiple failed pods."""
    poll_docs = read_raw(spark, sf_dir, "poll_docs").select(
        *POLL_KEYS, "received_ts", "pods"
    )
    return replay(
        aggregates.PodFailureAlerts, poll_docs, F.unix_micros("received_ts")
    ).result()


def job_durations_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay log lines out of order and return the durations of completed jobs."""
    return _replay_out_of_order_lines(aggregates.JobDurations, spark, sf_dir)


def history_refresh_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay log lines out of order and return the incrementally maintained application list."""
    return _replay_out_of_order_lines(aggregates.HistoryRefresh, spark, sf_dir)


def sales_etl_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay complete order files and return the incrementally maintained customer table."""
    lines = read_raw(spark, sf_dir, "order_csv_lines")
    return replay(
        SalesStream, lines, F.xxhash64("file_name"), land=restore_order_files
    ).result()
