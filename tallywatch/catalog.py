"""Registry of the reports, batch jobs and streaming jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywatch.fleet import queries as fleet_queries
from tallywatch.history import queries as history_queries
from tallywatch.plans import queries as plan_queries
from tallywatch.plans.csv_ingest import ingest_csv
from tallywatch.plans.dashboard import publish_dashboard
from tallywatch.plans.feed_repair import repair_feed
from tallywatch.plans.history_load import load_history
from tallywatch.plans.history_watch import refresh_history
from tallywatch.plans.run_audit import audit_runs
from tallywatch.plans.sales_etl import run_sales_etl, run_sales_etl_inferred
from tallywatch.plans.telemetry_ingest import ingest_telemetry
from tallywatch.sales import queries as sales_queries
from tallywatch.sources.event_logs import read_event_logs
from tallywatch.sources.tables import RAW_SCHEMAS
from tallywatch.streaming import aggregates, watchers
from tallywatch.streaming import queries as streaming_queries
from tallywatch.streaming.job import StreamJob
from tallywatch.streaming.sales import SalesStream
from tallywatch.telemetry import queries as telemetry_queries

Report = Callable[[SparkSession, str], DataFrame]
# Takes the session, one or two input directories, and the output directory.
BatchJob = Callable[..., object]


def _read_polls(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS["poll_docs"]).parquet(
        path, recursiveFileLookup=True
    )


def _make_poll_batch_job(job: Callable[[DataFrame, str], DataFrame]) -> BatchJob:
    return lambda spark, polls, target: job(_read_polls(spark, polls), target)


def _repair_feed(spark: SparkSession, polls: str, feed: str, target: str) -> DataFrame:
    return repair_feed(
        _read_polls(spark, polls),
        watchers.EventFeed(spark, polls, feed).result(),
        target,
    ).late_polls


def _audit_runs(spark: SparkSession, polls: str, logs: str, target: str) -> DataFrame:
    return audit_runs(_read_polls(spark, polls), read_event_logs(spark, logs), target)


REPORTS: dict[str, Report] = {
    name: report
    for module in (
        sales_queries,
        telemetry_queries,
        history_queries,
        fleet_queries,
        plan_queries,
        streaming_queries,
    )
    for name, report in vars(module).items()
    if inspect.isfunction(report)
    and report.__module__ == module.__name__
    and not name.startswith("_")
}

BATCH_JOBS: dict[str, BatchJob] = {
    "sales": run_sales_etl,
    "sales-inferred": run_sales_etl_inferred,
    "telemetry": _make_poll_batch_job(ingest_telemetry),
    "dashboard": _make_poll_batch_job(publish_dashboard),
    "history": load_history,
    "history-refresh": refresh_history,
    "csv": ingest_csv,
    "feed-repair": _repair_feed,
    "run-audit": _audit_runs,
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "sales": SalesStream,
    "pods": watchers.PodWatcher,
    "driver-status": watchers.DriverStatusWatcher,
    "cluster-state": watchers.StatePublisher,
    "event-feed": watchers.EventFeed,
    "pod-events": watchers.PodEvents,
    "stage-events": watchers.StageEvents,
    "connections": watchers.ConnectionEvents,
    "executor-flows": watchers.ExecutorFlows,
    "throughput": watchers.FlowThroughput,
    "failure-alerts": aggregates.PodFailureAlerts,
    "job-durations": aggregates.JobDurations,
    "history": aggregates.HistoryRefresh,
}
