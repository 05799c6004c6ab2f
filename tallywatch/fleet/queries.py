"""Entry points for reports that combine polls and event logs, run against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.fleet import cross_checks, sizing
from tallywatch.history.tables import History
from tallywatch.sources.event_logs import archived_log_lines
from tallywatch.sources.tables import read_raw


def _read_polls_and_history(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, History]:
    lines_df = archived_log_lines(read_raw(spark, sf_dir, "event_log_lines"))
    return read_raw(spark, sf_dir, "poll_docs"), History.from_lines(lines_df)


def live_history_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile polled stages with the event logs."""
    return cross_checks.live_history_reconcile(*_read_polls_and_history(spark, sf_dir))


def failed_pod_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the impact of each failed executor pod on its application."""
    return cross_checks.failed_pod_impact(*_read_polls_and_history(spark, sf_dir))


def executor_sizing_advice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend executor count and memory for each recurring application."""
    return sizing.executor_sizing_advice(*_read_polls_and_history(spark, sf_dir))
