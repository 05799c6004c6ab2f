"""Entry points that run the event log reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.history import (
    backlog,
    capacity,
    reviews,
    stage_graphs,
    task_analysis,
    task_models,
)
from tallywatch.history.tables import History
from tallywatch.sources.event_logs import archived_log_lines
from tallywatch.sources.tables import read_raw


def _read_history(spark: SparkSession, sf_dir: str) -> History:
    return History.from_lines(
        archived_log_lines(read_raw(spark, sf_dir, "event_log_lines"))
    )


def stage_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status, duration, task count and byte totals of each ended stage attempt."""
    return reviews.stage_history(_read_history(spark, sf_dir))


def job_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status, duration, and stage and task counts of each job."""
    return reviews.job_history(_read_history(spark, sf_dir))


def executor_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lifetime and utilisation of each executor."""
    return reviews.executor_history(_read_history(spark, sf_dir))


def stage_shuffle_exchange(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bytes written and read across each shuffle."""
    return reviews.stage_shuffle_exchange(_read_history(spark, sf_dir))


def app_core_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the peak and mean task concurrency of each application."""
    return reviews.app_core_usage(_read_history(spark, sf_dir))


def app_run_regressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each finished run's duration with recent runs of the same application name."""
    return reviews.app_run_regressions(_read_history(spark, sf_dir))


def stage_task_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of task durations and shuffle reads for each stage attempt."""
    return task_analysis.stage_task_summary(_read_history(spark, sf_dir))


def straggler_tasks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tasks much slower than their stage attempt's median, with the likely cause."""
    return task_analysis.straggler_tasks(_read_history(spark, sf_dir))


def task_failure_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise task failure reasons, time lost and recovery by retries."""
    return task_analysis.task_failure_summary(_read_history(spark, sf_dir))


def task_duration_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate daily task duration percentiles by application name."""
    return task_analysis.task_duration_quantiles_approx(_read_history(spark, sf_dir))


def job_dag_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges of each finished job's stage DAG."""
    return stage_graphs.job_dag_edges(_read_history(spark, sf_dir))


def job_critical_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the critical path duration of each finished job."""
    return stage_graphs.job_critical_path(_read_history(spark, sf_dir))


def stage_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lineage depth and ancestor count of each stage."""
    return stage_graphs.stage_lineage(_read_history(spark, sf_dir))


def shuffle_reuse_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group jobs by the stages they share."""
    return stage_graphs.shuffle_reuse_groups(_read_history(spark, sf_dir))


def task_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the duration of held-out tasks from their I/O byte counts."""
    return task_models.task_duration_model(_read_history(spark, sf_dir))


def task_failure_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the failure risk of held-out tasks from features known at launch."""
    return task_models.task_failure_model(_read_history(spark, sf_dir))


def allocation_efficiency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return allocated and used core hours by user, application name and allocation mode."""
    return capacity.allocation_efficiency(_read_history(spark, sf_dir))


def job_start_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each job's delay from submission to first task launch."""
    return capacity.job_start_delays(_read_history(spark, sf_dir))


def host_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag hosts with more task failures than expected for their workload."""
    return capacity.host_reliability(_read_history(spark, sf_dir))


def call_site_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return task time by application name and call site, split into CPU, GC, overhead and wasted time."""
    return capacity.call_site_profile(_read_history(spark, sf_dir))


def task_backlog_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the periods in which tasks queued for cores, and the delay until executors were added."""
    return backlog.task_backlog_spells(_read_history(spark, sf_dir))
