"""Run the file readers and batch jobs on a directory of raw tables, using temporary directories for their files."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.history import records
from tallywatch.plans.csv_ingest import ingest_csv
from tallywatch.plans.dashboard import publish_dashboard
from tallywatch.plans.history_load import load_history
from tallywatch.plans.run_audit import audit_runs
from tallywatch.plans.sales_etl import run_sales_etl, run_sales_etl_inferred
from tallywatch.plans.telemetry_ingest import ingest_telemetry
from tallywatch.sales.cleaning import clean_sales
from tallywatch.sources.archives import restore_event_logs, restore_order_files
from tallywatch.sources.event_logs import archived_log_lines, read_event_logs
from tallywatch.sources.order_files import read_orders
from tallywatch.sources.tables import publish, read_raw
from tallywatch.storage import create_temp_dir


def _order_folder(spark: SparkSession, sf_dir: str) -> str:
    orders_dir = f"{create_temp_dir(spark, 'orders')}/raw"
    restore_order_files(read_raw(spark, sf_dir, "order_csv_lines"), orders_dir)
    return orders_dir


def _log_folder(spark: SparkSession, sf_dir: str) -> str:
    logs_dir = f"{create_temp_dir(spark, 'event-logs')}/logs"
    restore_event_logs(read_raw(spark, sf_dir, "event_log_lines"), logs_dir)
    return logs_dir


def csv_scan_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all order files with the declared schema, setting malformed fields to null."""
    return read_orders(spark, _order_folder(spark, sf_dir))


def parquet_readback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the cleaned order lines as Parquet and read them back."""
    return publish(
        clean_sales(read_raw(spark, sf_dir, "raw_orders")),
        f"{create_temp_dir(spark, 'sales')}/clean_sales",
    )


def sales_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the sales job and return its published ``region_category_stats``."""
    return run_sales_etl(
        spark, _order_folder(spark, sf_dir), create_temp_dir(spark, "sales")
    ).groups


def sales_etl_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the sales job with schema inference and return its published ``region_stats``."""
    return run_sales_etl_inferred(
        spark, _order_folder(spark, sf_dir), create_temp_dir(spark, "sales")
    ).groups


def telemetry_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest polls and snapshots and return each poll's fetch outcomes and row counts."""
    return ingest_telemetry(
        read_raw(spark, sf_dir, "poll_docs"), create_temp_dir(spark, "telemetry")
    )


def cluster_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each cluster's state document and return its summary metrics."""
    return publish_dashboard(
        read_raw(spark, sf_dir, "poll_docs"), create_temp_dir(spark, "dashboard")
    )


def event_log_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the job, stage and task records from all event log files."""
    return records.event_log_scan(read_event_logs(spark, _log_folder(spark, sf_dir)))


def history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all event log files into history tables and return the application list."""
    return load_history(
        spark, _log_folder(spark, sf_dir), create_temp_dir(spark, "history")
    )


def csv_folder_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV files with schema inference and return a profile of the table's columns."""
    return ingest_csv(
        spark, _order_folder(spark, sf_dir), create_temp_dir(spark, "csv")
    )


def submitted_run_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each submitted run's outcome, whether it overran and whether it left orphaned executors."""
    lines = archived_log_lines(read_raw(spark, sf_dir, "event_log_lines"))
    return audit_runs(
        read_raw(spark, sf_dir, "poll_docs"), lines, create_temp_dir(spark, "runs")
    )
