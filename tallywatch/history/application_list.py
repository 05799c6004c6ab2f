"""The list of all logged applications, built in two steps so that a streaming job can also keep it up to date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.bitmaps import bitmap_bit, bitmap_word
from tallywatch.history.records import BROKEN, is_kind, is_task
from tallywatch.history.tables import TABLES, last_record_value

LOG_SUMMARY_KEY = ("app_id", "kind", "id_range")
APPLICATION_DETAILS = ("app_name", "app_user")

_APPLICATION_COLUMNS = TABLES["applications"].columns(APPLICATION_DETAILS)
_COUNTED_KINDS = {
    "jobs": "JobStart",
    "stage_attempts": "StageCompleted",
    "tasks": "TaskEnd",
    "broken_lines": BROKEN,
}


def summarize_logs(records_df: DataFrame) -> DataFrame:
    """Aggregate decoded log records, batch or streaming, to one row per ``LOG_SUMMARY_KEY``.

    Job, stage and task ids are stored in bitmaps, so counts stay exact despite duplicate lines or ids.
    Batch input is scanned twice, so it should be materialized first.
    """
    counted_id = (
        F.when(is_task(), F.col("task_id"))
        .when(is_kind("StageCompleted"), F.col("stage_id"))
        .when(is_kind("JobStart"), F.col("job_id"))
        .when(is_kind(BROKEN), 0)
    )
    id_range = F.struct(
        bitmap_word(counted_id).alias("word"),
        F.when(is_kind("StageCompleted"), F.col("attempt_id")).alias("attempt_id"),
        F.when(is_kind(BROKEN), F.col("position")).alias("line"),
    )
    latest_aggs = [
        *(F.max_by(name, "position").alias(name) for name in _APPLICATION_COLUMNS),
        F.max("position").alias("position"),
    ]

    def aggregate_records(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        id_bitmap = F.bit_or(bitmap_bit(counted_id)).alias("ids")
        return df.groupBy("app_id", "kind", id_range.alias("id_range")).agg(
            id_bitmap, *extra_aggs
        )

    if records_df.isStreaming:
        return aggregate_records(records_df, *latest_aggs)
    # Selecting the latest record per group forces a sort, so only do it for the few application-level events.
    is_app_event = is_kind(*_APPLICATION_COLUMNS.values())
    bitmaps_df = aggregate_records(records_df.where(~is_app_event))
    return aggregate_records(records_df.where(is_app_event), *latest_aggs).unionByName(
        bitmaps_df, allowMissingColumns=True
    )


def build_application_list(summary_df: DataFrame) -> DataFrame:
    """Return each logged application with its counts of jobs, stage attempts, tasks and malformed lines."""
    id_count = F.coalesce(F.bit_count("ids"), F.lit(0))
    apps_df = summary_df.groupBy("app_id").agg(
        *(last_record_value(kind, name) for name, kind in _APPLICATION_COLUMNS.items()),
        *(
            F.sum(F.when(is_kind(kind), id_count).otherwise(0)).alias(name)
            for name, kind in _COUNTED_KINDS.items()
        ),
    )
    return apps_df.select(
        "app_id",
        *APPLICATION_DETAILS,
        F.timestamp_millis("start_ms").alias("start_ts"),
        F.timestamp_millis("end_ms").alias("end_ts"),
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        F.col("end_ms").isNotNull().alias("completed"),
        *_COUNTED_KINDS,
    )
