"""Incrementally load a live event log directory, reloading only the applications whose files have changed."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.concurrency import run_concurrently
from tallywatch.history.application_list import build_application_list, summarize_logs
from tallywatch.history.records import decode_lines
from tallywatch.history.reviews import job_history, stage_history
from tallywatch.history.tables import STAGE_ATTEMPT_KEY, History
from tallywatch.operators.skew import broadcast_if_small
from tallywatch.session import apply_memory_safety_defaults
from tallywatch.sources.event_logs import (
    damaged_logs,
    list_event_logs,
    stream_event_logs,
)
from tallywatch.storage import Workspace
from tallywatch.streaming.sinks import CommitJournal, KeyedTable, Replacement

logger = logging.getLogger(__name__)

_MAX_CORRUPT_LOGS_SHOWN = 20


def refresh_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Refresh ``applications``, ``jobs``, ``stages`` and ``damaged_logs``, and return ``history_overview``.

    An application is fully reloaded if the path, size or modification time of any of its files has changed since
    the last refresh, so appends, log rolling, renames and partially written lines need no special handling. Rows
    are retained for applications whose logs were deleted. An interrupted refresh is completed or redone by the next.
    """
    journal = CommitJournal(apply_memory_safety_defaults(spark), f"{target}/_journal")
    refresh_id = journal.finish() + 1
    state_table = KeyedTable(
        spark, f"{target}/_memory/logs", ["app_id"], "app_id string, signature long"
    )

    def prepare_replacement(name: str, keys: list[str], df: DataFrame) -> Replacement:
        section = KeyedTable(
            spark, f"{target}/{name}", keys, df.schema, clustered_by=["app_id"]
        ).section(changed_apps)
        return section.replace(
            section.rows.join(changed_ids, "app_id", "left_anti").unionByName(df)
        )

    with Workspace(spark, "history-refresh") as workspace:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        files = workspace.table(
            "files", list_event_logs(spark, source).coalesce(num_partitions)
        )
        signatures = files.groupBy("app_id").agg(
            F.bit_xor(F.xxhash64("path", "length", "modified")).alias("signature")
        )
        changed_apps = workspace.table(
            "changed",
            signatures.join(state_table.read(), signatures.columns, "left_anti"),
        )
        if not refresh_id or not changed_apps.isEmpty():
            changed_ids = broadcast_if_small(changed_apps.select("app_id"))
            # The cost depends on the files' contents, not the listing's size, so partitions must not be coalesced.
            lines = stream_event_logs(
                files.join(changed_ids, "app_id", "left_semi").repartition(
                    num_partitions, "path"
                )
            )
            records = workspace.table("records", decode_lines(lines).drop("line"))
            history = History.from_records(records)
            writes = [
                partial(
                    prepare_replacement,
                    "applications",
                    ["app_id"],
                    build_application_list(summarize_logs(records)),
                ),
                partial(
                    prepare_replacement,
                    "jobs",
                    ["app_id", "job_id"],
                    job_history(history),
                ),
                partial(
                    prepare_replacement,
                    "stages",
                    list(STAGE_ATTEMPT_KEY),
                    stage_history(history),
                ),
                partial(
                    prepare_replacement, "damaged_logs", ["path"], damaged_logs(records)
                ),
                partial(state_table.upsert, changed_apps),
            ]
            journal.commit(refresh_id, run_concurrently(spark, writes))
            for _, path, error in damaged_logs(records).take(_MAX_CORRUPT_LOGS_SHOWN):
                logger.warning("%s cannot be decoded to its end: %s", path, error)
    return history_overview(spark, target)


def history_overview(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per application in the refreshed tables, with its job and stage counts."""
    applications, jobs, stages = (
        spark.read.parquet(f"{target}/{name}")
        for name in ("applications", "jobs", "stages")
    )
    job_stats = jobs.groupBy("app_id").agg(
        F.count("*").alias("jobs"),
        *(
            F.count_if(F.col("status") == status).alias(f"{status.lower()}_jobs")
            for status in ("RUNNING", "FAILED")
        ),
    )
    stage_stats = stages.groupBy("app_id").agg(
        F.count("*").alias("stage_attempts"),
        F.sum("tasks").alias("stage_tasks"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"),
    )
    app_info = applications.select("app_id", "app_name", "completed", "broken_lines")
    return (
        app_info.join(job_stats, "app_id", "left")
        .join(stage_stats, "app_id", "left")
        .fillna(0)
    )
