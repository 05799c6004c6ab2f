"""Tests that processing many small files does not require a task or a commit per file."""

from collections.abc import Callable
from pathlib import Path

import pytest

from tallywatch.history.application_list import build_application_list, summarize_logs
from tallywatch.history.records import decode_lines
from tallywatch.plans.history_load import load_history
from tallywatch.plans.history_watch import refresh_history
from tallywatch.sources.archives import restore_event_logs
from tallywatch.sources.event_logs import read_event_logs
from tallywatch.storage import materialize_to_parquet
from tests.builders import app_start, as_line, table, task_end
from tests.checks import rows

NUM_LOGS = 300


@pytest.fixture
def untuned(spark, settings):
    """Return the session without the library's file tuning, to mimic a caller-provided session."""
    tuned_keys = [
        "spark.sql.files.openCostInBytes",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    ]
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8m",
            **{key: spark.conf.get(key) for key in tuned_keys},
        }
    )
    for key in tuned_keys:
        spark.conf.unset(key)
    return spark


def max_tasks_per_stage(spark, base_dir: Path, job: Callable) -> int:
    """Run ``job`` on many rolling event logs and return the highest task count of any stage."""
    for app_no in range(NUM_LOGS):
        rolling_dir = base_dir / "logs" / f"eventlog_v2_{app_no:03}"
        rolling_dir.mkdir(parents=True)
        for file_no in (9, 10):
            (rolling_dir / f"events_{file_no}_{app_no:03}").write_text(
                as_line(app_start(f"file {file_no}", 1))
            )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", base_dir.name)
    try:
        apps_df = job(spark, str(base_dir / "logs"), str(base_dir / "out"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows(apps_df, "app_id", "app_name") == [
        (f"{app_no:03}", "file 10") for app_no in range(NUM_LOGS)
    ]
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(base_dir.name))
    stages = (
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_refresh_history_reads_multiple_logs_per_task(untuned, tmp_path):
    assert max_tasks_per_stage(untuned, tmp_path, refresh_history) < NUM_LOGS / 2


def test_load_history_reads_multiple_logs_per_task(untuned, tmp_path):
    assert max_tasks_per_stage(untuned, tmp_path, load_history) < NUM_LOGS / 2


def test_restored_logs_match_on_local_and_hadoop_filesystems(spark, tmp_path, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    names = ["app", "eventlog_v2_b/events_1_b", "../_é 100%:[a+b]=*"]
    lines = ["one", "", None, "four\r", "😀"]
    records = [
        {"file_name": name, "line_no": n, "line": line}
        for name in names
        for n, line in enumerate(lines, 1)
    ]
    archive_df = table(spark, "event_log_lines", records[::-1] * 2)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archive.link./store", tmp_path.as_uri()
    )
    restore_event_logs(archive_df, "viewfs://archive/store/other", lines_per_piece=4)
    restore_event_logs(archive_df, str(tmp_path / "on disk"), lines_per_piece=4)

    def read_files(pattern: str) -> list[tuple[str, bytes]]:
        return sorted(
            (file.parent.name, file.read_bytes()) for file in tmp_path.glob(pattern)
        )

    assert read_files("on disk/*/*") == read_files("other/*/part-*")
    assert read_files("on disk/*-app/*") == [
        ("piece=0-app", b"one\n\n\n"),
        ("piece=1-app", "four\r\n😀\n".encode()),
    ]
    with pytest.raises(FileExistsError):
        restore_event_logs(archive_df, str(tmp_path / "on disk"))


def test_task_counts_use_hash_aggregation(spark, tmp_path):
    events = [app_start("a", 0), *(task_end(task_id, 0, 1) for task_id in (1, 1, 70))]
    (tmp_path / "app").write_text("\n".join(map(as_line, events)))
    summary_df = summarize_logs(
        materialize_to_parquet(
            decode_lines(read_event_logs(spark, str(tmp_path))), "records"
        )
    )
    assert "HashAggregate" in summary_df._jdf.queryExecution().executedPlan().toString()
    assert rows(build_application_list(summary_df), "app_name", "tasks") == [("a", 2)]
