"""Tests for streaming jobs under redelivery, crashes and restarts, and for their idempotent sinks."""

import os
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallywatch.plans.dashboard import build_state_documents
from tallywatch.sources.tables import read_raw
from tallywatch.streaming import aggregates, watchers
from tallywatch.streaming.job import StreamJob
from tallywatch.streaming.replay import replay
from tallywatch.streaming.sales import SalesStream
from tallywatch.streaming.sinks import AppendLog, KeyedTable, Replacement
from tests.builders import (
    CSV_HEADER,
    arrow_table,
    timestamp_at,
    pod,
    poll,
    polls,
    write_lines,
)
from tests.checks import assert_same_rows, run_reference_query, rows


def make_crash_once_job(job_type: type[StreamJob]) -> type[StreamJob]:
    """Return a job subclass that fails once, after writing its second batch but before committing it."""

    class CrashOnceJob(job_type):
        crashed = False

        def handle(self, batch_df, batch_id):
            super().handle(batch_df, batch_id)
            if batch_id == 1 and not self.crashed:
                self.crashed = True
                raise RuntimeError("staged crash")

        def catch_up(self):
            try:
                super().catch_up()
            except StreamingQueryException as exc:
                assert "staged crash" in str(exc)
                super().catch_up()

    return CrashOnceJob


def patch_with_redelivery():
    """Return a writer that simulates redelivery by appending each batch along with all previous batches."""
    batches = []

    def write_batch(batch_df, source_dir):
        batches.append(batch_df)
        for df in batches:
            df.write.parquet(source_dir, mode="append")

    return write_batch


def ingest_documents(job: StreamJob, *documents: dict) -> None:
    pq.write_table(
        arrow_table("poll_docs", list(documents)),
        f"{job.source}/{documents[0]['poll_id']}.parquet",
    )
    job.catch_up()


@pytest.fixture
def folders(tmp_path_factory) -> tuple[str, str]:
    return str(tmp_path_factory.mktemp("source")), str(
        tmp_path_factory.mktemp("target")
    )


@pytest.mark.parametrize(
    ("job_type", "name", "logged_types"),
    [
        (watchers.PodWatcher, "pod_watcher", {"pod"}),
        (
            watchers.DriverStatusWatcher,
            "driver_status_watcher",
            {"spark", "shuffle", "stage"},
        ),
        (watchers.EventFeed, "event_feed_sink", None),
        (watchers.FlowThroughput, "flow_throughput_stream", None),
        (aggregates.PodFailureAlerts, "pod_failure_alerts_stream", None),
    ],
)
def test_poll_jobs_tolerate_redelivery_and_crash(
    spark, odd_tables, job_type, name, logged_types
):
    polls_df = read_raw(spark, odd_tables, "poll_docs")
    ranked_df = polls_df.withColumn(
        "turn", F.dense_rank().over(Window.partitionBy("cluster_id").orderBy("poll_id"))
    )
    job = replay(
        make_crash_once_job(job_type),
        ranked_df,
        F.col("turn"),
        waves=3,
        land=patch_with_redelivery(),
    )
    assert job.crashed
    assert_same_rows(job.result(), run_reference_query(name, odd_tables))
    if logged_types:
        events = rows(
            run_reference_query("event_feed", odd_tables),
            "cluster_id",
            "poll_id",
            "message",
            "type",
        )
        expected = [event[:-1] for event in events if event[-1] in logged_types]
        assert rows(job.log.read(), "cluster_id", "poll_id", "message") == expected


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (aggregates.JobDurations, "job_durations_stream"),
        (aggregates.HistoryRefresh, "history_refresh_stream"),
    ],
)
def test_log_jobs_tolerate_reversed_input_redelivery_and_crash(
    spark, odd_tables, job_type, name
):
    lines_df = read_raw(spark, odd_tables, "event_log_lines")
    job = replay(
        make_crash_once_job(job_type),
        lines_df,
        -F.col("line_no"),
        waves=3,
        land=patch_with_redelivery(),
    )
    assert job.crashed
    assert_same_rows(job.result(), run_reference_query(name, odd_tables))


def test_crash_between_table_writes_does_not_double_count(spark, folders, monkeypatch):
    job = SalesStream(spark, *folders)
    original_apply = Replacement.apply

    def fail_on_region_category_stats(replacement, session):
        assert not replacement.path.endswith("region_category_stats"), "staged crash"
        original_apply(replacement, session)

    write_lines(
        Path(job.source, "a.csv"), CSV_HEADER, "1,ann,mug,Home,2,5,2001-09-09,North"
    )
    with monkeypatch.context() as patch, suppress(StreamingQueryException):
        patch.setattr(Replacement, "apply", fail_on_region_category_stats)
        job.catch_up()
    assert job.region_category_stats().isEmpty()
    job.catch_up()
    assert rows(job.result()) == [("ann", 1, 10.0, 1)]
    assert rows(job.region_category_stats()) == [("North", "Home", 1, 10.0, 10.0, 2)]


@pytest.mark.parametrize("applications", [200, 20_000])
def test_per_poll_io_stays_bounded_as_history_grows(
    spark, folders, monkeypatch, applications
):
    def build_poll(poll_id: int, app: int, input_bytes: int) -> dict:
        return poll(
            poll_id,
            app=f"app-{app}",
            executors=[{"id": "1", "totalInputBytes": input_bytes}],
        )

    def spy_on_section(table: KeyedTable, touching):
        section = original_section(table, touching)
        rows_read.append(section.rows.count())
        return section

    job = watchers.ExecutorFlows(spark, *folders)
    ingest_documents(job, *(build_poll(app, app, 5) for app in range(applications)))
    existing_files = set(Path(job.target).rglob("*.parquet"))
    rows_read = []
    original_section = KeyedTable.section
    monkeypatch.setattr(KeyedTable, "section", spy_on_section)
    ingest_documents(job, build_poll(applications, 7, 8))

    assert rows(job.result().where(f"poll_id = {applications}"), "delta_bytes") == [
        (3,)
    ]
    assert 100 < sum(rows_read) <= 256
    new_files = set(Path(job.target).rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) <= 2 * 256


def test_late_polls_are_counted(spark, folders):
    job = watchers.ConnectionEvents(spark, *folders)
    ingest_documents(job, poll(5, app="x"), poll(5, cluster="calm"))
    ingest_documents(job, poll(3), poll(4), poll(4), poll(6, app="x"))
    assert rows(job.result(), "poll_id") == [(5,)]
    assert rows(job.ignored("connections")) == [("c", 2), ("calm", 0)]


def test_published_documents_match_batch_output_after_each_micro_batch(spark, folders):
    executor_pods = [pod(f"e{i}", spark_exec_id=str(i)) for i in range(40)]
    batches = [
        [
            poll(1, app="x", pods=executor_pods, jobs=[{"jobId": 1}]),
            poll(1, cluster="quiet", pods=[pod("q")]),
        ],
        [
            poll(
                2,
                app="x",
                stages=[{"stageId": 1, "status": "COMPLETE"}],
                executors=[{"id": "1"}],
            )
        ],
        [poll(3, pods=[pod("e0", spark_exec_id="relabelled")]), poll(3, cluster="new")],
    ]
    job = make_crash_once_job(watchers.StatePublisher)(spark, *folders)
    ingested = []
    for batch in batches:
        ingest_documents(job, *batch)
        ingested += batch
        assert sorted(job.documents.read().collect()) == sorted(
            build_state_documents(polls(spark, *ingested)).collect()
        )
    assert job.crashed


def test_ingests_files_with_old_modification_time(spark, folders):
    job = SalesStream(spark, *folders)
    for name, mtime in (("new.csv", 2e9), ("copied from the archive.csv", 1e9)):
        write_lines(
            Path(job.source, name), CSV_HEADER, "1,ann,mug,Home,2,5,2001-09-09,North"
        )
        os.utime(Path(job.source, name), (mtime, mtime))
        job.catch_up()
    assert rows(job.result()) == [("ann", 2, 20.0, 1)]


def test_missing_pod_expires_across_multiple_batches(spark, folders):
    job = watchers.PodWatcher(spark, *folders)
    ingest_documents(job, poll(1, pods=[pod("e")]), poll(10, pods=[]))
    ingest_documents(job, poll(15, pods=[]), poll(16, pods=None))
    assert rows(job.result(), "name", "status", "last_seen_poll_id") == [
        ("e", "removing", 1)
    ]
    ingest_documents(job, poll(17, pods=[]))
    assert job.result().isEmpty()


def test_event_feed_keeps_all_events_and_exact_timestamps_without_duplicates_on_restart(
    spark, folders
):
    job = watchers.EventFeed(spark, *folders)
    assert job.result().isEmpty()
    ingest_documents(job, poll(1, 0.123456, pods=[pod(f"e{i}") for i in range(70)]))
    restarted_job = watchers.EventFeed(spark, *folders)
    restarted_job.catch_up()
    assert rows(restarted_job.result(), "poll_ts") == [(timestamp_at(0.123456),)] * 70


def test_keyed_table_upserts_and_deletes_are_staged_and_idempotent(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key int, turn int", bucket_rows=2
    )
    expected = {}
    batches = [
        ([], []),
        ([None, 1], []),
        ([1, 2], []),
        ([3, 4], [2]),
        (range(9), []),
        ([], [None, *range(9)]),
        ([5], []),
    ]
    for batch_id, (upsert_keys, delete_keys) in enumerate(batches):
        change_rows = [
            (key, batch_id, key in delete_keys) for key in [*upsert_keys, *delete_keys]
        ]
        changes_df = spark.createDataFrame(
            change_rows, "key int, turn int, gone boolean"
        )
        replacement = table.section(changes_df).upsert(changes_df, delete_where="gone")
        assert dict(rows(table.read())) == expected
        replacement.apply(spark)
        replacement.apply(spark)
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        } | dict.fromkeys(upsert_keys, batch_id)
        actual = rows(pq.read_table(tmp_path), "key", "turn")
        assert (dict(actual), len(actual)) == (expected, len(expected))
    assert len(list(tmp_path.glob("bucket=*"))) > 4


def test_append_log_skips_committed_batches_and_hides_uncommitted_batches(
    spark, tmp_path
):
    log = AppendLog(spark, str(tmp_path / "log"), "id long")
    log.append(spark.range(2), 0)
    log.append(spark.range(50), 0)
    log.append(spark.range(2, 3), 1)
    spark.range(9).write.parquet(f"{log.path}/batch=2")
    assert rows(log.read()) == [(0,), (1,), (2,)]
