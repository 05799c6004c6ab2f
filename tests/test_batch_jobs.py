"""End-to-end tests for batch jobs against the local filesystem."""

import gzip
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallywatch.history.reviews import job_history
from tallywatch.history.tables import History
from tallywatch.plans.csv_ingest import ingest_csv
from tallywatch.plans.dashboard import publish_dashboard
from tallywatch.plans.feed_repair import repair_feed
from tallywatch.plans.history_load import load_history
from tallywatch.plans.history_watch import refresh_history
from tallywatch.plans.run_audit import audit_runs
from tallywatch.plans.sales_etl import run_sales_etl, run_sales_etl_inferred
from tallywatch.plans.telemetry_ingest import ingest_telemetry
from tallywatch.sales.quality import csv_file_quality
from tallywatch.sources.archives import restore_order_files
from tallywatch.sources.event_logs import damaged_logs, read_event_logs
from tallywatch.sources.order_files import read_orders
from tallywatch.sources.tables import read_raw
from tallywatch.streaming.sinks import Replacement
from tallywatch.telemetry.episodes import pod_lifecycles
from tallywatch.telemetry.events import event_feed
from tallywatch.telemetry.pod_table import executor_report
from tallywatch.telemetry.snapshots import SNAPSHOT_LISTINGS, job_progress
from tests.builders import (
    CSV_HEADER,
    app_end,
    app_start,
    as_line,
    timestamp_at,
    job_end,
    job_start,
    log,
    log_lines,
    pod,
    poll,
    polls,
    stage_end,
    table,
    task_end,
    write_lines,
)
from tests.checks import assert_same_rows, run_reference_query, rows

ORDERS = [
    '1,ann,"lamp, \\"XL\\"",Home,70000,70000,2024-01-15,North',
    "2,bob,mug,Home,2,5,someday,South",
    "3,bob,top,Toys,1.5,20,2024-01-16,South",
    '4,cy,"",Toys,1,20,2024-01-16,South',
]


def read_in_file_order(directory, column: str) -> list:
    return [
        value
        for part in sorted(directory.glob("*.parquet"))
        for value in pq.read_table(part)[column].to_pylist()
    ]


def test_sales_etl_writes_sorted_tables_and_rerun_overwrites_partial_output(
    spark, tmp_path
):
    source = tmp_path / "raw"
    target = tmp_path / "out"
    write_lines(source / "a.csv", CSV_HEADER, *ORDERS[1:], "  ")
    write_lines(source / "later" / "b.csv", CSV_HEADER, ORDERS[0])
    run_sales_etl(spark, str(source), str(target))
    write_lines(
        target / "customer_stats" / "part-left-by-a-crash.parquet", "half a file"
    )
    report = run_sales_etl(spark, str(source), str(target))

    assert (
        report.raw_count,
        report.clean_count,
        report.removed,
        report.group_count,
    ) == (4, 2, 2, 2)
    assert [row.customer_id for row in report.top_customers] == ["ann", "bob"]
    assert sorted(read_in_file_order(target / "clean_sales", "product")) == [
        'lamp, "XL"',
        "mug",
    ]
    assert read_in_file_order(target / "region_category_stats", "total_revenue") == [
        4.9e9,
        10.0,
    ]
    assert read_in_file_order(target / "customer_stats", "total_spent") == [4.9e9, 10.0]


def test_schema_inference_preserves_fractional_quantities_and_avoids_overflow(
    spark, tmp_path
):
    write_lines(tmp_path / "raw" / "a.csv", CSV_HEADER, *ORDERS)
    report = run_sales_etl_inferred(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert "quantity:double,unit_price:bigint,order_date:string" in report.input_schema
    assert (report.raw_count, report.clean_count, report.removed) == (4, 3, 1)
    assert read_in_file_order(tmp_path / "out" / "region_stats", "total_revenue") == [
        4.9e9,
        30.0,
        10.0,
    ]


def test_header_only_files_produce_empty_tables(spark, tmp_path):
    write_lines(tmp_path / "raw" / "a.csv", CSV_HEADER)
    report = run_sales_etl(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert (
        report.raw_count,
        report.clean_count,
        report.removed,
        report.group_count,
    ) == (0, 0, 0, 0)


def test_ingest_overwrites_all_snapshot_tables(spark, tmp_path, odd_tables):
    ingest_telemetry(
        polls(spark, poll(1, cluster="gone", pods=[pod("old")])), str(tmp_path)
    )
    ingest_telemetry(read_raw(spark, odd_tables, "poll_docs"), str(tmp_path))
    for name in SNAPSHOT_LISTINGS:
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)).drop("date"),
            run_reference_query(name, odd_tables),
        )


def test_date_filter_prunes_partitions(spark, tmp_path):
    ingest_telemetry(
        polls(spark, poll(1, 0, pods=[pod("e")]), poll(2, 60, pods=[pod("e")])),
        str(tmp_path),
    )
    write_lines(
        tmp_path / "logs" / "app",
        *(as_line(task_end(day, day * 86_400_000, 10**9)) for day in (0, 1)),
    )
    load_history(spark, str(tmp_path / "logs"), str(tmp_path))
    cases = [
        ("pod_snapshots", "2024-11-05", "poll_id", 1),
        ("tasks", "1970-01-01", "task_id", 0),
    ]
    for name, day, column, expected in cases:
        filtered_df = spark.read.parquet(str(tmp_path / name)).where(f"date = '{day}'")
        (pruned_file,) = (
            part
            for part in (tmp_path / name).glob("*/*.parquet")
            if day not in str(part)
        )
        pruned_file.write_text("Reading this would fail.")
        assert rows(filtered_df, column) == [(expected,)]


def test_reports_on_ingested_polls_prune_unused_fields(
    spark, tmp_path, odd_tables, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    ingest_telemetry(read_raw(spark, odd_tables, "poll_docs"), str(tmp_path))
    ingested_df = spark.read.parquet(str(tmp_path / "decoded_polls"))
    for report in (event_feed, executor_report, job_progress, pod_lifecycles):
        assert_same_rows(
            report(ingested_df), run_reference_query(report.__name__, odd_tables)
        )
    plan = event_feed(ingested_df)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        unwanted in plan for unwanted in ("from_json", "labels", "input_bytes")
    )


def test_cluster_state_retains_last_application_after_disconnect(spark, tmp_path):
    connected_poll = poll(1, app="x", pods=[pod("e")], jobs=[{"jobId": 7}])
    polls_df = polls(spark, connected_poll, poll(2, pods=[]), poll(1, cluster="dark"))
    publish_dashboard(polls_df, str(tmp_path))
    lines = [
        line
        for part in (tmp_path / "cluster_state").glob("*.json")
        for line in part.read_text().splitlines()
    ]
    state, empty_state = sorted(
        map(json.loads, lines), key=lambda document: document["cluster_id"]
    )

    expected_pod = {
        "name": "e",
        "status": "removing",
        "role": "executor",
        "ready": False,
        "created": "",
    }
    assert state["pods"] == [expected_pod | {"labels": "spark-role=executor"}]
    assert (state["spark"]["connected"], state["spark"]["app_id"]) == (False, "x")
    assert [job["job_id"] for job in state["spark"]["jobs"]] == [7]
    assert [event["action"] for event in state["events"]] == [
        "disconnected",
        "destroyed",
        "connected",
        "started",
    ]
    assert (
        empty_state["pods"],
        empty_state["events"],
        empty_state["spark"]["app_id"],
        empty_state["spark"]["stages"],
    ) == ([], [], None, [])


def test_history_load_reads_plain_in_progress_rolling_and_compressed_logs(
    spark, tmp_path
):
    source = tmp_path / "logs"
    rolling_dir = tmp_path / "logs" / "eventlog_v2_app_3"
    # The truncated line is synthetic.
    write_lines(
        source / "app_1",
        *map(as_line, [app_start("plain", 5), '{"Event":"Spark', "", app_end(9)]),
    )
    write_lines(
        source / "app_2.inprogress",
        *map(as_line, [app_start("running", 5), job_start(0, 6, {0: []})]),
    )
    write_lines(rolling_dir / "appstatus_app_3")
    write_lines(
        rolling_dir / "events_2_app_3",
        *map(as_line, [app_start("superseded", 1), task_end(1, 0, 1)]),
    )
    for path in (
        rolling_dir / "events_10_app_3.zstd",
        source / "app_4.zstd",
        source / "app_5.zstd.inprogress",
    ):
        with pa.output_stream(str(path), compression="zstd") as stream:
            stream.write(as_line(app_start("packed", 2)).encode())

    apps_df = load_history(spark, str(source), str(tmp_path / "out"))
    assert rows(
        apps_df, "app_id", "app_name", "duration_ms", "jobs", "tasks", "broken_lines"
    ) == [
        ("app_1", "plain", 4, 0, 0, 1),
        ("app_2", "running", None, 1, 0, 0),
        ("app_3", "packed", None, 0, 1, 0),
        ("app_4", "packed", None, 0, 0, 0),
        ("app_5", "packed", None, 0, 0, 0),
    ]
    stored_history = History.stored(spark, str(tmp_path / "out"))
    assert rows(job_history(stored_history), "app_id", "status") == [
        ("app_2", "RUNNING")
    ]


def test_large_compressed_log_is_read_up_to_truncation(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1500"})
    frames = [
        pa.compress(f"{as_line(task_end(i, 0, i))}\n".encode(), "zstd", asbytes=True)
        for i in range(2_500)
    ]
    (tmp_path / "logs").mkdir()
    # Simulate a truncated log.
    (tmp_path / "logs" / "app.zstd").write_bytes(b"".join(frames)[:-20])
    apps_df = load_history(spark, str(tmp_path / "logs"), str(tmp_path / "out"))
    assert rows(apps_df, "tasks", "broken_lines") == [(2_499, 1)]


def test_deduplication_keeps_last_record_across_input_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1500"})
    write_lines(
        tmp_path / "logs" / "app",
        *(as_line(app_start(f"name {i}", 100 - i)) for i in range(100)),
    )
    assert rows(
        load_history(spark, str(tmp_path / "logs"), str(tmp_path / "out")), "app_name"
    ) == [("name 99",)]


def compress_with_spark(spark, codec: str, text: str) -> bytes:
    jvm = spark._jvm
    buffer = jvm.java.io.ByteArrayOutputStream()
    jvm_codec = jvm.org.apache.spark.io.CompressionCodec.createCodec(
        jvm.org.apache.spark.SparkConf(), codec
    )
    stream = jvm_codec.compressedOutputStream(buffer)
    stream.write(text.encode())
    stream.close()
    return buffer.toByteArray()


@pytest.mark.parametrize("codec", ["lz4", "lzf", "snappy", "zstd"])
def test_reads_spark_codecs_and_reports_corrupt_logs(spark, tmp_path, codec):
    lines = [as_line(task_end(i, 0, i)) for i in range(1_500)] + ["é" * 300, "", "last"]
    compressed = compress_with_spark(spark, codec, "\n".join(lines))
    (tmp_path / f"whole 100%.{codec}").write_bytes(compressed)
    (tmp_path / f"tiny.{codec}.inprogress").write_bytes(
        compress_with_spark(spark, codec, "x\n")
    )
    # Simulate corrupt logs.
    (tmp_path / f"cut.{codec}").write_bytes(compressed[:-40])
    (tmp_path / f"other.{codec}").write_text("not in this format at all")

    lines_df = read_event_logs(spark, str(tmp_path))
    actual = lines_df.orderBy("position").toPandas().groupby("app_id").line.agg(list)
    assert (actual["whole 100%"], actual["tiny"], len(actual["other"])) == (
        lines,
        ["x"],
        1,
    )
    assert (
        len(actual["cut"]) > 1_000
        and actual["cut"][:-1] == lines[: len(actual["cut"]) - 1]
    )
    assert rows(damaged_logs(lines_df), "path") == [
        (f"file:{tmp_path}/{name}.{codec}",) for name in ("cut", "other")
    ]


def test_incremental_refresh_skips_unchanged_logs(
    spark, tmp_path, monkeypatch, scratch_tables
):
    source = tmp_path / "logs"
    target = tmp_path / "out"

    def run_refresh() -> list[tuple]:
        scratch_tables.clear()
        overview_df = refresh_history(spark, str(source), str(target))
        return rows(
            overview_df,
            "app_id",
            "completed",
            "broken_lines",
            "running_jobs",
            "failed_jobs",
            "stage_tasks",
        )

    job_events = [
        job_start(0, 1, {0: []}),
        task_end(0, 1, 2),
        stage_end(0, 1, 2),
        job_end(0, 3, "JobFailed"),
    ]
    events = [app_start("grows", 0), *job_events]
    text = "".join(f"{as_line(event)}\n" for event in [*events, app_end(4)])
    source.mkdir()
    (source / "old.gz").write_bytes(
        gzip.compress(
            "\n".join(as_line(task_end(n, 0, 1)) for n in range(100)).encode()
        )
    )
    (source / "new.inprogress").write_text(text[: text.index("Task Info")])
    assert run_refresh() == [("new", False, 1, 1, 0, 0), ("old", False, 0, 0, 0, 0)]

    (source / "new.inprogress").rename(source / "new.lz4").write_bytes(
        compress_with_spark(spark, "lz4", text)
    )
    (source / "bad.snappy").write_text("Made-up damage.")
    original_apply = Replacement.apply

    def fail_on_jobs_table(replacement, session):
        assert not replacement.path.endswith("jobs"), "staged crash"
        original_apply(replacement, session)

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="staged crash"
    ):
        patch.setattr(Replacement, "apply", fail_on_jobs_table)
        run_refresh()
    assert max(count for _, count in scratch_tables) == 7

    assert run_refresh() == [
        ("bad", False, 1, 0, 0, 0),
        ("new", True, 0, 0, 1, 1),
        ("old", False, 0, 0, 0, 0),
    ]
    assert rows(pq.read_table(target / "jobs"), "app_id", "status") == [
        ("new", "FAILED")
    ]
    assert rows(pq.read_table(target / "damaged_logs"), "path") == [
        (f"file:{source}/bad.snappy",)
    ]


def test_files_and_archived_lines_parse_tabs_and_carriage_returns_consistently(
    spark, tmp_path
):
    cr_lines = [
        "1,ann,mu\rg,Home,2,5,2024-01-15,North",
        "2,bob,mug,Home,2,5,2024-01-15,South\r",
    ]
    lines = [CSV_HEADER, "\t", "  ", *cr_lines, CSV_HEADER]
    records = [
        {"file_name": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]
    archive_df = table(spark, "order_csv_lines", records)
    restore_order_files(archive_df, str(tmp_path / "raw"), lines_per_piece=4)
    assert rows(read_orders(spark, str(tmp_path / "raw")), "product", "region") == [
        (None, None),
        ("mu\rg", "North"),
        ("mug", "South\r"),
        ("product", "region"),
    ]
    report = run_sales_etl(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert (report.raw_count, report.clean_count) == (4, 2)
    assert rows(csv_file_quality(archive_df), "raw_count", "clean_count") == [(4, 2)]


def test_only_first_line_of_each_file_is_header_regardless_of_splits(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    (tmp_path / "long.csv").write_bytes(
        b"h\r\n" + b"".join(b"%d,,,,,,,North\r\n" % i for i in range(100))
    )
    for i in range(100, 105):
        write_lines(tmp_path / f"{i}.csv", "", f"{i},,,,,,,North")
    assert rows(read_orders(spark, str(tmp_path)), "order_id", "region") == [
        (i, "North") for i in range(105)
    ]


def test_csv_ingest_names_columns_from_first_header_and_infers_types(spark, tmp_path):
    header = 'id,"net, in `€`.",,Day,day,unused'
    write_lines(
        tmp_path / "raw" / "a 1.csv",
        header,
        "1,0.0,x,2024-02-29,1",
        "01,-0.0,X,,x,,extra",
    )
    write_lines(tmp_path / "raw" / "b.csv", "other,names", "", "2,3")
    assert rows(ingest_csv(spark, str(tmp_path / "raw"), str(tmp_path))) == [
        (0, "id", "integer", 3, 0, 2),
        (1, "net, in `€`.", "double", 3, 0, 2),
        (2, "_c2", "string", 2, 1, 2),
        (3, "Day3", "date", 1, 2, 1),
        (4, "day4", "string", 2, 1, 2),
        (5, "unused", "string", 0, 3, 0),
    ]
    assert [str(field.type) for field in pq.read_table(tmp_path / "records").schema][
        :2
    ] == ["int64", "double"]


def test_feed_repair_retracts_event_and_reemits_it_at_late_arriving_poll(
    spark, tmp_path
):
    on_time_polls = [
        poll(1, pods=[]),
        poll(3, pods=[pod("e")]),
        poll(1, cluster="calm", app="x"),
    ]
    late_poll = poll(2, pods=[pod("e")]) | {"received_ts": timestamp_at(9)}
    polls_df = polls(spark, *on_time_polls, late_poll, late_poll)
    repair = repair_feed(
        polls_df, event_feed(polls(spark, *on_time_polls)), str(tmp_path)
    )
    assert rows(repair.late_polls) == [("c", 1), ("calm", 0)]
    assert rows(repair.corrections, "poll_id", "change", "action") == [
        (2, "add", "started"),
        (3, "retract", "started"),
    ]
    assert rows(repair.feed) == rows(event_feed(polls_df))


def test_run_audit_derives_outcome_from_driver_phase_and_event_log(spark, tmp_path):
    def make_driver_pods(**phases: str) -> list[dict]:
        return [
            pod(f"{app}-driver", phase, "driver", spark_app_selector=app)
            for app, phase in phases.items()
        ]

    executor = pod("e", spark_app_selector="done")
    polls_df = polls(
        spark,
        poll(
            1,
            0,
            pods=make_driver_pods(
                done="Running", crash="Running", gone="Running", slow="Running"
            ),
        ),
        poll(
            2,
            600,
            pods=[
                *make_driver_pods(done="Succeeded", crash="Failed", error="Failed"),
                executor,
            ],
        ),
        poll(3, 601, pods=[*make_driver_pods(done="Failed", slow="Running"), executor]),
        poll(4, 602),
    )
    failed_job = [job_start(0, 0, {}), job_end(0, 1, "JobFailed")]
    lines_df = log_lines(
        spark,
        log("done", app_end(1)),
        log("crash", "{"),
        log("error", *failed_job, app_end(1)),
    )
    audit_df = audit_runs(polls_df, lines_df, str(tmp_path))
    assert rows(
        audit_df,
        "app_id",
        "log_state",
        "failed_jobs",
        "outcome",
        "overdue",
        "leftover_executors",
    ) == [
        ("crash", "incomplete", 0, "crashed", False, 0),
        ("done", "complete", 0, "succeeded", False, 1),
        ("error", "complete", 1, "failed", False, 0),
        ("gone", "missing", 0, "vanished", False, 0),
        ("slow", "missing", 0, "open", True, 0),
    ]
