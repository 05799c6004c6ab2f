"""Tests on small datasets with manually calculated expected results."""

from datetime import date

import pytest

from tallywatch.history import (
    backlog,
    capacity,
    records,
    reviews,
    stage_graphs,
    task_analysis,
)
from tallywatch.sales import behaviour, rankings
from tallywatch.sales.cleaning import clean_sales
from tallywatch.telemetry import executors, pod_table, snapshots
from tests import builders as make
from tests.builders import timestamp_at, log, order, pod, poll, polls, task_end
from tests.checks import rows


@pytest.fixture(scope="module")
def driver_polls(spark):
    jobs = [
        {"jobId": 4, "status": "RUNNING"},
        {"status": "no id"},
        {"jobId": 2, "numTasks": 9, "stageIds": [3]},
    ]
    stage_retry = {
        "stageId": 3,
        "attemptId": 1,
        "status": "ACTIVE",
        "shuffleWriteBytes": 1,
    }
    stages = [stage_retry, {"stageId": 3, "status": "FAILED"}]
    executor = {"id": "1", "memoryUsed": 90}
    executor_metrics = [
        {"id": "driver", "totalShuffleWrite": 256},
        executor | {"totalShuffleWrite": 1024, "maxMemory": 100},
    ]
    return polls(
        spark,
        poll(1, app="x", jobs=jobs, stages=stages, executors=executor_metrics),
        poll(
            2,
            app="x",
            jobs=[],
            executors=[{"id": "1"}, executor | {"isActive": True, "maxMemory": 200}],
        ),
        poll(3, jobs=jobs, executors=executor_metrics),
    )


@pytest.fixture(scope="module")
def pod_polls(spark):
    executor_pods = [pod("done", "Succeeded"), pod("broken", "Failed")]
    initial_pods = [
        *executor_pods,
        pod("store", role=None, app="minio"),
        pod("d", role="driver"),
    ]
    return polls(
        spark, poll(1, pods=initial_pods), poll(2, pods=[]), poll(3), poll(8, pods=[])
    )


@pytest.fixture(scope="module")
def run_log() -> list[dict]:
    """Build an event log for a two-stage job on two executors. Task byte metrics are derived from ``moved``."""
    return log(
        "x",
        make.app_start("nightly", 0),
        make.executor_added("1", 0),
        make.job_start(0, 1_000, {0: [], 1: [0]}),
        make.stage_start(0, 1_000),
        task_end(0, 1_500, 2_500, moved=105),
        make.executor_added("2", 2_000),
        task_end(1, 3_000, 6_000, moved=420, executor="2"),
        task_end(2, 3_000, 3_400, reason="ExceptionFailure", moved=700),
        make.stage_end(0, 1_000, 6_000),
        make.stage_start(1, 6_000, name="overruled"),
        task_end(3, 6_100, 8_100, stage=(1, 0), moved=30),
        make.stage_end(1, 6_000, 8_100, parents=[0]),
        make.job_end(0, 8_200),
        make.job_start(1, 8_300, {2: [1]}),
        make.executor_removed("2", 10_000),
        make.app_end(10_000),
    )


@pytest.fixture(scope="module")
def run(spark, run_log):
    return make.history(spark, run_log)


def test_job_snapshots(driver_polls):
    snapshots_df = snapshots.build_snapshot_table(driver_polls, "job_snapshots")
    assert rows(
        snapshots_df, "poll_id", "job_id", "pos", "status", "num_tasks", "stage_ids"
    ) == [
        (1, 2, 2, None, 9, [3]),
        (1, 4, 0, "RUNNING", 0, []),
    ]


def test_executor_snapshots(driver_polls):
    snapshots_df = snapshots.build_snapshot_table(driver_polls, "executor_snapshots")
    assert rows(
        snapshots_df,
        "poll_id",
        "executor_id",
        "pos",
        "is_active",
        "total_shuffle_write",
        "max_memory",
    ) == [
        (1, "1", 1, False, 1024, 100),
        (1, "driver", 0, False, 256, 0),
        (2, "1", 1, True, 0, 200),
    ]


def test_head_per_poll(driver_polls):
    assert rows(
        snapshots.head_per_poll(driver_polls, n=1),
        "poll_id",
        "kind",
        "entry_id",
        "status",
    ) == [
        (1, "application", "x", None),
        (1, "job", "4", "RUNNING"),
        (1, "stage", "3.1", "ACTIVE"),
        (2, "application", "x", None),
    ]


def test_app_summary(driver_polls):
    actual = rows(
        snapshots.app_summary(driver_polls),
        "poll_id",
        "connected",
        "job_count",
        "stage_count",
    )
    assert actual == [(1, True, 2, 2), (2, True, 0, 0), (3, False, 0, 0)]


def test_shuffle_summary(driver_polls):
    actual = rows(
        snapshots.shuffle_summary(driver_polls),
        "poll_id",
        "shuffle_text",
        "has_shuffle",
        "active_shuffle",
    )
    assert actual == [(1, "1.3 KB", True, True), (2, "0 B", False, False)]


def test_executor_memory_peaks(driver_polls):
    assert rows(executors.executor_memory_peaks(driver_polls)) == [
        ("c", "x", "1", 2, 90, timestamp_at(1), 100, 0.9, 1),
        ("c", "x", "driver", 1, 0, timestamp_at(1), 0, None, 0),
    ]


def test_cluster_summary(pod_polls):
    actual = rows(
        pod_table.cluster_summary(pod_polls),
        "poll_id",
        "executor_pods",
        "driver_present",
        "storage_running",
    )
    assert actual == [(1, 1, True, True), (2, 2, True, False), (8, 0, False, False)]


def test_live_executor_pods(pod_polls):
    actual = rows(pod_table.live_executor_pods(pod_polls), "poll_id", "name", "status")
    assert actual == [
        (1, "broken", "Failed"),
        (2, "broken", "removing"),
        (2, "done", "removing"),
    ]


def test_event_log_scan(spark, run_log):
    events_df = records.event_log_scan(
        make.log_lines(spark, run_log, run_log, log("y", "{"))
    )
    assert rows(
        events_df, "job_id", "stage_id", "task_id", "executor_id", "outcome"
    ) == [
        (None, 0, None, None, None),
        (None, 0, 0, "1", "Success"),
        (None, 0, 1, "2", "Success"),
        (None, 0, 2, "1", "ExceptionFailure"),
        (None, 1, None, None, None),
        (None, 1, 3, "1", "Success"),
        (0, None, None, None, None),
        (0, None, None, None, "JobSucceeded"),
        (1, None, None, None, None),
    ]


def test_job_dag_edges(run):
    assert rows(stage_graphs.job_dag_edges(run)) == [("x", 0, 0, 1)]


def test_stage_shuffle_exchange(run):
    assert rows(reviews.stage_shuffle_exchange(run)) == [
        ("x", 1, 1, 15 + 60, 10, 6, 0.625)
    ]


def test_stage_task_summary(run):
    assert rows(task_analysis.stage_task_summary(run)) == [
        ("x", 0, 0, 2, 1_000, 1_000, 1_000, 3_000, 3_000, 56, 224, 4.0, 0),
        ("x", 1, 0, 1, 2_000, 2_000, 2_000, 2_000, 2_000, 16, 16, 1.0, 0),
    ]


def test_allocation_efficiency(run):
    allocated_core_ms = 2 * 10_000 + 2 * 8_000
    used_core_ms = 1_000 + 3_000 + 400 + 2_000
    actual = rows(
        capacity.allocation_efficiency(run),
        "app_name",
        "runs",
        "executors",
        "held_core_hours",
        "utilisation",
    )
    assert actual == [
        ("nightly", 1, 2, 0.01, pytest.approx(used_core_ms / allocated_core_ms))
    ]


def test_job_start_delays(run):
    assert rows(capacity.job_start_delays(run), "job_id", "wait_ms") == [(0, 500)]


def test_call_site_profile(run):
    assert rows(capacity.call_site_profile(run)) == [
        (
            "nightly",
            "step 0",
            1,
            3,
            4_400,
            400,
            2_000,
            0,
            1_000.0,
            2_000,
            4_400 / 6_400,
        ),
        ("nightly", "step 1", 1, 1, 2_000, 0, 1_000, 2, 500.0, 1_000, 2_000 / 6_400),
    ]


def test_task_backlog_periods(spark, run_log):
    first_stage_events = [make.stage_start(0, 0), task_end(0, 600, 700)]
    adjacent_backlog_events = [
        *first_stage_events,
        make.stage_end(1, 600, 2_000),
        task_end(1, 1_000, 2_000, stage=(1, 0)),
    ]
    task_retry = task_end(2, 9_000, 9_100, partition=(0, 1))
    periods_df = backlog.task_backlog_spells(
        make.history(spark, run_log, log("y", *adjacent_backlog_events, task_retry))
    )
    assert rows(periods_df.drop("start_ts")) == [
        ("x", 2_000, 3, 4_500, 3, 1, 1, 1_000),
        ("y", 1_000, 2, 1_000, 1, 0, 0, None),
    ]


def build_clean_sales_df(spark, *orders: dict):
    return clean_sales(make.table(spark, "raw_orders", list(orders)))


def test_top_products_per_region(spark):
    prices = {"lamp": 10.0, "bowl": 10.001, "mug": 30.0, "gift": None}
    order_lines = [
        order(product=product, unit_price=price) for product, price in prices.items()
    ] + [order(region="South")] * 2
    top_products_df = rankings.top_products_per_region(
        build_clean_sales_df(spark, *order_lines)
    )
    assert rows(top_products_df, "region", "position", "product", "revenue") == [
        ("North", 1, "mug", 30.0),
        ("North", 2, "bowl", 10.001),
        ("North", 3, "lamp", 10.0),
        ("North", 4, "gift", None),
        ("South", 1, "lamp", 20.0),
    ]


def test_customer_cohort_retention(spark):
    purchases = [("ann", 1), ("ann", 1), ("bob", 1), ("ann", 3), ("cy", 3), (None, 9)]
    order_lines = [
        order(customer_id=customer_id, order_date=date(2024, month, 20))
        for customer_id, month in purchases
    ]
    assert rows(
        behaviour.customer_cohort_retention(
            build_clean_sales_df(spark, *order_lines, order(order_date=None))
        )
    ) == [
        (date(2024, 1, 1), 0, 2, 2, 1.0, 30.0),
        (date(2024, 1, 1), 1, 2, 0, 0.0, 0.0),
        (date(2024, 1, 1), 2, 2, 1, 0.5, 10.0),
        (date(2024, 3, 1), 0, 1, 1, 1.0, 10.0),
    ]


@pytest.mark.parametrize("block_products", [1, 128])
def test_find_frequent_product_pairs(spark, monkeypatch, block_products):
    monkeypatch.setattr(behaviour, "_BLOCK_PRODUCTS", block_products)
    baskets = {1: "aabc", 2: "ba", 3: "ad", 4: "c", None: "ac"}
    order_lines = [
        order(order_id=order_id, product=product)
        for order_id, products in baskets.items()
        for product in products
    ]
    assert rows(
        behaviour.find_frequent_product_pairs(build_clean_sales_df(spark, *order_lines))
    ) == [("a", "b", 2, 3, 2, 2 / 3, 1.0, 4 / 3)]
