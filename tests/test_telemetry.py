import pytest

from tallywatch.telemetry import episodes, events, executors, pod_table, snapshots
from tallywatch.telemetry.collectors import poll_health
from tallywatch.telemetry.listings import role_rules
from tests.builders import timestamp_at, pod, poll, polls
from tests.checks import rows

# Synthetic example of a truncated JSON response.
TRUNCATED_JSON = '{"items": ['


def stage(
    stage_id: int | None,
    status: str = "ACTIVE",
    written: int = 0,
    attempt: int | None = None,
) -> dict:
    return {
        "stageId": stage_id,
        "attemptId": attempt,
        "status": status,
        "shuffleWriteBytes": written,
    }


def test_pod_snapshots_fill_defaults_and_keep_last_entry_per_name(spark):
    pods = [pod("a", "Pending"), {}, pod("a", role=None, b="2", a_b="3", a="1")]
    snapshots_df = snapshots.build_snapshot_table(
        polls(spark, poll(1, pods=pods), poll(1, pods=pods)), "pod_snapshots"
    )
    expected = [
        ("a", 2, "Running", "", "a=1,a-b=3,b=2"),
        ("unknown", 1, "Unknown", "", ""),
    ]
    assert rows(snapshots_df, "name", "pos", "status", "created", "labels") == expected


def test_stage_snapshots_skip_entries_without_id_and_disconnected_polls(spark):
    polls_df = polls(
        spark,
        poll(1, app="x", stages=[stage(None), stage(4)]),
        poll(2, apps=[], stages=[stage(5)]),
    )
    assert rows(
        snapshots.build_snapshot_table(polls_df, "stage_snapshots"),
        "stage_id",
        "attempt_id",
        "pos",
    ) == [(4, 0, 1)]


def test_pod_roles_use_first_matching_rule(spark):
    pods_by_role = {
        "driver": pod("a", role="driver", app="minio"),
        "": pod("b", role="", app="minio"),
        "history": pod("spark-operator-1", role=None, app="spark-history"),
        "operator": pod("spark-operator-2", role=None),
        "unknown": pod("z", role=None, app="Minio"),
    }
    roles_df = snapshots.pod_roles(
        polls(spark, poll(1, pods=list(pods_by_role.values())))
    )
    assert [role for _, role in rows(roles_df, "name", "role")] == list(pods_by_role)


def test_role_rules_can_be_overridden(spark):
    polls_df = polls(
        spark,
        poll(
            1, pods=[pod("a", role=None, app="minio"), pod("b", role=None, app="queue")]
        ),
    )
    roles_df = snapshots.pod_roles(
        polls_df, role_rules(by_app={"queue": "broker"}, by_prefix={"a": "agent"})
    )
    assert rows(roles_df, "name", "role") == [("a", "agent"), ("b", "broker")]


def test_pod_is_ready_only_if_it_has_containers_and_all_are_ready(spark):
    containers = {
        "all": [{"ready": True}] * 2,
        "none": [],
        "silent": [{"ready": True}, {}],
    }
    pods = [
        {"metadata": {"name": name}, "status": {"containerStatuses": statuses}}
        for name, statuses in containers.items()
    ]
    actual = rows(
        snapshots.pod_readiness(polls(spark, poll(1, pods=pods))).drop(
            "cluster_id", "poll_id"
        )
    )
    assert actual == [
        ("all", 2, 2, True),
        ("none", 0, 0, False),
        ("silent", 2, 1, False),
    ]


def test_active_driver_prefers_running_notebook_over_driver_pods(spark):
    drivers = [pod("z", role="driver"), pod("y", role="driver")]
    polls_df = polls(
        spark,
        poll(1, pods=[*drivers, pod("lab", role=None, app="jupyter-spark")]),
        poll(2, pods=[*drivers, pod("lab", "Pending", role=None, app="jupyter-spark")]),
        poll(3, pods=[pod("e")]),
    )
    assert rows(snapshots.active_driver(polls_df), "poll_id", "name", "mode") == [
        (1, "lab", "client"),
        (2, "z", "cluster"),
    ]


@pytest.mark.parametrize(
    ("fetches", "actions"),
    [
        (
            [
                [pod("e", "Pending")],
                [pod("e")],
                [pod("e")],
                [pod("e", "Succeeded")],
                [],
            ],
            ["creating", "started", "destroyed", "destroyed"],
        ),
        ([[pod("e")], None, TRUNCATED_JSON, [pod("e")]], ["started"]),
        ([[pod("e")], "{}", [pod("e")]], ["started", "destroyed", "started"]),
        ([[pod("e", role=None)], [pod("e", "Failed", role=None)], []], ["failed"]),
    ],
)
def test_pod_events_use_only_successful_fetches(spark, fetches, actions):
    events_df = events.event_feed(
        polls(spark, *(poll(3_000 * i, pods=fetch) for i, fetch in enumerate(fetches)))
    )
    assert [action for _, action in rows(events_df, "poll_id", "action")] == actions


@pytest.mark.parametrize(
    ("seconds_after_the_miss", "polls_removing"),
    [
        ([2, 5, 5.000001, 6], 3),
        ([86_400], 1),
        ([6, 1, 2], 1),
        ([-3_600, -3_000, 5, 6], 4),
        ([tick / 100 for tick in range(1, 600)], 501),
    ],
)
def test_missing_pod_is_retained_until_poll_exceeds_five_second_grace_period(
    spark, seconds_after_the_miss, polls_removing
):
    empty_polls = [
        poll(20 * (i + 1), 100 + offset, pods=[])
        for i, offset in enumerate([0, *seconds_after_the_miss])
    ]
    state_df = pod_table.pod_state(polls(spark, poll(0, pods=[pod("e")]), *empty_polls))
    expected = [
        (0, "Running"),
        *((20 * (i + 1), "removing") for i in range(polls_removing)),
    ]
    assert rows(state_df, "poll_id", "status") == expected


def test_reappearing_pod_resets_grace_period_even_if_clock_moves_backwards(spark):
    fetches = [
        (100, [pod("e")]),
        (101, []),
        (1, [pod("e", "Failed")]),
        (2, []),
        (9, []),
    ]
    state_df = pod_table.pod_state(
        polls(
            spark,
            *(poll(i, second, pods=fetch) for i, (second, fetch) in enumerate(fetches)),
        )
    )
    assert rows(state_df, "poll_id", "status") == [
        (0, "Running"),
        (1, "removing"),
        (2, "Failed"),
        (3, "removing"),
    ]


def test_executor_report_joins_metrics_on_pod_labels(spark):
    def build_executor_pod(
        executor_id: str, app: str = "x", phase: str = "Running"
    ) -> dict:
        return pod(
            f"{app}-{executor_id}",
            phase,
            spark_app_selector=app,
            spark_exec_id=executor_id,
        )

    pods = [
        build_executor_pod("3"),
        build_executor_pod("4"),
        build_executor_pod("5", phase="Pending"),
        build_executor_pod("3", app="y"),
    ]
    metrics = [
        {"id": "4", "activeTasks": 2, "memoryUsed": 1280, "maxMemory": 1 << 30},
        {"id": "3"},
    ]
    polls_df = polls(
        spark,
        poll(1, pods=[build_executor_pod("1")]),
        poll(2, app="x", pods=pods, executors=metrics),
    )
    assert rows(
        pod_table.executor_report(polls_df).where("poll_id = 2"),
        "name",
        "activity",
        "memory",
        "busy",
    ) == [
        ("x-1", "shutting down...", None, False),
        ("x-3", "0 active", "0 B / 0 B", False),
        ("x-4", "2 active", "1.3 KB / 1.0 GB", True),
        ("x-5", "starting...", None, False),
        ("y-3", "idle", None, False),
    ]


def test_shuffle_start_requires_previous_reading_of_zero_bytes(spark):
    bytes_written = [(0, 5), (5, 9), (9, 9), (0, 9), (2, 9)]
    poll_records = [
        poll(i, app="x", stages=[stage(1, written=a), stage(2, written=b)])
        for i, (a, b) in enumerate(bytes_written)
    ]
    assert rows(
        events.shuffle_starts(polls(spark, *poll_records)), "poll_id", "stage_id"
    ) == [(1, 1), (4, 1)]


def test_stage_completions_repeat_after_absence_but_not_after_failed_fetch_or_app_switch(
    spark,
):
    completed = [stage(1, "COMPLETE")]
    fetches = [
        ("x", completed),
        ("x", None),
        (None, None),
        ("y", completed),
        ("x", completed),
        ("x", []),
        ("x", completed),
    ]
    polls_df = polls(
        spark,
        *(poll(i, app=app, stages=stages) for i, (app, stages) in enumerate(fetches)),
    )
    message = "[OK] Stage 1 completed (Stage 1)"
    assert rows(events.stage_completions(polls_df), "poll_id", "message") == [
        (0, message),
        (3, message),
        (6, message),
    ]


def test_app_switch_ends_session_but_not_connection(spark):
    polls_df = polls(
        spark,
        *(poll(i, app=app) for i, app in enumerate([None, "x", "x", "y", None, "y"])),
    )
    changes = rows(events.connection_changes(polls_df), "poll_id", "app_id", "action")
    assert changes == [
        (1, "x", "connected"),
        (4, "y", "disconnected"),
        (5, "y", "connected"),
    ]
    sessions = rows(
        episodes.connection_sessions(polls_df), "first_poll_id", "polls", "ended_by"
    )
    assert sessions == [(1, 2, "switch"), (3, 1, "disconnect"), (5, 1, "open")]


def test_counter_decrease_emits_no_flow_and_resets_baseline(spark):
    readings = [
        [
            {"id": executor_id, "totalInputBytes": input_bytes}
            for executor_id in ("driver", "1")
        ]
        for input_bytes in (10, 10, 4, 7)
    ]
    polls_df = polls(
        spark,
        *(poll(i, app="x", executors=metrics) for i, metrics in enumerate(readings)),
    )
    assert rows(
        executors.executor_flows(polls_df), "poll_id", "flow", "delta_bytes"
    ) == [(0, "read", 10), (3, "read", 3)]


def test_recent_events_limit_can_truncate_within_a_poll(spark):
    polls_df = polls(spark, poll(1, 61.9, pods=[pod(f"e{i:02}") for i in range(70)]))
    actual = rows(
        events.recent_events(events.event_feed(polls_df)), "position", "entity", "clock"
    )
    assert actual == [
        (position, f"e{70 - position}", "00:00:01") for position in range(1, 51)
    ]


def test_job_progress_uses_latest_attempt_per_stage(spark):
    job = {
        "jobId": 1,
        "status": "RUNNING",
        "numTasks": 4,
        "numCompletedTasks": 1,
        "stageIds": [1, 1, 2, 3],
    }
    stages = [
        stage(1, written=5, attempt=1),
        stage(1, "FAILED", 100),
        stage(2, "SKIPPED"),
        stage(9, written=100),
    ]
    progress_df = snapshots.job_progress(
        polls(spark, poll(1, app="x", jobs=[job], stages=stages))
    )
    assert rows(progress_df) == [("c", 1, 1, "x", 0.25, 3, 1, 1, 1, 5)]


def test_executor_scaling_starts_from_zero_and_reports_duration_per_level(spark):
    fetches = [
        [],
        [pod("a"), pod("b", "Pending")],
        None,
        [pod("b")],
        [pod("a"), pod("b")],
        [],
    ]
    scaling_df = episodes.executor_scaling(
        polls(
            spark, *(poll(3_000 * i, i, pods=fetch) for i, fetch in enumerate(fetches))
        )
    )
    expected = [(0, 1, 1, "up", 3.0), (1, 2, 0, "up", 1.0), (2, 0, 0, "down", None)]
    assert [row[3:] for row in rows(scaling_df)] == expected


def test_idle_periods_span_missed_polls_and_end_on_new_task(spark):
    def build_idle_metrics(total_tasks: int, written: int = 0) -> list[dict]:
        return [
            {
                "id": "1",
                "isActive": True,
                "totalTasks": total_tasks,
                "totalShuffleWrite": written,
            }
        ]

    fetches = {
        0: build_idle_metrics(3),
        50: [],
        120: build_idle_metrics(3, written=9),
        130: build_idle_metrics(4),
        249: build_idle_metrics(4),
    }
    polls_df = polls(
        spark,
        *(
            poll(100 * second, second, app="x", executors=fetch)
            for second, fetch in fetches.items()
        ),
    )
    assert rows(episodes.executor_idle_periods(polls_df)) == [
        ("c", "x", "1", 0, timestamp_at(0), timestamp_at(120), 120.0, True)
    ]


def test_reused_pod_name_starts_new_lifecycle(spark):
    fetches = [
        [pod("e", "Pending")],
        TRUNCATED_JSON,
        [pod("e")],
        [],
        [pod("e", "Failed")],
    ]
    lifecycles_df = episodes.pod_lifecycles(
        polls(spark, *(poll(i, pods=fetch) for i, fetch in enumerate(fetches)))
    )
    actual = rows(
        lifecycles_df,
        "first_poll_id",
        "sightings",
        "last_status",
        "startup_seconds",
        "lifetime_seconds",
    )
    assert actual == [(0, 2, "Running", 2.0, 3.0), (4, 1, "Failed", None, None)]


def test_startup_latency_excludes_already_running_pods(spark):
    initial_pods = [
        pod("quick", "Pending"),
        pod("stuck", "ContainerCreating"),
        pod("old"),
    ]
    polls_df = polls(
        spark, poll(1, pods=initial_pods), poll(2, 3.5, pods=[pod("quick"), pod("old")])
    )
    assert rows(
        episodes.pod_startup_latency(polls_df), "pods", "started", "p50_ms"
    ) == [(2, 1, 2_500)]


def test_storage_outage_counts_each_affected_pod_once(spark):
    storage_pod = pod("store", role=None, app="minio")
    fetches = [
        [storage_pod],
        [pod("a")],
        [],
        [pod("a"), pod("b", "Failed")],
        [storage_pod],
        [],
    ]
    outages_df = episodes.storage_outages(
        polls(spark, *(poll(i, pods=fetch) for i, fetch in enumerate(fetches)))
    )
    assert rows(outages_df) == [
        ("c", 1, timestamp_at(1), timestamp_at(4), 3, 1, 1),
        ("c", 5, timestamp_at(5), None, 1, 0, 0),
    ]


def test_poll_health_detects_out_of_order_arrival_across_day_boundary(spark):
    late_poll = poll(1, app="x", jobs=[]) | {"received_ts": timestamp_at(100.0019)}
    health_df = poll_health(polls(spark, late_poll, late_poll, poll(2, 70, pods=[])))
    assert [row[2:] for row in rows(health_df)] == [
        (1, 1, 1, 1, 2, 1, 99_001),
        (1, 0, 0, 0, 0, 0, 0),
    ]


def test_scratch_row_count_is_proportional_to_output_with_frozen_clock(
    spark, scratch_tables
):
    def build_pods(poll_id: int) -> list[dict]:
        periods = {"flapping": 2, "slow": 50, "gone": 5_000}
        return [pod(name) for name, period in periods.items() if poll_id % period == 0]

    state_df = pod_table.pod_state(
        polls(
            spark,
            *(poll(poll_id, 0, pods=build_pods(poll_id)) for poll_id in range(2_000)),
        )
    )
    assert rows(state_df.where("status = 'removing'").groupBy("name").count()) == [
        ("flapping", 1_000),
        ("gone", 1_999),
        ("slow", 1_960),
    ]
    assert sum(count for _, count in scratch_tables) < 2 * state_df.count()
