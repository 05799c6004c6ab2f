from collections import defaultdict

import pytest

from tallywatch.fleet.cross_checks import failed_pod_impact, live_history_reconcile
from tallywatch.history import capacity, queries, reviews, stage_graphs, task_analysis
from tests.builders import (
    app_end,
    app_start,
    executor_added,
    executor_removed,
    history,
    job_end,
    job_start,
    log,
    pod,
    poll,
    polls,
    stage_end,
    task_end,
)
from tests.checks import run_reference_query, rows


def test_stage_history_keeps_last_valid_record_and_ignores_resubmissions(spark):
    lines = log(
        "x",
        task_end(1, 0, 5, moved=1),
        task_end(1, 0, 5, moved=20),
        task_end(1, 0, 5, moved=300, reason="Resubmitted"),
        task_end(1, 0, None, moved=4_000),
        task_end(2, 0, 5, moved=50_000, reason="TaskKilled"),
        stage_end(0, 0, 9),
        stage_end(0, 0, 7, failure="gave up"),
    )
    result_df = reviews.stage_history(history(spark, lines[::-1], lines))
    assert rows(result_df, "status", "duration_ms", "tasks", "input_bytes") == [
        ("FAILED", 7, 2, 50_020)
    ]


def test_reused_stage_does_not_count_toward_later_job(spark):
    first_job = [
        job_start(0, 0, {0: []}),
        stage_end(0, 0, 10),
        task_end(1, 0, 9),
        job_end(0, 10),
    ]
    diamond_dag = {0: [], 1: [0], 2: [0], 3: [1, 2]}
    stages = [
        stage_end(1, 20, 23),
        stage_end(1, 23, 27, attempt=1),
        stage_end(2, 20, 25),
        stage_end(3, 30, 32),
    ]
    logs = history(
        spark,
        log(
            "x",
            *first_job,
            job_start(1, 20, diamond_dag),
            *stages,
            job_end(1, 30),
            job_start(2, 40, {}),
        ),
    )
    assert rows(
        reviews.job_history(logs),
        "job_id",
        "status",
        "stages_run",
        "stages_not_run",
        "tasks",
    ) == [
        (0, "SUCCEEDED", 1, 0, 1),
        (1, "SUCCEEDED", 3, 1, 0),
        (2, "RUNNING", 0, 0, 0),
    ]
    assert rows(stage_graphs.job_critical_path(logs)) == [
        ("x", 0, 10, 10, 10),
        ("x", 1, 10, 14, 9),
    ]


def test_critical_path_scales_to_100k_stages(spark):
    deep_dag = {
        stage: [stage - 1, stage - 2, stage, stage + 1] for stage in range(2, 100_000)
    } | {100_001: []}
    stages = [
        stage_end(2, 0, 3),
        stage_end(50_000, 3, 7),
        stage_end(99_999, 7, 12),
        stage_end(100_001, 0, 11),
    ]
    events = [
        job_start(0, 0, deep_dag),
        *stages,
        job_end(0, 12),
        job_start(1, 20, {}),
        job_end(1, 21),
    ]
    result_df = stage_graphs.job_critical_path(history(spark, log("x", *events)))
    assert rows(result_df) == [("x", 0, 12, 23, 12), ("x", 1, 1, 0, 0)]


def test_executor_end_time_defaults_to_application_end(spark):
    events = [
        executor_added("1", 0),
        executor_added("2", 50),
        executor_removed("2", 50),
        task_end(1, 0, 50),
    ]
    result_df = reviews.executor_history(
        history(spark, log("x", *events, app_end(100)), log("y", events[0]))
    )
    expected = [
        ("x", "1", None, 0.25),
        ("x", "2", "lost", None),
        ("y", "1", None, None),
    ]
    assert (
        rows(result_df, "app_id", "executor_id", "removed_reason", "utilisation")
        == expected
    )


def test_back_to_back_tasks_do_not_overlap(spark):
    hour_ranges = [(0, 2), (2, 4), (3, 5), (7, 8), (7, 8), (6, 6), (9, 1)]
    tasks = [
        task_end(i, start * 3_600_000, end * 3_600_000)
        for i, (start, end) in enumerate(hour_ranges)
    ]
    ((_, task_ms, busy_ms, peak, peak_ts, _),) = rows(
        reviews.app_core_usage(history(spark, log("x", *tasks)))
    )
    assert (task_ms / 3_600_000, busy_ms / 3_600_000, peak, peak_ts.hour) == (
        8,
        6,
        2,
        3,
    )


def test_regression_baseline_uses_at_most_five_previous_runs(spark):
    durations = [1_000, 10, 20, 30, 40, 45, 46]
    starts_ms = [86_400_000 * day for day in range(7)]
    logs = [
        log(f"r{i}", app_start("job", starts_ms[i]), app_end(starts_ms[i] + ms))
        for i, ms in enumerate(durations)
    ]
    actual = rows(
        reviews.app_run_regressions(history(spark, *logs)),
        "app_id",
        "baseline_ms",
        "regressed",
    )
    assert [baseline for _, baseline, _ in actual] == [None, 1_000, 505, 20, 25, 30, 30]
    assert [app for app, _, regressed in actual if regressed] == ["r4", "r6"]


def test_stragglers_exceed_threshold_and_data_skew_requires_larger_input(spark):
    metrics = [(10, 0), (10, 0), (10, 0), (10, 0), (15, 900), (16, 900), (99, 0)]
    logs = history(
        spark,
        log(
            "x",
            *(
                task_end(i, 0, ms, moved=num_bytes)
                for i, (ms, num_bytes) in enumerate(metrics)
            ),
        ),
    )
    assert rows(task_analysis.straggler_tasks(logs), "task_id", "cause") == [
        (5, "data"),
        (6, "other"),
    ]


def test_failure_is_recovered_only_by_later_attempt_of_same_partition(spark):
    failed = [(0, 0), (1, 1), (None, 0)]
    succeeded = [(0, 1), (1, 0), (None, 1)]
    tasks = [
        task_end(i, 0, 5, partition=attempt, reason="FetchFailed")
        for i, attempt in enumerate(failed)
    ]
    tasks += [
        task_end(10 + i, 0, 5, partition=attempt) for i, attempt in enumerate(succeeded)
    ]
    summary_df = task_analysis.task_failure_summary(history(spark, log("x", *tasks)))
    assert rows(summary_df) == [(None, "FetchFailed", None, 3, 1, 15, 1)]


def test_host_is_not_flagged_for_application_wide_failures(spark):
    def make_tasks(failures_by_host: dict[str, int]) -> list[dict]:
        outcomes = [
            (host, i < failures)
            for host, failures in failures_by_host.items()
            for i in range(30)
        ]
        reasons = {True: "ExceptionFailure", False: "Success"}
        return [
            task_end(i, 0, 5, executor=host, reason=reasons[failed])
            for i, (host, failed) in enumerate(outcomes)
        ]

    logs = history(
        spark,
        log("faulty", *make_tasks({"a": 25, "b": 24})),
        log("sound", *make_tasks({"b": 0, "c": 12, "d": 0})),
    )
    flagged_df = capacity.host_reliability(logs).where("suspect")
    assert rows(flagged_df, "host", "failures", "expected_failures") == [
        ("node-c.invalid", 12, pytest.approx(4))
    ]


def test_lineage_spans_jobs_and_ignores_parents_with_higher_stage_ids(spark):
    logs = history(
        spark,
        log("x", job_start(0, 0, {2: [0, 1, 3]}), job_start(1, 0, {3: [2, 0, 9]})),
    )
    lineage_df = stage_graphs.stage_lineage(logs).drop("app_id")
    assert rows(lineage_df) == [(0, 0, 0, 0), (1, 0, 0, 0), (2, 1, 2, 2), (3, 2, 3, 2)]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_shuffle_reuse_groups_match_naive_connected_components(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for app, job, stage_ids in rows(
        run_reference_query("log_jobs", tables_dir), "app_id", "job_id", "stage_ids"
    ):
        jobs, stages = {job}, set(stage_ids)
        for group in [group for group in groups[app] if group[1] & stages]:
            groups[app].remove(group)
            jobs, stages = jobs | group[0], stages | group[1]
        groups[app].append((jobs, stages))
    expected = [
        (app, job, min(jobs), len(jobs), len(stages))
        for app in groups
        for jobs, stages in groups[app]
        for job in jobs
    ]
    assert rows(queries.shuffle_reuse_groups(spark, tables_dir)) == sorted(expected)


def test_reconciliation_includes_only_applications_in_both_sources(spark):
    def make_stages(*statuses: str | None) -> list[dict]:
        return [
            {"stageId": i, "status": status}
            for i, status in enumerate(statuses, start=1)
        ]

    polls_df = polls(
        spark,
        poll(1, app="x", stages=make_stages("ACTIVE", "COMPLETE", "ACTIVE")),
        poll(2, app="x", stages=make_stages("COMPLETE", None)),
        poll(3, app="unlogged", stages=make_stages("ACTIVE")),
    )
    logs = history(
        spark,
        log("x", *(stage_end(i, 0, 1) for i in range(3))),
        log("unpolled", stage_end(0, 0, 1)),
    )
    actual = rows(live_history_reconcile(polls_df, logs), "stage_id", "verdict")
    assert actual == [(0, "log_only"), (1, "match"), (2, "differs"), (3, "live_only")]


def test_failed_pod_replacement_is_next_executor_added(spark):
    failed_pods = [
        pod(f"e{n}", "Failed", spark_app_selector="x", spark_exec_id=str(n))
        for n in (1, 2, 3)
    ]
    removals = [
        executor_removed("1", 100),
        executor_removed("2", 101),
        executor_removed("3", 9_000_001),
    ]
    additions = [
        executor_added("4", 99),
        executor_added("5", 100),
        executor_added("6", 9_000_000),
    ]
    logs = history(
        spark,
        log(
            "x", *removals, *additions, task_end(1, 0, 5, reason="ExecutorLostFailure")
        ),
    )
    impact_df = failed_pod_impact(
        polls(spark, poll(1, pods=[*failed_pods, pod("unlabelled", "Failed")])), logs
    )
    expected = [
        ("e1", 1, 0),
        ("e2", 0, 8_999_899),
        ("e3", 0, None),
        ("unlabelled", 0, None),
    ]
    assert rows(impact_df, "name", "lost_tasks", "replacement_ms") == expected
