"""Tests for the ML reports: holdout accuracy, data leakage, and injected anomalies."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.catalog import REPORTS
from tallywatch.fleet.sizing import executor_sizing_advice
from tallywatch.history.tables import History
from tallywatch.history.task_models import task_duration_model, task_failure_model
from tallywatch.sales.category_repair import category_repair_model
from tallywatch.sales.segments import FEATURE_COLUMNS, customer_segments
from tallywatch.sources.event_logs import archived_log_lines
from tallywatch.sources.tables import read_raw
from tallywatch.telemetry.anomalies import executor_anomalies
from tests.builders import (
    app_start,
    environment,
    executor_added,
    history,
    log,
    order,
    poll,
    polls,
    stage_start,
    table,
    task_end,
)
from tests.checks import run_reference_query, rows

CUSTOMER_SCHEMA = (
    "customer_id string, order_count long, total_spent double, categories_bought long"
)


def test_segments_are_compact_and_cover_paying_customers(spark, sample_tables):
    result_pdf = REPORTS["customer_segments"](spark, sample_tables).toPandas()
    stats_pdf = (
        run_reference_query("customer_stats", sample_tables).to_pandas().dropna()
    )
    assert sorted(result_pdf.customer_id) == sorted(
        stats_pdf.customer_id[stats_pdf.total_spent >= 0.005]
    )

    log_features = np.log1p(result_pdf[list(FEATURE_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.total_spent.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.9
    assert (
        squared_distances[result_pdf.index, result_pdf.segment].sum()
        <= 0.3 * (scaled_features**2).sum().sum()
    )


@pytest.mark.parametrize(
    ("spends", "segments"),
    [
        ([5.0] * 3, 1),
        ([5.0, 5.0, 9.0], 2),
        ([1e12, *(100 + cents / 100 for cents in range(120))], 5),
    ],
)
def test_segmentation_handles_identical_or_near_identical_customers(
    spark, spends, segments
):
    stats_df = spark.createDataFrame(
        [(str(i), 1, spend, 1) for i, spend in enumerate(spends)], CUSTOMER_SCHEMA
    )
    assert {row.segment for row in customer_segments(stats_df).collect()} == set(
        range(segments)
    )


def test_category_model_meets_holdout_accuracy_threshold(spark, sample_tables):
    result_pdf = REPORTS["category_repair_model"](spark, sample_tables).toPandas()
    holdout_pdf = result_pdf[result_pdf.held_out].dropna()
    assert len(holdout_pdf) >= 600
    assert (holdout_pdf.predicted_category == holdout_pdf.known_category).mean() >= 0.85


def test_category_model_excludes_holdout_products_from_training(spark):
    labels = [
        ("red lamp", "Light"),
        ("red lamp", "Other"),
        ("blue mug", "Cups"),
        ("green lamp", "Secret"),
    ]
    lines = [
        order(product=name, category=label)
        for name, label in [*labels, ("big mug", None), ("big mug", None)]
    ]
    assert rows(category_repair_model(table(spark, "raw_orders", lines))) == [
        ("big mug", None, 2, False, "Cups"),
        ("blue mug", "Cups", 0, False, "Cups"),
        ("green lamp", "Secret", 0, True, "Light"),
        ("red lamp", "Light", 0, False, "Light"),
    ]
    untrained_df = category_repair_model(table(spark, "raw_orders", lines[3:]))
    assert rows(untrained_df, "predicted_category") == [(None,), (None,)]
    no_tokens_df = category_repair_model(
        table(spark, "raw_orders", [order(product="1"), *lines[3:]])
    )
    assert set(rows(no_tokens_df, "predicted_category")) == {("Home",)}


def test_duration_model_outperforms_median_baseline(spark, large_sample_tables):
    result_pdf = REPORTS["task_duration_model"](spark, large_sample_tables).toPandas()
    tasks_pdf = (
        run_reference_query("log_tasks", large_sample_tables)
        .to_pandas()
        .query("reason == 'Success'")
    )
    train_pdf = tasks_pdf[tasks_pdf.stage_id % 5 != 0]
    assert len(result_pdf) == len(tasks_pdf) - len(train_pdf)
    assert result_pdf.predicted_ms.between(0, 1e9).all()
    baseline_mae = (
        (result_pdf.duration_ms - train_pdf.duration_ms.median()).abs().mean()
    )
    assert (
        result_pdf.duration_ms - result_pdf.predicted_ms
    ).abs().mean() <= 0.5 * baseline_mae


def test_duration_model_is_robust_to_outliers(spark):
    inliers = [
        task_end(i, 0, 100 + 10 * i, stage=(1, 0), moved=10_000 * i) for i in range(400)
    ]
    outliers = [
        task_end(400, 0, 1, stage=(1, 0), moved=1 << 50),
        task_end(401, 0, 10**12, stage=(1, 0)),
    ]
    holdout_task = task_end(402, 0, 2_100, stage=(5, 0), moved=2_000_000)
    result_df = task_duration_model(
        history(spark, log("x", *inliers, *outliers, holdout_task))
    )
    assert rows(result_df, "predicted_ms") == [(pytest.approx(2_100, rel=0.05),)]


def test_failure_model_meets_holdout_auc_threshold(spark, large_sample_tables):
    result_pdf = REPORTS["task_failure_model"](spark, large_sample_tables).toPandas()
    tasks_pdf = (
        run_reference_query("log_tasks", large_sample_tables)
        .to_pandas()
        .query("stage_id % 5 == 0")
    )
    num_failures = (~tasks_pdf.reason.isin(["Success", "TaskKilled"])).sum()
    assert (len(result_pdf), result_pdf.failed.sum()) == (len(tasks_pdf), num_failures)
    assert result_pdf.risk.between(0, 1).all()
    u_statistic = (
        result_pdf.risk.rank()[result_pdf.failed].sum()
        - num_failures * (num_failures + 1) / 2
    )
    assert u_statistic / (num_failures * (len(result_pdf) - num_failures)) >= 0.75


@pytest.mark.parametrize(
    ("model", "outcome", "forged", "prediction"),
    [
        (task_duration_model, "duration_ms", 1, "predicted_ms"),
        (task_failure_model, "reason", "FetchFailed", "risk"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_tables, model, outcome, forged, prediction
):
    logs = History.from_lines(
        archived_log_lines(read_raw(spark, sample_tables, "event_log_lines"))
    )
    modified_label = F.when(F.col("stage_id") % 5 == 0, forged).otherwise(
        F.col(outcome)
    )

    def load_with_modified_labels(name, details):
        df = logs.load(name, details)
        return df.withColumn(outcome, modified_label) if name == "tasks" else df

    modified = History(load_with_modified_labels)
    expected, actual = (
        [row[-1] for row in rows(model(h), "app_id", "task_id", prediction)]
        for h in (logs, modified)
    )
    assert actual == pytest.approx(expected, rel=1e-6)


def test_task_models_handle_single_featureless_task_or_empty_training_set(spark):
    holdout_task = task_end(1, 0, 70, stage=(5, 0), reason="Success")
    with_training_task = history(
        spark, log("x", holdout_task, task_end(2, 0, 40, stage=(1, 0)))
    )
    assert rows(task_duration_model(with_training_task)) == [
        ("x", 1, 70, pytest.approx(40))
    ]
    assert rows(task_failure_model(with_training_task)) == [("x", 1, False, 0.0)]
    holdout_only = history(spark, log("x", holdout_task))
    assert task_duration_model(holdout_only).isEmpty()
    assert task_failure_model(holdout_only).isEmpty()


def test_flags_only_injected_executor_anomalies(spark):
    rng = Random(8)
    anomalies = {(0, 1): {"pace": 1}}
    anomalies |= {
        (1, 2): {"pace": 1},
        (2, 3): {"size": 9_000},
        (3, 1): {"memory": 950},
        (4, 0): {"failures": 3},
    }

    def build_metrics(app: int, executor: int, poll_id: int) -> dict:
        profile = {
            "pace": 6,
            "size": 1_000,
            "memory": 400,
            "failures": 0,
        } | anomalies.get((app, executor), {})
        completed_tasks = profile["pace"] * poll_id
        return {
            "id": str(executor),
            "activeTasks": None if rng.random() < 0.03 else 2,
            "completedTasks": None if rng.random() < 0.1 else completed_tasks,
            "totalTasks": completed_tasks + 2 + profile["failures"] * poll_id,
            "totalInputBytes": int(
                completed_tasks * profile["size"] * rng.uniform(0.9, 1.1)
            ),
            "memoryUsed": profile["memory"] + rng.randrange(40),
            "maxMemory": 1_000,
        }

    docs = [
        poll(
            i,
            cluster=f"c{app}",
            app=f"a{app}",
            executors=[build_metrics(app, e, i) for e in range(5 if app else 2)],
        )
        for app in range(12)
        for i in range(1, 30)
    ]
    single_executor_docs = [
        poll(i, cluster="lone", app="lone", executors=[build_metrics(5, 0, i)])
        for i in (1, 2)
    ]
    result_df = executor_anomalies(
        polls(
            spark,
            *docs,
            *single_executor_docs,
            poll(1, cluster="mute", app="mute", executors=[{"id": "1"}]),
        )
    )
    assert rows(result_df.where("anomalous"), "app_id", "executor_id", "finding") == [
        ("a0", "1", "high seconds_per_task"),
        ("a1", "2", "high seconds_per_task"),
        ("a2", "3", "high bytes_per_task"),
        ("a3", "1", "high memory_share"),
        ("a4", "0", "high failed_share"),
    ]
    assert rows(
        result_df.where("score IS NULL OR anomalous IS NULL"), "app_id", "anomalous"
    ) == [("mute", None)]


def test_sizing_advice_reflects_observed_resource_usage(spark):
    def build_run_logs(
        name: str,
        memory: str,
        executors: int,
        parallel_tasks: int,
        error: str | None = None,
    ) -> list[list[dict]]:
        executor_events = [executor_added(str(i), 0) for i in range(executors)]
        tasks = [task_end(i, 0, 1_000, error=error) for i in range(parallel_tasks)]
        return [
            log(
                f"{name}-{run}",
                app_start(name, run),
                environment(memory, "2"),
                *executor_events,
                *tasks,
            )
            for run in (1, 2)
        ]

    def build_queued_run_log(run: int) -> list[dict]:
        tasks = [task_end(i, i // 2 * 1_000, (i // 2 + 1) * 1_000) for i in range(40)]
        setup = [
            app_start("queued", run),
            environment("4g", "2"),
            executor_added("1", 0),
            stage_start(0, 0, tasks=40),
        ]
        return log(f"queued-{run}", *setup, *tasks)

    logs = history(
        spark,
        *map(build_queued_run_log, (1, 2)),
        *build_run_logs("lavish", "8g", executors=10, parallel_tasks=3),
        *build_run_logs(
            "starved",
            "1g",
            executors=2,
            parallel_tasks=4,
            error="java.lang.OutOfMemoryError",
        ),
        *build_run_logs("unpolled", "4g", executors=2, parallel_tasks=4),
        build_run_logs("one-off", "1g", executors=1, parallel_tasks=1)[0],
    )
    polls_df = polls(
        spark,
        poll(
            1,
            app="lavish-1",
            executors=[{"id": "1", "memoryUsed": 35, "maxMemory": 100}],
        ),
    )
    advice_df = executor_sizing_advice(polls_df, logs)
    assert rows(
        advice_df,
        "app_name",
        "advised_executors",
        "executor_advice",
        "advised_memory_mib",
        "memory_advice",
    ) == [
        ("lavish", 2, "lower", 4096, "lower"),
        ("queued", 4, "raise", 4096, "keep"),
        ("starved", 2, "keep", 2048, "raise"),
        ("unpolled", 2, "keep", 4096, "keep"),
    ]
