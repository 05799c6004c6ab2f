"""Tests for the physical plan properties that determine whether the reports scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tallywatch.catalog import REPORTS

LOG_PACKAGES = ("history", "fleet")
ANALYSIS_PACKAGES = ("sales", "telemetry", *LOG_PACKAGES)
ANALYSES = [
    name
    for name, report in REPORTS.items()
    if report.__module__.split(".")[1] in ANALYSIS_PACKAGES
]


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def untruncated_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize("name", ANALYSES)
def test_reports_avoid_cross_joins_row_wise_udfs_and_repeated_log_scans(
    spark, odd_tables, monkeypatch, scratch_tables, name
):
    dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or original_checkpoint(df)
    )
    dfs.append(REPORTS[name](spark, odd_tables))
    dfs += [df for df, _ in scratch_tables]
    plans = "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    # Branches with identical scans reuse one shuffle exchange, so only count scans with distinct filters.
    log_scans = set(
        re.findall(r"SparkListener.*Format: Parquet", re.sub(r"#\d+", "", plans))
    )
    assert len(log_scans) == (
        1 if REPORTS[name].__module__.split(".")[1] in LOG_PACKAGES else 0
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    plan = final_plan(REPORTS["top_region_categories"](spark, sample_tables))
    assert "GreaterThan(quantity,0)" in plan
    assert "customer_id" not in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange ") == 1


@pytest.mark.parametrize(
    ("name", "texts"),
    [
        ("pod_snapshots", ["pods"]),
        ("pod_transitions", ["pods"]),
        ("pod_lifecycles", ["pods"]),
        ("executor_scaling", ["pods"]),
        ("connection_changes", ["apps"]),
        ("stage_completions", ["apps", "stages"]),
        ("executor_flows", ["apps", "executors"]),
        ("job_progress", ["apps", "jobs", "stages"]),
    ],
)
def test_reads_only_required_json_columns_and_parses_each_once(
    spark, sample_tables, name, texts
):
    plan = final_plan(REPORTS[name](spark, sample_tables))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):string", read_schema) == ["cluster_id", *texts]
    assert plan.count("from_json(") == len(texts)
    assert not re.search(r"Filter .*sort_array", plan)


def test_event_feed_parses_json_once_for_stage_and_connection_events(
    spark, sample_tables
):
    plan = final_plan(REPORTS["event_feed"](spark, sample_tables))
    assert plan.count("ReadSchema") == 2
    assert plan.count("from_json(") == len(["pods", "apps", "stages"])


@pytest.mark.parametrize(
    "name",
    [
        "app_core_usage",
        "app_run_regressions",
        "stage_history",
        "job_history",
        "executor_history",
        "job_start_delays",
        "call_site_profile",
        "task_backlog_spells",
    ],
)
def test_log_lines_are_parsed_once(spark, sample_tables, scratch_tables, name):
    result_df = REPORTS[name](spark, sample_tables)
    assert (
        sum(
            final_plan(df).count("from_json(")
            for df, _ in [(result_df, 0), *scratch_tables]
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["recent_events", "top_products_per_region", "stage_history"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_tables, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(REPORTS[name](spark, sample_tables))
    )
