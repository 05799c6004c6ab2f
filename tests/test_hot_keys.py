"""Tests that a single hot key does not cause partition skew, with dense or sparse IDs."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.history.reviews import app_run_regressions
from tallywatch.history.tables import History
from tallywatch.operators.skew import salted_left_join, tiled_left_join
from tallywatch.operators.windows import collapse_runs, with_lag, with_running
from tallywatch.telemetry import episodes, events, executors
from tallywatch.telemetry.polls import CLUSTER_KEYS, poll_order

NUM_POLLS = 200_000
POLL_ID_EXPRESSIONS = {
    "dense": "id",
    "in stretches": "id div 40 * 100000 + id % 40",
    "sparse": "id * 50000",
}


@pytest.fixture(autouse=True)
def fixed_tasks(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )


def single_cluster_polls(spark, poll_id_expr: str = "id") -> DataFrame:
    return spark.range(NUM_POLLS).selectExpr(
        "'hot' AS cluster_id", f"{poll_id_expr} AS poll_id", "id AS turn"
    )


def shuffle_partition_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes in bytes for each shuffle under an executed plan node."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    children = [node.children().apply(i) for i in range(node.children().size())]
    for child in [node.plan()] if node_type.endswith("QueryStageExec") else children:
        yield from shuffle_partition_sizes(child)


def largest_task_share(df: DataFrame) -> float:
    """Return the largest fraction of output rows or shuffle bytes handled by a single task.

    Shuffle partitions in every stage are measured against the total size of the largest shuffle.
    """
    counts_df = df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    row_counts = [count for _, count in counts_df.collect()]
    shuffle_sizes = list(
        shuffle_partition_sizes(
            counts_df._jdf.queryExecution().executedPlan().executedPlan()
        )
    )
    return max(
        max(row_counts) / sum(row_counts),
        max(map(max, shuffle_sizes)) / max(map(sum, shuffle_sizes)),
    )


@pytest.mark.parametrize(
    "numbering", POLL_ID_EXPRESSIONS.values(), ids=POLL_ID_EXPRESSIONS
)
def test_window_operators_avoid_skew(spark, numbering):
    polls_df = single_cluster_polls(spark, numbering)
    order = poll_order(CLUSTER_KEYS)
    count_agg = {"count": (F.sum, F.lit(1))}
    assert (
        largest_task_share(
            with_lag(polls_df, order, "before", "turn").where("before = turn - 1")
        )
        < 0.25
    )
    assert (
        largest_task_share(
            with_running(polls_df, order, count_agg).where("count = turn + 1")
        )
        < 0.25
    )
    assert (
        largest_task_share(
            collapse_runs(polls_df, order, F.expr("turn div 3"), count_agg)
        )
        < 0.25
    )


def test_lookup_joins_avoid_skew(spark):
    polls_df = single_cluster_polls(spark)
    owners_df = spark.createDataFrame(
        [("hot", "team")], "cluster_id string, owner string"
    )
    assert (
        largest_task_share(
            salted_left_join(polls_df, owners_df, CLUSTER_KEYS, "poll_id").dropna()
        )
        < 0.25
    )
    assert (
        largest_task_share(
            tiled_left_join(
                polls_df, owners_df, CLUSTER_KEYS, poll_order(CLUSTER_KEYS).block
            ).dropna()
        )
        < 0.25
    )


@pytest.mark.parametrize(
    "report", [events.event_feed, executors.executor_flows, episodes.pod_lifecycles]
)
def test_reports_avoid_skew_with_single_cluster_app_pod_and_executor(spark, report):
    pods_json = (
        '{"items": [{"metadata": {"name": "p"}, "status": {"phase": "Failed"}}]}'
    )
    is_even = F.col("turn") % 2 == 0
    poll_columns = {
        "poll_ts": F.timestamp_seconds("turn"),
        "pods": F.when(is_even, pods_json).otherwise("{}"),
        "apps": F.lit('[{"id": "app"}]'),
        "stages": F.when(is_even, '[{"stageId": 1, "status": "COMPLETE"}]').otherwise(
            "[]"
        ),
        "executors": F.format_string('[{"id": "1", "totalInputBytes": %d}]', "turn"),
    }
    assert (
        largest_task_share(
            report(single_cluster_polls(spark).withColumns(poll_columns))
        )
        < 0.25
    )


def test_run_regressions_avoid_skew_with_single_app_name(spark):
    time_exprs = "id * 60000 AS start_ms", "id * 60000 + id % 999 AS end_ms"
    runs_df = spark.range(NUM_POLLS).selectExpr(
        "string(id) AS app_id", "'hot' AS app_name", *time_exprs
    )
    assert (
        largest_task_share(
            app_run_regressions(History(lambda name, details: runs_df)).where(
                "earlier_runs = 5"
            )
        )
        < 0.25
    )
