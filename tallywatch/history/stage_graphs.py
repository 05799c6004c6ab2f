"""Stage dependency graphs within a job and across an application's jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import sum_field
from tallywatch.history.reviews import join_job_attempts
from tallywatch.history.tables import History
from tallywatch.operators.graphs import (
    compute_ancestry,
    connected_components,
    heaviest_path,
)
from tallywatch.operators.windows import Ordering, with_running
from tallywatch.storage import checkpoint

# Added to stage ids so that their node ids are greater than any job id.
_STAGE_NODE_OFFSET = 1 << 33


def job_dag_edges(history: History) -> DataFrame:
    """Return the parent-to-child edges of each finished job's stage DAG, including skipped stages."""
    stages = history.finished_jobs("stage_graph").select(
        "app_id", "job_id", F.inline("stage_graph")
    )
    return stages.select(
        "app_id", "job_id", F.explode("parent_ids").alias("parent_stage_id"), "stage_id"
    )


def job_critical_path(history: History) -> DataFrame:
    """Return each finished job's duration, the total time of the stages it ran, and its critical path duration.

    A job's graph comes from a single log line, so collecting it back into one row is safe.
    """
    job_cols = ["app_id", "job_id", "job_ms"]
    history = history.parsed_once(["jobs", "stages"], ["stage_graph"])
    finished = history.finished_jobs("stage_graph").withColumn(
        "job_ms", F.col("completed_ms") - F.col("submitted_ms")
    )
    job_stages = finished.select(
        *job_cols, "submitted_ms", "completed_ms", F.inline_outer("stage_graph")
    )
    elapsed_ms = F.greatest(
        F.col("attempt.completed_ms") - F.col("attempt.submitted_ms"), F.lit(0)
    )
    weighted_stages = (
        join_job_attempts(job_stages, history.ended_stages())
        .groupBy(*job_cols, "stage_id", "parent_ids")
        .agg(F.sum(elapsed_ms).alias("weight"))
    )
    sorted_stages = F.sort_array(
        F.collect_list(F.struct("stage_id", "parent_ids", "weight"))
    )
    graphs = weighted_stages.groupBy(*job_cols).agg(sorted_stages.alias("stages"))
    stages = F.col("stages")
    return graphs.select(
        *job_cols,
        sum_field(stages, "weight").alias("stage_ms"),
        heaviest_path(stages).alias("critical_ms")
    )


def stage_lineage(history: History) -> DataFrame:
    """Return each stage's lineage depth and the number of ancestor stages needed to recompute it.

    An edge counts only if the parent has the lower id, which rules out cycles.
    """
    stages = history.jobs("stage_graph").select("app_id", F.inline("stage_graph"))
    valid_parent_ids = F.filter(
        "parent_ids", lambda parent_id: parent_id < F.col("stage_id")
    )
    parent = F.explode(F.array_append(valid_parent_ids, F.col("stage_id")))
    edges = stages.select(
        "app_id", F.col("stage_id").alias("node"), parent.alias("parent")
    )
    return compute_ancestry(edges, ["app_id"]).select(
        "app_id",
        F.col("node").cast("int").alias("stage_id"),
        F.col("depth").cast("int"),
        "ancestors",
        F.col("sources").alias("source_stages"),
    )


def shuffle_reuse_groups(history: History) -> DataFrame:
    """Group an application's jobs that share stages, directly or transitively.

    The graph is bipartite, linking jobs to stages rather than to each other, so a stage reused by
    thousands of jobs adds thousands of edges instead of millions.
    """
    job_stages = history.jobs("stage_ids").select(
        "app_id", "job_id", F.explode_outer("stage_ids").alias("stage_id")
    )
    job_node = F.col("job_id").cast("long")
    stage_node = F.col("stage_id") + _STAGE_NODE_OFFSET
    edges = job_stages.select(
        "app_id",
        job_node.alias("node"),
        F.coalesce(stage_node, job_node).alias("other"),
    )
    is_job = F.col("node") < _STAGE_NODE_OFFSET // 2
    with_group_sizes = with_running(
        checkpoint(connected_components(edges, ["app_id"])),
        Ordering(["app_id", "component"], ["node"], block_bits=[16]),
        {
            "jobs": (F.sum, is_job.cast("long")),
            "stages": (F.sum, (~is_job).cast("long")),
        },
        totals={"group_jobs": "jobs", "group_stages": "stages"},
    )
    return with_group_sizes.where(is_job).select(
        "app_id",
        F.col("node").cast("int").alias("job_id"),
        F.col("component").cast("int").alias("group_job_id"),
        "group_jobs",
        "group_stages",
    )
