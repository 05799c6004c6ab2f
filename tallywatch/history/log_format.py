"""Field definitions for the parsed subset of Spark's event log format. Timestamps are epoch milliseconds."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from operator import add, sub

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions.arrays import let
from tallywatch.functions.json_fields import Field, json_field, derived_field

EVENT_PREFIX = "SparkListener"

# The Spark properties extracted for each application.
SETTINGS = {
    "executor_memory": "spark.executor.memory",
    "executor_cores": "spark.executor.cores",
    "deploy_mode": "spark.submit.deployMode",
    "dynamic_allocation": "spark.dynamicAllocation.enabled",
}


@dataclass(frozen=True)
class RecordSpec:
    """Schema of one record kind: the ids and timestamps a valid record requires, plus optional detail fields."""

    required: Mapping[str, Field]
    details: Mapping[str, Field]

    def fields(self, requested: Collection[str]) -> dict[str, Field]:
        """Return the required fields and the ``requested`` detail fields."""
        return {
            **self.required,
            **{
                name: field for name, field in self.details.items() if name in requested
            },
        }


def _sorted_distinct_ids(ids: Column) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(F.coalesce(ids, F.array()))))


def _stage_graph(infos: Column) -> Column:
    """Return a job's stages with their parent ids, deduplicated and sorted by stage id."""

    def build_node(stage_id: Column, parent_ids: Column) -> Column:
        return F.struct(
            stage_id.alias("stage_id"),
            _sorted_distinct_ids(parent_ids).alias("parent_ids"),
        )

    def deduplicate(stages: Column) -> Column:
        """Merge entries with the same stage id into one node. The input is sorted, so duplicates are adjacent."""

        def mark_group_start(stage: Column, index: Column) -> Column:
            return F.when(
                ~stage["stage_id"].eqNullSafe(F.get(stages, index - 1)["stage_id"]),
                index,
            )

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(start: Column, group_index: Column) -> Column:
                length = (
                    F.coalesce(F.get(group_starts, group_index + 1), F.size(stages))
                    - start
                )
                return build_node(
                    stages[start]["stage_id"],
                    F.flatten(F.slice(stages, start + 1, length)["parent_ids"]),
                )

            return F.transform(group_starts, merge_group)

        return let(F.array_compact(F.transform(stages, mark_group_start)), merge_groups)

    return let(
        F.sort_array(
            F.transform(
                infos, lambda info: build_node(info["Stage ID"], info["Parent IDs"])
            )
        ),
        deduplicate,
    )


def _task_metric_field(path: str) -> Field:
    return json_field(f"Task Metrics/{path}", "long", default=0)


_TIMESTAMP = json_field("Timestamp", "long")
_LAUNCH = json_field("Task Info/Launch Time", "long")
_FINISH = json_field("Task Info/Finish Time", "long")
_REMOTE_READ = _task_metric_field("Shuffle Read Metrics/Remote Bytes Read")
_LOCAL_READ = _task_metric_field("Shuffle Read Metrics/Local Bytes Read")
_JOB_RESULT = json_field("Job Result/Result", "string")
_STAGE_INFOS = json_field(
    "Stage Infos", "array<struct<`Stage ID`: int, `Parent IDs`: array<int>>>"
)

_STAGE_SUBMITTED = RecordSpec(
    {
        "stage_id": json_field("Stage Info/Stage ID", "int"),
        "attempt_id": json_field("Stage Info/Stage Attempt ID", "int"),
        "submitted_ms": json_field("Stage Info/Submission Time", "long"),
    },
    {
        "stage_name": json_field("Stage Info/Stage Name", "string"),
        "planned_tasks": json_field("Stage Info/Number of Tasks", "long"),
        "parent_ids": derived_field(
            _sorted_distinct_ids, json_field("Stage Info/Parent IDs", "array<int>")
        ),
    },
)

RECORD_SPECS = {
    "TaskEnd": RecordSpec(
        {
            "task_id": json_field("Task Info/Task ID", "long"),
            "stage_id": json_field("Stage ID", "int"),
            "attempt_id": json_field("Stage Attempt ID", "int"),
            "launch_ms": _LAUNCH,
            "finish_ms": _FINISH,
            "reason": json_field("Task End Reason/Reason", "string"),
        },
        {
            "duration_ms": derived_field(sub, _FINISH, _LAUNCH),
            "error_class": json_field("Task End Reason/Class Name", "string"),
            "task_type": json_field("Task Type", "string"),
            "task_index": json_field("Task Info/Index", "long"),
            "task_attempt": json_field("Task Info/Attempt", "long"),
            "executor_id": json_field("Task Info/Executor ID", "string"),
            "host": json_field("Task Info/Host", "string"),
            "run_ms": _task_metric_field("Executor Run Time"),
            "cpu_ns": _task_metric_field("Executor CPU Time"),
            "gc_ms": _task_metric_field("JVM GC Time"),
            "disk_spill_bytes": _task_metric_field("Disk Bytes Spilled"),
            "input_bytes": _task_metric_field("Input Metrics/Bytes Read"),
            "output_bytes": _task_metric_field("Output Metrics/Bytes Written"),
            "remote_read_bytes": _REMOTE_READ,
            "local_read_bytes": _LOCAL_READ,
            "shuffle_read_bytes": derived_field(add, _REMOTE_READ, _LOCAL_READ),
            "shuffle_write_bytes": _task_metric_field(
                "Shuffle Write Metrics/Shuffle Bytes Written"
            ),
        },
    ),
    "StageSubmitted": _STAGE_SUBMITTED,
    "StageCompleted": RecordSpec(
        {
            **_STAGE_SUBMITTED.required,
            "completed_ms": json_field("Stage Info/Completion Time", "long"),
        },
        {
            **_STAGE_SUBMITTED.details,
            "failure_reason": json_field("Stage Info/Failure Reason", "string"),
        },
    ),
    "JobStart": RecordSpec(
        {
            "job_id": json_field("Job ID", "int"),
            "submitted_ms": json_field("Submission Time", "long"),
        },
        {
            "stage_ids": derived_field(
                _sorted_distinct_ids, json_field("Stage IDs", "array<int>")
            ),
            "stage_graph": derived_field(_stage_graph, _STAGE_INFOS),
        },
    ),
    "JobEnd": RecordSpec(
        {
            "job_id": json_field("Job ID", "int"),
            "completed_ms": json_field("Completion Time", "long"),
        },
        {
            "result": _JOB_RESULT,
            "succeeded": derived_field(
                lambda result: result.eqNullSafe("JobSucceeded"), _JOB_RESULT
            ),
        },
    ),
    "ExecutorAdded": RecordSpec(
        {"executor_id": json_field("Executor ID", "string"), "added_ms": _TIMESTAMP},
        {
            "host": json_field("Executor Info/Host", "string"),
            "cores": json_field("Executor Info/Total Cores", "int"),
        },
    ),
    "ExecutorRemoved": RecordSpec(
        {"executor_id": json_field("Executor ID", "string"), "removed_ms": _TIMESTAMP},
        {"removed_reason": json_field("Removed Reason", "string")},
    ),
    "ApplicationStart": RecordSpec(
        {"start_ms": _TIMESTAMP},
        {
            "app_name": json_field("App Name", "string"),
            "app_user": json_field("User", "string"),
        },
    ),
    "ApplicationEnd": RecordSpec({"end_ms": _TIMESTAMP}, {}),
    "EnvironmentUpdate": RecordSpec(
        {},
        {
            name: json_field(f"Spark Properties/{key}", "string")
            for name, key in SETTINGS.items()
        },
    ),
}
