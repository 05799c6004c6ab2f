"""Schemas and field definitions for the API list responses fetched by each poll."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions.arrays import count_where, max_per_key, length_or_zero
from tallywatch.functions.json_fields import (
    Field,
    json_field,
    derived_field,
    build_schema,
)

# Fallback roles for pods without a spark-role label: match the app label first, then the name prefix.
ROLE_BY_APP = {"minio": "minio", "spark-history": "history", "jupyter-spark": "jupyter"}
ROLE_BY_PREFIX = {"spark-operator": "operator"}

# The phases of a pod that is not running yet.
STARTING_PHASES = ("Pending", "ContainerCreating")


@dataclass(frozen=True)
class Listing:
    """Specification for decoding one JSON column of the poll documents into an array of typed entries."""

    column: str
    key: tuple[str, ...]
    available: Mapping[str, Field]
    selected: tuple[str, ...] | None = None
    array_field: str | None = None
    describes_application: bool = True

    @property
    def fields(self) -> tuple[str, ...]:
        """The names of an entry's non-key fields. ``pos`` is the entry's index in the response."""
        if self.selected is None:
            return ("pos", *(name for name in self.available if name not in self.key))
        return self.selected

    @property
    def schema(self) -> str:
        """The minimal JSON schema that covers the key and the selected fields."""
        entry_schema = build_schema(
            self.available[name] for name in (*self.key, *self.fields) if name != "pos"
        )
        return (
            f"array<{entry_schema}>"
            if self.array_field is None
            else f"struct<{self.array_field}: array<{entry_schema}>>"
        )

    def only(self, *fields: str) -> "Listing":
        """Return a copy that selects only the key and ``fields``, so nothing else is parsed or shuffled."""
        return replace(self, selected=fields)

    def offering(self, **fields: Field) -> "Listing":
        """Return a copy with the given field definitions added or overridden."""
        return replace(self, available={**self.available, **fields})

    def entries(self, document: Column) -> Column:
        """Extract the entries of a parsed document, sorted by key.

        Entries with a null key are dropped. The rest are deduplicated by key, keeping the last occurrence.
        """

        def build_struct(names: Sequence[str], raw: Column, pos: Column) -> Column:
            return F.struct(
                *(
                    (pos if name == "pos" else self.available[name].read(raw)).alias(
                        name
                    )
                    for name in names
                )
            )

        raw_entries = (
            document
            if self.array_field is None
            else F.coalesce(document[self.array_field], F.array())
        )
        key_positions = F.transform(
            raw_entries, lambda raw, pos: build_struct([*self.key, "pos"], raw, pos)
        )
        deduped = max_per_key(
            F.filter(key_positions, lambda entry: entry[self.key[0]].isNotNull()),
            self.key,
        )
        decoded = F.transform(
            deduped["pos"],
            lambda pos: build_struct([*self.key, *self.fields], raw_entries[pos], pos),
        )
        # A non-nullable branch lets the successful-fetch filter run without rebuilding the entries.
        return F.when(document.isNotNull(), F.coalesce(decoded, F.array()))


def label(key: str) -> Field:
    """Return a field that reads the pod label ``key``."""
    return json_field(("metadata", "labels", key), "string")


def role_rules(
    by_app: Mapping[str, str] = ROLE_BY_APP,
    by_prefix: Mapping[str, str] = ROLE_BY_PREFIX,
) -> Field:
    """Build the pod role field: the ``spark-role`` label, else an app label or name prefix match, else ``unknown``."""

    def resolve_role(spark_role: Column, app: Column, name: Column) -> Column:
        app_roles = (F.when(app == value, role) for value, role in by_app.items())
        prefix_roles = (
            F.when(name.startswith(prefix), role) for prefix, role in by_prefix.items()
        )
        return F.coalesce(spark_role, *app_roles, *prefix_roles, F.lit("unknown"))

    return derived_field(
        resolve_role,
        label("spark-role"),
        label("app"),
        json_field("metadata/name", "string"),
    )


def _format_labels(labels: Column) -> Column:
    non_null = F.filter(F.map_entries(labels), lambda entry: entry["value"].isNotNull())
    return F.concat_ws(
        ",",
        F.transform(
            F.sort_array(non_null), lambda kv: F.concat_ws("=", kv["key"], kv["value"])
        ),
    )


def _driver_mode(spark_role: Column, app: Column) -> Column:
    return F.when(app == "jupyter-spark", "client").when(
        spark_role == "driver", "cluster"
    )


_CONTAINER_STATUSES = json_field(
    "status/containerStatuses", "array<struct<ready: boolean>>"
)
_CONTAINER_COUNT = derived_field(
    lambda statuses: length_or_zero(statuses).cast("int"), _CONTAINER_STATUSES
)
_READY_CONTAINER_COUNT = derived_field(
    lambda statuses: count_where(statuses, lambda status: status["ready"]).cast("int"),
    _CONTAINER_STATUSES,
)

PODS = Listing(
    "pods",
    ("name",),
    {
        "name": json_field("metadata/name", "string", "unknown"),
        "status": json_field("status/phase", "string", "Unknown"),
        "created": json_field("metadata/creationTimestamp", "string", ""),
        "labels": derived_field(
            _format_labels, json_field("metadata/labels", "map<string, string>")
        ),
        "role": role_rules(),
        "containers": _CONTAINER_COUNT,
        "ready_containers": _READY_CONTAINER_COUNT,
        "ready": derived_field(
            lambda total, ready: (total > 0) & (ready == total),
            _CONTAINER_COUNT,
            _READY_CONTAINER_COUNT,
        ),
        "mode": derived_field(_driver_mode, label("spark-role"), label("app")),
        "app_id": label("spark-app-selector"),
        "executor_id": label("spark-exec-id"),
    },
    array_field="items",
    describes_application=False,
)

JOBS = Listing(
    "jobs",
    ("job_id",),
    {
        "job_id": json_field("jobId", "int"),
        "status": json_field("status", "string"),
        "num_tasks": json_field("numTasks", "long", 0),
        "num_completed_tasks": json_field("numCompletedTasks", "long", 0),
        "stage_ids": json_field("stageIds", "array<int>", []),
    },
)

STAGES = Listing(
    "stages",
    ("stage_id", "attempt_id"),
    {
        "stage_id": json_field("stageId", "int"),
        "attempt_id": json_field("attemptId", "int", 0),
        "name": json_field("name", "string", ""),
        "status": json_field("status", "string"),
        "num_tasks": json_field("numTasks", "long", 0),
        "num_complete_tasks": json_field("numCompleteTasks", "long", 0),
        "input_bytes": json_field("inputBytes", "long", 0),
        "output_bytes": json_field("outputBytes", "long", 0),
        "shuffle_read_bytes": json_field("shuffleReadBytes", "long", 0),
        "shuffle_write_bytes": json_field("shuffleWriteBytes", "long", 0),
    },
)

EXECUTORS = Listing(
    "executors",
    ("executor_id",),
    {
        "executor_id": json_field("id", "string"),
        "is_active": json_field("isActive", "boolean", False),
        "total_tasks": json_field("totalTasks", "long", 0),
        "active_tasks": json_field("activeTasks", "long", 0),
        "completed_tasks": json_field("completedTasks", "long", 0),
        "total_input_bytes": json_field("totalInputBytes", "long", 0),
        "total_output_bytes": json_field("totalOutputBytes", "long", 0),
        "total_shuffle_read": json_field("totalShuffleRead", "long", 0),
        "total_shuffle_write": json_field("totalShuffleWrite", "long", 0),
        "memory_used": json_field("memoryUsed", "long", 0),
        "max_memory": json_field("maxMemory", "long", 0),
    },
)

DRIVER_LISTINGS = (JOBS, STAGES, EXECUTORS)
