"""Typed history tables, one row per application, job, stage attempt, task or executor.

Logs can contain duplicates. Records are deduplicated by application, kind and ids, keeping the last one.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.history.log_format import RECORD_SPECS
from tallywatch.history.records import ALL_DETAILS, decode_kinds, is_kind, is_task
from tallywatch.operators.ranking import latest_per_key
from tallywatch.storage import materialize_to_parquet

STAGE_ATTEMPT_KEY = ("app_id", "stage_id", "attempt_id")
BYTE_COUNTS = (
    "input_bytes",
    "output_bytes",
    "shuffle_read_bytes",
    "shuffle_write_bytes",
)


@dataclass(frozen=True)
class TableSpec:
    """A table with one row per ``key``, built from the last record of each of ``kinds``. Missing records yield nulls."""

    key: tuple[str, ...]
    kinds: tuple[str, ...]
    dated_by: str
    counts: Callable[[], Column] | None = None

    def columns(self, details: Collection[str]) -> dict[str, str]:
        """Map each non-key column to the record kind it is read from."""
        return {
            name: kind
            for kind in self.kinds
            for name in RECORD_SPECS[kind].fields(details)
            if name not in self.key
        }

    def build(
        self, records: DataFrame, details: Collection[str] = ALL_DETAILS
    ) -> DataFrame:
        columns = self.columns(details)
        table_records = records.where(
            self.counts() if self.counts else is_kind(*self.kinds)
        )
        if len(self.kinds) == 1:
            return latest_per_key(table_records, self.key, "position").select(
                *self.key, *columns
            )
        return table_records.groupBy(*self.key).agg(
            *(last_record_value(kind, name) for name, kind in columns.items())
        )


TABLES = {
    "applications": TableSpec(
        ("app_id",),
        ("ApplicationStart", "ApplicationEnd", "EnvironmentUpdate"),
        "start_ms",
    ),
    "jobs": TableSpec(("app_id", "job_id"), ("JobStart", "JobEnd"), "submitted_ms"),
    "stage_submissions": TableSpec(
        STAGE_ATTEMPT_KEY, ("StageSubmitted",), "submitted_ms"
    ),
    "stages": TableSpec(STAGE_ATTEMPT_KEY, ("StageCompleted",), "submitted_ms"),
    "tasks": TableSpec(
        ("app_id", "task_id"), ("TaskEnd",), "launch_ms", counts=is_task
    ),
    "executors": TableSpec(
        ("app_id", "executor_id"), ("ExecutorAdded", "ExecutorRemoved"), "added_ms"
    ),
}


@dataclass(frozen=True)
class History:
    """Access to the ``TABLES`` of a set of logs, decoupling reports from the data source.

    Tables always include their ids and timestamps. Optional ``details`` from ``log_format`` are requested by name.
    """

    load: Callable[[str, Collection[str]], DataFrame]
    raw_lines: DataFrame | None = None

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "History":
        """Create a history from raw lines. Each table parses only its own record kinds and the requested fields."""

        def load(name: str, details: Collection[str]) -> DataFrame:
            return TABLES[name].build(
                decode_kinds(lines, TABLES[name].kinds, details), details
            )

        return cls(load, lines)

    @classmethod
    def from_records(cls, records: DataFrame) -> "History":
        """Create a history from decoded records, which should be materialized because every table reads them."""
        return cls(lambda name, details: TABLES[name].build(records, details))

    @classmethod
    def stored(cls, spark: SparkSession, base_path: str) -> "History":
        """Create a history from the Parquet tables written by the history load, so reports avoid reparsing the logs."""

        def load(name: str, details: Collection[str]) -> DataFrame:
            return spark.read.parquet(f"{base_path}/{name}").select(
                *TABLES[name].key, *TABLES[name].columns(details)
            )

        return cls(load)

    def parsed_once(
        self, tables: Collection[str], details: Collection[str]
    ) -> "History":
        """Return a history in which all of ``tables`` share a single scan and parse of the raw lines."""
        if self.raw_lines is None:
            return self
        kinds = [kind for name in tables for kind in TABLES[name].kinds]
        return History.from_records(
            materialize_to_parquet(
                decode_kinds(self.raw_lines, kinds, details).drop("line"), "records"
            )
        )

    def applications(self, *details: str) -> DataFrame:
        return self.load("applications", details)

    def jobs(self, *details: str) -> DataFrame:
        """Return the jobs that have a start event."""
        return self.load("jobs", details).where(F.col("submitted_ms").isNotNull())

    def finished_jobs(self, *details: str) -> DataFrame:
        return self.jobs(*details).where(F.col("completed_ms").isNotNull())

    def submitted_stages(self, *details: str) -> DataFrame:
        return self.load("stage_submissions", details)

    def ended_stages(self, *details: str) -> DataFrame:
        return self.load("stages", details)

    def stage_attempts(self, *details: str) -> DataFrame:
        """Return all submitted or ended stage attempts, with the structs ``submission`` and ``completion``."""
        record = F.struct("submitted_ms", *details)
        submitted = self.submitted_stages(*details).select(
            *STAGE_ATTEMPT_KEY, record.alias("submission")
        )
        ended = self.ended_stages(*details).select(
            *STAGE_ATTEMPT_KEY, record.alias("completion")
        )
        return submitted.join(ended, list(STAGE_ATTEMPT_KEY), "full")

    def tasks(self, *details: str) -> DataFrame:
        """Return all ended tasks, regardless of ``reason``."""
        return self.load("tasks", details)

    def successful_tasks(self, *details: str) -> DataFrame:
        return self.tasks(*details).where(F.col("reason") == "Success")

    def executors(self, *details: str) -> DataFrame:
        """Return the executors that have an added or removed event."""
        return self.load("executors", details)

    def added_executors(self, *details: str) -> DataFrame:
        return self.executors(*details).where(F.col("added_ms").isNotNull())


def last_record_value(kind: str, column: str) -> Column:
    """Return an aggregate expression that takes ``column`` from the group's last record of ``kind``."""
    return F.max_by(column, F.when(is_kind(kind), F.col("position"))).alias(column)


def task_failed() -> Column:
    """Check whether a task failed. Killed tasks, such as speculative copies, do not count as failures."""
    return ~F.col("reason").isin("Success", "TaskKilled")
