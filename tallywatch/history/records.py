"""Parse event log lines into flat records and identify malformed lines."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.json_fields import json_field, build_schema
from tallywatch.functions.parsing import is_blank, parse_json
from tallywatch.history.log_format import EVENT_PREFIX, RECORD_SPECS

# The kinds assigned to lines that are not a valid record of a kind in RECORD_SPECS.
OTHER, BROKEN, BLANK = "other", "broken", "blank"

ALL_DETAILS = frozenset(name for spec in RECORD_SPECS.values() for name in spec.details)

_EVENT = json_field("Event", "string")
_EVENT_JSON_PREFIX = '{"Event":"'


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def is_task() -> Column:
    """Check whether the record ends a task. Resubmissions are excluded because they refer to an already ended task."""
    return is_kind("TaskEnd") & (F.col("reason") != "Resubmitted")


def decode_lines(lines: DataFrame, details: Collection[str] = ALL_DETAILS) -> DataFrame:
    """Parse each line into its ``kind`` and that kind's ids, timestamps and ``details``.

    Malformed lines never raise an error. Columns that belong to other kinds are null.
    """
    return _decode(lines, list(RECORD_SPECS), details)


def decode_kinds(
    lines: DataFrame, kinds: Sequence[str], details: Collection[str]
) -> DataFrame:
    """Return only the valid records of ``kinds``. Lines for other events are filtered out before parsing."""
    # Spark writes the event name first. Lines formatted or escaped differently fall back to a full parse.
    prefix = F.substring_index("line", '"', 4)
    is_requested = prefix.isin(
        [f"{_EVENT_JSON_PREFIX}{EVENT_PREFIX}{kind}" for kind in kinds]
    )
    candidates = lines.where(
        is_requested | ~prefix.startswith(_EVENT_JSON_PREFIX) | prefix.contains("\\")
    )
    return _decode(candidates, kinds, details).where(is_kind(*kinds))


def event_log_scan(lines: DataFrame) -> DataFrame:
    """Return job starts and ends, stage completions and task ends as typed rows, deduplicating identical lines per log."""
    kinds = ["TaskEnd", "StageCompleted", "JobStart", "JobEnd"]
    events = decode_kinds(
        lines, kinds, ["executor_id", "result", "failure_reason"]
    ).select(
        "app_id",
        F.concat(F.lit(EVENT_PREFIX), "kind").alias("event"),
        "job_id",
        "stage_id",
        "attempt_id",
        "task_id",
        "executor_id",
        F.timestamp_millis(
            F.coalesce("finish_ms", "completed_ms", "submitted_ms")
        ).alias("event_ts"),
        F.coalesce("reason", "failure_reason", "result").alias("outcome"),
        # Lines with stack traces are long, so deduplicate on a hash to keep the shuffle small.
        F.unhex(F.sha2("line", 256)).alias("digest"),
    )
    return events.distinct().drop("digest")


def _decode(
    lines: DataFrame, kinds: Sequence[str], details: Collection[str]
) -> DataFrame:
    fields = [
        (kind, name, field)
        for kind in kinds
        for name, field in RECORD_SPECS[kind].fields(details).items()
    ]
    schema = build_schema([_EVENT, *(field for _, _, field in fields)])
    exprs_by_column = defaultdict(list)
    for kind, name, field in fields:
        exprs_by_column[name].append(F.when(is_kind(kind), field.read(F.col("record"))))
    parsed = lines.withColumn("record", parse_json("line", schema)).withColumn(
        "kind", _classify_record(F.col("record"), kinds)
    )
    return parsed.withColumns(
        {name: F.coalesce(*exprs) for name, exprs in exprs_by_column.items()}
    ).drop("record")


def _classify_record(record: Column, kinds: Sequence[str]) -> Column:
    event = _EVENT.read(record)
    kind_expr = F.when(
        event.isNull(), F.when(is_blank("line"), BLANK).otherwise(BROKEN)
    )
    for kind in kinds:
        not_null_checks = (
            field.read(record).isNotNull()
            for field in RECORD_SPECS[kind].required.values()
        )
        is_valid = reduce(and_, not_null_checks, F.lit(True))
        kind_expr = kind_expr.when(
            event == EVENT_PREFIX + kind, F.when(is_valid, kind).otherwise(BROKEN)
        )
    return kind_expr.otherwise(OTHER)
