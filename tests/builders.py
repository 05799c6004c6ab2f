"""Builders for small test inputs. All clusters, applications, users and orders are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallywatch.history.tables import History
from tallywatch.sources.event_logs import archived_log_lines
from tallywatch.sources.tables import RAW_SCHEMAS

START = datetime(2024, 11, 5, 23, 59, tzinfo=timezone.utc)
CSV_HEADER = (
    "order_id,customer_id,product,category,quantity,unit_price,order_date,region"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in RAW_SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all four raw tables as Parquet. Omitted tables are written empty."""
    for name in RAW_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def order(**overrides) -> dict:
    defaults = {
        "order_id": 1,
        "customer_id": "c1",
        "product": "lamp",
        "category": "Home",
        "region": "North",
    }
    return {
        **defaults,
        "quantity": 1,
        "unit_price": 10.0,
        "order_date": START.date(),
        **overrides,
    }


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def pod(
    name: str | None,
    phase: str | None = "Running",
    role: str | None = "executor",
    **labels: str,
) -> dict:
    labels = {key.replace("_", "-"): value for key, value in labels.items()} | {
        "spark-role": role
    }
    return {"metadata": {"name": name, "labels": labels}, "status": {"phase": phase}}


def poll(
    poll_id: int,
    offset_seconds: float | None = None,
    cluster: str = "c",
    app: str | None = None,
    **responses,
) -> dict:
    """Build a poll document. Lists are JSON-encoded, strings pass through, and omitted responses are failed fetches."""
    if isinstance(responses.get("pods"), list):
        responses["pods"] = {"items": responses["pods"]}
    if app is not None:
        responses["apps"] = [{"id": app}]
    payloads = {
        name: json.dumps(body) if isinstance(body, list | dict) else body
        for name, body in responses.items()
    }
    poll_ts = timestamp_at(poll_id if offset_seconds is None else offset_seconds)
    return {
        "cluster_id": cluster,
        "poll_id": poll_id,
        "poll_ts": poll_ts,
        "received_ts": poll_ts,
        **payloads,
    }


def polls(spark: SparkSession, *documents: dict) -> DataFrame:
    return table(spark, "poll_docs", list(documents))


def record(event_type: str, fields: dict) -> dict:
    return {"Event": f"SparkListener{event_type}", **fields}


def app_start(name: str | None, timestamp: int) -> dict:
    return record(
        "ApplicationStart", {"App Name": name, "User": "tester", "Timestamp": timestamp}
    )


def app_end(timestamp: int) -> dict:
    return record("ApplicationEnd", {"Timestamp": timestamp})


def environment(memory: str, cores: str) -> dict:
    return record(
        "EnvironmentUpdate",
        {
            "Spark Properties": {
                "spark.executor.memory": memory,
                "spark.executor.cores": cores,
            }
        },
    )


def executor_added(executor: str, timestamp: int, cores: int = 2) -> dict:
    info = {"Host": "node.invalid", "Total Cores": cores}
    return record(
        "ExecutorAdded",
        {"Executor ID": executor, "Timestamp": timestamp, "Executor Info": info},
    )


def executor_removed(executor: str, timestamp: int, reason: str = "lost") -> dict:
    return record(
        "ExecutorRemoved",
        {"Executor ID": executor, "Timestamp": timestamp, "Removed Reason": reason},
    )


def job_start(
    job_id: int, timestamp: int, parents_by_stage: dict[int, list[int]]
) -> dict:
    stage_infos = [
        {"Stage ID": stage, "Parent IDs": parents}
        for stage, parents in parents_by_stage.items()
    ]
    return record(
        "JobStart",
        {
            "Job ID": job_id,
            "Submission Time": timestamp,
            "Stage IDs": list(parents_by_stage),
            "Stage Infos": stage_infos,
        },
    )


def job_end(job_id: int, timestamp: int, result: str = "JobSucceeded") -> dict:
    return record(
        "JobEnd",
        {
            "Job ID": job_id,
            "Completion Time": timestamp,
            "Job Result": {"Result": result},
        },
    )


def stage_start(
    stage: int, timestamp: int, tasks: int = 2, name: str | None = None
) -> dict:
    info = {
        "Stage ID": stage,
        "Stage Attempt ID": 0,
        "Stage Name": name,
        "Number of Tasks": tasks,
    }
    return record(
        "StageSubmitted", {"Stage Info": info | {"Submission Time": timestamp}}
    )


def stage_end(
    stage: int,
    start: int,
    end: int,
    attempt: int = 0,
    parents=(),
    failure: str | None = None,
) -> dict:
    info = {
        "Stage ID": stage,
        "Stage Attempt ID": attempt,
        "Stage Name": f"step {stage}",
        "Number of Tasks": 2,
    }
    outcome = {
        "Parent IDs": list(parents),
        "Submission Time": start,
        "Completion Time": end,
        "Failure Reason": failure,
    }
    return record("StageCompleted", {"Stage Info": info | outcome})


def task_end(
    task_id: int,
    start: int,
    end: int | None,
    stage: tuple[int, int] = (0, 0),
    partition: tuple[int, int] = (0, 0),
    reason: str = "Success",
    error: str | None = None,
    executor: str = "1",
    moved: int = 0,
) -> dict:
    """Build a TaskEnd event. ``stage`` is (stage ID, attempt) and ``partition`` is (task index, attempt)."""
    info = {
        "Task ID": task_id,
        "Index": partition[0],
        "Attempt": partition[1],
        "Executor ID": executor,
    }
    duration = 0 if end is None else end - start
    metrics = {
        "Executor Run Time": duration // 2,
        "Executor CPU Time": duration * 250_000,
        "JVM GC Time": moved % 7,
        "Disk Bytes Spilled": moved % 3,
        "Input Metrics": {"Bytes Read": moved},
        "Output Metrics": {"Bytes Written": moved // 2},
        "Shuffle Read Metrics": {
            "Remote Bytes Read": moved // 3,
            "Local Bytes Read": moved // 5,
        },
        "Shuffle Write Metrics": {"Shuffle Bytes Written": moved // 7},
    }
    fields = {
        "Stage ID": stage[0],
        "Stage Attempt ID": stage[1],
        "Task End Reason": {"Reason": reason, "Class Name": error},
        "Task Info": info
        | {
            "Host": f"node-{executor}.invalid",
            "Launch Time": start,
            "Finish Time": end,
        },
        "Task Metrics": metrics,
    }
    return record("TaskEnd", fields)


def as_line(entry: dict | str) -> str:
    return entry if isinstance(entry, str) else json.dumps(entry, separators=(",", ":"))


def log(app: str, *entries: dict | str) -> list[dict]:
    return [
        {
            "app_id": app,
            "file_no": 1,
            "line_no": line_no,
            "file_name": app,
            "line": as_line(entry),
        }
        for line_no, entry in enumerate(entries, start=1)
    ]


def log_lines(spark: SparkSession, *logs: list[dict]) -> DataFrame:
    return archived_log_lines(
        table(spark, "event_log_lines", [line for lines in logs for line in lines])
    )


def history(spark: SparkSession, *logs: list[dict]) -> History:
    return History.from_lines(log_lines(spark, *logs))
