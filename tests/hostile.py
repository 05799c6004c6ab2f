"""Generators for small random tables with frequent data quality issues. All corruption is synthetic.

IDs are drawn from small ranges to force collisions, poll IDs cross window block boundaries,
timestamps repeat and jump, and any JSON field may be missing or null.
"""

import json
from datetime import date, timedelta
from random import Random

from tests import builders as build

_PHASES = [
    "Pending",
    "ContainerCreating",
    "Running",
    "Running",
    "Running",
    "Succeeded",
    "Failed",
    "Unknown",
]
_BYTE_COUNTS = [0, 0, 5, 900, 1023, 1280, 1 << 20, 3 << 40, 1 << 52]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "raw_orders": _shuffle_with_duplicates(
            rng, [_random_order(rng) for _ in range(900)]
        ),
        "order_csv_lines": _random_csv_lines(rng),
        "poll_docs": _shuffle_with_duplicates(rng, _random_polls(rng)),
        "event_log_lines": _shuffle_with_duplicates(rng, _random_log_lines(rng)),
    }


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 50
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _maybe_corrupt(rng: Random, value, rate: float = 0.03):
    if isinstance(value, list):
        return [_maybe_corrupt(rng, item, rate) for item in value]
    if isinstance(value, dict):
        retained_fields = {
            key: item for key, item in value.items() if rng.random() > rate
        }
        return {
            key: _maybe_corrupt(rng, item, rate) if rng.random() > rate else None
            for key, item in retained_fields.items()
        }
    return value


def _random_order(rng: Random) -> dict:
    return {
        "order_id": rng.choice([None, 1 << 40, *range(12)]),
        "customer_id": rng.choice([None, "", *"abcdefghijklmnÉ"]),
        "product": rng.choice(
            [
                None,
                " ",
                "\U0001f4a1",
                "\uff21",
                *"lamp Lamp desk rug mug pan cup pot jar".split(),
            ]
        ),
        "category": rng.choice([None, "Home", "Home", "Home", "home ", "Toys"]),
        "quantity": rng.choice([None, -1, 0, 1, 1, 1, 2, 70_000]),
        "unit_price": rng.choice([None, -3.5, 0.0, 0.1, 0.2, 19.99, 70_000.0]),
        "order_date": rng.choice(
            [None, *[date(2023, 10, 1) + timedelta(days=rng.randrange(200))] * 6]
        ),
        "region": rng.choice(
            [None, "North", "North", "North", "South", f"Isle {rng.randrange(20)}"]
        ),
    }


def _random_csv_lines(rng: Random) -> list[dict]:
    field_variants = [
        ["7", "007", "4294967296", "", "R-1", "99999999999999999999"],
        ["c1", "c2", "", '""', " ", "#3"],
        ["lamp", '"lamp, tall"', r'"a \"big\" lamp"', "größer", "", " "],
        ["Home", "Toys", "Home ", ""],
        ["1", "2", "70000", "0", "-1", "1.5", "x", "", "3000000000", " 2", '"4"'],
        ["10", "12.00", "70000", "-2.5", "", "$3", '"1,200.50"', "NaN", "5d"],
        ["2024-02-29", "2023-02-29", "01/02/2024", "2024-1-5", "2024-01-05 10:00", ""],
        ["North", "South", "north", ""],
    ]

    def random_line(max_variants: int) -> str:
        fields = [rng.choice(variants[:max_variants]) for variants in field_variants]
        return rng.choice(
            [",".join(fields)] * 8
            + ["", "  ", ",".join(fields[:5]), ",".join([*fields, "extra"])]
        )

    max_variants_by_file = {
        "raw/only header.csv": 0,
        "raw/tidy.csv": 1,
        "raw/a=b/100%+.csv": 3,
        "_b.csv": 20,
        "raw/ü-c.csv": 20,
    }
    return [
        {"file_name": file_name, "line_no": 1 + index * 4_000, "line": text}
        for file_name, max_variants in max_variants_by_file.items()
        for index, text in enumerate(
            [
                build.CSV_HEADER,
                *(random_line(max_variants) for _ in range(120 if max_variants else 0)),
            ]
        )
    ]


def _random_polls(rng: Random) -> list[dict]:
    steps_by_cluster = {
        "steady": ([1, 2, 2.5, 5, 70], [1]),
        "rapid": ([0, 0.001, 0.25, 0.250001], [1, 1, 40, 700]),
        "jumpy": ([-3_600, -4, 1, 1, 5, 5.000001, 3_600], [1, 900, 5_000, 1 << 25]),
        "sparse": ([1, 3, 86_400], [1 << 27]),
    }
    documents = [build.poll(1, cluster="unreachable")]
    for cluster, (time_steps, id_steps) in steps_by_cluster.items():
        poll_id, offset_seconds, responses = 4_070, 0.0, {}
        for _ in range(70):
            poll_id = poll_id + rng.choice(id_steps)
            offset_seconds = offset_seconds + rng.choice(time_steps)
            new_responses = _random_fetches(rng)
            responses = {
                name: responses.get(name, body) if rng.random() < 0.6 else body
                for name, body in new_responses.items()
            }
            document = build.poll(poll_id, offset_seconds, cluster, **responses)
            for name in responses:
                if rng.random() < 0.08:
                    payload = document[name]
                    wrong_type_payload = "[]" if name == "pods" else '{"id":"app 0"}'
                    document[name] = rng.choice(
                        [
                            None,
                            "",
                            "null",
                            wrong_type_payload,
                            payload[:-1],
                            payload + "x",
                        ]
                    )
            documents.append(
                document
                | {
                    "received_ts": build.timestamp_at(
                        offset_seconds + rng.choice([-0.0005, 0, 0.0015, 90])
                    )
                }
            )
    return documents


def _random_fetches(rng: Random) -> dict[str, list]:
    def random_list(factory, size_bound: int) -> list:
        return _maybe_corrupt(
            rng, [factory() for _ in range(rng.randrange(size_bound))]
        )

    def random_pod() -> dict:
        pod = build.pod(
            rng.choice(["a", "b", "c", "d", "É", "spark-operator-1", ""]),
            rng.choice(_PHASES),
            rng.choice(["executor", "executor", "driver", "", None, None]),
            app=rng.choice(
                ["minio", "minio", "Minio", "jupyter-spark", "spark-history", None]
            ),
            spark_app_selector=f"app {rng.randrange(2)}",
            spark_exec_id=rng.choice("12"),
        )
        pod["metadata"]["creationTimestamp"] = rng.choice(
            ["yesterday", "2024-11-01T00:00:00Z"]
        )
        pod["status"]["containerStatuses"] = [
            {"ready": rng.random() < 0.7} for _ in range(rng.randrange(3))
        ]
        return pod

    def random_job() -> dict:
        task_counts = {
            "numTasks": rng.randrange(3),
            "numCompletedTasks": rng.randrange(3),
        }
        stage_ids = rng.choices(range(5), k=rng.randrange(4))
        return {
            "jobId": rng.randrange(30),
            "status": rng.choice(["RUNNING", "FAILED"]),
            "stageIds": stage_ids,
            **task_counts,
        }

    def random_stage() -> dict:
        base_fields = {
            "stageId": rng.randrange(4),
            "attemptId": rng.randrange(2),
            "name": rng.choice(["", "save 100%s"]),
        }
        status = rng.choice(["ACTIVE", "COMPLETE", "COMPLETE", "SKIPPED"])
        return {
            **base_fields,
            "status": status,
            "shuffleWriteBytes": rng.choice([0, 0, 7]),
        }

    def random_executor() -> dict:
        byte_metrics = [
            "totalInputBytes",
            "totalOutputBytes",
            "totalShuffleWrite",
            "memoryUsed",
            "maxMemory",
        ]
        task_counts = {
            name: rng.choice([0, 0, 6])
            for name in ("totalTasks", "activeTasks", "completedTasks")
        }
        base_fields = {
            "id": rng.choice(["driver", "1", "2"]),
            "isActive": rng.random() < 0.9,
        }
        return (
            base_fields
            | task_counts
            | {name: rng.choice(_BYTE_COUNTS) for name in byte_metrics}
        )

    apps = random_list(lambda: {"id": f"app {rng.randrange(2)}"}, 6)
    return {
        "pods": random_list(random_pod, 9),
        "apps": apps,
        "jobs": random_list(random_job, 25),
        "stages": random_list(random_stage, 9),
        "executors": random_list(random_executor, 5),
    }


def _random_log_lines(rng: Random) -> list[dict]:
    lines = build.log("all broken", "{", "", "[1]", '{"Event":null}')
    for app_index, num_events in enumerate([300, 120, 60, *[4] * 12]):
        app = f"app {app_index}"
        entries = [
            build.app_start("nightly", 0),
            build.app_end(app_index * app_index),
            *(_random_log_entry(rng) for _ in range(num_events)),
        ]
        for line in build.log(app, *entries):
            file_no = rng.choice([1, 2, 10]) if app_index == 0 else 1
            file_name = {
                0: f"eventlog_v2_{app}/events_{file_no}_{app}",
                1: f"{app}.inprogress",
            }.get(app_index, app)
            lines.append(
                line
                | {
                    "file_no": file_no,
                    "file_name": file_name,
                    "line_no": line["line_no"] * 9_000,
                }
            )
    return lines


def _random_log_entry(rng: Random) -> str:
    def random_time() -> int:
        return 1_730_000_000_000 + rng.randrange(12) * 100_000

    def random_stage_ids() -> list[int]:
        return rng.choices(range(8), k=rng.randrange(4))

    def random_attempt() -> tuple[int, int]:
        return rng.randrange(3), rng.randrange(2)

    reason = rng.choice(
        [
            *["Success"] * 6,
            "ExceptionFailure",
            "ExecutorLostFailure",
            "TaskKilled",
            "Resubmitted",
        ]
    )
    outcome = {
        "reason": reason,
        "error": rng.choice([None, "Oops"]),
        "moved": rng.choice(_BYTE_COUNTS[:-1]),
    }
    task_event = build.task_end(
        rng.randrange(90),
        random_time(),
        random_time(),
        random_attempt(),
        random_attempt(),
        executor=rng.choice("12"),
        **outcome,
    )
    stage_event = build.stage_end(
        rng.randrange(8),
        random_time(),
        random_time(),
        rng.randrange(2),
        random_stage_ids(),
        rng.choice([None, None, ""]),
    )
    job_event = build.job_start(
        rng.randrange(8),
        random_time(),
        {
            stage_id: random_stage_ids()
            for stage_id in random_stage_ids() + random_stage_ids()
        },
    )
    job_event["Stage Infos"] += [
        {"Stage ID": stage_id, "Parent IDs": [None, *random_stage_ids()]}
        for stage_id in random_stage_ids()
    ]
    other_events = [
        build.job_end(
            rng.randrange(8),
            random_time() + 600_000,
            rng.choice(["JobSucceeded", "JobFailed"]),
        ),
        build.executor_added(rng.choice("123"), random_time(), rng.randrange(3)),
        build.executor_removed(
            rng.choice("124"), random_time(), rng.choice(["lost", "idle"])
        ),
        build.app_start(rng.choice(["nightly", "nightly", "Nightly"]), random_time()),
        build.environment(
            rng.choice(["1g", "512m", "lots"]), rng.choice(["2", "0", "many"])
        ),
        stage_event | {"Event": "SparkListenerStageSubmitted"},
        build.record("Novelty", {"Job ID": "not a number", "Task Info": []}),
    ]
    entry = _maybe_corrupt(
        rng,
        rng.choice(
            [
                *[task_event] * 7,
                stage_event,
                stage_event,
                job_event,
                job_event,
                *other_events,
            ]
        ),
        rate=0.015,
    )
    line = build.as_line(entry)
    json_variants = [
        json.dumps(entry),
        json.dumps(entry, sort_keys=True),
        line.replace("Spark", "\\u0053park", 1),
    ]
    return rng.choice(
        [
            *[line] * 25,
            *json_variants,
            line[:-1],
            line[: len(line) // 2],
            line + line,
            " ",
        ]
    )
