"""Command-line interface. Run ``python -m tallywatch``, or pass this package's ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywatch.catalog import BATCH_JOBS, REPORTS, STREAM_JOBS
from tallywatch.session import build_session, object_store_settings


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, report in REPORTS.items():
            print(f"{name:32}{report.__doc__}")
        return
    settings = object_store_settings(options.s3_endpoint) if options.s3_endpoint else {}
    options.run(
        build_session(
            f"tallywatch {options.command} {options.name}", settings=settings
        ),
        options,
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    result = REPORTS[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    job = BATCH_JOBS[options.name]
    _, *inputs, _ = inspect.signature(job).parameters
    if len(options.source) != len(inputs):
        raise SystemExit(
            f"Before its output folder, {options.name} takes: {', '.join(inputs)}."
        )
    while True:
        _show(job(spark, *options.source, options.target))
        if options.pause is None:
            return
        time.sleep(options.pause)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.name](
        spark, options.source, options.target, options.max_files_per_batch
    )
    job.start(options.every).awaitTermination()
    _show(job.result())


def _show(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    else:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallywatch", description="Sales ETL and Spark fleet analytics."
    )
    parser.add_argument(
        "--s3-endpoint", help="address of a self-hosted object store, for s3a:// paths"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the reports")

    report = commands.add_parser(
        "report", help="run a report on a folder of raw tables"
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the listed reports"
    )
    report.add_argument("tables", help="folder that holds the raw Parquet tables")
    report.add_argument(
        "--output", help="write the full result to this new folder as Parquet"
    )
    report.set_defaults(run=_run_report)

    batch = commands.add_parser("batch", help="run a batch job")
    stream = commands.add_parser("stream", help="start or resume a streaming job")
    for command, jobs, handler in (
        (batch, BATCH_JOBS, _run_batch),
        (stream, STREAM_JOBS, _run_stream),
    ):
        command.add_argument("name", choices=jobs)
        command.add_argument(
            "source", nargs="+" if command is batch else None, help="input folder"
        )
        command.add_argument("target", help="output folder")
        command.set_defaults(run=handler)
    batch.add_argument(
        "--pause",
        type=float,
        help="run again and again, with this many seconds in between",
    )
    stream.add_argument(
        "--every",
        help='keep running at an interval such as "10 seconds", instead of catching up once',
    )
    stream.add_argument(
        "--max-files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    return parser
