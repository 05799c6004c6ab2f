"""Load a directory of Spark event logs into history tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.concurrency import run_concurrently
from tallywatch.history.application_list import build_application_list, summarize_logs
from tallywatch.history.records import decode_lines
from tallywatch.history.tables import TABLES
from tallywatch.session import apply_memory_safety_defaults
from tallywatch.sources.event_logs import damaged_logs, read_event_logs
from tallywatch.sources.tables import publish, publish_by_date
from tallywatch.storage import Workspace


def load_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write every history table partitioned by ``date``, then write, read back and return ``application_list``.

    The logs are parsed once. Use ``History.stored(spark, target)`` to open the output for reporting.
    The ``damaged_logs`` table lists every file that could not be fully decoded.
    """

    def write_table(name: str) -> None:
        table = TABLES[name]
        publish_by_date(
            table.build(records), f"{target}/{name}", F.timestamp_millis(table.dated_by)
        )

    with Workspace(spark, "history") as workspace:
        records = workspace.table(
            "records",
            decode_lines(
                read_event_logs(apply_memory_safety_defaults(spark), source)
            ).drop("line"),
        )
        report_corrupt_logs = partial(
            publish, damaged_logs(records), f"{target}/damaged_logs"
        )
        run_concurrently(
            spark,
            [report_corrupt_logs, *(partial(write_table, name) for name in TABLES)],
        )
        return publish(
            build_application_list(summarize_logs(records)),
            f"{target}/application_list",
        )
