"""Ingest raw poll documents into poll and snapshot tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.concurrency import run_concurrently
from tallywatch.functions.arrays import length_or_zero
from tallywatch.sources.tables import publish_by_date
from tallywatch.telemetry.listings import DRIVER_LISTINGS, PODS
from tallywatch.telemetry.polls import POLL_KEYS, decode_polls
from tallywatch.telemetry.snapshots import SNAPSHOT_LISTINGS, build_snapshot_table


def ingest_telemetry(docs: DataFrame, target: str) -> DataFrame:
    """Write ``decoded_polls``, the four snapshot tables and ``polls``, then read back and return ``polls``.

    ``decoded_polls`` has one row per poll with typed arrays, and reports can use it in place of the raw
    documents. ``polls`` distinguishes failed fetches from empty ones, since neither produces snapshot rows.
    All tables are partitioned by the UTC ``date`` of the poll.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return publish_by_date(df, f"{target}/{name}", "poll_ts", regroup=False)

    polls = publish_by_date(
        decode_polls(docs, PODS, *DRIVER_LISTINGS), f"{target}/decoded_polls", "poll_ts"
    )
    fetch_status = decode_polls(
        polls, *(listing.only() for listing in SNAPSHOT_LISTINGS.values())
    ).select(
        *POLL_KEYS,
        F.col("pods").isNotNull().alias("pods_ok"),
        F.col("app_id").isNotNull().alias("connected"),
        "app_id",
        *(
            F.col(name).isNotNull().alias(f"{name}_ok")
            for name in ("jobs", "stages", "executors")
        ),
        *(
            length_or_zero(f"{entity}s").alias(f"{entity}_rows")
            for entity in ("pod", "job", "stage", "executor")
        ),
    )
    tables = {"polls": fetch_status} | {
        name: build_snapshot_table(polls, name) for name in SNAPSHOT_LISTINGS
    }
    return run_concurrently(
        docs.sparkSession, [partial(write_table, *item) for item in tables.items()]
    )[0].drop("date")
