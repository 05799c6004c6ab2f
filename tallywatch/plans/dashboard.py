"""Build and publish one JSON document per cluster containing all dashboard data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import length_or_zero, sum_field
from tallywatch.sources.tables import JSON_OPTIONS
from tallywatch.storage import checkpoint, materialize_to_parquet
from tallywatch.telemetry import events
from tallywatch.telemetry.documents import assemble_documents
from tallywatch.telemetry.driver_status import get_last_known_state
from tallywatch.telemetry.listings import DRIVER_LISTINGS
from tallywatch.telemetry.pod_table import LABELLED_PODS, get_latest_pod_states
from tallywatch.telemetry.polls import decode_polls, narrowed


def build_state_documents(docs: DataFrame) -> DataFrame:
    """Build each cluster's latest state document from its full poll history. ``StatePublisher`` keeps them current."""
    polls = materialize_to_parquet(
        decode_polls(docs, LABELLED_PODS, *DRIVER_LISTINGS), "polls"
    )
    fetch_pairs = checkpoint(events.pair_pod_fetches(polls))
    feed = events.build_event_feed(
        pods=events.reportable_pod_changes(fetch_pairs),
        stages=events.stage_events(narrowed(polls, events.STAGE_PROGRESS)),
        connections=events.connection_events(polls),
    )
    return assemble_documents(
        get_last_known_state(polls),
        get_latest_pod_states(fetch_pairs).where(~F.col("expired")),
        feed,
    )


def publish_dashboard(docs: DataFrame, target: str) -> DataFrame:
    """Overwrite the documents in ``<target>/cluster_state``, read them back and return their summary metrics."""
    documents = build_state_documents(docs)
    path = f"{target}/cluster_state"
    documents.write.options(**JSON_OPTIONS).json(path, mode="overwrite")
    published = (
        docs.sparkSession.read.options(**JSON_OPTIONS)
        .schema(documents.schema)
        .json(path)
    )
    return published.select(
        "cluster_id",
        length_or_zero("pods").alias("pod_count"),
        "executor_pods",
        "driver_present",
        "storage_running",
        "spark.connected",
        "spark.app_id",
        length_or_zero("spark.jobs").alias("job_count"),
        length_or_zero("spark.stages").alias("stage_count"),
        sum_field("spark.executors", "total_shuffle_write").alias(
            "shuffle_write_bytes"
        ),
        length_or_zero("events").alias("event_count"),
        F.get("events", 0)["message"].alias("last_message"),
    )
