"""Correct the event feed for late-arriving polls that the live watcher missed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import broadcast_if_small
from tallywatch.operators.windows import with_running
from tallywatch.sources.tables import publish, publish_by_date
from tallywatch.storage import Workspace
from tallywatch.telemetry.events import event_feed
from tallywatch.telemetry.polls import CLUSTER_KEYS, poll_order

_EVENT_KEY = ("cluster_id", "poll_id", "type", "entity")


@dataclass(frozen=True)
class FeedRepairResult:
    """The three tables published by a repair, read back from storage."""

    late_polls: DataFrame
    corrections: DataFrame
    feed: DataFrame


def flag_late_polls(docs: DataFrame) -> DataFrame:
    """Deduplicate polls and flag each as ``late`` if a later poll of its cluster was received strictly before it."""
    polls = docs.groupBy("cluster_id", "poll_id").agg(
        F.min("received_ts").alias("received_ts")
    )
    arrivals = with_running(
        polls,
        poll_order(CLUSTER_KEYS).reversed(),
        {"earliest_ts": (F.min, F.col("received_ts"))},
    )
    return arrivals.select(
        "cluster_id",
        "poll_id",
        (F.col("earliest_ts") < F.col("received_ts")).alias("late"),
    )


def repair_feed(docs: DataFrame, live_feed: DataFrame, target: str) -> FeedRepairResult:
    """Publish each cluster's ``late_polls`` count, the ``corrections`` to ``live_feed``, and the repaired ``feed``.

    A correction adds an event missing from the live feed or retracts an incorrect one, so an event emitted one
    poll late produces both. Only clusters with late polls are reprocessed. The live feed is not modified, so
    the job is idempotent, even after a failure.
    """
    counts = (
        flag_late_polls(docs)
        .groupBy("cluster_id")
        .agg(F.count_if("late").alias("late_polls"))
    )
    late_polls = publish(counts, f"{target}/late_polls")
    affected_clusters = broadcast_if_small(
        late_polls.where(F.col("late_polls") > 0).select("cluster_id")
    )
    with Workspace(docs.sparkSession, "feed-repair") as workspace:
        recomputed_feed = workspace.table(
            "true", event_feed(docs.join(affected_clusters, "cluster_id", "left_semi"))
        )
        event_cols = recomputed_feed.columns
        delta = F.col("sum(surplus)")
        live_feed = live_feed.select(event_cols)
        negated_live = live_feed.join(
            affected_clusters, "cluster_id", "left_semi"
        ).withColumn("surplus", F.lit(-1))
        deltas = (
            recomputed_feed.withColumn("surplus", F.lit(1))
            .union(negated_live)
            .groupBy(event_cols)
            .sum("surplus")
        )
        change_type = F.when(delta > 0, "add").otherwise("retract").alias("change")
        diff = deltas.where(delta != 0).select(
            *_EVENT_KEY, change_type, *event_cols[len(_EVENT_KEY) :]
        )
        corrections = publish(diff, f"{target}/corrections")
        repaired = recomputed_feed.union(
            live_feed.join(affected_clusters, "cluster_id", "left_anti")
        )
        return FeedRepairResult(
            late_polls,
            corrections,
            publish_by_date(repaired, f"{target}/feed", "poll_ts").drop("date"),
        )
