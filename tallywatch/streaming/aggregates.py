"""Streaming aggregations over out-of-order and arbitrarily late input.

No watermark is set, because late data must not be dropped. State is kept in Spark's state store,
using RocksDB unless the session configures another provider. Each micro-batch upserts the groups
that it changed.
"""

from abc import abstractmethod
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.history.application_list import (
    APPLICATION_DETAILS,
    LOG_SUMMARY_KEY,
    build_application_list,
    summarize_logs,
)
from tallywatch.history.records import decode_lines
from tallywatch.history.reviews import job_durations
from tallywatch.history.tables import History
from tallywatch.sources.event_logs import archived_log_lines
from tallywatch.sources.tables import RAW_SCHEMAS, empty_table
from tallywatch.streaming.job import StreamJob, DeferredWrite
from tallywatch.streaming.sinks import KeyedTable
from tallywatch.telemetry.listings import PODS
from tallywatch.telemetry.polls import decode_deliveries, entries


class RunningAggregate(StreamJob):
    """Maintain a running ``aggregate`` of ``input_table`` in ``<target>/<output_table>``."""

    output_mode = "update"
    input_table: str
    output_table: str
    keys: tuple[str, ...]
    summary_keys: tuple[str, ...] = ()

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate the input. Must support both streaming and batch DataFrames."""

    @cached_property
    def table(self) -> KeyedTable:
        schema = self.aggregate(
            empty_table(self.spark, RAW_SCHEMAS[self.input_table])
        ).schema
        return KeyedTable(
            self.spark,
            f"{self.target}/{self.output_table}",
            self.keys,
            schema,
            self.summary_keys,
        )

    def stream(self) -> DataFrame:
        return self.aggregate(self.arriving(self.input_table))

    def writes(self, batch_df: DataFrame, batch_id: int) -> list[DeferredWrite]:
        return [partial(self.table.upsert, self.stage("groups", batch_df))]

    def result(self) -> DataFrame:
        return self.table.read()


class RolledUpAggregate(RunningAggregate):
    """Maintain a fine-grained running aggregate, plus a rollup of it in ``<target>/<summary_table>``.

    Spark allows one aggregation per stream in update mode. Exact distinct counts need two, so the
    second is recomputed in each micro-batch for the affected ``summary_keys``.
    """

    summary_table: str

    @abstractmethod
    def summarise(self, aggregated_df: DataFrame) -> DataFrame:
        """Roll up a subset of the running aggregate into summary rows."""

    @cached_property
    def summary(self) -> KeyedTable:
        schema = self.summarise(empty_table(self.spark, self.table.schema)).schema
        return KeyedTable(
            self.spark, f"{self.target}/{self.summary_table}", self.summary_keys, schema
        )

    def writes(self, batch_df: DataFrame, batch_id: int) -> list[DeferredWrite]:
        updates_df = self.stage("groups", batch_df)
        staged_upsert = self.table.upsert(updates_df)
        affected_df = staged_upsert.rows(self.spark).join(
            updates_df, list(self.summary_keys), "left_semi"
        )
        return [
            lambda: staged_upsert,
            partial(
                self.summary.section(updates_df).upsert, self.summarise(affected_df)
            ),
        ]

    def result(self) -> DataFrame:
        return self.summary.read()


class PodFailureAlerts(RolledUpAggregate):
    """Alert when a cluster has multiple failed pods within a five-minute window that slides every minute."""

    input_table, output_table, keys = (
        "poll_docs",
        "failed_pods",
        ("cluster_id", "period_start", "name"),
    )
    summary_table, summary_keys = "alerts", ("cluster_id", "period_start")
    period, slide, min_pods = "5 minutes", "1 minute", 2

    def aggregate(self, df: DataFrame) -> DataFrame:
        failed_pods = entries(decode_deliveries(df, PODS.only("status")), PODS).where(
            F.col("status") == "Failed"
        )
        pod_windows = failed_pods.groupBy(
            "cluster_id", F.window("poll_ts", self.period, self.slide), "name"
        ).agg(F.min("poll_ts").alias("first_ts"), F.max("poll_ts").alias("last_ts"))
        return pod_windows.withColumn("period_start", F.col("window.start")).drop(
            "window"
        )

    def summarise(self, aggregated_df: DataFrame) -> DataFrame:
        window_counts = aggregated_df.groupBy(*self.summary_keys).agg(
            F.count("*").alias("failed_pods"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        return window_counts.where(F.col("failed_pods") >= self.min_pods)


class JobDurations(RunningAggregate):
    """Match job start and end events, regardless of arrival order."""

    input_table, output_table, keys = (
        "event_log_lines",
        "job_durations",
        ("app_id", "job_id"),
    )

    def aggregate(self, df: DataFrame) -> DataFrame:
        return job_durations(History.from_lines(archived_log_lines(df)))


class HistoryRefresh(RolledUpAggregate):
    """Incrementally update the application list as event log lines arrive."""

    input_table, output_table, keys = (
        "event_log_lines",
        "_memory/tallies",
        LOG_SUMMARY_KEY,
    )
    summary_table, summary_keys = "application_list", ("app_id",)

    def aggregate(self, df: DataFrame) -> DataFrame:
        return summarize_logs(decode_lines(archived_log_lines(df), APPLICATION_DETAILS))

    def summarise(self, aggregated_df: DataFrame) -> DataFrame:
        return build_application_list(aggregated_df)
