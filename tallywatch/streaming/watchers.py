"""Streaming jobs that process incoming poll documents.

Batches must arrive in ``poll_id`` order for each cluster; order within a batch does not matter. Polls at
or below the last processed ID are skipped and counted, so redelivery is safe. The batch reports and
``plans.feed_repair`` recover late-arriving polls.
"""

from abc import abstractmethod
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.concurrency import run_concurrently
from tallywatch.sources.tables import RAW_SCHEMAS, empty_table
from tallywatch.streaming.job import StreamJob, DeferredWrite
from tallywatch.streaming.memory import POLLS_PER_BUCKET, PollStateStore
from tallywatch.streaming.sinks import AppendLog, KeyedTable, Replacement
from tallywatch.telemetry import events
from tallywatch.telemetry.documents import (
    EVENT_FIELDS,
    assemble_documents,
    flatten_documents,
)
from tallywatch.telemetry.driver_status import (
    driver_status,
    get_last_known_state,
    summarise_driver_status,
)
from tallywatch.telemetry.executors import (
    BYTE_COUNTERS,
    flow_throughput,
    compute_byte_deltas,
)
from tallywatch.telemetry.listings import DRIVER_LISTINGS, Listing
from tallywatch.telemetry.pod_table import LABELLED_PODS, get_latest_pod_states
from tallywatch.telemetry.polls import CLUSTER_KEYS, decode_deliveries, narrowed


class PollJob(StreamJob):
    """Base class for jobs that decode ``listings`` and compare each poll with the previous one, across batches."""

    listings: tuple[Listing, ...] = ()

    def stream(self) -> DataFrame:
        return decode_deliveries(self.arriving("poll_docs"), *self.listings)

    def writes(self, batch: DataFrame, batch_id: int) -> list[DeferredWrite]:
        state_store = PollStateStore(f"{self.target}/_memory")
        outputs = self.outputs(
            self.stage("polls", batch.distinct()), state_store, batch_id
        )
        return outputs + state_store.writes

    @abstractmethod
    def outputs(
        self, polls: DataFrame, state_store: PollStateStore, batch_id: int
    ) -> list[DeferredWrite]:
        """Return the deferred writes for one batch of decoded, deduplicated polls."""

    def ignored(self, state_name: str) -> DataFrame:
        """Count the late or duplicate rows skipped by the ``state_name`` detector, per cluster.

        The unit is polls for ``pods``, ``stages`` and ``connections``, and executor observations for ``counters``.
        """
        state = self.spark.read.parquet(f"{self.target}/_memory/{state_name}")
        return state.groupBy("cluster_id").agg(F.sum("ignored").alias("ignored"))


class PollEventLogJob(PollJob):
    """Base class for jobs whose only output is an append-only log of derived rows at ``<target>/events``."""

    schema: str
    file_format = "parquet"

    @abstractmethod
    def derive(self, polls: DataFrame, state_store: PollStateStore) -> DataFrame:
        """Return the rows to append for one batch."""

    @property
    def log(self) -> AppendLog:
        return AppendLog(
            self.spark, f"{self.target}/events", self.schema, self.file_format
        )

    def outputs(
        self, polls: DataFrame, state_store: PollStateStore, batch_id: int
    ) -> list[DeferredWrite]:
        return [partial(self.log.append, self.derive(polls, state_store), batch_id)]

    def result(self) -> DataFrame:
        return self.log.read()


class PodEvents(PollEventLogJob):
    """Log pod lifecycle and disappearance events."""

    listings = (events.POD_PHASES,)
    schema = (
        "cluster_id string, poll_id bigint, name string, poll_ts timestamp, "
        "role string, action string, cause string, message string"
    )

    def derive(self, polls: DataFrame, state_store: PollStateStore) -> DataFrame:
        return events.pod_events(polls, state_store.of("pods"))


class StageEvents(PollEventLogJob):
    """Log shuffle starts and stage completions."""

    listings = (events.STAGE_PROGRESS,)
    schema = (
        "cluster_id string, poll_id bigint, stage_id int, attempt_id int, type string, "
        "poll_ts timestamp, app_id string, message string"
    )

    def derive(self, polls: DataFrame, state_store: PollStateStore) -> DataFrame:
        return events.stage_events(polls, state_store.of("stages"))


class ConnectionEvents(PollEventLogJob):
    """Log each time a collector connects to or disconnects from its driver."""

    schema = "cluster_id string, poll_id bigint, poll_ts timestamp, app_id string, action string, message string"

    def derive(self, polls: DataFrame, state_store: PollStateStore) -> DataFrame:
        return events.connection_events(polls, state_store.of("connections"))


class ExecutorFlows(PollEventLogJob):
    """Log increases in executors' read, write and shuffle byte counters."""

    listings = (BYTE_COUNTERS,)
    schema = (
        "cluster_id string, poll_id bigint, executor_id string, flow string, "
        "poll_ts timestamp, app_id string, delta_bytes bigint"
    )

    def derive(self, polls: DataFrame, state_store: PollStateStore) -> DataFrame:
        return compute_byte_deltas(polls, state_store.of("counters"))


class EventFeed(PollEventLogJob):
    """Write each pod, shuffle, stage and connection event exactly once, as a JSON record."""

    listings = (events.POD_PHASES, events.STAGE_PROGRESS)
    schema = events.FEED_SCHEMA
    file_format = "json"

    def derive(self, polls: DataFrame, state_store: PollStateStore) -> DataFrame:
        return events.build_event_feed(
            pods=events.pod_events(polls, state_store.of("pods")),
            stages=events.stage_events(polls, state_store.of("stages")),
            connections=events.connection_events(polls, state_store.of("connections")),
        )


class FlowThroughput(PollJob):
    """Maintain a per-minute time series of bytes read, written and shuffled by each cluster."""

    listings = (BYTE_COUNTERS,)

    @property
    def series(self) -> KeyedTable:
        schema = (
            "cluster_id string, minute_start timestamp, "
            "read_bytes bigint, write_bytes bigint, shuffle_bytes bigint, flow_count bigint"
        )
        keys = ["cluster_id", "minute_start"]
        return KeyedTable(
            self.spark,
            f"{self.target}/throughput",
            keys,
            schema,
            clustered_by=["minute_start"],
        )

    def outputs(
        self, polls: DataFrame, state_store: PollStateStore, batch_id: int
    ) -> list[DeferredWrite]:
        throughput = self.stage(
            "minutes",
            flow_throughput(compute_byte_deltas(polls, state_store.of("counters"))),
        )
        return [partial(self.series.accumulate, throughput)]

    def result(self) -> DataFrame:
        return self.series.read()


class PodWatcher(PollJob):
    """Maintain each cluster's pod table and log pod lifecycle events."""

    listings = (LABELLED_PODS,)

    @property
    def pods(self) -> KeyedTable:
        schema = (
            "cluster_id string, name string, status string, role string, ready boolean, created string, "
            "labels string, last_seen_poll_id bigint, missed_ts timestamp"
        )
        return KeyedTable(
            self.spark,
            f"{self.target}/pods",
            ["cluster_id", "name"],
            schema,
            clustered_by=CLUSTER_KEYS,
        )

    @property
    def log(self) -> AppendLog:
        return AppendLog(self.spark, f"{self.target}/events", PodEvents.schema)

    def outputs(
        self, polls: DataFrame, state_store: PollStateStore, batch_id: int
    ) -> list[DeferredWrite]:
        fetch_pairs = self.stage(
            "steps", events.pair_pod_fetches(polls, state_store.of("pods"))
        )
        pod_events = events.reportable_pod_changes(fetch_pairs)
        return [
            partial(self.updated_pods, fetch_pairs),
            partial(self.log.append, pod_events, batch_id),
        ]

    def updated_pods(
        self, fetch_pairs: DataFrame, clusters: DataFrame | None = None
    ) -> Replacement:
        """Stage pod updates from ``fetch_pairs``, including all pods of its clusters or of the superset ``clusters``."""
        section = self.pods.section(fetch_pairs if clusters is None else clusters)
        return section.upsert(
            get_latest_pod_states(fetch_pairs, section.rows), delete_where="expired"
        )

    def result(self) -> DataFrame:
        return self.pods.read().drop("labels", "missed_ts")


class DriverStatusWatcher(PollJob):
    """Maintain each cluster's connection, job, stage and executor state, and log driver events."""

    listings = DRIVER_LISTINGS

    @cached_property
    def known(self) -> KeyedTable:
        empty_polls = decode_deliveries(
            empty_table(self.spark, RAW_SCHEMAS["poll_docs"]), *self.listings
        )
        schema = get_last_known_state(empty_polls).schema
        return KeyedTable(
            self.spark,
            f"{self.target}/status",
            CLUSTER_KEYS,
            schema,
            bucket_rows=POLLS_PER_BUCKET,
        )

    @property
    def log(self) -> AppendLog:
        return AppendLog(self.spark, f"{self.target}/events", events.FEED_SCHEMA)

    def outputs(
        self, polls: DataFrame, state_store: PollStateStore, batch_id: int
    ) -> list[DeferredWrite]:
        feed = events.build_event_feed(
            stages=events.stage_events(
                narrowed(polls, events.STAGE_PROGRESS), state_store.of("stages")
            ),
            connections=events.connection_events(polls, state_store.of("connections")),
        )
        return [
            partial(self.updated_status, polls),
            partial(self.log.append, feed, batch_id),
        ]

    def updated_status(self, polls: DataFrame) -> Replacement:
        section = self.known.section(polls)
        return section.replace(get_last_known_state(polls, section.rows))

    def status(self) -> DataFrame:
        """Return each cluster's connection status and application, with its job, stage and executor lists."""
        return driver_status(self.known.read())

    def result(self) -> DataFrame:
        return summarise_driver_status(self.status())


class StatePublisher(PollJob):
    """Maintain each cluster's JSON document in ``<target>/cluster_state`` from the pod and driver status tables.

    A batch rebuilds only the documents of its own clusters, carrying forward their most recent events.
    """

    listings = (LABELLED_PODS, *DRIVER_LISTINGS)

    @cached_property
    def _watchers(self) -> tuple[PodWatcher, DriverStatusWatcher]:
        return tuple(
            watcher_cls(self.spark, self.source, self.target)
            for watcher_cls in (PodWatcher, DriverStatusWatcher)
        )

    @cached_property
    def documents(self) -> KeyedTable:
        pod_watcher, driver_watcher = self._watchers
        input_schemas = (
            driver_watcher.known.schema,
            pod_watcher.pods.schema,
            events.FEED_SCHEMA,
        )
        schema = assemble_documents(
            *(empty_table(self.spark, input_schema) for input_schema in input_schemas)
        ).schema
        path = f"{self.target}/cluster_state"
        return KeyedTable(
            self.spark,
            path,
            CLUSTER_KEYS,
            schema,
            bucket_rows=POLLS_PER_BUCKET,
            file_format="json",
        )

    def outputs(
        self, polls: DataFrame, state_store: PollStateStore, batch_id: int
    ) -> list[DeferredWrite]:
        pod_watcher, driver_watcher = self._watchers
        fetch_pairs = self.stage(
            "steps", events.pair_pod_fetches(polls, state_store.of("pods"))
        )
        updates = [
            partial(pod_watcher.updated_pods, fetch_pairs, polls),
            partial(driver_watcher.updated_status, polls),
        ]
        staged_pods, staged_status = run_concurrently(self.spark, updates)
        new_events = events.build_event_feed(
            pods=events.reportable_pod_changes(fetch_pairs),
            stages=events.stage_events(
                narrowed(polls, events.STAGE_PROGRESS), state_store.of("stages")
            ),
            connections=events.connection_events(polls, state_store.of("connections")),
        )
        section = self.documents.section(polls)
        previous_events = section.rows.select("cluster_id", F.inline("events")).drop(
            "position"
        )
        feed = new_events.select("cluster_id", *EVENT_FIELDS).unionByName(
            previous_events
        )
        driver_state = staged_status.rows(self.spark).join(
            polls.select("cluster_id").distinct(), "cluster_id"
        )
        documents = assemble_documents(driver_state, staged_pods.rows(self.spark), feed)
        return [
            lambda: staged_pods,
            lambda: staged_status,
            partial(section.upsert, documents),
        ]

    def result(self) -> DataFrame:
        return flatten_documents(self.documents.read())
