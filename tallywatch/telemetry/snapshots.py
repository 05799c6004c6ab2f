"""Flattened poll snapshot tables and metrics that do not depend on poll history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import (
    count_where,
    evaluate_once,
    max_per_key,
    length_or_zero,
    sum_field,
)
from tallywatch.functions.quantities import format_bytes, safe_ratio
from tallywatch.functions.sketches import estimated_distinct
from tallywatch.functions.times import utc_date
from tallywatch.telemetry.listings import (
    EXECUTORS,
    JOBS,
    PODS,
    STAGES,
    Field,
    Listing,
    role_rules,
)
from tallywatch.telemetry.polls import (
    POLL_KEYS,
    decode_deliveries,
    decode_polls,
    is_decoded,
    pod_lists,
    extract_observations,
    unnest,
)

SNAPSHOT_LISTINGS = {
    "pod_snapshots": PODS.only("pos", "status", "created", "labels"),
    "job_snapshots": JOBS,
    "stage_snapshots": STAGES,
    "executor_snapshots": EXECUTORS,
}


def build_snapshot_table(docs: DataFrame, table_name: str) -> DataFrame:
    """Build a ``SNAPSHOT_LISTINGS`` table with one row per poll and pod, job, stage attempt or executor."""
    observations = extract_observations(docs, SNAPSHOT_LISTINGS[table_name])
    key_columns = ["cluster_id", "poll_id", *SNAPSHOT_LISTINGS[table_name].key]
    return observations.select(
        *key_columns,
        *(column for column in observations.columns if column not in key_columns),
    )


def pod_roles(docs: DataFrame, rules: Field | None = None) -> DataFrame:
    """Return the role of each observed pod, using the default rules or custom ``role_rules``."""
    if rules and is_decoded(docs):
        raise ValueError(
            "Ingested polls have their roles already; other rules need the raw documents."
        )
    return extract_observations(
        docs, PODS.offering(role=rules or role_rules()).only("role")
    ).drop("poll_ts")


def pod_readiness(docs: DataFrame) -> DataFrame:
    """Return container counts for each observed pod. A pod is ready if it has containers and all are ready."""
    return extract_observations(
        docs, PODS.only("containers", "ready_containers", "ready")
    ).drop("poll_ts")


def active_driver(docs: DataFrame) -> DataFrame:
    """Select the running pod to query for status in each poll: the first notebook, else the first driver pod."""

    def rank_candidate(pod: Column) -> Column:
        sort_key = F.struct(pod["mode"] != "client", pod["pos"], pod.alias("pod"))
        return F.when((pod["status"] == "Running") & pod["mode"].isNotNull(), sort_key)

    selected_pod = F.array(F.array_min(F.transform("pods", rank_candidate))["pod"])
    pods_per_poll = pod_lists(docs, "pos", "status", "mode")
    return unnest(pods_per_poll.withColumn("pods", selected_pod), "pods").select(
        *POLL_KEYS, "name", "mode"
    )


def head_per_poll(docs: DataFrame, n: int = 20) -> DataFrame:
    """Return the application and the first ``n`` jobs and stages of each connected poll."""

    def take_first_entries(listing: Listing, kind: str) -> Column:
        def to_row(entry: Column) -> Column:
            entry_id = F.concat_ws(".", *(entry[name] for name in listing.key))
            return _head_row(kind, entry["pos"], entry_id, entry["status"])

        return F.coalesce(
            F.transform(
                F.filter(listing.column, lambda entry: entry["pos"] < n), to_row
            ),
            F.array(),
        )

    application = F.array(
        _head_row("application", F.lit(0), F.col("app_id"), F.lit(None).cast("string"))
    )
    polls = _filter_connected(
        decode_polls(docs, JOBS.only("pos", "status"), STAGES.only("pos", "status"))
    )
    exploded_entries = F.inline(
        F.concat(
            application,
            take_first_entries(JOBS, "job"),
            take_first_entries(STAGES, "stage"),
        )
    )
    entries = polls.select("cluster_id", "poll_id", "app_id", exploded_entries)
    return entries.select(
        "cluster_id", "poll_id", "kind", "pos", "app_id", "entry_id", "status"
    )


def app_summary(docs: DataFrame) -> DataFrame:
    """Return the connection status, application ID, and job and stage attempt counts for each poll."""
    return decode_polls(docs, JOBS.only(), STAGES.only()).select(
        *POLL_KEYS,
        F.col("app_id").isNotNull().alias("connected"),
        "app_id",
        length_or_zero("jobs").alias("job_count"),
        length_or_zero("stages").alias("stage_count"),
    )


def shuffle_summary(docs: DataFrame) -> DataFrame:
    """Return cumulative shuffle write bytes per connected poll, and whether any active stage has shuffle writes."""
    polls = decode_polls(
        docs,
        STAGES.only("status", "shuffle_write_bytes"),
        EXECUTORS.only("total_shuffle_write"),
    )
    shuffle_executor_count = count_where(
        "executors", lambda executor: executor["total_shuffle_write"] > 0
    )
    shuffle_stage_count = count_where(
        "stages",
        lambda stage: (stage["status"] == "ACTIVE")
        & (stage["shuffle_write_bytes"] > 0),
    )
    totals = _filter_connected(polls).withColumn(
        "shuffle_write_bytes", sum_field("executors", "total_shuffle_write")
    )
    return totals.select(
        *POLL_KEYS,
        "app_id",
        "shuffle_write_bytes",
        format_bytes(F.col("shuffle_write_bytes")).alias("shuffle_text"),
        (shuffle_executor_count > 0).alias("has_shuffle"),
        (shuffle_stage_count > 0).alias("active_shuffle"),
    )


def job_progress(docs: DataFrame) -> DataFrame:
    """Return task progress and stage metrics per poll and running job, using each stage's latest attempt."""
    deliveries = decode_deliveries(
        docs, JOBS, STAGES.only("status", "shuffle_write_bytes")
    )
    running_jobs = evaluate_once(
        F.filter("jobs", lambda job: job["status"] == "RUNNING")
    )
    # Filter out null join keys up front so both sides of the join can reuse the same shuffle exchange.
    has_join_keys = F.col("cluster_id").isNotNull() & F.col("poll_id").isNotNull()
    polls = (
        deliveries.withColumn("jobs", running_jobs)
        .where(has_join_keys & (F.array_size("jobs") > 0))
        .distinct()
    )
    job_columns = ["cluster_id", "poll_id", "job_id", "app_id", "progress"]
    job_stages = (
        unnest(polls, "jobs")
        .withColumn(
            "progress", safe_ratio(F.col("num_completed_tasks"), F.col("num_tasks"))
        )
        .select(
            *job_columns,
            F.explode_outer(F.array_distinct("stage_ids")).alias("stage_id"),
        )
    )
    latest_attempts = unnest(
        polls.withColumn("stages", max_per_key(F.col("stages"), ["stage_id"])), "stages"
    )
    return (
        job_stages.join(
            latest_attempts.drop("app_id"),
            ["cluster_id", "poll_id", "stage_id"],
            "left",
        )
        .groupBy(*job_columns)
        .agg(
            F.count("stage_id").alias("stages_listed"),
            F.count_if(F.col("status") == "ACTIVE").alias("stages_active"),
            F.count_if(F.col("status").isin("COMPLETE", "SKIPPED")).alias(
                "stages_done"
            ),
            (F.count("stage_id") - F.count("attempt_id")).alias("stages_unknown"),
            F.coalesce(F.sum("shuffle_write_bytes"), F.lit(0)).alias(
                "shuffle_write_bytes"
            ),
        )
    )


def daily_pods_approx(docs: DataFrame) -> DataFrame:
    """Return exact observation counts and approximate distinct pod and cluster counts per UTC day and role."""
    return (
        extract_observations(docs, PODS.only("role"))
        .groupBy(utc_date("poll_ts").alias("poll_date"), "role")
        .agg(
            F.count("*").alias("sightings"),
            estimated_distinct(F.xxhash64("cluster_id", "name")).alias("pods"),
            estimated_distinct(F.xxhash64("cluster_id")).alias("clusters"),
        )
    )


def _filter_connected(polls: DataFrame) -> DataFrame:
    return polls.where(F.col("app_id").isNotNull())


def _head_row(kind: str, pos: Column, entry_id: Column, status: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        pos.alias("pos"),
        entry_id.alias("entry_id"),
        status.alias("status"),
    )
