"""Detect executors that are outliers within their application."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.quantities import safe_ratio
from tallywatch.functions.times import seconds_between
from tallywatch.operators.skew import tiled_left_join
from tallywatch.storage import checkpoint
from tallywatch.telemetry.executors import exclude_driver
from tallywatch.telemetry.listings import EXECUTORS
from tallywatch.telemetry.polls import (
    APPLICATION_KEYS,
    EXECUTOR_KEYS,
    extract_observations,
)

# Rate features are compared on a log scale, ratio features on a linear scale.
RATE_FEATURES = ("seconds_per_task", "bytes_per_task")
RATIO_FEATURES = ("memory_share", "failed_share")
FEATURES = (*RATE_FEATURES, *RATIO_FEATURES)

# Polling has long gaps, so task speed is measured within tumbling windows of this many seconds.
_PERIOD_SECONDS = 600
# An application's baseline is the fleet median, clamped between these quantiles of its own executors.
_CENTRAL_QUANTILES = (0.4, 0.6)
# 90% of a normal distribution lies within 1.645 standard deviations of the mean.
_NORMAL_COVERAGE, _NORMAL_WIDTH = 0.9, 1.645
# Noise floor: healthy executors differ by about this much regardless of task count.
_BASELINE_SPREAD = 0.05


def executor_profiles(docs: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each executor. A feature is null if it was never observed.

    Counters missing from a response default to 0, so minimums and maximums use only non-zero values.
    """
    completed = F.nullif("completed_tasks", F.lit(0))
    total_bytes = sum(
        map(
            F.col,
            (
                "total_input_bytes",
                "total_output_bytes",
                "total_shuffle_read",
                "total_shuffle_write",
            ),
        )
    )
    valid_poll_ts = F.when(completed.isNotNull(), F.col("poll_ts"))
    avg_active_tasks = F.avg(F.when(completed.isNotNull(), F.col("active_tasks")))
    period_stats = (
        exclude_driver(extract_observations(docs, EXECUTORS))
        .groupBy(*EXECUTOR_KEYS, F.floor(F.unix_seconds("poll_ts") / _PERIOD_SECONDS))
        .agg(
            F.count("*").alias("sightings"),
            (
                avg_active_tasks
                * seconds_between(F.min(valid_poll_ts), F.max(valid_poll_ts))
            ).alias("task_seconds"),
            (F.max(completed) - F.min(completed)).alias("finished"),
            F.max(completed).alias("completed"),
            F.max(F.col("total_tasks") - F.col("active_tasks")).alias("ended"),
            F.max(total_bytes).alias("moved"),
            F.max(safe_ratio(F.col("memory_used"), F.col("max_memory"))).alias(
                "memory_share"
            ),
        )
    )
    failed_tasks = F.greatest(
        F.max("ended") - F.coalesce(F.max("completed"), F.lit(0)), F.lit(0)
    )
    return period_stats.groupBy(*EXECUTOR_KEYS).agg(
        F.sum("sightings").alias("sightings"),
        F.max("ended").alias("tasks"),
        F.sum("finished").alias("timed_tasks"),
        safe_ratio(F.sum("task_seconds"), F.sum("finished")).alias("seconds_per_task"),
        safe_ratio(F.max("moved"), F.max("completed")).alias("bytes_per_task"),
        F.max("memory_share").alias("memory_share"),
        safe_ratio(failed_tasks, F.max("ended")).alias("failed_share"),
    )


def executor_anomalies(docs: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return each executor's profile with its largest deviation from the application baseline.

    The baseline is the application median, adjusted towards the fleet median. If two executors differ, the
    one further from the fleet is therefore the outlier. An executor without peers is compared with the fleet
    and its wider spread. The expected spread is estimated with a quantile for robustness to outliers, and
    accounts for sampling noise at low task counts. ``score`` is the largest absolute z-score, ``finding``
    gives its direction and feature, and ``anomalous`` is true when ``score >= threshold``. All three are null
    if no feature was observed.
    """
    profiles = checkpoint(executor_profiles(docs))
    feature_cols = {
        name: (
            F.log(F.nullif(name, F.lit(0.0))) if name in RATE_FEATURES else F.col(name)
        )
        for name in FEATURES
    }
    tail = (1 - _NORMAL_COVERAGE) / 2
    quantiles = (
        F.percentile_approx(value, [tail, 0.5, 1 - tail]).alias(name)
        for name, value in feature_cols.items()
    )
    fleet_quantiles = {
        name: values or [0.0] * 3
        for name, values in profiles.agg(*quantiles).first().asDict().items()
    }
    central_quantiles = (
        F.when(
            F.count(value) > 1, F.percentile_approx(value, _CENTRAL_QUANTILES)
        ).alias(f"middle_{name}")
        for name, value in feature_cols.items()
    )
    baselines = profiles.groupBy(*APPLICATION_KEYS).agg(
        F.count("*").alias("peers"), *central_quantiles
    )
    with_baselines = checkpoint(
        tiled_left_join(
            profiles, baselines, APPLICATION_KEYS, F.hash("executor_id") % 512
        )
    )

    def has_peers(name: str) -> Column:
        return F.col(f"middle_{name}").isNotNull()

    def residual(name: str) -> Column:
        bounds = F.col(f"middle_{name}")
        return feature_cols[name] - F.greatest(
            bounds[0], F.least(bounds[1], F.lit(fleet_quantiles[name][1]))
        )

    def score_feature(name: str, spread: float | None) -> Column:
        low, _, high = fleet_quantiles[name]
        between_app_spread = F.when(has_peers(name), 0.0).otherwise((high - low) / 2)
        noise = (
            F.hypot(
                (spread or 0.0) / F.sqrt(_feature_sample_size(name)), between_app_spread
            )
            / _NORMAL_WIDTH
        )
        z_score = residual(name) / F.hypot(noise, _BASELINE_SPREAD)
        finding = F.when(z_score > 0, f"high {name}").when(z_score < 0, f"low {name}")
        return F.when(
            z_score.isNotNull(),
            F.struct(F.abs(z_score).alias("score"), finding.alias("finding")),
        )

    scaled_residuals = (
        F.when(
            has_peers(name), F.abs(residual(name)) * F.sqrt(_feature_sample_size(name))
        )
        for name in FEATURES
    )
    spreads = with_baselines.agg(
        *(F.percentile_approx(value, _NORMAL_COVERAGE) for value in scaled_residuals)
    ).first()
    scored = with_baselines.withColumn(
        "worst", F.greatest(*map(score_feature, FEATURES, spreads))
    )
    is_anomalous = (F.col("worst.score") >= threshold).alias("anomalous")
    return scored.select(
        *EXECUTOR_KEYS,
        "sightings",
        "tasks",
        "peers",
        *FEATURES,
        "worst.*",
        is_anomalous,
    )


def _feature_sample_size(feature: str) -> Column:
    return F.greatest(
        "timed_tasks" if feature == "seconds_per_task" else "tasks", F.lit(1)
    )
