"""SparkSession setup for the CLI, and config defaults that readers apply to externally created sessions."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse generated code across micro-batches and stream restarts to avoid recompiling it each time.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that bound memory usage. Each group applies only if the session sets none of its keys.
_MEMORY_SAFETY_SETTINGS = [
    # JSON text compresses about 50x in Parquet, so file size is a poor estimate of broadcast size.
    {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    },
    # Streams that accept arbitrarily late data never evict state, so store it on disk instead of on the heap.
    {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    },
]

_SMALL_FILE_SETTINGS = [
    # Size input partitions by bytes: small files share a task, and highly compressed files are split across cores.
    {"spark.sql.files.openCostInBytes": "128k"},
    # Rolling event logs have one subdirectory per application. Cap parallelism so each task lists many of them.
    {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "128"},
]

_SQL_DEFAULTS = [{"spark.sql.session.timeZone": "UTC"}, *_SMALL_FILE_SETTINGS]


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return ``s3a://`` settings for a self-hosted object store. Credentials come from Hadoop's provider chain."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": (
            "false" if endpoint.startswith("http://") else "true"
        ),
    }


def build_session(
    app_name: str = "tallywatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options take precedence over the SQL defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_memory_safety_defaults(
        _apply_defaults(builder.getOrCreate(), _SQL_DEFAULTS)
    )


def apply_memory_safety_defaults(spark: SparkSession) -> SparkSession:
    """Limit automatic broadcast joins to AQE and use the RocksDB state store, unless already configured."""
    return _apply_defaults(spark, _MEMORY_SAFETY_SETTINGS)


def apply_small_file_defaults(spark: SparkSession) -> SparkSession:
    """Set ``spark`` to list and read many small files per task, unless already configured."""
    return _apply_defaults(spark, _SMALL_FILE_SETTINGS)


def _apply_defaults(
    spark: SparkSession, setting_groups: list[dict[str, str]]
) -> SparkSession:
    for group in setting_groups:
        if all(spark.conf.get(key, None) is None for key in group):
            for key, value in group.items():
                spark.conf.set(key, value)
    return spark
