"""Read the four raw input tables and publish job output tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywatch.functions.times import utc_date
from tallywatch.session import apply_memory_safety_defaults
from tallywatch.storage import glob_exists

RAW_SCHEMAS = {
    "raw_orders": (
        "order_id bigint, customer_id string, product string, category string, "
        "quantity int, unit_price double, order_date date, region string"
    ),
    "order_csv_lines": "file_name string, line_no bigint, line string",
    "poll_docs": (
        "cluster_id string, poll_id bigint, poll_ts timestamp, received_ts timestamp, "
        "pods string, apps string, jobs string, stages string, executors string"
    ),
    "event_log_lines": "app_id string, file_no bigint, line_no bigint, file_name string, line string",
}

# Spark's default JSON timestamp format loses microsecond precision.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def read_raw(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the raw table at ``<folder>/<table_name>.parquet``."""
    return (
        apply_memory_safety_defaults(spark)
        .read.schema(RAW_SCHEMAS[table_name])
        .parquet(f"{folder}/{table_name}.parquet")
    )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back from storage."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_by_date(
    rows: DataFrame, path: str, timestamp_col: Column | str, regroup: bool = True
) -> DataFrame:
    """Publish a table partitioned by the UTC ``date`` of ``timestamp_col`` to enable partition pruning.

    ``regroup`` rebalances by date, splitting large dates across tasks. Date-partitioned input does not need it.
    """
    dated_df = rows.withColumn("date", utc_date(timestamp_col))
    writer = (dated_df.hint("rebalance", "date") if regroup else dated_df).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy="date")
    spark = rows.sparkSession
    if glob_exists(spark, f"{path}/date=*"):
        return spark.read.schema(dated_df.schema).parquet(path)
    # An empty partitioned write produces no data files, so write an empty table that readers can get the schema from.
    return publish(empty_table(spark, dated_df.schema), path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
