"""Ingest a directory of CSV files with an unknown schema into a typed Parquet table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.sources.csv_files import (
    read_header_names,
    infer_types,
    read_fields,
    cast_to_inferred_types,
)
from tallywatch.sources.tables import empty_table, publish

logger = logging.getLogger(__name__)

_PROFILE_SCHEMA = "position int, column_name string, column_type string, value_count long, null_count long, distinct_values long"


def ingest_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite ``<target>/records`` with all records under ``source`` and return a profile of its columns.

    Column names come from the first file's header, and each column gets the narrowest type that fits all
    its values. An empty directory has no columns, so nothing is written.
    """
    column_names = read_header_names(spark, source)
    if not column_names:
        return empty_table(spark, _PROFILE_SCHEMA)
    # Headers may contain arbitrary characters, so use positional column names everywhere but the output table.
    positional_cols = [f"_{position}" for position in range(len(column_names))]
    raw_df = read_fields(spark.read, source, positional_cols)
    types = infer_types(raw_df)
    published = publish(
        cast_to_inferred_types(raw_df, types).toDF(*column_names), f"{target}/records"
    )
    record_count = published.count()
    logger.info(
        "Read back %d records of %s.", record_count, published.schema.simpleString()
    )

    def normalize(column: str) -> Column:
        """Cast to a string that is identical for equal values, including -0.0 and 0.0."""
        return (
            F.col(column) + 0.0 if types[column] == "double" else F.col(column)
        ).cast("string")

    cells = published.toDF(*positional_cols).select(
        F.posexplode(F.array(*map(normalize, positional_cols))).alias(
            "position", "value"
        )
    )
    counts = F.count("value").alias("values"), F.count_distinct("value").alias(
        "distinct"
    )
    column_stats = cells.groupBy("position").agg(*counts)
    positions = spark.range(len(column_names)).select(
        F.col("id").cast("int").alias("position")
    )
    return (
        positions.join(column_stats, "position", "left")
        .fillna(0)
        .select(
            "position",
            F.lit(column_names)[F.col("position")].alias("column_name"),
            F.lit(list(types.values()))[F.col("position")].alias("column_type"),
            F.col("values").alias("value_count"),
            (record_count - F.col("values")).alias("null_count"),
            F.col("distinct").alias("distinct_values"),
        )
    )
