"""Read order CSV files, which have a header row and eight positional fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallywatch.functions.parsing import is_blank, parse_as
from tallywatch.sources.csv_files import (
    infer_types,
    read_fields,
    split_line,
    cast_to_inferred_types,
)

# The fields of an order line, in file order.
ORDER_TYPES = {
    "order_id": LongType(),
    "customer_id": StringType(),
    "product": StringType(),
    "category": StringType(),
    "quantity": IntegerType(),
    "unit_price": DoubleType(),
    "order_date": DateType(),
    "region": StringType(),
}
ORDER_COLUMNS = list(ORDER_TYPES)
ORDER_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in ORDER_TYPES.items()]
)


def cast_to_schema(df: DataFrame, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Cast string columns to the types in ``schema``. Values that cannot be parsed become null."""
    return df.withColumns(
        {field.name: parse_as(F.col(field.name), field.dataType) for field in schema}
    )


def read_orders(
    spark: SparkSession, folder: str, schema: StructType = ORDER_SCHEMA
) -> DataFrame:
    """Read a directory of order files with an explicit schema."""
    return cast_to_schema(read_fields(spark.read, folder, ORDER_COLUMNS), schema)


def read_orders_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of order files with an inferred schema. Requires one extra scan."""
    raw_df = read_fields(spark.read, folder, ORDER_COLUMNS)
    return cast_to_inferred_types(raw_df, infer_types(raw_df))


def split_order_lines(lines: DataFrame) -> DataFrame:
    """Split archived lines (``file_name``, ``line_no``, ``line``) into string columns.

    Headers and blank lines are retained with ``is_record`` false and null fields, so that per-file reports
    include files with no records.
    """
    is_record = (F.col("line_no") != 1) & ~is_blank("line")
    fields = split_line(F.when(is_record, F.col("line")), ORDER_COLUMNS)
    return lines.select("file_name", is_record.alias("is_record"), fields)
