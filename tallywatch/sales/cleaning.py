"""Validation and cleaning rules for order lines.

Cleaning is deliberately minimal. It does not trim text, normalise case or deduplicate, and it keeps
rows with a null id, customer, date or price. The ``quality`` module measures the remaining issues.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("product", "category", "region")


def drop_incomplete(
    orders: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any required column. Blank strings are not treated as null."""
    return orders.where(_is_complete(required))


def keep_positive(orders: DataFrame, column: str = "quantity") -> DataFrame:
    """Keep rows where ``column`` is greater than 0. Nulls are dropped."""
    return orders.where(F.col(column) > 0)


def with_total_amount(orders: DataFrame) -> DataFrame:
    """Add ``total_amount`` (quantity times unit price) as an unrounded double to avoid integer overflow."""
    return orders.withColumn(
        "total_amount", F.col("quantity") * F.col("unit_price").cast("double")
    )


def clean_sales(orders: DataFrame) -> DataFrame:
    """Keep complete rows with a positive quantity and add ``total_amount``."""
    return (
        orders.transform(drop_incomplete)
        .transform(keep_positive)
        .transform(with_total_amount)
    )


def audit_counts() -> list[Column]:
    """Return aggregate expressions for raw, clean and removed row counts, for use in ``agg`` or ``observe``."""
    n_raw = F.count("*")
    n_clean = F.count_if(_is_complete(REQUIRED_COLUMNS) & (F.col("quantity") > 0))
    return [
        n_raw.alias("raw_count"),
        n_clean.alias("clean_count"),
        (n_raw - n_clean).alias("removed"),
    ]


def cleaning_audit(orders: DataFrame) -> DataFrame:
    """Return one row with the raw, clean and removed row counts, computed in a single scan."""
    return orders.agg(*audit_counts())


def _is_complete(required: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in required), F.lit(True))
