"""ETL pipeline that reads a directory of order CSV files and publishes Parquet tables.

The CSV is parsed once to build the clean table, and an ``Observation`` collects audit metrics during
that write. The summaries then read only the columns they need from the Parquet output.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from tallywatch.concurrency import run_concurrently
from tallywatch.functions.parsing import parse_as
from tallywatch.sales.cleaning import audit_counts, clean_sales
from tallywatch.sales.rankings import (
    TOP_CUSTOMERS,
    TOP_GROUPS,
    revenue_sort_order,
    spend_sort_order,
)
from tallywatch.sales.summaries import (
    MARKET_KEYS,
    customer_stats,
    region_category_stats,
    region_stats,
)
from tallywatch.sources.order_files import read_orders, read_orders_inferred
from tallywatch.sources.tables import publish

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SalesReport:
    """Row counts and top results of an ETL run. ``groups`` is the regional table, read back after publishing."""

    input_schema: str
    raw_count: int
    clean_count: int
    removed: int
    groups: DataFrame
    group_count: int
    top_groups: list[Row]
    top_customers: list[Row] = field(default_factory=list)

    def __str__(self) -> str:
        lines = [
            f"Schema: {self.input_schema}",
            f"Read {self.raw_count} records, kept {self.clean_count}, removed {self.removed}.",
            f"Read back {self.group_count} region and category groups.",
        ]
        for title, rows in (
            ("Top groups", self.top_groups),
            ("Top customers", self.top_customers),
        ):
            if rows:
                lines += [
                    f"{title} ({', '.join(rows[0].asDict())}):",
                    *(f"  {tuple(row)}" for row in rows),
                ]
        return "\n".join(lines)


def run_sales_etl(spark: SparkSession, source: str, target: str) -> SalesReport:
    """Publish ``clean_sales``, ``region_category_stats`` and ``customer_stats`` using the explicit schema."""
    orders = read_orders(spark, source)
    clean_df, row_counts = _publish_clean(orders, target)

    def publish_groups() -> tuple[DataFrame, int, list[Row]]:
        return _publish_groups(
            region_category_stats(clean_df), f"{target}/region_category_stats"
        )

    def publish_customers() -> list[Row]:
        customers = publish(
            customer_stats(clean_df).orderBy(spend_sort_order()),
            f"{target}/customer_stats",
        )
        return customers.orderBy(spend_sort_order()).take(TOP_CUSTOMERS)

    group_results, top_customers = run_concurrently(
        spark, [publish_groups, publish_customers]
    )
    return _log_report(
        SalesReport(
            orders.schema.simpleString(), *row_counts, *group_results, top_customers
        )
    )


def run_sales_etl_inferred(
    spark: SparkSession, source: str, target: str
) -> SalesReport:
    """Publish ``clean_sales`` and ``region_stats`` using schema inference.

    A single malformed value causes a column to be inferred as a string. Quantities and prices are then
    parsed as doubles per value, so a quantity of 1.5 is accepted here although the explicit schema rejects it.
    """
    orders = read_orders_inferred(spark, source)
    numeric_casts = {
        name: parse_as(F.col(name).cast("string"), DoubleType())
        for name in ("quantity", "unit_price")
        if not isinstance(orders.schema[name].dataType, NumericType)
    }
    string_casts = {name: F.col(name).cast("string") for name in MARKET_KEYS}
    clean_df, row_counts = _publish_clean(
        orders.withColumns(numeric_casts | string_casts), target
    )
    group_results = _publish_groups(region_stats(clean_df), f"{target}/region_stats")
    return _log_report(
        SalesReport(orders.schema.simpleString(), *row_counts, *group_results)
    )


def _publish_clean(orders: DataFrame, target: str) -> tuple[DataFrame, list[int]]:
    observation = Observation()
    clean_df = publish(
        clean_sales(orders.observe(observation, *audit_counts())),
        f"{target}/clean_sales",
    )
    return clean_df, [
        observation.get[name] for name in ("raw_count", "clean_count", "removed")
    ]


def _publish_groups(stats: DataFrame, path: str) -> tuple[DataFrame, int, list[Row]]:
    groups = publish(stats.orderBy(revenue_sort_order()), path)
    return groups, groups.count(), groups.orderBy(revenue_sort_order()).take(TOP_GROUPS)


def _log_report(report: SalesReport) -> SalesReport:
    logger.info("Sales tables published.\n%s", report)
    return report
