"""Streaming sales job that incrementally processes incoming order files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.sales.cleaning import clean_sales
from tallywatch.sales.summaries import MARKET_KEYS
from tallywatch.sources.csv_files import read_fields
from tallywatch.sources.order_files import ORDER_COLUMNS, cast_to_schema
from tallywatch.sources.tables import RAW_SCHEMAS
from tallywatch.streaming.job import StreamJob, DeferredWrite
from tallywatch.streaming.sinks import AppendLog, KeyedTable


class SalesStream(StreamJob):
    """Maintain the cleaned orders and both summary tables. Each batch updates only its own groups and customers.

    Batch totals are added to the stored totals, and the average is derived from them. A customer's distinct
    category count is incremented for each previously unseen (customer, category) pair.
    """

    @property
    def clean(self) -> AppendLog:
        return AppendLog(
            self.spark,
            f"{self.target}/clean_sales",
            f"{RAW_SCHEMAS['raw_orders']}, total_amount double",
        )

    def region_category_stats(self) -> DataFrame:
        return self._groups.read()

    def result(self) -> DataFrame:
        """Return the stored ``customer_stats`` table."""
        return self._customers.read()

    def stream(self) -> DataFrame:
        return clean_sales(
            cast_to_schema(read_fields(self.reader(), self.source, ORDER_COLUMNS))
        )

    def writes(self, batch: DataFrame, batch_id: int) -> list[DeferredWrite]:
        clean_orders = self.clean.append(batch, batch_id)
        seen_section = self._seen.section(clean_orders)
        purchases = self.stage(
            "purchases", _customer_category_increments(clean_orders, seen_section.rows)
        )
        staged_totals = self._group_sums.accumulate(_group_increments(clean_orders))
        group_stats = staged_totals.rows(self.spark).withColumn(
            "avg_order_value", F.try_divide("total_revenue", "priced_lines")
        )
        return [
            lambda: staged_totals,
            partial(self._groups.upsert, group_stats),
            partial(seen_section.replace, purchases),
            partial(
                self._customers.accumulate,
                purchases.where("in_batch").drop("category", "in_batch"),
            ),
        ]

    @property
    def _groups(self) -> KeyedTable:
        return self._by_market("region_category_stats", "avg_order_value double")

    @property
    def _group_sums(self) -> KeyedTable:
        return self._by_market("_memory/groups", "priced_lines bigint")

    def _by_market(self, name: str, avg_field_ddl: str) -> KeyedTable:
        metrics_ddl = f"order_count bigint, total_revenue double, {avg_field_ddl}, total_quantity bigint"
        return KeyedTable(
            self.spark,
            f"{self.target}/{name}",
            MARKET_KEYS,
            f"region string, category string, {metrics_ddl}",
        )

    @property
    def _customers(self) -> KeyedTable:
        schema = "customer_id string, order_count bigint, total_spent double, categories_bought bigint"
        return KeyedTable(
            self.spark, f"{self.target}/customer_stats", ["customer_id"], schema
        )

    @property
    def _seen(self) -> KeyedTable:
        schema = "customer_id string, category string"
        return KeyedTable(
            self.spark,
            f"{self.target}/_memory/purchases",
            ["customer_id", "category"],
            schema,
        )


def _group_increments(clean_orders: DataFrame) -> DataFrame:
    return clean_orders.groupBy(*MARKET_KEYS).agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.count("total_amount").alias("priced_lines"),
        F.sum("quantity").alias("total_quantity"),
    )


def _customer_category_increments(
    clean_orders: DataFrame, seen_pairs: DataFrame
) -> DataFrame:
    """Compute the increments to customer metrics for each (customer, category) pair."""
    combined = clean_orders.unionByName(
        seen_pairs.withColumn("seen_before", F.lit(True)), allowMissingColumns=True
    )
    return combined.groupBy("customer_id", "category").agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").alias("total_spent"),
        (1 - F.count("seen_before")).alias("categories_bought"),
        F.bool_or(F.col("seen_before").isNull()).alias("in_batch"),
    )
