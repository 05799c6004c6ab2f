"""Single-pass approximate aggregations over clean order lines. Only fixed-size sketches are shuffled."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.sketches import distinct_sketch, estimated_quantiles
from tallywatch.sales.summaries import MARKET_KEYS


def distinct_customers_approx(clean_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per region and category, plus regional subtotals (null category).

    Subtotals merge the per-category HyperLogLog sketches, so each row is hashed only once.
    """
    sketches = clean_df.groupBy(*MARKET_KEYS).agg(
        F.count("*").alias("lines"),
        distinct_sketch("customer_id").alias("customer_sketch"),
        distinct_sketch("order_id").alias("order_sketch"),
    )
    return sketches.groupingSets([list(MARKET_KEYS), ["region"]], *MARKET_KEYS).agg(
        F.sum("lines").alias("clean_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("customers"),
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias("distinct_orders"),
    )


def order_value_quantiles_approx(clean_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of non-null line amounts per region and category."""
    quantiles = estimated_quantiles(
        "total_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    priced_df = clean_df.where(F.col("total_amount").isNotNull())
    return priced_df.groupBy(*MARKET_KEYS).agg(
        F.count("*").alias("priced_rows"), *quantiles
    )


def frequent_products_approx(
    clean_df: DataFrame, support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products that appear in at least a ``support`` fraction of rows, using a frequent-items sketch.

    There are no false negatives, and no product below ``support - tolerance`` is returned. The error
    in each count is less than ``tolerance`` times the total row count.
    """
    # A sketch tracking k items has an error of at most 3.5 / k of the row count. Keep that under half the tolerance.
    sketch_size = math.ceil(8 / tolerance)
    threshold = support - tolerance / 2
    candidates = F.call_function(
        "approx_top_k",
        F.col("product"),
        F.lit(math.ceil(2 / support)),
        F.lit(sketch_size),
    )
    return (
        clean_df.agg(F.count("*").alias("lines"), candidates.alias("candidates"))
        .select("lines", F.inline("candidates"))
        .where(F.col("count") >= threshold * F.col("lines"))
        .select(F.col("item").alias("product"), F.col("count").alias("estimated_rows"))
    )
