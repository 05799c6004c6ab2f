"""Customer purchase behaviour: cohort retention and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.operators.skew import broadcast_if_small
from tallywatch.storage import materialize_to_parquet

# Target number of products per block. Large baskets are split into blocks to spread pair generation across tasks.
_BLOCK_PRODUCTS = 128


def customer_cohort_retention(clean_df: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue per cohort, defined by first purchase month."""
    valid_df = clean_df.dropna(subset=["customer_id", "order_date"])
    monthly_spend = valid_df.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).sum("total_amount")
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    grouped = monthly_spend.withColumn("cohort_month", cohort_month).groupBy(
        "cohort_month", "month"
    )
    cohort_activity = materialize_to_parquet(
        grouped.agg(
            F.count("*").alias("active_customers"),
            F.sum("sum(total_amount)").alias("revenue"),
        ),
        "cohorts",
    )
    last_month = F.lit(cohort_activity.agg(F.max("month")).first()[0]).cast("date")
    month_offsets = cohort_activity.where(
        F.col("month") == F.col("cohort_month")
    ).select(
        "cohort_month",
        F.col("active_customers").alias("cohort_size"),
        F.explode(
            F.sequence(
                F.lit(0), F.months_between(last_month, "cohort_month").cast("int")
            )
        ).alias("months_since"),
    )
    date_spine = month_offsets.withColumn(
        "month", F.add_months("cohort_month", "months_since")
    )
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return (
        date_spine.join(cohort_activity, ["cohort_month", "month"], "left")
        .withColumns(
            {
                name: F.coalesce(name, F.lit(0))
                for name in ("active_customers", "revenue")
            }
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            retention,
            "revenue",
        )
    )


def find_frequent_product_pairs(clean_df: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift.

    Products in fewer than ``min_orders`` orders cannot be in a frequent pair, so they are pruned before pairing.
    """
    items = materialize_to_parquet(
        clean_df.select("order_id", "product").dropna().distinct(), "basket-items"
    )
    n_baskets = items.select("order_id").distinct().count()
    frequent = materialize_to_parquet(
        items.groupBy("product").count().where(F.col("count") >= min_orders), "products"
    )
    frequent = broadcast_if_small(frequent)
    candidates = items.join(frequent, "product", "left_semi")
    block_counts = candidates.groupBy("order_id").agg(
        F.ceil(F.count("*") / _BLOCK_PRODUCTS).alias("blocks")
    )
    large_baskets = block_counts.where("blocks > 1")
    blocks = (
        candidates.join(
            broadcast_if_small(materialize_to_parquet(large_baskets, "giant-baskets")),
            "order_id",
            "left",
        )
        .fillna(1, "blocks")
        .groupBy(
            "order_id", "blocks", F.pmod(F.hash("product"), "blocks").alias("block")
        )
        .agg(F.collect_list("product").alias("products"))
    )
    single_block_pairs = blocks.where("blocks = 1").select(
        "products", F.col("products").alias("others")
    )
    left_df = blocks.where("blocks > 1").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    right_df = left_df.select("order_id", "other", "block", "products").toDF(
        "order_id", "block", "other", "others"
    )
    n_partitions = int(clean_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["order_id", "block", "other"]
    multi_block_pairs = (
        left_df.join(right_df, join_keys)
        .repartition(n_partitions, *join_keys)
        .select(single_block_pairs.columns)
    )

    pairs = (
        single_block_pairs.union(multi_block_pairs)
        .withColumn("product_a", F.explode("products"))
        .withColumn("product_b", F.explode("others"))
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_both"))
        .where(F.col("orders_both") >= min_orders)
    )
    for suffix in "ab":
        pairs = pairs.join(
            frequent.toDF(f"product_{suffix}", f"orders_{suffix}"), f"product_{suffix}"
        )
    n_both, n_a, n_b = map(F.col, ("orders_both", "orders_a", "orders_b"))
    metrics = {
        "confidence_a": n_both / n_a,
        "confidence_b": n_both / n_b,
        "lift": n_both / n_a * n_baskets / n_b,
    }
    return pairs.select("product_a", "product_b", n_both, n_a, n_b).withColumns(metrics)
