"""Revenue summaries of clean order lines.

``order_count`` always counts rows with a non-null order id, not distinct orders. Sums and averages
ignore rows with a null price, so an average may differ from revenue divided by ``order_count``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.quantities import money_share
from tallywatch.storage import checkpoint

MARKET_KEYS = ("region", "category")

_ROLLUP_LEVELS = ("category", "region", "total")


def region_category_stats(clean_df: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, average line amount and quantity by region and category."""
    return clean_df.groupBy(*MARKET_KEYS).agg(
        _order_count(),
        _revenue().alias("total_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        F.sum("quantity").alias("total_quantity"),
    )


def region_stats(clean_df: DataFrame) -> DataFrame:
    """Return ``region_category_stats`` without ``total_quantity``, for sources whose quantities may be fractional."""
    return region_category_stats(clean_df).drop("total_quantity")


def customer_stats(clean_df: DataFrame) -> DataFrame:
    """Aggregate order count, spend and exact distinct category count by customer. Null ids form one group."""
    n_categories = F.count_distinct("category").alias("categories_bought")
    return clean_df.groupBy("customer_id").agg(
        _order_count(), _revenue().alias("total_spent"), n_categories
    )


def revenue_rollup(clean_df: DataFrame) -> DataFrame:
    """Roll up revenue and exact distinct order and customer counts at category, region and total level.

    Only per-market sums are rolled up, because two distinct counts over a rollup would expand each row into nine.
    """

    def select_by_level(*values: Column) -> Column:
        return F.get(F.array(*values), F.bit_count(F.grouping_id()))

    def distinct_count(column: str) -> Column:
        return select_by_level(
            *(F.sum(f"{column}_in_{level}") for level in _ROLLUP_LEVELS)
        )

    sums = [F.sum(name).alias(name) for name in ("order_count", "total_revenue")]
    orders = clean_df.select(*MARKET_KEYS, "order_id").distinct()
    customers = clean_df.groupBy(*MARKET_KEYS, "customer_id").agg(
        _order_count(), _revenue().alias("total_revenue")
    )
    markets = _additive_distinct_counts(orders, "order_id").unionByName(
        _additive_distinct_counts(customers, "customer_id", *sums),
        allowMissingColumns=True,
    )
    rollup_df = checkpoint(
        markets.rollup(*MARKET_KEYS).agg(
            select_by_level(*map(F.lit, _ROLLUP_LEVELS)).alias("level"),
            distinct_count("order_id").alias("distinct_orders"),
            distinct_count("customer_id").alias("customers"),
            *sums,
        )
    )
    grand_total = (
        rollup_df.where(F.col("level") == "total").select("total_revenue").scalar()
    )
    return rollup_df.select(
        "level",
        *MARKET_KEYS,
        "order_count",
        "distinct_orders",
        "customers",
        "total_revenue",
        money_share(F.col("total_revenue"), grand_total).alias("revenue_share"),
    )


def monthly_revenue(clean_df: DataFrame) -> DataFrame:
    """Compute monthly revenue per region, with previous calendar month and year-to-date totals."""
    monthly_df = (
        clean_df.where(F.col("order_date").isNotNull())
        .groupBy("region", F.trunc("order_date", "month").alias("month_start"))
        .agg(_order_count(), F.coalesce(_revenue(), F.lit(0.0)).alias("revenue"))
    )
    month_window = Window.partitionBy("region").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    ytd_window = Window.partitionBy("region", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_df.withColumn(
        "previous_revenue", F.max("revenue").over(month_window.rangeBetween(-1, -1))
    ).withColumn("year_to_date", F.sum("revenue").over(ytd_window))


def revenue_trend(
    clean_df: DataFrame, min_days: int = 30, horizon_days: int = 30
) -> DataFrame:
    """Fit and extrapolate a least-squares linear trend of daily revenue per region and category.

    Days without priced sales are excluded, and groups with fewer than ``min_days`` data points are dropped.
    ``projected_revenue`` is the predicted value ``horizon_days`` after the group's last date.
    """
    daily_df = (
        clean_df.where(
            F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
        )
        .groupBy(*MARKET_KEYS, "order_date")
        .agg(_revenue().alias("revenue"))
    )
    epoch_day = F.unix_date("order_date")
    slope = F.regr_slope("revenue", epoch_day)
    trends = daily_df.groupBy(*MARKET_KEYS).agg(
        F.count("*").alias("days"),
        F.max("order_date").alias("last_date"),
        slope.alias("slope_per_day"),
        (
            F.avg("revenue")
            + slope * (F.max(epoch_day) + horizon_days - F.avg(epoch_day))
        ).alias("projected_revenue"),
    )
    return trends.where(F.col("days") >= min_days)


def _additive_distinct_counts(
    ids: DataFrame, id_column: str, *sums: Column
) -> DataFrame:
    """Compute ``sums`` per market, plus partial counts that add up to the distinct non-null ids at each rollup level.

    Each id is attributed to one market per region for the subtotals, and to one market overall for the grand total.
    ``ids`` has one row per market and id, so even a hot key's window partition is bounded by the number of markets.
    """
    window = Window.partitionBy(id_column).orderBy("region")
    ranked_df = ids.withColumns(
        {"place": F.row_number().over(window), "before": F.lag("region").over(window)}
    )
    has_id = F.col(id_column).isNotNull()
    is_first = F.col("place") == 1
    is_first_in_region = is_first | ~F.col("before").eqNullSafe(F.col("region"))
    return ranked_df.groupBy(*MARKET_KEYS).agg(
        F.count_if(has_id).alias(f"{id_column}_in_category"),
        F.count_if(has_id & is_first_in_region).alias(f"{id_column}_in_region"),
        F.count_if(has_id & is_first).alias(f"{id_column}_in_total"),
        *sums,
    )


def _order_count() -> Column:
    return F.count("order_id").alias("order_count")


def _revenue() -> Column:
    return F.sum("total_amount")
