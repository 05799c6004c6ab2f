"""Revenue and spend rankings: descending by amount rounded to cents, nulls last, ties broken by grouping key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.quantities import money_share, round_to_cents
from tallywatch.operators.ranking import rank_globally, top_n, top_n_per_group
from tallywatch.sales.summaries import MARKET_KEYS

TOP_GROUPS = 20
TOP_CUSTOMERS = 10


def revenue_sort_order() -> list[Column]:
    """Return the sort order for region and category summaries."""
    return _descending_sort_order("total_revenue", *MARKET_KEYS)


def spend_sort_order() -> list[Column]:
    """Return the sort order for customer summaries."""
    return _descending_sort_order("total_spent", "customer_id")


def top_region_categories(stats: DataFrame, n: int = TOP_GROUPS) -> DataFrame:
    """Return the top ``n`` rows of ``region_category_stats`` by revenue."""
    return top_n(stats, revenue_sort_order(), n)


def top_customers(stats: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``n`` rows of ``customer_stats`` by spend."""
    return top_n(stats, spend_sort_order(), n)


def top_products_per_region(clean_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each region's top ``n`` products by revenue, summed across categories."""
    products = clean_df.groupBy("region", "product").agg(
        F.sum("total_amount").alias("revenue"),
        F.sum("quantity").alias("total_quantity"),
    )
    top_products = top_n_per_group(
        products, ["region"], _descending_sort_order("revenue", "product"), n
    )
    return top_products.select(
        "region", "position", "product", "revenue", "total_quantity"
    )


def customer_spend_ranking(clean_df: DataFrame) -> DataFrame:
    """Rank all customers by spend, with the cumulative share of revenue up to and including each customer."""
    spend = clean_df.groupBy("customer_id").agg(
        F.sum("total_amount").alias("total_spent")
    )
    ranked_df = rank_globally(
        spend,
        spend_sort_order(),
        measures={"spent_so_far": (F.sum, F.coalesce("total_spent", F.lit(0.0)))},
        totals={"spent_by_all": "spent_so_far"},
    )
    share = money_share(F.col("spent_so_far"), F.col("spent_by_all"))
    return ranked_df.select(
        "position", "customer_id", "total_spent", share.alias("cumulative_share")
    )


def _descending_sort_order(amount_column: str, *tiebreakers: str) -> list[Column]:
    return [
        round_to_cents(amount_column).desc_nulls_last(),
        *map(F.asc_nulls_last, tiebreakers),
    ]
