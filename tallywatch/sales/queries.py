"""Entry points for running the sales reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sales import (
    behaviour,
    category_repair,
    cleaning,
    estimates,
    quality,
    rankings,
    segments,
    summaries,
)
from tallywatch.sources.tables import read_raw


def _read_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_raw(spark, sf_dir, "raw_orders")


def drop_incomplete_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order lines with a non-null product, category and region."""
    return cleaning.drop_incomplete(_read_orders(spark, sf_dir))


def filter_positive_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order lines with a positive quantity."""
    return cleaning.keep_positive(_read_orders(spark, sf_dir))


def with_total_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add ``total_amount`` to every order line, including returns and incomplete lines."""
    return cleaning.with_total_amount(_read_orders(spark, sf_dir))


def clean_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep complete order lines with a positive quantity and add ``total_amount``."""
    return cleaning.clean_sales(_read_orders(spark, sf_dir))


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count raw, clean and removed order lines."""
    return cleaning.cleaning_audit(_read_orders(spark, sf_dir))


def region_category_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate order count, revenue, average line amount and quantity by region and category."""
    return summaries.region_category_stats(clean_sales(spark, sf_dir))


def region_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate order count, revenue and average line amount by region and category."""
    return summaries.region_stats(clean_sales(spark, sf_dir))


def customer_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate order count, spend and distinct category count by customer."""
    return summaries.customer_stats(clean_sales(spark, sf_dir))


def revenue_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up revenue, orders and customers with regional subtotals and a grand total."""
    return summaries.revenue_rollup(clean_sales(spark, sf_dir))


def monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly revenue per region, with previous-month and year-to-date totals."""
    return summaries.monthly_revenue(clean_sales(spark, sf_dir))


def revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear trend to daily revenue per region and category, and project it 30 days ahead."""
    return summaries.revenue_trend(clean_sales(spark, sf_dir))


def top_region_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 region and category pairs by revenue."""
    return rankings.top_region_categories(region_category_stats(spark, sf_dir))


def top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 customers by spend."""
    return rankings.top_customers(customer_stats(spark, sf_dir))


def top_products_per_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 products by revenue in each region."""
    return rankings.top_products_per_region(clean_sales(spark, sf_dir))


def customer_spend_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all customers by spend, with the cumulative share of revenue."""
    return rankings.customer_spend_ranking(clean_sales(spark, sf_dir))


def csv_scan_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each order file's inferred column types with those inferred across all files."""
    return quality.csv_column_types(read_raw(spark, sf_dir, "order_csv_lines"))


def csv_file_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records that cleaning removes from each order file, by reason."""
    return quality.csv_file_quality(read_raw(spark, sf_dir, "order_csv_lines"))


def repeated_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the excess revenue from duplicate order lines."""
    return quality.duplicate_order_audit(clean_sales(spark, sf_dir))


def distinct_customers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts by region and category."""
    return estimates.distinct_customers_approx(clean_sales(spark, sf_dir))


def order_value_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of line amounts by region and category."""
    return estimates.order_value_quantiles_approx(clean_sales(spark, sf_dir))


def frequent_products_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which products appear in at least 0.5% of clean order lines."""
    return estimates.frequent_products_approx(clean_sales(spark, sf_dir))


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster paying customers into five segments with k-means."""
    return segments.customer_segments(customer_stats(spark, sf_dir))


def category_repair_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each product's category from its name."""
    return category_repair.category_repair_model(_read_orders(spark, sf_dir))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spelling variants of region and category names, with the revenue attributed to each."""
    return quality.spelling_variants(clean_sales(spark, sf_dir))


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return behaviour.customer_cohort_retention(clean_sales(spark, sf_dir))


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product pairs that co-occur in multiple orders, with confidence and lift."""
    return behaviour.find_frequent_product_pairs(clean_sales(spark, sf_dir))
