"""Tests that approximate reports match exact results within their documented error bounds."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallywatch.catalog import REPORTS
from tallywatch.sales.estimates import frequent_products_approx
from tests.checks import run_reference_query, rows


@pytest.fixture(params=["large_sample_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_close(actual: list[tuple], exact: dict[tuple, tuple]) -> None:
    assert len(actual) == len(exact)
    for *key, count, first_estimate, second_estimate in actual:
        exact_count, *exact_distinct = exact[tuple(key)]
        assert count == exact_count
        assert [first_estimate, second_estimate] == pytest.approx(
            exact_distinct, rel=0.05, abs=2
        )


def assert_ranks_close(
    actual: list[tuple], groups: dict[tuple, list], quantiles: list[float]
) -> None:
    assert len(actual) == len(groups)
    for first_key, second_key, count, *estimates in actual:
        values = sorted(groups[first_key, second_key])
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_customers_and_orders(spark, tables):
    sales_pdf = run_reference_query("clean_sales", tables).to_pandas()
    groups = [
        *sales_pdf.groupby(["region", "category"]),
        *(((key, None), group) for key, group in sales_pdf.groupby("region")),
    ]
    exact = {
        key: (len(group), group.customer_id.nunique(), group.order_id.nunique())
        for key, group in groups
    }
    assert_counts_close(
        rows(REPORTS["distinct_customers_approx"](spark, tables)), exact
    )


def test_daily_pods(spark, tables):
    pods_pdf = run_reference_query("pod_sightings", tables).to_pandas()
    exact = {
        key: (
            len(group),
            len(group.drop_duplicates(["cluster_id", "name"])),
            group.cluster_id.nunique(),
        )
        for key, group in pods_pdf.groupby([pods_pdf.poll_ts.dt.date, "role"])
    }
    assert_counts_close(rows(REPORTS["daily_pods_approx"](spark, tables)), exact)


def test_order_value_quantiles(spark, tables):
    sales_pdf = (
        run_reference_query("clean_sales", tables)
        .to_pandas()
        .dropna(subset="total_amount")
    )
    groups = sales_pdf.groupby(["region", "category"]).total_amount.agg(list).to_dict()
    assert_ranks_close(
        rows(REPORTS["order_value_quantiles_approx"](spark, tables)),
        groups,
        [0.5, 0.9, 0.99],
    )


def test_task_duration_quantiles(spark, tables):
    app_names = dict(
        rows(run_reference_query("log_applications", tables), "app_id", "app_name")
    )
    groups = defaultdict(list)
    for task in run_reference_query("log_tasks", tables).to_pylist():
        if task["reason"] == "Success":
            day = date(1970, 1, 1) + timedelta(milliseconds=task["finish_ms"])
            groups[app_names[task["app_id"]], day].append(task["duration_ms"])
    assert_ranks_close(
        rows(REPORTS["task_duration_quantiles_approx"](spark, tables)),
        groups,
        [0.5, 0.95, 0.99],
    )


def test_frequent_products(spark, tables):
    counts = (
        run_reference_query("clean_sales", tables).to_pandas()["product"].value_counts()
    )
    estimates = dict(rows(REPORTS["frequent_products_approx"](spark, tables)))
    shares = counts / counts.sum()
    assert (
        set(shares[shares >= 0.005].index)
        <= set(estimates)
        <= set(shares[shares >= 0.004].index)
    )
    assert all(
        abs(estimate - counts[product]) <= 0.001 * counts.sum()
        for product, estimate in estimates.items()
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 2_000
    product = (
        F.when(bucket < 10, "just frequent")
        .when(bucket < 17, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    sales_df = spark.range(400_000, numPartitions=4).select(product.alias("product"))
    assert rows(frequent_products_approx(sales_df)) == [
        ("just frequent", pytest.approx(2_000, abs=400))
    ]
