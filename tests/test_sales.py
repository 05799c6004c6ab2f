from datetime import date, timedelta

import pytest

from tallywatch.sales import rankings, summaries
from tallywatch.sales.cleaning import clean_sales, cleaning_audit, with_total_amount
from tallywatch.sales.quality import (
    csv_column_types,
    csv_file_quality,
    duplicate_order_audit,
    spelling_variants,
)
from tests.builders import CSV_HEADER, order, table
from tests.checks import rows


def build_clean_sales_df(spark, *orders: dict):
    return clean_sales(table(spark, "raw_orders", list(orders)))


def build_order_csv_lines_df(spark, **files: list[str]):
    lines = [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, records in files.items()
        for line_no, line in enumerate([CSV_HEADER, *records], start=1)
    ]
    return table(spark, "order_csv_lines", lines)


def test_cleaning_drops_only_incomplete_rows_and_invalid_quantities(spark):
    valid = [
        order(),
        order(),
        order(product=" "),
        order(order_id=None, customer_id=None),
        order(unit_price=-1.0),
    ]
    invalid = [
        order(product=None),
        order(category=None, region=None),
        *(order(quantity=q) for q in (0, -1, None)),
    ]
    raw_df = table(spark, "raw_orders", valid + invalid)
    assert rows(clean_sales(raw_df), *raw_df.columns) == rows(
        table(spark, "raw_orders", valid)
    )
    assert rows(clean_sales(clean_sales(raw_df))) == rows(clean_sales(raw_df))
    assert rows(cleaning_audit(raw_df)) == [(10, 5, 5)]


def test_stats_count_null_price_rows_and_sum_null_id_rows(spark):
    sales_df = build_clean_sales_df(
        spark,
        order(quantity=3),
        order(unit_price=None),
        order(unit_price=None),
        order(order_id=None),
    )
    assert rows(summaries.region_category_stats(sales_df)) == [
        ("North", "Home", 3, 40.0, 20.0, 6)
    ]


def test_ranking_breaks_rounded_spend_ties_by_key_with_nulls_last(spark):
    spends = [
        ("b", 0.1),
        ("b", 0.2),
        ("a", 0.3),
        (None, 0.3),
        ("unpriced", None),
        ("refunded", -0.3),
    ]
    sales_df = build_clean_sales_df(
        spark,
        *(order(customer_id=customer, unit_price=price) for customer, price in spends),
    )
    top_customers_df = rankings.top_customers(summaries.customer_stats(sales_df), n=2)
    assert rows(top_customers_df, "position", "customer_id") == [(1, "a"), (2, "b")]
    _, customers, _, shares = zip(
        *rows(rankings.customer_spend_ranking(sales_df)), strict=True
    )
    assert customers == ("a", "b", None, "refunded", "unpriced")
    assert shares == pytest.approx([0.5, 1.0, 1.5, 1.0, 1.0])


def test_shares_are_null_when_total_revenue_is_zero(spark):
    sales_df = build_clean_sales_df(
        spark,
        *(
            order(customer_id=str(price), unit_price=price)
            for price in (0.1, 0.2, -0.3)
        ),
    )
    assert set(rows(summaries.revenue_rollup(sales_df), "revenue_share")) == {(None,)}
    assert set(rows(rankings.customer_spend_ranking(sales_df), "cumulative_share")) == {
        (None,)
    }


def test_rollup_counts_distinct_non_null_ids_per_level(spark):
    groups = [
        ("North", "Home"),
        ("North", "Home"),
        ("North", "Toys"),
        ("South", "Home"),
    ]
    sales_df = build_clean_sales_df(
        spark,
        *(
            order(order_id=1, customer_id="a", region=region, category=category)
            for region, category in groups
        ),
        order(order_id=2, customer_id=None, region="South", category="Home"),
        order(order_id=None, customer_id="", region="North", category="Toys"),
        order(
            order_id=None,
            customer_id=None,
            region="West",
            category="Home",
            unit_price=None,
        ),
    )
    assert rows(summaries.revenue_rollup(sales_df).drop("revenue_share")) == [
        ("category", "North", "Home", 2, 1, 1, 20.0),
        ("category", "North", "Toys", 1, 1, 2, 20.0),
        ("category", "South", "Home", 2, 2, 1, 20.0),
        ("category", "West", "Home", 0, 0, 0, None),
        ("region", "North", None, 3, 1, 2, 40.0),
        ("region", "South", None, 2, 2, 1, 20.0),
        ("region", "West", None, 0, 0, 0, None),
        ("total", None, None, 5, 2, 2, 60.0),
    ]
    assert (
        rows(summaries.revenue_rollup(build_clean_sales_df(spark, order(quantity=0))))
        == []
    )


def test_rollup_distinguishes_null_region_from_grand_total(spark):
    lines = [order(region=None), order(region=None, category=None), order()]
    rollup_df = summaries.revenue_rollup(
        with_total_amount(table(spark, "raw_orders", lines))
    )
    assert rows(
        rollup_df.where("level != 'category'"),
        "level",
        "region",
        "order_count",
        "distinct_orders",
    ) == [
        ("region", None, 2, 1),
        ("region", "North", 1, 1),
        ("total", None, 3, 1),
    ]


def test_rollup_expands_only_region_category_aggregates(spark, monkeypatch):
    monkeypatch.setattr(summaries, "checkpoint", lambda df: df)
    plan = (
        summaries.revenue_rollup(build_clean_sales_df(spark, order()))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    expand_nodes = [line for line in plan.splitlines() if "Expand [" in line]
    assert expand_nodes
    assert not any(
        column in line
        for line in expand_nodes
        for column in ("order_id#", "customer_id#")
    )


def test_monthly_revenue_uses_previous_calendar_month_and_resets_ytd(spark):
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 3, 1),
        None,
    ]
    monthly_df = summaries.monthly_revenue(
        build_clean_sales_df(spark, *(order(order_date=day) for day in days))
    )
    assert rows(
        monthly_df, "month_start", "revenue", "previous_revenue", "year_to_date"
    ) == [
        (date(2023, 12, 1), 10.0, None, 10.0),
        (date(2024, 1, 1), 20.0, 10.0, 20.0),
        (date(2024, 3, 1), 10.0, None, 30.0),
    ]


def test_revenue_trend_fits_linear_regression_on_days_with_sales(spark):
    lines = [
        order(order_date=date(2024, 1, 1) + timedelta(day), unit_price=500.0 - 7 * day)
        for day in range(0, 60, 2)
    ]
    (actual,) = rows(
        summaries.revenue_trend(build_clean_sales_df(spark, *lines)),
        "days",
        "slope_per_day",
        "projected_revenue",
    )
    assert actual == pytest.approx((30, -7.0, 500 - 7 * 88))
    assert summaries.revenue_trend(build_clean_sales_df(spark, *lines[1:])).isEmpty()


def test_duplicate_audit_treats_nulls_as_equal(spark):
    sales_df = build_clean_sales_df(
        spark, *[order(customer_id=None)] * 3, *[order(unit_price=None)] * 2, order()
    )
    assert rows(duplicate_order_audit(sales_df)) == [
        ("North", "Home", 6, 3, 20.0, 20.0)
    ]


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    sales_df = build_clean_sales_df(
        spark,
        order(),
        order(),
        order(region="NORTH "),
        order(region="South", category="home"),
    )
    expected = [
        ("category", "home", "Home", 1, 10.0),
        ("region", "NORTH ", "North", 1, 10.0),
    ]
    assert rows(spelling_variants(sales_df)) == expected


def test_single_value_widens_inferred_type_for_file_and_directory(spark):
    lines_df = build_order_csv_lines_df(
        spark, a=["1,c,p,k,2,5"], b=["2,c,p,k,2,5", "3,c,p,k,2,5.50", "4,c,p,k,2"], c=[]
    )
    price_types_df = (
        csv_column_types(lines_df)
        .where("column_name = 'unit_price'")
        .drop("column_name")
    )
    expected = [
        ("a", "integer", "double", 1, 0),
        ("b", "double", "double", 2, 1),
        ("c", "string", "double", 0, 0),
    ]
    assert rows(price_types_df) == expected


def test_csv_quality_counts_only_first_failed_check_per_record(spark):
    records = [
        "1,c,,,0,5,,",
        "1,c,p,,0,5,,",
        "1,c,p,k",
        "1,c,p,k,1.5,5,,N",
        "1,c,p,k,1,$5,,N",
        "1,c,p,k,1,5,,N",
        " ",
    ]
    report_df = csv_file_quality(build_order_csv_lines_df(spark, full=records, bare=[]))
    assert rows(report_df) == [
        ("bare", 0, 0, 0, 0, 0, 0, 0),
        ("full", 6, 1, 1, 1, 1, 2, 1),
    ]
