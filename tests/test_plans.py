"""Physical plans: built-in expressions only, pruned scans, no cartesian products."""

import re

import pytest

from salesmart import catalog
from salesmart.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

LAZY_QUERIES = [
    "fact_sales", "dim_product", "dim_time", "fact_customer_order", "dim_customer",
    "fact_sales_by_location", "dim_location", "typed_order_lines", "quarantined_lines",
    "parse_order_dates", "exact_duplicate_lines", "customer_attribute_conflicts",
    "product_attribute_conflicts", "sales_amount_mismatches", "fact_key_conflicts",
    "key_conflicts", "order_gap_audit", "extract_lateness", "sales_by_product_line",
    "product_lines", "product_line_monthly", "sales_by_product_line_month", "sales_trend",
    "product_line_trend", "top_products_per_line", "approx_line_sales_quantiles",
    "sales_by_country", "sales_by_country_month", "country_series", "sales_trend_by_country",
    "sales_by_customer_all_lines", "top_customers_by_sales", "sales_by_country_product_line",
    "sales_by_deal_size_month", "approx_distinct_customers_by_month", "sales_by_customer",
    "total_sales", "product_line_ranking", "monthly_sales", "reconcile_booked_vs_extract",
    "load_customer", "load_customer_order", "load_product", "load_time", "load_sales_fact",
    "load_location", "load_sales_by_location", "warehouse_rejects", "customer_account_changes",
    "product_catalog_changes", "monthly_sales_growth", "customer_recency",
    "price_vs_msrp_by_product_line",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    plan = _plan(getattr(catalog, name)(spark, small_dir))
    for node in PYTHON_NODES:
        assert node not in plan, (name, node)
    assert "CartesianProduct" not in plan, name
    assert "BroadcastNestedLoopJoin" not in plan or name == "sales_trend", name


def test_dimension_scan_reads_only_its_columns(spark, small_dir):
    plan = _plan(catalog.dim_product(spark, small_dir))
    assert "ReadSchema: struct<LINE_POS:bigint,PRODUCTCODE:string,PRODUCTLINE:string,MSRP:decimal(10,2)>" in plan
    assert "IsNotNull(PRODUCTCODE)" in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(catalog.sales_amount_mismatches(spark, small_dir))
    for column in ("QUANTITYORDERED", "PRICEEACH", "SALES"):
        assert f"IsNotNull({column})" in plan


def test_distinct_lines_are_dealt_out_before_they_are_compared(spark, small_dir):
    plan = _plan(catalog.price_vs_msrp_by_product_line(spark, small_dir))
    assert "HashAggregate" not in plan.split("Exchange hashpartitioning")[-1]


def test_subtotals_do_not_repeat_orders_and_customers_for_each_level(spark, small_dir):
    plan = _plan(catalog.sales_subtotals(spark, small_dir))
    repeated = [line for line in plan.splitlines() if "Expand" in line]
    assert repeated
    assert not [line for line in repeated if "ORDERNUMBER" in line or "CUSTOMERNAME" in line]


@pytest.mark.parametrize("name", [
    "load_customer_order",
    "load_sales_fact",
    "daily_refresh",
    "load_warehouse",
    "monthly_sales_after_load",
    "warehouse_next_load",
    "warehouse_rejects",
    "segments_after_load",
])
def test_loads_do_not_broadcast_customers_or_orders(spark, small_dir, monkeypatch, name):
    plans, write_once = [], jobs.write_once

    def watched(spark, df, *args):
        plans.append(_plan(df))
        return write_once(spark, df, *args)

    monkeypatch.setattr(jobs, "write_once", watched)
    getattr(catalog, name)(spark, small_dir)
    joins = [join for plan in plans for join in re.findall(r"\w+Join \[(?:CUSTOMERNAME|ORDERNUMBER)#.*", plan)]
    assert joins
    assert not [join for join in joins if join.startswith("Broadcast")]


def test_described_sales_broadcast_only_the_catalogue(spark, small_dir):
    plan = _plan(catalog.warehouse_next_load(spark, small_dir))
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", plan) == ["product_code"]
