"""Named queries over a folder of tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``order_lines.parquet`` and the warehouse tables
(``customer_accounts``, ``order_headers``, ``product_catalog``,
``loaded_dates``, ``booked_sales``). Each function builds the query's plan
from the tables and returns a lazy DataFrame; the jobs that write tables
(refreshes, loads, streams) write into a fresh folder under the session's
shared work folder and return what they wrote. The command line
(``python -m salesmart``) runs any of them by name.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import (audits, behaviour, csv_trends, customers, jobs, order_lines, prices, reports,
                             segments, star, validation)
from salesmart.plans import warehouse as wh
from salesmart.plans import warehouse_reports as whr
from salesmart.session import new_run_dir
from salesmart.sources.tables import read_order_lines, read_warehouse, stored


# The warehouse was last loaded with orders before this day.
LAST_LOAD_BEFORE = datetime.date(2019, 7, 1)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_lines(spark, data_dir)


def _targets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_warehouse(spark, data_dir, name)
            for name in ("customer_accounts", "order_headers", "product_catalog",
                         "loaded_dates", "booked_sales")}


# ------------------------------------------------------------- star tables

def fact_sales(spark, data_dir):
    return star.fact_sales(_lines(spark, data_dir))


def dim_product(spark, data_dir):
    return star.dim_product(_lines(spark, data_dir))


def dim_time(spark, data_dir):
    return star.dim_time(_lines(spark, data_dir))


def fact_customer_order(spark, data_dir):
    return star.fact_customer_order(_lines(spark, data_dir))


def dim_customer(spark, data_dir):
    return star.dim_customer(_lines(spark, data_dir))


def fact_sales_by_location(spark, data_dir):
    return star.fact_sales_by_location(_lines(spark, data_dir))


def dim_location(spark, data_dir):
    return star.dim_location(_lines(spark, data_dir))


def dim_time_loc(spark, data_dir):
    return star.dim_time_loc(_lines(spark, data_dir))


# ---------------------------------------------------------- validation

def typed_order_lines(spark, data_dir):
    return jobs.store_typed_lines(spark, _lines(spark, data_dir),
                                  new_run_dir(spark, "typed_order_lines"))


def quarantined_lines(spark, data_dir):
    return validation.quarantined_lines(_lines(spark, data_dir))


def parse_order_dates(spark, data_dir):
    return validation.parse_order_dates(_lines(spark, data_dir))


# ------------------------------------------------------------- audits

def exact_duplicate_lines(spark, data_dir):
    return audits.exact_duplicate_lines(_lines(spark, data_dir))


def customer_attribute_conflicts(spark, data_dir):
    return audits.customer_attribute_conflicts(_lines(spark, data_dir))


def product_attribute_conflicts(spark, data_dir):
    return audits.product_attribute_conflicts(_lines(spark, data_dir))


def sales_amount_mismatches(spark, data_dir):
    return audits.sales_amount_mismatches(_lines(spark, data_dir))


def fact_key_conflicts(spark, data_dir):
    return audits.fact_key_conflicts(star.fact_sales(_lines(spark, data_dir)))


def key_conflicts(spark, data_dir):
    return audits.key_conflicts(_lines(spark, data_dir))


def order_gap_audit(spark, data_dir):
    return audits.order_gap_audit(_lines(spark, data_dir))


def extract_lateness(spark, data_dir, days=30):
    return audits.extract_lateness(_lines(spark, data_dir), days)


# ------------------------------------------------------ star reports

def _sales_star(spark, data_dir):
    lines = _lines(spark, data_dir)
    return star.fact_sales(lines), star.dim_product(lines)


def _location_star(spark, data_dir):
    lines = _lines(spark, data_dir)
    return star.fact_sales_by_location(lines), star.dim_location(lines)


def sales_by_product_line(spark, data_dir):
    return reports.sales_by_product_line(*_sales_star(spark, data_dir))


def product_lines(spark, data_dir):
    return reports.product_lines(star.dim_product(_lines(spark, data_dir)))


def product_line_monthly(spark, data_dir, line=None):
    return reports.product_line_monthly(*_sales_star(spark, data_dir), line=line)


def sales_by_product_line_month(spark, data_dir):
    return reports.sales_by_product_line_month(*_sales_star(spark, data_dir))


def sales_trend(spark, data_dir):
    return reports.sales_trend(star.fact_sales(_lines(spark, data_dir)))


def product_line_trend(spark, data_dir, line=None):
    return reports.product_line_trend(*_sales_star(spark, data_dir), line=line)


def top_products_per_line(spark, data_dir, k=5):
    return reports.top_products_per_line(*_sales_star(spark, data_dir), k=k)


def approx_line_sales_quantiles(spark, data_dir):
    return reports.approx_line_sales_quantiles(*_sales_star(spark, data_dir))


def sales_by_country(spark, data_dir):
    return reports.sales_by_country(*_location_star(spark, data_dir))


def sales_by_country_month(spark, data_dir):
    return reports.sales_by_country_month(*_location_star(spark, data_dir))


def country_series(spark, data_dir):
    return reports.country_series(*_location_star(spark, data_dir))


def sales_trend_by_country(spark, data_dir):
    return reports.sales_trend_by_country(*_location_star(spark, data_dir))


def sales_by_customer_all_lines(spark, data_dir):
    return reports.sales_by_customer_all_lines(star.fact_customer_order(_lines(spark, data_dir)))


def top_customers_by_sales(spark, data_dir, k=10):
    return reports.top_customers_by_sales(star.fact_customer_order(_lines(spark, data_dir)), k=k)


def sales_by_country_product_line(spark, data_dir):
    return reports.sales_by_country_product_line(validation.typed_order_lines(_lines(spark, data_dir)))


def sales_by_deal_size_month(spark, data_dir):
    return reports.sales_by_deal_size_month(validation.typed_order_lines(_lines(spark, data_dir)))


def approx_distinct_customers_by_month(spark, data_dir):
    return reports.approx_distinct_customers_by_month(
        validation.typed_order_lines(_lines(spark, data_dir)))


def monthly_sales_growth(spark, data_dir):
    return reports.monthly_sales_growth(*_sales_star(spark, data_dir))


def customer_recency(spark, data_dir):
    return reports.customer_recency(validation.typed_order_lines(_lines(spark, data_dir)))


def price_vs_msrp_by_product_line(spark, data_dir):
    return reports.price_vs_msrp_by_product_line(validation.typed_order_lines(_lines(spark, data_dir)))


# -------------------------------------------------- warehouse reports

def sales_by_customer(spark, data_dir):
    return whr.sales_by_customer(read_warehouse(spark, data_dir, "order_headers"))


def total_sales(spark, data_dir):
    return whr.total_sales(read_warehouse(spark, data_dir, "booked_sales"))


def product_line_ranking(spark, data_dir):
    return whr.product_line_ranking(read_warehouse(spark, data_dir, "booked_sales"),
                                    read_warehouse(spark, data_dir, "product_catalog"))


def monthly_sales(spark, data_dir):
    return whr.monthly_sales(read_warehouse(spark, data_dir, "booked_sales"),
                             read_warehouse(spark, data_dir, "loaded_dates"))


def reconcile_booked_vs_extract(spark, data_dir):
    return whr.reconcile_booked_vs_extract(read_warehouse(spark, data_dir, "booked_sales"),
                                           star.fact_sales(_lines(spark, data_dir)), LAST_LOAD_BEFORE)


# ------------------------------------------- customers and orders over time

def _all_lines(spark, data_dir):
    """The extract with the later ones."""
    return _lines(spark, data_dir).unionByName(read_order_lines(spark, data_dir, "order_lines_later"))


def customer_history(spark, data_dir):
    return customers.customer_history(_all_lines(spark, data_dir))


def customer_retention(spark, data_dir):
    return customers.customer_retention(star.fact_sales_by_location(_lines(spark, data_dir)))


def customer_name_merge(spark, data_dir):
    return jobs.merge_customer_names(spark, _lines(spark, data_dir), new_run_dir(spark, "customer_names"))


def corrected_monthly_revenue(spark, data_dir):
    return order_lines.corrected_monthly_revenue(validation.typed_order_lines(_all_lines(spark, data_dir)))


def products_bought_together(spark, data_dir):
    return order_lines.products_bought_together(_lines(spark, data_dir))


def product_line_forecast(spark, data_dir, line=None, months=12):
    lines = _lines(spark, data_dir)
    return reports.product_line_forecast(star.fact_sales(lines), star.dim_product(lines), line, months)


def customer_name_suspects(spark, data_dir, limit=2):
    return customers.name_suspects(_lines(spark, data_dir),
                                   read_warehouse(spark, data_dir, "customer_accounts"), limit)


def customer_buying_spells(spark, data_dir, pause=30):
    lines = _lines(spark, data_dir)
    return behaviour.buying_spells(validation.typed_order_lines(lines), customers.spelling_map(lines), pause)


def product_line_paths(spark, data_dir, percent=20):
    lines = _lines(spark, data_dir)
    return behaviour.product_line_paths(validation.typed_order_lines(lines), star.dim_product(lines), percent)


def frequent_product_sets(spark, data_dir, percent=1):
    return order_lines.frequent_product_sets(_lines(spark, data_dir), percent)


def unusual_order_lines(spark, data_dir, factor=5):
    return order_lines.unusual_order_lines(star.fact_sales(_lines(spark, data_dir)), factor)


def list_price_in_force(spark, data_dir):
    lines = _all_lines(spark, data_dir)
    history = stored(prices.list_price_history(lines), "list_prices")
    return prices.sales_at_list_price(validation.typed_order_lines(lines), history)


def product_line_seasonal_forecast(spark, data_dir, months=12):
    lines = _lines(spark, data_dir)
    return reports.product_line_seasonal_forecast(star.fact_sales(lines), star.dim_product(lines), months)


def sales_subtotals(spark, data_dir):
    return reports.sales_subtotals(validation.typed_order_lines(_lines(spark, data_dir)))


# ------------------------------------------------------------ segments

def customer_segments(spark, data_dir):
    return segments.customer_segments(read_warehouse(spark, data_dir, "order_headers"))


def segment_counts(spark, data_dir):
    return segments.segment_counts(customer_segments(spark, data_dir))


def customers_in_segment(spark, data_dir, chosen="All"):
    return segments.customers_in_segment(customer_segments(spark, data_dir), chosen)


def segment_sales_summary(spark, data_dir):
    return segments.segment_sales_summary(customer_segments(spark, data_dir))


def customer_segments_all_lines(spark, data_dir):
    return segments.customer_segments_all_lines(star.fact_customer_order(_lines(spark, data_dir)))


# ---------------------------------------------------------- warehouse loads

def _load(spark, data_dir, name):
    return jobs.load_one(spark, data_dir, new_run_dir(spark, f"load_{name}"), name)


def load_customer(spark, data_dir):
    return _load(spark, data_dir, "customer")


def load_customer_order(spark, data_dir):
    return _load(spark, data_dir, "customer_order")


def load_product(spark, data_dir):
    return _load(spark, data_dir, "product")


def load_time(spark, data_dir):
    return _load(spark, data_dir, "time")


def load_sales_fact(spark, data_dir):
    return _load(spark, data_dir, "sales_fact")


def load_location(spark, data_dir):
    return _load(spark, data_dir, "location")


def load_sales_by_location(spark, data_dir):
    return _load(spark, data_dir, "sales_by_location")


def warehouse_rejects(spark, data_dir):
    return jobs.store_rejects(spark, data_dir, new_run_dir(spark, "warehouse_rejects"))


def customer_account_changes(spark, data_dir):
    return jobs.dimension_changes(
        wh.customer_batch(star.dim_customer(_lines(spark, data_dir))),
        read_warehouse(spark, data_dir, "customer_accounts"), "customer_name")


def product_catalog_changes(spark, data_dir):
    return jobs.dimension_changes(
        wh.product_batch(star.dim_product(_lines(spark, data_dir))),
        read_warehouse(spark, data_dir, "product_catalog"), "product_code")


# --------------------------------------------------------- writing jobs

def load_warehouse(spark, data_dir):
    out = new_run_dir(spark, "load_warehouse")
    return jobs.load_warehouse(spark, wh.build_stars(_lines(spark, data_dir)),
                               _targets(spark, data_dir), out)


def sales_star_refresh(spark, data_dir):
    return jobs.publish_star(spark, _lines(spark, data_dir), star.SALES_STAR,
                             new_run_dir(spark, "sales_star"))


def customer_order_star_refresh(spark, data_dir):
    return jobs.publish_star(spark, _lines(spark, data_dir), star.CUSTOMER_ORDER_STAR,
                             new_run_dir(spark, "customer_order_star"))


def location_star_refresh(spark, data_dir):
    return jobs.publish_star(spark, _lines(spark, data_dir), star.LOCATION_STAR,
                             new_run_dir(spark, "location_star"))


def daily_refresh(spark, data_dir):
    return jobs.daily_refresh(spark, data_dir, new_run_dir(spark, "daily_refresh"))


def csv_export_roundtrip(spark, data_dir):
    return jobs.csv_roundtrip(star.dim_customer(_lines(spark, data_dir)),
                              new_run_dir(spark, "csv_export"))


def sales_trend_from_csv_exports(spark, data_dir):
    paths = csv_trends.export_sales_star_csv(_lines(spark, data_dir),
                                             new_run_dir(spark, "sales_star_csv"))
    return csv_trends.sales_trend_from_csv(spark, paths["fact_sales"], paths["dim_time"])


def product_line_trend_from_csv_exports(spark, data_dir):
    paths = csv_trends.export_sales_star_csv(_lines(spark, data_dir),
                                             new_run_dir(spark, "sales_star_csv"))
    return csv_trends.product_line_trend_from_csv(spark, paths["fact_sales"],
                                                  paths["dim_product"], paths["dim_time"])


def segments_after_load(spark, data_dir):
    return jobs.segments_after_load(spark, data_dir, new_run_dir(spark, "segments_after_load"))


def monthly_sales_after_load(spark, data_dir):
    return jobs.monthly_sales_after_load(spark, data_dir,
                                         new_run_dir(spark, "monthly_sales_after_load"))


def daily_sales_fact_upsert(spark, data_dir):
    return jobs.daily_sales_fact_upsert(spark, data_dir, new_run_dir(spark, "daily_upsert"))


def warehouse_next_load(spark, data_dir):
    return jobs.warehouse_next_load(spark, data_dir, new_run_dir(spark, "warehouse"))
