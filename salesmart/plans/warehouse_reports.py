"""Reports on the warehouse tables: stored order amounts and booked sales.

Booked sales are summed per dimension key (product code, order date) before
they meet the dimension, so the join sees one row per key on each side.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import total, total_or_zero
from salesmart.plans.star import FACT_SALES_SQL


def customer_totals(orders: DataFrame) -> DataFrame:
    """Total stored order amount per customer, unordered."""
    return orders.groupBy("customer_name").agg(total("sales").alias("total_sales"))


def sales_by_customer(orders: DataFrame) -> DataFrame:
    """Total stored order amount per customer, by name.

    The order load keeps one line's amount per order, so this is not the sum
    of all lines; see ``sales_by_customer_all_lines`` for that.
    """
    return customer_totals(orders).orderBy("customer_name")


def total_sales(booked: DataFrame) -> DataFrame:
    """Grand total of booked sales, 0 for an empty table."""
    return booked.agg(total_or_zero("sales").alias("total_sales"))


def product_line_ranking(booked: DataFrame, products: DataFrame) -> DataFrame:
    """Booked sales per product line, largest first, ties by line.

    A sale whose product code has no catalog row is left out.
    """
    per_code = booked.groupBy("product_code").agg(F.sum("sales").alias("s"))
    return (per_code.join(products.select("product_code", "product_line"), "product_code")
            .groupBy("product_line").agg(total("s").alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), F.col("product_line")))


def monthly_sales(booked: DataFrame, calendar: DataFrame) -> DataFrame:
    """Booked sales per calendar (year, month); sales whose date is not in the
    calendar are left out."""
    per_day = booked.groupBy("order_date").agg(F.sum("sales").alias("s"))
    return (per_day.join(calendar.select("order_date", "year", "month"), "order_date")
            .groupBy("year", "month").agg(total("s").alias("total_sales"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "total_sales")
            .orderBy("year", "month"))


def described_sales(booked: DataFrame, orders: DataFrame, products: DataFrame,
                    locations: DataFrame) -> DataFrame:
    """Every booked sale with its order's customer, its product line and that customer's country.

    A name, line or country is null where no row matches. Orders and customers grow
    with the business, so they are never broadcast.
    """
    placed = (orders.select("order_number", "customer_name")
              .join(locations.select("customer_name", "country").hint("merge"), "customer_name", "left"))
    return (booked.join(placed.hint("merge"), "order_number", "left")
            .join(products.select("product_code", "product_line"), "product_code", "left")
            .select(*booked.columns, "customer_name", "product_line", "country"))


def reconcile_booked_vs_extract(booked: DataFrame, fact_sales: DataFrame,
                                before: datetime.date) -> DataFrame:
    """Monthly booked sales against the monthly revenue of the current extract.

    Months are those of order dates before ``before`` that are present on
    either side. Each side is 0 where it has no rows; ``difference`` is extract
    minus booked.
    """
    cutoff = F.lit(before).cast("date")
    b = (booked.where(F.col("order_date") < cutoff)
         .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
         .agg(F.sum("sales").alias("booked")))
    e = (fact_sales.where(F.col("ORDERDATE").isNotNull() & F.col("SALES").isNotNull()
                          & (F.col("ORDERDATE") < cutoff))
         .groupBy(F.year("ORDERDATE").alias("year"), F.month("ORDERDATE").alias("month"))
         .agg(F.sum("SALES").alias("extract")))
    booked_total = F.coalesce(F.col("booked"), F.lit(0)).cast("decimal(25,2)")
    extract_total = F.coalesce(F.col("extract"), F.lit(0)).cast("decimal(25,2)")
    return (b.join(e, ["year", "month"], "full")
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    booked_total.alias("booked"), extract_total.alias("extract"),
                    (extract_total - booked_total).cast("decimal(26,2)").alias("difference"))
            .orderBy("year", "month"))


SALES_BY_CUSTOMER_SQL = """
SELECT customer_name, CAST(sum(sales) AS DECIMAL(25,2)) AS total_sales
FROM order_headers GROUP BY 1 ORDER BY 1
"""

TOTAL_SALES_SQL = "SELECT CAST(coalesce(sum(sales), 0) AS DECIMAL(25,2)) AS total_sales FROM booked_sales"

PRODUCT_LINE_RANKING_SQL = """
SELECT p.product_line, CAST(sum(b.sales) AS DECIMAL(25,2)) AS total_sales
FROM booked_sales b JOIN product_catalog p ON b.product_code = p.product_code
GROUP BY 1 ORDER BY 2 DESC, 1
"""

MONTHLY_SALES_SQL = """
SELECT t.year, t.month, CAST(sum(b.sales) AS DECIMAL(25,2)) AS total_sales
FROM booked_sales b JOIN loaded_dates t ON b.order_date = t.order_date
GROUP BY 1, 2 ORDER BY 1, 2
"""


# The last load covered orders before July 2019.
RECONCILE_BOOKED_VS_EXTRACT_SQL = f"""
WITH f AS ({FACT_SALES_SQL}),
b AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             sum(sales) AS s FROM booked_sales WHERE order_date < DATE '2019-07-01' GROUP BY 1, 2),
e AS (SELECT CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(month(ORDERDATE) AS INTEGER) AS month,
             sum(SALES) AS s FROM f
      WHERE ORDERDATE IS NOT NULL AND SALES IS NOT NULL AND ORDERDATE < DATE '2019-07-01' GROUP BY 1, 2)
SELECT year, month, CAST(coalesce(b.s, 0) AS DECIMAL(25,2)) AS booked,
       CAST(coalesce(e.s, 0) AS DECIMAL(25,2)) AS extract,
       CAST(coalesce(e.s, 0) - coalesce(b.s, 0) AS DECIMAL(26,2)) AS difference
FROM b FULL JOIN e USING (year, month) ORDER BY 1, 2
"""
