"""Data-quality reports on the extract.

They explain the numbers the star jobs produce: which rows repeat, which
customers or products carry conflicting attributes (the first row decides the
dimension), which lines disagree on revenue, which orders name two customers
and how late extracts arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date
from salesmart.plans import star
from salesmart.plans.star import PARSED_DATE_SQL
from salesmart.schemas import BUSINESS_COLUMNS


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every business column.

    The rows are hash-partitioned once on the business columns; that
    partitioning already places each (group, extract day) and each group in
    one partition, so both aggregates below (rows collapsed per extract day,
    then per group) run without a further shuffle, and no group's rows are
    gathered in a list. Whole rows are nearly all distinct, so combining
    them before the shuffle would save nothing.
    """
    per_day = (lines.repartition(*BUSINESS_COLUMNS)
               .groupBy(*BUSINESS_COLUMNS, "EXTRACT_DATE")
               .agg(F.count(F.lit(1)).alias("n"), F.min("LINE_POS").alias("p")))
    groups = (per_day.groupBy(*BUSINESS_COLUMNS)
              .agg(F.min("p").alias("first_pos"), F.sum("n").alias("copies"),
                   F.count(F.lit(1)).alias("extracts"),
                   F.min("EXTRACT_DATE").alias("first_extract"),
                   F.max("EXTRACT_DATE").alias("last_extract")))
    return (groups.where(F.col("copies") >= 2)
            .select("first_pos", F.col("copies").cast("bigint"), "extracts",
                    "first_extract", "last_extract")
            .orderBy("first_pos"))


def _conflicts(lines: DataFrame, key: str, attributes: dict[str, str]) -> DataFrame:
    counts = [F.countDistinct(F.col(src)).alias(name) for name, src in attributes.items()]
    any_conflict = F.lit(False)
    for name in attributes:
        any_conflict = any_conflict | (F.col(name) > 1)
    return (lines.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("rows"), *counts)
            .where(any_conflict)
            .orderBy(key))


def customer_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Customers whose contact, phone or address differ between rows."""
    return _conflicts(lines, "CUSTOMERNAME", {
        "first_names": "CONTACTFIRSTNAME", "last_names": "CONTACTLASTNAME",
        "phones": "PHONE", "addresses": "ADDRESSLINE1", "cities": "CITY",
        "countries": "COUNTRY"})


def product_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Product codes whose product line or MSRP differ between rows."""
    return _conflicts(lines, "PRODUCTCODE", {"product_lines": "PRODUCTLINE", "msrps": "MSRP"})


def sales_amount_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose supplied SALES differs from quantity times unit price."""
    derived = (F.col("QUANTITYORDERED") * F.col("PRICEEACH"))
    return (lines.where(F.col("QUANTITYORDERED").isNotNull() & F.col("PRICEEACH").isNotNull()
                        & F.col("SALES").isNotNull())
            .where(F.col("SALES") != derived)
            .select("LINE_POS", "SALES", derived.cast("decimal(15,2)").alias("derived"),
                    (F.col("SALES") - derived).cast("decimal(16,2)").alias("difference"))
            .orderBy("LINE_POS"))


def fact_key_conflicts(fact_sales: DataFrame) -> DataFrame:
    """Sales-fact keys held by two or more distinct fact rows; the load keeps the last."""
    key = ["ORDERNUMBER", "PRODUCTCODE", "ORDERDATE"]
    has_key = F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull() & F.col(key[2]).isNotNull()
    return (fact_sales.where(has_key).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("rows"), F.max("LINE_POS").alias("last_pos"))
            .where(F.col("rows") >= 2)
            .orderBy(*key))


def key_conflicts(lines: DataFrame) -> DataFrame:
    """Orders that name two or more distinct customers, with the names sorted.

    Pairs are de-duplicated first, so each order's list holds its distinct
    names only.
    """
    pairs = (lines.where(F.col("ORDERNUMBER").isNotNull() & F.col("CUSTOMERNAME").isNotNull())
             .select("ORDERNUMBER", "CUSTOMERNAME").distinct())
    return (pairs.groupBy("ORDERNUMBER")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.array_sort(F.collect_list("CUSTOMERNAME")).alias("customer_names"))
            .where(F.col("customers") >= 2)
            .orderBy("ORDERNUMBER"))


def order_gap_audit(lines: DataFrame) -> DataFrame:
    """Supplied days-since-last-order against the gap between consecutive orders.

    An order is a (customer, order number) pair dated by its earliest line.
    Orders sharing a date are 0 days apart, so only the first order of each
    customer-day needs the previous day: the window runs over one row per
    customer and day, which the calendar bounds, rather than over all of a
    customer's orders, so a customer with a large share of the orders is
    never ranked in one task.
    """
    dated = (lines.select("LINE_POS", "ORDERNUMBER", "CUSTOMERNAME", "DAYS_SINCE_LASTORDER",
                          parse_order_date("ORDERDATE").alias("d"))
             .where(F.col("ORDERNUMBER").isNotNull() & F.col("CUSTOMERNAME").isNotNull()
                    & F.col("d").isNotNull()))
    orders = (dated.groupBy("CUSTOMERNAME", "ORDERNUMBER")
              .agg(F.min("d").alias("order_date"),
                   F.min_by("DAYS_SINCE_LASTORDER", "LINE_POS").alias("supplied")))
    days = orders.groupBy("CUSTOMERNAME", "order_date").agg(F.min("ORDERNUMBER").alias("_first"))
    w = Window.partitionBy("CUSTOMERNAME").orderBy("order_date")
    days = days.withColumn("_prev", F.lag("order_date").over(w))
    computed = F.when((F.col("ORDERNUMBER") == F.col("_first")) & F.col("_prev").isNotNull(),
                      F.datediff("order_date", "_prev")).otherwise(F.lit(0))
    return (orders.join(days, ["CUSTOMERNAME", "order_date"])
            .select("CUSTOMERNAME", "ORDERNUMBER", "order_date", "supplied",
                    computed.cast("int").alias("computed"))
            .withColumn("agrees", F.col("supplied") == F.col("computed"))
            .orderBy("CUSTOMERNAME", "order_date", "ORDERNUMBER"))


def extract_lateness(lines: DataFrame, days: int = 30) -> DataFrame:
    """Per extract day: lines sent, lines with a parseable date, lines for orders
    more than ``days`` days older than the extract, and the greatest lag."""
    lag = F.datediff("EXTRACT_DATE", "d")
    return (lines.select("EXTRACT_DATE", parse_order_date("ORDERDATE").alias("d"))
            .groupBy("EXTRACT_DATE")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("d").alias("dated"),
                 F.count(F.when(lag > days, F.lit(1))).alias("late"),
                 F.max(lag).cast("int").alias("max_lag"))
            .orderBy("EXTRACT_DATE"))


_BUSINESS = ", ".join(BUSINESS_COLUMNS)

EXACT_DUPLICATE_LINES_SQL = f"""
SELECT min(LINE_POS) AS first_pos, count(*) AS copies, count(DISTINCT EXTRACT_DATE) AS extracts,
       min(EXTRACT_DATE) AS first_extract, max(EXTRACT_DATE) AS last_extract
FROM order_lines GROUP BY {_BUSINESS} HAVING count(*) >= 2 ORDER BY 1
"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT CUSTOMERNAME, count(*) AS rows, count(DISTINCT CONTACTFIRSTNAME) AS first_names,
       count(DISTINCT CONTACTLASTNAME) AS last_names, count(DISTINCT PHONE) AS phones,
       count(DISTINCT ADDRESSLINE1) AS addresses, count(DISTINCT CITY) AS cities,
       count(DISTINCT COUNTRY) AS countries
FROM order_lines WHERE CUSTOMERNAME IS NOT NULL GROUP BY 1
HAVING greatest(first_names, last_names, phones, addresses, cities, countries) > 1 ORDER BY 1
"""

PRODUCT_ATTRIBUTE_CONFLICTS_SQL = """
SELECT PRODUCTCODE, count(*) AS rows, count(DISTINCT PRODUCTLINE) AS product_lines,
       count(DISTINCT MSRP) AS msrps
FROM order_lines WHERE PRODUCTCODE IS NOT NULL GROUP BY 1
HAVING product_lines > 1 OR msrps > 1 ORDER BY 1
"""

SALES_AMOUNT_MISMATCHES_SQL = """
SELECT LINE_POS, SALES, CAST(QUANTITYORDERED * PRICEEACH AS DECIMAL(15,2)) AS derived,
       CAST(SALES - QUANTITYORDERED * PRICEEACH AS DECIMAL(16,2)) AS difference
FROM order_lines
WHERE QUANTITYORDERED IS NOT NULL AND PRICEEACH IS NOT NULL AND SALES IS NOT NULL
  AND SALES <> QUANTITYORDERED * PRICEEACH ORDER BY 1
"""

FACT_KEY_CONFLICTS_SQL = f"""
WITH fact_sales AS ({star.FACT_SALES_SQL})
SELECT ORDERNUMBER, PRODUCTCODE, ORDERDATE, count(*) AS rows, max(LINE_POS) AS last_pos
FROM fact_sales WHERE ORDERNUMBER IS NOT NULL AND PRODUCTCODE IS NOT NULL AND ORDERDATE IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2 ORDER BY 1, 2, 3
"""

KEY_CONFLICTS_SQL = """
SELECT ORDERNUMBER, count(DISTINCT CUSTOMERNAME) AS customers,
       list_sort(list(DISTINCT CUSTOMERNAME)) AS customer_names
FROM order_lines WHERE ORDERNUMBER IS NOT NULL AND CUSTOMERNAME IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CUSTOMERNAME) >= 2 ORDER BY 1
"""

ORDER_GAP_AUDIT_SQL = f"""
WITH dated AS (SELECT LINE_POS, ORDERNUMBER, CUSTOMERNAME, DAYS_SINCE_LASTORDER, {PARSED_DATE_SQL} AS d
               FROM order_lines),
orders AS (SELECT CUSTOMERNAME, ORDERNUMBER, min(d) AS order_date,
                  min(LINE_POS) AS first_pos
           FROM dated WHERE ORDERNUMBER IS NOT NULL AND CUSTOMERNAME IS NOT NULL AND d IS NOT NULL
           GROUP BY 1, 2),
firsts AS (SELECT o.CUSTOMERNAME, o.ORDERNUMBER, o.order_date, d.DAYS_SINCE_LASTORDER AS supplied
           FROM orders o JOIN dated d ON d.LINE_POS = o.first_pos)
SELECT CUSTOMERNAME, ORDERNUMBER, order_date, supplied,
       CAST(coalesce(order_date - lag(order_date) OVER (PARTITION BY CUSTOMERNAME
                                                         ORDER BY order_date, ORDERNUMBER), 0) AS INTEGER) AS computed,
       supplied = computed AS agrees
FROM firsts ORDER BY 1, 3, 2
"""

EXTRACT_LATENESS_SQL = f"""
SELECT EXTRACT_DATE, count(*) AS lines, count(d) AS dated,
       count(*) FILTER (WHERE EXTRACT_DATE - d > 30) AS late,
       CAST(max(EXTRACT_DATE - d) AS INTEGER) AS max_lag
FROM (SELECT EXTRACT_DATE, {PARSED_DATE_SQL} AS d FROM order_lines) GROUP BY 1 ORDER BY 1
"""
