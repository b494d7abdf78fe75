"""Customer value segments: k-means (k = 3) on each customer's total.

The totals are one row per customer; each k-means round is one distributed
aggregate over them (see ``salesmart.operators.kmeans``). Segments are named
Low, Medium and High Value in ascending order of their final centroid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.kmeans import segment
from salesmart.plans.reports import all_lines_totals
from salesmart.plans.star import FACT_CUSTOMER_ORDER_SQL
from salesmart.plans.warehouse import LOAD_CUSTOMER_ORDER_SQL
from salesmart.plans.warehouse_reports import customer_totals

# The segment names, for the clusters in ascending order of their centroid.
LABELS = ["Low Value", "Medium Value", "High Value"]


def segment_totals(totals: DataFrame, name: str = "customer_name") -> DataFrame:
    """Segment a table of (name, total_sales): adds segment and centroid."""
    values = totals.select(F.col(name).alias("customer_name"), "total_sales")
    return (segment(values, "total_sales", LABELS)
            .select("customer_name", "total_sales", "segment", "centroid")
            .orderBy("customer_name"))


def customer_segments(orders: DataFrame) -> DataFrame:
    """Segments of the warehouse customers by their total stored order amount."""
    return segment_totals(customer_totals(orders))


def customer_segments_all_lines(fact_customer_order: DataFrame) -> DataFrame:
    """Segments by the all-lines supplied totals of the extract instead."""
    return segment_totals(all_lines_totals(fact_customer_order), "CUSTOMERNAME")


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per segment label, by label."""
    return (segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("segment"))


def customers_in_segment(segments: DataFrame, chosen: str = "All") -> DataFrame:
    """The customers of one segment, or all of them for ``All``; by name."""
    rows = segments if chosen == "All" else segments.where(F.col("segment") == F.lit(chosen))
    return rows.select("customer_name", "segment").orderBy("customer_name")


def segment_sales_summary(segments: DataFrame) -> DataFrame:
    """Per segment: customers, their combined total and the range of totals."""
    return (segments.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_sales").cast("decimal(35,2)").alias("total_sales"),
                 F.min("total_sales").alias("min_total"), F.max("total_sales").alias("max_total"))
            .orderBy("min_total"))


# One-dimensional k-means in SQL: a recursive query carries the three
# centroids from round to round until no assignment changes.
_KMEANS_SQL = """
WITH RECURSIVE totals AS ({totals}),
stats AS (SELECT min(t) AS lo, avg(t) AS mean, max(t) AS hi FROM (SELECT CAST(total_sales AS DOUBLE) AS t FROM totals)),
rounds(r, c0, c1, c2, p0, p1, p2, done) AS (
  SELECT 0, lo, mean, hi, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, false FROM stats
  UNION ALL
  SELECT r + 1, n0, n1, n2, c0, c1, c2, (r > 0 AND moved = 0) OR r + 1 >= 300 FROM (
    SELECT r, c0, c1, c2,
           coalesce(sum(t) FILTER (WHERE k = 0) / count(*) FILTER (WHERE k = 0), c0) AS n0,
           coalesce(sum(t) FILTER (WHERE k = 1) / count(*) FILTER (WHERE k = 1), c1) AS n1,
           coalesce(sum(t) FILTER (WHERE k = 2) / count(*) FILTER (WHERE k = 2), c2) AS n2,
           count(*) FILTER (WHERE p IS NOT NULL AND k <> p) AS moved
    FROM (SELECT r, c0, c1, c2, t,
                 CASE WHEN abs(td - c0) <= abs(td - c1) AND abs(td - c0) <= abs(td - c2) THEN 0
                      WHEN abs(td - c1) <= abs(td - c2) THEN 1 ELSE 2 END AS k,
                 CASE WHEN p0 IS NULL THEN NULL
                      WHEN abs(td - p0) <= abs(td - p1) AND abs(td - p0) <= abs(td - p2) THEN 0
                      WHEN abs(td - p1) <= abs(td - p2) THEN 1 ELSE 2 END AS p
          FROM rounds, (SELECT CAST(total_sales AS DECIMAL(38,2)) AS t, CAST(total_sales AS DOUBLE) AS td FROM totals)
          WHERE NOT done)
    GROUP BY r, c0, c1, c2)
),
final AS (SELECT p0 AS a0, p1 AS a1, p2 AS a2, c0, c1, c2 FROM rounds WHERE done),
labelled AS (
  SELECT customer_name, total_sales,
         CASE WHEN abs(td - a0) <= abs(td - a1) AND abs(td - a0) <= abs(td - a2) THEN 0
              WHEN abs(td - a1) <= abs(td - a2) THEN 1 ELSE 2 END AS k, c0, c1, c2
  FROM (SELECT *, CAST(total_sales AS DOUBLE) AS td FROM totals), final)
SELECT customer_name, total_sales,
       CASE (CASE k WHEN 0 THEN c0 WHEN 1 THEN c1 ELSE c2 END > c0 AND k <> 0)::INT
            + (CASE k WHEN 0 THEN c0 WHEN 1 THEN c1 ELSE c2 END > c1 AND k <> 1)::INT
            + (CASE k WHEN 0 THEN c0 WHEN 1 THEN c1 ELSE c2 END > c2 AND k <> 2)::INT
            WHEN 0 THEN 'Low Value' WHEN 1 THEN 'Medium Value' ELSE 'High Value' END AS segment,
       CASE k WHEN 0 THEN c0 WHEN 1 THEN c1 ELSE c2 END AS centroid
FROM labelled ORDER BY customer_name
"""

CUSTOMER_SEGMENTS_SQL = _KMEANS_SQL.format(totals="""
SELECT customer_name, CAST(sum(sales) AS DECIMAL(25,2)) AS total_sales FROM order_headers GROUP BY 1""")

SEGMENTS_AFTER_LOAD_SQL = _KMEANS_SQL.format(totals=f"""
SELECT customer_name, CAST(sum(sales) AS DECIMAL(25,2)) AS total_sales
FROM ({LOAD_CUSTOMER_ORDER_SQL}) GROUP BY 1""")

CUSTOMER_SEGMENTS_ALL_LINES_SQL = _KMEANS_SQL.format(totals=f"""
SELECT CUSTOMERNAME AS customer_name, CAST(sum(SALES) AS DECIMAL(25,2)) AS total_sales
FROM ({FACT_CUSTOMER_ORDER_SQL}) WHERE CUSTOMERNAME IS NOT NULL AND SALES IS NOT NULL GROUP BY 1""")

SEGMENT_COUNTS_SQL = f"""
SELECT segment, count(*) AS customers FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY 1 ORDER BY 1
"""

CUSTOMERS_IN_SEGMENT_SQL = f"""
SELECT customer_name, segment FROM ({CUSTOMER_SEGMENTS_SQL}) ORDER BY 1
"""

SEGMENT_SALES_SUMMARY_SQL = f"""
SELECT segment, count(*) AS customers, CAST(sum(total_sales) AS DECIMAL(35,2)) AS total_sales,
       min(total_sales) AS min_total, max(total_sales) AS max_total
FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY 1 ORDER BY 4
"""
