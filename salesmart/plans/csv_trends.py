"""Trend reports over the sales star as exported to CSV files.

The star refresh can publish ``fact_sales``, ``dim_product`` and ``dim_time``
as CSV for tools that read flat files. These jobs read such files back the way
any upload arrives: every field as text. The measure is cleaned on the way in
(a row with no SALES is dropped, SALES text that is not a number counts as 0),
dates join as text and YEAR and MONTH are read as integers; a fact whose date
has no time row is dropped.

Facts are summed per join key (date, or product code and date) before each
join, so both join sides hold at most one row per key whatever the size or
skew of the fact file, and the totals per month are exact decimal sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.money import total
from salesmart.operators.measures import clean_measures
from salesmart.operators.trend import fit_trend
from salesmart.plans import star
from salesmart.plans.jobs import run_together
from salesmart.sources.csv import read_csv, write_csv

SALES_STAR_CSV = ("fact_sales", "dim_product", "dim_time")


def export_sales_star_csv(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the sales star built from ``lines`` as CSV under ``out_dir``;
    returns the folder of each table by name.

    As in the star refresh, only the extract columns the tables read are
    bound and persisted, and the three tables are written concurrently.
    """
    paths = {name: f"{out_dir}/{name}" for name in SALES_STAR_CSV}
    bound = schemas.bind(lines, schemas.ORDER_LINES, star.input_columns(SALES_STAR_CSV)).persist()
    try:
        run_together([(lambda n=n: write_csv(star.SALES_STAR[n](bound), paths[n]))
                      for n in SALES_STAR_CSV])
    finally:
        bound.unpersist()
    return paths


def _daily_sales(spark: SparkSession, fact_path: str, keys: list[str]) -> DataFrame:
    facts = clean_measures(read_csv(spark, fact_path, [*keys, "ORDERDATE", "SALES"]), ["SALES"])
    return facts.groupBy(*keys, "ORDERDATE").agg(F.sum("SALES").alias("s"))


def _calendar(spark: SparkSession, time_path: str) -> DataFrame:
    times = read_csv(spark, time_path, ["ORDERDATE", "YEAR", "MONTH"])
    return (times.select("ORDERDATE", F.col("YEAR").try_cast("int").alias("YEAR"),
                         F.col("MONTH").try_cast("int").alias("MONTH"))
            .where(F.col("YEAR").isNotNull() & F.col("MONTH").isNotNull()))


def _monthly_points(daily: DataFrame, calendar: DataFrame, by: list[str]) -> DataFrame:
    monthly = (daily.join(calendar, "ORDERDATE")
               .groupBy(*by, "YEAR", "MONTH").agg(total("s").alias("actual")))
    return monthly.select(*by, F.format_string("%04d-%02d", "YEAR", "MONTH").alias("period"),
                          (F.col("YEAR") * 12 + F.col("MONTH")).cast("int").alias("time_index"),
                          "actual")


def sales_trend_from_csv(spark: SparkSession, fact_path: str, time_path: str) -> DataFrame:
    """Monthly revenue from CSV fact and time files, with its least-squares
    line over the month number (columns as ``reports.sales_trend``)."""
    points = _monthly_points(_daily_sales(spark, fact_path, []), _calendar(spark, time_path), [])
    return (fit_trend(points, "time_index", "actual")
            .select("period", "time_index", "actual", "predicted")
            .orderBy("period"))


def product_line_trend_from_csv(spark: SparkSession, fact_path: str, product_path: str,
                                time_path: str) -> DataFrame:
    """Per product line, monthly revenue from CSV fact, product and time files
    with that line's own least-squares fit (columns as
    ``reports.product_line_trend``). Facts whose code has no line are dropped."""
    per_code = _daily_sales(spark, fact_path, ["PRODUCTCODE"])
    products = (read_csv(spark, product_path, ["PRODUCTCODE", "PRODUCTLINE"])
                .where(F.col("PRODUCTLINE").isNotNull()))
    per_line = (per_code.join(products, "PRODUCTCODE")
                .groupBy("PRODUCTLINE", "ORDERDATE").agg(F.sum("s").alias("s")))
    points = _monthly_points(per_line, _calendar(spark, time_path), ["PRODUCTLINE"])
    return (fit_trend(points, "time_index", "actual", by=["PRODUCTLINE"])
            .select("PRODUCTLINE", "period", "time_index", "actual", "predicted")
            .orderBy("PRODUCTLINE", "period"))
