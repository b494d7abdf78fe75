"""The three star schemas built from the order-line extract.

* Sales star: ``fact_sales``, ``dim_product``, ``dim_time``.
* Customer-order star: ``fact_customer_order``, ``dim_customer``.
* Location star: ``fact_sales_by_location``, ``dim_location``, ``dim_time_loc``.

Facts are distinct combinations of their columns, each carrying the least
``LINE_POS`` that produced it, so later steps can still tell source order.
Dimensions keep the attributes of each key's first row in file order. Every
function takes the typed extract and returns a lazy DataFrame.

Each ``*_SQL`` constant states the same table in DuckDB SQL over a view named
``order_lines``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date
from salesmart.functions.money import line_revenue
from salesmart.operators.dedup import distinct_with_first_pos, first_per_key
from salesmart.schemas import ORDER_LINES

FACT_SALES_KEY = ["ORDERNUMBER", "PRODUCTCODE", "ORDERDATE", "QUANTITYORDERED", "PRICEEACH"]
FACT_CUSTOMER_ORDER_KEY = ["ORDERNUMBER", "CUSTOMERNAME", "SALES", "DAYS_SINCE_LASTORDER"]
FACT_LOCATION_KEY = ["ORDERNUMBER", "CUSTOMERNAME", "ORDERDATE", "QUANTITYORDERED", "PRICEEACH"]
CUSTOMER_FIELDS = ["CONTACTFIRSTNAME", "CONTACTLASTNAME", "PHONE", "ADDRESSLINE1",
                   "CITY", "COUNTRY", "DEALSIZE"]


def with_order_date(lines: DataFrame) -> DataFrame:
    """Replace the raw ORDERDATE text by its parsed date (null when unparsable)."""
    return lines.withColumn("ORDERDATE", parse_order_date("ORDERDATE"))


def _revenue_fact(lines: DataFrame, key: list[str]) -> DataFrame:
    parsed = with_order_date(lines.select("LINE_POS", *key))
    facts = distinct_with_first_pos(parsed, key)
    # Revenue is computed after de-duplication, on fewer rows.
    return facts.select(*key, line_revenue().alias("SALES"), "LINE_POS")


def fact_sales(lines: DataFrame) -> DataFrame:
    """Distinct order lines with SALES recomputed as quantity times unit price.

    The supplied SALES column is not used. Rows holding nulls are kept.
    """
    return _revenue_fact(lines, FACT_SALES_KEY)


def dim_product(lines: DataFrame) -> DataFrame:
    """One row per product code with line and MSRP from the code's first row."""
    return first_per_key(lines, ["PRODUCTCODE"], ["PRODUCTLINE", "MSRP"])


def dim_time(lines: DataFrame) -> DataFrame:
    """Each observed, parseable order date with its calendar month and year."""
    dates = (lines.select(parse_order_date("ORDERDATE").alias("ORDERDATE"))
                  .where(F.col("ORDERDATE").isNotNull())
                  .distinct())
    return dates.select("ORDERDATE", F.month("ORDERDATE").alias("MONTH"),
                        F.year("ORDERDATE").alias("YEAR"))


def fact_customer_order(lines: DataFrame) -> DataFrame:
    """Distinct (order, customer, supplied SALES, days since last order)."""
    return distinct_with_first_pos(lines.select("LINE_POS", *FACT_CUSTOMER_ORDER_KEY),
                                   FACT_CUSTOMER_ORDER_KEY) \
        .select(*FACT_CUSTOMER_ORDER_KEY, "LINE_POS")


def dim_customer(lines: DataFrame) -> DataFrame:
    """One row per exact customer name with contact and address from its first row."""
    return first_per_key(lines, ["CUSTOMERNAME"], CUSTOMER_FIELDS)


def fact_sales_by_location(lines: DataFrame) -> DataFrame:
    """Distinct order lines keyed by customer instead of product.

    Having no product column, two products of one order with equal quantity
    and price become one row.
    """
    return _revenue_fact(lines, FACT_LOCATION_KEY)


def dim_location(lines: DataFrame) -> DataFrame:
    """One row per customer name with product line, country and address of its first row."""
    return first_per_key(lines, ["CUSTOMERNAME"], ["PRODUCTLINE", "COUNTRY", "ADDRESSLINE1"])


def dim_time_loc(lines: DataFrame) -> DataFrame:
    """The location star's time dimension; the same rows as ``dim_time``."""
    return dim_time(lines)


# The extract columns each star table reads.
INPUT_COLUMNS = {
    "fact_sales": ["LINE_POS", *FACT_SALES_KEY],
    "dim_product": ["LINE_POS", "PRODUCTCODE", "PRODUCTLINE", "MSRP"],
    "dim_time": ["ORDERDATE"],
    "fact_customer_order": ["LINE_POS", *FACT_CUSTOMER_ORDER_KEY],
    "dim_customer": ["LINE_POS", "CUSTOMERNAME", *CUSTOMER_FIELDS],
    "fact_sales_by_location": ["LINE_POS", *FACT_LOCATION_KEY],
    "dim_location": ["LINE_POS", "CUSTOMERNAME", "PRODUCTLINE", "COUNTRY", "ADDRESSLINE1"],
    "dim_time_loc": ["ORDERDATE"],
}


def input_columns(tables) -> list[str]:
    """The extract columns the named star tables read, in extract order."""
    wanted = {c for t in tables for c in INPUT_COLUMNS[t]}
    return [c for c in ORDER_LINES.fieldNames() if c in wanted]


SALES_STAR = {"fact_sales": fact_sales, "dim_product": dim_product, "dim_time": dim_time}
CUSTOMER_ORDER_STAR = {"fact_customer_order": fact_customer_order,
                       "dim_customer": dim_customer}
LOCATION_STAR = {"fact_sales_by_location": fact_sales_by_location,
                 "dim_location": dim_location, "dim_time_loc": dim_time_loc}


# DuckDB expression for the parsed order date.
PARSED_DATE_SQL = (
    "CASE WHEN regexp_full_match(ORDERDATE, '\\d{4}-\\d{2}-\\d{2}') "
    "THEN CAST(try_strptime(ORDERDATE, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match(ORDERDATE, '\\d{2}/\\d{2}/\\d{4}') "
    "THEN CAST(try_strptime(ORDERDATE, '%d/%m/%Y') AS DATE) END")

FACT_SALES_SQL = f"""
SELECT ORDERNUMBER, PRODUCTCODE, ORDERDATE, QUANTITYORDERED, PRICEEACH,
       CAST(QUANTITYORDERED * PRICEEACH AS DECIMAL(15,2)) AS SALES, min(LINE_POS) AS LINE_POS
FROM (SELECT LINE_POS, ORDERNUMBER, PRODUCTCODE, {PARSED_DATE_SQL} AS ORDERDATE,
             QUANTITYORDERED, PRICEEACH FROM order_lines)
GROUP BY ORDERNUMBER, PRODUCTCODE, ORDERDATE, QUANTITYORDERED, PRICEEACH
"""

DIM_PRODUCT_SQL = """
SELECT PRODUCTCODE, PRODUCTLINE, MSRP FROM order_lines WHERE PRODUCTCODE IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY PRODUCTCODE ORDER BY LINE_POS) = 1
"""

DIM_TIME_SQL = f"""
SELECT DISTINCT d AS ORDERDATE, CAST(month(d) AS INTEGER) AS MONTH, CAST(year(d) AS INTEGER) AS YEAR
FROM (SELECT {PARSED_DATE_SQL} AS d FROM order_lines) WHERE d IS NOT NULL
"""

FACT_CUSTOMER_ORDER_SQL = """
SELECT ORDERNUMBER, CUSTOMERNAME, SALES, DAYS_SINCE_LASTORDER, min(LINE_POS) AS LINE_POS
FROM order_lines GROUP BY ORDERNUMBER, CUSTOMERNAME, SALES, DAYS_SINCE_LASTORDER
"""

DIM_CUSTOMER_SQL = """
SELECT CUSTOMERNAME, CONTACTFIRSTNAME, CONTACTLASTNAME, PHONE, ADDRESSLINE1, CITY, COUNTRY, DEALSIZE
FROM order_lines WHERE CUSTOMERNAME IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CUSTOMERNAME ORDER BY LINE_POS) = 1
"""

FACT_SALES_BY_LOCATION_SQL = f"""
SELECT ORDERNUMBER, CUSTOMERNAME, ORDERDATE, QUANTITYORDERED, PRICEEACH,
       CAST(QUANTITYORDERED * PRICEEACH AS DECIMAL(15,2)) AS SALES, min(LINE_POS) AS LINE_POS
FROM (SELECT LINE_POS, ORDERNUMBER, CUSTOMERNAME, {PARSED_DATE_SQL} AS ORDERDATE,
             QUANTITYORDERED, PRICEEACH FROM order_lines)
GROUP BY ORDERNUMBER, CUSTOMERNAME, ORDERDATE, QUANTITYORDERED, PRICEEACH
"""

DIM_LOCATION_SQL = """
SELECT CUSTOMERNAME, PRODUCTLINE, COUNTRY, ADDRESSLINE1
FROM order_lines WHERE CUSTOMERNAME IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CUSTOMERNAME ORDER BY LINE_POS) = 1
"""


def _counts_sql(tables: dict[str, str]) -> str:
    parts = [f"SELECT '{name}' AS \"table\", count(*) AS rows FROM ({sql})" for name, sql in tables.items()]
    return "\nUNION ALL ".join(parts)


SALES_STAR_REFRESH_SQL = _counts_sql({"fact_sales": FACT_SALES_SQL, "dim_product": DIM_PRODUCT_SQL,
                                      "dim_time": DIM_TIME_SQL})
CUSTOMER_ORDER_STAR_REFRESH_SQL = _counts_sql({"fact_customer_order": FACT_CUSTOMER_ORDER_SQL,
                                               "dim_customer": DIM_CUSTOMER_SQL})
LOCATION_STAR_REFRESH_SQL = _counts_sql({"fact_sales_by_location": FACT_SALES_BY_LOCATION_SQL,
                                         "dim_location": DIM_LOCATION_SQL, "dim_time_loc": DIM_TIME_SQL})
