"""Validation of the raw extract: typed lines fit to load, and a quarantine.

Checks run in a fixed order and a rejected line carries the reason of the
first check it fails. Every input line lands in exactly one of the two
outputs; nothing is trimmed or changed, and exact repeats stay (the star jobs
remove them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import order_date_format, parse_order_date
from salesmart.operators.parents import first_failure
from salesmart.plans.star import PARSED_DATE_SQL
from salesmart.schemas import ORDER_LINES

REASON = "reason"
RAW_DATE = "ORDERDATE_TEXT"


def _checks():
    # The checks in the order they run, each with the reason a failing line gets.
    return [
        (F.col("ORDERNUMBER").isNull(), "no order"),
        (F.col("PRODUCTCODE").isNull(), "no product"),
        (F.col("CUSTOMERNAME").isNull(), "no customer"),
        (F.col("ORDERDATE").isNull(), "bad date"),
        (F.col("QUANTITYORDERED").isNull() | (F.col("QUANTITYORDERED") < 1), "bad quantity"),
        (F.col("PRICEEACH").isNull(), "no price"),
        (F.col("SALES").isNull(), "no sales"),
    ]


def with_reason(lines: DataFrame) -> DataFrame:
    """The extract with ORDERDATE parsed to a date (the raw text kept as
    ORDERDATE_TEXT) and ``reason`` set to the first failed check, or null for
    a line fit to load."""
    typed = (lines.withColumn(RAW_DATE, F.col("ORDERDATE"))
             .withColumn("ORDERDATE", parse_order_date("ORDERDATE")))
    return typed.withColumn(REASON, first_failure(_checks()))


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rejected lines as they arrived (ORDERDATE as raw text) with their reason."""
    return (checked.where(F.col(REASON).isNotNull())
            .select(*[F.col(RAW_DATE).alias(c) if c == "ORDERDATE" else F.col(c)
                      for c in ORDER_LINES.fieldNames()], REASON))


def typed_order_lines(lines: DataFrame) -> DataFrame:
    """Lines that pass every check, every column as stored but ORDERDATE typed."""
    checked = with_reason(lines)
    return checked.where(F.col(REASON).isNull()).select(*ORDER_LINES.fieldNames())


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Each rejected line's LINE_POS and the first check it failed."""
    checked = with_reason(lines)
    return checked.where(F.col(REASON).isNotNull()).select("LINE_POS", REASON)


def parse_order_dates(lines: DataFrame) -> DataFrame:
    """Every line's parsed order date and the layout that matched (or nulls)."""
    return lines.select("LINE_POS", parse_order_date("ORDERDATE").alias("order_date"),
                        order_date_format("ORDERDATE").alias("date_format"))


_REASON_SQL = f"""
SELECT *, CASE WHEN ORDERNUMBER IS NULL THEN 'no order'
               WHEN PRODUCTCODE IS NULL THEN 'no product'
               WHEN CUSTOMERNAME IS NULL THEN 'no customer'
               WHEN PARSED IS NULL THEN 'bad date'
               WHEN QUANTITYORDERED IS NULL OR QUANTITYORDERED < 1 THEN 'bad quantity'
               WHEN PRICEEACH IS NULL THEN 'no price'
               WHEN SALES IS NULL THEN 'no sales' END AS reason
FROM (SELECT *, {PARSED_DATE_SQL} AS PARSED FROM order_lines)
"""

TYPED_ORDER_LINES_SQL = f"""
SELECT LINE_POS, EXTRACT_DATE, ORDERNUMBER, ORDERLINENUMBER, PRODUCTCODE, PARSED AS ORDERDATE,
       QUANTITYORDERED, PRICEEACH, SALES, DAYS_SINCE_LASTORDER, PRODUCTLINE, MSRP, CUSTOMERNAME,
       CONTACTFIRSTNAME, CONTACTLASTNAME, PHONE, ADDRESSLINE1, CITY, COUNTRY, DEALSIZE
FROM ({_REASON_SQL}) WHERE reason IS NULL
"""

QUARANTINED_LINES_SQL = f"SELECT LINE_POS, reason FROM ({_REASON_SQL}) WHERE reason IS NOT NULL"

PARSE_ORDER_DATES_SQL = f"""
SELECT LINE_POS, {PARSED_DATE_SQL} AS order_date,
       CASE WHEN regexp_full_match(ORDERDATE, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                 AND try_strptime(ORDERDATE, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN regexp_full_match(ORDERDATE, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
                 AND try_strptime(ORDERDATE, '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy' END AS date_format
FROM order_lines
"""
