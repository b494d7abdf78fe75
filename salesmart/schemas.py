"""Column names and types of the extract, the star tables and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
PRICE = T.DecimalType(10, 2)
TOTAL = T.DecimalType(25, 2)

# The flat order-line extract, one row per line as a daily extract sent it.
# LINE_POS is the row's position in the source file and EXTRACT_DATE the day
# of the extract; ORDERDATE stays raw text until it is parsed.
ORDER_LINES = T.StructType([
    T.StructField("LINE_POS", T.LongType()),
    T.StructField("EXTRACT_DATE", T.DateType()),
    T.StructField("ORDERNUMBER", T.LongType()),
    T.StructField("ORDERLINENUMBER", T.IntegerType()),
    T.StructField("PRODUCTCODE", T.StringType()),
    T.StructField("ORDERDATE", T.StringType()),
    T.StructField("QUANTITYORDERED", T.IntegerType()),
    T.StructField("PRICEEACH", PRICE),
    T.StructField("SALES", MONEY),
    T.StructField("DAYS_SINCE_LASTORDER", T.IntegerType()),
    T.StructField("PRODUCTLINE", T.StringType()),
    T.StructField("MSRP", PRICE),
    T.StructField("CUSTOMERNAME", T.StringType()),
    T.StructField("CONTACTFIRSTNAME", T.StringType()),
    T.StructField("CONTACTLASTNAME", T.StringType()),
    T.StructField("PHONE", T.StringType()),
    T.StructField("ADDRESSLINE1", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("DEALSIZE", T.StringType()),
])

# Columns that describe the sale itself: everything except where and when the
# row was delivered.
BUSINESS_COLUMNS = [f.name for f in ORDER_LINES.fields
                    if f.name not in ("LINE_POS", "EXTRACT_DATE")]

# Warehouse tables, keyed by natural keys.
CUSTOMER = T.StructType([
    T.StructField("customer_name", T.StringType()),
    T.StructField("contact_first_name", T.StringType()),
    T.StructField("contact_last_name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("deal_size", T.StringType()),
])
CUSTOMER_ORDER = T.StructType([
    T.StructField("order_number", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("sales", MONEY),
    T.StructField("days_since_last_order", T.IntegerType()),
])
PRODUCT = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("msrp", PRICE),
])
CALENDAR = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])
SALES_FACT = T.StructType([
    T.StructField("order_number", T.LongType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("quantity_ordered", T.IntegerType()),
    T.StructField("price_each", PRICE),
    T.StructField("sales", MONEY),
])
LOCATION = T.StructType([
    T.StructField("customer_name", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("address", T.StringType()),
])
SALES_BY_LOCATION = T.StructType([
    T.StructField("order_number", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("quantity_ordered", T.IntegerType()),
    T.StructField("price_each", PRICE),
    T.StructField("sales", MONEY),
])

WAREHOUSE_SCHEMAS = {
    "customer_accounts": CUSTOMER,
    "order_headers": CUSTOMER_ORDER,
    "product_catalog": PRODUCT,
    "loaded_dates": CALENDAR,
    "booked_sales": SALES_FACT,
}


def require_columns(df: DataFrame, columns) -> None:
    """Raise ``ValueError`` naming the first required column that is absent."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise ValueError(f"required column {name!r} is missing from the input")


def bind(df: DataFrame, schema: T.StructType, columns=None) -> DataFrame:
    """Select the schema's columns (or only ``columns`` of them) by name, in
    schema order, cast to the schema's types.

    Extra input columns are ignored; a missing one raises ``ValueError``.
    """
    fields = [f for f in schema.fields if columns is None or f.name in set(columns)]
    require_columns(df, [f.name for f in fields])
    types = dict(df.dtypes)
    cols = []
    for field in fields:
        c = F.col(field.name)
        if types[field.name] != field.dataType.simpleString():
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)
