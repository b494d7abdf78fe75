"""List prices over time, and each sale beside the list price in force on its day.

The ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dedup import last_per_key
from salesmart.plans.star import FACT_SALES_KEY
from salesmart.plans.validation import TYPED_ORDER_LINES_SQL


def list_price_history(lines: DataFrame) -> DataFrame:
    """Each product's list prices with the days they held: ``valid_to`` is the day of the next price.

    An extract's last row with an MSRP states the day's price. A price starts on
    the first day that states it after another one; the current price has no end.
    """
    stated = last_per_key(lines.where(F.col("MSRP").isNotNull()), ["PRODUCTCODE", "EXTRACT_DATE"], ["MSRP"])
    by_day = Window.partitionBy("PRODUCTCODE").orderBy("EXTRACT_DATE")
    changes = (stated.withColumn("_before", F.lag("MSRP").over(by_day))
               .where(F.col("_before").isNull() | (F.col("_before") != F.col("MSRP"))))
    return changes.select("PRODUCTCODE", F.col("MSRP").alias("list_price"),
                          F.col("EXTRACT_DATE").alias("valid_from"),
                          F.lead("EXTRACT_DATE").over(by_day).alias("valid_to"))


def sales_at_list_price(typed_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct sale with the list price in force on its order date and the discount given.

    The price is looked up once for each product and day of sale: these days and
    the price changes go through one ordered window, in which the last change so
    far holds. Sales then meet their day by equality, so no sale is paired with
    prices of other days, and a product with very many sales is split over tasks.
    """
    sales = typed_lines.select(*FACT_SALES_KEY).distinct()
    change = F.struct("list_price", F.col("valid_from").alias("price_since"))
    days = (sales.select("PRODUCTCODE", F.col("ORDERDATE").alias("day")).distinct()
            .withColumn("_change", F.lit(None).cast(history.select(change).schema[0].dataType)))
    changes = history.select("PRODUCTCODE", F.col("valid_from").alias("day"), change.alias("_change"))
    # Equal days are peers of a range frame, so a price holds from its first day on.
    so_far = Window.partitionBy("PRODUCTCODE").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    in_force = (days.union(changes)
                .select("PRODUCTCODE", "day", F.col("_change").isNull().alias("_sold"),
                        F.last("_change", ignorenulls=True).over(so_far).alias("_price"))
                .where("_sold").select("PRODUCTCODE", F.col("day").alias("ORDERDATE"), "_price"))
    price = F.col("_price.list_price")
    discount = 1 - F.col("PRICEEACH").cast("double") / F.nullif(price, F.lit(0)).cast("double")
    return sales.join(in_force, ["PRODUCTCODE", "ORDERDATE"]).select(
        *FACT_SALES_KEY, price.alias("list_price"), F.col("_price.price_since").alias("price_since"),
        discount.alias("discount"))


_BOTH = "FROM (SELECT * FROM order_lines UNION ALL BY NAME SELECT * FROM order_lines_later)"

LIST_PRICE_IN_FORCE_SQL = f"""
WITH typed AS ({TYPED_ORDER_LINES_SQL.replace("FROM order_lines)", _BOTH + ")")}),
days AS (SELECT PRODUCTCODE AS p, EXTRACT_DATE AS d, last(MSRP ORDER BY LINE_POS) AS m {_BOTH}
         WHERE PRODUCTCODE IS NOT NULL AND MSRP IS NOT NULL GROUP BY 1, 2),
h AS (SELECT * FROM days QUALIFY m IS DISTINCT FROM lag(m) OVER (PARTITION BY p ORDER BY d)),
s AS (SELECT DISTINCT ORDERNUMBER, PRODUCTCODE, ORDERDATE, QUANTITYORDERED, PRICEEACH FROM typed)
SELECT s.*, h.m AS list_price, h.d AS price_since,
       1 - CAST(PRICEEACH AS DOUBLE) / nullif(CAST(h.m AS DOUBLE), 0) AS discount
FROM s ASOF LEFT JOIN h ON s.PRODUCTCODE = h.p AND s.ORDERDATE >= h.d
"""
