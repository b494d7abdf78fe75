"""Reports on the star tables: revenue by product line, country and month,
and least-squares trends.

Facts are first summed per dimension key (product code or customer name) and
only then joined to their dimension. The join therefore sees one row per key
on both sides, so a product or customer holding a large share of the lines
never becomes one oversized join task, and the dimension side stays small
enough for Spark to broadcast at run time.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view named
``order_lines``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import period, period_of_time_index, time_index_of_period
from salesmart.functions.money import line_revenue, total, total_or_zero
from salesmart.operators.grid import grid_arrays, zero_filled_grid
from salesmart.operators.seasonal import seasonal_forecast
from salesmart.operators.trend import fit_trend
from salesmart.plans import star
from salesmart.plans.validation import TYPED_ORDER_LINES_SQL
from salesmart.schemas import BUSINESS_COLUMNS, TOTAL


# ---------------------------------------------------------------- sales star

def sales_by_product_line(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and units per product line, ordered by line.

    A fact row takes its line from ``dim_product``; rows whose line, SALES or
    quantity is null are dropped. Negative quantities count as they stand.
    """
    per_code = (fact_sales
                .where(F.col("SALES").isNotNull() & F.col("QUANTITYORDERED").isNotNull())
                .groupBy("PRODUCTCODE")
                .agg(F.sum("SALES").alias("s"), F.sum("QUANTITYORDERED").alias("q")))
    lines = dim_product.where(F.col("PRODUCTLINE").isNotNull()).select("PRODUCTCODE", "PRODUCTLINE")
    return (per_code.join(lines, "PRODUCTCODE")
            .groupBy("PRODUCTLINE")
            .agg(total("s").alias("total_sales"), F.sum("q").cast("bigint").alias("total_quantity"))
            .orderBy("PRODUCTLINE"))


def product_lines(dim_product: DataFrame) -> DataFrame:
    """The product lines that have sales facts, in binary order.

    Every product code in ``dim_product`` comes from at least one extract row
    and so from at least one sales fact, so the lines of the dimension are
    exactly the lines found on facts; no fact scan is needed.
    """
    return (dim_product.where(F.col("PRODUCTLINE").isNotNull())
            .select("PRODUCTLINE").distinct().orderBy("PRODUCTLINE"))


def _monthly_by_code(fact_sales: DataFrame) -> DataFrame:
    """Revenue per product code and month over dated facts; null SALES are kept
    as null sums so that a month with only null amounts still exists."""
    return (fact_sales.where(F.col("ORDERDATE").isNotNull())
            .groupBy("PRODUCTCODE", period("ORDERDATE").alias("period"))
            .agg(F.sum("SALES").alias("s")))


def sales_by_product_line_month(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Monthly revenue of every product line, 0 for a month whose amounts are all null."""
    lines = dim_product.where(F.col("PRODUCTLINE").isNotNull()).select("PRODUCTCODE", "PRODUCTLINE")
    return (_monthly_by_code(fact_sales).join(lines, "PRODUCTCODE")
            .groupBy("PRODUCTLINE", "period")
            .agg(total_or_zero("s").alias("total_sales"))
            .orderBy("PRODUCTLINE", "period"))


def product_line_monthly(fact_sales: DataFrame, dim_product: DataFrame,
                         line: str | None = None) -> DataFrame:
    """Monthly revenue of one product line, by period.

    ``line`` defaults to the first of ``product_lines``. The comparison is
    exact; an unknown line gives no rows. Months without facts are absent.
    """
    lines = dim_product.select("PRODUCTCODE", "PRODUCTLINE")
    if line is None:
        # The default is one value: a single-row side that is always safe to broadcast.
        chosen = dim_product.agg(F.min("PRODUCTLINE").alias("_line"))
        lines = lines.join(F.broadcast(chosen), F.col("PRODUCTLINE") == F.col("_line")) \
                     .drop("_line")
    else:
        lines = lines.where(F.col("PRODUCTLINE") == F.lit(line))
    return (_monthly_by_code(fact_sales).join(lines, "PRODUCTCODE")
            .groupBy("period")
            .agg(total_or_zero("s").alias("total_sales"))
            .orderBy("period"))


def _monthly_actuals(df: DataFrame, by: list[str]) -> DataFrame:
    return (df.groupBy(*by, "period")
            .agg(total("s").alias("actual"))
            .withColumn("time_index", time_index_of_period("period")))


def sales_trend(fact_sales: DataFrame) -> DataFrame:
    """Monthly revenue with its in-sample least-squares line over the month number."""
    monthly = (fact_sales.where(F.col("ORDERDATE").isNotNull() & F.col("SALES").isNotNull())
               .groupBy(period("ORDERDATE").alias("period"))
               .agg(F.sum("SALES").alias("s")))
    points = _monthly_actuals(monthly, [])
    return (fit_trend(points, "time_index", "actual")
            .select("period", "time_index", "actual", "predicted")
            .orderBy("period"))


def product_line_trend(fact_sales: DataFrame, dim_product: DataFrame,
                       line: str | None = None) -> DataFrame:
    """Per product line, monthly revenue with that line's own least-squares fit.

    With ``line``, only that one, chosen before the sums.
    """
    chosen = F.col("PRODUCTLINE").isNotNull() if line is None else F.col("PRODUCTLINE") == F.lit(line)
    lines = dim_product.where(chosen).select("PRODUCTCODE", "PRODUCTLINE")
    per_code = (fact_sales.where(F.col("ORDERDATE").isNotNull() & F.col("SALES").isNotNull())
                .groupBy("PRODUCTCODE", period("ORDERDATE").alias("period"))
                .agg(F.sum("SALES").alias("s0")))
    per_line = (per_code.join(lines, "PRODUCTCODE")
                .groupBy("PRODUCTLINE", "period").agg(F.sum("s0").alias("s")))
    points = _monthly_actuals(per_line, ["PRODUCTLINE"])
    return (fit_trend(points, "time_index", "actual", by=["PRODUCTLINE"])
            .select("PRODUCTLINE", "period", "time_index", "actual", "predicted")
            .orderBy("PRODUCTLINE", "period"))


def product_line_forecast(fact_sales: DataFrame, dim_product: DataFrame,
                          line: str | None = None, months: int = 12) -> DataFrame:
    """One product line's monthly revenue with its least-squares line, continued
    for the ``months`` after its last one.

    ``line`` defaults to the first of ``product_lines``; an unknown one gives no
    rows. Coming months have no actual amount.
    """
    dated = fact_sales.where(F.col("SALES").isNotNull())
    past = _monthly_actuals(product_line_monthly(dated, dim_product, line)
                            .select("period", F.col("total_sales").alias("s")), [])
    ahead = (past.agg(F.max("time_index").alias("_last")).where(F.col("_last").isNotNull())
             .select(F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + months)).alias("time_index"))
             .select(period_of_time_index("time_index").alias("period"),
                     F.lit(None).cast(TOTAL).alias("actual"), "time_index"))
    points = past.unionByName(ahead) if months > 0 else past
    return (fit_trend(points, "time_index", "actual")
            .select("period", "time_index", "actual", "predicted").orderBy("period"))


def product_line_seasonal_forecast(fact_sales: DataFrame, dim_product: DataFrame,
                                   months: int = 12) -> DataFrame:
    """Each product line's revenue expected for the next ``months``, with its yearly season."""
    past = product_line_trend(fact_sales, dim_product)
    return seasonal_forecast(past, "PRODUCTLINE", months).select(
        "PRODUCTLINE", period_of_time_index("time_index").alias("period"), "predicted")


def top_products_per_line(fact_sales: DataFrame, dim_product: DataFrame, k: int = 5) -> DataFrame:
    """Within each product line, the ``k`` codes with the largest revenue.

    Ties go to the lower code. Ranking runs per line over one row per code.
    """
    per_code = (fact_sales.where(F.col("SALES").isNotNull())
                .groupBy("PRODUCTCODE").agg(F.sum("SALES").alias("s")))
    lines = dim_product.where(F.col("PRODUCTLINE").isNotNull()).select("PRODUCTCODE", "PRODUCTLINE")
    totals = (per_code.join(lines, "PRODUCTCODE")
              .select("PRODUCTLINE", "PRODUCTCODE", F.col("s").cast(TOTAL).alias("total_sales")))
    w = Window.partitionBy("PRODUCTLINE").orderBy(F.col("total_sales").desc(), F.col("PRODUCTCODE"))
    return (totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("PRODUCTLINE", F.col("rank").cast("int"), "PRODUCTCODE", "total_sales")
            .orderBy("PRODUCTLINE", "rank"))


def approx_line_sales_quantiles(fact_sales: DataFrame, dim_product: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per product line.

    ``percentile_approx`` keeps a mergeable sketch per line, built map-side, so
    no line's values are ever gathered in one place. Its rank error is at most
    ``n / accuracy``.
    """
    lines = dim_product.where(F.col("PRODUCTLINE").isNotNull()).select("PRODUCTCODE", "PRODUCTLINE")
    q = F.percentile_approx("SALES", [0.5, 0.9, 0.99], accuracy)
    return (fact_sales.where(F.col("SALES").isNotNull()).select("PRODUCTCODE", "SALES")
            .join(lines, "PRODUCTCODE")
            .groupBy("PRODUCTLINE").agg(q.alias("q"))
            .select("PRODUCTLINE", *[F.col("q")[i].cast("decimal(15,2)").alias(n)
                                     for i, n in enumerate(["p50", "p90", "p99"])])
            .orderBy("PRODUCTLINE"))


# ------------------------------------------------------------- location star

def _country_revenue(fact_sales_by_location: DataFrame, dim_location: DataFrame,
                     monthly: bool) -> DataFrame:
    """Kept rows summed per country (and month): facts are summed per customer
    first, then take their country from ``dim_location``."""
    facts = fact_sales_by_location
    keys = ["CUSTOMERNAME"]
    if monthly:
        facts = facts.where(F.col("ORDERDATE").isNotNull()) \
                     .withColumn("period", period("ORDERDATE"))
        keys.append("period")
    else:
        facts = facts.where(F.col("SALES").isNotNull())
    per_customer = facts.groupBy(*keys).agg(F.sum("SALES").alias("s0"))
    countries = dim_location.where(F.col("COUNTRY").isNotNull()).select("CUSTOMERNAME", "COUNTRY")
    group = ["COUNTRY"] + (["period"] if monthly else [])
    return (per_customer.join(countries, "CUSTOMERNAME")
            .groupBy(*group).agg(F.sum("s0").alias("s")))


def sales_by_country(fact_sales_by_location: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Total line revenue per customer country, ordered by country."""
    return (_country_revenue(fact_sales_by_location, dim_location, monthly=False)
            .select("COUNTRY", F.col("s").cast(TOTAL).alias("total_sales"))
            .orderBy("COUNTRY"))


def sales_by_country_month(fact_sales_by_location: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Revenue per country and month on the full grid of observed countries by
    observed months, 0 where a pair has no amount."""
    cells = _country_month_cells(fact_sales_by_location, dim_location)
    return (zero_filled_grid(cells, "COUNTRY", "period", "total_sales")
            .orderBy("COUNTRY", "period"))


def _country_month_cells(fact_sales_by_location: DataFrame, dim_location: DataFrame) -> DataFrame:
    return (_country_revenue(fact_sales_by_location, dim_location, monthly=True)
            .select("COUNTRY", "period", F.coalesce(F.col("s"), F.lit(0)).cast(TOTAL).alias("total_sales")))


def country_series(fact_sales_by_location: DataFrame, dim_location: DataFrame) -> DataFrame:
    """One chart series per country: its monthly totals on the shared month
    axis, as arrays and as JSON text ``{"label":C,"data":[...]}``."""
    arrays = grid_arrays(_country_month_cells(fact_sales_by_location, dim_location),
                         "COUNTRY", "period", "total_sales")
    # Decimals of scale 2 are written with exactly two places, e.g. 0.00.
    json = F.to_json(F.struct(F.col("COUNTRY").alias("label"), F.col("values").alias("data")))
    return (arrays.select("COUNTRY", F.col("axis").alias("periods"), F.col("values").alias("totals"),
                          json.alias("json"))
            .orderBy("COUNTRY"))


def sales_trend_by_country(fact_sales_by_location: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per country, monthly revenue (0 when all amounts are null) with that
    country's own least-squares line. Gaps are not filled."""
    monthly = _country_revenue(fact_sales_by_location, dim_location, monthly=True) \
        .withColumn("s", F.coalesce(F.col("s"), F.lit(0)))
    points = _monthly_actuals(monthly, ["COUNTRY"])
    return (fit_trend(points, "time_index", "actual", by=["COUNTRY"])
            .select("COUNTRY", "period", "time_index", "actual", "predicted")
            .orderBy("COUNTRY", "period"))


# ---------------------------------------------------------- customer-order star

def all_lines_totals(fact_customer_order: DataFrame) -> DataFrame:
    """Supplied sales per customer over every distinct order line, unordered."""
    return (fact_customer_order
            .where(F.col("CUSTOMERNAME").isNotNull() & F.col("SALES").isNotNull())
            .groupBy("CUSTOMERNAME").agg(total("SALES").alias("total_sales")))


def sales_by_customer_all_lines(fact_customer_order: DataFrame) -> DataFrame:
    """Supplied sales per customer over every distinct order line, by name."""
    return all_lines_totals(fact_customer_order).orderBy("CUSTOMERNAME")


def top_customers_by_sales(fact_customer_order: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest all-lines supplied sales, ranked 1..k.

    Ties go to the lower name. Spark takes the top rows of each partition
    before merging, so only ``k`` rows per partition move.
    """
    top = (all_lines_totals(fact_customer_order)
           .orderBy(F.col("total_sales").desc(), F.col("CUSTOMERNAME")).limit(k))
    # At most k rows remain; numbering them in one partition is bounded by k.
    w = Window.orderBy(F.col("total_sales").desc(), F.col("CUSTOMERNAME"))
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "CUSTOMERNAME", "total_sales").orderBy("rank"))


# ------------------------------------------------------------ typed extract

def _distinct_business_rows(typed: DataFrame) -> DataFrame:
    """Typed lines counted once per set of equal business columns.

    Few lines repeat, so they are dealt out first: a task then compares the rows of
    one partition, not all distinct rows of its part of the extract.
    """
    return typed.select(*BUSINESS_COLUMNS).repartition(*BUSINESS_COLUMNS).distinct()


def sales_by_country_product_line(typed_lines: DataFrame) -> DataFrame:
    """Revenue and line counts per (country, product line) as each row states them.

    Rows equal in every business column count once.
    """
    rows = _distinct_business_rows(typed_lines) \
        .where(F.col("COUNTRY").isNotNull() & F.col("PRODUCTLINE").isNotNull())
    return (rows.groupBy("COUNTRY", "PRODUCTLINE")
            .agg(F.count(F.lit(1)).alias("lines"),
                 total(F.col("QUANTITYORDERED") * F.col("PRICEEACH")).alias("total_sales"))
            .orderBy("COUNTRY", "PRODUCTLINE"))


def _levels(cells: str, columns: list[str]) -> Column:
    """Each combination of ``columns`` in an array of structs once, at every level of subtotals.

    A column that a level adds up is null there.
    """
    def level(kept):
        return F.array_distinct(F.transform(cells, lambda cell: F.struct(*[
            F.when(F.lit(c in kept), cell[c]).alias(c) for c in columns])))

    return F.flatten(F.array(*[level(kept) for n in range(len(columns) + 1)
                               for kept in combinations(columns, n)]))


def sales_subtotals(typed_lines: DataFrame) -> DataFrame:
    """Revenue, lines, orders and customers by country, product line and month, with all subtotals.

    A null in one of the three columns stands for all of its values. Each order
    and each customer first lists the combinations it has, so no row is repeated
    for the levels.
    """
    columns = ["COUNTRY", "PRODUCTLINE", "period"]
    rows = (_distinct_business_rows(typed_lines)
            .where(F.col("COUNTRY").isNotNull() & F.col("PRODUCTLINE").isNotNull())
            .withColumn("period", period("ORDERDATE")))
    parts = (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("lines"), F.sum(line_revenue()).alias("total_sales"))
             .cube(*columns).agg(F.sum("lines").alias("lines"), F.sum("total_sales").alias("total_sales")))
    for name, counted in (("ORDERNUMBER", "orders"), ("CUSTOMERNAME", "customers")):
        cells = rows.groupBy(name).agg(F.collect_set(F.struct(*columns)).alias("_cells"))
        parts = parts.unionByName(
            cells.select(F.inline(_levels("_cells", columns))).groupBy(*columns)
            .agg(F.count(F.lit(1)).alias(counted)), allowMissingColumns=True)
    return (parts.groupBy(*columns)
            .agg(F.sum("lines").alias("lines"), F.sum("orders").alias("orders"),
                 F.sum("customers").alias("customers"), total("total_sales").alias("total_sales"))
            .where("lines > 0"))  # an empty extract has no grand total


def sales_by_deal_size_month(typed_lines: DataFrame) -> DataFrame:
    """Monthly line counts and supplied sales per deal size."""
    rows = _distinct_business_rows(typed_lines).where(F.col("DEALSIZE").isNotNull())
    return (rows.groupBy("DEALSIZE", period("ORDERDATE").alias("period"))
            .agg(F.count(F.lit(1)).alias("lines"), total("SALES").alias("total_sales"))
            .orderBy("DEALSIZE", "period"))


def approx_distinct_customers_by_month(typed_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++).

    The sketch is merged map-side, so the per-month work does not depend on
    how many rows one customer holds; ``rsd`` is the relative standard error.
    """
    return (typed_lines.groupBy(period("ORDERDATE").alias("period"))
            .agg(F.approx_count_distinct("CUSTOMERNAME", rsd).alias("customers"))
            .orderBy("period"))


# -------------------------------------------------------------- additions

def monthly_sales_growth(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product line and month present, revenue, the previous month's
    revenue and the relative change.

    ``previous_total`` is null when the line has no facts in the month right
    before; ``growth`` is null then, and when the previous total is 0. The
    window runs per line over one row per month.
    """
    monthly = sales_by_product_line_month(fact_sales, dim_product)
    w = Window.partitionBy("PRODUCTLINE").orderBy("period")
    month = time_index_of_period("period")
    previous = F.when(month - F.lag(month).over(w) == 1, F.lag("total_sales").over(w))
    return (monthly.withColumn("previous_total", previous)
            .withColumn("growth", F.when(F.col("previous_total") != 0,
                                         ((F.col("total_sales") - F.col("previous_total"))
                                          / F.col("previous_total")).cast("double")))
            .select("PRODUCTLINE", "period", "total_sales", "previous_total", "growth")
            .orderBy("PRODUCTLINE", "period"))


def customer_recency(typed_lines: DataFrame) -> DataFrame:
    """Per customer: first and last order date, distinct orders, revenue over
    distinct lines, and days from the last order to the latest extract day.

    The latest extract day is one value, computed once as a scalar subquery.
    """
    latest = typed_lines.agg(F.max("EXTRACT_DATE")).scalar()
    rows = _distinct_business_rows(typed_lines)
    return (rows.groupBy("CUSTOMERNAME")
            .agg(F.min("ORDERDATE").alias("first_order"), F.max("ORDERDATE").alias("last_order"),
                 F.countDistinct("ORDERNUMBER").alias("orders"),
                 total(F.col("QUANTITYORDERED") * F.col("PRICEEACH")).alias("revenue"))
            .withColumn("days_since_last_order", F.datediff(latest, F.col("last_order")))
            .orderBy("CUSTOMERNAME"))


def price_vs_msrp_by_product_line(typed_lines: DataFrame) -> DataFrame:
    """Per product line as each row states it: distinct lines with a positive
    MSRP, the mean ratio of unit price to MSRP, and how many lines sold below
    and above the list price."""
    rows = (_distinct_business_rows(typed_lines)
            .where(F.col("PRODUCTLINE").isNotNull() & (F.col("MSRP") > 0)))
    ratio = (F.col("PRICEEACH") / F.col("MSRP")).cast("double")
    return (rows.groupBy("PRODUCTLINE")
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(ratio).alias("mean_price_to_msrp"),
                 F.count(F.when(F.col("PRICEEACH") < F.col("MSRP"), F.lit(1))).alias("below_msrp"),
                 F.count(F.when(F.col("PRICEEACH") > F.col("MSRP"), F.lit(1))).alias("above_msrp"))
            .orderBy("PRODUCTLINE"))


# ------------------------------------------------------------------ SQL

_STAR_CTES = f"""
WITH fact_sales AS ({star.FACT_SALES_SQL}),
dim_product AS ({star.DIM_PRODUCT_SQL}),
fact_sales_by_location AS ({star.FACT_SALES_BY_LOCATION_SQL}),
dim_location AS ({star.DIM_LOCATION_SQL}),
fact_customer_order AS ({star.FACT_CUSTOMER_ORDER_SQL})
"""

SALES_BY_PRODUCT_LINE_SQL = _STAR_CTES + """
SELECT p.PRODUCTLINE, CAST(sum(f.SALES) AS DECIMAL(25,2)) AS total_sales,
       CAST(sum(f.QUANTITYORDERED) AS BIGINT) AS total_quantity
FROM fact_sales f JOIN dim_product p ON f.PRODUCTCODE = p.PRODUCTCODE
WHERE p.PRODUCTLINE IS NOT NULL AND f.SALES IS NOT NULL AND f.QUANTITYORDERED IS NOT NULL
GROUP BY p.PRODUCTLINE ORDER BY p.PRODUCTLINE
"""

PRODUCT_LINES_SQL = _STAR_CTES + """
SELECT DISTINCT p.PRODUCTLINE FROM fact_sales f JOIN dim_product p ON f.PRODUCTCODE = p.PRODUCTCODE
WHERE p.PRODUCTLINE IS NOT NULL ORDER BY 1
"""

PRODUCT_LINE_MONTHLY_SQL = _STAR_CTES + """
SELECT strftime(f.ORDERDATE, '%Y-%m') AS period,
       CAST(coalesce(sum(f.SALES), 0) AS DECIMAL(25,2)) AS total_sales
FROM fact_sales f JOIN dim_product p ON f.PRODUCTCODE = p.PRODUCTCODE
WHERE f.ORDERDATE IS NOT NULL
  AND p.PRODUCTLINE = (SELECT min(p2.PRODUCTLINE) FROM fact_sales f2
                       JOIN dim_product p2 ON f2.PRODUCTCODE = p2.PRODUCTCODE)
GROUP BY 1 ORDER BY 1
"""

SALES_BY_PRODUCT_LINE_MONTH_SQL = _STAR_CTES + """
SELECT p.PRODUCTLINE, strftime(f.ORDERDATE, '%Y-%m') AS period,
       CAST(coalesce(sum(f.SALES), 0) AS DECIMAL(25,2)) AS total_sales
FROM fact_sales f JOIN dim_product p ON f.PRODUCTCODE = p.PRODUCTCODE
WHERE f.ORDERDATE IS NOT NULL AND p.PRODUCTLINE IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

_TREND_SQL = """
SELECT {keys} period, time_index, actual,
       round_even(my + coalesce(b, 0) * (time_index - mx), 2) AS predicted
FROM (SELECT *, avg(CAST(time_index AS DOUBLE)) OVER w AS mx, avg(CAST(actual AS DOUBLE)) OVER w AS my,
             CASE WHEN count(*) OVER w > 1
                  THEN regr_slope(CAST(actual AS DOUBLE), CAST(time_index AS DOUBLE)) OVER w END AS b
      FROM monthly WINDOW w AS (PARTITION BY {part}))
ORDER BY {keys} period
"""

SALES_TREND_SQL = _STAR_CTES + """,
monthly AS (SELECT strftime(ORDERDATE, '%Y-%m') AS period,
                   CAST(year(ORDERDATE) * 12 + month(ORDERDATE) AS INTEGER) AS time_index,
                   CAST(sum(SALES) AS DECIMAL(25,2)) AS actual
            FROM fact_sales WHERE ORDERDATE IS NOT NULL AND SALES IS NOT NULL GROUP BY 1, 2)
""" + _TREND_SQL.format(keys="", part="1")

PRODUCT_LINE_TREND_SQL = _STAR_CTES + """,
monthly AS (SELECT p.PRODUCTLINE, strftime(f.ORDERDATE, '%Y-%m') AS period,
                   CAST(year(f.ORDERDATE) * 12 + month(f.ORDERDATE) AS INTEGER) AS time_index,
                   CAST(sum(f.SALES) AS DECIMAL(25,2)) AS actual
            FROM fact_sales f JOIN dim_product p ON f.PRODUCTCODE = p.PRODUCTCODE
            WHERE f.ORDERDATE IS NOT NULL AND f.SALES IS NOT NULL AND p.PRODUCTLINE IS NOT NULL
            GROUP BY 1, 2, 3)
""" + _TREND_SQL.format(keys="PRODUCTLINE,", part="PRODUCTLINE")

TOP_PRODUCTS_PER_LINE_SQL = _STAR_CTES + """
SELECT PRODUCTLINE, CAST(rank AS INTEGER) AS rank, PRODUCTCODE, total_sales FROM (
  SELECT p.PRODUCTLINE, f.PRODUCTCODE, CAST(sum(f.SALES) AS DECIMAL(25,2)) AS total_sales,
         row_number() OVER (PARTITION BY p.PRODUCTLINE ORDER BY sum(f.SALES) DESC, f.PRODUCTCODE) AS rank
  FROM fact_sales f JOIN dim_product p ON f.PRODUCTCODE = p.PRODUCTCODE
  WHERE p.PRODUCTLINE IS NOT NULL AND f.SALES IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 5 ORDER BY 1, 2
"""

_COUNTRY_KEPT = """
kept AS (SELECT l.COUNTRY, strftime(f.ORDERDATE, '%Y-%m') AS period, f.SALES
         FROM fact_sales_by_location f JOIN dim_location l ON f.CUSTOMERNAME = l.CUSTOMERNAME
         WHERE l.COUNTRY IS NOT NULL AND f.ORDERDATE IS NOT NULL)
"""

SALES_BY_COUNTRY_SQL = _STAR_CTES + """
SELECT l.COUNTRY, CAST(sum(f.SALES) AS DECIMAL(25,2)) AS total_sales
FROM fact_sales_by_location f JOIN dim_location l ON f.CUSTOMERNAME = l.CUSTOMERNAME
WHERE l.COUNTRY IS NOT NULL AND f.SALES IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SALES_BY_COUNTRY_MONTH_SQL = _STAR_CTES + "," + _COUNTRY_KEPT + """
SELECT c.COUNTRY, p.period, CAST(coalesce(sum(k.SALES), 0) AS DECIMAL(25,2)) AS total_sales
FROM (SELECT DISTINCT COUNTRY FROM kept) c CROSS JOIN (SELECT DISTINCT period FROM kept) p
LEFT JOIN kept k ON k.COUNTRY = c.COUNTRY AND k.period = p.period
GROUP BY 1, 2 ORDER BY 1, 2
"""

SALES_TREND_BY_COUNTRY_SQL = _STAR_CTES + "," + _COUNTRY_KEPT + """,
monthly AS (SELECT COUNTRY, period,
                   CAST(CAST(left(period, 4) AS INTEGER) * 12 + CAST(right(period, 2) AS INTEGER) AS INTEGER) AS time_index,
                   CAST(coalesce(sum(SALES), 0) AS DECIMAL(25,2)) AS actual
            FROM kept GROUP BY 1, 2)
""" + _TREND_SQL.format(keys="COUNTRY,", part="COUNTRY")

SALES_BY_CUSTOMER_ALL_LINES_SQL = _STAR_CTES + """
SELECT CUSTOMERNAME, CAST(sum(SALES) AS DECIMAL(25,2)) AS total_sales FROM fact_customer_order
WHERE CUSTOMERNAME IS NOT NULL AND SALES IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOP_CUSTOMERS_BY_SALES_SQL = _STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, CUSTOMERNAME) AS INTEGER) AS rank,
       CUSTOMERNAME, total_sales
FROM (SELECT CUSTOMERNAME, CAST(sum(SALES) AS DECIMAL(25,2)) AS total_sales FROM fact_customer_order
      WHERE CUSTOMERNAME IS NOT NULL AND SALES IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""

_TYPED_CTE = f"WITH typed AS ({TYPED_ORDER_LINES_SQL})"

SALES_BY_COUNTRY_PRODUCT_LINE_SQL = _TYPED_CTE + """
SELECT COUNTRY, PRODUCTLINE, count(*) AS lines,
       CAST(sum(QUANTITYORDERED * PRICEEACH) AS DECIMAL(25,2)) AS total_sales
FROM (SELECT DISTINCT * EXCLUDE (LINE_POS, EXTRACT_DATE) FROM typed)
WHERE COUNTRY IS NOT NULL AND PRODUCTLINE IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

SALES_SUBTOTALS_SQL = _TYPED_CTE + """
SELECT COUNTRY, PRODUCTLINE, strftime(ORDERDATE, '%Y-%m') AS period, count(*) AS lines,
       count(DISTINCT ORDERNUMBER) AS orders, count(DISTINCT CUSTOMERNAME) AS customers,
       CAST(sum(QUANTITYORDERED * PRICEEACH) AS DECIMAL(25,2)) AS total_sales
FROM (SELECT DISTINCT * EXCLUDE (LINE_POS, EXTRACT_DATE) FROM typed)
WHERE COUNTRY IS NOT NULL AND PRODUCTLINE IS NOT NULL GROUP BY CUBE (1, 2, 3)
"""

SALES_BY_DEAL_SIZE_MONTH_SQL = _TYPED_CTE + """
SELECT DEALSIZE, strftime(ORDERDATE, '%Y-%m') AS period, count(*) AS lines,
       CAST(sum(SALES) AS DECIMAL(25,2)) AS total_sales
FROM (SELECT DISTINCT * EXCLUDE (LINE_POS, EXTRACT_DATE) FROM typed)
WHERE DEALSIZE IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

# The exact counts the estimates are checked against.
EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL = _TYPED_CTE + """
SELECT strftime(ORDERDATE, '%Y-%m') AS period, count(DISTINCT CUSTOMERNAME) AS customers
FROM typed GROUP BY 1 ORDER BY 1
"""

MONTHLY_SALES_GROWTH_SQL = _STAR_CTES + """,
monthly AS (SELECT p.PRODUCTLINE, strftime(f.ORDERDATE, '%Y-%m') AS period,
                   CAST(coalesce(sum(f.SALES), 0) AS DECIMAL(25,2)) AS total_sales
            FROM fact_sales f JOIN dim_product p ON f.PRODUCTCODE = p.PRODUCTCODE
            WHERE f.ORDERDATE IS NOT NULL AND p.PRODUCTLINE IS NOT NULL GROUP BY 1, 2)
SELECT PRODUCTLINE, period, total_sales, previous_total,
       CASE WHEN previous_total <> 0
            THEN CAST((total_sales - previous_total) / previous_total AS DOUBLE) END AS growth
FROM (SELECT m.*, p.total_sales AS previous_total FROM monthly m
      LEFT JOIN monthly p ON m.PRODUCTLINE = p.PRODUCTLINE
       AND p.period = strftime(strptime(m.period, '%Y-%m') - INTERVAL 1 MONTH, '%Y-%m'))
ORDER BY 1, 2
"""

CUSTOMER_RECENCY_SQL = _TYPED_CTE + """
SELECT CUSTOMERNAME, min(ORDERDATE) AS first_order, max(ORDERDATE) AS last_order,
       count(DISTINCT ORDERNUMBER) AS orders,
       CAST(sum(QUANTITYORDERED * PRICEEACH) AS DECIMAL(25,2)) AS revenue,
       CAST((SELECT max(EXTRACT_DATE) FROM typed) - max(ORDERDATE) AS INTEGER) AS days_since_last_order
FROM (SELECT DISTINCT * EXCLUDE (LINE_POS, EXTRACT_DATE) FROM typed)
GROUP BY 1 ORDER BY 1
"""

COUNTRY_SERIES_SQL = f"""
SELECT COUNTRY, list(period ORDER BY period) AS periods, list(total_sales ORDER BY period) AS totals,
       '{{"label":' || to_json(COUNTRY) || ',"data":['
         || string_agg(CAST(total_sales AS VARCHAR), ',' ORDER BY period) || ']}}' AS json
FROM ({SALES_BY_COUNTRY_MONTH_SQL}) GROUP BY 1 ORDER BY 1
"""

PRICE_VS_MSRP_BY_PRODUCT_LINE_SQL = _TYPED_CTE + """
SELECT PRODUCTLINE, count(*) AS lines, avg(CAST(PRICEEACH AS DOUBLE) / CAST(MSRP AS DOUBLE)) AS mean_price_to_msrp,
       count(*) FILTER (WHERE PRICEEACH < MSRP) AS below_msrp,
       count(*) FILTER (WHERE PRICEEACH > MSRP) AS above_msrp
FROM (SELECT DISTINCT * EXCLUDE (LINE_POS, EXTRACT_DATE) FROM typed)
WHERE PRODUCTLINE IS NOT NULL AND MSRP > 0 GROUP BY 1 ORDER BY 1
"""

PRODUCT_LINE_FORECAST_SQL = f"""
WITH p AS (SELECT period, CAST(left(period, 4) AS INTEGER) * 12 + CAST(right(period, 2) AS INTEGER) AS x, actual
           FROM ({PRODUCT_LINE_TREND_SQL})
           WHERE PRODUCTLINE = (SELECT min(PRODUCTLINE) FROM ({star.DIM_PRODUCT_SQL}))),
f AS (SELECT avg(CAST(actual AS DOUBLE)) AS my, avg(x) AS mx,
             coalesce(regr_slope(CAST(actual AS DOUBLE), x), 0) AS b FROM p),
a AS (SELECT * FROM p UNION ALL
      SELECT format('{{:04d}}-{{:02d}}', (x - 1) // 12, (x - 1) % 12 + 1), x, NULL
      FROM (SELECT (SELECT max(x) FROM p) + i AS x FROM range(1, 13) t(i)) WHERE x IS NOT NULL)
SELECT period, CAST(x AS INTEGER) AS time_index, CAST(actual AS DECIMAL(25,2)) AS actual,
       round_even(my + b * (x - mx), 2) AS predicted FROM a, f ORDER BY period
"""
