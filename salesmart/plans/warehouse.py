"""Loads of the star tables into the keyed warehouse.

Each load is ``(star table, parents, current target) -> LoadResult``: the
merged table and the batch rows it refused, each with the first check it
failed. Loads only insert and replace; nothing is deleted, and loading the
same batch twice gives the same table. A load that needs parents must be
given the parent tables after their own load.

Foreign keys are checked with one left join per parent (``flag_parent``);
the batch is reduced to one row per key with ``max_by`` on LINE_POS, so the
last row in file order wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dedup import last_per_key
from salesmart.operators.parents import any_null, first_failure, flag_parent, null_spread
from salesmart.operators.upsert import upsert
from salesmart.plans import star
from salesmart.schemas import CUSTOMER, LOCATION, PRODUCT, SALES_BY_LOCATION, SALES_FACT

REJECT_COLUMNS = ["LINE_POS", "reason"]

# Salt buckets for joins whose batch key is skewed (customer, product, date)
# against a dimension-sized parent set, which is repeated once per bucket.
SKEW_BUCKETS = 16


@dataclass
class LoadResult:
    """A merged warehouse table and the batch rows its load refused.

    ``checked`` is the batch with its checks applied, from which both are
    derived; a job that writes both keeps it cached meanwhile, so the batch
    is computed once.
    """

    table: DataFrame
    rejects: DataFrame
    checked: DataFrame | None = None


def customer_batch(dim_customer: DataFrame) -> DataFrame:
    """The customer dimension renamed to warehouse columns."""
    return dim_customer.select(
        F.col("CUSTOMERNAME").alias("customer_name"),
        F.col("CONTACTFIRSTNAME").alias("contact_first_name"),
        F.col("CONTACTLASTNAME").alias("contact_last_name"),
        F.col("PHONE").alias("phone"), F.col("ADDRESSLINE1").alias("address"),
        F.col("CITY").alias("city"), F.col("COUNTRY").alias("country"),
        F.col("DEALSIZE").alias("deal_size"))


def product_batch(dim_product: DataFrame) -> DataFrame:
    """The product dimension renamed to warehouse columns."""
    return dim_product.select(F.col("PRODUCTCODE").alias("product_code"),
                              F.col("PRODUCTLINE").alias("product_line"),
                              F.col("MSRP").alias("msrp"))


def calendar_batch(dim_time: DataFrame) -> DataFrame:
    """The time dimension renamed to warehouse columns."""
    return dim_time.select(F.col("ORDERDATE").alias("order_date"),
                           F.col("MONTH").cast("int").alias("month"),
                           F.col("YEAR").cast("int").alias("year"))


def location_batch(dim_location: DataFrame) -> DataFrame:
    """The location dimension renamed to warehouse columns."""
    return dim_location.select(F.col("CUSTOMERNAME").alias("customer_name"),
                               F.col("PRODUCTLINE").alias("product_line"),
                               F.col("COUNTRY").alias("country"),
                               F.col("ADDRESSLINE1").alias("address"))


def _dimension_load(batch: DataFrame, target: DataFrame, key: str) -> LoadResult:
    fields = batch.columns
    checked = batch.withColumn("_incomplete", any_null(fields))
    complete = checked.where(~F.col("_incomplete")).drop("_incomplete")
    refused = checked.where(F.col("_incomplete")).select(key, F.lit("null field").alias("reason"))
    return LoadResult(upsert(target, complete, [key]), refused, checked)


def load_customer(dim_customer: DataFrame, customers: DataFrame) -> LoadResult:
    """Upsert the customer dimension by exact name; rows with a null field are refused."""
    return _dimension_load(customer_batch(dim_customer), customers.select(*CUSTOMER.fieldNames()),
                           "customer_name")


def load_product(dim_product: DataFrame, products: DataFrame) -> LoadResult:
    """Upsert the product dimension by exact code; rows with a null field are refused."""
    return _dimension_load(product_batch(dim_product), products.select(*PRODUCT.fieldNames()),
                           "product_code")


def load_time(dim_time: DataFrame, calendar: DataFrame) -> LoadResult:
    """Upsert the observed order dates into the calendar."""
    return _dimension_load(calendar_batch(dim_time), calendar.select("order_date", "month", "year"),
                           "order_date")


def load_location(dim_location: DataFrame, locations: DataFrame | None = None) -> LoadResult:
    """Load the location dimension keyed by customer name (a new, empty table by default)."""
    batch = location_batch(dim_location)
    if locations is None:
        locations = batch.sparkSession.createDataFrame([], LOCATION)
    return _dimension_load(batch, locations.select(*LOCATION.fieldNames()), "customer_name")


def load_customer_order(fact_customer_order: DataFrame, customers: DataFrame,
                        orders: DataFrame) -> LoadResult:
    """Upsert customer orders: one customer and the last supplied amount per order.

    Checks, first failure wins: a null order, amount or day count
    (``null field``); a customer that is null or not in ``customers``
    (``unknown customer``); a customer other than the order's owner
    (``order of another customer``). The owner is the customer already stored
    for the order, else the customer of its first batch row (least LINE_POS)
    that passed the first two checks. Of an order's accepted rows the one with
    the greatest LINE_POS sets the amount and day count, so an order with many
    lines keeps one line's amount.
    """
    # A few customers hold a large share of the lines: salt the name join.
    batch = flag_parent(fact_customer_order, customers, ["CUSTOMERNAME"], ["customer_name"],
                        "_known", buckets=SKEW_BUCKETS, growing=True)
    early = first_failure([
        (any_null(["ORDERNUMBER", "SALES", "DAYS_SINCE_LASTORDER"]), "null field"),
        (~F.col("_known"), "unknown customer"),
    ])
    batch = batch.withColumn("reason", early)
    stored = orders.select(F.col("order_number").alias("_order"),
                           F.col("customer_name").alias("_stored_owner"))
    batch = batch.withColumn("_salt", null_spread(["ORDERNUMBER"]))
    # Orders grow with the business, so they are never broadcast.
    stored = stored.withColumn("_ssalt", F.lit(0).cast("long")).hint("merge")
    batch = batch.join(stored, (batch["ORDERNUMBER"] == stored["_order"])
                       & (batch["_salt"] == stored["_ssalt"]), "left").drop("_order", "_ssalt")
    # First passing row per order, within the order's partition; rows without
    # an order number are already refused and are spread by their salt.
    w = Window.partitionBy("ORDERNUMBER", "_salt")
    first_name = F.min_by(F.when(F.col("reason").isNull(), F.col("CUSTOMERNAME")),
                          F.when(F.col("reason").isNull(), F.col("LINE_POS"))).over(w)
    owner = F.coalesce(F.col("_stored_owner"), first_name)
    batch = batch.withColumn(
        "reason", F.coalesce(F.col("reason"),
                             F.when(F.col("CUSTOMERNAME") != owner,
                                    F.lit("order of another customer"))))
    accepted = batch.where(F.col("reason").isNull())
    winners = (last_per_key(accepted, ["ORDERNUMBER"],
                            ["CUSTOMERNAME", "SALES", "DAYS_SINCE_LASTORDER"])
               .select(F.col("ORDERNUMBER").alias("order_number"),
                       F.col("CUSTOMERNAME").alias("customer_name"),
                       F.col("SALES").alias("sales"),
                       F.col("DAYS_SINCE_LASTORDER").alias("days_since_last_order")))
    rejects = batch.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return LoadResult(upsert(orders.select(*winners.columns), winners, ["order_number"]), rejects,
                      batch)


def load_sales_fact(fact_sales: DataFrame, orders: DataFrame, products: DataFrame,
                    calendar: DataFrame, booked: DataFrame) -> LoadResult:
    """Upsert sales facts after checking order, product and date parents, in that order.

    Reasons: ``unknown order``, ``unknown product``, ``unknown date`` (a null
    key counts as unknown), then ``null field`` for a null quantity, price or
    amount. Among accepted rows of one (order, product, date) the greatest
    LINE_POS wins.
    """
    batch = flag_parent(fact_sales, orders, ["ORDERNUMBER"], ["order_number"], "_has_order",
                        growing=True)
    # Few products and dates carry many lines each: salt those joins too.
    batch = flag_parent(batch, products, ["PRODUCTCODE"], ["product_code"], "_has_product",
                        buckets=SKEW_BUCKETS)
    batch = flag_parent(batch, calendar, ["ORDERDATE"], ["order_date"], "_has_date",
                        buckets=SKEW_BUCKETS)
    batch = batch.withColumn("reason", first_failure([
        (~F.col("_has_order"), "unknown order"),
        (~F.col("_has_product"), "unknown product"),
        (~F.col("_has_date"), "unknown date"),
        (any_null(["QUANTITYORDERED", "PRICEEACH", "SALES"]), "null field"),
    ]))
    key = ["ORDERNUMBER", "PRODUCTCODE", "ORDERDATE"]
    winners = (last_per_key(batch.where(F.col("reason").isNull()), key,
                            ["QUANTITYORDERED", "PRICEEACH", "SALES"])
               .select(*[F.col(s).alias(t) for s, t in zip(
                   key + ["QUANTITYORDERED", "PRICEEACH", "SALES"], SALES_FACT.fieldNames())]))
    rejects = batch.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return LoadResult(upsert(booked.select(*SALES_FACT.fieldNames()), winners,
                             ["order_number", "product_code", "order_date"]), rejects, batch)


def load_sales_by_location(fact_sales_by_location: DataFrame,
                           target: DataFrame | None = None) -> LoadResult:
    """Load location facts keyed by (order, customer, date), the last row per key winning.

    Rows with a null in any field are refused; no parent is checked.
    """
    fields = ["ORDERNUMBER", "CUSTOMERNAME", "ORDERDATE", "QUANTITYORDERED", "PRICEEACH", "SALES"]
    key = fields[:3]
    facts = fact_sales_by_location.withColumn("_incomplete", any_null(fields))
    winners = (last_per_key(facts.where(~F.col("_incomplete")), key, fields[3:])
               .select(*[F.col(s).alias(t) for s, t in zip(fields, SALES_BY_LOCATION.fieldNames())]))
    rejects = facts.where(F.col("_incomplete")).select("LINE_POS", F.lit("null field").alias("reason"))
    if target is None:
        target = facts.sparkSession.createDataFrame([], SALES_BY_LOCATION)
    return LoadResult(upsert(target.select(*SALES_BY_LOCATION.fieldNames()), winners,
                             ["order_number", "customer_name", "order_date"]), rejects, facts)


def warehouse_rejects(customer_order: LoadResult, sales_fact: LoadResult,
                      sales_by_location: LoadResult) -> DataFrame:
    """Every fact row the loads refused, tagged with its load."""
    parts = [r.rejects.select(F.lit(name).alias("load"), "LINE_POS", "reason")
             for name, r in (("customer_order", customer_order), ("sales_fact", sales_fact),
                             ("sales_by_location", sales_by_location))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Warehouse:
    """The seven warehouse tables after a load, with each load's refusals."""

    customer: LoadResult
    customer_order: LoadResult
    product: LoadResult
    time: LoadResult
    sales_fact: LoadResult
    location: LoadResult
    sales_by_location: LoadResult

    def items(self):
        """(name, result) of each load that ran, in load order."""
        pairs = [("customer", self.customer), ("customer_order", self.customer_order),
                 ("product", self.product), ("time", self.time),
                 ("sales_fact", self.sales_fact), ("location", self.location),
                 ("sales_by_location", self.sales_by_location)]
        return [(name, r) for name, r in pairs if r is not None]


# Loads in dependency order: each wave only needs the waves before it, so
# the loads of one wave may run at the same time. Orders need customers;
# sales facts need orders, products and dates; the rest need nothing.
LOAD_WAVES = [["customer"],
              ["customer_order", "product", "time", "location", "sales_by_location"],
              ["sales_fact"]]


def _builders(stars: dict[str, DataFrame], targets: dict[str, DataFrame], done: dict):
    return {
        "customer": lambda: load_customer(stars["dim_customer"], targets["customer_accounts"]),
        "product": lambda: load_product(stars["dim_product"], targets["product_catalog"]),
        "time": lambda: load_time(stars["dim_time"], targets["loaded_dates"]),
        "location": lambda: load_location(stars["dim_location"], targets.get("locations")),
        "sales_by_location": lambda: load_sales_by_location(
            stars["fact_sales_by_location"], targets.get("sales_by_location")),
        "customer_order": lambda: load_customer_order(
            stars["fact_customer_order"], done["customer"].table, targets["order_headers"]),
        "sales_fact": lambda: load_sales_fact(
            stars["fact_sales"], done["customer_order"].table, done["product"].table,
            done["time"].table, targets["booked_sales"]),
    }


def load_all(stars: dict[str, DataFrame], targets: dict[str, DataFrame], stage=None,
             include=None, run_wave=None) -> Warehouse:
    """Run the seven loads in dependency order.

    ``stars`` holds the star tables by name and ``targets`` the warehouse tables
    (customer_accounts, order_headers, product_catalog, loaded_dates,
    booked_sales and, once there are any, locations and sales_by_location). ``stage(name, result)`` may store a merged table and return
    it read back; later loads then see the stored parents instead of
    recomputing them. ``include`` limits the loads to the named tables (their
    parents must be included too); the others are left as None.
    ``run_wave(tasks)`` runs one wave's callables and returns their results
    in order; by default one after another.
    """
    stage = stage or (lambda name, result: result)
    run_wave = run_wave or (lambda tasks: [task() for task in tasks])
    done: dict = {}
    builders = _builders(stars, targets, done)
    for wave in LOAD_WAVES:
        names = [n for n in wave if include is None or n in include]
        tasks = [(lambda n=n: stage(n, builders[n]())) for n in names]
        done.update(zip(names, run_wave(tasks)))
    return Warehouse(*[done.get(n) for n in ("customer", "customer_order", "product", "time",
                                            "sales_fact", "location", "sales_by_location")])


def build_stars(lines: DataFrame) -> dict[str, DataFrame]:
    """All eight star tables of the extract, as lazy plans."""
    tables = {}
    for group in (star.SALES_STAR, star.CUSTOMER_ORDER_STAR, star.LOCATION_STAR):
        for name, build in group.items():
            tables[name] = build(lines)
    return tables


# DuckDB statements of each load over views of the extract and the warehouse.

_CUSTOMER_BATCH_SQL = f"""
SELECT CUSTOMERNAME AS customer_name, CONTACTFIRSTNAME AS contact_first_name,
       CONTACTLASTNAME AS contact_last_name, PHONE AS phone, ADDRESSLINE1 AS address,
       CITY AS city, COUNTRY AS country, DEALSIZE AS deal_size
FROM ({star.DIM_CUSTOMER_SQL})
"""

LOAD_CUSTOMER_SQL = f"""
WITH batch AS (SELECT * FROM ({_CUSTOMER_BATCH_SQL}) b
               WHERE NOT EXISTS (SELECT 1 FROM (SELECT UNNEST([contact_first_name, contact_last_name,
                     phone, address, city, country, deal_size]) AS v) WHERE v IS NULL))
SELECT * FROM customer_accounts t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.customer_name = t.customer_name)
UNION ALL SELECT * FROM batch
"""

LOAD_PRODUCT_SQL = f"""
WITH batch AS (SELECT PRODUCTCODE AS product_code, PRODUCTLINE AS product_line, MSRP AS msrp
               FROM ({star.DIM_PRODUCT_SQL}) WHERE PRODUCTLINE IS NOT NULL AND MSRP IS NOT NULL)
SELECT * FROM product_catalog t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.product_code = t.product_code)
UNION ALL SELECT * FROM batch
"""

LOAD_TIME_SQL = f"""
WITH batch AS (SELECT ORDERDATE AS order_date, MONTH AS month, YEAR AS year FROM ({star.DIM_TIME_SQL}))
SELECT * FROM loaded_dates t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.order_date = t.order_date)
UNION ALL SELECT * FROM batch
"""

_CUSTOMER_ORDER_CHECKED_SQL = f"""
WITH customers AS ({LOAD_CUSTOMER_SQL}),
b1 AS (SELECT f.*, CASE WHEN ORDERNUMBER IS NULL OR SALES IS NULL OR DAYS_SINCE_LASTORDER IS NULL THEN 'null field'
                        WHEN CUSTOMERNAME IS NULL OR NOT EXISTS (SELECT 1 FROM customers c
                             WHERE c.customer_name = f.CUSTOMERNAME) THEN 'unknown customer' END AS r1
       FROM ({star.FACT_CUSTOMER_ORDER_SQL}) f),
firsts AS (SELECT ORDERNUMBER, arg_min(CUSTOMERNAME, LINE_POS) AS first_name FROM b1 WHERE r1 IS NULL GROUP BY 1),
checked AS (SELECT b1.*, coalesce(r1, CASE WHEN b1.CUSTOMERNAME <> coalesce(h.customer_name, fi.first_name)
                                      THEN 'order of another customer' END) AS reason
            FROM b1 LEFT JOIN order_headers h ON h.order_number = b1.ORDERNUMBER
                    LEFT JOIN firsts fi ON fi.ORDERNUMBER = b1.ORDERNUMBER)
"""

LOAD_CUSTOMER_ORDER_SQL = _CUSTOMER_ORDER_CHECKED_SQL + """,
winners AS (SELECT ORDERNUMBER AS order_number, CUSTOMERNAME AS customer_name, SALES AS sales,
                   DAYS_SINCE_LASTORDER AS days_since_last_order FROM checked WHERE reason IS NULL
            QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER ORDER BY LINE_POS DESC) = 1)
SELECT * FROM order_headers t WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.order_number = t.order_number)
UNION ALL SELECT * FROM winners
"""

_SALES_FACT_CHECKED_SQL = f"""
WITH orders AS ({LOAD_CUSTOMER_ORDER_SQL}),
products AS ({LOAD_PRODUCT_SQL}),
dates AS ({LOAD_TIME_SQL}),
checked AS (
  SELECT f.*, CASE WHEN ORDERNUMBER IS NULL OR NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_number = f.ORDERNUMBER)
                   THEN 'unknown order'
                   WHEN PRODUCTCODE IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_code = f.PRODUCTCODE)
                   THEN 'unknown product'
                   WHEN ORDERDATE IS NULL OR NOT EXISTS (SELECT 1 FROM dates d WHERE d.order_date = f.ORDERDATE)
                   THEN 'unknown date'
                   WHEN QUANTITYORDERED IS NULL OR PRICEEACH IS NULL OR SALES IS NULL THEN 'null field' END AS reason
  FROM ({star.FACT_SALES_SQL}) f)
"""

LOAD_SALES_FACT_SQL = _SALES_FACT_CHECKED_SQL + """,
winners AS (SELECT ORDERNUMBER AS order_number, PRODUCTCODE AS product_code, ORDERDATE AS order_date,
                   QUANTITYORDERED AS quantity_ordered, PRICEEACH AS price_each, SALES AS sales
            FROM checked WHERE reason IS NULL
            QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, PRODUCTCODE, ORDERDATE ORDER BY LINE_POS DESC) = 1)
SELECT * FROM booked_sales t WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.order_number = t.order_number
      AND w.product_code = t.product_code AND w.order_date = t.order_date)
UNION ALL SELECT * FROM winners
"""

LOAD_LOCATION_SQL = f"""
SELECT CUSTOMERNAME AS customer_name, PRODUCTLINE AS product_line, COUNTRY AS country, ADDRESSLINE1 AS address
FROM ({star.DIM_LOCATION_SQL}) WHERE PRODUCTLINE IS NOT NULL AND COUNTRY IS NOT NULL AND ADDRESSLINE1 IS NOT NULL
"""

_LOCATION_NULLS = ("ORDERNUMBER IS NULL OR CUSTOMERNAME IS NULL OR ORDERDATE IS NULL "
                   "OR QUANTITYORDERED IS NULL OR PRICEEACH IS NULL OR SALES IS NULL")

LOAD_SALES_BY_LOCATION_SQL = f"""
SELECT ORDERNUMBER AS order_number, CUSTOMERNAME AS customer_name, ORDERDATE AS order_date,
       QUANTITYORDERED AS quantity_ordered, PRICEEACH AS price_each, SALES AS sales
FROM ({star.FACT_SALES_BY_LOCATION_SQL}) WHERE NOT ({_LOCATION_NULLS})
QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, CUSTOMERNAME, ORDERDATE ORDER BY LINE_POS DESC) = 1
"""

WAREHOUSE_REJECTS_SQL = f"""
SELECT 'customer_order' AS load, LINE_POS, reason FROM (
  {_CUSTOMER_ORDER_CHECKED_SQL} SELECT * FROM checked) WHERE reason IS NOT NULL
UNION ALL
SELECT 'sales_fact', LINE_POS, reason FROM (
  {_SALES_FACT_CHECKED_SQL} SELECT * FROM checked) WHERE reason IS NOT NULL
UNION ALL
SELECT 'sales_by_location', LINE_POS, 'null field' FROM ({star.FACT_SALES_BY_LOCATION_SQL})
WHERE {_LOCATION_NULLS}
"""

CUSTOMER_ACCOUNT_CHANGES_SQL = f"""
WITH b AS ({_CUSTOMER_BATCH_SQL})
SELECT coalesce(b.customer_name, t.customer_name) AS customer_name,
       CASE WHEN b.customer_name IS NOT NULL AND (b.contact_first_name IS NULL OR b.contact_last_name IS NULL
                 OR b.phone IS NULL OR b.address IS NULL OR b.city IS NULL OR b.country IS NULL
                 OR b.deal_size IS NULL) THEN 'not loaded'
            WHEN t.customer_name IS NULL THEN 'new'
            WHEN b.customer_name IS NULL THEN 'target only'
            WHEN b.contact_first_name = t.contact_first_name AND b.contact_last_name = t.contact_last_name
                 AND b.phone = t.phone AND b.address = t.address AND b.city = t.city
                 AND b.country = t.country AND b.deal_size = t.deal_size THEN 'unchanged'
            ELSE 'changed' END AS change
FROM b FULL JOIN customer_accounts t ON b.customer_name = t.customer_name ORDER BY 1
"""

PRODUCT_CATALOG_CHANGES_SQL = f"""
WITH b AS (SELECT PRODUCTCODE AS product_code, PRODUCTLINE AS product_line, MSRP AS msrp
           FROM ({star.DIM_PRODUCT_SQL}))
SELECT coalesce(b.product_code, t.product_code) AS product_code,
       CASE WHEN b.product_code IS NOT NULL AND (b.product_line IS NULL OR b.msrp IS NULL) THEN 'not loaded'
            WHEN t.product_code IS NULL THEN 'new'
            WHEN b.product_code IS NULL THEN 'target only'
            WHEN b.product_line = t.product_line AND b.msrp = t.msrp THEN 'unchanged'
            ELSE 'changed' END AS change
FROM b FULL JOIN product_catalog t ON b.product_code = t.product_code ORDER BY 1
"""

LOAD_WAREHOUSE_SQL = f"""
SELECT 'customer' AS "table", (SELECT count(*) FROM ({LOAD_CUSTOMER_SQL})) AS rows,
       (SELECT count(*) FROM ({_CUSTOMER_BATCH_SQL}) WHERE contact_first_name IS NULL
          OR contact_last_name IS NULL OR phone IS NULL OR address IS NULL OR city IS NULL
          OR country IS NULL OR deal_size IS NULL) AS rejected
UNION ALL SELECT 'customer_order', (SELECT count(*) FROM ({LOAD_CUSTOMER_ORDER_SQL})),
       (SELECT count(*) FROM ({_CUSTOMER_ORDER_CHECKED_SQL} SELECT * FROM checked) WHERE reason IS NOT NULL)
UNION ALL SELECT 'product', (SELECT count(*) FROM ({LOAD_PRODUCT_SQL})),
       (SELECT count(*) FROM ({star.DIM_PRODUCT_SQL}) WHERE PRODUCTLINE IS NULL OR MSRP IS NULL)
UNION ALL SELECT 'time', (SELECT count(*) FROM ({LOAD_TIME_SQL})), 0
UNION ALL SELECT 'sales_fact', (SELECT count(*) FROM ({LOAD_SALES_FACT_SQL})),
       (SELECT count(*) FROM ({_SALES_FACT_CHECKED_SQL} SELECT * FROM checked) WHERE reason IS NOT NULL)
UNION ALL SELECT 'location', (SELECT count(*) FROM ({LOAD_LOCATION_SQL})),
       (SELECT count(*) FROM ({star.DIM_LOCATION_SQL}) WHERE PRODUCTLINE IS NULL OR COUNTRY IS NULL
          OR ADDRESSLINE1 IS NULL)
UNION ALL SELECT 'sales_by_location', (SELECT count(*) FROM ({LOAD_SALES_BY_LOCATION_SQL})),
       (SELECT count(*) FROM ({star.FACT_SALES_BY_LOCATION_SQL}) WHERE {_LOCATION_NULLS})
"""
