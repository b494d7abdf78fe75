"""Jobs that write tables: star refreshes, warehouse loads, the daily run,
the CSV export and the resumable daily upsert of sales facts.

Every job writes to folders it is given and returns a small DataFrame that
reports what it wrote. Writes go to new folders and are committed by Spark's
``_SUCCESS`` marker; a job restarted after a stop reuses the folders that were
completed and redoes the rest, so reruns give the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.money import line_revenue
from salesmart.operators.parents import any_null
from salesmart.operators.upsert import merge_newest
from salesmart.plans import customers, star, validation
from salesmart.plans import segments as seg
from salesmart.plans import warehouse as wh
from salesmart.plans import warehouse_reports as whr
from salesmart.session import new_run_dir
from salesmart.sources import files
from salesmart.sources.csv import read_csv, read_plain_extract, write_csv
from salesmart.sources.tables import read_order_lines, read_table, read_warehouse

WAREHOUSE_TARGETS = ("customer_accounts", "order_headers", "product_catalog",
                     "loaded_dates", "booked_sales")


def write_counted(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written,
    observed during the write instead of by a second pass."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return seen.get["rows"]


def write_once(spark: SparkSession, df: DataFrame, path: str,
               run_id: str = "") -> tuple[DataFrame, int]:
    """Write ``df`` to ``path`` unless this run completed it before; read it back.

    A finished table carries a marker with its ``run_id``, so a rerun after a
    stop keeps it and a later run replaces it. Returns the stored table and its
    row count. Reading back cuts the lineage, so later steps start from stored
    rows.
    """
    marker = f"{path}/_RUN_{run_id}"
    if files.is_complete(spark, path) and files.exists(spark, marker):
        stored = spark.read.parquet(path)
        return stored, stored.count()
    rows = write_counted(df, path)
    files.touch(spark, marker)
    return spark.read.parquet(path), rows


def extract_run_id(lines: DataFrame) -> str:
    """Names the run of an extract by its files: their names, sizes and modification times.

    An extract that arrives or is corrected in place is a new run. Files are listed, not read.
    """
    spark = lines.sparkSession
    listed = spark.read.format("binaryFile").load(lines.inputFiles())
    count, content = listed.agg(F.count(F.lit(1)), F.sum(F.xxhash64(
        "path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{count}-{content}"


def _counts(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def run_together(tasks):
    """Run independent Spark actions from a few threads, so that their jobs
    share the cluster instead of queueing; results come back in task order.
    Spark schedules jobs from several threads at once."""
    tasks = list(tasks)
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(len(tasks), 8)) as pool:
        return list(pool.map(lambda task: task(), tasks))


# ------------------------------------------------------------ star refresh

def publish_star(spark: SparkSession, lines: DataFrame, builders: dict, out_dir: str) -> DataFrame:
    """Build and overwrite each star table of ``builders`` under ``out_dir``.

    The columns the tables read are bound by name (a missing one raises
    ``ValueError`` naming it) and read once: only they are persisted while
    the tables are built. Returns (table, rows).
    """
    bound = schemas.bind(lines, schemas.ORDER_LINES, star.input_columns(builders)).persist()
    try:
        names = list(builders)
        counts = run_together([(lambda n=n: write_counted(builders[n](bound), f"{out_dir}/{n}"))
                               for n in names])
        rows = list(zip(names, counts))
    finally:
        bound.unpersist()
    return _counts(spark, rows, "table string, rows bigint")


def star_from_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Overwrite the sales star from a plain CSV extract, where the order of rows
    tells which row comes first; return the facts with their product line and MSRP."""
    lines = read_plain_extract(spark, csv_dir, star.input_columns(star.SALES_STAR))
    run_together([(lambda n=n: write_counted(star.SALES_STAR[n](lines), f"{out_dir}/{n}"))
                  for n in star.SALES_STAR])
    facts, products = (spark.read.parquet(f"{out_dir}/{n}") for n in ("fact_sales", "dim_product"))
    return facts.join(products, "PRODUCTCODE", "left").select(
        *[c for c in facts.columns if c != "LINE_POS"], "PRODUCTLINE", "MSRP")


def merge_customer_names(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Store which spellings of a customer's name belong together, then add up their sales.

    The map from each spelling to its customer goes to ``<out_dir>/spellings``.
    """
    write_counted(customers.spelling_map(lines), f"{out_dir}/spellings")
    return customers.sales_by_merged_customer(lines, spark.read.parquet(f"{out_dir}/spellings"))


# ---------------------------------------------------------- warehouse load

def load_warehouse(spark: SparkSession, stars: dict[str, DataFrame],
                   targets: dict[str, DataFrame], out_dir: str,
                   include=None, run_id: str = "") -> DataFrame:
    """Run the seven loads in dependency order, writing each merged table and
    its refused rows under ``out_dir``; returns (table, rows, rejected).

    Each merged table is written before a later load reads it as a parent. A
    rerun with the same ``out_dir`` and ``run_id`` after a stop keeps the tables
    already completed and redoes the others; another ``run_id`` replaces all.
    """
    counts = {}

    def stage(name, result):
        if result.checked is not None:
            result.checked.persist()
        try:
            table, table_rows = write_once(spark, result.table, f"{out_dir}/{name}", run_id)
            rejects, rejected = write_once(spark, result.rejects, f"{out_dir}/rejects/{name}", run_id)
        finally:
            if result.checked is not None:
                result.checked.unpersist()
        counts[name] = (name, table_rows, rejected)
        return wh.LoadResult(table, rejects)

    loaded = wh.load_all(stars, targets, stage, include=include, run_wave=run_together)
    rows = [counts[name] for name, _ in loaded.items()]
    return _counts(spark, rows, "table string, rows bigint, rejected bigint")


# The stored table of a load that each target of the next load reads.
CARRIED = {"customer_accounts": "customer", "order_headers": "customer_order",
           "product_catalog": "product", "loaded_dates": "time", "booked_sales": "sales_fact",
           "locations": "location", "sales_by_location": "sales_by_location"}


def next_load(spark: SparkSession, stars: dict[str, DataFrame], initial: dict[str, DataFrame],
              warehouse_dir: str, run_id: str) -> tuple[str, DataFrame]:
    """Load a batch into the tables that the last finished load left.

    Each load writes all its tables to a new folder ``<warehouse_dir>/load=<n>``;
    the first one starts from ``initial``. A rerun with the ``run_id`` of the
    last finished load changes nothing, and a rerun after a stop goes on where
    that stopped. Returns the load's folder and its (table, rows, rejected).
    """
    finished = [int(name[5:]) for name in files.list_dirs(spark, warehouse_dir)
                if name.startswith("load=") and files.exists(spark, f"{warehouse_dir}/{name}/_FINISHED")]
    last = max(finished, default=0)
    again = last and files.exists(spark, f"{warehouse_dir}/load={last:06d}/_RUN_{run_id}")
    number = last if again else last + 1
    before = f"{warehouse_dir}/load={number - 1:06d}"
    targets = initial if number == 1 else {
        target: spark.read.parquet(f"{before}/{table}") for target, table in CARRIED.items()}
    out = f"{warehouse_dir}/load={number:06d}"
    counts = load_warehouse(spark, stars, targets, out, run_id=run_id)
    if not again:
        files.touch(spark, f"{out}/_RUN_{run_id}")
        files.touch(spark, f"{out}/_FINISHED")
    return out, counts


def warehouse_next_load(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load the extract, then the later extracts on top; report the booked sales.

    Each sale comes with its customer, product line and country as the tables
    stand after the second load.
    """
    targets = _targets(spark, data_dir)
    for name in ("order_lines", "order_lines_later"):
        lines = read_order_lines(spark, data_dir, name)
        last, _ = next_load(spark, wh.build_stars(lines), targets, out_dir, extract_run_id(lines))
    return whr.described_sales(*[spark.read.parquet(f"{last}/{name}") for name in
                                 ("sales_fact", "customer_order", "product", "location")])


def _targets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_warehouse(spark, data_dir, name) for name in WAREHOUSE_TARGETS}


def daily_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole daily run: read the extract once, publish the three stars,
    then load the warehouse from the published star tables.

    A rerun on the same extract resumes. A new extract replaces the star tables
    and is loaded into the warehouse tables that the last run left.
    Returns (layer, table, rows) for the eight star and seven warehouse tables.
    """
    run_id = extract_run_id(read_order_lines(spark, data_dir))
    builders = {**star.SALES_STAR, **star.CUSTOMER_ORDER_STAR, **star.LOCATION_STAR}
    lines = schemas.bind(read_table(spark, data_dir, "order_lines"), schemas.ORDER_LINES,
                         star.input_columns(builders)).persist()
    try:
        published = run_together([
            (lambda n=n: write_once(spark, builders[n](lines), f"{out_dir}/star/{n}", run_id)[1])
            for n in builders])
        rows = [("star", name, count) for name, count in zip(builders, published)]
    finally:
        lines.unpersist()
    stars = {name: spark.read.parquet(f"{out_dir}/star/{name}") for _, name, _ in rows}
    _, loaded = next_load(spark, stars, _targets(spark, data_dir), f"{out_dir}/warehouse", run_id)
    rows += [("warehouse", r["table"], r["rows"]) for r in loaded.collect()]
    return _counts(spark, rows, "layer string, table string, rows bigint")


# Each load with the loads whose tables it checks its rows against.
PARENTS = {
    "customer": {"customer"},
    "customer_order": {"customer", "customer_order"},
    "product": {"product"},
    "time": {"time"},
    "sales_fact": {"customer", "customer_order", "product", "time", "sales_fact"},
    "location": {"location"},
    "sales_by_location": {"sales_by_location"},
}


def load_one(spark: SparkSession, data_dir: str, out_dir: str, name: str) -> DataFrame:
    """Run one load after the loads of its parents and return its stored table.

    Each table is written to ``<out_dir>/<name>`` and the rows it refused, with
    their reasons, to ``<out_dir>/rejects/<name>``.
    """
    load_warehouse(spark, wh.build_stars(read_order_lines(spark, data_dir)), _targets(spark, data_dir),
                   out_dir, include=PARENTS[name], run_id=extract_run_id(read_order_lines(spark, data_dir)))
    return spark.read.parquet(f"{out_dir}/{name}")


def store_rejects(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the loads that check parents and store all rows they refused as one table."""
    checked = ("customer_order", "sales_fact", "sales_by_location")
    load_warehouse(spark, wh.build_stars(read_order_lines(spark, data_dir)), _targets(spark, data_dir),
                   out_dir, include=set().union(*(PARENTS[name] for name in checked)),
                   run_id=extract_run_id(read_order_lines(spark, data_dir)))
    results = [wh.LoadResult(spark.read.parquet(f"{out_dir}/{name}"),
                             spark.read.parquet(f"{out_dir}/rejects/{name}")) for name in checked]
    write_counted(wh.warehouse_rejects(*results), f"{out_dir}/warehouse_rejects")
    return spark.read.parquet(f"{out_dir}/warehouse_rejects")


def store_typed_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the lines fit to load and, with a reason each, the others; return the first table.

    They go to ``<out_dir>/typed`` and ``<out_dir>/quarantine``. The extract is read once.
    """
    lines = lines.persist()
    try:
        write_counted(validation.typed_order_lines(lines), f"{out_dir}/typed")
        write_counted(validation.quarantined_lines(lines), f"{out_dir}/quarantine")
    finally:
        lines.unpersist()
    return spark.read.parquet(f"{out_dir}/typed")


def segments_after_load(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load today's customer orders, then segment customers on the loaded amounts."""
    stars = wh.build_stars(read_order_lines(spark, data_dir))
    load_warehouse(spark, stars, _targets(spark, data_dir), out_dir,
                   include={"customer", "customer_order"}, run_id=extract_run_id(read_order_lines(spark, data_dir)))
    return seg.customer_segments(spark.read.parquet(f"{out_dir}/customer_order"))


def monthly_sales_after_load(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load today's sales facts and calendar, then report booked sales per month."""
    stars = wh.build_stars(read_order_lines(spark, data_dir))
    load_warehouse(spark, stars, _targets(spark, data_dir), out_dir,
                   include=PARENTS["sales_fact"], run_id=extract_run_id(read_order_lines(spark, data_dir)))
    return whr.monthly_sales(spark.read.parquet(f"{out_dir}/sales_fact"),
                             spark.read.parquet(f"{out_dir}/time"))


# ------------------------------------------------------------ load preview

def dimension_changes(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """What an upsert of ``batch`` into ``target`` would do to each key.

    ``not loaded`` for a batch row with a null field, else ``new``,
    ``target only``, ``unchanged`` or ``changed``.
    """
    fields = [c for c in batch.columns if c != key]
    b = batch.withColumn("_incomplete", any_null(batch.columns)).withColumn("_in_batch", F.lit(True))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns]) \
              .withColumn("_in_target", F.lit(True))
    joined = b.join(t, b[key] == t[f"_t_{key}"], "full")
    same = F.lit(True)
    for c in fields:
        same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    change = (F.when(F.col("_in_batch") & F.col("_incomplete"), F.lit("not loaded"))
              .when(F.col("_in_target").isNull(), F.lit("new"))
              .when(F.col("_in_batch").isNull(), F.lit("target only"))
              .when(same, F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return (joined.select(F.coalesce(F.col(key), F.col(f"_t_{key}")).alias(key), change.alias("change"))
            .orderBy(key))


# -------------------------------------------------------------- CSV export

def csv_roundtrip(dim_customer: DataFrame, out_dir: str) -> DataFrame:
    """Export the customer dimension as CSV and read it back unchanged."""
    path = f"{out_dir}/dim_customer_csv"
    write_csv(dim_customer, path)
    return read_csv(dim_customer.sparkSession, path, dim_customer.columns)


# ------------------------------------------------------ daily fact upsert

SALES_FACT_KEY = ["order_number", "product_code", "order_date"]
VERSION = ["_extract", "_pos"]


def extract_facts(typed_lines: DataFrame) -> DataFrame:
    """Typed lines mapped to warehouse sales facts, versioned by (extract day, LINE_POS)."""
    return typed_lines.select(
        F.col("ORDERNUMBER").alias("order_number"), F.col("PRODUCTCODE").alias("product_code"),
        F.col("ORDERDATE").alias("order_date"),
        F.col("QUANTITYORDERED").alias("quantity_ordered"), F.col("PRICEEACH").alias("price_each"),
        line_revenue().alias("sales"),
        F.col("EXTRACT_DATE").alias("_extract"), F.col("LINE_POS").alias("_pos"))


def versioned(target: DataFrame) -> DataFrame:
    """A warehouse sales-fact table with null versions: older than any extract row."""
    return target.select(*schemas.SALES_FACT.fieldNames(),
                         F.lit(None).cast("date").alias("_extract"),
                         F.lit(None).cast("long").alias("_pos"))


def write_step(facts: DataFrame, table_dir: str, step) -> None:
    """Write the facts of one extract or micro-batch to its own folder of the table.

    A step that is run again replaces its folder.
    """
    facts.write.mode("overwrite").parquet(f"{table_dir}/step={step}")


def current_facts(spark: SparkSession, table_dir: str, target: DataFrame) -> DataFrame:
    """The sales facts as the steps so far leave them: per key the newest row, else the target's."""
    facts = versioned(target)
    if files.list_dirs(spark, table_dir):
        facts = merge_newest(facts, spark.read.schema(facts.schema).parquet(table_dir), SALES_FACT_KEY, VERSION)
    return facts.select(*schemas.SALES_FACT.fieldNames())


def applied_extracts(spark: SparkSession, table_dir: str) -> list[str]:
    """The days whose extracts are in the table."""
    return [name[5:] for name in files.list_dirs(spark, table_dir)
            if files.is_complete(spark, f"{table_dir}/{name}")]


def apply_extracts(spark: SparkSession, typed_lines: DataFrame, target: DataFrame,
                   table_dir: str, max_steps: int | None = None) -> DataFrame:
    """Apply the daily extracts in ascending EXTRACT_DATE as upserts, one write each.

    A row replaces the current row of its (order, product, date) or is added;
    nothing is deleted and no parent is checked. The table is a Parquet table with
    a folder for each extract day, so an extract costs its own size. One extract
    keeps few cores busy, so the next ones are written meanwhile; rows carry their
    extract day, so the table doesn't depend on which write ends first. A restart
    goes on with the days that were not written to the end. ``max_steps`` stops
    early, as a scheduler's stop would. Returns the current table.
    """
    done = applied_extracts(spark, table_dir)
    if done:
        typed_lines = typed_lines.where(~F.col("EXTRACT_DATE").cast("string").isin(done))
    # Dealt out by day once, so that each step reads its own rows only.
    facts, by_day = extract_facts(typed_lines), new_run_dir(spark, "extracts")
    (facts.withColumn("day", F.col("_extract")).repartitionByRange("day", "_pos")
     .write.partitionBy("day").parquet(by_day))
    run_together([(lambda day=folder[4:]: write_step(
        spark.read.schema(facts.schema).parquet(f"{by_day}/day={day}"), table_dir, day))
        for folder in files.list_dirs(spark, by_day)[:max_steps]])
    return current_facts(spark, table_dir, target)


def daily_sales_fact_upsert(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Bring the warehouse sales facts up to date with every extract of the table."""
    typed = validation.typed_order_lines(read_order_lines(spark, data_dir))
    return apply_extracts(spark, typed, read_warehouse(spark, data_dir, "booked_sales"), state_dir)


def latest_per_fact_key(typed_lines: DataFrame, target: DataFrame) -> DataFrame:
    """The table that applying every extract gives, computed in one merge."""
    return merge_newest(versioned(target), extract_facts(typed_lines), SALES_FACT_KEY, VERSION) \
        .select(*schemas.SALES_FACT.fieldNames())


DAILY_REFRESH_SQL = (
    "SELECT 'star' AS layer, \"table\", rows FROM (" + star.SALES_STAR_REFRESH_SQL
    + "\nUNION ALL " + star.CUSTOMER_ORDER_STAR_REFRESH_SQL
    + "\nUNION ALL " + star.LOCATION_STAR_REFRESH_SQL + ")"
    + "\nUNION ALL SELECT 'warehouse', \"table\", rows FROM (" + wh.LOAD_WAREHOUSE_SQL + ")")

CSV_EXPORT_ROUNDTRIP_SQL = star.DIM_CUSTOMER_SQL

# Every extract applied in date order: per key the row of the latest extract,
# ties by the greatest LINE_POS; keys no extract holds keep their target row.
DAILY_SALES_FACT_UPSERT_SQL = f"""
WITH typed AS ({validation.TYPED_ORDER_LINES_SQL}),
latest AS (SELECT ORDERNUMBER AS order_number, PRODUCTCODE AS product_code, ORDERDATE AS order_date,
                  QUANTITYORDERED AS quantity_ordered, PRICEEACH AS price_each,
                  CAST(QUANTITYORDERED * PRICEEACH AS DECIMAL(15,2)) AS sales
           FROM typed QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, PRODUCTCODE, ORDERDATE
                                                 ORDER BY EXTRACT_DATE DESC, LINE_POS DESC) = 1)
SELECT * FROM booked_sales b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_number = b.order_number
      AND l.product_code = b.product_code AND l.order_date = b.order_date)
UNION ALL SELECT * FROM latest
"""

MONTHLY_SALES_AFTER_LOAD_SQL = f"""
WITH s AS ({wh.LOAD_SALES_FACT_SQL}), t AS ({wh.LOAD_TIME_SQL})
SELECT t.year, t.month, CAST(sum(s.sales) AS DECIMAL(25,2)) AS total_sales
FROM s JOIN t ON s.order_date = t.order_date GROUP BY 1, 2 ORDER BY 1, 2
"""
