"""Running revenue per order month from the extract read as a stream.

A line resent in a later extract counts once. The fact rows counted so far are
kept as a table with a folder for each order month, and a micro-batch is compared
only with the months that it touches. So the stream itself keeps no state, and a
late line updates the month it belongs to, however old. What a batch adds is
merged into a small versioned table of all months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import period
from salesmart.functions.money import line_revenue
from salesmart.plans.star import FACT_SALES_KEY, FACT_SALES_SQL, with_order_date
from salesmart.schemas import TOTAL
from salesmart.sources import files, versions
from salesmart.streaming.source import run_until_caught_up

MONTHLY_SCHEMA = "period string, lines bigint, total_sales decimal(25,2)"


def dated_facts(lines: DataFrame) -> DataFrame:
    """Distinct fact rows that have an order date and revenue, with their month."""
    return (with_order_date(lines.select(*FACT_SALES_KEY)).distinct()
            .withColumn("SALES", line_revenue())
            .where(F.col("ORDERDATE").isNotNull() & F.col("SALES").isNotNull())
            .withColumn("period", period("ORDERDATE")))


def _counted_before(spark: SparkSession, facts_dir: str, months: list[str], batch_id: int,
                    schema: T.StructType) -> DataFrame:
    """Facts of these months that earlier batches have counted."""
    present = set(files.list_dirs(spark, facts_dir))
    paths = [f"{facts_dir}/period={month}" for month in months if f"period={month}" in present]
    if not paths:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", facts_dir).parquet(*paths)
            .where(F.col("batch") < batch_id))


def add_batch(lines: DataFrame, batch_id: int, table_dir: str) -> None:
    """Count the lines of one micro-batch.

    Only earlier batches are compared with and added to, and a replayed batch
    overwrites its own files, so nothing is counted twice after a restart.
    """
    spark, facts_dir = lines.sparkSession, f"{table_dir}/facts"
    incoming = dated_facts(lines).persist()
    try:
        months = [row[0] for row in incoming.select("period").distinct().collect()]
        schema = T.StructType([*incoming.schema.fields, T.StructField("batch", T.LongType())])
        before = _counted_before(spark, facts_dir, months, batch_id, schema).alias("before")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"before.{c}")) for c in FACT_SALES_KEY]
        (incoming.alias("new").join(before, same, "left_anti").withColumn("batch", F.lit(batch_id).cast("long"))
         .hint("rebalance", F.col("period"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period", "batch").parquet(facts_dir))
    finally:
        incoming.unpersist()
    added = (_counted_before(spark, facts_dir, months, batch_id + 1, schema).where(F.col("batch") == batch_id)
             .groupBy("period").agg(F.count(F.lit(1)).alias("lines"), F.sum("SALES").alias("total_sales")))
    base = versions.latest(spark, f"{table_dir}/months", below=batch_id)
    if base is not None:
        added = added.unionByName(versions.read_version(spark, f"{table_dir}/months", base))
    months_now = added.groupBy("period").agg(F.sum("lines").alias("lines"),
                                             F.sum("total_sales").cast(TOTAL).alias("total_sales"))
    versions.write_version(months_now, f"{table_dir}/months", batch_id)


def monthly_writer(stream: DataFrame, table_dir: str, checkpoint_dir: str):
    """A stream writer that counts each micro-batch into the monthly table."""
    return (stream.writeStream.foreachBatch(lambda lines, batch_id: add_batch(lines, batch_id, table_dir))
            .option("checkpointLocation", checkpoint_dir))


def monthly_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Process everything landed so far, then stop."""
    run_until_caught_up(monthly_writer(stream, table_dir, checkpoint_dir))


def current_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Months emitted so far, with their running line counts and revenue."""
    last = versions.latest(spark, f"{table_dir}/months")
    if last is None:
        return spark.createDataFrame([], MONTHLY_SCHEMA)
    return versions.read_version(spark, f"{table_dir}/months", last).orderBy("period")


def monthly_sales_batch(fact_sales: DataFrame) -> DataFrame:
    """The batch form: per month, dated fact rows with revenue and their total."""
    return (fact_sales.where(F.col("ORDERDATE").isNotNull() & F.col("SALES").isNotNull())
            .groupBy(period("ORDERDATE").alias("period"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("SALES").cast(TOTAL).alias("total_sales"))
            .orderBy("period"))


STREAM_MONTHLY_SALES_SQL = f"""
SELECT strftime(ORDERDATE, '%Y-%m') AS period, count(*) AS lines,
       CAST(sum(SALES) AS DECIMAL(25,2)) AS total_sales
FROM ({FACT_SALES_SQL}) WHERE ORDERDATE IS NOT NULL AND SALES IS NOT NULL GROUP BY 1 ORDER BY 1
"""
