"""Customers who fall silent, reported from the extract read as a stream.

Two stateful steps follow each other. The first remembers the orders seen, by
customer and order number, so a hot customer's orders are spread over tasks; it
passes each order on once, with the day of its first extract. The second gathers a
customer's orders into a session that ends once no order came for the whole limit;
the watermark closes it even if the customer never sends another row. State lives
in RocksDB; a restart goes on from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.streaming.source import run_until_caught_up

# Days begin at midnight UTC in every session, and a customer's orders are combined
# before they are sent to one task.
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.session.timeZone": "UTC",
}
SILENCES = "customer string, last_order date, silent_on date"
ORDER = ["customer", "ORDERNUMBER"]


def first_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first day of each order among the rows of a task.

    One more row, without an order, has the latest day: time also passes with
    extracts that bring no new order.
    """
    found, latest = None, []
    for batch in batches:
        latest.append(pc.max(batch["day"]))
        rows = pa.Table.from_batches([batch]).drop_null()
        rows = rows if found is None else pa.concat_tables([found, rows])
        first = rows.group_by(ORDER).aggregate([("day", "min")])
        found = first.select([*ORDER, "day_min"]).rename_columns([*ORDER, "day"])
    if found is not None:
        yield from found.to_batches()
        days = found.schema.field("day").type
        yield pa.RecordBatch.from_arrays([pa.nulls(1, found.schema.field(c).type) for c in ORDER] + [
            pa.array([pc.max(pa.array([day.cast("int64").as_py() for day in latest], "int64")).as_py()],
                     "int64").cast(days)], names=[*ORDER, "day"])


def silent_customers(stream: DataFrame, limit: int = 180) -> DataFrame:
    """A stream of silences: each customer's last order day, and the day ``limit`` days later.

    An order comes on the day of the first extract that holds it; repeats and
    corrections are no new order. A silence is reported once a later extract than
    its ``silent_on`` has arrived. Extracts arrive in date order, each in one or
    more batches.
    """
    orders = (stream.select(F.lower(F.trim("CUSTOMERNAME")).alias("customer"), "ORDERNUMBER",
                            F.col("EXTRACT_DATE").cast("timestamp").alias("day"))
              # A batch may hold several extracts, and dropDuplicates keeps any row.
              .repartition(*ORDER).mapInArrow(first_days, "customer string, ORDERNUMBER long, day timestamp"))
    # Days are whole: half a day more in the session lets an order on the last day of the
    # limit continue it, and half a day of delay closes it with the next day's extract.
    return (orders.withWatermark("day", "12 hours").dropDuplicates(ORDER).where("customer is not null")
            .groupBy("customer", F.session_window("day", f"{limit} days 12 hours"))
            .agg(F.max("day").cast("date").alias("last_order"))
            .select("customer", "last_order", F.date_add("last_order", limit).alias("silent_on")))


def silence_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, limit: int = 180) -> None:
    """Report the silences of everything landed so far to ``out_dir``, then stop."""
    spark = stream.sparkSession
    before = {key: spark.conf.get(key) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():  # the running query keeps its own copy
            spark.conf.set(key, value)
        run_until_caught_up(silent_customers(stream, limit).writeStream.format("parquet")
                            .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """The silences reported so far."""
    return spark.read.schema(SILENCES).parquet(out_dir)


SILENT_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT c, min(EXTRACT_DATE) AS d
           FROM (SELECT lower(trim(CUSTOMERNAME, ' ')) AS c, ORDERNUMBER, EXTRACT_DATE FROM order_lines
                 WHERE CUSTOMERNAME IS NOT NULL AND ORDERNUMBER IS NOT NULL) GROUP BY c, ORDERNUMBER)
SELECT c AS customer, d AS last_order, d + 180 AS silent_on
FROM (SELECT c, d, lead(d) OVER (PARTITION BY c ORDER BY d) AS next FROM o)
WHERE (next IS NULL OR next > d + 180) AND (SELECT max(EXTRACT_DATE) FROM order_lines) > d + 180
"""
