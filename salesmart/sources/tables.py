"""Readers for the extract and the warehouse tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas
from salesmart.session import new_run_dir


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name; columns are pruned later by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str, name: str = "order_lines") -> DataFrame:
    """An order-line extract with its columns bound by name and typed."""
    return schemas.bind(read_table(spark, data_dir, name), schemas.ORDER_LINES)


def read_warehouse(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A warehouse table (customer_accounts, order_headers, product_catalog,
    loaded_dates or booked_sales), bound by name to its schema."""
    return schemas.bind(read_table(spark, data_dir, name), schemas.WAREHOUSE_SCHEMAS[name])


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and return the written table.

    What follows starts from the files, so a lost executor costs a read and not
    the whole lineage.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
