"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import new_run_dir

# Words are separated by runs of space, tab, line feed, vertical tab, form feed
# and carriage return, and by nothing else.
WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """All words of a text, in order."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def word_count(text: Column) -> Column:
    """Number of words of a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once for each row.

    A plain reuse of a column expression inside a lambda function would compute
    it again for each element of the array that the lambda runs over.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    Later reads start from the files, so a lost executor costs a read and not
    the whole lineage.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
