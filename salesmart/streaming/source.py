"""The order-line extract read as a stream of files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas


def newest_file(spark: SparkSession, folder: str) -> str | None:
    """The file that landed last; None in an empty folder. No file is opened."""
    return (spark.read.format("binaryFile").load(folder)
            .agg(F.max_by("path", F.struct("modificationTime", "path"))).first()[0])


def read_extract_stream(spark: SparkSession, landing_dir: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files that land in ``landing_dir``.

    Files are taken oldest first; ``files_per_trigger`` caps how many one
    micro-batch reads, so a backlog is worked off in several batches. Raises
    ``ValueError`` naming the column if the newest file lacks one: an extract
    whose format has changed stops the job before its lines are read as nulls.
    """
    newest = newest_file(spark, landing_dir)
    if newest is not None:
        schemas.require_columns(spark.read.parquet(newest), schemas.ORDER_LINES.fieldNames())
    reader = spark.readStream.schema(schemas.ORDER_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def run_until_caught_up(writer) -> None:
    """Start a stream writer with an available-now trigger and wait for it.

    Everything that has landed is processed, in as many micro-batches as the
    source's limits make, and the query stops; a later run resumes from the
    checkpoint.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
