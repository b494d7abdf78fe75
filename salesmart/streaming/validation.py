"""Streaming validation of the extract: typed lines and a quarantine, exactly once.

Each micro-batch is checked as the batch validation does and written into a
folder named after the batch id, one for typed lines and one for rejected
lines (kept as they arrived, with the reason). A batch replayed after a restart overwrites its own folders, so every
line appears once however often the batch ran; the checkpoint records which
files each batch read. No line is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.validation import REASON, quarantine_rows, with_reason
from salesmart.schemas import ORDER_LINES
from salesmart.streaming.source import run_until_caught_up


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def validation_writer(stream: DataFrame, typed_dir: str, quarantine_dir: str,
                      checkpoint_dir: str):
    """A stream writer that appends typed lines and quarantined lines per batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = with_reason(batch).persist()
        try:
            (checked.where(F.col(REASON).isNull()).select(*ORDER_LINES.fieldNames())
             .write.mode("overwrite").parquet(_batch_dir(typed_dir, batch_id)))
            (quarantine_rows(checked)
             .write.mode("overwrite").parquet(_batch_dir(quarantine_dir, batch_id)))
        finally:
            checked.unpersist()

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir))


def validate_stream(stream: DataFrame, typed_dir: str, quarantine_dir: str,
                    checkpoint_dir: str) -> None:
    """Process everything landed so far, then stop."""
    run_until_caught_up(validation_writer(stream, typed_dir, quarantine_dir, checkpoint_dir))


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All rows appended to a sink folder so far (without the batch column)."""
    return spark.read.parquet(sink_dir).drop("batch")
