"""Streaming upsert of the warehouse sales facts.

Each micro-batch is validated, mapped to sales facts and written to a folder of
its own, named by its batch id; a batch replayed after a restart replaces its
folder, so nothing is applied twice. The current table takes the newest row of
every key, by extract day and position, so it is the same however the stream is
cut into batches and in whatever order files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.plans.jobs import extract_facts, write_step
from salesmart.plans.validation import typed_order_lines
from salesmart.streaming.source import run_until_caught_up


def sales_fact_writer(stream: DataFrame, table_dir: str, checkpoint_dir: str):
    """A stream writer that adds each micro-batch to the fact table."""
    return (stream.writeStream
            .foreachBatch(lambda batch, batch_id: write_step(extract_facts(typed_order_lines(batch)),
                                                             table_dir, batch_id))
            .option("checkpointLocation", checkpoint_dir))


def upsert_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Process everything landed so far, then stop."""
    run_until_caught_up(sales_fact_writer(stream, table_dir, checkpoint_dir))
