"""Streaming jobs over a landing folder that the test fills in two rounds;
the second run restarts from the first run's checkpoint."""

import datetime
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs, star, validation
from salesmart.session import shared_work_dir
from salesmart.sources.tables import read_order_lines, read_warehouse
from salesmart.operators.upsert import merge_newest
from salesmart.streaming import monthly, upsert
from salesmart.streaming import validation as vstream
from salesmart.streaming.source import read_extract_stream

SPLIT = datetime.date(2018, 6, 1)


@pytest.fixture(scope="module")
def run_dir(spark):
    return f"{shared_work_dir(spark)}/tests/stream-{uuid.uuid4().hex[:8]}"


def _land(lines, landing, early):
    part = lines.where(F.col("EXTRACT_DATE") < SPLIT) if early else \
        lines.where(F.col("EXTRACT_DATE") >= SPLIT)
    (part.repartitionByRange(6, "EXTRACT_DATE", "LINE_POS")
     .write.mode("append").parquet(landing))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _run_twice(spark, small_dir, run_dir, name, process):
    lines = read_order_lines(spark, small_dir)
    landing = f"{run_dir}/{name}/landing"
    _land(lines, landing, early=True)
    process(read_extract_stream(spark, landing, files_per_trigger=2))
    _land(lines, landing, early=False)
    process(read_extract_stream(spark, landing, files_per_trigger=2))
    # A third run with nothing new must not repeat any batch.
    process(read_extract_stream(spark, landing, files_per_trigger=2))
    return lines


def test_stream_validation_is_exactly_once(spark, small_dir, run_dir):
    base = f"{run_dir}/validation"
    lines = _run_twice(spark, small_dir, run_dir, "validation", lambda s: vstream.validate_stream(
        s, f"{base}/typed", f"{base}/quarantine", f"{base}/checkpoint"))
    typed = vstream.read_sink(spark, f"{base}/typed")
    assert _rows(typed) == _rows(validation.typed_order_lines(lines))
    quarantine = vstream.read_sink(spark, f"{base}/quarantine").select("LINE_POS", "reason")
    assert _rows(quarantine) == _rows(validation.quarantined_lines(lines))


def test_stream_upsert_equals_the_batch_merge(spark, small_dir, run_dir):
    base = f"{run_dir}/upsert"
    target = read_warehouse(spark, small_dir, "booked_sales")
    lines = _run_twice(spark, small_dir, run_dir, "upsert", lambda s: upsert.upsert_stream(
        s, f"{base}/facts", f"{base}/checkpoint"))
    expected = jobs.latest_per_fact_key(validation.typed_order_lines(lines), target)
    assert _rows(jobs.current_facts(spark, f"{base}/facts", target)) == _rows(expected)


def test_stream_monthly_sales_counts_resent_lines_once(spark, small_dir, run_dir):
    base = f"{run_dir}/monthly"
    lines = _run_twice(spark, small_dir, run_dir, "monthly", lambda s: monthly.monthly_stream(
        s, f"{base}/table", f"{base}/checkpoint"))
    expected = monthly.monthly_sales_batch(star.fact_sales(lines))
    assert _rows(monthly.current_monthly(spark, f"{base}/table")) == _rows(expected)


def test_replayed_monthly_batch_counts_once(spark, run_dir):
    # Made-up lines: order 2 is resent in the second batch, which then runs twice.
    schema = ("ORDERNUMBER long, PRODUCTCODE string, ORDERDATE string, QUANTITYORDERED int, "
              "PRICEEACH decimal(10,2)")
    first = [(1, "a", "2020-01-05", 2, Decimal("1.50")), (2, None, "2020-02-01", 1, Decimal("4.00"))]
    second = [first[1], (3, "b", "05/01/2020", 1, Decimal("7.00")), (4, "b", "TBD", 1, Decimal("7.00"))]
    table = f"{run_dir}/replayed"
    for batch_id, rows in ((0, first), (1, second), (1, second)):
        monthly.add_batch(spark.createDataFrame(rows, schema), batch_id, table)
    assert _rows(monthly.current_monthly(spark, table)) == [
        ("2020-01", 2, Decimal("10.00")), ("2020-02", 1, Decimal("4.00"))]


def test_stream_names_a_missing_column(spark, small_dir, run_dir):
    landing = f"{run_dir}/changed/landing"
    read_order_lines(spark, small_dir).drop("PHONE").limit(5).write.parquet(landing)
    with pytest.raises(ValueError, match="PHONE"):
        read_extract_stream(spark, landing)


def test_newest_version_wins_whatever_the_order_of_batches(spark):
    schema = "k long, v string, ver long"
    table = spark.createDataFrame([(1, "a", None), (2, "b", None)], schema)
    for rows in ([(2, "late", 5), (3, "c", 5)], [(2, "early", 3), (1, "a2", 3)], [(3, "c2", 6)]):
        table = merge_newest(table, spark.createDataFrame(rows, schema), ["k"], ["ver"])
    assert _rows(table) == [(1, "a2", 3), (2, "late", 5), (3, "c2", 6)]


def test_stream_quarantine_keeps_the_raw_date_text(spark, run_dir):
    base = f"{run_dir}/validation"
    quarantine = vstream.read_sink(spark, f"{base}/quarantine")
    bad_dates = quarantine.where(F.col("reason") == "bad date")
    assert dict(quarantine.dtypes)["ORDERDATE"] == "string"
    assert bad_dates.count() > 0
    assert bad_dates.where(F.col("ORDERDATE").isNotNull()).count() > 0
