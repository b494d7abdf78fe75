"""Writing jobs: star publishing, warehouse loads, CSV export, daily upserts."""

import datetime
import threading
import uuid
from decimal import Decimal as D

import pytest

from salesmart import schemas
from salesmart.plans import jobs, star, validation
from salesmart.plans import warehouse as wh
from salesmart.session import shared_work_dir
from salesmart.sources import files
from salesmart.sources.tables import read_order_lines, read_warehouse
from tests.fixtures import eight_lines, frame, line


def _run(spark, name):
    return f"{shared_work_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_star_counts_and_rerun(spark):
    lines = eight_lines(spark)
    out = _run(spark, "star")
    first = dict(jobs.publish_star(spark, lines, star.SALES_STAR, out).collect())
    assert first == {"fact_sales": 7, "dim_product": 3, "dim_time": 4}
    before = _rows(spark.read.parquet(f"{out}/fact_sales"))
    jobs.publish_star(spark, lines, star.SALES_STAR, out)
    assert _rows(spark.read.parquet(f"{out}/fact_sales")) == before


def test_publish_star_ignores_extra_columns_and_names_missing_ones(spark):
    lines = eight_lines(spark)
    out = _run(spark, "star-extra")
    counts = dict(jobs.publish_star(spark, lines.withColumn("EXTRA", lines.LINE_POS),
                                    star.CUSTOMER_ORDER_STAR, out).collect())
    assert counts == {"fact_customer_order": 7, "dim_customer": 4}
    with pytest.raises(ValueError, match="CUSTOMERNAME"):
        jobs.publish_star(spark, lines.drop("CUSTOMERNAME"), star.CUSTOMER_ORDER_STAR, out)


def test_publish_star_on_empty_input(spark):
    out = _run(spark, "star-empty")
    counts = dict(jobs.publish_star(spark, spark.createDataFrame([], schemas.ORDER_LINES),
                                    star.LOCATION_STAR, out).collect())
    assert counts == {"fact_sales_by_location": 0, "dim_location": 0, "dim_time_loc": 0}
    assert spark.read.parquet(f"{out}/dim_location").columns == [
        "CUSTOMERNAME", "PRODUCTLINE", "COUNTRY", "ADDRESSLINE1"]


def _targets(spark, data_dir):
    return {n: read_warehouse(spark, data_dir, n) for n in jobs.WAREHOUSE_TARGETS}


def test_second_load_of_the_same_extract_changes_nothing(spark, small_dir):
    stars = wh.build_stars(read_order_lines(spark, small_dir))
    first_dir, second_dir = _run(spark, "load1"), _run(spark, "load2")
    jobs.load_warehouse(spark, stars, _targets(spark, small_dir), first_dir)
    reloaded = {"customer_accounts": "customer", "order_headers": "customer_order",
                "product_catalog": "product", "loaded_dates": "time", "booked_sales": "sales_fact"}
    targets = {t: spark.read.parquet(f"{first_dir}/{n}") for t, n in reloaded.items()}
    jobs.load_warehouse(spark, stars, targets, second_dir)
    for name in ["customer", "customer_order", "product", "time", "sales_fact"]:
        assert _rows(spark.read.parquet(f"{first_dir}/{name}")) == \
            _rows(spark.read.parquet(f"{second_dir}/{name}")), name


def test_load_resumes_after_a_stop(spark, small_dir):
    stars = wh.build_stars(read_order_lines(spark, small_dir))
    full, resumed = _run(spark, "full"), _run(spark, "resumed")
    expected = _rows(jobs.load_warehouse(spark, stars, _targets(spark, small_dir), full))
    # A run that stopped after the customer tables, then the same run again.
    jobs.load_warehouse(spark, stars, _targets(spark, small_dir), resumed,
                        include={"customer", "customer_order"})
    assert _rows(jobs.load_warehouse(spark, stars, _targets(spark, small_dir), resumed)) == expected
    for name in ["customer_order", "sales_fact", "sales_by_location"]:
        assert _rows(spark.read.parquet(f"{full}/{name}")) == \
            _rows(spark.read.parquet(f"{resumed}/{name}")), name


def test_daily_refresh_writes_fifteen_tables(spark, small_dir):
    out = _run(spark, "daily")
    rows = jobs.daily_refresh(spark, small_dir, out).collect()
    assert len(rows) == 15
    layers = {(r["layer"], r["table"]): r["rows"] for r in rows}
    assert layers[("star", "dim_time")] == layers[("star", "dim_time_loc")]
    assert layers[("star", "fact_sales")] == star.fact_sales(read_order_lines(spark, small_dir)).count()


def test_csv_roundtrip_keeps_odd_text(spark):
    # Invented customers whose names and phones carry the characters that CSV
    # writers tend to mangle.
    rows = [
        line(1, 1, 'Quote "Q" & Co., Ltd', "USA", "Small", "P1", "Cars", 1, "2019-01-01", 1,
             "1.00", "1.00", 0, phone="0044 20 7946 0000", address="  leading spaces"),
        line(2, 2, "Crème Brûlée S.à r.l.", "France", "Large", "P1", "Cars", 1, "2019-01-01", 1,
             "1.00", "1.00", 0, phone="+33 1 00 00 00 00", address="trailing spaces  "),
        line(3, 3, "O'Hara's, \"Toys\"", None, None, "P1", "Cars", 1, "2019-01-01", 1,
             "1.00", "1.00", 0, phone="", address="a,b;c|d", city=None),
        line(4, 4, "ÅSA nordic ", "Sweden", "Medium", "P1", "Cars", 1, "2019-01-01", 1,
             "1.00", "1.00", 0, phone="007", address='"quoted whole"'),
    ]
    dim = star.dim_customer(frame(spark, rows))
    back = jobs.csv_roundtrip(dim, _run(spark, "csv"))
    assert back.columns == dim.columns
    assert _rows(back) == _rows(dim)


def _typed(spark, extracts):
    """Lines of one key resent across extracts, plus a key only one extract has."""
    rows = []
    pos = 0
    for day, qty in extracts:
        pos += 1
        rows.append(line(pos, 7, "Acme", "USA", "Small", "P1", "Cars", 1, "2019-01-05", qty,
                         "2.00", "2.00", 0, extract=day))
    pos += 1
    rows.append(line(pos, 8, "Acme", "USA", "Small", "P2", "Cars", 1, "05/01/2019", 3, "1.50",
                     "4.50", 0, extract=extracts[0][0]))
    return validation.typed_order_lines(frame(spark, rows))


def test_daily_upsert_applies_extracts_in_order_and_resumes(spark):
    days = [datetime.date(2019, 1, d) for d in (6, 7, 9, 12)]
    typed = _typed(spark, list(zip(days, [1, 5, 2, 9])))
    target = spark.createDataFrame(
        [(7, "P1", datetime.date(2019, 1, 5), 100, D("2.00"), D("200.00")),
         (9, "P9", datetime.date(2019, 1, 5), 1, D("1.00"), D("1.00"))], schemas.SALES_FACT)
    one_step = _run(spark, "upsert1")
    stepwise = _rows(jobs.apply_extracts(spark, typed, target, one_step))
    assert stepwise == _rows(jobs.latest_per_fact_key(typed, target))
    got = {(r[0], r[1]): r[3] for r in stepwise}
    assert got == {(7, "P1"): 9, (8, "P2"): 3, (9, "P9"): 1}
    stopped = _run(spark, "upsert2")
    jobs.apply_extracts(spark, typed, target, stopped, max_steps=2)
    assert jobs.applied_extracts(spark, stopped) == ["2019-01-06", "2019-01-07"]
    resumed = jobs.apply_extracts(spark, typed, target, stopped)
    assert _rows(resumed) == stepwise
    again = jobs.apply_extracts(spark, typed, target, stopped)
    assert _rows(again) == stepwise
    assert jobs.applied_extracts(spark, stopped) == ["2019-01-06", "2019-01-07", "2019-01-09", "2019-01-12"]


def test_daily_upsert_writes_extracts_together_and_redoes_missing_ones(spark, monkeypatch):
    days = [datetime.date(2019, 1, d) for d in (6, 7, 9)]
    typed = _typed(spark, list(zip(days, [1, 5, 2])))
    target = spark.createDataFrame([], schemas.SALES_FACT)
    table = _run(spark, "upsert3")
    # A stop after the last day's write had ended and before those of the first two.
    jobs.write_step(jobs.extract_facts(typed.where(typed.EXTRACT_DATE == days[2])), table, days[2])
    both, write_step = threading.Barrier(2, timeout=60), jobs.write_step

    def watched(*args):
        both.wait()
        write_step(*args)

    monkeypatch.setattr(jobs, "write_step", watched)
    assert _rows(jobs.apply_extracts(spark, typed, target, table)) == _rows(jobs.latest_per_fact_key(typed, target))
    assert jobs.applied_extracts(spark, table) == [str(day) for day in days]


def test_clean_measures_drops_nulls_and_zeroes_bad_text(spark):
    from salesmart.operators.measures import clean_measures
    # Invented amounts as text, as a CSV extract would deliver them.
    df = spark.createDataFrame([(1, "12.50"), (2, None), (3, "abc"), (4, " 7"), (5, "-3.25")],
                               "id long, SALES string")
    got = dict((r[0], r[1]) for r in clean_measures(df, ["SALES"]).collect())
    assert got == {1: D("12.50"), 3: D("0.00"), 4: D("7.00"), 5: D("-3.25")}


def test_upsert_overwrites_matching_keys_and_keeps_the_rest(spark):
    from salesmart.operators.upsert import upsert
    target = spark.createDataFrame([(1997.0, "a"), (1998.0, "old"), (1998.5, "x")], "k double, v string")
    batch = spark.createDataFrame([(1998.0, "new"), (1999.0, "added")], "k double, v string")
    once = _rows(upsert(target, batch, ["k"]))
    assert once == [(1997.0, "a"), (1998.0, "new"), (1998.5, "x"), (1999.0, "added")]
    twice = spark.createDataFrame(once, "k double, v string")
    assert _rows(upsert(twice, batch, ["k"])) == once


def test_publish_star_needs_only_the_columns_it_reads(spark):
    lines = eight_lines(spark).drop("ORDERLINENUMBER", "EXTRACT_DATE", "DEALSIZE")
    counts = dict(jobs.publish_star(spark, lines, star.SALES_STAR, _run(spark, "star-few")).collect())
    assert counts == {"fact_sales": 7, "dim_product": 3, "dim_time": 4}
    with pytest.raises(ValueError, match="DEALSIZE"):
        jobs.publish_star(spark, lines, star.CUSTOMER_ORDER_STAR, _run(spark, "star-few2"))


def _fitted(points):
    import numpy as np
    x = np.array([p[0] for p in points], dtype=float)
    y = np.array([float(p[1]) for p in points])
    b, a = np.polyfit(x, y, 1)
    return [round(a + b * xi, 2) for xi in x]


def test_trends_from_csv_exports_equal_star_trends(spark, small_dir):
    from salesmart.plans import csv_trends, reports
    lines = read_order_lines(spark, small_dir)
    paths = csv_trends.export_sales_star_csv(lines, _run(spark, "star-export"))
    fact, products = star.fact_sales(lines), star.dim_product(lines)
    assert csv_trends.sales_trend_from_csv(spark, paths["fact_sales"], paths["dim_time"]).collect() \
        == reports.sales_trend(fact).collect()
    assert csv_trends.product_line_trend_from_csv(
        spark, paths["fact_sales"], paths["dim_product"], paths["dim_time"]).collect() \
        == reports.product_line_trend(fact, products).collect()


def test_second_extract_replaces_the_first_and_a_rerun_resumes(spark, small_dir, tmp_path):
    """Two made-up days: the second extract holds all rows, the first the older half."""
    import os

    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    os.makedirs(data)
    for name in os.listdir(small_dir):
        if name != "order_lines.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(data, name))
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    lines.where("EXTRACT_DATE < '2018-07-01'").write.parquet(f"{data}/order_lines.parquet")
    first = {(r["layer"], r["table"]): r["rows"] for r in jobs.daily_refresh(spark, data, out).collect()}
    assert {(r["layer"], r["table"]): r["rows"] for r in jobs.daily_refresh(spark, data, out).collect()} == first
    second = {(r["layer"], r["table"]): r["rows"] for r in jobs.daily_refresh(spark, small_dir, out).collect()}
    fresh = {(r["layer"], r["table"]): r["rows"]
             for r in jobs.daily_refresh(spark, small_dir, f"{out}-fresh").collect()}
    assert second == fresh != first


def test_extract_corrected_in_place_is_a_new_run(spark):
    """Made-up lines: the correction changes a quantity and keeps rows and positions."""
    def extract(quantity):
        return frame(spark, [line(1, 7, "Acme", "USA", "Small", "P1", "Cars", 1, "2019-01-05", quantity,
                                  "2.00", "2.00", 0)])

    out, path = _run(spark, "corrected"), f"{_run(spark, 'extract')}/lines"
    for quantity in (1, 5):
        extract(quantity).write.mode("overwrite").parquet(path)
        lines = spark.read.parquet(path)
        stored, _ = jobs.write_once(spark, lines, out, jobs.extract_run_id(lines))
        assert [r["QUANTITYORDERED"] for r in stored.collect()] == [quantity]
    assert jobs.extract_run_id(spark.read.parquet(path)) == jobs.extract_run_id(lines)


def test_one_load_stores_its_table_and_its_rejects(spark, small_dir, tmp_path):
    out = str(tmp_path)
    table = jobs.load_one(spark, small_dir, out, "customer_order")
    assert table.count() == spark.read.parquet(f"{out}/customer_order").count() > 0
    assert spark.read.parquet(f"{out}/rejects/customer_order").where("reason is null").count() == 0


def test_next_load_builds_on_the_last_one(spark):
    """Two made-up days: the second keeps the first day's rows and corrects one of them."""
    empty = {"customer_accounts": schemas.CUSTOMER, "order_headers": schemas.CUSTOMER_ORDER,
             "product_catalog": schemas.PRODUCT, "loaded_dates": schemas.CALENDAR,
             "booked_sales": schemas.SALES_FACT}
    targets = {name: spark.createDataFrame([], schema) for name, schema in empty.items()}

    def day(*rows):
        return wh.build_stars(frame(spark, [
            line(pos, order, customer, "USA", "Small", "P1", "Cars", 1, "2019-01-05", quantity, "2.00", "2.00", 0)
            for pos, order, customer, quantity in rows]))

    out = _run(spark, "warehouse")
    first, _ = jobs.next_load(spark, day((1, 7, "Acme", 1), (2, 8, "Bolt", 2)), targets, out, "day1")
    second_day = day((1, 8, "Bolt", 5), (2, 9, "Cord", 3))
    second, counts = jobs.next_load(spark, second_day, targets, out, "day2")
    assert first != second
    assert {r[0]: r[3] for r in _rows(spark.read.parquet(f"{second}/sales_fact"))} == {7: 1, 8: 5, 9: 3}
    assert spark.read.parquet(f"{second}/location").count() == 3
    again, same = jobs.next_load(spark, second_day, targets, out, "day2")
    assert again == second and _rows(same) == _rows(counts)
