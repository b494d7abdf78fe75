"""Hand-checked results on eight invented order lines."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.plans import reports, segments, star
from salesmart.plans import warehouse as wh
from salesmart.plans import warehouse_reports as whr
from tests.fixtures import eight_lines


@pytest.fixture(scope="module")
def lines(spark):
    return eight_lines(spark)


def _empty(spark, name):
    return spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS[name])


@pytest.fixture(scope="module")
def loaded(spark, lines):
    targets = {n: _empty(spark, n) for n in schemas.WAREHOUSE_SCHEMAS}
    return wh.load_all(wh.build_stars(lines), targets)


def test_fact_sales_drops_the_repeat_and_recomputes_revenue(lines):
    fs = star.fact_sales(lines)
    assert fs.count() == 7
    assert fs.agg(F.sum("SALES")).first()[0] == D("1190.00")
    assert fs.where("ORDERNUMBER = 1 AND PRODUCTCODE = 'P1'").first()["LINE_POS"] == 1


def test_customer_order_fact_keeps_supplied_amounts(lines):
    fco = star.fact_customer_order(lines)
    assert fco.count() == 7
    assert fco.agg(F.sum("SALES")).first()[0] == D("1689.00")


def test_location_fact_merges_equal_lines_of_one_order(lines):
    fl = star.fact_sales_by_location(lines)
    assert fl.count() == 6
    assert fl.agg(F.sum("SALES")).first()[0] == D("1090.00")


def test_dimensions_take_the_first_row(lines):
    assert star.dim_product(lines).where("PRODUCTCODE = 'P1'").first()["MSRP"] == D("100.00")
    assert star.dim_customer(lines).where("CUSTOMERNAME = 'Bleu'").first()["DEALSIZE"] == "Large"


def test_customer_order_load_keeps_the_last_line(loaded):
    orders = {r["order_number"]: r for r in loaded.customer_order.table.collect()}
    assert len(orders) == 5
    assert orders[1]["sales"] == D("60.00")
    assert orders[2]["days_since_last_order"] == 8


def test_fact_loads(loaded):
    sf = loaded.sales_fact.table
    assert sf.count() == 7 and sf.agg(F.sum("sales")).first()[0] == D("1190.00")
    sl = loaded.sales_by_location.table
    assert sl.count() == 5 and sl.agg(F.sum("sales")).first()[0] == D("1070.00")


def test_sales_by_customer_counts_one_line_per_order(loaded):
    got = {r[0]: r[1] for r in whr.sales_by_customer(loaded.customer_order.table).collect()}
    assert got == {"Acme, Inc.": D("70.00"), "Bleu": D("100.00"), "Casa": D("999.00"),
                   "Dora": D("400.00")}


def test_segments_and_their_order(loaded):
    segs = segments.customer_segments(loaded.customer_order.table)
    got = {r["customer_name"]: (r["segment"], r["centroid"]) for r in segs.collect()}
    assert got["Acme, Inc."] == ("Low Value", 85.0)
    assert got["Bleu"] == ("Low Value", 85.0)
    assert got["Dora"] == ("Medium Value", 400.0)
    assert got["Casa"] == ("High Value", 999.0)
    counts = [tuple(r) for r in segments.segment_counts(segs).collect()]
    assert counts == [("High Value", 1), ("Low Value", 2), ("Medium Value", 1)]
    only_low = [r[0] for r in segments.customers_in_segment(segs, "Low Value").collect()]
    assert only_low == ["Acme, Inc.", "Bleu"]
    assert segments.customers_in_segment(segs, "Gold").count() == 0


def test_country_reports(lines):
    fl, dl = star.fact_sales_by_location(lines), star.dim_location(lines)
    got = {r[0]: r[1] for r in reports.sales_by_country(fl, dl).collect()}
    assert got == {"France": D("100.00"), "Spain": D("500.00"), "USA": D("490.00")}
    grid = [(r[0], r[1], r[2]) for r in reports.sales_by_country_month(fl, dl).collect()]
    assert [g[1] for g in grid[:3]] == ["2018-11", "2018-12", "2019-02"]
    assert len(grid) == 9
    assert [g[2] for g in grid if g[0] == "USA"] == [D("80.00"), D("0.00"), D("410.00")]
    series = {r["COUNTRY"]: r for r in reports.country_series(fl, dl).collect()}
    assert series["France"]["json"] == '{"label":"France","data":[0.00,100.00,0.00]}'


def test_product_line_reports(lines):
    fs, dp = star.fact_sales(lines), star.dim_product(lines)
    got = [tuple(r) for r in reports.sales_by_product_line(fs, dp).collect()]
    assert got == [("Cars", D("1130.00"), 29), ("Ships", D("60.00"), 3)]
    monthly = [tuple(r) for r in reports.product_line_monthly(fs, dp).collect()]
    assert monthly == [("2018-11", D("20.00")), ("2018-12", D("200.00")), ("2019-02", D("910.00"))]
    assert reports.product_line_monthly(fs, dp, "cars").count() == 0


def test_trends(lines):
    fs, dp = star.fact_sales(lines), star.dim_product(lines)
    trend = [(r["actual"], r["predicted"]) for r in reports.sales_trend(fs).collect()]
    assert trend == [(D("80.00"), 12.86), (D("200.00"), 300.71), (D("910.00"), 876.43)]
    by_line = {}
    for r in reports.product_line_trend(fs, dp).collect():
        by_line.setdefault(r["PRODUCTLINE"], []).append(r["predicted"])
    assert by_line["Cars"] == [-30.0, 275.0, 885.0]
    assert by_line["Ships"] == [60.0]


def test_empty_input_gives_empty_reports(spark):
    empty = spark.createDataFrame([], schemas.ORDER_LINES)
    fs, dp = star.fact_sales(empty), star.dim_product(empty)
    assert reports.sales_by_product_line(fs, dp).count() == 0
    assert reports.product_line_monthly(fs, dp).count() == 0
    assert whr.total_sales(_empty(spark, "booked_sales")).first()[0] == 0
    assert segments.customer_segments(_empty(spark, "order_headers")).count() == 0


def test_fewer_customers_than_segments_is_an_error(spark):
    two = spark.createDataFrame([(1, "a", D("1.00"), 0), (2, "b", D("2.00"), 0)],
                                schemas.CUSTOMER_ORDER)
    with pytest.raises(ValueError):
        segments.customer_segments(two)


def test_missing_column_is_named(spark, lines):
    with pytest.raises(ValueError, match="PRICEEACH"):
        schemas.bind(lines.drop("PRICEEACH"), schemas.ORDER_LINES)


def test_growth_needs_the_month_right_before(spark):
    """Made-up facts: December, February and March; January has none."""
    from datetime import date
    from decimal import Decimal

    facts = spark.createDataFrame(
        [("p", date(2018, 12, 5), Decimal(100)), ("p", date(2019, 2, 5), Decimal(50)),
         ("p", date(2019, 3, 5), Decimal(75))], "PRODUCTCODE string, ORDERDATE date, SALES decimal(15,2)")
    products = spark.createDataFrame([("p", "Ships")], "PRODUCTCODE string, PRODUCTLINE string")
    got = [(r["period"], r["previous_total"], r["growth"])
           for r in reports.monthly_sales_growth(facts, products).collect()]
    assert got == [("2018-12", None, None), ("2019-02", None, None), ("2019-03", Decimal("50.00"), 0.5)]


def test_reconcile_keeps_months_without_bookings(spark):
    from datetime import date
    from decimal import Decimal

    from salesmart.plans import warehouse_reports

    booked = spark.createDataFrame([], "order_date date, sales decimal(15,2)")
    facts = spark.createDataFrame([(date(2019, 6, 30), Decimal(7)), (date(2019, 7, 1), Decimal(9))],
                                  "ORDERDATE date, SALES decimal(15,2)")
    rows = warehouse_reports.reconcile_booked_vs_extract(booked, facts, date(2019, 7, 1)).collect()
    assert [(r["year"], r["month"], r["booked"], r["extract"]) for r in rows] == [(2019, 6, 0, 7)]
