"""Properties that hold whatever the data: grid shape and totals, trend
residuals, independence from partitioning, and the date rule."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date
from salesmart.plans import reports, star
from salesmart.sources.tables import read_order_lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_grid_is_countries_by_months_and_sums_to_country_totals(spark, small_dir):
    lines = read_order_lines(spark, small_dir)
    dated = lines.where(parse_order_date("ORDERDATE").isNotNull())
    fl, dl = star.fact_sales_by_location(dated), star.dim_location(dated)
    grid = reports.sales_by_country_month(fl, dl)
    countries = grid.select("COUNTRY").distinct().count()
    periods = grid.select("period").distinct().count()
    assert grid.count() == countries * periods
    by_country = dict(grid.groupBy("COUNTRY").agg(F.sum("total_sales")).collect())
    totals = dict(reports.sales_by_country(fl, dl).collect())
    assert by_country == totals


def test_trend_residuals_sum_to_about_zero(spark, small_dir):
    fs, dp = (f(read_order_lines(spark, small_dir)) for f in (star.fact_sales, star.dim_product))
    rows = reports.product_line_trend(fs, dp).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r["PRODUCTLINE"], []).append(float(r["actual"]) - r["predicted"])
    for residuals in by_line.values():
        assert abs(sum(residuals)) <= 0.005 * len(residuals) + 1e-6


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    lines = read_order_lines(spark, small_dir)
    shuffled = lines.repartition(7, "PHONE")
    for build in (star.fact_sales, star.dim_customer, star.dim_location, star.fact_customer_order):
        assert _rows(build(lines)) == _rows(build(shuffled))
    assert _rows(reports.sales_by_country_month(star.fact_sales_by_location(lines), star.dim_location(lines))) \
        == _rows(reports.sales_by_country_month(star.fact_sales_by_location(shuffled),
                                                star.dim_location(shuffled)))


ISO = re.compile(r"\d{4}-\d{2}-\d{2}")
DAY_FIRST = re.compile(r"\d{2}/\d{2}/\d{4}")


def expected_date(text):
    """The date rule written directly with Python's strict parser."""
    if text is None:
        return None
    for pattern, fmt in ((ISO, "%Y-%m-%d"), (DAY_FIRST, "%d/%m/%Y")):
        if pattern.fullmatch(text):
            try:
                return datetime.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def _texts():
    day = st.dates(min_value=datetime.date(1900, 1, 1), max_value=datetime.date(2099, 12, 31))
    good = st.one_of(day.map(lambda d: d.strftime("%Y-%m-%d")), day.map(lambda d: d.strftime("%d/%m/%Y")))
    # Invented malformed variants: padded, impossible days, other layouts, junk.
    bad = st.one_of(
        good.map(lambda t: " " + t), good.map(lambda t: t + " "),
        st.tuples(st.integers(1900, 2099), st.integers(1, 12), st.integers(29, 35))
          .map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
        st.tuples(st.integers(1, 40), st.integers(1, 15), st.integers(1900, 2099))
          .map(lambda t: f"{t[0]:02d}/{t[1]:02d}/{t[2]:04d}"),
        day.map(lambda d: d.strftime("%m-%d-%Y")), day.map(lambda d: d.strftime("%Y/%m/%d")),
        st.sampled_from(["", "TBD", "n/a", "2019-2-3", "3/4/2019"]), st.none())
    return st.lists(st.one_of(good, bad), min_size=50, max_size=200)


@settings(max_examples=5, deadline=None)
@given(_texts())
def test_date_rule_matches_a_strict_parser(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, ORDERDATE string")
    got = dict((r[0], r[1]) for r in df.select("i", parse_order_date("ORDERDATE")).collect())
    assert got == {i: expected_date(t) for i, t in enumerate(texts)}
