"""Approximate reports stay within their stated error of the exact answer."""

import math
import os

import pytest

from salesmart import catalog
from salesmart.plans import reports, star
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_customers_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, exact = duck(data_dir, reports.EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL)
    want = dict(exact)
    got = {r[0]: r[1] for r in catalog.approx_distinct_customers_by_month(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for period, n in want.items():
        assert abs(got[period] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, rows = duck(data_dir, f"""
        WITH fact_sales AS ({star.FACT_SALES_SQL}), dim_product AS ({star.DIM_PRODUCT_SQL})
        SELECT p.PRODUCTLINE, list(f.SALES ORDER BY f.SALES)
        FROM fact_sales f JOIN dim_product p ON f.PRODUCTCODE = p.PRODUCTCODE
        WHERE p.PRODUCTLINE IS NOT NULL AND f.SALES IS NOT NULL GROUP BY 1""")
    values = dict(rows)
    got = {r[0]: r for r in catalog.approx_line_sales_quantiles(spark, data_dir).collect()}
    assert got.keys() == values.keys()
    for line, sorted_sales in values.items():
        n = len(sorted_sales)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = got[line][name]
            ranks = [i + 1 for i, s in enumerate(sorted_sales) if s == v]
            assert ranks, (line, name, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9
