"""Small invented inputs that the tests build: not real customers or orders."""

from __future__ import annotations

import datetime
from decimal import Decimal

from salesmart.schemas import ORDER_LINES

D = Decimal

# Eight invented order lines in source order (LINE_POS 1..8). Line 3 repeats
# line 1; lines 4 and 5 share quantity and price; line 6's supplied amount is
# not quantity times price; the dates cross a year boundary with a gap month.
EIGHT_LINES = [
    (1, "Acme, Inc.", "USA", "Small", "P1", "Cars", 100, "2018-11-24", 2, "10.00", "20.00", 5),
    (1, "Acme, Inc.", "USA", "Medium", "P2", "Ships", 50, "2018-11-24", 3, "20.00", "60.00", 5),
    (1, "Acme, Inc.", "USA", "Small", "P1", "Cars", 100, "2018-11-24", 2, "10.00", "20.00", 5),
    (2, "Bleu", "France", "Large", "P1", "Cars", 110, "2018-12-05", 4, "25.00", "100.00", 7),
    (2, "Bleu", "France", "Small", "P3", "Cars", 70, "2018-12-05", 4, "25.00", "100.00", 8),
    (3, "Casa", "Spain", "Large", "P3", "Cars", 70, "2019-02-10", 10, "50.00", "999.00", 9),
    (4, "Acme, Inc.", "USA", "Small", "P1", "Cars", 100, "2019-02-20", 1, "10.00", "10.00", 88),
    (5, "Dora", "USA", "Medium", "P1", "Cars", 110, "2019-02-20", 8, "50.00", "400.00", 3),
]


def line(pos, order, customer, country, deal, code, product_line, msrp, date, qty, price,
         sales, days, extract=None, line_no=1, phone="+1 555 0100", address="1 Main St",
         city="Springfield", first="Ann", last="Lee"):
    """One extract row in the order of ORDER_LINES."""
    extract = extract or datetime.date(2019, 3, 1)
    return (pos, extract, order, line_no, code, date, qty,
            None if price is None else D(price), None if sales is None else D(sales), days,
            product_line, None if msrp is None else D(msrp), customer, first, last, phone,
            address, city, country, deal)


def eight_lines(spark):
    rows = [line(i + 1, *r) for i, r in enumerate(EIGHT_LINES)]
    return spark.createDataFrame(rows, ORDER_LINES)


def frame(spark, rows):
    return spark.createDataFrame(rows, ORDER_LINES)
