"""Customer and product reports against plain Python on small invented lines."""

import datetime
import itertools
import random

import numpy as np
import pytest

from salesmart import __main__ as cli
from salesmart.operators.seasonal import smooth
from salesmart.operators.similar_text import similar_pairs
from salesmart.plans import  prices
from salesmart.plans.validation import typed_order_lines
from salesmart.streaming import silence
from salesmart.streaming.source import read_extract_stream
from tests.fixtures import D, frame, line

DAY = datetime.date(2020, 1, 1)


def _line(pos, order=1, customer="Acme", code="P1", day=0, qty=1, price="10.00", msrp="20.00",
          extract=None, product_line="Cars", **more):
    date = (DAY + datetime.timedelta(days=day)).isoformat() if isinstance(day, int) else day
    return line(pos, order, customer, "USA", "Small", code, product_line, msrp, date, qty, price, "1.00", 1,
                extract=extract or DAY, **more)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_similar_pairs_equal_all_pairs(spark, limit):
    pick = random.Random(limit)
    texts = sorted({"".join(pick.choice("abé ") for _ in range(pick.randrange(8))) for _ in range(80)})
    found = similar_pairs(spark.createDataFrame([(t,) for t in [*texts, None]], "name string"), "name", limit)
    want = {(a, b, _edits(a, b)) for a, b in itertools.combinations(texts, 2) if _edits(a, b) <= limit}
    assert {tuple(row) for row in found.collect()} == want


def test_list_price_that_comes_back_starts_anew(spark):
    day = [DAY + datetime.timedelta(days=n) for n in range(5)]
    lines = frame(spark, [
        _line(1, msrp="20.00", extract=day[1]), _line(2, msrp="30.00", extract=day[2]),
        _line(3, msrp="20.00", extract=day[3]), _line(4, msrp=None, extract=day[4]),
        _line(5, order=2, day=0, extract=day[4], msrp="20.00"), _line(6, order=3, day=2, extract=day[4], msrp="20.00")])
    history = prices.list_price_history(lines)
    assert sorted(history.collect(), key=lambda row: row.valid_from) == [
        ("P1", D("20.00"), day[1], day[2]), ("P1", D("30.00"), day[2], day[3]), ("P1", D("20.00"), day[3], None)]
    found = {row.ORDERNUMBER: row[5:] for row in
             prices.sales_at_list_price(typed_order_lines(lines), history).collect()}
    assert found == {1: (None, None, None), 2: (None, None, None),
                     3: (D("30.00"), day[2], pytest.approx(2 / 3))}


def test_seasonal_forecast_continues_a_pure_season():
    season = np.array([5, 1, 4, 2, 8, 6, 7, 3, 9, 12, 11, 10], float)
    assert smooth(np.tile(season, 3)) == pytest.approx(season)


def test_silences_do_not_depend_on_batches(spark, tmp_path):
    def sent(pos, customer, order, day):
        return _line(pos, order=order, customer=customer, extract=DAY + datetime.timedelta(days=day))

    batches = [[sent(1, "Acme", 1, 0), sent(2, " ACME ", 2, 3), sent(3, "Bleu", 3, 0)],
               [sent(4, "Acme", 1, 9), sent(5, "Casa", 4, 13)],   # a repeat of order 1 breaks no silence
               [sent(6, "Bleu", 5, 13), sent(7, "Casa", 6, 23)],  # one extract over two batches
               [sent(8, "Dora", 7, 24)]]
    found = []
    for name, parts in {"four": batches, "one": [sum(batches, [])]}.items():
        place = f"{tmp_path}/{name}"
        for part in parts:
            frame(spark, part).coalesce(1).write.mode("append").parquet(f"{place}/landing")
            silence.silence_stream(read_extract_stream(spark, f"{place}/landing"), f"{place}/out",
                                   f"{place}/checkpoint", limit=10)
        found.append(sorted((row.customer, (row.last_order - DAY).days, (row.silent_on - DAY).days)
                            for row in silence.read_silences(spark, f"{place}/out").collect()))
    assert found[0] == found[1] == [("acme", 3, 13), ("bleu", 0, 10), ("bleu", 13, 23)]


@pytest.mark.parametrize("last", [{"order": 1}, {"order": None, "customer": None}])
def test_an_extract_without_new_orders_ends_a_silence(spark, tmp_path, last):
    rows = [_line(1), _line(2, extract=DAY + datetime.timedelta(days=11), **last)]
    frame(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/landing")
    silence.silence_stream(read_extract_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/out",
                           f"{tmp_path}/checkpoint", limit=10)
    assert [row.last_order for row in silence.read_silences(spark, f"{tmp_path}/out").collect()] == [DAY]


def test_silences_call_no_python_for_each_order(spark, tmp_path):
    frame(spark, [_line(1)]).write.parquet(f"{tmp_path}/landing")
    found = silence.silent_customers(read_extract_stream(spark, f"{tmp_path}/landing"))
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and "TransformWithState" not in plan


def test_command_line_parameters():
    query = cli.available()["product_line_forecast"]
    assert cli.parameters(query) == {"line": None, "months": 12}
    assert cli.chosen(query, ["line=Ships", "months=3"]) == {"line": "Ships", "months": 3}
    with pytest.raises(SystemExit):
        cli.chosen(query, ["color=red"])
