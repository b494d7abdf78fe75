"""One-dimensional k-means against a direct NumPy Lloyd loop."""

from decimal import Decimal

import numpy as np
import pytest

from salesmart.operators import kmeans

LABELS = ["Low Value", "Medium Value", "High Value"]


def brute_force(values, max_rounds=300):
    x = np.array([float(v) for v in values])
    exact = [Decimal(v) for v in values]
    cents = [x.min(), float(sum(exact) / len(exact)), x.max()]
    prev = None
    for _ in range(max_rounds):
        assign = np.array([min(range(3), key=lambda i: (abs(v - cents[i]), i)) for v in x])
        new = [float(sum(e for e, a in zip(exact, assign) if a == i) / int((assign == i).sum()))
               if (assign == i).any() else cents[i] for i in range(3)]
        if prev is not None and (assign == prev).all():
            break
        prev, cents = assign, new
    order = sorted(range(3), key=lambda i: (new[i], i))
    names = {c: LABELS[r] for r, c in enumerate(order)}
    return {i: (names[a], new[a]) for i, a in enumerate(assign)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_with_wide_ranges(spark, monkeypatch, seed):
    for name, few in {"RANGES": 7, "NEAR": 1, "PARTS": 5}.items():
        monkeypatch.setattr(kmeans, name, few)
    rng = np.random.default_rng(seed)
    # Skewed invented totals with repeats, so ranges are cut by boundaries
    # and equal values must land in one cluster.
    raw = np.round(rng.lognormal(8, 1.2, 150), 2).tolist() + [1000.0] * 12 + [55.5] * 5
    values = [Decimal(f"{v:.2f}") for v in raw]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                               "id long, total decimal(25,2)")
    got = {r["id"]: (r["segment"], r["centroid"])
           for r in kmeans.segment(df, "total", LABELS).collect()}
    want = brute_force(values)
    assert got.keys() == want.keys()
    for i in got:
        assert got[i][0] == want[i][0]
        assert got[i][1] == pytest.approx(want[i][1], rel=1e-12)


def test_segments_are_contiguous_ranges(spark):
    rng = np.random.default_rng(7)
    values = [Decimal(f"{v:.2f}") for v in rng.uniform(0, 1e6, 300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, total decimal(25,2)")
    rows = sorted((r["total"], r["segment"]) for r in kmeans.segment(df, "total", LABELS).collect())
    labels = [s for _, s in rows]
    firsts = [labels.index(name) for name in LABELS]
    assert firsts == sorted(firsts)
    for name in LABELS:
        idx = [i for i, s in enumerate(labels) if s == name]
        assert idx == list(range(idx[0], idx[-1] + 1))


def test_only_summaries_are_collected(spark, monkeypatch):
    """Made-up customers at both ends of the range: the driver sees a few sums, however many there are."""
    for name, few in {"RANGES": 10, "NEAR": 1, "PARTS": 10}.items():
        monkeypatch.setattr(kmeans, name, few)
    df = spark.range(100_000).selectExpr("id", "cast(if(id % 2 = 0, id, 100000000 + id) as decimal(25,2)) total")
    ranges = kmeans.ValueRanges(df, "total", 0.0, 100099999.0)
    assert len(ranges.ranges[0]) == 3
    assert ranges.assign([0.0, 500.0, 100000000.0])[0] == [126, 49874, 50000]
    assert len(ranges.ranges[0]) <= 3 + 2 * 10
