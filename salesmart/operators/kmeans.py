"""One-dimensional k-means (Lloyd's algorithm) with a deterministic start.

In one dimension, with centroids in ascending order, every cluster is a
contiguous range of values, so a Lloyd round only needs the count and the
exact sum of the values on each side of two boundaries. Spark summarises the
values once over many ranges of equal width (count, exact decimal sum, least and
greatest value). A range that lies wholly inside one cluster adds its summary.
A range that a boundary cuts is summed again in many parts with its neighbours.
No value is ever collected, and most rounds cost no Spark job.

Centroids stay sorted from the start (minimum, mean, maximum): a cluster's
mean lies between its neighbours' boundaries, and an empty cluster keeps its
centroid, which also lies between them. With sorted centroids the assignment
is monotone in the value, so equal cluster sizes in two rounds mean an
unchanged assignment.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.tables import stored

MAX_ROUNDS = 300
# Ranges that the values are first summed over, neighbours on each side of a cut range
# that are split with it, and the parts that these are split into.
RANGES = 1 << 14
NEAR = 100
PARTS = 1 << 14


def nearest(value: Column, centroids: Sequence[float]) -> Column:
    """Index of the nearest centroid; a tie goes to the lower index."""
    dist = [F.abs(value - F.lit(float(c))) for c in centroids]
    best = F.least(*dist) if len(dist) > 1 else dist[0]
    expr = F.when(dist[0] == best, F.lit(0))
    for i in range(1, len(dist)):
        expr = expr.when(dist[i] == best, F.lit(i))
    return expr


def nearest_values(x: np.ndarray, centroids: Sequence[float]) -> np.ndarray:
    """The same rule on doubles, computed as Spark computes ``nearest``."""
    return np.abs(x[:, None] - np.array(centroids)).argmin(axis=1)


def _mean(total, count: int) -> float:
    return float(Decimal(total) / Decimal(count))


class ValueRanges:
    """Counts and exact sums of stored values over ranges that boundaries split further."""

    def __init__(self, values: DataFrame, column: str, lo: float, hi: float):
        self.column, self.values = column, values
        self.x = F.col(column).cast("double")
        width = (hi - lo) / RANGES or 1.0
        self.ranges = self._summaries(values, F.floor((self.x - F.lit(lo)) / F.lit(width)))

    def _summaries(self, values: DataFrame, *by: Column) -> list[np.ndarray]:
        """Least and greatest value, count and sum of each range, a column each."""
        got = (values.groupBy(*[part.alias(f"_{i}") for i, part in enumerate(by)])
               .agg(F.min(self.x).alias("lo"), F.max(self.x).alias("hi"),
                    F.count(F.lit(1)).alias("n"), F.sum(self.column).alias("s")).toArrow())
        sums = np.array([Decimal(s) for s in got["s"].to_pylist()], dtype=object)
        return [*(got[name].to_numpy() for name in ("lo", "hi", "n")), sums]

    def _split(self, centroids: Sequence[float]) -> None:
        """Replace the ranges around a boundary by finer ones if it cuts one of them.

        Boundaries move little by little, so the neighbours are split at once and
        the next rounds need no further job.
        """
        order = self.ranges[0].argsort()
        lows, highs = (column[order] for column in self.ranges[:2])
        cuts = np.flatnonzero(nearest_values(lows, centroids) != nearest_values(highs, centroids))
        if not len(cuts):
            return
        which = part = F.lit(None)
        stays = np.full(len(lows), True)
        for i, cut in enumerate(cuts.tolist()):
            near = slice(max(0, cut - NEAR), cut + NEAR + 1)
            stays[near] = False
            lo, hi = float(lows[near][0]), float(highs[near].max())
            inside = self.x.between(lo, hi)
            part = F.when(inside, F.floor((self.x - F.lit(lo)) / F.lit((hi - lo) / PARTS))).otherwise(part)
            which = F.when(inside, F.lit(i)).otherwise(which)
        sides = self._summaries(self.values.where(which.isNotNull()), which, part, nearest(self.x, centroids))
        self.ranges = [np.concatenate([old[order][stays], new]) for old, new in zip(self.ranges, sides)]

    def assign(self, centroids: Sequence[float]) -> tuple[list[int], list[Decimal]]:
        """Cluster sizes and exact sums when each value joins its nearest centroid."""
        self._split(centroids)
        lows, _, counts, sums = self.ranges
        cluster = nearest_values(lows, centroids)
        members = [cluster == i for i in range(len(centroids))]
        return ([int(counts[own].sum()) for own in members],
                [sum(sums[own].tolist(), Decimal(0)) for own in members])


def fit(ranges: ValueRanges, start: Sequence[float],
        max_rounds: int = MAX_ROUNDS) -> tuple[list[float], list[float]]:
    """Run Lloyd rounds from ``start``.

    Returns ``(assigning, final)``: the centroids that produced the final
    assignment and the means of that assignment. A cluster that loses all its
    members keeps its centroid. Stops when no assignment changes or after
    ``max_rounds`` rounds.
    """
    previous: list[float] | None = None
    previous_counts: list[int] | None = None
    current = [float(c) for c in start]
    for _ in range(max_rounds):
        counts, sums = ranges.assign(current)
        updated = [_mean(sums[i], counts[i]) if counts[i] else current[i]
                   for i in range(len(current))]
        if previous_counts is not None and counts == previous_counts:
            return current, updated
        previous, previous_counts, current = current, counts, updated
    return previous if previous is not None else current, current


def segment(values: DataFrame, column: str, labels: Sequence[str],
            max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Cluster ``column`` into ``len(labels)`` groups and name them.

    The start centroids are the minimum, the mean and the maximum for three
    labels (evenly spaced between minimum and maximum for other counts). Groups
    are named in ascending order of their final centroid. Adds ``segment`` and
    ``centroid``. Fewer rows than labels is an error unless there are none.
    """
    k = len(labels)
    values = stored(values, "kmeans")
    stats = values.agg(F.count(F.col(column)).alias("n"), F.min(column).alias("lo"),
                       F.avg(column).alias("mean"), F.max(column).alias("hi")).first()
    if stats["n"] == 0:
        return values.withColumn("segment", F.lit(None).cast("string")) \
                     .withColumn("centroid", F.lit(None).cast("double")).limit(0)
    if stats["n"] < k:
        raise ValueError(f"k-means needs at least {k} rows, got {stats['n']}")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if k == 3:
        start = [lo, float(stats["mean"]), hi]
    else:
        start = [lo + (hi - lo) * i / (k - 1) for i in range(k)]
    ranges = ValueRanges(values.where(F.col(column).isNotNull()), column, lo, hi)
    assigning, final = fit(ranges, start, max_rounds)
    order = sorted(range(k), key=lambda i: (final[i], i))
    name_of = {cluster: labels[rank] for rank, cluster in enumerate(order)}
    cluster = nearest(F.col(column).cast("double"), assigning)
    seg = F.when(cluster == 0, F.lit(name_of[0]))
    cen = F.when(cluster == 0, F.lit(final[0]))
    for i in range(1, k):
        seg = seg.when(cluster == i, F.lit(name_of[i]))
        cen = cen.when(cluster == i, F.lit(final[i]))
    return (ranges.values
            .withColumn("segment", seg).withColumn("centroid", cen.cast("double")))
