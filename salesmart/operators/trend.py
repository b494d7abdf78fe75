"""In-sample least-squares trend lines over a month ordinal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import round_half_even


def fit_trend(points: DataFrame, x: str, y: str, by: Sequence[str] = (),
              out: str = "predicted") -> DataFrame:
    """Add ``out``: the least-squares line ``a + b * x`` evaluated at each point.

    One line per ``by`` group, every point weighted equally. A group with a
    single distinct x gets slope 0, so its prediction is its mean. The fitted
    value is ``mean(y) + b * (x - mean(x))``, which avoids the cancellation of
    an explicit intercept when x is large. Rounded to 2 places, halves to even.
    A point without ``y`` doesn't count in the fit but gets a prediction.
    The input is expected to hold one row per group and x (monthly totals), so
    a group never exceeds the number of months.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    stats = points.groupBy(*by).agg(
        F.avg(F.when(yd.isNotNull(), xd)).alias("_mx"), F.avg(yd).alias("_my"),
        F.coalesce(F.regr_slope(yd, xd), F.lit(0.0)).alias("_b"))
    if by:
        joined = points.join(stats, on=list(by), how="inner")
    else:
        # One row of statistics: broadcasting it is always safe.
        joined = points.crossJoin(F.broadcast(stats))
    fitted = F.col("_my") + F.col("_b") * (xd - F.col("_mx"))
    return joined.withColumn(out, round_half_even(fitted)).drop("_mx", "_my", "_b")
