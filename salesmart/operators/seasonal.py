"""Seasonal forecasts of monthly series by exponential smoothing, one series a task.

A level, a trend and twelve monthly deviations follow the series (additive
Holt-Winters). Their three weights are chosen for each series from a grid, by the
least sum of squared one-month-ahead errors; NumPy runs the whole grid at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 12
GRID = [i / 10 for i in range(1, 10)]


def smooth(series: np.ndarray, ahead: int = YEAR) -> np.ndarray:
    """The ``ahead`` values expected after ``series``, which holds two years or more.

    Equal errors choose the least weight of the level, then of the trend, then of
    the season.
    """
    of_level, of_trend, of_season = (w.ravel() for w in np.meshgrid(GRID, GRID, GRID, indexing="ij"))
    first = series[:YEAR].mean()
    level = np.full(len(of_level), first)
    trend = np.full(len(of_level), (series[YEAR:2 * YEAR].mean() - first) / YEAR)
    season = [np.full(len(of_level), value - first) for value in series[:YEAR]]
    errors = np.zeros(len(of_level))
    for at, value in enumerate(series[YEAR:], YEAR):
        a_year_ago = season[at - YEAR]
        errors += (value - (level + trend + a_year_ago)) ** 2
        new = of_level * (value - a_year_ago) + (1 - of_level) * (level + trend)
        trend = of_trend * (new - level) + (1 - of_trend) * trend
        level = new
        season.append(of_season * (value - level) + (1 - of_season) * a_year_ago)
    best = int(np.argmin(errors))
    return np.array([level[best] + h * trend[best] + season[len(series) - YEAR + (h - 1) % YEAR][best]
                     for h in range(1, ahead + 1)])


def seasonal_forecast(monthly: DataFrame, by: str, ahead: int = YEAR) -> DataFrame:
    """Forecast each series ``by`` for the ``ahead`` months after its last one.

    ``monthly`` has ``time_index`` (year * 12 + month) and ``actual``; absent
    months count as 0. A series of less than two years gives no rows. The calendar
    bounds what a series brings to its task.
    """
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        start, end = rows["time_index"].min(), rows["time_index"].max()
        series = np.zeros(end - start + 1)
        series[rows["time_index"] - start] = rows["actual"]
        if len(series) < 2 * YEAR:
            return pd.DataFrame({by: [], "time_index": [], "predicted": []})
        return pd.DataFrame({by: key[0], "time_index": range(end + 1, end + 1 + ahead),
                             "predicted": smooth(series, ahead)})

    series = monthly.select(by, "time_index", F.col("actual").cast("double").alias("actual"))
    return series.groupBy(by).applyInPandas(run, f"{by} string, time_index int, predicted double")
