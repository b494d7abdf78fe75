"""Zero-filled grids: every observed row key crossed with every observed column key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grid_arrays(cells: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """One row per row key: ``axis``, every observed column key in ascending
    order (the same array on every row), and ``values``, the row's value at
    each of them, 0 where it has none.

    ``cells`` holds one row per observed (row, column) pair and is evaluated
    once. Each row key first gathers its own cells into a map (as many entries
    as it has column keys); the axis is then the union of the maps' keys over
    all row keys, taken by a window over the row keys only — one row per row
    key, so the step is as small as the grid itself.
    """
    dtype = dict(cells.dtypes)[value]
    per_row = cells.groupBy(row).agg(
        F.map_from_entries(F.collect_list(F.struct(column, value))).alias("_cells"))
    everyone = Window.partitionBy(F.lit(0))
    axis = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.map_keys("_cells")).over(everyone))))
    with_axis = per_row.withColumn("axis", axis)
    values = F.transform("axis", lambda k: F.coalesce(F.col("_cells")[k], F.lit(0)).cast(dtype))
    return with_axis.select(row, "axis", values.alias("values"))


def zero_filled_grid(cells: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """All (row, column) pairs of the observed keys, ``value`` 0 where absent."""
    arrays = grid_arrays(cells, row, column, value)
    return arrays.select(row, F.posexplode(F.arrays_zip("axis", "values")).alias("_i", "_cell")) \
        .select(row, F.col("_cell.axis").alias(column), F.col("_cell.values").alias(value))
