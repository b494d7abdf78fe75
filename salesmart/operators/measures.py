"""Cleaning measures that arrive as text (for example from a CSV extract)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import MONEY


def clean_measures(df: DataFrame, columns: Sequence[str], dtype: T.DataType = MONEY) -> DataFrame:
    """Drop rows with a null in any of ``columns``, then read each as ``dtype``;
    text that does not parse as a number counts as 0.

    Parsing uses ``try_cast``, so bad text never fails the job, whatever the
    session's ANSI setting.
    """
    kept = df.dropna(subset=list(columns))
    for c in columns:
        kept = kept.withColumn(c, F.coalesce(F.col(c).try_cast(dtype), F.lit(0).cast(dtype)))
    return kept
