"""Keep-first, keep-last and distinct-with-position operators.

Source order is data here: a dimension keeps the attributes of a key's first
row and a load keeps its last. Both are aggregates on the key with the row
position as the ordering (``min_by`` / ``max_by``), so Spark combines rows
map-side before the shuffle and a key holding a large share of the rows never
lands whole in one task. ``dropDuplicates`` would pick an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: Sequence[str], values: Sequence[str], order: str,
          chooser) -> DataFrame:
    picked = "_picked"
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    agg = (df.where(has_key)
             .groupBy(*key)
             .agg(chooser(F.struct(*values), F.col(order)).alias(picked)))
    return agg.select(*key, *[F.col(f"{picked}.{v}").alias(v) for v in values])


def first_per_key(df: DataFrame, key: Sequence[str], values: Sequence[str],
                  order: str = "LINE_POS") -> DataFrame:
    """One row per non-null key with ``values`` from the key's least ``order``.

    Values are taken as they stand on that row, nulls included.
    """
    return _pick(df, key, values, order, F.min_by)


def last_per_key(df: DataFrame, key: Sequence[str], values: Sequence[str],
                 order: str = "LINE_POS") -> DataFrame:
    """One row per non-null key with ``values`` from the key's greatest ``order``."""
    return _pick(df, key, values, order, F.max_by)


def distinct_with_first_pos(df: DataFrame, columns: Sequence[str],
                            pos: str = "LINE_POS") -> DataFrame:
    """Distinct combinations of ``columns`` (nulls equal nulls), each with the
    least ``pos`` among the rows that give it."""
    return df.groupBy(*columns).agg(F.min(pos).alias(pos))
