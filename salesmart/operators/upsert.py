"""Upserts on plain tables: insert new keys, replace matching ones, keep the rest.

Nothing is ever deleted, so loading the same batch twice gives the same table.
The merged table must be written to a new location; never overwrite the path
being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key the batch lacks, plus every batch row.

    One full outer join on the key: each side is read once (a batch that is
    itself a deep plan is not computed twice), and both are shuffled by the
    key as an anti-join would. The batch must hold one row per key and no
    null key.
    """
    cols = target.columns
    incoming = batch.select(*[F.col(c).alias(f"_new_{c}") for c in cols]) \
                    .withColumn("_incoming", F.lit(True))
    cond = [F.col(k) == F.col(f"_new_{k}") for k in key]
    joined = target.join(incoming, on=cond, how="full")
    return joined.select(*[F.when(F.col("_incoming"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           for c in cols])


def merge_newest(current: DataFrame, batch: DataFrame, key: Sequence[str],
                 version: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``version`` among ``current`` and ``batch``.

    Versions compare left to right; a null version is older than any other, so
    rows carried over from an unversioned table lose to every batch row. The
    merge is idempotent and does not depend on how rows are split into batches
    or in which order batches arrive.
    """
    rows = current.unionByName(batch.select(*current.columns))
    rest = [c for c in current.columns if c not in key]
    newest = F.max_by(F.struct(*rest), F.struct(*version))
    return rows.groupBy(*key).agg(newest.alias("_newest")).select(
        *(F.col(c) if c in key else F.col(f"_newest.{c}").alias(c) for c in current.columns))
