"""Foreign-key checks: flag the rows of a batch whose parent is missing.

Each parent set is joined once with a left outer join on its key, which adds a
presence flag. Catalyst may broadcast a catalogue or a calendar; parents that grow
with the business are always shuffled. A null key never matches, so it counts as
missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_spread(key, spread: str = "LINE_POS", buckets: int = 1):
    """A salt for joining or partitioning on (key, salt).

    Rows without a key, which can never match, get ``spread`` as their salt,
    so they go to many partitions instead of the one that hashing a null key
    would give them. Rows with a key get a bucket in ``[0, buckets)`` derived
    from ``spread``, so with ``buckets > 1`` one key that holds a large share
    of the rows is split over that many partitions.
    """
    missing = F.lit(False)
    for k in key:
        missing = missing | F.col(k).isNull()
    bucket = F.lit(0) if buckets == 1 else F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))
    return F.when(missing, F.col(spread)).otherwise(bucket).cast("long")


def flag_parent(batch: DataFrame, parents: DataFrame, batch_key: Sequence[str],
                parent_key: Sequence[str], flag: str, spread: str = "LINE_POS",
                buckets: int = 1, growing: bool = False) -> DataFrame:
    """Add boolean column ``flag``: true when the batch row's key is in ``parents``.

    ``parents`` must hold each key once (warehouse keys are unique). Batch
    rows with a null key are spread over partitions by ``spread``. With
    ``buckets > 1`` the join is salted: each batch row takes one of
    ``buckets`` salts and each parent key is repeated once per salt, so a
    key with a large share of the batch is joined by many tasks. Use it when
    the batch key is skewed and the parent set is dimension-sized. Parents
    that are ``growing`` with the business, such as customers and orders, are
    never broadcast: Spark would judge them by the size of their compressed
    files, and millions of keys would pass through the driver.
    """
    aliases = [f"_{flag}_{i}" for i in range(len(parent_key))]
    salt = f"_{flag}_salt"
    keys = parents.select(*[F.col(p).alias(a) for p, a in zip(parent_key, aliases)])
    if buckets == 1:
        keys = keys.withColumn(salt, F.lit(0).cast("long"))
    else:
        keys = keys.withColumn(salt, F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.lit(buckets - 1).cast("long"))))
    keys = keys.withColumn(flag, F.lit(True))
    if growing:
        keys = keys.hint("merge")
    left = batch.withColumn(salt, null_spread(batch_key, spread, buckets))
    cond = [left[b] == keys[a] for b, a in zip(batch_key, aliases)] + [left[salt] == keys[salt]]
    joined = left.join(keys, on=cond, how="left")
    return (joined.drop(*aliases).drop(keys[salt]).drop(salt)
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first check whose failure condition holds, else null."""
    expr = None
    for failed, reason in checks:
        expr = (F.when(failed, F.lit(reason)) if expr is None
                else expr.when(failed, F.lit(reason)))
    return expr


def any_null(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond
