"""Similarity join of short texts within a few edits, through shared deletions.

If one text becomes another by at most ``limit`` insertions, deletions and
replacements, then deleting at most ``limit`` characters from each gives a common
remainder. Each text is therefore indexed under all its remainders, and only
texts that share one are compared. Texts under one remainder are at most
``2 * limit`` edits apart, so common words or endings never gather unrelated ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainders(texts: DataFrame, column: str, limit: int) -> DataFrame:
    """Return ``(text, remainder)`` with a hash of each text without up to ``limit`` characters.

    Characters go from left to right, one step each; position length + 1 stands
    for removing nothing more.
    """
    left = texts.select(F.col(column).alias("text"), F.col(column).alias("rest"), F.lit(1).alias("start"))
    for _ in range(limit):
        left = (left.select("text", "rest", F.explode(F.sequence("start", F.length("rest") + 1)).alias("at"))
                .select("text", F.expr("concat(left(rest, at - 1), substr(rest, at + 1))").alias("rest"),
                        F.expr("if(at > length(rest), length(rest) + 1, at)").alias("start")))
    return left.select("text", F.xxhash64("rest").alias("remainder"))


def similar_pairs(texts: DataFrame, column: str, limit: int) -> DataFrame:
    """Return ``(text_a, text_b, distance)`` for all pairs of different texts within ``limit`` edits.

    An edit inserts, deletes or replaces one Unicode code point. ``text_a`` comes
    first in binary order; null texts pair with nothing. ``column`` of ``texts``
    holds each text once.
    """
    # Few texts make very many rows: spread them over all cores first.
    spread = texts.where(F.col(column).isNotNull()).select(column).repartition(
        texts.sparkSession.sparkContext.defaultParallelism, column)
    index = remainders(spread, column, limit)
    a = index.select(F.col("text").alias("text_a"), "remainder")
    b = index.select(F.col("text").alias("text_b"), "remainder")
    # The index is far larger than the texts that Spark estimates it from: never broadcast it.
    met = a.join(b.hint("merge"), "remainder").where("text_a < text_b").select("text_a", "text_b").distinct()
    # The bounded distance is -1 beyond the limit.
    return (met.withColumn("distance", F.levenshtein("text_a", "text_b", limit))
            .where("distance >= 0"))
