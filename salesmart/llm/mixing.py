"""Documents mixed from weighted sources by Efraimidis-Spirakis sampling.

Each source gets a token budget. Whole passes over a source come first; the rest
of its budget is filled with documents in the order of exponential keys, divided
by each document's quality weight, until the next one would pass it. That is a
weighted sample without replacement, and it needs no random state: keys are
hashes of document ids, so a rerun takes the same documents. The gap that a long
document leaves at the end is closed with the largest later ones that fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.llm.quality import quality_ledger

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
# Least number of key ranges that are summed for each source before single
# documents are looked at; only the range that the budget ends in is then sorted.
# It grows with the square root of the documents, and so does the largest sort.
KEY_RANGES = 2048


def document_weight(measures: Column) -> Column:
    """A quality weight from the ledger: the share of words that are neither repeated nor symbols, at least 0.1."""
    n_words = F.greatest(measures["n_words"], F.lit(1))
    return F.greatest(F.lit(0.1), 1 - (measures["n_repeat_words"] + measures["n_symbols"]) / n_words)


def sampling_key(doc_id: Column, text: Column, weight: Column, seed: int = 0) -> Column:
    """An exponential variate divided by ``weight``; small keys are taken first.

    It comes from the id, or from the text of a row without one.
    """
    hashed = F.xxhash64(F.lit(seed), doc_id, F.when(doc_id.isNull(), text))
    # 52 bits of the hash, moved to the middle of their interval: never 0 or 1.
    unit = (F.shiftrightunsigned(hashed, 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
    return -F.log(unit) / weight


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: the words that each source gives.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the size of all sources. No target exceeds ``max_epochs`` times its source;
    the excess goes to the others by weight. In the order of limit over weight,
    the sources at their limit come first, so the common share of the others
    follows from running sums. The table has one row for each source.
    """
    turn = (F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    limits = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)
                               ).withColumn("limit", F.col("source_size") * float(max_epochs))
    everything = W.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(W.unboundedPreceding, -1)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    free = F.col("share") * F.col("weight") <= F.col("limit")
    level = F.min(F.when(free, F.struct("rank", "share"))).over(everything)["share"]
    return (limits.withColumns({"share": share, "rank": F.row_number().over(order)})
            .withColumn("level", level)
            .select("source", "source_size", F.coalesce(
                F.least(F.col("limit"), F.col("level") * F.col("weight")), F.col("limit")).alias("target")))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source its target, whole passes, the last row of the fractional pass, and the gap after it."""
    plan = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long"))
    plan = plan.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    sums = sized.groupBy(F.col("source").alias("of"), "range").agg(F.sum("size").alias("in_range"))
    running = W.partitionBy("of").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("in_range").over(running), F.lit(0)))
    # The range in which the running sum passes the budget.
    last = stored(sums.join(plan, F.col("of").eqNullSafe(plan["source"])).where(
        (F.col("before") < F.col("budget")) & (F.col("budget") <= F.col("before") + F.col("in_range"))
    ).select("of", F.col("range").alias("last_range"), (F.col("budget") - F.col("before")).alias("left")),
        "mix-ranges")
    inside = sized.join(last, sized["source"].eqNullSafe(last["of"]) & (sized["range"] == last["last_range"]))
    upto = W.partitionBy("of").orderBy("key", "row").rowsBetween(W.unboundedPreceding, 0)
    cut = inside.select("of", "left", "key", "row", F.sum("size").over(upto).alias("upto")).where(
        F.col("upto") <= F.col("left")).groupBy(F.col("of").alias("cut_of")).agg(
        F.max(F.struct("key", "row")).alias("cut"), F.max("upto").alias("filled"))
    ends = last.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left")
    return plan.join(ends, plan["source"].eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "epochs", "last_range", "cut",
        F.coalesce(F.col("left") - F.coalesce("filled", F.lit(0)), F.lit(0.0)).alias("gap"))


def _gap_fillers(later: DataFrame) -> DataFrame:
    """The rows of ``later``, documents after their source's cut, that close its gap.

    Sizes are gone through from the largest down, each taken as often as it
    fits, so what stays open is less than the smallest document left. That one
    is taken as well if it ends nearer to the target. Only sizes and their
    counts are gathered, and none of twice the gap or more.
    """
    sizes = later.groupBy("source", "gap", "size").agg(F.count(F.lit(1)).alias("n"))
    takes = "array<struct<size: bigint, n: bigint>>"

    def take(state: Column, entry: Column) -> Column:
        n = F.least(entry["n"], F.floor(state["gap"] / entry["size"]))
        return F.struct(
            (state["gap"] - n * entry["size"]).alias("gap"),
            F.when(n > 0, F.concat(state["takes"], F.array(F.struct(entry["size"].alias("size"), n.alias("n")))))
            .otherwise(state["takes"]).alias("takes"),
            F.when(n < entry["n"], entry["size"]).otherwise(state["least"]).alias("least"))

    def close(state: Column) -> Column:
        one = F.array(F.struct(state["least"].alias("size"), F.lit(1).cast("long").alias("n")))
        return F.when(state["least"] < 2 * state["gap"], F.concat(state["takes"], one)).otherwise(state["takes"])

    start = F.struct(F.col("gap"), F.array().cast(takes).alias("takes"), F.lit(None).cast("long").alias("least"))
    chosen = sizes.groupBy("source", "gap").agg(
        F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes")).select(
        F.col("source").alias("of"), F.explode(F.aggregate("sizes", start, take, close)).alias("take"))
    chosen = stored(chosen.groupBy("of", F.col("take.size").alias("of_size")).agg(F.sum("take.n").alias("n")),
                    "mix-gap-sizes")
    most = chosen.agg(F.max("n")).first()[0] or 0
    rank = F.row_number().over(W.partitionBy("source", "size").orderBy("key", "row"))
    # With a fixed bound, Spark drops all but the first rows before it shuffles.
    first = later.select("source", "size", "key", "row").withColumn("rank", rank).where(F.col("rank") <= most)
    return first.join(chosen, first["source"].eqNullSafe(chosen["of"]) & (first["size"] == chosen["of_size"])
                      & (first["rank"] <= chosen["n"])).select(F.col("row").alias("filler"))


def _mix(docs: DataFrame, keep: Sequence[str], weights: Sequence[float], max_epochs: int, seed: int,
         ranges: int) -> DataFrame:
    """``kept``, a struct of the columns in ``keep``, with the size, source size, target and copies of each row."""
    measured = quality_ledger(docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), "source",
                                          "doc_id", "text"))
    measures = F.col("ledger.measures")
    # Rows with the same key are told apart by number; without an id or with a repeated one, they are copies.
    sized = stored(measured.select(
        "kept", "source", measures["n_words"].alias("size"),
        sampling_key(F.col("doc_id"), F.col("text"), document_weight(measures), seed).alias("key"),
        F.monotonically_increasing_id().alias("row")), "mix-documents")
    # Keys are spread over equal ranges of their distribution function.
    ranges = max(ranges, math.isqrt(sized.count()))
    sized = sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges).cast("int"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Written first, the plan has a known size: Spark broadcasts it only if it is small.
    plan = stored(_cuts(sized, stored(source_targets(totals, weights, max_epochs), "mix-targets")), "mix-plan")
    in_part = F.coalesce((F.col("range") < F.col("last_range")) | (
        (F.col("range") == F.col("last_range")) & (F.struct("key", "row") <= F.col("cut"))), F.lit(False))
    planned = sized.join(plan, sized["source"].eqNullSafe(plan["plan_source"]), "left").withColumn("in_part", in_part)
    fillers = stored(_gap_fillers(planned.where(
        ~F.col("in_part") & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")))), "mix-gap-rows")
    return planned.join(fillers, planned["row"] == fillers["filler"], "left").select(
        "kept", "size", "source_size", "target",
        (F.col("epochs") + (F.col("in_part") | F.col("filler").isNotNull()).cast("long")).alias("copies"))


def mix_sources(docs: DataFrame, keep: Sequence[str] | None = None, weights: Sequence[float] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = 0, ranges: int = KEY_RANGES) -> DataFrame:
    """Return each document with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the document's number of words (0 for a null text), and
    ``copies`` says how often the mix holds it, from 0 to ``max_epochs``. A
    source's taken words miss its target by less than its smallest document left
    out. Every row of ``docs`` comes back with its columns in ``keep`` (all by
    default); columns with the names above are replaced. Null sources form one
    source. Rows without an id are sampled by their text.
    """
    own = ("size", "source_size", "target", "copies")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in own]
    return _mix(docs, keep, weights, max_epochs, seed, ranges).select(
        *(F.col("kept").getField(c).alias(c) for c in keep), *own)


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with every document repeated as often as it is taken."""
    chosen = _mix(docs, docs.columns, WEIGHTS, MAX_EPOCHS, seed, KEY_RANGES)
    return chosen.where("copies > 0").select("kept", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
                                             ).select("kept.*")
