"""The trie of conversation prefixes, with totals over every subtree.

A node stands for all conversations that begin with the same turns. The smallest
``conv_id`` among them names it together with its depth, so the ancestors of a
node are the nodes that its naming conversation passes on the way.

Totals are rolled up in bands of ``BAND`` depths. Every node first adds its own
values to its ancestors inside its band only. Then the nodes at the top of the
bands pass their totals on, from the deepest band up, and each completed total is
added to the ancestors inside the band above. So a conversation of n turns takes
n / ``BAND`` rounds and makes at most ``BAND`` rows a node, not n.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import stored

BAND = 64
# Bits of conv_id that one piece of a list of ids spans: 4096 ids at most.
PIECE_BITS = 12
VALUES = ("n_leaves", "saved_tokens")


def prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Each conversation's prefixes ``(conv_id, depth, key, bytes)``, from the empty one on.

    ``key`` is equal for equal sequences: it adds up two 64-bit hashes of each turn
    with its place, so that no conversation has to be held in memory.
    """
    text = F.coalesce("text", F.lit(""))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    hashed = told.withColumn("depth", F.row_number().over(by_turn)).select(
        "conv_id", F.col("depth").cast("long"), F.octet_length("text").cast("long").alias("bytes"),
        *(F.xxhash64(F.lit(seed), "depth", "role", "text").cast("decimal(38,0)").alias(f"h{seed}")
          for seed in range(2)))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    key = F.struct(*(F.sum(f"h{seed}").over(so_far).alias(f"k{seed}") for seed in range(2)))
    zero = F.lit(0).cast("decimal(38,0)")
    root = members.select("conv_id", F.lit(0).cast("long").alias("depth"),
                          F.struct(zero.alias("k0"), zero.alias("k1")).alias("key"), F.lit(0).cast("long").alias("bytes"))
    return root.unionByName(hashed.select("conv_id", "depth", key.alias("key"), "bytes"))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node: ``(node, depth, ends_sha256)``.

    Ids are joined to short pieces first; a node's pieces then stream through the
    hash in order, so a node where very many conversations end takes no memory.
    """
    piece = F.shiftright("conv_id", PIECE_BITS)
    pieces = ends.groupBy("node", "depth", piece.alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (node, depth) == at:
                    digest.update(b"," + ids.encode())
                else:
                    if at:
                        done.append((*at, digest.hexdigest()))
                    at, digest = (node, depth), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
        if at:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*at, digest.hexdigest())], names=names)

    names = ["node", "depth", "ends_sha256"]
    return (pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "piece")
            .select("node", "depth", "ids").mapInArrow(run, "node long, depth long, ends_sha256 string"))


def _up(rows: DataFrame, passed: DataFrame, height: int) -> DataFrame:
    """Add each row's values to the nodes that its conversation passes in its band, down to ``depth``."""
    band = F.floor(F.col("depth") / height)
    above = F.filter("nodes", lambda node: node["depth"] <= F.col("depth"))
    joined = rows.withColumn("band", band).join(passed, ["node", "band"])
    return (joined.select(F.explode(above).alias("up"), *VALUES)
            .groupBy(F.col("up.node").alias("node"), F.col("up.depth").alias("depth"))
            .agg(*(F.sum(v).alias(v) for v in VALUES)))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, height: int = BAND) -> DataFrame:
    """Return one row for each distinct conversation prefix, from the empty root on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    number, nulls first, equal numbers by role and text. ``members`` lists all
    conversations where some have no turns. Columns: ``conv_id``, the smallest
    member; ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``
    in the subtree; ``saved_tokens``, the bytes that the subtree saves when members
    share each text; and ``ends_sha256``, a digest of the conversations that end here.

    Null roles and texts count as empty. Rows without a ``conv_id`` belong to no
    conversation. Without any conversation there are no nodes.
    """
    ids = turns if members is None else members
    ids = ids.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    rows = stored(prefixes(turns, ids), "prefixes")
    named = stored(rows.groupBy("depth", "key").agg(
        F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes")),
        "prefix-nodes")
    # Which node each conversation passes at each depth. Both sides are read from
    # files, so Spark can split the join of a beginning that very many share.
    path = stored(rows.join(named.select("depth", "key", "node"), ["depth", "key"])
                  .select("conv_id", "depth", "node"), "prefix-paths")
    namers = path.where("conv_id = node").select("conv_id").distinct()  # the others have no nodes to roll up
    passed = stored(
        path.join(namers, "conv_id", "left_semi")
        .groupBy(F.col("conv_id"), F.floor(F.col("depth") / height).alias("band"))
        .agg(F.collect_list(F.struct("node", "depth")).alias("nodes"))
        .withColumnRenamed("conv_id", "node"), "prefix-bands")

    parents = path.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"),
                          F.col("node").alias("parent_conv_id"))
    nodes = stored(named.drop("key").join(parents, ["node", "depth"], "left"), "prefix-parents")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["node", "depth"], "left").fillna(0, ["n_children"]), "prefix-tree")

    own = nodes.select("node", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    inside = stored(_up(own, passed, height), "prefix-totals")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    parts, below = [inside], None
    for top in range(deepest // height * height, 0, -height):
        total = inside.where(F.col("depth") == top)
        if below is not None:
            total = total.unionByName(below.where(F.col("depth") == top)).groupBy("node", "depth").agg(
                *(F.sum(v).alias(v) for v in VALUES))
        # A completed total counts for the parent and all above it in the next band.
        below = stored(_up(total.withColumn("depth", F.col("depth") - 1), passed, height), "prefix-totals")
        parts.append(below)
    totals = parts[0]
    for part in parts[1:]:
        totals = totals.unionByName(part)
    totals = totals.groupBy("node", "depth").agg(*(F.sum(v).alias(v) for v in VALUES))

    last = path.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("depth"))
    return (nodes.join(totals, ["node", "depth"]).join(id_digests(last), ["node", "depth"], "left")
            .select(F.col("node").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
                    *VALUES, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
