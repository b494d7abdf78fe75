"""Training shards cut from a Hilbert curve over document metadata.

Each metadata column is quantised to levels of about equal share; a document's
levels are a cell of a small grid. The Hilbert curve passes through all cells and
moves to a neighbour each time, so a run of the curve holds few values of every
column at once. Shards are such runs: a reader that filters on any of the columns
can skip most of them by their least and greatest values.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import stored

SHARDS = 24
# Bits of a cell number over all columns: the curve is a table of at most 4096 entries.
CELL_BITS = 12
# Documents that one task orders at once, about: larger cells are dealt out by hashes.
RANGE_ROWS = 1 << 17


def hilbert_positions(columns: int, bits: int) -> list[int]:
    """The position on the Hilbert curve of every cell of a grid.

    A cell's number holds its level in each column, ``bits`` bits each, the first
    column in the highest bits.
    """
    side = 1 << bits
    positions = []
    for cell in range(1 << columns * bits):
        axes = [(cell >> bits * (columns - 1 - i)) & (side - 1) for i in range(columns)]
        # From the coarsest halving to the finest, undo the turns of the sub-curve entered.
        half = side >> 1
        while half > 1:
            for i in range(columns):
                if axes[i] & half:
                    axes[0] ^= half - 1
                else:
                    swap = (axes[0] ^ axes[i]) & (half - 1)
                    axes[0] ^= swap
                    axes[i] ^= swap
            half >>= 1
        for i in range(1, columns):
            axes[i] ^= axes[i - 1]
        flips = 0
        for bit in range(bits - 1, 0, -1):
            if axes[-1] >> bit & 1:
                flips ^= (1 << bit) - 1
        axes = [axis ^ flips for axis in axes]
        position = 0
        for bit in range(bits - 1, -1, -1):
            for axis in axes:
                position = position << 1 | (axis >> bit & 1)
        positions.append(position)
    return positions


def _text_place(value: Column, shared: str) -> Column:
    """The first six bytes of a text after the prefix that all texts share, as a number."""
    head = F.substring(F.hex(F.encode(value, "utf-8")), 2 * len(shared.encode()) + 1, 12)
    return F.conv(F.rpad(head, 12, "0"), 16, 10).cast("double")


def _levels(docs: DataFrame, columns: Sequence[str], bits: int) -> list[Column]:
    """For each column, the quantile range of its value, from 0; null has level 0."""
    texts = [c for c in columns if dict(docs.dtypes)[c] == "string"]
    ends = docs.agg(F.lit(0), *(end(c) for c in texts for end in (F.min, F.max))).first()[1:]
    places = {c: F.col(c).cast("double") for c in columns}
    for i, name in enumerate(texts):
        low, high = (end or "" for end in ends[2 * i:2 * i + 2])
        same = next((n for n, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        places[name] = _text_place(F.col(name), low[:same])
    shares = [n / (1 << bits) for n in range(1, 1 << bits)]
    cuts = docs.agg(*(F.percentile_approx(place, shares) for place in places.values())).first()
    return [sum((F.coalesce(place > cut, F.lit(False)).cast("int") for cut in found or []), F.lit(0))
            for place, found in zip(places.values(), cuts)]


def hilbert_shards(docs: DataFrame, columns: Sequence[str], shards: int = SHARDS, balance: str = "rows",
                   keep: Sequence[str] | None = None, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Return ``(doc, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``columns`` are the text or number columns that readers filter on; also
    ``size``, the UTF-8 bytes of ``text`` plus 8. ``balance`` makes the shards'
    ``rows`` differ by one at most, or their ``bytes`` by about one document.
    ``slot`` counts each shard's documents from 0 in curve order. ``doc`` is a
    struct of the columns in ``keep``, all by default, so their names never clash.
    A null text counts as empty, a null in ``columns`` comes first, and repeated
    rows each get a slot. An empty table gives an empty result.
    """
    keep = docs.columns if keep is None else keep
    bits = CELL_BITS // len(columns)
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 8).cast("long")
    rows = stored(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), size.alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        F.xxhash64("doc_id", "text").alias("mix"),
        *((size if c == "size" else F.col(f"`{c}`")).alias(f"by{i}") for i, c in enumerate(columns))),
        "shard-documents")
    levels = _levels(rows, [f"by{i}" for i in range(len(columns))], bits)
    cell = sum((level * (1 << bits * (len(columns) - 1 - i)) for i, level in enumerate(levels)), F.lit(0))
    curve = F.from_json(F.lit(json.dumps(hilbert_positions(len(columns), bits))), "array<int>")
    ranges = rows.count() // range_rows + 1
    placed = rows.select("doc", "size", "text_crc32", "mix", curve[cell].alias("at"),
                         F.pmod("mix", F.lit(ranges)).alias("range"))
    weight = F.lit(1).cast("long") if balance == "rows" else F.col("size")
    sums = stored(placed.groupBy("at", "range").agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("w")),
                  "shard-ranges")
    # Sums before each cell over at most 4096 cells, then before each range of a cell.
    cells = sums.groupBy("at").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    along = Window.partitionBy(F.lit(0)).orderBy("at")
    inside = Window.partitionBy("at").orderBy("range")
    offsets = sums.select("at", "range", *((F.sum(c).over(inside) - F.col(c)).alias(f"{c}_in") for c in "nw")).join(
        cells.select("at", *((F.sum(c).over(along) - F.col(c)).alias(f"{c}_before") for c in "nw")), "at").select(
        "at", "range", *((F.col(f"{c}_in") + F.col(f"{c}_before")).alias(f"{c}_start") for c in "nw"))
    order = Window.partitionBy("at", "range").orderBy("mix", "text_crc32", "size")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    everything = sums.agg(F.sum("w")).first()[0] or 1
    # Whole numbers: doubles would put a row on the wrong side of a cut.
    place = (F.col("w_start") + F.sum(weight).over(so_far) - weight).cast("decimal(20,0)")
    ranked = stored(placed.join(stored(offsets, "shard-offsets"), ["at", "range"]).select(
        "doc", "size", "text_crc32", (F.col("n_start") + F.row_number().over(order) - 1).alias("rank"),
        place.alias("place")).withColumn("shard", F.expr(f"int(place * {shards} div {everything})")),
        "shard-ranks")
    firsts = ranked.groupBy("shard").agg(F.min("rank").alias("first"))  # one row for each shard
    return ranked.join(F.broadcast(firsts), "shard").select(
        "doc", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the documents as Parquet, a folder for each shard.

    Files hold contiguous runs of slots, so their column ranges stay narrow; a
    large shard has several.
    """
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .select("shard", "slot", F.col("doc").alias("document")).write.partitionBy("shard").parquet(path))
