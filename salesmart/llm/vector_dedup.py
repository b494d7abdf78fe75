"""Near-duplicate vectors by a pigeonhole join over subspaces.

For unit vectors a least cosine is a greatest squared distance. The vectors are
rotated to their axes of greatest variance and cut into blocks of few
dimensions. If a pair is within the total distance, some block is within its
proportional share of it, so the union of the blocks' range joins holds every
pair; each candidate is then verified with its exact cosine.

Spark deals the work in tiles: the vectors are parted into cells of equal size
along the first two axes, and each tile joins two cells, of which it gets only
the vectors that can be in range of the other cell. All blocks are joined in the
same tile, so a vector travels once for each tile and not once for each block.
Vectors spread evenly over many dimensions are all in range of all cells; the
work then grows with the square of their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from salesmart.llm.common import stored
from salesmart.llm.components import connected_components

MIN_COSINE = 0.9
BLOCK_DIMS = 16
CELL_ROWS = 16_384
CHUNK_ROWS = 512
# The axes are fitted on this many vectors. They decide how much is pruned, never what is found.
AXES_ROWS = 4096
# Equal coordinates are set apart by less than this, so that cells can part them.
JITTER = 1e-6


def unit_rows(packed: pa.Array, dims: int, kind: str = "<f8") -> np.ndarray:
    """Packed vectors as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(packed.to_pylist()), kind).reshape(-1, dims).astype("<f8")
    # Divided by the largest part first: squares of extreme values stay finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(units: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """A rotation to the axes of greatest variance, where its blocks start, and their shares of the variance.

    Axes without variance join the last block: a block of its own in which all
    vectors agree would let every pair through.
    """
    dims = units.shape[1]
    variances, axes = np.linalg.eigh(np.atleast_2d(np.cov(units.T, bias=True)))
    variances = np.maximum(variances[::-1], 0)
    varied = max(1, int((variances > 1e-6 * variances.sum()).sum()))
    firsts = list(range(0, varied, BLOCK_DIMS))
    shares = np.add.reduceat(variances, firsts)
    if not shares.sum():
        firsts, shares = [0], np.ones(1)
    return axes[:, ::-1].reshape(dims, dims), firsts, shares / shares.sum()


def linked_pairs(left: np.ndarray, right: np.ndarray, turn: np.ndarray, firsts: list[int], shares: np.ndarray,
                 same: bool, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all linked pairs, some at a time.

    Candidates are the pairs that at least one block finds within its share of
    the squared distance.
    """
    blocks = []
    a, b = (side @ turn for side in (left, right))
    for at, end, share in zip(firsts, [*firsts[1:], len(turn)], shares):
        # With two more columns, one product gives all squared distances.
        sides = [side[:, at:end] for side in (a, b)]
        squares = [(side ** 2).sum(axis=1, keepdims=True) for side in sides]
        ones = [np.ones_like(square) for square in squares]
        blocks.append((np.hstack([-2 * sides[0], squares[0], ones[0]]).astype(np.float32),
                       np.hstack([sides[1], ones[1], squares[1]]).astype(np.float32).T.copy(),
                       np.float32((2 - 2 * min_cosine) * share + 1e-5)))  # single precision: a little wider
    for start in range(0, len(a), CHUNK_ROWS):
        near = np.zeros((min(CHUNK_ROWS, len(a) - start), len(b)), bool)
        for a32, b32, most in blocks:
            near |= a32[start:start + CHUNK_ROWS] @ b32 <= most
        i, j = np.divmod(np.flatnonzero(near), max(1, len(b)))
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 100_000):
            p, q = i[at:at + 100_000], j[at:at + 100_000]
            linked = np.einsum("nd,nd->n", left[p], right[q]) >= min_cosine
            if linked.any():
                yield p[linked], q[linked]


def least_labels(n: int, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row number that it is linked to, directly or not."""
    labels = np.arange(n)
    while True:
        least = np.minimum(labels[p], labels[q])
        new = labels.copy()
        for side in (p, q):
            np.minimum.at(new, side, least)
            np.minimum.at(new, labels[side], least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _cells(vectors: DataFrame, dims: int, kind: str, turn: np.ndarray, cell_rows: int) -> tuple[DataFrame, np.ndarray]:
    """Vectors with their places on the first two axes, and the boxes that part them into equal cells.

    A box is a row of its least and greatest place on the first axis, then on the second.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                at = unit_rows(batch.column("packed"), dims, kind) @ turn[:, [0, min(1, dims - 1)]]
                ids = batch.column("id").to_numpy().astype(np.uint64)
                at += (((ids * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) / 2 ** 24 * JITTER)[:, None]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, at.T.copy())],
                                                 names=[*batch.schema.names, "x", "y"])

    placed = stored(vectors.mapInArrow(place, "id long, copies long, packed binary, x double, y double"),
                    "placed-vectors")

    def cuts(name: str, parts: int) -> Column:
        return F.percentile_approx(name, [i / parts for i in range(1, parts)], max(10_000, 20 * parts))

    cells = -(-placed.count() // cell_rows)
    columns = math.isqrt(max(0, cells - 1)) + 1
    rows = -(-cells // columns)
    edges = sorted(set(placed.agg(cuts("x", columns)).first()[0])) if columns > 1 else []
    column = sum((F.col("x") > edge).cast("int") for edge in edges) if edges else F.lit(0)
    splits = {i: [] for i in range(len(edges) + 1)}
    if rows > 1:
        splits |= {i: sorted(set(found)) for i, found in placed.groupBy(column).agg(cuts("y", rows)).collect()}
    boxes = [(x, x_end, y, y_end)
             for i, (x, x_end) in enumerate(zip([-np.inf, *edges], [*edges, np.inf]))
             for y, y_end in zip([-np.inf, *splits[i]], [*splits[i], np.inf])]
    return placed, np.array(boxes)


def vector_links(vectors: DataFrame, dims: int, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS,
                 kind: str = "<f8") -> DataFrame:
    """Return ``(id, label, links)`` rows that together describe all links.

    ``vectors`` has ``id``, ``copies`` and ``packed`` (numbers of the numpy type
    ``kind``). The sum of an id's ``links`` is the number of copies it is linked
    to; rows also link ``id`` to ``label``, which connects the same vectors as
    all pairs would.
    """
    sample = vectors.orderBy(F.xxhash64("id", "packed")).limit(AXES_ROWS).select("packed").toArrow()
    units = unit_rows(sample.column(0), dims, kind) if len(sample) else np.eye(dims)
    turn, firsts, shares = principal_axes(units)
    placed, boxes = _cells(vectors, dims, kind, turn, cell_rows)
    reach = (2 - 2 * min_cosine) ** 0.5 + 4 * JITTER

    def gap(low: np.ndarray, high: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return np.maximum(0, np.maximum(start - high, low - end))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector to the tiles (pairs of cells) of its cell whose other cell it can reach."""
        for batch in batches:
            x, y = (batch.column(name).to_numpy() for name in ("x", "y"))
            for own, (left, right, low, high) in enumerate(boxes):
                rows = np.flatnonzero((x > left) & (x <= right) & (y > low) & (y <= high))
                if not len(rows):
                    continue
                near = np.hypot(gap(left, right, boxes[:, 0], boxes[:, 1]), gap(low, high, boxes[:, 2], boxes[:, 3]))
                for other in np.flatnonzero(near <= reach).tolist():
                    box = boxes[other]
                    mine = rows[np.hypot(gap(x[rows], x[rows], *box[:2]), gap(y[rows], y[rows], *box[2:])) <= reach]
                    keys = [pa.array(np.full(len(mine), key, np.int32))
                            for key in (min(own, other), max(own, other), own)]
                    sent = batch.select(["id", "copies", "packed"]).take(pa.array(mine))
                    yield pa.RecordBatch.from_arrays([*keys, *sent.columns],
                                                     names=["low", "high", "cell", *sent.schema.names])

    def join(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        low, high = (value.as_py() for value in key)
        ids, copies = (tile.column(c).to_numpy() for c in ("id", "copies"))
        cell = tile.column("cell").to_numpy()
        units = unit_rows(tile.column("packed"), dims, kind)
        left, right = np.flatnonzero(cell == low), np.flatnonzero(cell == high)
        links, labels = np.zeros(len(ids)), np.arange(len(ids))
        for p, q in linked_pairs(units[left], units[right], turn, firsts, shares, low == high, min_cosine):
            p, q = left[p], right[q]
            links += np.bincount(p, copies[q], len(ids)) + np.bincount(q, copies[p], len(ids))
            # Labels stand for all pairs before, so no more than one part of the pairs is held.
            if (labels[p] != labels[q]).any():
                labels = least_labels(len(ids), np.concatenate([p, np.arange(len(ids))]), np.concatenate([q, labels]))
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "label": ids[labels[linked]], "links": links[linked].astype(np.int64)})

    tiles = placed.mapInArrow(deal, "low int, high int, cell int, id long, copies long, packed binary")
    return tiles.groupBy("low", "high").applyInArrow(join, "id long, label long, links long")


def near_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE,
                 cell_rows: int = CELL_ROWS) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest ``vec_id`` reachable by
    links, and only that vector is ``kept``. Equal vectors are joined once and
    counted with their number. Null, empty and zero vectors and those with null
    or non-finite parts link with nothing. Vectors of different lengths compare
    as if the shorter one ended in zeros. Rows with a null ``vec_id`` count as
    links of others but never name a component and are not kept.
    """
    # Single-precision vectors travel as such; all arithmetic is in double precision.
    kind = "<f4" if embeddings.schema["embedding"].dataType.elementType == FloatType() else "<f8"
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists(doubles, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.when(usable, doubles).alias("vector"))
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    dims = distinct.agg(F.max(F.size("vector"))).first()[0] or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.pad(np.asarray(v, kind), (0, dims - len(v))).tobytes()
                      for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())],
                                             names=["id", "copies", "packed"])

    packed = distinct.where("id is not null").select("id", "copies", "vector").mapInArrow(
        pack, "id long, copies long, packed binary")
    found = stored(vector_links(packed, dims, min_cosine, cell_rows, kind), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links")).select(F.col("id").alias("of"), "links")
    labels = (distinct.join(counts, distinct["id"] == counts["of"], "left")
              .join(components, distinct["id"] == components["node"], "left")
              .select(F.col("vector").alias("same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
                      .alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    joined = rows.join(labels, rows["vector"] == labels["same"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
