"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

Two fingerprints that differ in at most ``radius`` bits are found without
comparing all pairs. Every bit position gets a random nonzero vector of
``radius + 1`` bits; each nonzero vector ``v`` defines a mask that keeps the
positions whose vector has an odd overlap with ``v``. The vectors of up to
``radius`` differing positions never span the whole space, so some ``v`` is
orthogonal to all of them: its mask hides every difference, and the pair meets
in that mask's table. This holds for every pair, not only with some chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.llm.components import connected_components

BITS = 64
SEED = 42
# Shingles of a text that are hashed and counted together.
SHINGLES = 1 << 16
# Fingerprints of one bucket that a task compares directly. Larger buckets are
# split again by masks over their remaining bits, so none is ever left out.
BUCKET_ROWS = 16_384


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    ASCII letters are lower-cased and ASCII white space separates words. A
    text with fewer words than a shingle is one shingle, one without words has
    fingerprint zero.
    """
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(joined)]
    last = min(shingle, len(starts)) - 1
    starts, ends = starts[:len(starts) - last], ends[last:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES):  # a very long text takes no more memory than its words
        spans = zip(starts[at:at + SHINGLES].tolist(), ends[at:at + SHINGLES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        # Little-endian bytes, so bit k of a hash lands in column k.
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    majority = ones * 2 > len(starts)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return ``(doc_id, text_hash, fp)``: each row's fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(2)],
                             dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                names=["doc_id", "text_hash", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("binary")).mapInArrow(run, "doc_id long, text_hash long, fp long")


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Masks of which at least one hides any ``radius`` bit positions together."""
    size = 2 ** (radius + 1)
    # Every nonzero vector is used about equally often, in random order.
    spread = np.resize(np.arange(1, size), BITS)
    vectors = np.random.default_rng(seed).permutation(spread)
    return [sum(1 << bit for bit, vector in enumerate(vectors) if (int(vector) & v).bit_count() & 1)
            for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(fps: np.ndarray, ids: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints joined by steps of at most ``radius`` bits.

    Each fingerprint reached is compared with those not reached yet, so a dense
    group of n gives n - 1 links and not all its pairs.
    """
    fps = fps.view(np.uint64)  # bits of a negative number would be counted without its sign
    links: list[tuple[int, int]] = []
    while len(fps) > 1:
        reached, fps, ids = [(fps[0], ids[0])], fps[1:], ids[1:]
        while reached and len(fps):
            fp, at = reached.pop()
            near = np.bitwise_count(fps ^ fp) <= radius
            if near.any():
                links += [(int(at), other) for other in ids[near].tolist()]
                reached += zip(fps[near], ids[near])
                fps, ids = fps[~near], ids[~near]
    return links


def _link_buckets(buckets: DataFrame, radius: int, limit: int) -> DataFrame:
    """Link the rows of each bucket; rows of buckets over ``limit`` come back as they are.

    Returns ``(a, b, bucket, fp)``: a link has ``a`` and ``b``, a row of a bucket
    that is too large has its id in ``a`` and the other two columns.
    """
    schema = "a long, b long, bucket long, fp long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "bucket", "fp"]
        held = (np.empty(0, np.int64),) * 3  # the last bucket so far: it may go on
        passing = None  # a bucket known to be over the limit

        def links_of(rows: tuple[np.ndarray, ...]) -> list[tuple[int, int]]:
            bucket, fps, ids = rows
            found = []
            edges = np.flatnonzero(np.diff(bucket)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(bucket)]
            several = ends - starts > 1
            for start, end in zip(starts[several].tolist(), ends[several].tolist()):
                found += near_links(fps[start:end], ids[start:end], radius)
            return found

        def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
            pairs = np.array(found, np.int64).reshape(-1, 2)
            none = pa.nulls(len(pairs), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), none,
                                               none], names=names)

        def over(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            bucket, fps, ids = rows
            return pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(bucket), pa.array(fps)],
                names=names)

        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            rows = tuple(np.concatenate(pair) for pair in zip(held, new))
            if not len(rows[0]):
                continue
            if passing is not None:
                go_on = int(np.searchsorted(rows[0], passing, side="right"))
                if go_on:
                    yield over(tuple(column[:go_on] for column in rows))
                    rows = tuple(column[go_on:] for column in rows)
                if not len(rows[0]):
                    held = rows
                    continue
                passing = None
            last = int(np.searchsorted(rows[0], rows[0][-1], side="left"))
            done, held = (tuple(column[:last] for column in rows),
                          tuple(column[last:] for column in rows))
            if last:
                yield batch_of(links_of(done))
            if len(held[0]) > limit:
                passing = held[0][0]
                yield over(held)
                held = tuple(column[:0] for column in held)
        if len(held[0]):
            yield batch_of(links_of(held))

    return (buckets.select("bucket", "fp", "id").repartition("bucket")
            .sortWithinPartitions("bucket", "fp").mapInArrow(run, schema))


def fingerprint_links(distinct: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row ``(fp, id)`` for each fingerprint. Buckets of more
    than ``bucket_rows`` fingerprints are dealt again by a fresh set of masks:
    two sets together hide the differences of a pair as well, and each set
    halves the bits in which a bucket's members can differ.
    """
    rows = distinct.select(F.lit(0).cast("long").alias("bucket"), "fp", "id")
    links = None
    level = 0
    while True:
        masks = [_signed(mask) for mask in covering_masks(radius, seed=level)]
        tables = F.explode(F.array(*(F.xxhash64("bucket", F.lit(i), F.col("fp").bitwiseAND(F.lit(mask)))
                                     for i, mask in enumerate(masks))))
        found = stored(_link_buckets(rows.select(tables.alias("bucket"), "fp", "id"), radius,
                                     bucket_rows), "near-fingerprints")
        new = found.where("b is not null").select("a", "b")
        links = new if links is None else links.union(new)
        rows = found.where("b is null").select("bucket", "fp", F.col("a").alias("id"))
        level += 1
        if rows.isEmpty():
            return links


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4,
                   bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Return ``(doc_id, text_hash, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints
    that differ in at most ``radius`` bits. Null and empty texts share
    fingerprint zero and link like any other. Rows with a null ``doc_id`` join
    the group of their fingerprint but never name it; a group of such rows alone
    has a null ``component_id``. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("id"))
    distinct = stored(distinct, "distinct-fingerprints")
    linked = connected_components(fingerprint_links(distinct, radius, bucket_rows))
    labels = distinct.join(linked, distinct["id"] == linked["node"], "left").select(
        F.col("fp").alias("label_fp"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(labels, prints["fp"] == labels["label_fp"], "left").select(
        "doc_id", "text_hash", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep one row of each group: the one with the smallest ``doc_id``.

    Columns stay as they are. Rows are told apart by id and text, so a ``doc_id``
    with two texts loses only the one that another row copies, and of repeated
    rows one stays. Rows without an id stay only where no row with an id has their
    fingerprint, one for each fingerprint.
    """
    groups = simhash_groups(docs, shingle, radius)
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fp")).alias("fp"))
    texts = groups.groupBy(group.alias("group"), "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = texts.groupBy("group").agg(F.min(order).alias("first"))
    texts = stored(texts.join(first, texts["group"].eqNullSafe(first["group"])).select(
        "doc_id", "text_hash", "n", (order == F.col("first")).alias("stays")), "near-copies")

    def same(rows: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["text_hash"])

    repeated = texts.where("stays and n > 1")  # hardly ever any: only these rows are compared whole
    gone = texts.where("not stays or n > 1")
    once = docs.join(gone, same(gone), "left_anti")
    if repeated.isEmpty():
        return once
    return once.union(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
