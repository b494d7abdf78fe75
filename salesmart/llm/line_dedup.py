"""Repeated lines dropped across documents, with two Bloom filters as a sieve.

A first pass notes the hash of every long enough line in a once-seen filter and,
if it was there already, in a twice-seen filter. Only lines that the twice-seen
filter knows can be repeats, so only they are shuffled for the exact count. A
filter never misses a repeat; a full one only lets more lines through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored, text_or_empty

MIN_CHARS = 20
MIN_DOCS = 3
# Bits of each filter for a line, and the most that a filter takes (64 MB): every task
# holds two filters, and the twice-seen one is sent to all executors. Beyond some
# fifty million lines the sieve lets more through, and the exact count does more.
LINE_BITS = 10
MAX_FILTER_BITS = 1 << 29
BLOCK_BYTES = 1 << 17


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The comparison key of a line: stripped, ASCII lower case; None if too short."""
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and not key.isascii()
                                and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return key


def line_digests(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """The 128-bit digest of each line's key, None for lines that are too short."""
    keys = (line_key(line, min_chars) for line in (text or b"").split(b"\n"))
    return [None if key is None else xxhash.xxh3_128_digest(key) for key in keys]


def filter_places(digests: list[bytes], bits: int) -> np.ndarray:
    """The two places of each digest in a filter of ``bits`` bits, as an (n, 2) array."""
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return (halves % np.uint64(bits)).astype(np.int64)


def filter_bits(docs: DataFrame) -> int:
    """The size of a filter that suits all lines of ``docs``: a power of two."""
    lines = docs.agg(F.sum(F.regexp_count("text", F.lit("\n")) + 1)).first()[0] or 1
    return min(MAX_FILTER_BITS, 1 << max(10, (LINE_BITS * lines - 1).bit_length()))


def _set(bitmap: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))


def _holds(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=1)


def twice_seen_filter(docs: DataFrame, min_chars: int = MIN_CHARS,
                      bits: int | None = None) -> np.ndarray:
    """A bitmap that knows every key held by two or more documents, and few others.

    Each task fills its own pair of filters. Pairs are merged block by block:
    what was seen once in two tasks was seen twice.
    """
    bits = bits or filter_bits(docs)
    block = min(BLOCK_BYTES, bits // 8)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            found = [d for text in batch.column(0)
                     for d in {*line_digests(text.as_py(), min_chars)} if d is not None]
            if found:
                # Repeats inside the batch count as seen before, too.
                distinct, counts = np.unique(np.frombuffer(b"".join(found), "V16"), return_counts=True)
                places = filter_places([distinct.tobytes()], bits)
                again = _holds(once, places) | (counts > 1)
                _set(twice, places[again].ravel())
                _set(once, places.ravel())
        for at in range(0, bits // 8, block):
            if once[at:at + block].any():
                both = (once[at:at + block].tobytes(), twice[at:at + block].tobytes())
                packed = [pa.array([pa.compress(part, "zstd", asbytes=True)]) for part in both]
                yield pa.RecordBatch.from_arrays([pa.array([at]), *packed],
                                                 names=["at", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                once, twice = (np.frombuffer(pa.decompress(part, block, "zstd", asbytes=True), np.uint8)
                               for part in packed)
                if at in seen:
                    before, again = seen[at]
                    once, twice = before | once, again | twice | (before & once)
                seen[at] = once, twice
        for at, (_, twice) in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([twice.tobytes()])],
                                             names=["at", "twice"])

    filled = docs.select(F.col("text").cast("binary")).mapInArrow(
        fill, "at long, once binary, twice binary")
    merged = filled.repartition("at").mapInArrow(merge, "at long, twice binary")
    result = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        result[row["at"]:row["at"] + block] = np.frombuffer(row["twice"], np.uint8)
    return result


def repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                   bits: int | None = None) -> DataFrame:
    """Return ``(doc_id, digests)``: the line keys that each document has to drop.

    A key held by at least ``min_docs`` documents stays only in the largest
    ``doc_id`` that has it.
    """
    bits = bits or filter_bits(docs)
    known = docs.sparkSession.sparkContext.broadcast(twice_seen_filter(docs, min_chars, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = [d for d in {*line_digests(text.as_py(), min_chars)} if d is not None]
                ids += [doc_id] * len(own)
                found += own
            if found:
                kept = np.flatnonzero(_holds(known.value, filter_places(found, bits)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()).take(pa.array(kept)),
                     pa.array([found[i] for i in kept.tolist()], pa.binary())],
                    names=["doc_id", "digest"])

    seen = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        suspects, "doc_id long, digest binary"), "suspected-lines")
    # Read back from files, both sides of the join are dealt anew, so Spark can
    # split the partition of a line that very many documents share.
    repeats = stored(seen.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
                     .where(F.col("n") >= min_docs).select(F.col("digest").alias("repeat"), "last"),
                     "repeated-lines")
    return (seen.join(repeats, seen["digest"] == repeats["repeat"]).where("doc_id < last")
            .groupBy("doc_id").agg(F.collect_set("digest").alias("digests")))


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                        bits: int | None = None) -> DataFrame:
    """Return ``docs`` without their repeated lines, plus ``n_lines`` and ``n_dropped``.

    Lines are the parts of ``text`` between line feeds, and ``n_lines`` counts
    them before dropping; a null or empty text has one empty line. A line's key
    is the line without outer ASCII white space, in ASCII lower case; keys
    shorter than ``min_chars`` code points are never dropped. Other lines stay
    byte for byte, and a null text stays null. Rows with a null ``doc_id`` count
    as documents but keep all their lines. Columns called ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    @F.pandas_udf("text string, n_dropped long")
    def without(texts, digests):
        import pandas as pd

        rows = []
        for text, gone in zip(texts, digests):
            if text is None or gone is None:
                rows.append((None, 0))
                continue
            lines, gone = text.split(b"\n"), {bytes(digest) for digest in gone}
            stay = [line for line, digest in zip(lines, line_digests(text, min_chars))
                    if digest not in gone]
            rows.append((b"\n".join(stay).decode("utf-8", "replace"), len(lines) - len(stay)))
        return pd.DataFrame(rows, columns=["text", "n_dropped"])

    gone = repeated_lines(docs, min_docs, min_chars, bits)
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # The other columns travel in a struct, so their names never clash with the ones used here.
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.struct(
        *(F.col(f"`{c}`") for c in columns if c != "text")).alias("rest"))
    joined = rows.join(gone, rows["id"] == gone["doc_id"], "left")
    # Only texts that lose a line go through Python.
    cut = without(F.when(F.col("digests").isNotNull(), F.col("text")).cast("binary"), F.col("digests"))
    return joined.withColumn("cut", cut).select(
        *(F.coalesce("cut.text", "text").alias("text") if c == "text" else F.col("rest").getField(c).alias(c)
          for c in columns),
        F.size(F.split(text_or_empty(), "\n")).cast("long").alias("n_lines"),
        F.col("cut.n_dropped").alias("n_dropped"))
