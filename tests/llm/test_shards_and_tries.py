"""Shards along a Hilbert curve and the prefix trie, on small rows made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from salesmart.llm import shards
from salesmart.llm.prefix_trie import prefix_trie


@pytest.mark.parametrize("columns,bits", [(1, 4), (2, 3), (3, 3), (4, 2)])
def test_hilbert_curve_visits_neighbours(columns, bits):
    positions = shards.hilbert_positions(columns, bits)
    cells = sorted(range(len(positions)), key=positions.__getitem__)
    assert sorted(positions) == list(range(1 << columns * bits))
    levels = [[cell >> bits * i & (1 << bits) - 1 for i in range(columns)] for cell in cells]
    assert all(sum(abs(a - b) for a, b in zip(*pair)) == 1 for pair in zip(levels, levels[1:]))


DOCS = "doc_id long, text string, source string, lang string, shard string, size double"


def _documents(spark, count=500):
    pick = random.Random(1)
    rows = [(i, pick.choice(["", None, "é" * 9, "word " * pick.randrange(60)]), pick.choice(["web-a", "web-b", None]),
             pick.choice(["en", "fr", "de"]), "clash", None) for i in range(count)]
    return spark.createDataFrame(rows + [rows[3]] * 7 + [(None, "no id", None, None, None, None)], DOCS)


def test_shards_hold_equal_counts_and_keep_rows_whole(spark):
    docs = _documents(spark)
    found = shards.hilbert_shards(docs, ["source", "lang", "size"], shards=7, range_rows=50).collect()
    assert sorted(map(str, (row.doc for row in found))) == sorted(map(str, docs.collect()))
    slots = defaultdict(list)
    for row in found:
        text = (row.doc.text or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 8, zlib.crc32(text))
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_of_equal_bytes_let_readers_prune(spark, tmp_path):
    sharded = shards.hilbert_shards(_documents(spark), ["source", "lang"], shards=8, balance="bytes")
    size = {row.shard: row.bytes for row in
            sharded.groupBy("shard").agg({"size": "sum"}).toDF("shard", "bytes").collect()}
    assert max(size.values()) - min(size.values()) <= 2 * 308
    shards.write_shards(sharded, f"{tmp_path}/out")
    written = spark.read.parquet(f"{tmp_path}/out")
    assert written.count() == sharded.count()
    pairs = written.select("shard", "document.source", "document.lang").distinct().count()
    assert pairs < 8 * 9 / 2  # of nine combinations, a shard holds few


def test_no_documents_no_shards(spark):
    assert shards.hilbert_shards(spark.createDataFrame([], DOCS), ["source", "size"]).collect() == []


def _plain_trie(told):
    """The trie by plain Python: {(smallest member, depth): its other columns}."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in told.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved, nodes = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        kids = children[node]
        leaves[node] = sum(leaves[kid] for kid in kids) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[kid] for kid in kids)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(told[c]) == len(node))
        if node:
            children[node[:-1]].append(node)
        nodes.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                   len(kids), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("height", [1, 3, 64])
def test_prefix_trie_equals_plain_python(spark, height):
    pick = random.Random(height)
    told = {conv_id: [(pick.choice(["user", ""]), pick.choice(["hi", "é", ""])) for _ in range(pick.randrange(9))]
            for conv_id in pick.sample(range(9000), 60)}
    told |= {conv_id: [("user", "hi")] * 11 for conv_id in range(10000, 10040)}  # copies
    rows = [(conv_id, None if at == 0 else at, role or None, text or None, "clash")
            for conv_id, turns in told.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "")],
                                  "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(conv_id,) for conv_id in told], "conv_id long")
    assert {tuple(row) for row in prefix_trie(turns, ids, height).collect()} == _plain_trie(told)


def test_no_conversations_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none).collect() == []
