"""Word phrases that occur together more often than their parts suggest.

Phrases are counted one length after the other, as in Apriori: a phrase can only
be frequent if the shorter phrases in it are. The frequent ones found so far are
broadcast as a double-array trie. NumPy looks up all text positions of a block at
once, digit by digit, and counts what follows the positions that are accepted;
Spark adds up the counts of all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import stored

GAP, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = GAP
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = bytes(range(256)).lower()
# Text that is looked up at once, and distinct phrases that a task holds before it passes them on.
BLOCK_BYTES = 1 << 23
HELD_PHRASES = 1 << 21
# A word's number is looked up in digits of three bits. A node has eight children at
# most, which find free places quickly even in a well-filled trie.
DIGIT_BITS = 3
DIGITS = 8
MAX_WORDS = 1 << DIGIT_BITS * DIGITS
# Phrases in one broadcast trie; more are looked up in several passes.
TRIE_PHRASES = 1 << 19


class DoubleArrayTrie:
    """A set of phrases, each a row of word numbers.

    The child of node ``s`` by digit ``d`` is ``base[s] + d`` if ``check`` names
    ``s`` as its parent. Node 0 is no node, node 1 the root. At the end of a
    phrase, ``base`` holds its row.
    """

    def __init__(self, phrases: np.ndarray, seed: int = 0) -> None:
        self.base, self.check = np.zeros(2, np.int32), np.full(2, -1, np.int32)
        random = np.random.default_rng(seed)
        node = np.ones(len(phrases), np.int64)
        for word in phrases.T:
            for at in reversed(range(DIGITS)):
                digit = word >> DIGIT_BITS * at & (1 << DIGIT_BITS) - 1
                edges, of_phrase = np.unique(node << DIGIT_BITS | digit, return_inverse=True)
                parent, digit = edges >> DIGIT_BITS, edges & (1 << DIGIT_BITS) - 1
                self._place(parent, digit, random)
                node = (self.base[parent] + digit)[of_phrase]
        self.base[node] = np.arange(len(phrases))

    def _place(self, parent: np.ndarray, digit: np.ndarray, random: np.random.Generator) -> None:
        """Find each parent a base at which all its children fall on free places."""
        parents, first, children = np.unique(parent, return_index=True, return_counts=True)
        more = max(0, 3 * (np.count_nonzero(self.check) + len(parent)) + (2 << DIGIT_BITS) - len(self.check))
        self.base, self.check = (np.pad(places, (0, more)) for places in (self.base, self.check))
        owner = np.zeros(len(self.check), np.int32)
        # Large families go first, while most places are free.
        for size in range(1 << DIGIT_BITS, 0, -1):
            waiting = np.flatnonzero(children == size)
            while len(waiting):
                base = random.integers(2, len(self.check) - (1 << DIGIT_BITS), len(waiting))
                places = base[:, None] + digit[first[waiting][:, None] + np.arange(size)]
                own = parents[waiting][:, None]
                owner[places] = own  # of several that want a place, the last one has it
                fits = ((self.check[places] == 0) & (owner[places] == own)).all(axis=1)
                self.base[parents[waiting[fits]]] = base[fits]
                self.check[places[fits]] = own[fits]
                waiting = waiting[~fits]

    def advance(self, nodes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The nodes that each node reaches by a word number; 0 where the trie has none."""
        for at in reversed(range(DIGITS)):
            places = self.base[nodes] + (words >> DIGIT_BITS * at & (1 << DIGIT_BITS) - 1)
            nodes = np.where((nodes > 0) & (self.check[places] == nodes), places, 0)
        return nodes


def text_blocks(texts: list[bytes]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The words of all texts in blocks, with the number of the piece that each word is in."""
    joined = np.frombuffer(b"\n".join(texts).translate(LOWER), np.uint8)
    while len(joined):
        end = len(joined)
        if end > BLOCK_BYTES:  # cut where a piece ends
            for at in range(BLOCK_BYTES, end, BLOCK_BYTES):
                breaks = np.flatnonzero(KINDS[joined[at - BLOCK_BYTES:at]] == BREAK)
                if len(breaks):
                    end = at - BLOCK_BYTES + int(breaks[-1]) + 1
                    break
        block, joined = joined[:end], joined[end:]
        kinds = KINDS[block]
        inside = np.r_[False, kinds == 0, False]
        starts, ends = (np.flatnonzero(edge) for edge in (inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]))
        if len(starts):
            offsets = np.r_[0, np.cumsum(ends - starts)]
            words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                          [None, pa.py_buffer(offsets), pa.py_buffer(block[kinds == 0])])
            yield words, np.cumsum(kinds == BREAK, dtype=np.int32)[starts]


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for lang in pc.unique(batch.column(0)):
            texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
            yield lang.as_py(), texts.to_pylist()


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``(lang, word, n)`` for every word of every language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_lang(batches):
            for words, _ in text_blocks(texts):
                found = words.dictionary_encode()
                counts = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts)), found.dictionary.cast(pa.binary()).cast(pa.string()),
                     pa.array(counts)], names=["lang", "word", "n"])

    return docs.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def count_longer(docs: DataFrame, vocabulary: dict[str, tuple[int, pa.Array]], pairs: np.ndarray | None = None,
                 part: int = 0, parts: int = 1) -> DataFrame:
    """Count what follows the known phrases, in word numbers.

    ``vocabulary`` gives each language's frequent words and the number of the first.
    Without ``pairs``, the result is ``(first, second, n)`` for pairs of these words.
    With them, it is ``(first, second, third, n)`` for the words after these pairs:
    the frequent ones whose first number has the remainder ``part`` by ``parts``.
    """
    known = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, pairs, None if pairs is None else DoubleArrayTrie(pairs)))
    names = ["first", "second"] if pairs is None else ["first", "second", "third"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pairs, trie = known.value
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pa.RecordBatch:
            keys, counts = (np.concatenate(column) for column in zip(*held))
            held.clear()
            keys, at = np.unique(keys, return_inverse=True)
            counts = np.bincount(at, counts).astype(np.int64)
            before, after = keys >> DIGIT_BITS * DIGITS, keys & MAX_WORDS - 1
            columns = [before, after] if pairs is None else [*pairs[before].T, after]
            return pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int32)) for c in columns), pa.array(counts)],
                                              names=[*names, "n"])

        for lang, texts in _by_lang(batches):
            if lang not in vocabulary:
                continue
            start, frequent = vocabulary[lang]
            for words, piece in text_blocks(texts):
                found = words.dictionary_encode()
                numbers = pc.index_in(found.dictionary.cast(pa.binary()), frequent).fill_null(-1 - start)
                word = (numbers.to_numpy().astype(np.int64) + start)[found.indices.to_numpy()]
                meet = (word[:-1] >= 0) & (word[1:] >= 0) & (piece[:-1] == piece[1:])
                if trie is None:
                    at = np.flatnonzero(meet)
                    before, after = word[at], word[at + 1]
                else:
                    own = np.flatnonzero(meet & (word[:-1] % parts == part))
                    node = np.zeros(len(meet), np.int64)
                    root = np.ones(len(own), np.int64)
                    node[own] = trie.advance(trie.advance(root, word[own]), word[own + 1])
                    # The pair that follows must be frequent as well, if this trie can tell.
                    safe = np.where(word[:-1] % parts == part, node > 0, meet)
                    at = np.flatnonzero((node[:-1] > 0) & safe[1:])
                    before, after = trie.base[node[at]], word[at + 2]
                held.append(np.unique(before.astype(np.int64) << DIGIT_BITS * DIGITS | after, return_counts=True))
                if sum(len(keys) for keys, _ in held) > HELD_PHRASES:
                    yield passed_on()
        if held:
            yield passed_on()

    return docs.mapInArrow(run, ", ".join(f"{name} int" for name in names) + ", n long").groupBy(
        *names).agg(F.sum("n").alias("n"))


def _numbers(df: DataFrame, *columns: str) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in df.select(*columns).toArrow().columns])


def frequent_phrases(docs: DataFrame, min_count: int, trie_phrases: int = TRIE_PHRASES
                     ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The frequent words, pairs and triples of every language, and each language's number of words.

    Words are ``(lang, word, number, n)``; pairs and triples hold word numbers and
    ``n``. The frequent words are broadcast: at most ``MAX_WORDS``, else this
    raises ``ValueError``, and a larger ``min_count`` is needed.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = stored(count_words(docs), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counted.where(F.col("n") >= min_count)
    if frequent.count() > MAX_WORDS:
        raise ValueError(f"more than {MAX_WORDS} words occur {min_count} times: raise min_count")
    found = frequent.toArrow().sort_by([("lang", "ascending"), ("word", "ascending")])
    number, vocabulary = 0, {}
    for lang in pc.unique(found["lang"]).to_pylist():
        own = found.filter(pc.equal(found["lang"], lang))["word"].combine_chunks().cast(pa.binary())
        vocabulary[lang] = (number, own)
        number += len(own)
    numbered = docs.sparkSession.createDataFrame(
        found.append_column("number", pa.array(np.arange(len(found), dtype=np.int32))))
    words = stored(numbered.select("lang", "word", "number", "n"), "frequent-words")

    pairs = stored(count_longer(docs, vocabulary).where(F.col("n") >= min_count), "frequent-pairs")
    parts = pairs.count() // trie_phrases + 1
    triples = None
    for part in range(parts):
        own = _numbers(pairs.where(F.col("first") % parts == part), "first", "second")
        if len(own):
            more = stored(count_longer(docs, vocabulary, own, part, parts).where(F.col("n") >= min_count),
                          "frequent-triples")
            triples = more if triples is None else triples.union(more)
    if triples is None:
        triples = pairs.select("first", "second", F.col("second").alias("third"), "n").limit(0)
    return words, pairs, triples, totals


def _score(together: Column, left: Column, right: Column) -> Column:
    """How much of its parts' occurrences a phrase takes, in millionths, exactly."""
    a, l, r = (F.col(c).cast("decimal(19,0)") if isinstance(c, str) else c.cast("decimal(19,0)")
               for c in (together, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, within: int = 50,
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of two or three words of every language, by how firmly they hold together.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of the two parts at the cut that scores least), ``n`` (words of the
    language) and ``score``, a * a / (l * r) in millionths. Phrases occur within a
    piece of text between marks of ``.,;:!?`` and line ends, ASCII letters in lower
    case. A phrase that lies in a longer frequent one at least ``within`` % of the
    time is left out.

    A null text is empty and a null ``lang`` is ``und``. Without phrases that occur
    ``min_count`` times the result is empty.
    """
    words, pairs, triples, totals = frequent_phrases(docs, min_count, trie_phrases)
    word = {at: words.select(F.col("number").alias(at), F.col("word").alias(f"{at}_word"), F.col("n").alias(f"{at}_n"),
                             F.col("lang")) for at in ("first", "second", "third")}
    longest = triples.select("first", "second", "n").union(triples.select("second", "third", "n")).toDF(
        "first", "second", "n").groupBy("first", "second").agg(F.max("n").alias("inside"))
    two = (pairs.join(longest, ["first", "second"], "left")
           .where(F.coalesce(F.col("inside") * 100 < F.col("n") * within, F.lit(True)))
           .join(word["first"], "first").join(word["second"].drop("lang"), "second")
           .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
                   F.col("first_n").alias("l"), F.col("second_n").alias("r")))
    left = pairs.withColumnRenamed("n", "left_n")
    right = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("right_n"))
    cut = [F.struct(_score("n", one, other).alias("score"), F.lit(at).alias("cut"), F.col(one).alias("l"),
                    F.col(other).alias("r"))
           for at, (one, other) in enumerate([("first_n", "right_n"), ("left_n", "third_n")])]
    three = (triples.join(left, ["first", "second"]).join(right, ["second", "third"])
             .join(word["first"], "first").join(word["second"].drop("lang"), "second")
             .join(word["third"].drop("lang"), "third").withColumn("_least", F.least(*cut))
             .select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"),
                     F.col("n").alias("a"), "_least.l", "_least.r"))
    scored = two.union(three).withColumn("score", _score("a", "l", "r"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of many shares first, so that no task ranks all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = (scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
              .where(F.col("rank") <= top))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r",
                                              F.col("total").alias("n"), "score")
