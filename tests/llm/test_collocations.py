"""Phrases against a plain count, on words made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm import collocations


def _plain(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[at:at + size]) for size in (1, 2, 3)
                                         for at in range(len(words) - size + 1))
    result = set()
    for lang, count in counts.items():
        safe = {phrase: n for phrase, n in count.items() if len(phrase) > 1 and n >= min_count}
        inside = {part for phrase, n in safe.items() if len(phrase) == 3
                  for part in (phrase[:2], phrase[1:]) if 100 * n >= 50 * safe[part]}
        scored = []
        for phrase in safe.keys() - inside:
            score, cut = min((10 ** 6 * safe[phrase] ** 2 // (count[phrase[:k]] * count[phrase[k:]]), k)
                             for k in range(1, len(phrase)))
            scored.append((-score, -safe[phrase], " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        result |= {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)}
    return result


@pytest.mark.parametrize("trie_phrases,block", [(1 << 20, 1 << 20), (3, 100)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, trie_phrases, block):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)  # workers are forked later, texts are cut below as well
    pick = random.Random(trie_phrases)
    words = ["New", "new", "york", "É", "é", "a", "b", "c", "rare\x01", "-"]
    rows = [(pick.choice(["en", "fr", None]),
             "".join(pick.choice(words) + pick.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(pick.randrange(90))))
            for _ in range(120)]
    rows += [("en", None), ("en", ""), ("de", "alone"), ("de", "word " * 3000)] + rows[:5] * 3
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows],
                                 "lang string, text string, word string, n int")
    found = collocations.collocations(docs, min_count=6, top=25, trie_phrases=trie_phrases)
    assert {tuple(row) for row in found.collect()} == _plain(rows, 6, 25)


def test_text_is_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 7)
    blocks = list(collocations.text_blocks([b"One two, three", b"averyveryverylongword four.", b"", b"five"]))
    pieces = [list(zip(words.to_pylist(), piece)) for words, piece in blocks]
    assert [word for block in pieces for word, _ in block] == [
        b"one", b"two", b"three", b"averyveryverylongword", b"four", b"five"]
    assert len(blocks) > 1


def test_trie_knows_its_phrases_only():
    random = np.random.default_rng(2)
    phrases = np.unique(random.integers(0, 300, (4000, 2)) ** 2, axis=0)
    trie = collocations.DoubleArrayTrie(phrases)

    def nodes(pairs):
        return trie.advance(trie.advance(np.ones(len(pairs), np.int64), pairs[:, 0]), pairs[:, 1])

    assert (trie.base[nodes(phrases)] == np.arange(len(phrases))).all()
    others = random.integers(0, 90000, (4000, 2))
    known = set(map(tuple, phrases.tolist()))
    assert [node > 0 for node in nodes(others)] == [tuple(pair) in known for pair in others.tolist()]


def test_no_frequent_words_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two")], "lang string, text string")
    assert collocations.collocations(docs).collect() == []
    assert collocations.collocations(docs.limit(0)).collect() == []
