"""Byte-pair encoding and decoding with a segment tree over pair ranks.

The leaves of the tree hold the merge rank of each pair of neighbouring symbols.
Its root is the lowest rank, the leftmost one of equals, so each merge is read
from the root and changes at most three leaves. A word of n symbols takes
n log n steps, also when it is a very long run of letters.

Splitting a text into words (Unicode normal form, case, character classes) is
left to the tokenizer file's own rules; the merges and the decoding are here.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Distinct pieces whose ids a worker process remembers; beyond that it starts anew.
REMEMBERED_WORDS = 250_000
# Texts encoded together, and the longest word whose merges are computed with others'.
TEXTS = 500
TOGETHER = 64
NO_PAIR = 1 << 62


def merge_symbols(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring symbols until no pair has a rank.

    ``ranks`` gives the rank and the merged symbol of each mergeable pair.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    symbols = list(symbols)
    width = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def leaf(at: int) -> int:
        """Rank and place of the pair that starts at ``at``, as one number."""
        if at < 0 or after[at] >= n:
            return NO_PAIR
        found = ranks.get((symbols[at], symbols[after[at]]))
        return NO_PAIR if found is None else found[0] * width + at

    tree = [NO_PAIR] * width + [leaf(at) for at in range(n)] + [NO_PAIR] * (width - n)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(at: int, value: int) -> None:
        node = at + width
        tree[node] = value
        while node > 1:
            node >>= 1
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != NO_PAIR:
        at = tree[1] % width
        gone = after[at]
        symbols[at] = ranks[symbols[at], symbols[gone]][1]
        symbols[gone] = -1
        after[at] = after[gone]
        if after[at] < n:
            before[after[at]] = at
        update(gone, NO_PAIR)
        update(at, leaf(at))
        if before[at] >= 0:
            update(before[at], leaf(before[at]))
    return [symbol for symbol in symbols if symbol >= 0]


class PairTable:
    """Merge ranks of symbol pairs, looked up for whole arrays."""

    def __init__(self, ranks: dict[tuple[int, int], tuple[int, int]], n_symbols: int) -> None:
        self.stride = n_symbols + 1  # leaves a number that no symbol has, for "none"
        keys = np.array([a * self.stride + b for a, b in ranks] or [-1], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = np.array([rank for rank, _ in ranks.values()] or [NO_PAIR], np.int64)[order]
        self.merged = np.zeros(len(keys), np.int64)
        for rank, symbol in ranks.values():
            self.merged[rank] = symbol

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of each pair as one number, NO_PAIR for pairs without a rank."""
        wanted = left * self.stride + right
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[found] == wanted, self.ranks[found] * width + at, NO_PAIR)


def merge_words(words: list[list[int]], table: PairTable) -> list[bytes]:
    """``merge_symbols`` for many short words at once, one segment tree in each array row.

    Returns each word's symbols as packed 32-bit numbers.
    """
    sizes = np.array([len(word) for word in words])
    width = 1 << max(1, int(sizes.max() - 1).bit_length())
    n = len(words)
    inside = np.arange(width + 1) < sizes[:, None]  # the last column stands for "no symbol"
    symbols = np.full((n, width + 1), -1, np.int64)
    symbols[inside] = np.fromiter((symbol for word in words for symbol in word), np.int64, sizes.sum())
    places = np.arange(width)
    after = np.where(places + 1 < sizes[:, None], places + 1, width)
    before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).copy()
    tree = np.full((n, 2 * width), NO_PAIR, np.int64)
    tree[:, width:] = table.leaves(symbols[:, :width], symbols[:, 1:], places, width)
    tree[:, width:][~(inside[:, :width] & inside[:, 1:])] = NO_PAIR
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2

    def update(rows: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
        node = at + width
        tree[rows, node] = value
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    rows = np.arange(n)
    while True:
        best = tree[rows, 1]
        rows, best = rows[best < NO_PAIR], best[best < NO_PAIR]
        if not len(rows):
            break
        at, made = best % width, table.merged[best // width]
        gone = after[rows, at]
        follower, leader = after[rows, gone], before[rows, at]
        symbols[rows, at], symbols[rows, gone] = made, -1
        after[rows, at], before[rows, follower] = follower, at
        update(rows, gone, NO_PAIR)
        update(rows, at, table.leaves(made, symbols[rows, follower], at, width))
        led = leader >= 0
        update(rows[led], leader[led], table.leaves(symbols[rows[led], leader[led]], made[led],
                                                    leader[led], width))
    left = symbols >= 0
    packed, ends = symbols[left].astype("<u4").tobytes(), (left.sum(axis=1).cumsum() * 4).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in visible]
    return dict(zip(visible, visible)) | {byte: 256 + i for i, byte in enumerate(others)}


class WordEncoder:
    """Token ids of white-space-free pieces of text, as packed 32-bit numbers.

    New pieces are encoded together for each batch of texts and remembered.
    """

    def __init__(self, definition: str) -> None:
        whole = json.loads(definition)
        model = whole["model"]
        self.rules = Tokenizer.from_str(definition)
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.ranks = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b])
                      for rank, (a, b) in enumerate(pairs)}
        self.table = PairTable(self.ranks, max(self.vocab.values()) + 1)
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")"
                                     if self.special else "(?!)()")
        self.letters = byte_letters()
        self.split = self._plain_split(whole)
        self.known: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    @staticmethod
    def _plain_split(whole: dict) -> regex.Pattern | None:
        """The split pattern, if lower-casing and splitting are all that printable Latin text needs."""
        steps = [step["type"] for step in (whole["normalizer"] or {}).get("normalizers", ())]
        splits = (whole["pre_tokenizer"] or {}).get("pretokenizers", ())
        if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
            return None
        plain = splits[0]["behavior"] == "Removed" and splits[0]["invert"] and not (
            splits[1]["add_prefix_space"] or splits[1]["use_regex"])
        return regex.compile(splits[0]["pattern"]["Regex"]) if plain else None

    def _words(self, part: str) -> list[str]:
        if self.split is not None and max(part) < "\u0250" and part.isprintable():
            found = self.split.findall(part.lower())
            if part.isascii():
                return found
            return [word.encode().decode("latin-1").translate(self.letters) for word in found]
        if self.rules.normalizer is not None:
            part = self.rules.normalizer.normalize_str(part)
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(part)]

    def learn(self, texts: Iterable[bytes]) -> None:
        """Encode all pieces of ``texts`` that are not known yet."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.words.clear()
        new: set[bytes] = set()
        for text in texts:
            new.update(text.split())
        made: dict[bytes, list[str | int]] = {}
        for piece in new.difference(self.known):
            parts = made[piece] = []
            text = piece.decode("utf-8", "replace")
            for part in self.at_special.split(text) if "<" in text else (text,):
                if part in self.special:
                    parts.append(self.special[part])
                elif part:
                    parts += self._words(part)
        self._merge({word for parts in made.values() for word in parts
                     if isinstance(word, str)}.difference(self.words))
        for piece, parts in made.items():
            self.known[piece] = b"".join([self.words[p] if isinstance(p, str) else p.to_bytes(4, "little")
                                          for p in parts])

    def _merge(self, words: Iterable[str]) -> None:
        by_width: dict[int, list[tuple[str, list[int]]]] = {}
        for word in words:
            symbols = [self.vocab[s] for s in (*word[:-1], word[-1] + self.end) if s in self.vocab]
            if len(symbols) < 2 or len(symbols) > TOGETHER:
                self.words[word] = np.array(merge_symbols(symbols, self.ranks), "<u4").tobytes()
            else:
                by_width.setdefault((len(symbols) - 1).bit_length(), []).append((word, symbols))
        for same in by_width.values():
            for start in range(0, len(same), 4096):
                part = same[start:start + 4096]
                self.words.update(zip((word for word, _ in part),
                                      merge_words([symbols for _, symbols in part], self.table)))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The packed token ids of each text."""
        self.learn(texts)
        known = self.known
        return [b"".join([known[piece] for piece in text.split()]) for text in texts]


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition; later tasks of the same process find its words."""
    return WordEncoder(definition)


def token_texts(definition: str) -> list[str]:
    """The text of each token id."""
    model = json.loads(definition)
    texts = {i: t for t, i in model["model"]["vocab"].items()}
    texts |= {t["id"]: t["content"] for t in model["added_tokens"]}
    return [texts.get(i, "") for i in range(max(texts) + 1)]


def _texts_of(definition: str) -> Callable[[bytes], str]:
    """The decoder of packed token ids: token texts, separated by spaces."""
    texts = token_texts(definition)
    return lambda ids: " ".join([texts[i] for i in np.frombuffer(ids, "<u4").tolist()])


def _add_columns(df: DataFrame, source: Column, added: dict[str, str],
                 make: Callable[[], Callable[[list[bytes]], list[list]]]) -> DataFrame:
    """``df`` with columns computed from a binary ``source``; ``make`` builds the mapping in each task."""
    columns = [c for c in df.columns if c not in added]
    types = [pa.string() if kind == "string" else pa.binary() for kind in added.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapping = make()
        for whole in batches:
            for start in range(0, len(whole), TEXTS):
                batch = whole.slice(start, TEXTS)
                made = mapping([value.as_py() or b"" for value in batch.column(0)])
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, made, types)],
                                                 names=[*columns, *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in columns]
    fields += [f"`{name}` {kind}" for name, kind in added.items()]
    return df.select(source.cast("binary").alias("_in"), *(F.col(f"`{c}`") for c in columns)
                     ).mapInArrow(run, ", ".join(fields))


def encode(docs: DataFrame, tokenizer_file: str, keep: Sequence[str] | None = None,
           decoded: bool = False) -> DataFrame:
    """Return ``docs`` with ``ids``: each text's tokens as little-endian 32-bit numbers.

    ``tokenizer_file`` is a JSON definition of a BPE tokenizer whose words never
    span ASCII white space. Special tokens are recognised in the text and none
    are added. A null or empty text has no tokens. ``keep`` names the columns to
    return (all by default). With ``decoded``, the ids are decoded again in the
    same pass into that column. Columns with the new names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def make() -> Callable[[list[bytes]], list[list]]:
        to_ids = encoder(definition.value).encode
        if not decoded:
            return lambda texts: [to_ids(texts)]
        to_text = _texts_of(definition.value)

        def both(texts: list[bytes]) -> list[list]:
            ids = to_ids(texts)
            return [ids, [to_text(packed) for packed in ids]]

        return both

    added = {"ids": "binary"} | ({"decoded": "string"} if decoded else {})
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col("text").alias("ids"))
    return _add_columns(source, F.col("ids"), added, make)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``encoded`` with ``decoded``: the texts of the tokens in ``ids``, space-separated.

    Null or empty ``ids`` give an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = encoded.sparkSession.sparkContext.broadcast(file.read())

    def make() -> Callable[[list[bytes]], list[list]]:
        to_text = _texts_of(definition.value)
        return lambda rows: [[to_text(ids) for ids in rows]]

    return _add_columns(encoded, F.col("ids"), {"decoded": "string"}, make)
