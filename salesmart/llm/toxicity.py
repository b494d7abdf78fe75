"""Toxicity scores by a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the
probabilities of the categories before it. While fitting, those probabilities
come from models that did not see the document (out of fold), so a later model
learns how far it can trust them.

The features are words, word beginnings that several words of a text share (they
catch inflected forms), and runs of symbols. Only those that tell a category
apart in the labelled documents are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = regex.compile(r"\p{L}+|[^\s\p{L}\p{N}]+")
BEGINNINGS = (5, 6, 7)
# Labelled documents used for fitting: more add little to a few hundred weights.
MAX_LABELLED = 5_000
FEATURES = 200
CLEAR_GAP = 3.0
FOLDS = 5
RIDGE = 1.0


def text_features(text: str | None) -> set[str]:
    """The features of a text: words, symbol runs, and beginnings with the number of words that share them."""
    tokens = set(TOKEN.findall((text or "").lower()))
    shared = Counter(word[:n] for word in tokens for n in BEGINNINGS if len(word) > n)
    found = tokens
    for start, n in shared.items():
        found.add(f"{start}*")
        if n > 1:
            share = n / len(tokens)
            found.update(f"{start}*{least}" for least in (2, 3, 5) if n >= least)
            found.update(f"{start}*{least}" for least in (0.01, 0.02) if share >= least)
    return found


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = probability(x, weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights = weights - step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Predicted probabilities; ``x`` ends in a column of ones."""
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


@dataclass(frozen=True)
class Chain:
    """Fitted models in order; model k has weights for the features and k earlier probabilities.

    ``thresholds`` are the probabilities from which a category counts as found.
    """

    categories: tuple[str, ...]
    features: dict[str, int]
    weights: tuple[np.ndarray, ...]
    thresholds: tuple[float, ...]

    def predict(self, found: Sequence[Sequence[int]]) -> np.ndarray:
        """Probabilities (documents x categories) from each document's feature numbers."""
        x = one_hot(found, len(self.features))
        for weights in self.weights:
            p = probability(np.column_stack([x, np.ones(len(x))]), weights)
            x = np.column_stack([x, p])
        return x[:, len(self.features):]


def one_hot(found: Sequence[Sequence[int]], width: int) -> np.ndarray:
    """Feature numbers as rows of zeros and ones."""
    x = np.zeros((len(found), width))
    for row, numbers in enumerate(found):
        x[row, list(numbers)] = 1
    return x


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which a category is found with the best F1 score."""
    order = np.argsort(-p, kind="stable")
    hits = y[order].cumsum()
    scores = 2 * hits / (np.arange(1, len(y) + 1) + max(1.0, y.sum()))
    last = int(scores.argmax())
    after = p[order[last + 1]] if last + 1 < len(y) else 0.0
    return float(np.clip((p[order[last]] + after) / 2, 0.1, 0.5))


def fit_models(x: np.ndarray, labels: np.ndarray, folds: int = FOLDS
               ) -> tuple[tuple[np.ndarray, ...], tuple[float, ...]]:
    """Weights and thresholds of a chain.

    ``x`` has the features of each document, in random order, and ``labels`` a
    column for each category.
    """
    fold = np.arange(len(x)) % folds
    models, thresholds = [], []
    for y in labels.T:
        models.append(fit_logistic(x, y))
        unseen = np.zeros(len(x))
        for k in range(folds):
            if (fold == k).any():
                weights = fit_logistic(x[fold != k], y[fold != k])
                held = x[fold == k]
                unseen[fold == k] = probability(np.column_stack([held, np.ones(len(held))]), weights)
        thresholds.append(best_threshold(unseen, y))
        x = np.column_stack([x, unseen])
    return tuple(models), tuple(thresholds)


def _telling_features(sample: DataFrame, categories: Sequence[str], limit: int) -> list[str]:
    """The features whose presence differs most between documents in and out of each category."""
    n = len(categories)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_docs, in_category = Counter(), [Counter() for _ in categories]
            for text, *labels in zip(*(column.to_pylist() for column in batch.columns)):
                found = text_features(text)
                all_docs.update(found)
                for counter, label in zip(in_category, labels):
                    if label:
                        counter.update(found)
            names = list(all_docs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([all_docs[f] for f in names], pa.int64()),
                 *(pa.array([c[f] for f in names], pa.int64()) for c in in_category)],
                names=["feature", "n", *(f"n{k}" for k in range(n))])

    schema = "feature string, n long" + "".join(f", n{k} long" for k in range(n))
    counts = sample.select("text", *categories).mapInArrow(count, schema).groupBy("feature").agg(
        F.sum("n").alias("n"), *(F.sum(f"n{k}").alias(f"n{k}") for k in range(n))).where("n > 2")
    totals = sample.agg(F.count(F.lit(1)), *(F.sum(c) for c in categories)).first()
    best: dict[str, None] = {}
    for k in range(n):
        inside, outside = max(1, totals[k + 1] or 0), max(1, totals[0] - (totals[k + 1] or 0))
        share_in, share_out = F.col(f"n{k}") / inside, (F.col("n") - F.col(f"n{k}")) / outside
        share = F.col("n") / totals[0]
        gap = F.abs(share_in - share_out) / F.sqrt(share * (1 - share) + 1 / totals[0])
        # Smaller gaps than this many standard errors are mostly chance.
        clear = gap * (inside * outside / totals[0]) ** 0.5 >= CLEAR_GAP
        top = counts.where(clear).orderBy(F.desc(gap), "feature").select("feature").limit(limit)
        best |= dict.fromkeys(row[0] for row in top.collect())
    return list(best)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
              max_labelled: int = MAX_LABELLED, features: int = FEATURES) -> Chain:
    """Fit a chain on labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each category, in the order
    in which they are predicted; rows with a null are left out. At most
    ``max_labelled`` labelled documents are used, chosen by a hash of their id.
    Without labelled documents every probability is one half.
    """
    chosen = labels.dropna(subset=["doc_id", *categories]).select(
        F.col("doc_id").alias("labelled_id"), *(F.col(c).cast("int").alias(f"label{k}")
                                                for k, c in enumerate(categories))
    ).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_labelled)
    names = [f"label{k}" for k in range(len(categories))]
    sample = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id")).select(
        "doc_id", "text", *names).persist()
    try:
        if sample.isEmpty():
            return Chain(tuple(categories), {}, tuple(np.zeros(k + 1) for k in range(len(categories))),
                         (1.0,) * len(categories))
        known = {name: i for i, name in enumerate(_telling_features(sample, names, features))}

        def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [[known[f] for f in text_features(text.as_py()) if f in known]
                         for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found, pa.list_(pa.int32())), *batch.columns[2:]],
                    names=["doc_id", "found", *names])

        rows = sample.mapInArrow(numbers, "doc_id long, found array<int>" + "".join(
            f", {name} int" for name in names)).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    finally:
        sample.unpersist()
    y = np.array([[row[name] for name in names] for row in rows], float)
    return Chain(tuple(categories), known, *fit_models(one_hot([row["found"] for row in rows], len(known)), y))


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Return ``(doc_id, p_<category>, ..., <category>, ...)`` for every row of ``docs``.

    The whole text counts. ``p_<category>`` is a probability and ``<category>``
    whether it reaches the chain's threshold.
    A null or empty text has no features and gets the models' base rates.
    """
    names = [f"p_{category}" for category in chain.categories]
    fitted = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = fitted.value.features
        for batch in batches:
            found = [[known[f] for f in text_features(text.as_py()) if f in known] for text in batch.column(1)]
            p = fitted.value.predict(found)
            verdicts = p >= fitted.value.thresholds
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, p.T), *map(pa.array, verdicts.T)],
                names=["doc_id", *names, *chain.categories])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long" + "".join(f", `{name}` double" for name in names)
        + "".join(f", `{category}` boolean" for category in chain.categories))
