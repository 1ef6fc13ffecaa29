"""Text quality as a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, learnt by boosting shallow trees on one feature after the other, in
cycles, with small steps. The pairs of features that still explain most then get tables of their own. A score is
the sum of the looked-up values, so every decision can be read from the tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from tidemark.llm.storage import ship_package

FEATURES = ("words", "letters", "upper", "digits", "symbols", "punctuation", "word length", "same as before",
            "distinct words", "shouted words", "words without letters", "words with symbols", "line length")
_CLASSES = np.zeros(256, np.uint8)  # by first byte of UTF-8: 1 letter, 2 upper case, 3 digit, 4 symbol, 5 punctuation
_CLASSES[[*range(0x61, 0x7B), *range(0xC2, 0xF5)]] = 1
_CLASSES[0x41:0x5B] = 2
_CLASSES[0x30:0x3A] = 3
_CLASSES[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 4
_CLASSES[[ord(c) for c in "!\"'(),-.:;?"]] = 5
_SYMBOLS = re.compile(r"[#$%&*+/<=>@\[\\\]^_`{|}~!]")


def text_features(text: str | None) -> list[float]:
    """The features of one whole text; all zero for a null or blank one."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(_CLASSES[raw], minlength=6) / len(raw)
    n = len(words)
    return [np.log1p(n), counts[1] + counts[2], counts[2], counts[3], counts[4], counts[5],
            len(text) / n, sum(map(str.__eq__, words, words[1:])) / n, len(set(words)) / n ** 0.8,
            sum(map(str.isupper, words)) / n, sum(not w[0].isalpha() and not w[-1].isalpha() for w in words) / n,
            len(_SYMBOLS.findall(text)) / n, np.log1p(n / (text.count("\n") + 1))]


@dataclass
class AdditiveModel:
    """``base`` plus one table per feature and one per pair; ``edges`` cut each feature into bins."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for i, j, table in self.pairs:
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _best_cuts(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Step for each bin from a tree of at most ``leaves`` leaves over ordered bins."""
    sums, weights = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    leaf = lambda a, b: (sums[b] - sums[a]) / (weights[b] - weights[a] + 1)
    gain = lambda a, b: (sums[b] - sums[a]) ** 2 / (weights[b] - weights[a] + 1)
    cuts = [0, len(gradient)]
    while len(cuts) <= leaves:
        options = [(gain(a, c) + gain(c, b) - gain(a, b), c) for a, b in zip(cuts, cuts[1:]) for c in range(a + 1, b)]
        best = max(options, default=(0, 0))
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(b - a, leaf(a, b)) for a, b in zip(cuts, cuts[1:])])


def _best_quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step for each cell from the best single cut of either feature of a pair."""
    total = lambda x: np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    g, w = total(gradient), total(weight)
    gains = np.zeros(gradient.shape)
    for quarter in range(4):
        part = [x[:-1, :-1] if quarter == 0 else x[-1:, :-1] - x[:-1, :-1] if quarter == 1 else
                x[:-1, -1:] - x[:-1, :-1] if quarter == 2 else x[-1, -1] - x[-1:, :-1] - x[:-1, -1:] + x[:-1, :-1]
                for x in (g, w)]
        gains += part[0] ** 2 / (part[1] + 1)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    step = np.zeros(gradient.shape)
    for rows in (slice(0, i), slice(i, None)):
        for columns in (slice(0, j), slice(j, None)):
            step[rows, columns] = gradient[rows, columns].sum() / (weight[rows, columns].sum() + 1)
    return float(gains.max()), step


def fit(features: np.ndarray, labels: np.ndarray, cycles: int = 150, rate: float = 0.1, bins: int = 32,
        leaves: int = 3, pairs: int = 4) -> AdditiveModel:
    """Learn the tables. Without rows of both labels the model gives the share of good ones (half without rows)."""
    width = features.shape[1]
    edges = [np.unique(np.quantile(features[:, i], np.linspace(0, 1, bins + 1)[1:-1])) if len(features) else np.zeros(0)
             for i in range(width)]
    good = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(good / (1 - good))), [np.zeros(len(e) + 1) for e in edges], [])
    if len(np.unique(labels)) < 2:
        return model
    at = model.bins(features)
    total = np.full(len(labels), model.base)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(cycles):
        for i, table in enumerate(model.tables):
            step = rate * _best_cuts(*slopes(at[i], len(table)), leaves)
            table += step
            total += step[at[i]]
    shape = [len(t) for t in model.tables]
    cell = {(i, j): at[i] * shape[j] + at[j] for i, j in combinations(range(width), 2)}
    grid = lambda i, j: [x.reshape(shape[i], shape[j]) for x in slopes(cell[i, j], shape[i] * shape[j])]
    chosen = sorted(cell, key=lambda p: -_best_quarters(*grid(*p))[0])[:pairs]
    model.pairs = [(i, j, np.zeros((shape[i], shape[j]))) for i, j in chosen]
    for _ in range(cycles // 3):
        for i, j, table in model.pairs:
            step = rate * _best_quarters(*grid(i, j))[1]
            table += step
            total += step[at[i], at[j]]
    return model


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> AdditiveModel:
    """Learn ``labels.quality`` (1 good, 0 bad) from the texts of at most ``most_rows`` labelled documents.

    The bound keeps the training set small enough for one machine; with more labels, those with the smallest
    hashes are taken. Null ids, labels and texts are left out; of contradictory labels the larger holds.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    @pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", features("text").alias("features")).collect()
    rows.sort()
    return fit(np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES)), np.array([r["quality"] for r in rows], float))


def score(text: Column | str, model: AdditiveModel) -> Column:
    """Probability, from 0 to 1, that a text is of good quality; null and blank texts get the score of no words."""

    @pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([text_features(x) for x in texts]).reshape(-1, len(FEATURES))))

    return quality(text)


def training_rows(labels: DataFrame) -> tuple[DataFrame, Column]:
    """Labels of four fifths of the documents, and the condition that holds for the other fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return labels.where(~held_out), held_out


def quality_scores(spark, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and decision for every document, with those marked that were kept out of training."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    known, held_out = training_rows(labels)
    return docs.select("doc_id", held_out.alias("held_out"), score("text", train(docs, known)).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` whose score reaches ``threshold``."""
    return docs.where(score("text", train(docs, labels)) >= threshold)
