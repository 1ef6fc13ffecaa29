"""Toxicity of texts: abusive terms, misspelled ones included, judged by the words around them.

Terms are learnt from labelled documents. They form a trie, and a Levenshtein automaton follows all its branches at once,
so that one pass over a word tells whether it is a term with a few wrong characters. Each find is then judged by its
context: whether it stands in quotation marks, and how many others stand beside it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from tidemark.llm.storage import ship_package, write_through

REACH = 8  # words on either side that make the context of a find
_OPENING, _CLOSING = ("\"", "“", "„", "«", "‘", "'"), ("\"", "”", "“", "»", "’", "'")
_EDGES = "".join({*_OPENING, *_CLOSING, *".,;:!?()[]{}<>*-_/\\|"})
_FEATURES = 4
_REMEMBERED = 200_000  # distinct words whose result a task keeps


def edits_allowed(term: str) -> int:
    """Wrong characters that a term may have: none in a short one, where they make another word."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class TermAutomaton:
    """Finds the term that a word spells, with up to ``edits_allowed`` characters added, missing or replaced.

    A state is the set of trie nodes that the word so far may have led to, each with the fewest edits. States and
    their successors are worked out when a word first needs them.
    """

    def __init__(self, terms: list[str]):
        self.children, self.term, self.room = [{}], [None], [0]
        for term in terms:
            node = 0
            for c in term:
                self.room[node] = max(self.room[node], edits_allowed(term))
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({}), self.term.append(None), self.room.append(0)
                node = self.children[node][c]
            self.term[node], self.room[node] = term, max(self.room[node], edits_allowed(term))
        self.number, self.states, self.next = {}, [], []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        waiting = list(nodes.items())
        while waiting:  # characters that the word lacks
            node, edits = waiting.pop()
            for child in self.children[node].values():
                if edits + 1 <= self.room[child] and edits + 1 < nodes.get(child, 99):
                    nodes[child] = edits + 1
                    waiting.append((child, edits + 1))
        key = frozenset(nodes.items())
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key), self.next.append({})
        return self.number[key]

    def _follow(self, state: int, c: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.states[state]:
            if edits + 1 <= self.room[node]:
                nodes[node] = min(edits + 1, nodes.get(node, 99))
            for own, child in self.children[node].items():
                cost = edits + (own != c)
                if cost <= self.room[child]:
                    nodes[child] = min(cost, nodes.get(child, 99))
        self.next[state][c] = found = self._state(nodes)
        return found

    def match(self, word: str) -> tuple[int, str] | None:
        """The fewest edits and their term, the first in the alphabet of equally near ones."""
        state = self.start
        for c in word:
            state = self.next[state].get(c) or self._follow(state, c)
            if not self.states[state]:
                return None
        return min(((edits, self.term[node]) for node, edits in self.states[state]
                    if self.term[node] and edits <= edits_allowed(self.term[node])), default=None)


def _quoted(words: list[str], at: int) -> bool:
    """Whether a quotation opens before the word and closes after it, both within reach."""
    for i in range(at, max(-1, at - REACH - 1), -1):
        if i < at and words[i].rstrip(".,;:!?").endswith(_CLOSING):
            return False
        if words[i].startswith(_OPENING):
            return any(w.rstrip(".,;:!?").endswith(_CLOSING) for w in words[at:at + REACH + 1])
    return False


def _spoken_words(words: list[str]) -> set[str]:
    """Distinct words outside quotations, without punctuation around them."""
    if any(w.startswith(_OPENING) for w in words):
        words = [w for i, w in enumerate(words) if not _quoted(words, i)]
    return {w.strip(_EDGES) for w in words} - {""}


class TermFinder:
    """Finds terms in texts and sums up their contexts. ``ordinary`` words are never taken for misspelled terms."""

    def __init__(self, terms: list[str], ordinary: set[str]):
        self.automaton, self.ordinary = TermAutomaton(terms), ordinary
        self.clean: set[str] = set()

    def edits(self, word: str) -> int | None:
        """Edits between the word, without punctuation around it, and the nearest term; None if there is no term."""
        word = word.strip(_EDGES)
        found = self.automaton.match(word)
        return None if found is None or found[0] and word in self.ordinary else found[0]

    def features(self, text: str | None) -> list[float]:
        """Terms spelled right, misspelled and quoted, as logarithms, and the most terms within one context."""
        words = text.lower().split() if text else []
        distinct = set(words) - self.clean
        known = {w: e for w in distinct if (e := self.edits(w)) is not None}
        if len(self.clean) > _REMEMBERED:
            self.clean = set()
        self.clean |= distinct - known.keys()
        if not known:
            return [0.0] * _FEATURES
        places = [i for i, w in enumerate(words) if w in known]
        quoted = [_quoted(words, i) for i in places]
        spoken = [i for i, q in zip(places, quoted) if not q]
        wrong = sum(known[words[i]] > 0 for i in spoken)
        crowd = max((j - i for i, j in enumerate(np.searchsorted(spoken, np.array(spoken) + REACH, "right"))), default=0)
        return [math.log1p(len(spoken) - wrong), math.log1p(wrong), math.log1p(sum(quoted)), math.log1p(crowd)]


@dataclass
class ToxicityModel:
    """Terms, ordinary words that resemble them, and the weights of the features, the constant last."""

    terms: list[str]
    ordinary: set[str]
    weights: np.ndarray


def fit_weights(features: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method; weights that no row speaks for stay zero."""
    rows = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = rows.T * (chance * (1 - chance)) @ rows + np.eye(len(weights)) * 0.1
        weights = weights + np.linalg.solve(curve, rows.T @ (labels - chance) - 0.1 * weights)
    return weights


def _learn_terms(rows: DataFrame) -> tuple[list[str], set[str]]:
    """Terms of toxic documents, and words of other documents that could pass for misspelled terms."""

    @pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(_spoken_words(text.lower().split())))

    counts = write_through(rows.select("toxic", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("documents")), "toxic-words")
    toxic, documents = rows.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == documents:
        return [], set()
    # How surprising it is, in nats, that so many of a word's documents are toxic; more words give more surprises.
    share = F.col("toxic") / F.col("documents")
    surprise = F.col("toxic") * F.log(share * documents / toxic) + F.when(share < 1, (F.col("documents") - F.col("toxic")) * F.log(
        (1 - share) * documents / (documents - toxic))).otherwise(0.0)
    terms = sorted(r[0] for r in counts.where((F.col("toxic") > 0) & (share > 0.5)).where(
        surprise > math.log(max(1, counts.count())) + 3).select("word").collect())
    automaton = TermAutomaton(terms)

    @pandas_udf("boolean")
    def resembles(words: pd.Series) -> pd.Series:
        return words.map(lambda word: automaton.match(word) is not None)

    ordinary = counts.where((share <= 0.5) & resembles("word")).select("word").collect() if terms else []
    return terms, {r[0] for r in ordinary}


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn ``labels.toxic`` (1 toxic, 0 not) from the texts of at most ``most_rows`` labelled documents.

    The bound keeps the training set small enough for one machine; with more labels, those with the smallest
    hashes are taken. Null ids, labels and texts are left out; of contradictory labels the larger holds. Without
    toxic documents no term is learnt.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = write_through(docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id"), "toxicity-training")
    terms, ordinary = _learn_terms(rows)
    found = rows.select("doc_id", "toxic", _features(terms, ordinary)("text").alias("features")).collect()
    found.sort()
    return ToxicityModel(terms, ordinary, fit_weights(
        np.array([r["features"] for r in found]).reshape(-1, _FEATURES), np.array([r["toxic"] for r in found], float)))


def _features(terms: list[str], ordinary: set[str]):
    made: list[TermFinder] = []  # one for each task's worker

    @pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(TermFinder(terms, ordinary))
        return pd.Series([made[0].features(text) for text in texts])

    return features


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability, from 0 to 1, that a text is toxic; null and blank texts get that of a text without terms.

    Equal texts have equal scores."""
    finds = _features(model.terms, model.ordinary)(text)
    total = F.aggregate(F.zip_with(finds, F.array(*map(F.lit, model.weights[:-1].tolist())), lambda x, w: x * w),
                        F.lit(float(model.weights[-1])), lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))


def toxicity_scores(spark, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score and decision for every document, with those marked that were kept out of training."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return docs.select("doc_id", held_out.alias("held_out"), score("text", train(docs, labels.where(~held_out))).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
