"""Vector codes, ranked search and toxicity scores against brute force and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import codes, ranking, toxicity

_random = random.Random(8)
WORDS = ["".join(_random.choices("abcdeéß7", k=_random.randint(1, 5))) for _ in range(300)]


def _vectors() -> list[tuple]:
    """Random vectors in clusters, repeated rows, ties, and rows that can't be coded."""
    centres = [[_random.gauss(0, 1) for _ in range(20)] for _ in range(6)]
    rows = [(i, [x + _random.gauss(0, 0.1) for x in _random.choice(centres)], i % 5 if i % 7 else None) for i in range(200)]
    rows += [(300, [0.0] * 20, 1), (301, [0.0] * 20, 1), rows[3], (302, [-0.0001] * 20, 9), (303, [1000.0] * 20, None)]
    return rows + [(400, None, 1), (401, [], 1), (402, [None] * 20, 1), (403, [math.nan] * 20, 1), (404, [math.inf] * 20, None), (405, [1.0] * 8, 2)]


def test_vector_codes_equal_plain_clustering(spark):
    rows = _vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit("x")).repartition(4)
    usable = sorted((i, v, label) for i, v, label in rows[:205])
    whole = np.array([[math.floor(1024 * x) for x in v] for _, v, _ in usable]).reshape(len(usable), 4, 5)
    books = whole[:16].copy()

    def assign():
        distances = ((whole[:, None] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=1), distances.min(axis=1).sum(axis=1)

    for _ in range(4):
        nearest, _ = assign()
        for entry in range(16):
            for part in range(4):
                own = whole[nearest[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)
    nearest, errors = assign()
    found, codebooks = codes.compress_vectors(table, parts=4, entries=16)
    assert (codebooks == books.transpose(1, 0, 2)).all()
    assert sorted(tuple(r) for r in found.drop("label").collect()) == sorted(
        (i, "".join(f"{x:02x}" for x in row), e) for (i, *_), row, e in zip(usable, nearest.tolist(), errors.tolist()))


def test_vector_codes_of_few_none_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    table, books = codes.compress_vectors(spark.createDataFrame([], schema))
    assert table.count() == 0 and books.size == 0
    table, _ = codes.compress_vectors(spark.createDataFrame([(1, [1e6] * 4, None), (2, [-1e6] * 4, None), (3, [1e300] * 4, 1)], schema), entries=2, rounds=0)
    assert {r.vec_id: r.error for r in table.collect()}[3] == (1 << 63) - 1 and table.count() == 3


def test_walsh_transform_keeps_distances_in_order_of_sign_changes():
    parts = np.array([[_random.randint(-2000, 2000) for _ in range(11)] for _ in range(9)])
    changed = codes.walsh(parts)
    plain = ((parts[:, None] - parts) ** 2).sum(axis=2)
    assert (((changed[:, None] - changed) ** 2).sum(axis=2) == 16 * plain).all()
    signs = codes.walsh(np.eye(16, dtype=np.int64)).T
    assert [int((np.diff(row) != 0).sum()) for row in signs] == list(range(16))


def _plain_ranking(docs: list[tuple], queries: dict, most: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holders = Counter(term for _, c in counts for term in c)
    expected = []
    for item, text in queries.items():
        scores = []
        for (i, c), size in zip(counts, sizes):
            m = 100 - 25 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(expected)


def test_ranking_equals_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_LEAF", 4)
    monkeypatch.setattr(ranking, "_CELLS", 20_000)
    texts = [" ".join(_random.choices(WORDS[:_random.choice((20, 300))], k=_random.randint(1, 120))) for _ in range(300)]
    texts += texts[:20] + ["same WORD! " * 3000, "", None, "...", "Zürich-Zürich x", " ".join(_random.choices(WORDS, k=20_000))]
    docs = [*enumerate(texts), (None, texts[0]), (5, texts[5])]
    queries = {i: " ".join(_random.choices(WORDS, k=_random.randint(1, 40))) for i in range(15)} | {20: "same word SAME", 21: "", 22: "unheard-of", 23: "zürich"}
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    items = spark.createDataFrame([*queries.items(), (None, "x"), (30, None)], "item_id long, text string")
    found = ranking.rank_documents(table, items, most=20)
    assert sorted(tuple(r) for r in found.collect()) == _plain_ranking(docs, queries, 20)
    assert ranking.rank_documents(table.limit(0), items).count() == ranking.rank_documents(table, items.limit(0)).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_automaton_finds_the_nearest_term():
    terms = ["".join(_random.choices("abc", k=_random.randint(2, 12))) for _ in range(40)]
    automaton = toxicity.TermAutomaton(terms)
    words = ["".join(_random.choices("abcd", k=_random.randint(0, 13))) for _ in range(1500)] + terms
    for term in terms * 8:
        at = _random.randrange(len(term))
        words.append(term[:at] + _random.choice(["", "x", term[at] + "x"]) + term[at + 1:])
    for word in words:
        near = [(d, t) for t in terms if (d := _edits(word, t)) <= toxicity.edits_allowed(t)]
        assert automaton.match(word) == min(near, default=None)


def test_toxic_texts_are_told_from_quotations_and_clean_ones(spark):
    insults = ("blockhead", "dimwitted", "scoundrel")
    plain = lambda: _random.choices(WORDS, k=40)

    def text(kind):
        words = plain()
        for _ in range(2):
            insult = _random.choice(insults)
            insult = insult[:3] + insult[4:] if _random.random() < 0.3 else insult.upper()
            words.insert(_random.randrange(40), {"toxic": f"{insult}!", "quoted": f'"{insult}"', "clean": "blockheat"}[kind])
        return " ".join(words)

    kinds = [_random.choice(("toxic", "quoted", "clean")) for _ in range(900)]
    docs = spark.createDataFrame([*enumerate(map(text, kinds)), (None, "x"), (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k == "toxic")) for i, k in enumerate(kinds[:600])] + [(None, 1), (5, None), (1000, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert set(insults) <= set(model.terms) and "blockheat" in model.ordinary
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.score("text", model).alias("score")).collect()}
    right = [(scores[i] >= 0.7) == (kinds[i] == "toxic") for i in range(600, 900)]
    assert sum(right) >= 290 and scores[1000] == scores[1001] < 0.5


@pytest.mark.parametrize("known", [0, 1])
def test_toxicity_without_both_labels(spark, known):
    docs = spark.createDataFrame([(i, "some words") for i in range(9)], "doc_id long, text string")
    model = toxicity.train(docs, docs.limit(5 * known).select("doc_id", F.lit(0).alias("toxic")))
    assert model.terms == [] and docs.select(toxicity.score("text", model).alias("s")).where("s < 0.6").count() == 9
    assert docs.limit(0).select(toxicity.score("text", model)).count() == 0
