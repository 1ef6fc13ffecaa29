"""Ranked lexical search: for each query text the documents that share its rare words most.

Each document is reduced to the query terms it holds, in order of their frequency, and documents that begin with the
same terms share a path of a tree. A subtree knows the highest count of each term and the shortest document in it,
which bounds every score inside. A query walks the tree depth first and leaves out subtrees that can't reach its list.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, Window

from tidemark.llm.storage import ship_package, write_through

# Letters A-Z become small ones; other ASCII characters that aren't letters or digits part terms.
_PLAIN = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))
_QUERY_BYTES = 1 << 20  # text of the queries that are searched together
_LEAF = 64
_CELLS = 8 << 20  # counts of terms in documents that one tree holds


def terms_of(text: str | None) -> list[bytes]:
    """The terms of one text, in order, repeats included; none for a null."""
    return text.encode("utf-8", "surrogatepass").translate(_PLAIN).split() if text else []


def _query_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document with ``n``, its number of terms, and the query terms it holds with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, ends, numbers, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                held = Counter(filter(known.__contains__, words))
                sizes.append(len(words))
                numbers.extend(map(known.__getitem__, held))
                counts.extend(held.values())
                ends.append(len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (numbers, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


def _term_scores(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight: more with its count, less with the document's relative length."""
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 12 * lengths, 1)


class DocumentTree:
    """Documents on paths of terms, the most frequent term first.

    ``terms`` and ``counts`` of document i lie between ``ends[i]`` and ``ends[i + 1]``; a smaller number means a more
    frequent term. ``lengths`` are relative lengths, 100 for an average document. Nodes lie in depth-first order.
    """

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        document = np.repeat(np.arange(len(doc_ids)), np.diff(ends))
        by_path = np.lexsort((terms, document))
        terms, counts = terms[by_path], counts[by_path]
        paths = [terms[a:b].astype(">u4").tobytes() for a, b in zip(ends, ends[1:])]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.paths, self.doc_ids, lengths = [paths[i] for i in order], doc_ids[order], lengths[order]
        self.terms, column = np.unique(terms, return_inverse=True)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        held = np.zeros((len(self.terms), len(order)), np.int64)
        held[column, place[document]] = counts
        self.begin, self.end, self.after, self.leaf = [], [], [], []
        if order:
            self._grow(0, len(order), 0)
        highest = np.stack([held[:, a:b].max(axis=1) for a, b in zip(self.begin, self.end)], axis=1) if order else held
        shortest = np.array([lengths[a:b].min() for a, b in zip(self.begin, self.end)], np.int64)
        self.bounds, self.scores = _term_scores(highest, shortest), np.zeros_like(held)
        self.scores[column, place[document]] = _term_scores(counts, lengths[place[document]])

    def _grow(self, begin: int, end: int, depth: int) -> None:
        """Add the subtree of the documents from ``begin`` to ``end``, which agree in ``depth`` terms."""
        node = len(self.begin)
        self.begin.append(begin), self.end.append(end), self.after.append(0)
        key = lambda i, depth: self.paths[i][4 * depth:4 * depth + 4]
        while end - begin > _LEAF and len(self.paths[begin]) > 4 * depth and key(begin, depth) == key(end - 1, depth):
            depth += 1
        self.leaf.append(end - begin <= _LEAF or self.paths[begin] == self.paths[end - 1])
        if not self.leaf[node]:
            cuts = [begin, *(i for i in range(begin + 1, end) if key(i, depth) != key(i - 1, depth)), end]
            first = begin
            for a, b in zip(cuts[1:], [*cuts[2:], end + _LEAF + 1]):
                # Small neighbours share a leaf.
                if b - first > _LEAF:
                    self._grow(first, a, depth)
                    first = a
        self.after[node] = len(self.begin)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and doc_ids, highest first) with the documents of this tree that belong to the ``most`` best."""
        rows = np.searchsorted(self.terms, terms)
        known = rows < len(self.terms)
        known[known] = self.terms[rows[known]] == terms[known]
        rows, weights = rows[known], weights[known]
        if not len(rows):
            return best
        bounds = (weights @ self.bounds[rows]).tolist()
        least = best[0][-1] if len(best[0]) == most else 1
        node = 0
        while node < len(bounds):
            if bounds[node] < least:
                node = self.after[node]
                continue
            if self.leaf[node]:
                part = slice(self.begin[node], self.end[node])
                scores = weights @ self.scores[rows, part]
                good = np.flatnonzero(scores >= least)
                if len(good):
                    scores, doc_ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], self.doc_ids[part][good]])
                    order = np.lexsort((doc_ids, -scores))[:most]
                    best = scores[order], doc_ids[order]
                    least = best[0][-1] if len(order) == most else 1
            node += 1
        return best


def _trees(batches: Iterator[pa.RecordBatch], rank: np.ndarray, documents: int, all_terms: int) -> Iterator[DocumentTree]:
    """Trees of as many documents as fit in memory with all query terms."""
    size = max(_LEAF, _CELLS // max(1, len(rank)))
    waiting: list[pa.RecordBatch] = []
    for batch in _with_end(batches):
        if batch is not None:
            waiting.append(batch)
        while waiting and (batch is None or sum(map(len, waiting)) >= size):
            rows = pa.Table.from_batches(waiting).combine_chunks()
            part, rest = rows.slice(0, size), rows.slice(size)
            waiting = rest.to_batches()
            terms, counts = (part.column(i).combine_chunks() for i in (2, 3))
            ends = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            lengths = 100 - 25 + 25 * part.column(1).to_numpy() * documents // max(1, all_terms)
            yield DocumentTree(part.column(0).to_numpy(), lengths, ends, rank[terms.flatten().to_numpy()],
                               counts.flatten().to_numpy().astype(np.int64))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` documents with the highest scores for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``. A term counts more the fewer documents hold it, the more often the
    document has it, and the shorter the document is. Documents without a query's terms aren't listed for it; of
    equal scores the smaller doc_id comes first. Null and empty texts hold no terms. Documents with a null doc_id count in
    the statistics, but aren't listed; rows that repeat a doc_id are documents of their own. Queries with a null
    item_id are left out, and rows that share one are one query with the terms of all their different texts. Queries
    are searched in blocks of a megabyte of text, each against all documents. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    queries = queries.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    size = queries.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, math.ceil(2 * size / _QUERY_BYTES))
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        best = _search(docs, part.orderBy("item_id", "text").collect(), most)
        found = best if found is None else found.union(best)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select(
        F.col("item_id").cast(queries.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")


def _search(docs: DataFrame, queries: list, most: int) -> DataFrame:
    """The best documents that each task finds, for a block of queries."""
    items: dict[int, Counter] = {}
    for item_id, text in queries:
        items.setdefault(item_id, Counter()).update(terms_of(text))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    vectors = write_through(_query_vectors(docs, vocabulary), "query-terms")
    documents, all_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    # The most frequent term gets number 0.
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(-holders, kind="stable")] = np.arange(len(vocabulary))
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holders]
    asked = []
    for item_id, counts in items.items():
        numbers = [vocabulary[term] for term in counts]
        asked.append((item_id, rank[numbers] if numbers else np.zeros(0, np.int64),
                      np.array([weight[i] * c for i, c in zip(numbers, counts.values())], np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast((asked, rank))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, rank = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked)
        for tree in _trees(batches, rank, documents, all_terms):
            best = [tree.search(terms, weights, known, most) for (_, terms, weights), known in zip(asked, best)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([a[0] for a in asked], np.int64), [len(b[0]) for b in best])),
             pa.array(np.concatenate([none, *(b[1] for b in best)])), pa.array(np.concatenate([none, *(b[0] for b in best)]))],
            names=["item_id", "doc_id", "score"])

    return vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(spark, tables_dir: str) -> DataFrame:
    """The 20 documents nearest to each benchmark passage by shared words."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, items, most=20)
