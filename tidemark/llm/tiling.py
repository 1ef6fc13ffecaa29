"""Benchmark decontamination by greedy string tiling.

A benchmark passage may stand in a document in one piece, or in several that have changed places. Shared runs of
a few words pick the pairs worth comparing; tiles, the longest shared runs that don't overlap, are then marked one
after the other, and a document counts as contaminated when its tiles cover enough of the passage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidemark.llm.storage import ship_package, write_through
from tidemark.llm.words import inverse, mix, named_words, powers

_SEED = np.uint64(0xC2B2AE3D27D4EB4F)
_BLOCK_BYTES = 8 << 20


def _plain(texts: pa.Array) -> pa.Array:
    """Lower case, with everything but letters, digits and marks taken as white space."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN\pM]+", " ")


def _run_names(names: np.ndarray, length: int) -> np.ndarray:
    """A name for each run of ``length`` neighbouring words."""
    found = np.zeros(max(0, len(names) - length + 1), np.uint64)
    for i in range(length):
        found = mix(found * _SEED + names[i:i + len(found)])
    return found


class _Words:
    """Word names with running sums, so that a window of any length has its Karp-Rabin name at once."""

    def __init__(self, names: np.ndarray, used: np.ndarray | None = None):
        self.names, self.used = names, np.zeros(len(names), bool) if used is None else used
        self.sums = np.zeros(len(names) + 1, np.uint64)
        np.cumsum(mix(names ^ _SEED) * powers(_SEED, len(names)), out=self.sums[1:])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and names of the windows of ``length`` words without a used one."""
        marks = np.concatenate([[0], np.cumsum(self.used)])
        starts = np.flatnonzero(marks[length:] == marks[:len(marks) - length])
        return starts, (self.sums[starts + length] - self.sums[starts]) * powers(inverse(_SEED), len(self.names) + 1)[starts]


def tile(passage: np.ndarray, text: np.ndarray, shortest: int, gaps: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Tiles as (length, place in ``passage``, place in ``text``), the longest first; none overlap.

    A shared window holds shared windows of every smaller length, so halving finds the longest one. All work is on
    arrays of one entry a word, however often a word repeats. No tile touches words of ``text`` that ``gaps`` marks.
    """
    one, other, tiles = _Words(passage), _Words(text, gaps), []
    longest = min(len(passage), len(text))
    while longest >= shortest:
        low = shortest - 1
        while low < longest:
            middle = (low + longest + 1) // 2
            low, longest = (middle, longest) if np.isin(other.windows(middle)[1], one.windows(middle)[1]).any() else (low, middle - 1)
        if longest < shortest:
            break
        (starts, names), (places, found) = one.windows(longest), other.windows(longest)
        shared = np.isin(found, names)
        found, first = np.unique(found[shared], return_index=True)
        places = dict(zip(found.tolist(), places[shared][first].tolist()))
        before = len(tiles)
        for a, name in zip(starts.tolist(), names.tolist()):
            b = places.get(name)
            if b is None or one.used[a:a + longest].any() or other.used[b:b + longest].any():
                continue
            if (passage[a:a + longest] == text[b:b + longest]).all():
                one.used[a:a + longest] = other.used[b:b + longest] = True
                tiles.append((longest, a, b))
        if len(tiles) == before:  # different words with one name
            longest -= 1
    return tiles


def contaminated(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, least_cover: float = 0.8) -> DataFrame:
    """Pairs of documents and benchmark passages that they hold: ``doc_id``, ``item_id``, ``tiles``, ``cover``.

    ``cover`` is the share of the passage's words that lie in tiles of at least ``seed_words`` words; pairs with
    ``least_cover`` or more are returned. Case and punctuation don't count. Passages of fewer than ``seed_words``
    words, null texts and null ids never match. Repeated rows give repeated pairs. The benchmark is taken in
    blocks of a few megabytes, however large it is, and every block is compared with all documents.
    """
    ship_package(docs.sparkSession)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, ceil(2 * size / _BLOCK_BYTES))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        pairs = _compare(docs, part, items.schema["item_id"].dataType, seed_words, least_cover)
        found = pairs if found is None else found.union(pairs)
    return found


def _compare(docs: DataFrame, items: list, id_type: DataType, seed_words: int, least_cover: float) -> DataFrame:
    passages, runs = [], []
    if items:
        for _, names, begins in named_words(_plain(pa.array([x["text"] for x in items], pa.string()))):
            passages.extend(names[a:b] for a, b in zip(begins, begins[1:]))
    runs = [_run_names(p, seed_words) for p in passages]
    seeds, numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *runs]), return_inverse=True)
    runs = np.split(numbers, np.cumsum([len(r) for r in runs]))[:len(runs)]  # the number of each passage's seeds, in order
    owners = defaultdict(list)
    for item, own in enumerate(runs):
        for seed in np.unique(own).tolist():
            owners[seed].append(item)
    shared = docs.sparkSession.sparkContext.broadcast(([x["item_id"] for x in items], passages, runs, seeds, dict(owners)))

    arrow_type = to_arrow_type(id_type)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, passages, runs, seeds, owners = shared.value
        for batch in batches:
            rows = []
            for first, names, begins in named_words(_plain(batch.column(1))):
                own = _run_names(names, seed_words)
                number = np.searchsorted(seeds, own)
                hits = np.flatnonzero(seeds[np.minimum(number, len(seeds) - 1)] == own) if len(seeds) else number[:0]
                document = np.searchsorted(begins, hits, "right") - 1
                inside = hits + seed_words <= begins[document + 1]
                hits, document = hits[inside], document[inside]
                cuts = np.flatnonzero(np.diff(document)) + 1
                for places in np.split(hits, cuts) if len(hits) else ():
                    doc = int(np.searchsorted(begins, places[0], "right")) - 1
                    held = np.unique(number[places])
                    for item in sorted({item for seed in held.tolist() for item in owners[seed]}):
                        # Tiles consist of shared seeds, so these bound what they can cover.
                        size = len(passages[item])
                        if _covered(np.flatnonzero(np.isin(runs[item], held)), seed_words).size < least_cover * size:
                            continue
                        tiles = tile(passages[item], *_around(names, places[np.isin(number[places], runs[item])], seed_words))
                        cover = sum(t[0] for t in tiles) / size
                        if cover >= least_cover:
                            rows.append((batch.column(0)[first + doc].as_py(), item_ids[item], len(tiles), cover))
            if rows:
                doc_ids, items, tiles, cover = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(items, arrow_type), pa.array(tiles), pa.array(cover)],
                                                 names=["doc_id", "item_id", "tiles", "cover"])

    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compare, f"doc_id long, item_id {id_type.simpleString()}, tiles long, cover double")


def _covered(places: np.ndarray, length: int) -> np.ndarray:
    """Places of all words in the runs of ``length`` words that start at ``places``."""
    return np.unique((places[:, None] + np.arange(length)).ravel())


def _around(names: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, int, np.ndarray]:
    """The words of the shared runs that start at ``places``, the run length, and marks for the gaps between stretches.

    No tile reaches beyond them: every run of ``length`` words in a tile is a shared one.
    """
    words = _covered(places, length)
    breaks = np.flatnonzero(np.diff(words) > 1) + 1
    gaps = np.zeros(len(words) + len(breaks), bool)
    gaps[breaks + np.arange(len(breaks))] = True
    return np.insert(names[words], breaks, 0), length, gaps


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, whole or reordered, with how much of it."""
    tables = [spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")]
    return contaminated(*tables)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; rows with a null doc_id stay."""
    # Written first: their size is then known, and a few ids are sent to the texts instead of moving all texts.
    found = write_through(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
