"""Near-duplicate documents by SimHash, with BK-trees to find fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from tidemark.llm.components import linked_groups
from tidemark.llm.storage import ship_package, write_through

_BITS = 64
# Fingerprints that one BK-tree holds, unless they still agree after all cuts.
_SHARD_ROWS = 1 << 15
_CUTS = 2


def fingerprint_text(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as an unsigned 64-bit number; zero without words.

    Bit i is one if it is set in over half of the shingles' XXH64 values (seed 42). Shingles are runs of
    ``shingle_words`` words joined by one space, repeats included; a shorter text is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    stops = ends[size - 1:].tolist()
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, len(stops))
    set_bits = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a signed 64-bit column."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        codes = np.fromiter((fingerprint_text(x, shingle_words) for x in texts), np.uint64, len(texts))
        return pd.Series(codes.view(np.int64))

    return simhash(text)


class BKTree:
    """Distinct fingerprints arranged by Hamming distance: a child holds those at one distance from its parent's pivot.

    Every node is a stretch of ``order``; small ones are leaves. Searches take many fingerprints down the tree at once.
    """

    def __init__(self, codes: np.ndarray, leaf: int = 32):
        self.codes, self.order = codes, np.arange(len(codes))
        self.nodes: list[tuple[int, int, list[tuple[int, int]]]] = []  # begin, end, children as (distance, node)
        waiting = [(0, len(codes), None)]
        while waiting:
            begin, end, edge = waiting.pop()
            children: list[tuple[int, int]] = []
            if edge is not None:
                edge[0].append((edge[1], len(self.nodes)))
            self.nodes.append((begin, end, children))
            if end - begin <= leaf:
                continue
            own = self.order[begin:end]
            distance = np.bitwise_count(codes[own] ^ codes[own[0]])
            by_distance = np.argsort(distance, kind="stable")
            self.order[begin:end], distance = own[by_distance], distance[by_distance]
            cuts = [*np.flatnonzero(np.diff(distance)) + 1, end - begin]
            waiting.extend((begin + a, begin + b, (children, int(distance[a]))) for a, b in zip(cuts, cuts[1:]))

    def groups(self, radius: int) -> np.ndarray:
        """For each fingerprint the first of its group: those linked by steps of at most ``radius`` bits.

        A subtree that lies in one group has nothing to tell to fingerprints of the same group, so they skip it.
        """
        group = np.arange(len(self.codes))

        def link(ones: np.ndarray, others: np.ndarray) -> None:
            nonlocal group
            pairs = np.unique(np.stack([group[ones], group[others]]), axis=1)
            pairs = pairs[:, pairs[0] != pairs[1]]
            if pairs.size:
                for a, b in pairs.T.tolist():
                    while group[a] != a:
                        a = group[a]
                    while group[b] != b:
                        b = group[b]
                    group[max(a, b)] = min(a, b)
                while (top := group[group]).tobytes() != group.tobytes():
                    group = top

        # Neighbours of the pivots first: they join most of a group of near copies.
        beside = [(begin, begin + 1, b) for begin, _, children in self.nodes if children
                  for distance, child in children if distance <= radius for b in range(*self.nodes[child][:2])]
        if beside:
            pivots, _, near = np.array(beside).T
            link(self.order[pivots], self.order[near])
        waiting = [(0, np.arange(len(self.codes)))]
        while waiting:
            node, asking = waiting.pop()
            begin, end, children = self.nodes[node]
            own = self.order[begin:end]
            if (group[own] == group[own[0]]).all():
                asking = asking[group[asking] != group[own[0]]]
            if not len(asking):
                continue
            against = own[:1] if children else own
            distance = np.bitwise_count(self.codes[asking, None] ^ self.codes[against]).astype(np.int16)
            row, column = np.nonzero(distance <= radius)
            link(asking[row], against[column])
            waiting.extend((child, asking[np.abs(distance[:, 0] - edge) <= radius]) for edge, child in children)
        return group


def _masks(fixed: int, radius: int) -> list[int]:
    """Bit masks that add one block of the other bits to ``fixed``.

    There is one block more than differing bits, so fingerprints within ``radius`` bits that agree under ``fixed``
    also agree under at least one of the masks.
    """
    free = [bit for bit in range(_BITS) if not fixed >> bit & 1]
    edges = [len(free) * i // (radius + 1) for i in range(radius + 2)]
    return [fixed | sum(1 << bit for bit in free[a:b]) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << _BITS) if mask >> (_BITS - 1) else mask


def _shards(codes: DataFrame, radius: int, most: int) -> DataFrame:
    """Columns ``mask``, ``part``, ``code`` and ``member``; rows that agree in the first two are searched together.

    Every fingerprint is copied once for each of ``radius + 1`` masks, however many there are. Shards of over ``most``
    are cut again by masks that fix more bits, up to ``_CUTS`` times in all, so that any two near fingerprints still meet.
    """
    zero = F.lit(0).cast("long")
    shards, masks = codes.select(zero.alias("mask"), zero.alias("part"), "code", "member"), [0]
    for cut in range(_CUTS):
        finer = {mask: _masks(mask, radius) for mask in masks}
        choice = F.create_map(*[x for mask, more in finer.items() for x in (F.lit(_signed(mask)).cast("long"), F.array(
            *[F.lit(_signed(m)).cast("long") for m in more]))])[F.col("mask")]
        if cut:
            large = shards.groupBy("mask", "part").count().where(F.col("count") > most).select("mask", "part", F.lit(True).alias("large"))
            shards = shards.join(large, ["mask", "part"], "left")
            choice = F.when(F.col("large"), choice).otherwise(F.array("mask"))
        shards = shards.select(F.explode(choice).alias("mask"), "code", "member").select(
            "mask", F.col("code").bitwiseAND(F.col("mask")).alias("part"), "code", "member")
        masks = [m for more in finer.values() for m in more]
    return shards


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between the rows of ``codes`` (``member``, ``code``, both long; codes distinct).

    They connect the same groups as all pairs of fingerprints that differ in at most ``radius`` bits. Shards
    hold the fingerprints that agree under one mask, and each shard has its own BK-tree.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, members in _runs(batches):
            if len(codes) > 1:
                first = members[BKTree(codes.view(np.uint64)).groups(radius)]
                linked = first != members
                yield pa.RecordBatch.from_arrays([pa.array(members[linked]), pa.array(first[linked])], names=["a", "b"])

    return (_shards(codes, radius, _SHARD_ROWS).repartition("mask", "part").sortWithinPartitions("mask", "part", "code")
            .mapInArrow(search, "a long, b long"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and members of each shard, from batches sorted by shard; a shard may span batches."""
    rest = None
    for batch in batches:
        now = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)])
        now = now if rest is None else np.concatenate([rest, now], axis=1)
        if not now.shape[1]:
            continue
        cuts = np.flatnonzero((now[:2, 1:] != now[:2, :-1]).any(axis=0)) + 1
        starts = np.concatenate([[0], cuts])
        wide = np.flatnonzero(np.diff(starts) > 1)
        for a, b in zip(starts[wide], starts[wide + 1]):
            yield now[2, a:b], now[3, a:b]
        rest = now[:, starts[-1]:]
    if rest is not None:
        yield rest[2], rest[3]


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Columns ``doc_id``, ``code`` (signed SimHash) and ``component_id`` (smallest doc_id reachable) per row.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; groups are followed to
    their end. Equal fingerprints are searched once. A null or blank text has fingerprint zero and is linked
    like any other. Rows with a null doc_id keep their fingerprint and have no component. A repeated doc_id
    joins the groups of all its rows. An empty table gives an empty result; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    codes = write_through(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                      fingerprint("text", shingle_words).alias("code")), "simhash")
    classes = codes.where("doc_id IS NOT NULL").groupBy("code").agg(F.min("doc_id").alias("member"))
    same_id = codes.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("code").alias("code"), F.max("code").alias("other")).where("code <> other").select("doc_id")
    classes = write_through(classes, "classes")
    repeated = codes.join(same_id, "doc_id", "left_semi").join(classes, "code").select(
        F.col("doc_id").alias("a"), F.col("member").alias("b"))
    groups = linked_groups(near_links(classes, radius).union(repeated))
    found = classes.join(groups, classes["member"] == groups["node"], "left").select(
        "code", F.coalesce("component", "member").alias("component_id"))
    return codes.join(found, "code", "left").select(
        "doc_id", "code", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def simhash_components(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, with the fingerprint as 16 hex digits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=4, radius=4).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group only the document with the smallest doc_id stays.

    Rows with a null doc_id stay. Of rows that repeat the staying doc_id, all stay.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    # Written first: their size is then known, and a few ids are sent to the texts instead of moving all texts.
    copies = write_through(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
