"""Linked groups: the smallest member reachable from each node of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.storage import write_through


def linked_groups(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node's larger neighbours are attached to its smallest
    neighbour, then its smaller ones are. Groups become stars around their smallest member after a number of
    steps that grows with the logarithm of their size. Only minima are aggregated, so a hub with very many
    neighbours is combined before the shuffle, and the join back to it can be split. Null ends and links of a
    node to itself are ignored.
    """
    links = write_through(_tidy(links.select("a", "b")), "links")
    state = _state(links)
    while True:
        links = write_through(_tidy(_attach_smaller(_attach_larger(links))), "links")
        before, state = state, _state(links)
        if before == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()).distinct()


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _attach_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _attach_smaller(links: DataFrame) -> DataFrame:
    links = _tidy(links)
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(smallest, "a").select("b", "low").union(smallest.select("a", "low")).toDF("a", "b")
