"""URL filter: fixed rules for hosts and paths, and for all other urls a logistic regression.

The regression sees hashed runs of characters of host and path, so it judges sites that nobody has listed yet.
"""

from __future__ import annotations

import json
from math import sqrt

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.storage import write_through

_BUCKETS = 1 << 12


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for a null or one without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, like ``example.net/en/``; null if none does.

    A rule is a host and the beginning of a path. It fits its host and all hosts below it. Of equally long rules
    the first in alphabetical order wins.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, rest = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _runs_of(text: Column, mark: str, size: int) -> Column:
    text = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(mark), F.substring(text, i, F.lit(size))), F.lit(_BUCKETS)).cast("int"))


def _runs(host: Column, path: Column) -> Column:
    """Hashes of the runs of 3 and 4 characters of host and path, each hash once."""
    return F.array_distinct(F.concat(*[_runs_of(text, mark, size) for text, mark in ((host, "host"), (path, "path")) for size in (3, 4)]))


def _chance(runs: Column, weights: list[float]) -> Column:
    """Probability that a url is bad. The weights travel in the plan as one constant; the last is the base."""
    table = F.from_json(F.lit(json.dumps([round(w, 6) for w in weights])), "array<double>")
    total = F.aggregate(runs, F.lit(0.0), lambda s, i: s + F.get(table, i)) / F.sqrt(F.size(runs)) + weights[-1]
    return 1 / (1 + F.exp(-total))


def train(labelled: DataFrame, most_rows: int = 5_000, steps: int = 12, rate: float = 0.5) -> list[float]:
    """Weights learnt from ``labelled`` (``url``, ``bad`` 0 or 1), with every step computed by Spark.

    At most ``most_rows`` urls are used, those with the smallest hashes. Rows with nulls are left out. Without rows
    the weights are zero, and every url has an even chance.
    """
    known = labelled.where("url IS NOT NULL AND bad IS NOT NULL").select("url", "bad").distinct().orderBy(
        F.xxhash64("url"), "url", "bad").limit(most_rows)
    rows = write_through(known.select(_runs(*split_url("url")).alias("runs"), F.col("bad").cast("double").alias("bad")), "labelled-urls").coalesce(1)  # few rows: one task needs no shuffle
    weights, seen = [0.0] * (_BUCKETS + 1), [1e-6] * (_BUCKETS + 1)
    for _ in range(steps):
        miss = rows.select("runs", (F.col("bad") - _chance(F.col("runs"), weights)).alias("miss"))
        slopes = miss.select(F.explode(F.concat("runs", F.array(F.lit(_BUCKETS)))).alias("run"),
                             (F.col("miss") / F.sqrt(F.size("runs"))).alias("miss")).groupBy("run").agg(F.sum("miss")).collect()
        for run, slope in slopes:  # a step for each weight, smaller the more it has moved
            seen[run] += slope * slope
            weights[run] += rate * slope / sqrt(seen[run])
    return weights


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict`` of every page.

    ``rules`` maps rules to ``allow`` or ``block``. Where none fits, urls whose chance of being bad reaches
    ``threshold`` are blocked. Null urls and those without a host are judged by the regression like any other.
    """
    host, path = split_url("url")
    weights = train(labelled)
    seen = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    learnt = F.when(_chance(_runs(F.col("host"), F.col("path")), weights) >= threshold, "block").otherwise("allow")
    return seen.select("page_id", "host", "path", "rule", F.coalesce(by_rule, learnt).alias("verdict"))
