"""Document fingerprints by consistent weighted sampling.

A text is a set of terms, its runs of five words, each weighted by how often it occurs. Two texts' fingerprints agree
in a share of slots that estimates their generalised Jaccard similarity: the sum of the smaller weights over the sum
of the larger ones.

Weights are whole numbers, so a term of weight n is n units: its first, second, ... occurrence. Two texts share as many
units of a term as the smaller of its weights, and have as many between them as the larger one. So the unit with the
smallest random number is the same in both with a chance of exactly that similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.storage import parts_for

SLOTS = 128
_BLOCK = 32  # slots filled by one aggregation: wider ones make code that isn't compiled to the end
PART_BYTES = 4 << 20  # text whose terms one task counts in memory


def _words(text: Column, least: int) -> Column:
    """The words of a text. Those of a text with fewer than ``least`` are one word, followed by empty ones."""
    found = F.split(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), " ")
    return F.when(F.size(found) >= least, found).otherwise(
        F.concat(F.array(F.array_join(found, " ")), F.array_repeat(F.lit(""), least - 1)))


def fingerprint_texts(docs: DataFrame, key: str, texts: list[str], words: int = 5, partitioned: bool = False) -> DataFrame:
    """Column ``key`` and, for each column of ``texts``, its fingerprint under the same name; one row per input row.

    Every occurrence of every term competes in every slot, with a random number of its own there. A fingerprint lists
    the slots, each with the name of its winner, in hex digits. Equal texts have equal fingerprints; a null text
    counts as empty, and empty texts are alike. Repeated and null keys are kept apart by row. Further columns are
    ignored. ``partitioned`` says that the rows are already dealt out by ``key``, as after a join on it.
    """
    row = docs.select(F.col(key).alias("key"), *[F.coalesce(F.col(c), F.lit("")).alias(f"text{i}") for i, c in enumerate(texts)])
    if not partitioned:
        row = row.repartition(len(texts) * parts_for(row, "text0", PART_BYTES), "key")
    # From here on all rows of a document stay in one task: nothing below moves data again.
    row = row.withColumn("row", F.monotonically_increasing_id() * len(texts))
    sides = row.select("key", F.explode(F.array(*[F.struct((F.col("row") + i).alias("row"), _words(F.col(f"text{i}"), words).alias("words"))
                                                  for i in range(len(texts))])).alias("one"))
    count = F.size("one.words") - (words - 1)
    names = [f"w{i}" for i in range(words)]
    runs = sides.select("key", "one.row", F.inline(F.arrays_zip(
        *[F.slice("one.words", F.lit(i + 1), count).alias(name) for i, name in enumerate(names)])).alias(*names))
    terms = runs.groupBy("key", "row", F.xxhash64(*names).alias("term")).agg(F.count("*").alias("weight"))
    units = terms.select("key", "row", "term", F.explode(F.sequence(F.lit(1).cast("long"), "weight")).alias("occurrence")).select(
        "key", "row", "term", "occurrence", F.explode(F.array(*map(F.lit, range(0, SLOTS, _BLOCK)))).alias("first")).select(
        "key", "row", "first", F.xxhash64("first", "term", "occurrence").alias("unit"))
    # Each half of a hash is the unit's random number in one slot.
    hashes = [F.xxhash64(F.col("unit").bitwiseXOR(F.lit(i))) for i in range(_BLOCK // 2)]
    numbers = [half for x in hashes for half in (F.shiftright(x, 32), F.shiftright(F.shiftleft(x, 32), 32))]
    best = units.groupBy("key", "row", "first").agg(*[F.min(x).alias(f"least{i}") for i, x in enumerate(numbers)])
    # The lower bits of the smallest number name the winner.
    named = F.transform(F.array(*[f"least{i}" for i in range(_BLOCK)]), lambda least, i: F.lower(F.lpad(F.hex(
        (F.col("first") + i) * (1 << 16) + least.bitwiseAND(F.lit((1 << 16) - 1))), 6, "0")))
    side = F.pmod("row", F.lit(len(texts)))
    return best.select("key", "row", F.array_join(named, " ").alias("block")).groupBy("key", F.floor(F.col("row") / len(texts)).alias("row")).agg(
        *[F.array_join(F.sort_array(F.collect_list(F.when(side == i, F.col("block")))), " ").alias(c) for i, c in enumerate(texts)]
    ).select(F.col("key").alias(key), *texts)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated similarity of two fingerprints: the share of slots that agree, 0 to 1."""
    return F.size(F.array_intersect(F.split(one, " "), F.split(other, " "))) / SLOTS
