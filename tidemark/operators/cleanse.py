"""Row labelling and cleansing operators: duplicate flags, ordered rule chains, bands, code repair,
year inference and gap-free sequence numbers. Each is a whole-table job built from native expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import col_
from tidemark.sources.warehouse import materialize


def _with_row_place(df: DataFrame) -> DataFrame:
    """``df`` with each row's file and number in it, which stay the same however tasks split the files.

    Rows that don't come straight from files are written first."""
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        return df.select("*", *place)
    except AnalysisException:
        return materialize(df).select("*", *place)


def flag_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[str], flag_col: str = "is_copy") -> DataFrame:
    """Flag every copy of a key except one (NULLs in the key group together); copies are kept, not dropped.

    The copy that stays is the first by ``order`` (ascending, NULLs last), then by its place in the files. One
    64-bit hash per row finds the keys that may repeat, with a small aggregate that combines before its shuffle.
    Rows whose hash is unique go straight to the result. Only the others are compared by their real keys."""
    hashed = _with_row_place(df).withColumn("_hash", F.xxhash64(*keys))
    repeated = materialize(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"))
    alone = hashed.join(repeated, "_hash", "left_anti").select(*df.columns, F.lit(False).alias(flag_col))
    few = materialize(hashed.join(repeated, "_hash", "left_semi").drop("_hash"))
    rank = F.struct(*[x for c in order for x in (F.col(c).isNull(), F.col(c))], "_file", "_row")
    first = few.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.min(rank).alias("_first"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    return alone.unionByName(few.join(first, same).select(*df.columns, (rank != F.col("_first")).alias(flag_col)))


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Ordered rules; the first true condition names the label. A NULL condition falls through."""
    expr = None
    for cond, label in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def band(value, edges: Sequence, labels: Sequence[str], null_label: str | None = None) -> Column:
    """Ordered bands: ``labels[i]`` for values below ``edges[i]``, the last label for values above every
    edge, and ``null_label`` for a NULL value."""
    v = col_(value)
    expr = F.when(v.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(v < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def repair_codes(c, dot_at: int = 3) -> Column:
    """Trimmed, upper-cased code (blank is NULL) with a dot inserted after ``dot_at`` characters
    when the code has no dot and is longer than that."""
    t = F.nullif(F.upper(F.trim(col_(c))), F.lit(""))
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when((F.instr(t, ".") == 0) & (F.length(t) > dot_at),
                  F.concat(F.substring(t, 1, dot_at), F.lit("."), F.substring(t, F.lit(dot_at + 1), F.length(t))))
            .otherwise(t))


def infer_year(mmdd, anchor) -> Column:
    """Date an ``MMDD`` text in the anchor's year when that day exists and is on or before the anchor,
    else in the year before; NULL when neither is a real date."""
    m = col_(mmdd)
    a = col_(anchor)
    this_year = F.try_to_date(F.concat(F.year(a).cast("string"), m), "yyyyMMdd")
    last_year = F.try_to_date(F.concat((F.year(a) - 1).cast("string"), m), "yyyyMMdd")
    return F.when(this_year.isNotNull() & (this_year <= a), this_year).otherwise(last_year)


def sequence_rows(df: DataFrame, order: Sequence, id_col: str) -> DataFrame:
    """Gap-free 1-based id in a global order, without funnelling all rows through one task.

    The rows are range-partitioned and sorted on ``order``. Inside a partition, Spark's monotonically
    increasing id is consecutive, so the local position is that id minus the partition's base. Each
    partition's row count (one small row per partition) gives its starting offset, which is broadcast back.
    Both branches read the same range exchange, which Spark reuses, and the range boundaries come from a
    deterministic sample, so reruns number rows identically.
    """
    order_cols = [col_(o).asc_nulls_first() for o in order]
    ranked = (df.orderBy(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_base"))
    return (ranked.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, F.coalesce(F.col("_base"), F.lit(0)) + F.col("_local") + 1)
            .drop("_pid", "_local", "_base"))


def parse_dates(c, formats: Sequence[str], lenient: bool = True) -> Column:
    """Parse text with the first matching pattern (for example ``yyyy-MM-dd``, ``M/d/yyyy``, ``yyyyMMdd``).
    Lenient parsing gives NULL for unreadable text; strict parsing fails the job on non-blank text that no
    pattern reads."""
    t = F.trim(col_(c))
    parsed = F.coalesce(*[F.try_to_date(t, f) for f in formats])
    if lenient:
        return parsed
    bad = parsed.isNull() & t.isNotNull() & (t != "")
    return F.when(bad, F.raise_error(F.concat(F.lit("unreadable date: "), t)).cast("date")).otherwise(parsed)


def parse_timestamps(c, formats: Sequence[str]) -> Column:
    """Timestamps without zone from the first matching pattern, e.g. ``yyyy-MM-dd HH:mm:ss`` or the
    unpadded 12-hour ``M/d/yyyy h:mm a``; NULL when none reads the text."""
    t = F.trim(col_(c))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)).cast("timestamp_ntz") for f in formats])


def slice_by(df: DataFrame, **patterns: str) -> DataFrame:
    """Dashboard filter: one SQL ``LIKE`` pattern per column; ``'%'`` keeps every non-NULL value, so rows
    with a NULL in a filtered column never match."""
    cond = None
    for column, pattern in patterns.items():
        c = F.col(column).like(pattern)
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)
