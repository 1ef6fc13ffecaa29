"""Aggregation and ranking operators: exact ratios, shares, prior-period change, top-N, an 'ALL' member,
off-season baselines, label-ordered ranks and tagged unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import col_


def exact_ratio(num, den, scale: int, precision: int = 6) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places as an exact decimal; NULL when
    ``den`` is 0 or NULL. Counts are widened to decimals so the division keeps full scale."""
    n = col_(num).cast("decimal(28,2)")
    d = col_(den).cast("decimal(28,2)")
    q = F.try_divide(n, F.nullif(d, F.lit(0).cast("decimal(28,2)")))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def ratio(num, den) -> Column:
    """Unrounded ratio as a double; NULL when ``den`` is 0 or NULL."""
    d = col_(den).cast("double")
    return F.try_divide(col_(num).cast("double"), F.nullif(d, F.lit(0.0)))


def one_minus_ratio(num, den) -> Column:
    r = ratio(num, den)
    return F.lit(1.0) - r


def share_of_total(df: DataFrame, value: str, by: Sequence[str], out: str, scale: int = 4,
                   precision: int = 6) -> DataFrame:
    """Each row's share of its partition total (or of the grand total when ``by`` is empty).

    Run it on aggregated rows: the partition then holds one row per member, not raw facts."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(out, exact_ratio(F.col(value), F.sum(value).over(w), scale, precision))


def change_vs_prior_month(df: DataFrame, keys: Sequence[str], month: str, value: str,
                          prior_out: str, change_out: str, scale: int = 4, precision: int = 12) -> DataFrame:
    """Value of the same key in the immediately preceding calendar month, and the relative change.

    A self equi-join on the key and ``month - 1``, so a gap month gives NULL instead of an older value."""
    prior = df.select(*[F.col(k) for k in keys], F.add_months(F.col(month), 1).alias(month),
                      F.col(value).alias(prior_out))
    out = df.join(prior, list(keys) + [month], "left")
    change = F.round(F.try_divide((F.col(value) - F.col(prior_out)).cast("decimal(28,0)"),
                                  F.col(prior_out).cast("decimal(28,0)")), scale)
    return out.withColumn(change_out, change.cast(f"decimal({precision},{scale})"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str) -> DataFrame:
    """Exact top ``n`` per group by ``row_number``; Spark plans the filter as a per-partition group limit
    before the shuffle, so each group sends at most ``n`` rows from every map task."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def with_all_member(df: DataFrame, keys: Sequence[str], dim: str, counts: dict[str, Column],
                    all_label: str = "ALL") -> DataFrame:
    """Per-member counts plus a synthetic ``all_label`` member over every member.

    ``counts`` names aggregates that add up over members. The rows are aggregated per member first, and only these
    few rows are counted a second time for ``all_label``."""
    members = df.groupBy(*keys).agg(*[c.alias(name) for name, c in counts.items()])
    both = members.withColumn(dim, F.explode(F.array(F.col(dim), F.lit(all_label))))
    return both.groupBy(dim, *[k for k in keys if k != dim]).agg(*[F.sum(name).alias(name) for name in counts])


def label_rank(c, labels: Sequence[str]) -> Column:
    """Position (1-based) of a label in a custom order; unknown labels sort last."""
    v = col_(c)
    expr = None
    for i, lab in enumerate(labels, start=1):
        expr = F.when(v == lab, F.lit(i)) if expr is None else expr.when(v == lab, F.lit(i))
    return expr.otherwise(F.lit(len(labels) + 1))


def stack_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name of conformed frames (``UNION ALL``)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def top_member(df: DataFrame, keys: Sequence[str], member: str, amount: str,
               member_out: str, amount_out: str) -> DataFrame:
    """The member with the largest summed amount in each group; ties go to the smaller member name."""
    per = df.groupBy(*keys, member).agg(F.sum(amount).alias("_tot"))
    best = per.groupBy(*keys).agg(F.min(F.struct((-F.col("_tot")).alias("neg"), F.col(member).alias("m"),
                                                   F.col("_tot").alias("t"))).alias("_b"))
    return best.select(*keys, F.col("_b.m").alias(member_out), F.col("_b.t").alias(amount_out))


def baseline_alerts(df: DataFrame, key: Sequence[str], value: str, quiet, k: float = 2, floor: float = 0.01,
                    baseline_out: str = "baseline", flag_out: str = "above_baseline") -> DataFrame:
    """Per key, threshold = max(mean + k x sample standard deviation of ``value`` over the ``quiet`` rows,
    ``floor``), an undefined deviation (one quiet row) counting as 0; rows strictly above it are flagged.
    Keys without quiet rows are dropped. The per-key statistics are one small aggregate joined back."""
    stats = (df.filter(quiet).groupBy(*key)
             .agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"))
             .select(*key, F.greatest(F.col("_mean") + k * F.coalesce(F.col("_sd"), F.lit(0.0)),
                                      F.lit(floor)).alias(baseline_out)))
    return df.join(stats, list(key), "inner").withColumn(flag_out, F.col(value) > F.col(baseline_out))
