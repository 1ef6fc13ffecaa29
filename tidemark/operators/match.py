"""Join operators: lookups, membership flags, effective-dated periods, tolerance matching,
offset explanations and nearby counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import OPEN_END
from tidemark.functions.text import col_
from tidemark.operators.metrics import top_n_per_group


def effective_periods(df: DataFrame, key: Sequence[str], start: str, end_col: str = "effective_to") -> DataFrame:
    """Inclusive validity intervals from change events: each ends the day before the next start of
    the same key, the last one on 9999-12-31."""
    w = Window.partitionBy(*key).orderBy(start)
    nxt = F.lead(F.col(start)).over(w)
    return df.withColumn(end_col, F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END).cast("date")))


def join_effective(df: DataFrame, periods: DataFrame, key: Sequence[str], date_col: str,
                   start: str = "effective_from", end: str = "effective_to") -> DataFrame:
    """Left as-of join: the period of the same key in force on the row's date. An equi-join on the key
    with a residual range test, so it shuffles on the key only."""
    p = periods.alias("_p")
    d = df.alias("_d")
    cond = [F.col(f"_d.{k}").eqNullSafe(F.col(f"_p.{k}")) & F.col(f"_d.{k}").isNotNull() for k in key]
    cond.append(F.col(f"_d.{date_col}").between(F.col(f"_p.{start}"), F.col(f"_p.{end}")))
    keep = [F.col(f"_p.{c}") for c in periods.columns if c not in key]
    return d.join(p, cond, "left").select("_d.*", *keep)


def tolerance_status(difference, tol=1, missing_expected=None, missing_actual=None) -> Column:
    """Status of a reconciled pair: ``unexpected_deposit`` (nothing expected), ``missing`` (nothing
    received), ``matched`` within the inclusive tolerance, else ``short`` or ``over``."""
    diff = col_(difference)
    expr = None
    if missing_expected is not None:
        expr = F.when(missing_expected, F.lit("unexpected_deposit"))
    if missing_actual is not None:
        expr = (F.when(missing_actual, F.lit("missing")) if expr is None
                else expr.when(missing_actual, F.lit("missing")))
    m = F.abs(diff) <= tol
    expr = F.when(m, F.lit("matched")) if expr is None else expr.when(m, F.lit("matched"))
    return expr.when(diff < 0, F.lit("short")).otherwise(F.lit("over"))


def count_nearby(df: DataFrame, keys: Sequence[str], date_col: str, cond: Column, days: int = 7,
                 out: str = "nearby") -> DataFrame:
    """Rows meeting ``cond`` within +-``days`` calendar days in the same key, the current row included.

    They are counted per key and day first, and each day's count is added to the days around it, so a key with very
    many rows never meets in one task. Rows without a date have none nearby."""
    keep = [F.col(c) for c in df.columns]
    daily = df.filter(cond & F.col(date_col).isNotNull()).groupBy(*keys, date_col).agg(F.count(F.lit(1)).alias("_n"))
    reach = daily.select(*keys, F.explode(F.sequence(F.date_sub(date_col, days), F.date_add(date_col, days))).alias("_day"), "_n")
    near = reach.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_day").agg(F.sum("_n").alias("_near"))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return df.join(near, [*same, F.col(date_col) == F.col("_day")], "left").select(
        *keep, F.coalesce("_near", F.lit(0)).alias(out))


def offset_candidates(diffs: DataFrame, keys: dict, rules: Sequence[tuple[str, dict]], value: str,
                      tol) -> DataFrame:
    """For each out-of-tolerance difference, the best counterpart that cancels it within ``tol``.

    ``keys`` maps logical names (``store``, ``department``, ``date``) to column names. Each rule is
    ``(label, spec)`` where ``spec`` says which keys must be equal, which must differ, and the allowed date
    offsets. Every rule runs as an equi-join on its equal keys plus an amount bucket, so no side is
    compared with all others: two differences cancel within ``tol`` only if their buckets
    ``floor(d / tol)`` are within one of each other after negation. Returns one row per matched
    difference with ``rule_rank``, the label and the counterpart's key columns.

    Where the counterpart must have another store (or department), the one with the smallest name is wanted. It is
    among the two smallest of those with the same date and the very same amount, so only these take part in the join.
    """
    name_store, name_dept, name_date = keys["store"], keys["department"], keys["date"]
    tol_dec = F.lit(tol).cast("decimal(22,2)")
    use_bucket = tol and float(tol) > 0

    base = diffs.select(name_store, name_dept, name_date, value)
    if use_bucket:
        base = base.withColumn("_bucket", F.floor(F.col(value) / tol_dec).cast("long"))
    else:
        base = base.withColumn("_bucket", F.col(value).cast("decimal(22,2)").cast("string"))

    results = []
    for rank, (label, spec) in enumerate(rules, start=1):
        left = base.select(*[F.col(c).alias(f"a_{c}") for c in (name_store, name_dept, name_date, value)],
                           F.col("_bucket").alias("a_bucket"))
        right = base.select(*[F.col(c).alias(f"b_{c}") for c in (name_store, name_dept, name_date, value)],
                            F.col("_bucket").alias("b_bucket"))
        for k in spec.get("differ", []):
            same = [f"b_{c}" for c in (name_store, name_dept, name_date, value) if c != keys[k]]
            right = top_n_per_group(right.filter(F.col(f"b_{keys[k]}").isNotNull()), same, [F.col(f"b_{keys[k]}")], 2, "_place").drop("_place")
        offsets = spec.get("date_offsets", [0])
        if offsets != [0]:
            left = left.withColumn("_off", F.explode(F.array(*[F.lit(o) for o in offsets])))
            left = left.withColumn("_join_date", F.date_add(F.col(f"a_{name_date}"), F.col("_off")))
        else:
            left = left.withColumn("_join_date", F.col(f"a_{name_date}"))
        # Cancelling amounts: |a + b| <= tol puts b's bucket within [-bucket(a) - 2, -bucket(a) + 1],
        # so the left side probes those four buckets.
        if use_bucket:
            left = left.withColumn("_probe", F.explode(F.array(
                *[(-F.col("a_bucket") + k).cast("long") for k in (-2, -1, 0, 1)])))
            bucket_cond = F.col("_probe") == F.col("b_bucket")
        else:
            left = left.withColumn("_probe", (-F.col(f"a_{value}")).cast("decimal(22,2)").cast("string"))
            bucket_cond = F.col("_probe") == F.col("b_bucket")
        cond = [bucket_cond, F.col("_join_date") == F.col(f"b_{name_date}")]
        for k in spec.get("equal", []):
            cond.append(F.col(f"a_{keys[k]}") == F.col(f"b_{keys[k]}"))
        for k in spec.get("differ", []):
            cond.append(F.col(f"a_{keys[k]}") != F.col(f"b_{keys[k]}"))
        cond.append(F.abs(F.col(f"a_{value}") + F.col(f"b_{value}")) <= tol_dec)
        if offsets != [0]:
            cond.append(F.col(f"b_{name_date}") != F.col(f"a_{name_date}"))
        pairs = left.join(right, cond, "inner").select(
            *[F.col(f"a_{c}") for c in (name_store, name_dept, name_date)],
            F.lit(rank).alias("rule_rank"), F.lit(label).alias("rule_label"),
            F.col(f"b_{name_date}").alias("cp_date"), F.col(f"b_{name_store}").alias("cp_store"),
            F.col(f"b_{name_dept}").alias("cp_department"))
        results.append(pairs)

    allpairs = results[0]
    for r in results[1:]:
        allpairs = allpairs.unionByName(r)
    group = [F.col(f"a_{c}") for c in (name_store, name_dept, name_date)]
    best = allpairs.groupBy(*group).agg(F.min(F.struct(
        "rule_rank", "cp_date", "cp_store", "cp_department", "rule_label")).alias("_best"))
    return best.select(
        F.col(f"a_{name_store}").alias(name_store), F.col(f"a_{name_dept}").alias(name_dept),
        F.col(f"a_{name_date}").alias(name_date),
        F.col("_best.rule_label").alias("offset_status"), F.col("_best.cp_date").alias("counterpart_date"),
        F.col("_best.cp_store").alias("counterpart_store"),
        F.col("_best.cp_department").alias("counterpart_department"))


def crosswalk(df: DataFrame, xref: DataFrame, left_key: Column, right_key: str, columns: Sequence[str],
              when: Column | None = None) -> DataFrame:
    """Left equi-join to a crosswalk on a normalised key, optionally only for rows meeting ``when``;
    unmapped rows keep NULL in ``columns``."""
    x = xref.select(F.col(right_key).alias("_xkey"), *columns)
    cond = left_key == F.col("_xkey")
    if when is not None:
        cond = cond & when
    return df.join(x, cond, "left").drop("_xkey")


def resolve_entity(df: DataFrame, xref: DataFrame, pairs: Sequence[tuple[str, str]], value: str,
                   out: str) -> DataFrame:
    """Look an entity up by several alternative identifiers; the first identifier that hits wins.
    ``pairs`` lists ``(column in df, column in xref)`` in priority order."""
    hits = []
    for i, (left, right) in enumerate(pairs):
        x = xref.select(F.col(right).alias(f"_rk{i}"), F.col(value).alias(f"_rv{i}"))
        df = df.join(x, F.col(left) == F.col(f"_rk{i}"), "left").drop(f"_rk{i}")
        hits.append(F.col(f"_rv{i}"))
    return df.withColumn(out, F.coalesce(*hits)).drop(*[f"_rv{i}" for i in range(len(pairs))])


def flag_membership(df: DataFrame, ref: DataFrame, left_key: str, right_key: str, exists_out: str,
                    within: tuple[str, str, str] | None = None, inside_out: str | None = None) -> DataFrame:
    """Semi/anti test kept as flags: does the key exist in ``ref``, and (with ``within`` = (date column of
    df, start column of ref, end column of ref)) is the date inside the entity's inclusive interval, a NULL
    end meaning open-ended? Rows are never dropped."""
    cols = [F.col(right_key).alias("_mkey")]
    if within:
        cols += [F.col(within[1]).alias("_mstart"), F.col(within[2]).alias("_mend")]
        r = ref.select(*cols)
    else:
        r = ref.select(*cols).distinct()
    out = df.join(r, F.col(left_key) == F.col("_mkey"), "left").withColumn(exists_out, F.col("_mkey").isNotNull())
    if within:
        d = F.col(within[0])
        inside = (d >= F.col("_mstart")) & (d <= F.coalesce(F.col("_mend"), F.lit(OPEN_END).cast("date")))
        out = out.withColumn(inside_out, F.when(F.col("_mkey").isNotNull(), F.coalesce(inside, F.lit(False))))
        out = out.drop("_mstart", "_mend")
    return out.drop("_mkey")


def match_with_tolerance(expected: DataFrame, actual: DataFrame, keys: Sequence[str], expected_col: str,
                         actual_col: str, tol=1, absent_as_zero: bool = False) -> DataFrame:
    """Full outer join of expected and actual amounts on ``keys`` (a NULL key never matches), with
    ``difference`` = actual - expected and a ``match_status``: ``unexpected_deposit``, ``missing``,
    ``matched`` (within ``tol`` inclusive), ``short`` or ``over``. With ``absent_as_zero`` an absent side
    counts as 0 and only the tolerance statuses apply. Every actual row keeps its own output row."""
    e = expected.select(*[F.col(k).alias(f"_e_{k}") for k in keys],
                        *[c for c in expected.columns if c not in keys])
    a = actual.select(*[F.col(k).alias(f"_a_{k}") for k in keys], *[c for c in actual.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(f"_e_{k}") == F.col(f"_a_{k}")
        cond = c if cond is None else cond & c
    j = e.join(a, cond, "full")
    j = j.select(*[F.coalesce(f"_e_{k}", f"_a_{k}").alias(k) for k in keys],
                 *[c for c in j.columns if not c.startswith("_e_") and not c.startswith("_a_")])
    if absent_as_zero:
        diff = F.coalesce(F.col(actual_col), F.lit(0)) - F.coalesce(F.col(expected_col), F.lit(0))
        j = j.withColumn("difference", diff.cast("decimal(22,2)"))
        return j.withColumn("match_status", tolerance_status("difference", tol))
    j = j.withColumn("difference", (F.col(actual_col) - F.col(expected_col)).cast("decimal(22,2)"))
    return j.withColumn("match_status", tolerance_status(
        "difference", tol, missing_expected=F.col(expected_col).isNull(), missing_actual=F.col(actual_col).isNull()))
