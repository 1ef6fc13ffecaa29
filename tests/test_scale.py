"""Operators do the work of a large table in few rows, with the same result as the plain way; jobs leave no temporary tables.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators.match import count_nearby, offset_candidates
from tidemark.operators.metrics import with_all_member
from tidemark.plans import attendance, diagnoses, reconciliation
from tidemark.session import scratch_dir
from tidemark.sources import warehouse

D = dt.date
_random = random.Random(4)
KEYS = {"store": "store_id", "department": "department", "date": "business_date"}
RULES = [("timing", {"equal": ["store", "department"], "date_offsets": [-1, 1]}),
         ("wrong_store", {"equal": ["department"], "differ": ["store"]}),
         ("wrong_department", {"equal": ["store"], "differ": ["department"]})]


def _plain_offsets(rows: list[tuple]) -> dict:
    found = {}
    for store, dept, day, amount in rows:
        options = []
        for s, d, other, b in rows:
            if None in (store, s) or abs(amount + b) > 1:
                continue
            rank = (1 if s == store and d == dept and abs((other - day).days) == 1 else
                    2 if s != store and d == dept and other == day else 3 if s == store and d != dept and other == day else None)
            if rank:
                options.append((rank, other, s, d))
        if options:
            found[store, dept, day] = min(options)
    return found


def test_offsets_equal_those_of_all_pairs(spark):
    rows = {(_random.choice(["S1", "S2", "S3", "S4", "S5", None]), _random.choice("AB"), D(2026, 1, _random.randint(1, 4))):
            Decimal(_random.choice([100, -100, 99, -101, 40, -40, -42])) for _ in range(60)}
    rows = [(*k, v) for k, v in rows.items()]
    table = spark.createDataFrame(rows, "store_id string, department string, business_date date, difference decimal(22,2)")
    found = offset_candidates(table, KEYS, RULES, "difference", 1).collect()
    labels = {label: i for i, (label, _) in enumerate(RULES, 1)}
    assert {(r.store_id, r.department, r.business_date): (labels[r.offset_status], r.counterpart_date, r.counterpart_store, r.counterpart_department)
            for r in found} == _plain_offsets(rows)


def _joined_rows(df) -> int:
    """Rows that the joins of a plan put out."""
    df.collect()
    waiting, most = [df._jdf.queryExecution().executedPlan()], 0
    while waiting:
        node = waiting.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            waiting.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            waiting.append(node.plan())
        if "Join" in node.nodeName():
            most = max(most, node.metrics().apply("numOutputRows").value())
        children = node.children()
        waiting.extend(children.apply(i) for i in range(children.size()))
    return most


def test_many_stores_with_opposite_gaps_make_few_pairs(spark):
    rows = [(f"S{i:04d}", "A", D(2026, 1, 1), Decimal(100 if i % 2 else -100)) for i in range(1000)]
    table = spark.createDataFrame(rows, "store_id string, department string, business_date date, difference decimal(22,2)")
    found = offset_candidates(table, KEYS, RULES, "difference", 1)
    assert {(r.store_id, r.counterpart_store) for r in found.collect()} == {(s, "S0000" if a > 0 else "S0001") for s, _, _, a in rows}
    assert 1000 <= _joined_rows(found) <= 2000


def test_nearby_counts_equal_plain_ones(spark):
    rows = [(_random.choice(["a", "b", None]), _random.choice([None, *(D(2026, 1, 1) + dt.timedelta(days=i) for i in range(40))]), _random.random() < 0.4)
            for _ in range(300)]
    got = count_nearby(spark.createDataFrame(rows, "k string, day date, hit boolean"), ["k"], "day", F.col("hit"), 7).collect()
    near = lambda k, day: sum(1 for a, b, hit in rows if a == k and hit and day and b and abs((b - day).days) <= 7)
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((*r, near(*r[:2]))) for r in rows)


def test_all_member_reads_the_rows_once(spark, capsys):
    rows = [(_random.choice("xyz"), _random.choice([1, 2, None])) for _ in range(100)]
    totals = with_all_member(spark.createDataFrame(rows, "who string, week int"), ["who", "week"], "who", {"n": F.count(F.lit(1))})
    expected = {(w, k): sum(r == (w, k) for r in rows) for w, k in rows} | {("ALL", k): sum(r[1] == k for r in rows) for _, k in rows}
    assert {(r.who, r.week): r.n for r in totals.collect()} == expected
    totals.explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and plan.index("Generate") < plan.rindex("HashAggregate")


def test_monthly_counts_do_not_copy_rows(spark, small_dir, capsys):
    attendance.school_monthly_attendance(spark, small_dir).explain()
    assert "Expand" not in capsys.readouterr().out


def _temporary(spark) -> set[str]:
    folder = f"{scratch_dir(spark)}/materialized".removeprefix("file:")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


@pytest.mark.parametrize("suite, fact", [(attendance.attendance_checks, "attendance_daily"), (diagnoses.diagnosis_checks, "encounters"),
                                         (reconciliation.reconciliation_checks, "pos_lines")])
def test_suites_work_each_fact_out_once(spark, small_dir, monkeypatch, suite, fact):
    files, write = [], warehouse.materialize
    monkeypatch.setattr(warehouse, "materialize", lambda df: (files.append(df.inputFiles()), write(df))[1])
    before = _temporary(spark)
    assert {r.violations for r in suite(spark, small_dir).collect()} >= {0} and _temporary(spark) == before
    # The register lines go into daily totals before the suite's own tables are written.
    assert sum(any(fact in f for f in names) for names in files) == (fact != "pos_lines")


def test_builds_leave_two_runs_and_nothing_else(spark, small_dir, tmp_path):
    before = _temporary(spark)
    runs = []
    for _ in range(4):
        attendance.attendance_build(spark, small_dir, root=str(tmp_path))
        runs.append(os.path.basename(warehouse.current_run(spark, "attendance", str(tmp_path))))
    assert len(set(runs)) == 4 and set(os.listdir(tmp_path / "attendance" / "runs")) == set(runs[-2:])
    assert _temporary(spark) == before


def test_runs_of_others_are_never_removed(spark, tmp_path):
    other = tmp_path / "p" / "runs" / "made-elsewhere"
    other.mkdir(parents=True)
    own = warehouse.new_run(spark, "p", str(tmp_path))
    os.makedirs(own)
    warehouse.remove_old_runs(spark, "p", [], str(tmp_path))
    assert other.exists() and not os.path.exists(own)
