"""Queries without reference SQL, checked against plain-Python versions computed from their (collected,
small) inputs, or by exact round trips."""

from __future__ import annotations

import csv
import glob
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from tidemark.plans import attendance, diagnoses, reports
from tidemark.plans.reconciliation import CHECKS, ReconciliationModels
from tidemark.sources.exports import dictionary_encode

SEV = {"High": 1, "Medium": 2, "Low": 3}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def marts(request, spark):
    tables = request.getfixturevalue(request.param)
    m = ReconciliationModels(spark, tables)
    return {"tables": tables, "scorecard": m.scorecard.collect(), "summary": m.check_summary.collect(),
            "ledger": m.ledger.collect(), "stores": [r.store_id for r in m.stores.collect()]}


def _weeks(marts):
    return sorted({r.week_start for r in marts["scorecard"]})


def test_open_amount_trend(spark, marts):
    got = {r.week_start: (r.open_amount, r.open_exceptions, r.event_label)
           for r in reports.open_amount_trend(spark, marts["tables"], events={_weeks(marts)[0]: "launch"}).collect()}
    exp = {}
    for w in _weeks(marts):
        rows = [s for s in marts["summary"] if s.week_start == w]
        exp[w] = (sum((s.open_amount for s in rows), Decimal("0.00")), sum(s.open_exceptions for s in rows),
                  "launch" if w == _weeks(marts)[0] else None)
    assert got == exp


def test_weekly_kpis(spark, marts):
    got = {r.week_start: r for r in reports.weekly_kpis(spark, marts["tables"]).collect()}
    prior = None
    for w in _weeks(marts):
        sc = [r for r in marts["scorecard"] if r.week_start == w]
        cs = [r for r in marts["summary"] if r.week_start == w]
        sales = sum(r.net_sales for r in sc)
        cost = sum(r.cost for r in sc)
        margin = 0.0 if sales == 0 else float(sales - cost) / float(sales)
        items = sum(r.items_checked for r in cs)
        open_amount = sum((r.open_amount for r in cs), Decimal("0"))
        g = got[w]
        assert g.sales == sales and g.cost == cost and g.items == items and g.open_amount == open_amount
        assert g.margin_pct == pytest.approx(margin)
        if prior is None or prior[0] == 0:
            assert g.sales_change is None
        else:
            assert g.sales_change == pytest.approx(float(sales - prior[0]) / abs(float(prior[0])))
            assert g.margin_change_pts == pytest.approx((margin - prior[1]) * 100)
        prior = (sales, margin)


def test_check_status(spark, marts):
    got = {(r.week_start, r.check_name): r for r in reports.check_status(spark, marts["tables"]).collect()}
    assert len(got) == len(_weeks(marts)) * len(CHECKS)
    for (w, c), r in got.items():
        s = [x for x in marts["summary"] if x.week_start == w and x.check_name == c]
        opened = s[0].open_exceptions if s else 0
        high = any(x.week_start == w and x.check_name == c and not x.is_timing and x.severity == "High"
                   for x in marts["ledger"])
        assert r.open_exceptions == opened
        assert r.status == ("Clean" if opened == 0 else "Action needed" if high else "Review")


def test_exception_worklist(spark, marts):
    got = reports.exception_worklist(spark, marts["tables"]).collect()
    assert len(got) == len(marts["ledger"])
    groups = defaultdict(list)
    for r in marts["ledger"]:
        if not r.is_timing:
            groups[(r.week_start, r.check_name)].append(r)
    for key, rows in groups.items():
        rows.sort(key=lambda r: (SEV[r.severity], -r.amount, r.exception_id is None, r.exception_id or ""))
        ranked = sorted([g for g in got if g.section == "open" and (g.week_start, g.check_name) == key],
                        key=lambda g: g.item_rank)
        assert [g.item_rank for g in ranked] == list(range(1, len(rows) + 1))
        assert [(g.severity, g.amount) for g in ranked] == [(r.severity, r.amount) for r in rows]
        assert ranked[0].group_total == sum(r.amount for r in rows)
        assert ranked[0].low_subtotal == sum((r.amount for r in rows if r.severity == "Low"), Decimal("0"))


def test_weekly_digest(spark, marts):
    got = {r.week_start: r for r in reports.weekly_digest(spark, marts["tables"]).collect()}
    for w in _weeks(marts):
        rows = [r for r in marts["ledger"] if r.week_start == w]
        opened = [r for r in rows if not r.is_timing]
        totals = defaultdict(Decimal)
        for r in opened:
            totals[r.check_name] += r.amount
        top = min(totals.items(), key=lambda kv: (-kv[1], kv[0])) if totals else (None, None)
        g = got[w]
        assert (g.open_count, g.high_count, g.timing_count) == (
            len(opened), sum(r.severity == "High" for r in opened), len(rows) - len(opened))
        assert (g.top_check, g.top_check_amount) == top


def test_store_scorecard_totals(spark, marts):
    got = reports.store_scorecard(spark, marts["tables"]).collect()
    store_rows = [r for r in got if r.level == "store"]
    assert len(store_rows) == len(_weeks(marts)) * len(marts["stores"])
    for r in store_rows:
        depts = [s for s in marts["scorecard"] if s.week_start == r.week_start and s.store_id == r.store_id]
        assert r.net_sales == sum((s.net_sales for s in depts), Decimal("0.00"))
        opened = [x for x in marts["ledger"]
                  if x.week_start == r.week_start and x.store_id == r.store_id and not x.is_timing]
        assert r.open_exceptions == len(opened)
        assert r.bank_items == sum(x.department not in ("Retail", "Café", "Auto Center") for x in opened)


def test_weekly_exception_files(spark, marts):
    out = tempfile.mkdtemp(prefix="tidemark-export-")
    ranked = reports.weekly_exception_export(spark, marts["tables"], out_dir=out).collect()
    files = sorted(glob.glob(os.path.join(out, "week_start=*", "*.csv")))
    assert len(files) == len({r.week_start for r in ranked})
    for f in files:
        week = f.split("week_start=")[1].split(os.sep)[0]
        with open(f, newline="", encoding="utf-8") as fh:
            rows = list(csv.DictReader(fh))
        exp = sorted([r for r in ranked if str(r.week_start) == week], key=lambda r: r.export_rank)
        assert list(rows[0].keys()) == reports.EXPORT_COLUMNS
        assert [row["amount"] for row in rows] == [f"{r.amount:.2f}" for r in exp]
        assert [row["is_timing"] for row in rows] == [str(r.is_timing).lower() for r in exp]


def test_explore_diagnoses(spark, small_dir):
    fct = diagnoses.fct_encounter(spark, small_dir).collect()
    month = max(r.month_start for r in fct)
    prev = max(r.month_start for r in fct if r.month_start < month)
    fac = sorted({r.facility_id for r in fct})[0]
    got = diagnoses.explore_diagnoses(spark, small_dir, facility=fac, month=month, compare="ALL").collect()
    cur, pri, allc = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in fct:
        if r.month_start == month:
            allc[r.icd10_code] += 1
            if r.facility_id == fac:
                cur[r.icd10_code] += 1
        if r.month_start == prev and r.facility_id == fac:
            pri[r.icd10_code] += 1
    exp = sorted(cur.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(g.icd10_code, g.encounters) for g in sorted(got, key=lambda g: g.dx_rank)] == exp
    for g in got:
        assert g.prior_encounters == (pri[g.icd10_code] or None)
        assert g.compare_encounters == allc[g.icd10_code]


def test_explorer_encoding_round_trip(spark, small_dir):
    m = diagnoses.DiagnosisModels(spark, small_dir)
    dicts = diagnoses.build_dictionaries(m.facilities, m.codes, m.fct)
    lookup = defaultdict(dict)
    for r in dicts.collect():
        lookup[r.dimension][r.position] = r.value
    decoded = sorted((lookup["facility"][r.f], lookup["code"][r.c], lookup["month"][r.m], lookup["age_group"][r.a], r.n)
                     for r in dictionary_encode(m.month_dx, dicts).collect())
    original = sorted((r.facility_id, r.icd10_code, str(r.month_start), r.age_group, r.encounters)
                      for r in m.month_dx.collect())
    assert decoded == original


def test_approx_students_within_bound(spark, odd_dir):
    fct = attendance.fct_attendance_daily(spark, odd_dir).collect()
    exact = defaultdict(set)
    for r in fct:
        exact[(r.school_code, r.month_start)].add(r.student_id)
    got = attendance.approx_students_per_school_month(spark, odd_dir).collect()
    assert {(r.school_code, r.month_start) for r in got} == set(exact)
    for r in got:
        n = len(exact[(r.school_code, r.month_start)])
        assert abs(r.approx_students - n) <= 0.05 * n and 1 <= r.approx_students <= r.student_days


def test_check_suites_report_every_test(spark, small_dir):
    for fn, n in ((attendance.attendance_checks, 14), (diagnoses.diagnosis_checks, 16)):
        rows = fn(spark, small_dir).collect()
        assert len(rows) == n and len({r.check_name for r in rows}) == n
        assert all(r.violations >= 0 for r in rows)


def test_absence_streaks(spark, odd_dir):
    fct = attendance.fct_attendance_daily(spark, odd_dir).collect()
    per_day = defaultdict(int)
    for r in fct:
        if r.is_absent is not None:
            key = (r.student_id, r.attendance_date)
            per_day[key] = max(per_day.get(key, 0), r.is_absent)
    days = defaultdict(list)
    for (sid, d), a in per_day.items():
        days[sid].append((d, a))
    exp = set()
    for sid, rows in days.items():
        rows.sort()
        run = []
        for d, a in rows + [(None, 0)]:
            if a == 1:
                run.append(d)
            else:
                if len(run) >= 3:
                    exp.add((sid, run[0], run[-1], len(run)))
                run = []
    got = {(r.student_id, r.streak_start, r.streak_end, r.streak_days)
           for r in attendance.absence_streaks(spark, odd_dir).collect()}
    assert got == exp and exp


def test_settlement_lag(spark, marts):
    card = ReconciliationModels(spark, marts["tables"]).card_vs_bank.collect()
    exp = defaultdict(list)
    for r in card:
        if r.deposit_amount is not None and r.batch_date is not None:
            exp[(r.processor, r.store_id, r.week_start)].append(r.days_to_deposit)
    got = {(r.processor, r.store_id, r.week_start): r for r in reports.settlement_lag(spark, marts["tables"]).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k].deposits == len(v) and got[k].max_days_to_deposit == max(v)
        assert got[k].mean_days_to_deposit == pytest.approx(sum(v) / len(v))
        assert got[k].deposits_after_threshold == sum(d > 6 for d in v)
