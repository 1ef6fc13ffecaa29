"""Plan checks: every query plans without Python UDFs, Cartesian products or nested-loop joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidemark.plans import attendance, diagnoses, reconciliation, reports

QUERIES = [
    attendance.stg_attendance, attendance.student_attendance_summary, attendance.school_monthly_attendance,
    attendance.attendance_headline, attendance.chronic_by_school, attendance.tiers_by_grade,
    attendance.attendance_by_weekday, attendance.attendance_quality_totals, attendance.attendance_checks,
    attendance.absence_streaks, diagnoses.stg_encounters, diagnoses.facility_month_top10,
    diagnoses.facility_week_flu, diagnoses.flu_vs_surveillance, diagnoses.explorer_dictionaries,
    diagnoses.diagnosis_checks, diagnoses.approx_top_codes, reconciliation.stg_bank_transactions,
    reconciliation.recon_sales_vs_ledger, reconciliation.recon_card_vs_bank, reconciliation.recon_cash_vs_bank,
    reconciliation.sales_control_totals, reconciliation.exception_ledger, reconciliation.check_summary,
    reconciliation.weekly_scorecard, reports.weekly_kpis, reports.check_status, reports.store_scorecard,
    reports.exception_worklist, reports.settlement_lag,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_shape(spark, small_dir, query):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        query(spark, small_dir).explain(mode="formatted")
    plan = buf.getvalue()
    assert not [k for k in FORBIDDEN if k in plan]
