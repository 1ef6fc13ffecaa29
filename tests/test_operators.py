"""Hand-built cases for the operators and rules, covering every status and both sides of each threshold.
All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions.dates import epiweek_sunday, season_start_year
from tidemark.operators.cleanse import infer_year, repair_codes, sequence_rows
from tidemark.operators.match import effective_periods
from tidemark.plans import attendance, diagnoses, reconciliation

D = dt.date


def test_repair_codes(spark):
    df = spark.createDataFrame([("j111",), (" J11.1 ",), ("I10",), ("ICD10",), ("  ",), (None,)], "c string")
    out = df.select(repair_codes("c").alias("code"),
                    (~repair_codes("c").eqNullSafe(F.trim("c"))).alias("fixed")).collect()
    assert [(r.code, r.fixed) for r in out] == [
        ("J11.1", True), ("J11.1", False), ("I10", False), ("ICD.10", True), (None, True), (None, False)]


def test_epiweeks_and_seasons(spark):
    df = spark.createDataFrame([(202440,), (202553,), (202601,)], "e int")
    assert [r[0] for r in df.select(epiweek_sunday("e")).collect()] == [D(2024, 9, 29), D(2025, 12, 28), D(2026, 1, 4)]
    weeks = spark.createDataFrame([(D(2024, 9, 29),), (D(2026, 9, 27),)], "w date")
    assert [r[0] for r in weeks.select(season_start_year("w")).collect()] == [2024, 2025]


def test_infer_year(spark):
    df = spark.createDataFrame([("1231", D(2027, 1, 4)), ("0103", D(2027, 1, 4)), ("0229", D(2027, 3, 1))],
                               "m string, p date")
    assert [r[0] for r in df.select(infer_year("m", "p")).collect()] == [D(2026, 12, 31), D(2027, 1, 3), None]


def test_effective_periods(spark):
    df = spark.createDataFrame([("1", D(2026, 1, 1)), ("1", D(2026, 5, 10))], "sku string, effective_from date")
    out = effective_periods(df, ["sku"], "effective_from").orderBy("effective_from").collect()
    assert [r.effective_to for r in out] == [D(2026, 5, 9), D(9999, 12, 31)]


def test_sequence_rows_matches_global_order(spark):
    rows = [(f"2026-01-{d:02d}", f"desc {k % 7}", str(k % 3)) for d in range(1, 29) for k in range(40)]
    df = spark.createDataFrame(rows, "a string, b string, c string").repartition(7)
    got = sequence_rows(df, ["a", "b", "c"], "id").orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b, r.c) for r in got] == sorted(rows)


def _attendance_inputs(spark, rows):
    schools = spark.createDataFrame([("SC1", "One", "High", "North", "true")],
                                    "school_code string, school_name string, school_level string, cluster string, "
                                    "title_i string")
    students = spark.createDataFrame([(1, "SC1", "9", "2025-08-01", "2025-08-20")],
                                     "student_id bigint, school_code string, grade_level string, "
                                     "enrollment_date string, withdrawal_date string")
    days = [D(2025, 8, 18) + dt.timedelta(days=i) for i in range(4)]
    calendar = spark.createDataFrame([(d.isoformat(), "2025-2026", "Q1", "True", "x") for d in days],
                                     "calendar_date string, school_year string, term string, is_school_day string, "
                                     "day_of_week string")
    raw = spark.createDataFrame(rows, "student_id bigint, school_code string, attendance_date string, "
                                      "attendance_status string, absence_type string, source_system string, "
                                      "extract_ts string")
    return (attendance.stage_schools(schools), attendance.stage_students(students),
            attendance.stage_calendar(calendar), raw)


def test_attendance_labels(spark):
    rows = [(1, "SC1", "2025-08-18", "X", None, "SIS", "2025-08-19T02:00:00"),
            (1, "SC1", "2025-08-18", "X", None, "SIS", "2025-08-19T02:00:00"),
            (1, "SC1", "2025-08-19", None, None, "SIS", "2025-08-20T02:00:00"),
            (1, "sc1 ", "2025-08-20", "A", "Unexcused", "SIS", "2025-08-21T02:00:00"),
            (1, "SC1", "2025-08-21", "P", "", "SIS", "2025-08-22T02:00:00"),
            (2, "SC1", "2025-08-21", "P", "", "SIS", "2025-08-22T02:00:00"),
            (1, "SC1", "2025-08-23", "P", "", "SIS", "2025-08-24T02:00:00")]
    schools, students, calendar, raw = _attendance_inputs(spark, rows)
    lab = attendance.label_attendance(raw, calendar, students).orderBy("attendance_date", "student_id").collect()
    assert sorted(r.dq_status for r in lab if r.attendance_date == D(2025, 8, 18)) == ["duplicate", "invalid_status"]
    by_date = {(r.student_id, r.attendance_date): r.dq_status for r in lab if r.attendance_date != D(2025, 8, 18)}
    assert by_date == {(1, D(2025, 8, 19)): "valid", (1, D(2025, 8, 20)): "valid",
                       (1, D(2025, 8, 21)): "outside_enrollment", (2, D(2025, 8, 21)): "unknown_student",
                       (1, D(2025, 8, 23)): "non_school_day"}


def _summary_for(spark, absences, days=20):
    schools = spark.createDataFrame([("SC1", "One", "High", "North", True)],
                                    "school_code string, school_name string, school_level string, cluster string, "
                                    "is_title_i boolean")
    students = spark.createDataFrame([(1, "SC1", "9", 9, D(2025, 8, 1), None)],
                                     "student_id bigint, school_code string, grade_level string, grade_order int, "
                                     "enrollment_date date, withdrawal_date date")
    fct = spark.createDataFrame([(1, "SC1", 0 if i < absences else 1, 1 if i < absences else 0, 0, 0)
                                 for i in range(days)],
                                "student_id bigint, school_code string, is_present int, is_absent int, is_tardy int, "
                                "is_unexcused_absence int")
    dim = attendance.build_dim_school(schools, students)
    return attendance.build_student_summary(fct, students, dim).collect()[0]


def test_absence_tiers(spark):
    tiers = [_summary_for(spark, a).absence_tier for a in (0, 1, 2, 4)]
    assert tiers == ["Satisfactory (<5%)", "At risk (5-10%)", "Chronic (10-20%)", "Severe (20%+)"]
    short = _summary_for(spark, 19, days=19)
    assert short.absence_tier == "Insufficient days" and short.is_chronically_absent is False


def test_flu_baseline(spark):
    rows = []
    for i, flu in enumerate((0, 2)):
        wk = D(2025, 6, 1) + dt.timedelta(days=7 * i)
        rows += [("F1", wk, j < flu) for j in range(100)]
    rows += [("F2", D(2025, 6, 1), False)] * 10
    fct = spark.createDataFrame(rows, "facility_id string, week_start date, is_influenza boolean")
    out = {r.facility_id: r.baseline_share for r in diagnoses.build_week_flu(fct).collect()}
    assert out["F1"] == Decimal("0.0383") and out["F2"] == Decimal("0.0100")


def _daily(spark, rows):
    return spark.createDataFrame([(s, d, "Retail", Decimal(v)) for s, d, v in rows],
                                 "store_id string, business_date date, department string, net_sales decimal(22,2)")


def _journal(spark, rows):
    return spark.createDataFrame([(s, d, "Retail", True, Decimal(v)) for s, d, v in rows],
                                 "store_id string, posting_date date, department string, is_revenue boolean, "
                                 "net_credit decimal(13,2)")


def test_timing_pairs(spark):
    daily = _daily(spark, [("S1", D(2026, 1, 5), "1000.00"), ("S1", D(2026, 1, 6), "1000.00"),
                           ("S1", D(2026, 1, 12), "1000.00"), ("S1", D(2026, 1, 13), "1000.00")])
    gl = _journal(spark, [("S1", D(2026, 1, 5), "800.00"), ("S1", D(2026, 1, 6), "1200.50"),
                          ("S1", D(2026, 1, 12), "800.00"), ("S1", D(2026, 1, 13), "1201.01")])
    out = {r.business_date: (r.match_status, r.is_exception)
           for r in reconciliation.build_sales_vs_ledger(daily, gl).collect()}
    assert out[D(2026, 1, 5)] == ("timing", True) and out[D(2026, 1, 6)] == ("timing", False)
    assert out[D(2026, 1, 12)] == ("unexplained", True) and out[D(2026, 1, 13)] == ("unexplained", True)


def _pos_daily(spark, rows):
    return spark.createDataFrame([(s, d, Decimal(c) if c else None, Decimal(k) if k else None) for s, d, c, k in rows],
                                 "store_id string, business_date date, card_net decimal(22,2), cash_net decimal(22,2)")


def _bank(spark, rows):
    return spark.createDataFrame([(i, p, post, Decimal(a), s, b) for i, (p, post, a, s, b) in enumerate(rows, 1)],
                                 "bank_line_id bigint, processor string, post_date date, amount decimal(12,2), "
                                 "store_id string, batch_date date")


def test_card_statuses(spark):
    stores = spark.createDataFrame([("S1", Decimal("0"))], "store_id string, sales_tax_rate decimal(9,6)")
    days = [D(2026, 1, 1) + dt.timedelta(days=i) for i in (0, 7, 14, 21, 22)]
    pos = _pos_daily(spark, [("S1", d, "1000.00", None) for d in days])
    bank = _bank(spark, [("PEACHPAY", days[0] + dt.timedelta(days=2), "976.50", "S1", days[0]),
                         ("PEACHPAY", days[1] + dt.timedelta(days=2), "976.50", "S1", days[1]),
                         ("PEACHPAY", days[2] + dt.timedelta(days=2), "976.50", "S1", days[2]),
                         ("PEACHPAY", days[3] + dt.timedelta(days=6), "980.50", "S1", days[3]),
                         ("PEACHPAY", days[4] + dt.timedelta(days=7), "980.50", "S1", days[4])])
    out = {r.batch_date: r.match_status for r in reconciliation.build_card_vs_bank(
        pos, bank, stores, reconciliation.processors_table(spark)).collect()}
    assert [out[d] for d in days] == ["short", "fee_above_contract", "short", "matched", "late"]


def test_cash_statuses(spark):
    stores = spark.createDataFrame([("S1", Decimal("0"))], "store_id string, sales_tax_rate decimal(9,6)")
    days = [D(2026, 2, 2) + dt.timedelta(days=i) for i in range(5)]
    pos = _pos_daily(spark, [("S1", d, None, "100.00") for d in days[:4]])
    bank = _bank(spark, [("ARMORED", d, a, "S1", d) for d, a in zip(days, ("99.00", "98.99", "101.01"))]
                 + [("ARMORED", days[4], "50.00", "S1", days[4])])
    out = {r.business_date: r.match_status for r in reconciliation.build_cash_vs_bank(pos, bank, stores).collect()}
    assert [out[d] for d in days] == ["matched", "short", "over", "missing", "unexpected_deposit"]


def test_severity(spark):
    df = spark.createDataFrame([(Decimal("99.99"), "short", False), (Decimal("100.00"), "short", False),
                                (Decimal("500.00"), "short", False), (Decimal("5.00"), "missing", False),
                                (Decimal("900.00"), "timing", True)], "amount decimal(22,2), s string, t boolean")
    got = [r[0] for r in df.select(reconciliation._severity(F.col("amount"), F.col("s"), F.col("t"))).collect()]
    assert got == ["Low", "Medium", "High", "High", "Low"]


def test_reject_rate_boundary(spark):
    def quality(pct):
        return spark.createDataFrame([("valid", Decimal("98.000")), ("duplicate", Decimal(pct))],
                                     "dq_status string, pct_of_rows decimal(6,3)")
    assert attendance.reject_rate(quality("2.000")).count() == 0
    assert attendance.reject_rate(quality("2.001")).count() == 1


def test_top10_prior_month_gap(spark):
    rows = [("F1", D(2026, 1, 1), "A")] * 3 + [("F1", D(2026, 3, 1), "A")] * 2
    fct = spark.createDataFrame(rows, "facility_id string, month_start date, icd10_code string")
    out = {(r.facility_id, r.month_start): r for r in diagnoses.build_top10(fct).collect()}
    march = out[("F1", D(2026, 3, 1))]
    assert march.prior_month_encounters is None and march.pct_change_vs_prior is None
    assert out[("ALL", D(2026, 3, 1))].share_of_visits == Decimal("1.0000")


def test_plans_stay_in_the_jvm(spark, small_dir, capsys):
    for df in (attendance.stg_attendance(spark, small_dir), diagnoses.stg_encounters(spark, small_dir),
               reconciliation.recon_sales_vs_ledger(spark, small_dir)):
        df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_null_status_can_be_rejected(spark):
    rows = [(1, "SC1", "2025-08-19", None, None, "SIS", "2025-08-20T02:00:00")]
    schools, students, calendar, raw = _attendance_inputs(spark, rows)
    kept = attendance.label_attendance(raw, calendar, students).collect()[0]
    rejected = attendance.label_attendance(raw, calendar, students, reject_null_status=True).collect()[0]
    assert (kept.dq_status, rejected.dq_status) == ("valid", "invalid_status")


def test_flag_duplicates_hot_copy_group(spark):
    from tidemark.operators.cleanse import flag_duplicates
    rows = [("hot", None, f"2026-01-{1 + i % 28:02d}") for i in range(3000)]
    rows += [("hot", None, None), ("cold", "x", "2026-02-01"), ("cold", "x", "2026-01-15"), (None, None, "2026-03-01")]
    df = spark.createDataFrame(rows, "k string, j string, ts string").repartition(8)
    out = flag_duplicates(df, ["k", "j"], ["ts"]).collect()
    survivors = [(r.k, r.j, r.ts) for r in out if not r.is_copy]
    assert sorted(survivors, key=str) == sorted([("hot", None, "2026-01-01"), ("cold", "x", "2026-01-15"),
                                                 (None, None, "2026-03-01")], key=str)
    assert len(out) == len(rows)
