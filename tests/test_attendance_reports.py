"""Attendance staging, marts and dashboard queries against plain Python over the raw tables and the fact table."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from tidemark.plans import attendance

TRUE = ("true", "t", "1")


def _flag(text):
    return None if text is None else text.strip(" ").lower() in TRUE


def _date(text):
    return dt.date.fromisoformat(text.strip(" ")) if text and text.strip(" ") else None


def _sum(values):
    """Sum in which None adds nothing; None when there is nothing else."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _rest(part, whole):
    return None if part is None or not whole else 1.0 - part / whole


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data(request, spark):
    folder = request.getfixturevalue(request.param)
    raw = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    schools = {r.school_code.strip(" ").upper(): (r.school_name.strip(" "), r.school_level and r.school_level.strip(" "), r.cluster and r.cluster.strip(" "),
                                                  _flag(r.title_i)) for r in raw("schools")}
    students = {int(r.student_id): r for r in raw("students")}
    level = min(s[1] for s in schools.values() if s[1])
    return SimpleNamespace(folder=folder, raw=raw, schools=schools, students=students, level=level,
                           fct=attendance.fct_attendance_daily(spark, folder).collect())


def _chosen(data, level):
    """Schools that a filter on the level keeps; those without a level or cluster never match."""
    return {code: s for code, s in data.schools.items() if s[1] and s[2] is not None and level in ("%", s[1])}


def test_staged_tables(spark, data):
    assert {r.school_code: tuple(r[1:]) for r in attendance.stg_schools(spark, data.folder).collect()} == data.schools
    students = {r.student_id: tuple(r[1:]) for r in attendance.stg_students(spark, data.folder).collect()}
    assert students == {k: (r.school_code.strip(" ").upper(), g := r.grade_level.strip(" "), 0 if g == "K" else int(g), _date(r.enrollment_date),
                            _date(r.withdrawal_date)) for k, r in data.students.items()}
    calendar = Counter(map(tuple, attendance.stg_calendar(spark, data.folder).collect()))
    assert calendar == Counter((d := _date(r.calendar_date), r.school_year, r.term, _flag(r.is_school_day), r.day_of_week, d.replace(day=1))
                               for r in data.raw("school_calendar"))


def test_dim_school(spark, data):
    roster = Counter(r.school_code.strip(" ").upper() for r in data.students.values())
    got = {r.school_code: tuple(r[1:]) for r in attendance.dim_school(spark, data.folder).collect()}
    assert got == {code: (*s, roster[code]) for code, s in data.schools.items()}


def test_school_days(spark, data):
    days = defaultdict(list)
    for r in data.fct:
        days[r.school_code, r.attendance_date, r.month_start, r.term].append((r.is_absent, r.is_unexcused_absence, r.is_tardy))
    got = {tuple(r[:4]): tuple(r[4:]) for r in attendance.school_daily_attendance(spark, data.folder).collect()}
    assert got == {k: (len(v), *map(_sum, zip(*v))) for k, v in days.items()} and got


def _per_student(data) -> dict:
    """Days, days present or tardy, and days absent of each student on the roster of a known school."""
    days = {k: [0, 0, 0] for k, r in data.students.items() if r.school_code.strip(" ").upper() in data.schools}
    for r in data.fct:
        if r.student_id in days:
            for i, n in enumerate((1, (r.is_present or 0) + (r.is_tardy or 0), r.is_absent or 0)):
                days[r.student_id][i] += n
    return days


@pytest.mark.parametrize("filtered", [False, True])
def test_dashboard(spark, data, filtered):
    level = data.level if filtered else "%"
    schools, days = _chosen(data, level), _per_student(data)
    ask = lambda query: query(spark, data.folder, level=level).collect()
    rows = [r for r in data.fct if r.school_code in schools]
    home = {k: data.students[k].school_code.strip(" ").upper() for k in days}
    counted = {k: d for k, d in days.items() if d[0] >= 20 and home[k] in schools}
    chronic = {k for k, (n, _, absent) in counted.items() if absent * 10 >= n}

    absences, unexcused = _sum(r.is_absent for r in rows), _sum(r.is_unexcused_absence for r in rows)
    assert [tuple(r) for r in ask(attendance.attendance_headline)] == [(
        len(rows) or None, absences, _rest(absences, len(rows)), unexcused / absences if absences else None,
        len(counted), len(chronic), len(chronic) / len(counted) if counted else None)]

    for query, key in ((attendance.attendance_by_level, lambda r: (r.month_start, schools[r.school_code][1])),
                       (attendance.attendance_by_weekday, lambda r: (f"{r.attendance_date:%A}", r.attendance_date.isoweekday() % 7)),
                       (attendance.attendance_slice_daily, lambda r: (r.attendance_date,))):
        groups = defaultdict(list)
        for r in rows:
            groups[key(r)].append(r.is_absent)
        if query is attendance.attendance_slice_daily:
            expected = {(*k, len(v), _sum(v)): _rest(_sum(v), len(v)) for k, v in groups.items()}
        else:
            expected = {k: _rest(_sum(v), len(v)) for k, v in groups.items()}
        assert {tuple(r[:-1]): r[-1] for r in ask(query)} == expected

    groups = defaultdict(list)
    for k in counted:
        name, kind, cluster, title = schools[home[k]]
        groups[name, kind, cluster, "Title I" if title else "Non-Title I"].append(k)
    expected = [(*key, len(ks), len(chronic & set(ks)), len(chronic & set(ks)) / len(ks), sum(days[k][1] for k in ks) / sum(days[k][0] for k in ks))
                for key, ks in groups.items()]
    expected.sort(key=lambda r: (-r[6], r[:4]))
    got = sorted(ask(attendance.chronic_by_school), key=lambda r: r.chronic_rank)
    assert [tuple(r) for r in got] == [(*r, i) for i, r in enumerate(expected, 1)]

    tier = lambda n, absent: 4 if absent * 5 >= n else 3 if absent * 10 >= n else 2 if absent * 20 >= n else 1
    grades = Counter((data.students[k].grade_level.strip(" "), tier(n, absent)) for k, (n, _, absent) in counted.items())
    got = ask(attendance.tiers_by_grade)
    assert {(r.grade_level, r.tier_order): r.students for r in got} == dict(grades)
    assert all(attendance.TIERS[r.tier_order - 1] == r.absence_tier for r in got)
    assert [(r.grade_order, r.tier_order) for r in got] == sorted((r.grade_order, r.tier_order) for r in got)


def test_quality_totals(spark, data):
    counts = Counter(r.dq_status for r in attendance.stg_attendance(spark, data.folder).select("dq_status").collect())
    rejected = {k: n for k, n in counts.items() if k != "valid"}
    r = attendance.attendance_quality_totals(spark, data.folder).collect()[0]
    assert (r.total_rows, r.valid_rows, r.rejected_rows, r.rejected_reasons) == (
        len(data.raw("attendance_daily")), counts["valid"], sum(rejected.values()), sorted(rejected))
    # Each status is rounded to a thousandth of a percent.
    assert abs(float(r.rejected_pct) - r.rejected_rows / r.total_rows) <= 0.000005 * len(rejected) + 1e-9
