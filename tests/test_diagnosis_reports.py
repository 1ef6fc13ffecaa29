"""Diagnosis staging, marts and alert queries against plain Python over the raw tables and the fact table."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tidemark.plans import diagnoses


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _typed(kind, text):
    return kind(text.strip(" ")) if text and text.strip(" ") else None


def test_facilities(spark, tables):
    expected = Counter((r.facility_id.strip(" ").upper(), *(r[c].strip(" ") for c in ("facility_name", "facility_type", "city", "county")))
                       for r in spark.read.parquet(f"{tables}/facilities.parquet").collect())
    for query in (diagnoses.stg_facilities, diagnoses.dim_facility):
        assert Counter(map(tuple, query(spark, tables).collect())) == expected


def test_surveillance(spark, tables):
    day, raw = dt.date.fromisoformat, spark.read.parquet(f"{tables}/ili_weekly.parquet").collect()
    staged = Counter((r.region.strip(" ").lower(), _typed(int, r.epiweek), _typed(day, r.week_start), _typed(Decimal, r.ili_pct), _typed(int, r.num_ili),
                      _typed(int, r.num_patients), _typed(int, r.num_providers), _typed(day, r.release_date)) for r in raw)
    assert Counter(map(tuple, diagnoses.stg_ili_weekly(spark, tables).collect())) == staged
    series = diagnoses.ili_series(spark, tables).collect()
    assert Counter(map(tuple, series)) == Counter((week, start, pct and pct / 100, *rest) for _, week, start, pct, *rest in staged.elements())
    shares = {r.week_start: r.ili_share for r in series}
    flu = diagnoses.facility_week_flu(spark, tables).collect()
    got = diagnoses.flu_vs_surveillance(spark, tables).collect()
    assert Counter(map(tuple, got)) == Counter((r.facility_id, r.week_start, r.flu_share, r.baseline_share, r.above_baseline, shares.get(r.week_start))
                                               for r in flu)
    assert any(r.ili_share for r in got)


def test_alert_weeks(spark, tables):
    seasons = defaultdict(list)
    for r in diagnoses.facility_week_flu(spark, tables).collect():
        middle = r.week_start + dt.timedelta(days=3)
        seasons[r.facility_id, middle.year - (middle.month < 10)].append(r)
    expected = {}
    for key, rows in seasons.items():
        alerts = [r.week_start for r in rows if r.above_baseline]
        expected[key] = (len(rows), len(alerts), min(alerts, default=None), max(alerts, default=None), max(r.flu_share for r in rows))
    assert {tuple(r[:2]): tuple(r[2:]) for r in diagnoses.flu_alert_weeks_by_season(spark, tables).collect()} == expected


def test_visits_by_diagnosis(spark, tables):
    visits = diagnoses.fct_encounter(spark, tables).collect()
    cube = Counter((r.facility_id, r.month_start, r.age_group, r.icd10_code) for r in visits)
    assert {tuple(r[:4]): r[4] for r in diagnoses.facility_month_dx(spark, tables).collect()} == cube
    codes = defaultdict(Counter)
    for r in visits:
        codes[r.facility_id][r.icd10_code] += 1
    got = defaultdict(dict)
    for r in diagnoses.approx_top_codes(spark, tables).collect():
        got[r.facility_id][r.rank] = (r.icd10_code, r.approx_encounters)
    assert set(got) == set(codes)
    for facility, top in got.items():
        assert sorted(top) == list(range(1, len(top) + 1))
        assert [top[i][1] for i in sorted(top)] == [n for _, n in codes[facility].most_common(10)]
        assert all(codes[facility][code] == n for code, n in top.values())


def test_quality(spark, tables):
    rows = diagnoses.stg_encounters(spark, tables).collect()
    counts, repaired = Counter(r.dq_status for r in rows), Counter(r.dq_status for r in rows if r.code_was_normalized)
    got = {r.dq_status: r for r in diagnoses.diagnosis_data_quality(spark, tables).collect()}
    assert {k: (r.row_count, r.codes_normalized) for k, r in got.items()} == {k: (n, repaired[k]) for k, n in counts.items()}
    assert all(abs(r.pct_of_rows - Decimal(100 * r.row_count) / len(rows)) <= Decimal("0.0005") and r.description for r in got.values())


def test_explorer_sections_hold_the_marts(spark, odd_dir, tmp_path):
    counts = diagnoses.diagnosis_explorer_export(spark, odd_dir, str(tmp_path))

    def section(name):
        return [json.loads(line) for file in (tmp_path / name).glob("*.json") for line in file.read_text().splitlines()]

    assert Counter((r["f"], r["c"], r["m"], r["a"], r["n"]) for r in section("counts")) == Counter(map(tuple, counts.collect()))
    assert Counter((r["dimension"], r["value"], r["position"]) for r in section("dictionaries")) == Counter(
        map(tuple, diagnoses.explorer_dictionaries(spark, odd_dir).collect()))
    weeks = defaultdict(list)
    for r in sorted(diagnoses.facility_week_flu(spark, odd_dir).collect(), key=lambda r: r.week_start):
        weeks[r.facility_id].append((str(r.week_start), r.total_encounters, r.flu_encounters, float(r.flu_share), r.above_baseline))
    assert {r["facility_id"]: [(w["week"], w["total_encounters"], w["flu_encounters"], w["flu_share"], w.get("above_baseline"))
                               for w in r["weeks"]] for r in section("flu_series")} == weeks
    feed = diagnoses.ili_series(spark, odd_dir).collect()
    assert Counter((r.get("week"), r.get("ili_share")) for r in section("surveillance")) == Counter(
        (r.week_start and str(r.week_start), None if r.ili_share is None else float(r.ili_share)) for r in feed)
    assert section("surveillance_release") == [{"latest_release": str(max(r.release_date for r in feed if r.release_date))}]
    assert {r["dq_status"]: r["row_count"] for r in section("quality")} == {
        r.dq_status: r.row_count for r in diagnoses.diagnosis_data_quality(spark, odd_dir).collect()}
