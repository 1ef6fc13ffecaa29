"""Ledger balances, fee claims, stock by week and tier history against plain Python over their staged inputs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tidemark.plans import attendance, back_office, reconciliation, shops
from tidemark.plans.weekly_close import StagedStoreTables

D = dt.date


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def test_ledger_balances(spark, tables):
    listed = dict(reconciliation.GL_ACCOUNTS)
    months = defaultdict(lambda: [0, 0])
    for r in StagedStoreTables(spark, tables).journal.collect():
        if r.posting_date:
            sums = months[r.store_id, r.account, r.posting_date.replace(day=1)]
            sums[0] += r.debit or 0
            sums[1] += r.credit or 0
    expected = {}
    for (store, account, month), (debit, credit) in months.items():
        balance = sum(d - c for (s, a, m), (d, c) in months.items() if (s, a) == (store, account) and m <= month)
        expected[store, account, month] = (listed.get(account), bool(listed.get(account)), account in listed, debit, credit, balance)
    got = back_office.ledger_account_balances(spark, tables).collect()
    assert len(got) == len(expected) > 0 and {tuple(r[:3]): tuple(r[3:]) for r in got} == expected


def test_another_chart_of_accounts(spark, small_dir, tmp_path):
    """The chart is made up for the test."""
    chart = tmp_path / "chart.csv"
    chart.write_text("account,department,is_revenue\n 4010 ,Corner shop,false\n1010,,\n", encoding="utf-8")
    got = {(r.account, r.department, r.is_revenue, r.in_chart)
           for r in back_office.ledger_account_balances(spark, small_dir, str(chart)).collect()}
    assert ("4010", "Corner shop", False, True) in got and ("4020", None, False, False) in got
    for wrong in ("account,department,is_revenue\n4010,A,true\n4010 ,B,true\n", "account,department,is_revenue\n  ,A,true\n"):
        chart.write_text(wrong, encoding="utf-8")
        with pytest.raises(ValueError, match="blank or repeated"):
            back_office.ledger_account_balances(spark, small_dir, str(chart))
    chart.write_text("department,account,is_revenue\nA,4010,true\n", encoding="utf-8")
    with pytest.raises(Exception, match="header"):
        back_office.ledger_account_balances(spark, small_dir, str(chart)).collect()


def _claims(cards) -> dict:
    """Claims over (area, processor, store, batch date, gross, expected, deposit, rate)."""
    batches = {}
    for *key, gross, due, paid, rate in cards:
        batches[tuple(key)] = (gross, due, max(paid, batches.get(tuple(key), (0, 0, paid))[2]), rate)
    runs, last = [], None
    for key in sorted(batches):
        if not last or last[:3] != key[:3] or (key[3] - last[3]).days > 7:
            runs.append([])
        runs[-1].append(key)
        last = key
    claims = {}
    for run in runs:
        gross, due, paid = (sum(batches[k][i] for k in run) for i in range(3))
        charged = ((gross - paid) / gross).quantize(Decimal("0.00001"), ROUND_HALF_UP)
        claims[run[0]] = (run[-1][3], len(run), gross, due, paid, due - paid, batches[run[0]][3], charged)
    return claims


def test_fee_claims(spark, tables):
    cards = [(area, r.processor, r.store_id, r.batch_date, r.card_gross, r.expected_deposit, r.deposit_amount, r.contract_fee_rate)
             for area, m in (("Registers", reconciliation.ReconciliationModels(spark, tables)), ("Shops", shops.ShopModels(spark, tables)))
             for r in m.card_vs_bank.filter("match_status = 'fee_above_contract'").collect()]
    got = {tuple(r[:4]): tuple(r[4:]) for r in back_office.processor_fee_claims(spark, tables).collect()}
    assert got == _claims(cards)


def test_claims_end_after_a_week_and_count_a_batch_once(spark):
    """Batches 7 days apart share a claim, 8 days apart don't; the rows are made up for the test."""
    days = [D(2026, 1, 1), D(2026, 1, 1), D(2026, 1, 8), D(2026, 1, 16)]
    rows = [("Shops", "PEACHPAY", "S1", day, Decimal("1000.00"), Decimal("981.50"), Decimal(paid), Decimal("0.0185"))
            for day, paid in zip(days, ("975.00", "977.00", "976.50", "976.00"))]
    cards = spark.createDataFrame([(*r, "fee_above_contract") for r in rows] + [("Shops", "PEACHPAY", "S1", D(2026, 1, 12), *rows[0][4:], "short")],
                                  "area string, processor string, store_id string, batch_date date, card_gross decimal(22,2), "
                                  "expected_deposit decimal(22,2), deposit_amount decimal(12,2), contract_fee_rate decimal(9,6), match_status string")
    got = back_office.build_fee_claims(cards).orderBy("first_batch_date").collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == _claims(rows)
    assert [(r.batches, r.claim_amount) for r in got] == [(2, Decimal("9.50")), (1, Decimal("5.50"))]


def _stock(movements, lines) -> dict:
    """Stock by week over (store, sku, type, day, qty) and (store, sku, day, qty)."""
    weeks = defaultdict(lambda: {"moves": [], "units": []})
    for store, sku, kind, day, qty in movements:
        if day:
            weeks[store, sku, _monday(day)]["moves"].append((kind, qty or 0))
    for store, sku, day, qty in lines:
        weeks[store, sku, _monday(day)]["units"].append(qty or 0)
    changes = defaultdict(list)
    for (store, sku, week), rows in weeks.items():
        changes[store, sku].append((week, sum(q for _, q in rows["moves"])))
    expected = {}
    for (store, sku, week), rows in weeks.items():
        of = lambda *kinds: sum(q for k, q in rows["moves"] if k in kinds)
        sold, units = -of("SALE"), sum(rows["units"])
        status = ("matched" if units == sold else "not_in_stock_system" if "SALE" not in dict(rows["moves"])
                  else "qty_mismatch" if rows["units"] else "not_at_registers")
        other = sum(q for k, q in rows["moves"] if k not in ("RECEIPT", "SALE", "AUTO_ISSUE"))
        expected[store, sku, week] = (of("RECEIPT"), sold, -of("AUTO_ISSUE"), other, sum(c for w, c in changes[store, sku] if w <= week),
                                      units, units - sold, status)
    return expected


def test_stock_by_week(spark, tables):
    m = StagedStoreTables(spark, tables)
    expected = _stock([(r.store_id, r.sku, r.movement_type, r.movement_date, r.qty) for r in m.movements.collect()],
                      [(r.store_id, r.sku, r.business_date, r.qty) for r in m.pos.collect()])
    got = back_office.stock_rollforward(spark, tables).collect()
    assert len(got) == len(expected) > 0 and {tuple(r[:3]): tuple(r[3:]) for r in got} == expected


def test_stock_statuses(spark):
    """Every status, missing keys, types and numbers; the rows are made up for the test."""
    day = D(2026, 1, 7)
    moves = [("S1", "a", "SALE", day, -3), ("S1", "b", "RECEIPT", day, 9), ("S1", "c", "SALE", day, -2), ("S1", "d", "SALE", day, -2),
             (None, None, None, day, 4), (None, None, "SALE", day, None), ("S1", "a", "COUNT", D(2026, 1, 12), -1), ("S1", "a", "SALE", None, -50)]
    lines = [("S1", "a", day, 4), ("S1", "a", day, -1), ("S1", "b", day, 1), ("S1", "d", day, 1), (None, "a", day, None)]
    got = back_office.build_stock_rollforward(
        spark.createDataFrame(moves, "store_id string, sku string, movement_type string, movement_date date, qty int"),
        spark.createDataFrame(lines, "store_id string, sku string, business_date date, qty int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == _stock(moves, lines)
    assert {r.match_status for r in got} == {"matched", "not_in_stock_system", "not_at_registers", "qty_mismatch"}


def _tier(days: int, absent: int) -> str:
    low, risk, chronic, severe = attendance.TIERS
    return ("Insufficient days" if days < 20 else severe if absent * 5 >= days else chronic if absent * 10 >= days else
            risk if absent * 20 >= days else low)


def _moves(marks, schools) -> dict:
    """History over (student, month, absent), for students with a school."""
    per, expected = defaultdict(lambda: [0, 0]), {}
    for student, month, absent in marks:
        per[student, month][0] += 1
        per[student, month][1] += absent or 0
    before = {}
    for student, month in sorted(per):
        if student not in schools:
            continue
        days, absent, previous = before.get(student, (0, 0, None))
        days, absent = days + per[student, month][0], absent + per[student, month][1]
        tier, order = _tier(days, absent), attendance.TIERS
        change = None if previous in (None, "Insufficient days") else order.index(tier) - order.index(previous)
        expected[student, month] = (schools[student], days, absent, tier, previous,
                                    "new" if change is None else "worse" if change > 0 else "better" if change < 0 else "same")
        before[student] = (days, absent, tier)
    return expected


def test_tier_history(spark, tables):
    summary = {r.student_id: r for r in attendance.student_attendance_summary(spark, tables).collect()}
    marks = [(r.student_id, r.month_start, r.is_absent) for r in attendance.fct_attendance_daily(spark, tables).collect()]
    got = attendance.attendance_tier_history(spark, tables).collect()
    assert {(r.student_id, r.month_start): (r.school_code, r.days_enrolled, r.days_absent, r.absence_tier, r.previous_tier, r.movement)
            for r in got} == _moves(marks, {k: r.school_code for k, r in summary.items()})
    last = {r.student_id: r for r in sorted(got, key=lambda r: r.month_start)}
    for student, r in last.items():
        s = summary[student]
        assert (r.days_enrolled, r.days_absent, r.absence_rate, r.absence_tier) == (s.days_enrolled, s.days_absent, s.absence_rate, s.absence_tier)


def test_tiers_move_both_ways(spark):
    """A month of 20 days with the given absences each; the rows are made up for the test."""
    marks = [(1, D(2026, month, 1), int(day < absent)) for month, absent in ((1, 0), (2, 4), (4, 4), (5, 0), (6, 0)) for day in range(20)]
    marks += [(2, D(2026, 1, 1), 1), (2, D(2026, 2, 1), None), (3, D(2026, 1, 1), 0)]
    got = attendance.build_tier_history(
        spark.createDataFrame(marks, "student_id bigint, month_start date, is_absent int"),
        spark.createDataFrame([(1, "A"), (2, "A"), (3, "closed")], "student_id bigint, school_code string"),
        spark.createDataFrame([("A",)], "school_code string")).orderBy("student_id", "month_start").collect()
    assert {(r.student_id, r.month_start): (r.school_code, r.days_enrolled, r.days_absent, r.absence_tier, r.previous_tier, r.movement)
            for r in got} == _moves(marks, {1: "A", 2: "A"})
    assert [r.movement for r in got] == ["new", "worse", "same", "same", "better", "new", "new"]
