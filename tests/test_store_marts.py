"""Store staging, daily sales, the exception ledger and its summaries against plain Python over the tables before them."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tidemark.plans import reconciliation, shops

CENT = Decimal("0.01")


def _round(value, to=CENT):
    return value.quantize(to, ROUND_HALF_UP)


def _money(text):
    text = text and text.strip(" ").translate({ord("$"): None, ord(","): None})
    return Decimal(text) if text else None


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data(request, spark):
    folder = request.getfixturevalue(request.param)
    raw = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    models = reconciliation.ReconciliationModels(spark, folder)
    return SimpleNamespace(folder=folder, raw=raw, models=models, stores=raw("store_xref"), ledger=models.ledger.collect())


def test_register_and_ledger_lines(spark, data):
    by_number, by_entity = ({r[c]: r.store_id for r in data.stores} for c in ("retail_store_no", "gl_entity"))
    lines = Counter()
    for r in data.raw("pos_lines"):
        at = dt.datetime.fromisoformat(r.txn_ts.strip(" "))
        lines[r.txn_id, by_number.get(r.store_no.strip(" ")), int(r.register_no), at, at.date(), r.sku.strip(" ").rjust(8, "0")[:8],
              r.item_description.strip(" "), int(r.qty), *map(_money, (r.unit_price, r.line_discount, r.line_amount)), r.tender_type.strip(" ").upper()] += 1
    assert Counter(map(tuple, reconciliation.stg_pos_lines(spark, data.folder).collect())) == lines
    accounts, journal = dict(reconciliation.GL_ACCOUNTS), Counter()
    for r in data.raw("gl_journal"):
        account, debit, credit = r.account.strip(" "), _money(r.debit), _money(r.credit)
        journal[by_entity.get(r.entity.strip(" ")), dt.datetime.strptime(r.posting_date.strip(" "), "%Y%m%d").date(), account, accounts.get(account),
                bool(accounts.get(account)), r.description.strip(" "), debit, credit, credit - debit, r.source.strip(" ").upper()] += 1
    assert Counter(map(tuple, reconciliation.stg_gl_journal(spark, data.folder).collect())) == journal
    dims = reconciliation.dim_store(spark, data.folder).collect()
    assert Counter(dims) == Counter(tuple(r[c] for c in dims[0].__fields__) for r in data.stores) and len(dims[0]) == 7


def test_stock_movements(spark, data):
    by_number = {r.retail_store_no: r.store_id for r in data.stores}
    text = lambda value: None if value is None else value.strip(" ")
    expected = Counter()
    for r in (message.stock for message in data.raw("back_office_feed") if message.stock is not None):
        expected[text(r.item_no) and text(r.item_no).rjust(8, "0")[:8], by_number.get(text(r.location)), r.movement_type and text(r.movement_type).upper(),
                 dt.date.fromisoformat(text(r.movement_date)) if r.movement_date else None, None if r.qty is None else int(r.qty), text(r.reference)] += 1
    assert Counter(map(tuple, shops.stg_inventory_movements(spark, data.folder).collect())) == expected and expected


def _batch_day(text: str, posted: dt.date):
    whole, short = re.search(r"(?:BD|BAG) (\d{8})", text), re.search(r"BATCH (\d{4})", text)
    if whole:
        return dt.datetime.strptime(whole[1], "%Y%m%d").date()
    for year in (posted.year, posted.year - 1) if short else ():
        try:
            day = dt.date(year, int(short[1][:2]), int(short[1][2:]))
        except ValueError:
            continue
        if day <= posted:
            return day
    return None


def test_bank_lines(spark, data):
    ids = [("card_merchant_id", r"MID (\d+)"), ("cafe_merchant_id", r"PAY DEP ([A-Z]{2}-\d+)"), ("retail_store_no", r"LOC (\d+)")]
    known = [({r[column]: r.store_id for r in data.stores}, pattern) for column, pattern in ids]
    expected = []
    for i, r in enumerate(sorted(data.raw("bank_transactions"), key=lambda r: (r.post_date.encode(), r.description.encode(), r.amount.encode())), 1):
        text, posted = r.description.strip(" "), dt.date.fromisoformat(r.post_date.strip(" "))
        hits = (stores.get(m[1]) for stores, pattern in known if (m := re.search(pattern, text)))
        processor = next((p for p in ("PEACHPAY", "TABLESIDE", "ARMORED") if text.startswith(p)), "OTHER")
        expected.append((i, posted, text, _money(r.amount), processor, _batch_day(text, posted), next((s for s in hits if s), None)))
    got = sorted(reconciliation.stg_bank_transactions(spark, data.folder).collect())
    assert [tuple(r) for r in got] == expected
    lost = {r[0] for r in expected if r[4] != "OTHER" and None in r[5:]}
    assert {r.bank_line_id for r in reconciliation.deposits_identified(spark, data.folder).collect()} == lost


def test_daily_sales(spark, data):
    days = defaultdict(list)
    for r in data.models.pos.collect():
        days[r.store_id, r.business_date].append(r)
    expected = {}
    for (store, day), rows in days.items():
        sales = sum(r.line_amount for r in rows)
        expected[store, day] = (day - dt.timedelta(days=day.weekday()), "Retail", sales, _round(sales * Decimal("0.8")), len({r.txn_id for r in rows}), True)
    got = reconciliation.daily_department_sales(spark, data.folder).collect()
    assert len(got) == len(expected) and {tuple(r[:2]): tuple(r[2:]) for r in got} == expected


def _exception(check, key, kind, day, store, department, amount, timing=False):
    parts = [p.isoformat() if isinstance(p, dt.date) else p for p in (check, *key)]
    code = None if None in parts else hashlib.md5("|".join(parts).encode()).hexdigest()[:12]
    severity = "Low" if timing else "High" if kind == "missing" or amount >= 500 else "Medium" if amount >= 100 else "Low"
    return code, check, kind, day and day - dt.timedelta(days=day.weekday()), day, store, department, amount, severity, timing


def test_exception_ledger(spark, data):
    expected = Counter()
    for r in data.models.sales_vs_ledger.filter("is_exception").collect():
        key = (r.store_id, r.business_date, r.department)
        expected[_exception("Sales vs. accounting", key, r.match_status, r.business_date, r.store_id, r.department, abs(r.difference), r.match_status == "timing")] += 1
    for r in data.models.card_vs_bank.filter("match_status <> 'matched'").collect():
        kind, department = r.match_status, "Retail & Auto Center" if r.processor == "PEACHPAY" else "Café"
        amount = r.expected_deposit if kind == "missing" else r.deposit_amount if kind in ("late", "unexpected_deposit") else abs(r.difference)
        expected[_exception("Card sales vs. bank", (r.processor, r.store_id, r.batch_date), kind, r.batch_date, r.store_id, department, amount, kind == "late")] += 1
    for r in data.models.cash_vs_bank.filter("match_status <> 'matched'").collect():
        amount = next(a for a in (r.difference, r.expected_cash, r.deposit_amount) if a is not None)
        amount = abs(amount) if r.difference is not None else amount
        expected[_exception("Cash vs. bank", (r.store_id, r.business_date), r.match_status, r.business_date, r.store_id, "All departments", amount)] += 1
    assert Counter((r.exception_id, r.check_name, r.exception_type, r.week_start, r.business_date, r.store_id, r.department, r.amount, r.severity, r.is_timing)
                   for r in data.ledger) == expected and expected
    cities = {r.store_id: r.city for r in data.stores}
    assert all(r.store == cities.get(r.store_id) and all((r.issue, r.detail, r.likely_source, r.suggested_action)) for r in data.ledger)


def _ledger_sums(rows):
    opened = [r.amount for r in rows if not r.is_timing]
    return len(opened), sum(opened, Decimal(0))


def test_check_summary(spark, data):
    items, found = defaultdict(list), defaultdict(list)
    for check, table in (("Sales vs. accounting", "sales_vs_ledger"), ("Card sales vs. bank", "card_vs_bank"), ("Cash vs. bank", "cash_vs_bank")):
        for r in getattr(data.models, table).collect():
            items[check, r.week_start].append(r.match_status == "matched")
    for r in data.ledger:
        found[r.check_name, r.week_start].append(r)
    expected = {}
    for key, matched in items.items():
        rate = _round(Decimal(sum(matched)) / len(matched), Decimal("0.0001"))
        timing = sum((r.amount for r in found[key] if r.is_timing), Decimal(0))
        expected[key] = (len(matched), sum(matched), rate, len(found[key]), *_ledger_sums(found[key]), timing)
    assert {tuple(r[:2]): tuple(r[2:]) for r in data.models.check_summary.collect()} == expected


def test_weekly_scorecard(spark, data):
    weeks, found = defaultdict(list), defaultdict(list)
    for r in data.models.daily.collect():
        weeks[r.week_start, r.store_id, r.department].append(r)
    for r in data.ledger:
        if r.store_id is not None:
            found[r.week_start, r.store_id, r.department].append(r)
    expected = {}
    for key, rows in weeks.items():
        sales, cost = sum(r.net_sales for r in rows), sum(r.cost for r in rows)
        margin = _round((sales - cost) / sales, Decimal("0.0001")) if sales else None
        expected[key] = (sales, cost, sales - cost, margin, sum(r.transactions for r in rows), *_ledger_sums(found[key]))
    assert {tuple(r[:3]): tuple(r[3:]) for r in data.models.scorecard.collect()} == expected


def test_checks_find_planted_faults(spark, data):
    """Days missing from the mart and wrong amounts, made up for the test, are reported."""
    daily, ledger = data.models.daily, data.models.ledger
    assert reconciliation.control_totals(data.models.pos, daily).count() == 0 == reconciliation.invalid_exception_amounts(ledger).count()
    day = daily.agg(F.max("business_date")).first()[0]
    total, rest = (rows.agg(F.sum("net_sales")).first()[0] for rows in (daily, daily.filter(F.col("business_date") < day)))
    assert [tuple(r) for r in reconciliation.control_totals(data.models.pos, daily.filter(F.col("business_date") < day)).collect()] == [("Retail", total, rest)]
    assert [tuple(r) for r in reconciliation.control_totals(data.models.pos, daily.limit(0)).collect()] == [("Retail", total, None)]
    spoilt = ledger.withColumn("amount", F.when(F.col("severity") == "High", -F.col("amount")).when(F.col("severity") == "Low", F.col("amount")))
    assert reconciliation.invalid_exception_amounts(spoilt).count() == sum(r.severity != "Low" for r in data.ledger) > 0


def test_suite_counts_planted_faults(spark, small_dir, tmp_path):
    """A store that is listed twice, made up for the test, breaks the keys of everything joined to it."""
    for name in ("pos_lines", "gl_journal", "bank_transactions", "store_xref"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table.union(table.limit(1)) if name == "store_xref" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {r.check_name: r.violations for r in reconciliation.reconciliation_checks(spark, str(tmp_path)).collect()}
    assert counts["store_xref.store_id:unique"] == 2 and counts["store_xref.store_id:not_null"] == 0
    assert counts["stg_bank_transactions.bank_line_id:unique"] > 0 and counts["exception_ledger.exception_id:unique"] > 0


def test_build_returns_the_ledger(spark, small_dir, tmp_path):
    built = reconciliation.reconciliation_build(spark, small_dir, root=str(tmp_path))
    assert Counter(built.collect()) == Counter(reconciliation.exception_ledger(spark, small_dir).collect())
