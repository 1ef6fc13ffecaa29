"""Café, auto-center and merchandise queries against plain Python, their jobs and the weekly close."""

from __future__ import annotations

import datetime
import glob
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.plans import reports, shops, weekly_close
from tidemark.plans.reconciliation import CHECKS, ReconciliationModels
from tidemark.sources import warehouse


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parts_and_sales_against_python(spark, folder, request):
    tables = request.getfixturevalue(folder)
    m = shops.ShopModels(spark, tables)
    lines, cost = m.auto_lines.collect(), {r.sku: r.unit_cost for r in m.products.collect()}
    issued = defaultdict(int)
    for r in m.movements.collect():
        if r.movement_type == "AUTO_ISSUE":
            issued[r.reference, r.sku] -= r.qty
    expected, sales = [], defaultdict(lambda: [0, set()])
    for r in lines:
        sales[r.store_id, r.business_date][0] += r.amount
        sales[r.store_id, r.business_date][1].add(r.wo_number)
        if r.line_type == "PART":
            out = issued.get((r.wo_number, r.sku)) if r.sku else None
            status = "unmapped_part" if r.sku is None else "not_issued" if out is None else "matched" if out == r.qty else "qty_mismatch"
            unit = cost.get(r.sku)
            risk = {"unmapped_part": r.amount, "matched": 0}.get(status, None if unit is None else abs(r.qty - (out or 0)) * unit)
            expected.append((r.wo_number, r.line_no, status, risk))
    got = shops.recon_auto_parts_vs_inventory(spark, tables).collect()
    assert Counter((r.wo_number, r.line_no, r.match_status, r.amount_at_risk) for r in got) == Counter(expected)
    daily = shops.shop_department_sales(spark, tables).collect()
    assert {(r.store_id, r.business_date): (r.net_sales, r.transactions) for r in daily if r.department == "Auto Center"} == {
        k: (amount, len(orders)) for k, (amount, orders) in sales.items()}
    cafe = defaultdict(lambda: [0, 0, 0])
    for r in m.cafe_sales.collect():
        for i, x in enumerate((r.net_sales or 0, r.qty_sold or 0, (r.net_sales or 0) * (r.food_cost_pct or 0))):
            cafe[r.store_id, r.business_date][i] += x
    for r in daily:
        if r.department == "Café" and r.net_sales is not None and r.cost is not None:
            amount, n, food = cafe[r.store_id, r.business_date]
            assert (r.net_sales, r.transactions or 0) == (amount, n) and abs(r.cost - food) <= Decimal("0.005")


def test_every_item_and_shift_is_staged(spark, odd_dir):
    shifts = spark.read.parquet(f"{odd_dir}/cafe_shifts.parquet").collect()
    assert shops.stg_cafe_tenders(spark, odd_dir).count() == len(shifts)
    items = [i for s in shifts for i in s["items"] or []]
    staged = shops.stg_cafe_sales(spark, odd_dir).collect()
    assert Counter(r.item_code for r in staged) == Counter(i.item_code and i.item_code.strip(" ").upper() for i in items)
    assert sum(r.net_sales or 0 for r in staged) == sum(Decimal(i.gross_sales or 0) for i in items)


def test_off_price_lines_against_python(spark, small_dir):
    book = defaultdict(list)
    for r in shops.stg_price_book(spark, small_dir).collect():
        book[r.sku].append(r)
    known = {r.sku for r in shops.stg_products(spark, small_dir).collect()}
    expected = defaultdict(lambda: [0, 0])
    for r in ReconciliationModels(spark, small_dir).pos.collect():
        price = next((b.price for b in book[r.sku] if b.effective_from <= r.business_date <= b.effective_to), None)
        if price is not None and r.unit_price != price:
            week = r.business_date.toordinal() - r.business_date.weekday()
            expected[r.store_id, r.sku, week][0] += r.qty
            expected[r.store_id, r.sku, week][1] += (r.unit_price - price) * r.qty
    got = {(r.store_id, r.sku, r.week_start.toordinal()): r for r in shops.recon_product_master(spark, small_dir).collect()}
    assert {k for k, r in got.items() if r.match_status == "price_mismatch"} == {k for k in expected if k[1] in known}
    assert {k for k, r in got.items() if r.match_status == "not_in_master"} == {k for k in got if k[1] not in known}
    for k, (units, impact) in expected.items():
        assert got[k].units_off_price == units and got[k].price_impact == round(impact, 2)


@pytest.mark.parametrize("job, project, checks", [(shops.merchandise_control_build, "merchandise", 5),
                                                  (shops.shops_reconciliation_build, "shops", 3)])
def test_jobs_publish_only_clean_runs(spark, small_dir, tmp_path, job, project, checks):
    first = job(spark, small_dir, root=str(tmp_path))
    again = job(spark, small_dir, root=str(tmp_path))
    assert first.count() > 0 and first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    results = spark.read.parquet(f"{tmp_path}/{project}/runs/*/check_results").collect()
    assert len(results) == 2 * checks
    assert (warehouse.current_run(spark, project, str(tmp_path)) is None) == any(r.violations for r in results)


def test_follow_up_of_open_exceptions(spark, small_dir):
    same = reports.exception_follow_up(spark, small_dir, "2026-05-31", "2026-05-31")
    assert {r.status for r in same.select("status").distinct().collect()} == {"open"}
    assert same.filter("NOT previous_amount <=> current_amount").count() == 0
    whole = reports.exception_follow_up(spark, small_dir, "2000-01-01", "2100-01-01").collect()
    ledger = ReconciliationModels(spark, small_dir).ledger.filter("NOT is_timing AND exception_id IS NOT NULL")
    assert {r.status for r in whole} == {"new"}
    assert {r.exception_id for r in whole} == {r.exception_id for r in ledger.collect()}
    moved = {r.status for r in reports.exception_follow_up(spark, small_dir).collect()}
    assert moved == {"new", "open", "cleared"}


def test_weekly_close_holds_all_checks_and_departments(spark, mid_dir, tmp_path):
    close = weekly_close.weekly_close_build(spark, mid_dir, root=str(tmp_path))
    assert {r.check_name for r in close.select("check_name").distinct().collect()} == set(CHECKS)
    parts = {"Registers": ReconciliationModels(spark, mid_dir).ledger,
             "Shops": shops.shops_reconciliation_build(spark, mid_dir, root=str(tmp_path)),
             "Merchandise": shops.merchandise_control_build(spark, mid_dir, root=str(tmp_path))}
    for area, rows in parts.items():
        own = close.filter(close.area == area).drop("area")
        assert rows.count() > 0 and own.exceptAll(rows).count() == rows.exceptAll(own).count() == 0
    run = glob.glob(f"{tmp_path}/weekly-close/runs/*")[0]
    summary, card = (spark.read.parquet(f"{run}/{name}") for name in ("check_summary", "weekly_scorecard"))
    assert {r.check_name for r in summary.collect()} == set(CHECKS)
    assert {r.department for r in card.collect()} == {"Retail", "Café", "Auto Center"}
    assert summary.groupBy().sum("exceptions").first()[0] == close.filter("week_start IS NOT NULL").count()
    assert spark.read.option("header", True).option("multiLine", True).csv(f"{run}/weekly_exceptions").count() == close.count()
    # The registers' tests fail on this data, so that nothing is published.
    assert warehouse.current_run(spark, "weekly-close", str(tmp_path)) is None


def test_price_check_takes_register_lines_that_are_staged_already(spark, small_dir):
    models = shops.ShopModels(spark, small_dir)
    day = models.pos.agg(F.min("business_date")).first()[0]
    models.pos = models.pos.filter(F.col("business_date") == day)
    assert {r.first for r in models.product_master.select(F.col("week_start").alias("first")).collect()} == {
        day - datetime.timedelta(days=day.weekday())}


def test_store_data_tests_count_planted_faults(spark, small_dir, tmp_path):
    """The faults are made up for the test."""
    for name in ("pos_lines", "gl_journal", "bank_transactions", "products", "cafe_shifts", "auto_work_order_lines", "back_office_feed", "store_xref"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "auto_work_order_lines":
            table = table.union(table.orderBy("wo_number", "line_no").limit(3)).withColumn(
                "line_type", F.when((F.col("wo_number") == table.agg(F.max("wo_number")).first()[0]), "GIFT").otherwise(F.col("line_type")))
        if name == "gl_journal":
            table = table.union(table.limit(2).withColumn("account", F.lit("9999")).withColumn("entity", F.lit("nobody")))
        if name == "store_xref":
            table = table.withColumn("gl_entity", F.lit("one for all"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    before, after = ({(r.table_name, r.test, r.tested): r.violations for r in weekly_close.store_data_checks(spark, str(d)).collect()}
                     for d in (small_dir, tmp_path))
    gifts = spark.read.parquet(f"{tmp_path}/auto_work_order_lines.parquet").filter("line_type = 'GIFT'").count()
    assert len(before) == len(after) == 30
    assert after["stg_auto_lines", "unique", "wo_number,line_no"] == 6 and before["stg_auto_lines", "unique", "wo_number,line_no"] == 0
    assert after["stg_auto_lines", "accepted_values", "line_type"] == gifts > 0
    assert after["stg_gl_journal", "relationship", "account"] == 2
    stores = spark.read.parquet(f"{small_dir}/store_xref.parquet").count()
    assert after["store_xref", "unique", "gl_entity"] == (stores if stores > 1 else 0)
