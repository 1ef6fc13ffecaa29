"""The weekly close: registers, café, auto center and merchandise in one run, and the data tests of everything staged for it.

Both read the extracts that ``reconciliation`` and ``shops`` read. The close is published as a whole or not at all, so
store managers never see new register figures beside last week's café figures.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import checks as ck
from tidemark.operators.metrics import stack_sources
from tidemark.plans.reconciliation import CHECK_CARD, CHECK_CASH, CHECK_MASTER, CHECK_PARTS, CHECK_SALES, \
    ReconciliationModels, accounts_table, build_check_summary, build_weekly_scorecard, stage_bank_transactions, \
    stage_gl_journal, write_reconciliation
from tidemark.plans.reports import export_order, write_weekly_files
from tidemark.plans.shops import ShopModels, write_merchandise, write_shops
from tidemark.sources import warehouse


@warehouse.leaves_only_results
def weekly_close_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run all five checks over all departments and publish their marts as one set, only when every data test passes.

    The run holds the marts of each area, one exception ledger, one check summary, one weekly scorecard and one
    exception file per week. ``area`` says where an exception comes from: Registers, Shops or Merchandise. Register and
    shop takings reach the bank as separate deposits, so both areas may have an exception with the same id. Returns the
    ledger of this run, published or not; failing tests are logged."""
    run = warehouse.new_run(spark, "weekly-close", root)
    registers = ReconciliationModels(spark, tables_dir)
    shops = ShopModels(spark, tables_dir, f"{run}/shops")  # both of its areas share the staged tables
    with ThreadPoolExecutor(1) as beside:  # most steps are too small to keep all executors busy
        shop_marts = beside.submit(inheritable_thread_target(spark)(write_shops), shops)
        register_tests = write_reconciliation(registers, f"{run}/registers")
        shop_rows, shop_tests = shop_marts.result()
    shops.pos = registers.pos  # written by now, so that the price check needn't parse them again
    goods_rows, goods_tests = write_merchandise(shops)

    def by_area(*frames: DataFrame) -> DataFrame:
        return stack_sources([df.select(F.lit(area).alias("area"), "*") for area, df in zip(("Registers", "Shops", "Merchandise"), frames)])

    ledger = warehouse.save_table(by_area(registers.ledger, shop_rows, goods_rows), run, "exception_ledger")
    items = [(check, getattr(m, table)) for m in (registers, shops) for check, table in (
        (CHECK_SALES, "sales_vs_ledger"), (CHECK_CARD, "card_vs_bank"), (CHECK_CASH, "cash_vs_bank"))]
    items += [(CHECK_PARTS, shops.parts_vs_inventory), (CHECK_MASTER, shops.product_master)]
    warehouse.save_table(build_check_summary(items, ledger), run, "check_summary")
    warehouse.save_table(build_weekly_scorecard(stack_sources([registers.daily, shops.daily]), ledger), run, "weekly_scorecard")
    write_weekly_files(export_order(ledger), f"{run}/weekly_exceptions")
    results = by_area(register_tests, shop_tests, goods_tests).select(F.concat_ws("/", "area", "check_name").alias("check_name"), "violations")
    warehouse.audit_and_publish(spark, "weekly-close", run, results, root)
    return ledger


class StagedStoreTables(ShopModels):
    """Everything staged for the close, with the ledger and bank lines of registers and shops together."""

    def both(self, table: str, system: str) -> DataFrame:
        shops = self.messages(system)
        return self.raw(table).select(shops.columns).unionByName(shops)

    @cached_property
    def journal(self) -> DataFrame:
        return stage_gl_journal(self.both("gl_journal", "ledger"), self.stores, accounts_table(self.spark))

    @cached_property
    def bank(self) -> DataFrame:
        return stage_bank_transactions(self.both("bank_transactions", "bank"), self.stores)


# Tables with the columns that must not repeat (together), must be there, and may only hold certain values.
UNIQUE = {"products": ["sku"], "price_book": ["sku,effective_from"], "part_xref": ["part_key"],
          "cafe_tenders": ["store_id,business_date,shift"], "auto_lines": ["wo_number,line_no"], "bank": ["bank_line_id"],
          "stores": ["store_id", "retail_store_no", "cafe_location", "auto_shop_code", "gl_entity"]}
NOT_NULL = {"products": ["sku"], "part_xref": ["part_key"], "bank": ["bank_line_id"], "pos": ["store_id"],
            "cafe_sales": ["store_id", "food_cost_pct"], "cafe_tenders": ["store_id"], "auto_lines": ["store_id", "closed_at"],
            "movements": ["store_id"], "journal": ["store_id"], "stores": UNIQUE["stores"]}
ACCEPTED = {"pos": {"tender_type": ("CARD", "CASH")}, "auto_lines": {"line_type": ("PART", "LABOR", "FEE")}}
NAMES = {"pos": "stg_pos_lines", "journal": "stg_gl_journal", "bank": "stg_bank_transactions", "movements": "stg_inventory_movements",
         "stores": "store_xref"}


def staging_tests(m: StagedStoreTables) -> list[ck.Check]:
    """The tests, each named ``table.columns:test``."""
    def check(table: str, test: str, columns: str, kind: str | None = None, **more) -> ck.Check:
        return ck.Check(f"{NAMES.get(table, f'stg_{table}')}.{columns}:{test}", getattr(m, table), kind or test, columns.split(","), **more)

    return ([check(t, "unique", c, "unique_combination" if "," in c else None) for t, columns in UNIQUE.items() for c in columns]
            + [check(t, "not_null", c) for t, columns in NOT_NULL.items() for c in columns]
            + [check(t, "accepted_values", c, values=values) for t, columns in ACCEPTED.items() for c, values in columns.items()]
            + [check("journal", "relationship", "account", parent=accounts_table(m.spark), parent_col="account")])


def store_data_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that break each test on the staged store tables: repeated keys, unknown stores, unexpected values.

    Kept apart from the tests that block a publication: bad rows here are for whoever sends the extract."""
    tables = ("products", "price_book", "part_xref", "cafe_sales", "cafe_tenders", "auto_lines", "movements", "pos", "journal", "bank")
    name = F.split("check_name", "[.:]")
    return ck.audit(StagedStoreTables(spark, tables_dir), tables, staging_tests).select(
        name[0].alias("table_name"), name[2].alias("test"), name[1].alias("tested"), "violations")
