"""Café, auto center and merchandise: stage their extracts, compare parts billed with parts issued and register
prices with the price book, and reconcile both shops' sales and takings with the ledger and the bank.

Every query function takes ``(spark, tables_dir)``; ``tables_dir`` holds ``products``, ``cafe_shifts``,
``auto_work_order_lines``, ``back_office_feed``, ``store_xref`` and, for the price check, ``pos_lines``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import checks as ck
from tidemark.plans.reconciliation import CHECK_MASTER, CHECK_PARTS, accounts_table, build_card_vs_bank, \
    build_cash_vs_bank, build_daily_sales, build_exception_ledger, build_sales_vs_ledger, card_exceptions, \
    cash_exceptions, control_totals, processors_table, sales_exceptions, stage_bank_transactions, stage_gl_journal, \
    stage_pos_lines, system_exceptions, unidentified_deposits
from tidemark.plans.store_systems import auto_daily_sales, build_auto_parts_vs_inventory, build_product_master, \
    cafe_daily_sales, card_gross_inputs, cash_inputs, master_exceptions, parts_exceptions, stage_auto_lines, \
    stage_cafe_sales, stage_cafe_tenders, stage_inventory_movements, stage_part_xref, stage_price_book, stage_products
from tidemark.sources import warehouse
from tidemark.sources.tables import read_table


class ShopModels:
    """Lazily staged tables and marts of the café, the auto center and the product master.

    With ``run``, a folder, every table is written there when it is first asked for and read back from it."""

    def __init__(self, spark: SparkSession, tables_dir: str, run: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.run = run

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def messages(self, system: str) -> DataFrame:
        """The back-office messages of one system, with their fields as columns."""
        return self.raw("back_office_feed").filter(F.col(system).isNotNull()).select(f"{system}.*")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return warehouse.save_table(df, self.run, name) if self.run else df

    @cached_property
    def stores(self) -> DataFrame:
        return self.raw("store_xref")

    @cached_property
    def pos(self) -> DataFrame:
        """The register lines; whoever has them written already can assign them."""
        return stage_pos_lines(self.raw("pos_lines"), self.stores)

    @cached_property
    def products(self) -> DataFrame:
        return self.keep(stage_products(self.raw("products")), "stg_products")

    @cached_property
    def price_book(self) -> DataFrame:
        changes = self.raw("products").select("sku", F.inline("prices"))
        return self.keep(stage_price_book(changes), "stg_price_book")

    @cached_property
    def part_xref(self) -> DataFrame:
        numbers = self.raw("products").select(F.col("sku").alias("store_sku"), F.explode("vendor_parts").alias("part"))
        return self.keep(stage_part_xref(numbers.select("store_sku", "part.vendor_part_no")), "stg_part_xref")

    @cached_property
    def cafe_sales(self) -> DataFrame:
        items = self.raw("cafe_shifts").select("location", "business_date", "shift", F.explode("items").alias("item"))
        return self.keep(stage_cafe_sales(items.select("location", "business_date", "shift", "item.*"), self.stores),
                         "stg_cafe_sales")

    @cached_property
    def cafe_tenders(self) -> DataFrame:
        return self.keep(stage_cafe_tenders(self.raw("cafe_shifts"), self.stores), "stg_cafe_tenders")

    @cached_property
    def auto_lines(self) -> DataFrame:
        return self.keep(stage_auto_lines(self.raw("auto_work_order_lines"), self.stores, self.part_xref), "stg_auto_lines")

    @cached_property
    def movements(self) -> DataFrame:
        return self.keep(stage_inventory_movements(self.messages("stock"), self.stores), "stg_inventory_movements")

    @cached_property
    def journal(self) -> DataFrame:
        return self.keep(stage_gl_journal(self.messages("ledger"), self.stores, accounts_table(self.spark)), "stg_gl_journal")

    @cached_property
    def bank(self) -> DataFrame:
        return self.keep(stage_bank_transactions(self.messages("bank"), self.stores), "stg_bank_transactions")

    @cached_property
    def parts_vs_inventory(self) -> DataFrame:
        return self.keep(build_auto_parts_vs_inventory(self.auto_lines, self.products, self.movements),
                         "recon_auto_parts_vs_inventory")

    @cached_property
    def product_master(self) -> DataFrame:
        return self.keep(build_product_master(self.pos, self.products, self.price_book), "recon_product_master")

    @cached_property
    def daily(self) -> DataFrame:
        return self.keep(build_daily_sales(None, [cafe_daily_sales(self.cafe_sales),
                                                  auto_daily_sales(self.auto_lines, self.products)]), "shop_department_sales")

    @cached_property
    def sales_vs_ledger(self) -> DataFrame:
        return self.keep(build_sales_vs_ledger(self.daily, self.journal), "recon_sales_vs_ledger")

    @cached_property
    def card_vs_bank(self) -> DataFrame:
        gross = card_gross_inputs(self.auto_lines, self.cafe_tenders, self.stores)
        return self.keep(build_card_vs_bank(None, self.bank, self.stores, processors_table(self.spark), gross),
                         "recon_card_vs_bank")

    @cached_property
    def cash_vs_bank(self) -> DataFrame:
        cash = cash_inputs(self.auto_lines, self.cafe_tenders, self.stores)
        return self.keep(build_cash_vs_bank(None, self.bank, self.stores, cash), "recon_cash_vs_bank")


def stg_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product master with padded SKU, unit cost and current price."""
    return ShopModels(spark, tables_dir).products


def stg_price_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price of each SKU with the first and last day it is in force."""
    return ShopModels(spark, tables_dir).price_book


def stg_part_xref(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor part numbers with their match key and the store's SKU."""
    return ShopModels(spark, tables_dir).part_xref


def stg_cafe_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Café items sold per shift, with store and food-cost ratio."""
    return ShopModels(spark, tables_dir).cafe_sales


def stg_cafe_tenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Café card and cash totals per shift, with the day the card batch closed."""
    return ShopModels(spark, tables_dir).cafe_tenders


def stg_auto_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-order lines with store, typed time and money, and the SKU of each part."""
    return ShopModels(spark, tables_dir).auto_lines


def stg_inventory_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock movements with padded SKU and store; what leaves the stock is negative."""
    return ShopModels(spark, tables_dir).movements


def recon_auto_parts_vs_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each part billed on a work order against what the stock issued for it, with the money at risk."""
    return ShopModels(spark, tables_dir).parts_vs_inventory


def recon_product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register lines per store, SKU and week against the product master and the price in force."""
    return ShopModels(spark, tables_dir).product_master


def shop_department_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Café and auto-center sales, cost and volume per store and business day."""
    return ShopModels(spark, tables_dir).daily


def _violations(name: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def write_merchandise(m: ShopModels) -> tuple[DataFrame, DataFrame]:
    """Write the parts and the price check of ``m``; returns their exceptions and the results of the data tests."""
    exceptions = m.keep(build_exception_ledger(
        [system_exceptions(parts_exceptions(m.parts_vs_inventory), CHECK_PARTS),
         system_exceptions(master_exceptions(m.product_master), CHECK_MASTER)], m.stores), "merchandise_exceptions")
    results = ck.run_suite([
        ck.Check("stg_products.sku:unique", m.products, "unique", ["sku"]),
        ck.Check("stg_part_xref.part_key:unique", m.part_xref, "unique", ["part_key"]),
        ck.Check("stg_auto_lines.wo_number,line_no:unique_combination", m.auto_lines, "unique_combination",
                 ["wo_number", "line_no"]),
        ck.Check("stg_auto_lines.line_type:accepted_values", m.auto_lines, "accepted_values", ["line_type"],
                 values=("PART", "LABOR", "FEE"))])
    return exceptions, results.unionByName(_violations("exceptions.amount:not_negative", exceptions.filter("amount < 0")))


def write_shops(m: ShopModels) -> tuple[DataFrame, DataFrame]:
    """Write the sales, card and cash reconciliations of ``m``; returns their exceptions and the results of the data tests."""
    exceptions = m.keep(build_exception_ledger(
        [sales_exceptions(m.sales_vs_ledger), card_exceptions(m.card_vs_bank), cash_exceptions(m.cash_vs_bank)],
        m.stores), "shop_exceptions")
    totals = control_totals(None, m.daily, cafe_sales=m.cafe_sales, auto_lines=m.auto_lines)
    return exceptions, _violations("shop_department_sales:complete", totals).unionByName(
        _violations("stg_bank_transactions:identified", unidentified_deposits(m.bank))).unionByName(
        _violations("exceptions.amount:not_negative", exceptions.filter("amount IS NULL OR amount < 0")))


@warehouse.leaves_only_results
def merchandise_control_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Check auto parts billed against stock issued and register prices against the product master.

    Stages, both checks and their exceptions are written into a new run folder, which is published only when every
    data test passes; failing ones are logged. Returns the exceptions of this run, published or not."""
    run = warehouse.new_run(spark, "merchandise", root)
    exceptions, results = write_merchandise(ShopModels(spark, tables_dir, run))
    warehouse.audit_and_publish(spark, "merchandise", run, results, root)
    return exceptions


@warehouse.leaves_only_results
def shops_reconciliation_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reconcile café and auto-center sales with the ledger, and their card and cash takings with the bank.

    Written, tested and published like ``merchandise_control_build``. Returns the exceptions of this run."""
    run = warehouse.new_run(spark, "shops", root)
    exceptions, results = write_shops(ShopModels(spark, tables_dir, run))
    warehouse.audit_and_publish(spark, "shops", run, results, root)
    return exceptions
