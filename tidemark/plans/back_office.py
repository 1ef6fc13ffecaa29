"""Reports for the back office: monthly ledger balances, refund claims for card fees above contract, and stock by week.

All read the extracts of registers and shops together, so each report covers every department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import monday_week, month_start
from tidemark.operators.metrics import exact_ratio, stack_sources
from tidemark.plans.reconciliation import ReconciliationModels, accounts_table
from tidemark.plans.shops import ShopModels
from tidemark.plans.weekly_close import StagedStoreTables
from tidemark.sources.extracts import read_lookup, write_lookup

CHART_SCHEMA = "account string, department string, is_revenue boolean"
CLAIM_GAP_DAYS = 7  # batches this many days apart still belong to one claim


def _total(c) -> F.Column:
    """Sum in which NULL adds nothing and no rows give 0."""
    return F.coalesce(F.sum(c), F.lit(0))


def _so_far(value: str, keys: list[str], period: str) -> F.Column:
    """Running total per key; the rows are one per key and period, so a window holds few of them."""
    return F.sum(value).over(Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, 0))


# --- ledger balances -------------------------------------------------------------------------------------

def build_account_balances(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Debits, credits and the balance at month's end per store, account and month with lines.

    Lines without a date are left out; those without a store or account form groups of their own. An account that the
    chart lacks is no revenue and has no department."""
    keys = ["store_id", "account"]
    months = journal.filter(F.col("posting_date").isNotNull()).groupBy(
        *keys, month_start("posting_date").alias("month_start")).agg(_total("debit").alias("debit"), _total("credit").alias("credit"))
    running = months.withColumn("_change", F.col("debit") - F.col("credit")).withColumn("balance", _so_far("_change", keys, "month_start"))
    listed = running.join(chart.withColumn("in_chart", F.lit(True)), "account", "left")
    return listed.select("store_id", "account", "month_start", "department",
                         *[F.coalesce(c, F.lit(False)).alias(c) for c in ("is_revenue", "in_chart")],
                         *[F.col(c).cast("decimal(22,2)").alias(c) for c in ("debit", "credit", "balance")])


def ledger_account_balances(spark: SparkSession, tables_dir: str, chart_path: str | None = None) -> DataFrame:
    """Monthly balances of every ledger account, classified by the chart of accounts in the CSV file ``chart_path``.

    The file has the columns account, department and is_revenue; a blank or repeated account is an error. Without a
    file, the accounts in use are written as one and read back."""
    chart = read_lookup(spark, chart_path or write_lookup(accounts_table(spark)), CHART_SCHEMA, key="account")
    return build_account_balances(StagedStoreTables(spark, tables_dir).journal, chart)


# --- fee claims ------------------------------------------------------------------------------------------

def build_fee_claims(cards: DataFrame, gap_days: int = CLAIM_GAP_DAYS) -> DataFrame:
    """One refund claim per run of overcharged card batches of an ``area``, processor and store.

    A batch with several overcharged deposits counts once, with the largest. A run ends where the next overcharged batch
    is more than ``gap_days`` later."""
    who = ["area", "processor", "store_id"]
    batches = cards.filter(F.col("match_status") == "fee_above_contract").groupBy(
        *who, "batch_date", "contract_fee_rate", "card_gross", "expected_deposit").agg(F.max("deposit_amount").alias("deposit_amount"))
    by_day = Window.partitionBy(*who).orderBy("batch_date")
    starts = F.coalesce(F.date_diff("batch_date", F.lag("batch_date").over(by_day)) > gap_days, F.lit(True))
    runs = batches.withColumn("_starts", starts.cast("int")).withColumn("_claim", F.sum("_starts").over(by_day))
    claims = runs.groupBy(*who, "_claim", "contract_fee_rate").agg(
        F.min("batch_date").alias("first_batch_date"), F.max("batch_date").alias("last_batch_date"), F.count(F.lit(1)).alias("batches"),
        *[F.sum(c).cast("decimal(22,2)").alias(c) for c in ("card_gross", "expected_deposit", "deposit_amount")])
    return claims.select(
        *who, "first_batch_date", "last_batch_date", "batches", "card_gross", "expected_deposit", "deposit_amount",
        (F.col("expected_deposit") - F.col("deposit_amount")).cast("decimal(22,2)").alias("claim_amount"), "contract_fee_rate",
        exact_ratio(F.col("card_gross") - F.col("deposit_amount"), "card_gross", 5, 12).alias("charged_fee_rate"))


def processor_fee_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to claim back from each card processor, from the card takings of registers and shops."""
    areas = {"Registers": ReconciliationModels(spark, tables_dir), "Shops": ShopModels(spark, tables_dir)}
    return build_fee_claims(stack_sources([m.card_vs_bank.select(F.lit(area).alias("area"), "*") for area, m in areas.items()]))


# --- stock -----------------------------------------------------------------------------------------------

def build_stock_rollforward(movements: DataFrame, register_lines: DataFrame) -> DataFrame:
    """Stock received, sold, issued and otherwise changed per store, SKU and week, beside the units the registers sold.

    Both facts are stacked and summed in one pass, which needs no join and keeps rows without a store or SKU. Rows
    without a date are left out."""
    keys, nothing = ["store_id", "sku"], F.lit(None)
    kind, from_register = F.coalesce("movement_type", F.lit("")), F.col("from_register")
    moved = movements.select(*keys, monday_week("movement_date").alias("week_start"), F.lit(False).alias("from_register"), "movement_type",
                             F.col("qty").alias("change"), nothing.cast("int").alias("units"))
    rung_up = register_lines.select(*keys, monday_week("business_date").alias("week_start"), F.lit(True).alias("from_register"),
                                    nothing.cast("string").alias("movement_type"), nothing.cast("int").alias("change"), F.col("qty").alias("units"))
    weeks = stack_sources([moved, rung_up]).filter(F.col("week_start").isNotNull()).groupBy(*keys, "week_start").agg(
        _total(F.when(kind == "RECEIPT", F.col("change"))).alias("received"), (-_total(F.when(kind == "SALE", F.col("change")))).alias("sold"),
        (-_total(F.when(kind == "AUTO_ISSUE", F.col("change")))).alias("issued"),
        _total(F.when(~kind.isin("RECEIPT", "SALE", "AUTO_ISSUE"), F.col("change"))).alias("other_change"),
        _total("change").alias("_change"), _total("units").alias("units_sold"),
        F.bool_or(kind == "SALE").alias("_in_stock_system"), F.bool_or(from_register).alias("_at_registers"))
    gap = F.col("units_sold") - F.col("sold")
    status = (F.when(gap == 0, "matched").when(~F.col("_in_stock_system"), "not_in_stock_system")
              .when(~F.col("_at_registers"), "not_at_registers").otherwise("qty_mismatch"))
    return weeks.select(*keys, "week_start", "received", "sold", "issued", "other_change",
                        _so_far("_change", keys, "week_start").alias("stock_change_to_date"), "units_sold", gap.alias("gap"),
                        status.alias("match_status"))


def stock_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly stock per store and SKU, and where registers and stock system disagree about what was sold."""
    m = StagedStoreTables(spark, tables_dir)
    return build_stock_rollforward(m.movements, m.pos)
