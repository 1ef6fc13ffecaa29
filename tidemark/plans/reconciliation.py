"""Store-to-bank reconciliation: stage register, ledger and bank extracts, reconcile register sales with
ledger revenue, card settlements and cash bags with bank deposits, and build the exception ledger, the
weekly check summary and the weekly scorecard.

Every query function takes ``(spark, tables_dir)``; ``tables_dir`` holds ``store_xref``, ``pos_lines``,
``gl_journal`` and ``bank_transactions`` as Parquet. Weeks start on Monday; the matching tolerance is
1.00 inclusive. All thresholds are parameters with those defaults.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import monday_week
from tidemark.functions.keys import hashed_key
from tidemark.functions.text import extract_or_null, money, money_text, pad_sku, upper_trim
from tidemark.operators import checks as ck
from tidemark.operators.cleanse import infer_year, sequence_rows
from tidemark.operators.match import count_nearby, crosswalk, match_with_tolerance, \
    offset_candidates, resolve_entity
from tidemark.operators.metrics import exact_ratio, stack_sources
from tidemark.sources import warehouse
from tidemark.sources.tables import read_table
from tidemark.plans.store_systems import auto_daily_sales, build_auto_parts_vs_inventory, build_product_master, \
    cafe_daily_sales, card_gross_inputs, cash_inputs, master_exceptions, parts_exceptions, stage_auto_lines, \
    stage_cafe_sales, stage_cafe_tenders, stage_inventory_movements, stage_part_xref, stage_price_book, stage_products
from tidemark.sources.warehouse import materialize

TOLERANCE = 1

# Ledger accounts with their department; those of a department hold its revenue.
GL_ACCOUNTS = [("4010", "Retail"), ("4020", "Café"), ("4030", "Auto Center"), ("4031", "Auto Center"),
               ("2100", None), ("1210", None), ("1010", None)]

# Settlement processors and their contract fee rates.
PROCESSORS = [("PEACHPAY", "0.0185"), ("TABLESIDE", "0.026"), ("ARMORED", "0")]

CHECK_SALES = "Sales vs. accounting"
CHECK_CARD = "Card sales vs. bank"
CHECK_CASH = "Cash vs. bank"
CHECK_PARTS = "Auto parts vs. inventory"
CHECK_MASTER = "Registers vs. product master"
CHECKS = (CHECK_SALES, CHECK_CARD, CHECK_CASH, CHECK_PARTS, CHECK_MASTER)

SALES_STATUSES = ("matched", "timing", "wrong_store", "wrong_department", "unexplained")
CARD_STATUSES = ("unexpected_deposit", "missing", "late", "matched", "fee_above_contract", "short", "over")
CASH_STATUSES = ("unexpected_deposit", "missing", "matched", "short", "over")

# Retail cost when the product master has no unit cost: this share of the line amount.
RETAIL_COST_RATIO = "0.80"
LATE_AFTER_DAYS = 6
FEE_GAP_LOW, FEE_GAP_HIGH = "0.003", "0.008"
FEE_RUN_DAYS, FEE_RUN_MIN = 7, 3
SEVERITY_HIGH, SEVERITY_MEDIUM = 500, 100


def accounts_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GL_ACCOUNTS, "account string, department string").withColumn(
        "is_revenue", F.col("department").isNotNull())


def processors_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PROCESSORS, "processor string, rate string").select(
        "processor", F.col("rate").cast("decimal(9,6)").alias("contract_fee_rate"))


# --- staging -------------------------------------------------------------------------------------------

def stage_pos_lines(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Typed register lines with store and business date; repeated lines stay."""
    ts = F.trim(F.col("txn_ts").cast("string")).cast("timestamp_ntz")
    typed = raw.select(
        F.col("txn_id"), F.trim(F.col("store_no").cast("string")).alias("_store_no"),
        F.trim(F.col("register_no").cast("string")).cast("int").alias("register_no"),
        ts.alias("txn_ts"), F.to_date(ts).alias("business_date"),
        pad_sku(F.col("sku").cast("string")).alias("sku"),
        F.trim("item_description").alias("item_description"),
        F.trim(F.col("qty").cast("string")).cast("int").alias("qty"),
        money(F.col("unit_price").cast("string")).alias("unit_price"),
        money(F.col("line_discount").cast("string")).alias("line_discount"),
        money(F.col("line_amount").cast("string")).alias("line_amount"),
        upper_trim("tender_type").alias("tender_type"))
    return crosswalk(typed, stores, F.col("_store_no"), "retail_store_no", ["store_id"]).select(
        "txn_id", "store_id", "register_no", "txn_ts", "business_date", "sku", "item_description", "qty",
        "unit_price", "line_discount", "line_amount", "tender_type")


def stage_gl_journal(raw: DataFrame, stores: DataFrame, accounts: DataFrame) -> DataFrame:
    typed = raw.select(
        F.trim(F.col("entity").cast("string")).alias("_entity"),
        F.to_date(F.trim(F.col("posting_date").cast("string")), "yyyyMMdd").alias("posting_date"),
        F.trim(F.col("account").cast("string")).alias("account"),
        F.trim("description").alias("description"),
        money(F.col("debit").cast("string")).alias("debit"),
        money(F.col("credit").cast("string")).alias("credit"),
        upper_trim("source").alias("source"))
    j = crosswalk(typed, stores, F.col("_entity"), "gl_entity", ["store_id"])
    j = crosswalk(j, accounts.select("account", "department", F.col("is_revenue").alias("_rev")),
                  F.col("account"), "account", ["department", "_rev"])
    return j.select("store_id", "posting_date", "account", "department",
                    F.coalesce(F.col("_rev"), F.lit(False)).alias("is_revenue"), "description", "debit", "credit",
                    (F.col("credit") - F.col("debit")).cast("decimal(13,2)").alias("net_credit"), "source")


def parse_bank_lines(raw_text: DataFrame, stores: DataFrame) -> DataFrame:
    """Parse raw bank text (``_raw_post``, ``_raw_desc``, ``_raw_amount``) into post date, trimmed
    description, amount, processor (by prefix), batch date and store. Row-local, so it also runs on a
    stream. Identifiers are found anywhere in the text; the store is the first hit of card merchant id,
    café merchant id, then armored-car location."""
    desc = F.trim("_raw_desc")
    post = F.to_date(F.trim("_raw_post"), "yyyy-MM-dd")
    parsed = raw_text.select(
        "*", post.alias("post_date"), desc.alias("description"),
        money("_raw_amount").alias("amount"),
        F.when(desc.startswith("PEACHPAY"), "PEACHPAY").when(desc.startswith("TABLESIDE"), "TABLESIDE")
        .when(desc.startswith("ARMORED"), "ARMORED").otherwise("OTHER").alias("processor"),
        extract_or_null(desc, r"MID (\d+)").alias("_card_id"),
        extract_or_null(desc, r"PAY DEP ([A-Z]{2}-\d+)").alias("_cafe_id"),
        extract_or_null(desc, r"LOC (\d+)").alias("_loc"),
        extract_or_null(desc, r"BATCH (\d{4})").alias("_mmdd"),
        extract_or_null(desc, r"(?:BD|BAG) (\d{8})").alias("_ymd"))
    full = F.try_to_date(F.col("_ymd"), "yyyyMMdd")
    parsed = parsed.withColumn(
        "batch_date", F.when(F.col("_ymd").isNotNull(), full).otherwise(infer_year(F.col("_mmdd"), F.col("post_date"))))
    return resolve_entity(parsed, stores, [("_card_id", "card_merchant_id"), ("_cafe_id", "cafe_merchant_id"),
                                           ("_loc", "retail_store_no")], "store_id", "store_id")


def stage_bank_transactions(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Bank credits parsed into processor, store and batch date, numbered gap-free in raw text order
    (post date, description, amount text; binary order)."""
    # The scan position is the last sort key: repeated identical lines (indistinguishable in the output) can
    # then fall into different range partitions, so a large group of copies is not sorted by one task.
    raw_text = raw.select(
        F.col("post_date").cast("string").alias("_raw_post"), F.col("description").cast("string").alias("_raw_desc"),
        F.col("amount").cast("string").alias("_raw_amount"), F.col("type").cast("string").alias("_raw_type"),
        F.monotonically_increasing_id().alias("_scan_pos"))
    numbered = sequence_rows(raw_text, ["_raw_post", "_raw_desc", "_raw_amount", "_raw_type", "_scan_pos"],
                             "bank_line_id")
    return parse_bank_lines(numbered, stores).select(
        "bank_line_id", "post_date", "description", "amount", "processor", "batch_date", "store_id")


# --- marts ---------------------------------------------------------------------------------------------

def build_dim_store(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", "city", "retail_store_no", "cafe_location", "auto_shop_code",
                         "gl_entity")


def build_pos_daily(pos: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """One pass over the register lines: per store and business day, sales, cost, distinct transactions and
    the card and cash takings. The daily sales mart and both deposit checks start from this small table,
    so the largest fact is scanned once.

    Cost uses the product master's unit cost x quantity when given, else a fixed share of the line amount.
    Aggregates are partial per task before the shuffle, so a hot store or day costs one row per task."""
    ratio = F.lit(RETAIL_COST_RATIO).cast("decimal(3,2)")
    if products is not None:
        prod = products.select("sku", F.col("unit_cost").alias("_unit_cost"))
        pos = pos.join(prod, "sku", "left")
        cost = F.when(F.col("_unit_cost").isNotNull(), F.col("_unit_cost") * F.col("qty")).otherwise(
            F.col("line_amount") * ratio)
        estimated = F.col("_unit_cost").isNull()
    else:
        cost = F.col("line_amount") * ratio
        estimated = F.lit(True)
    amount = F.col("line_amount")
    return pos.groupBy("store_id", "business_date").agg(
        F.sum(amount).alias("sales"), F.sum(cost).alias("cost"),
        F.count_distinct("txn_id").alias("transactions"), F.bool_or(estimated).alias("cost_estimated"),
        F.sum(F.when(F.col("tender_type") == "CARD", amount)).alias("card_net"),
        F.sum(F.when(F.col("tender_type") == "CASH", amount)).alias("cash_net"))


def build_daily_sales(pos_daily: DataFrame | None, extra: list[DataFrame] | None = None) -> DataFrame:
    """Sales, cost and volume per store, business day and department: 'Retail' from the registers, if given,
    plus any other department's daily rows (``store_id, business_date, department, sales, cost, transactions,
    cost_estimated``), such as the café and the auto center. Rounded once, after summing."""
    parts = list(extra or [])
    if pos_daily is not None:
        parts.insert(0, pos_daily.select("store_id", "business_date", F.lit("Retail").alias("department"), "sales",
                                         "cost", "transactions", "cost_estimated"))
    rows = stack_sources(parts)
    return rows.select("store_id", "business_date", monday_week("business_date").alias("week_start"), "department",
                       F.round("sales", 2).cast("decimal(22,2)").alias("net_sales"),
                       F.round("cost", 2).cast("decimal(22,2)").alias("cost"),
                       F.col("transactions").cast("bigint"), "cost_estimated")


def build_sales_vs_ledger(daily: DataFrame, journal: DataFrame, tol=TOLERANCE) -> DataFrame:
    """Register sales against ledger revenue per store, day and department, with each gap explained as
    timing, wrong store, wrong department or unexplained."""
    pos = daily.select(F.col("store_id").alias("_ps"), F.col("business_date").alias("_pd"),
                       F.col("department").alias("_pdept"), F.col("net_sales").alias("_pos"))
    gl = (journal.filter(F.col("is_revenue"))
          .groupBy(F.col("store_id").alias("_gs"), F.col("posting_date").alias("_gd"), F.col("department").alias("_gdept"))
          .agg(F.sum("net_credit").alias("_gl")))
    cond = (F.col("_ps") == F.col("_gs")) & (F.col("_pd") == F.col("_gd")) & (F.col("_pdept") == F.col("_gdept"))
    j = pos.join(gl, cond, "full").select(
        F.coalesce("_ps", "_gs").alias("store_id"), F.coalesce("_pd", "_gd").alias("business_date"),
        F.coalesce("_pdept", "_gdept").alias("department"),
        F.coalesce("_pos", F.lit(0)).cast("decimal(22,2)").alias("pos_sales"),
        F.coalesce("_gl", F.lit(0)).cast("decimal(22,2)").alias("gl_sales"))
    j = j.withColumn("difference", (F.col("gl_sales") - F.col("pos_sales")).cast("decimal(22,2)"))
    out_tol = F.abs(F.col("difference")) > tol
    rules = [
        ("timing", {"equal": ["store", "department"], "date_offsets": [-1, 1]}),
        ("wrong_store", {"equal": ["department"], "differ": ["store"]}),
        ("wrong_department", {"equal": ["store"], "differ": ["department"]}),
    ]
    best = offset_candidates(j.filter(out_tol), {"store": "store_id", "department": "department",
                                                 "date": "business_date"}, rules, "difference", tol)
    keys = ["store_id", "department", "business_date"]
    bj = best.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "offset_status", "counterpart_date",
                     "counterpart_store", "counterpart_department")
    cond = [F.col(k) == F.col(f"_b_{k}") for k in keys]
    r = j.join(bj, cond, "left")
    status = (F.when(~out_tol, F.lit("matched")).otherwise(F.coalesce("offset_status", F.lit("unexplained"))))
    return r.select(
        "store_id", "business_date", monday_week("business_date").alias("week_start"), "department",
        "pos_sales", "gl_sales", "difference", status.alias("match_status"),
        (out_tol & (F.col("offset_status").isNull() | (F.col("difference") < 0))).alias("is_exception"),
        "counterpart_date", "counterpart_store", "counterpart_department")


def _taxed_daily(pos_daily: DataFrame, stores: DataFrame, tender_col: str) -> DataFrame:
    """Per store and day: the day's tender total grossed up by the store's tax rate (rounded later, once).
    Lines of unknown stores have no rate and are left out."""
    tax = stores.select("store_id", "sales_tax_rate")
    return (pos_daily.filter(F.col(tender_col).isNotNull()).join(tax, "store_id", "inner")
            .select("store_id", "business_date",
                    (F.col(tender_col) * (F.lit(1) + F.col("sales_tax_rate"))).alias("_gross")))


def build_card_vs_bank(pos_daily: DataFrame | None, bank: DataFrame, stores: DataFrame, processors: DataFrame,
                       extra_gross: DataFrame | None = None, tol=TOLERANCE) -> DataFrame:
    """Expected card settlements per processor, store and batch date against bank deposits.

    ``extra_gross`` adds further (processor, store_id, batch_date, gross) rows, such as auto-center work
    orders or café batches, when those systems are present. Without registers, these are all."""
    parts = []
    if pos_daily is not None:
        parts.append(_taxed_daily(pos_daily, stores, "card_net").select(
            F.lit("PEACHPAY").alias("processor"), "store_id", F.col("business_date").alias("batch_date"), "_gross"))
    if extra_gross is not None:
        parts.append(extra_gross.select("processor", "store_id", "batch_date", F.col("gross").alias("_gross")))
    expected = (stack_sources(parts).groupBy("processor", "store_id", "batch_date")
                .agg(F.round(F.sum("_gross"), 2).cast("decimal(22,2)").alias("card_gross")))
    dep = bank.filter(F.col("processor").isin("PEACHPAY", "TABLESIDE")).select(
        F.col("processor").alias("_dp"), F.col("store_id").alias("_ds"), F.col("batch_date").alias("_db"),
        F.col("post_date").alias("deposit_date"), F.col("amount").alias("deposit_amount"), "bank_line_id")
    e = expected.select(F.col("processor").alias("_ep"), F.col("store_id").alias("_es"),
                        F.col("batch_date").alias("_eb"), "card_gross")
    cond = (F.col("_ep") == F.col("_dp")) & (F.col("_es") == F.col("_ds")) & (F.col("_eb") == F.col("_db"))
    j = e.join(dep, cond, "full").select(
        F.coalesce("_ep", "_dp").alias("processor"), F.coalesce("_es", "_ds").alias("store_id"),
        F.coalesce("_eb", "_db").alias("batch_date"), "card_gross", "deposit_amount", "deposit_date",
        "bank_line_id")
    j = j.join(F.broadcast(processors), "processor", "inner")
    gross, rate, dep_amt = F.col("card_gross"), F.col("contract_fee_rate"), F.col("deposit_amount")
    j = j.withColumn("expected_deposit", (gross - F.round(gross * rate, 2)).cast("decimal(22,2)"))
    j = j.withColumn("difference", (dep_amt - F.col("expected_deposit")).cast("decimal(22,2)"))
    j = j.withColumn("days_to_deposit", F.datediff("deposit_date", "batch_date").cast("int"))
    implied = F.when((gross > 0) & dep_amt.isNotNull(),
                     F.round((gross - dep_amt) / gross, 5)).cast("decimal(12,5)")
    j = j.withColumn("implied_fee_rate", implied)
    gap = F.col("implied_fee_rate") - rate
    fee_like = (F.col("difference") < -tol) & gap.between(F.lit(FEE_GAP_LOW).cast("decimal(9,6)"),
                                                          F.lit(FEE_GAP_HIGH).cast("decimal(9,6)"))
    j = j.withColumn("_fee_like", F.coalesce(fee_like, F.lit(False)))
    # Fee creep shows as a run of similar shortfalls: count fee-like batches within +-7 days per
    # processor and store.
    j = count_nearby(j, ["processor", "store_id"], "batch_date", F.col("_fee_like"), FEE_RUN_DAYS, "_nearby")
    absdiff = F.abs(F.col("difference"))
    status = (F.when(gross.isNull(), "unexpected_deposit").when(dep_amt.isNull(), "missing")
              .when((absdiff <= tol) & (F.col("days_to_deposit") > LATE_AFTER_DAYS), "late")
              .when(absdiff <= tol, "matched")
              .when(F.col("_fee_like") & (F.col("_nearby") >= FEE_RUN_MIN), "fee_above_contract")
              .when(F.col("difference") < 0, "short").otherwise("over"))
    return j.select("processor", "store_id", "batch_date", monday_week("batch_date").alias("week_start"),
                    "card_gross", "contract_fee_rate", "expected_deposit", "deposit_amount", "deposit_date",
                    "days_to_deposit", "difference", "implied_fee_rate", "bank_line_id",
                    status.alias("match_status"))


def build_cash_vs_bank(pos_daily: DataFrame | None, bank: DataFrame, stores: DataFrame,
                       extra_cash: DataFrame | None = None, tol=TOLERANCE) -> DataFrame:
    """Each store's daily cash, tax included, against the armored-car deposit for that day.

    ``extra_cash`` adds (store_id, business_date, gross) rows from other tills when present. Without
    registers, these are all."""
    parts = [_taxed_daily(pos_daily, stores, "cash_net")] if pos_daily is not None else []
    if extra_cash is not None:
        parts.append(extra_cash.select("store_id", "business_date", F.col("gross").alias("_gross")))
    expected = (stack_sources(parts).groupBy("store_id", "business_date")
                .agg(F.round(F.sum("_gross"), 2).cast("decimal(22,2)").alias("expected_cash")))
    dep = bank.filter(F.col("processor") == "ARMORED").select(
        "store_id", F.col("batch_date").alias("business_date"), F.col("amount").alias("deposit_amount"),
        F.col("post_date").alias("deposit_date"), "bank_line_id")
    j = match_with_tolerance(expected, dep, ["store_id", "business_date"], "expected_cash", "deposit_amount", tol)
    return j.select("store_id", "business_date", monday_week("business_date").alias("week_start"),
                    "expected_cash", "deposit_amount", "deposit_date", "difference", "bank_line_id",
                    "match_status")


def _severity(amount, status, timing) -> F.Column:
    return (F.when(timing, "Low").when((status == "missing") | (amount >= SEVERITY_HIGH), "High")
            .when(amount >= SEVERITY_MEDIUM, "Medium").otherwise("Low"))


def _fmt(template: str, *cols) -> F.Column:
    return F.format_string(template, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


LEDGER_COLUMNS = ["exception_id", "check_name", "exception_type", "week_start", "business_date", "store_id",
                  "store", "department", "issue", "detail", "amount", "likely_source", "suggested_action",
                  "severity", "is_timing"]


def _ledger_rows(df: DataFrame, check: str, key_parts: list, date_col: str, department, amount, issue, detail,
                 source, action, timing) -> DataFrame:
    out = df.select(
        hashed_key(F.lit(check), *key_parts).alias("exception_id"), F.lit(check).alias("check_name"),
        F.col("match_status").alias("exception_type"), monday_week(date_col).alias("week_start"),
        F.col(date_col).alias("business_date"), "store_id", department.alias("department"),
        issue.alias("issue"), detail.alias("detail"), amount.cast("decimal(22,2)").alias("amount"),
        source.alias("likely_source"), action.alias("suggested_action"),
        F.coalesce(timing, F.lit(False)).alias("is_timing"))
    return out.withColumn("severity", _severity(F.col("amount"), F.col("exception_type"), F.col("is_timing")))


def _by_status(texts: dict[str, str], otherwise: str) -> F.Column:
    return F.coalesce(*[F.when(F.col("match_status") == k, F.lit(v)) for k, v in texts.items()], F.lit(otherwise))


def _money(c: str) -> F.Column:
    return F.coalesce(money_text(F.col(c)), F.lit("nothing"))


def sales_exceptions(r: DataFrame) -> DataFrame:
    """Days on which a department's books differ from what its registers sold."""
    too_much = F.col("difference") > 0
    where = F.coalesce(F.col("counterpart_date").cast("string"), "counterpart_store", "counterpart_department")
    issue = F.when(F.col("match_status") == "unexplained", F.when(too_much, "More booked than sold").otherwise("Less booked than sold")).otherwise(
        _by_status({"timing": "Booked on another day", "wrong_store": "Booked for another store"}, "Booked for another department"))
    detail = F.concat(_fmt("Sold: %s. Booked: %s.", _money("pos_sales"), _money("gl_sales")),
                      F.coalesce(F.concat(F.lit(" Same amount, other sign: "), where, F.lit(".")), F.lit("")))
    source = _by_status({"timing": "Booking date", "wrong_store": "Store on the booking", "wrong_department": "Account on the booking"}, "Booking by hand or none")
    action = _by_status({"timing": "Leave it, both days even out", "wrong_store": "Rebook for the store that sold",
                         "wrong_department": "Rebook on the department's account"}, "Ask accounting for the day's vouchers")
    return _ledger_rows(r.filter(F.col("is_exception")), CHECK_SALES,
                        [F.col("store_id"), F.col("business_date"), F.col("department")], "business_date",
                        F.col("department"), F.abs("difference"), issue, detail, source, action, F.col("match_status") == "timing")


def card_exceptions(c: DataFrame) -> DataFrame:
    """Card batches whose money came late, in another amount or not at all, and deposits without a batch."""
    s = F.col("match_status")
    amount = (F.when(s == "missing", F.col("expected_deposit"))
              .when(s.isin("late", "unexpected_deposit"), F.col("deposit_amount"))
              .otherwise(F.abs(F.col("difference"))))
    dept = F.when(F.col("processor") == "PEACHPAY", F.lit("Retail & Auto Center")).otherwise(F.lit("Café"))
    issue = _by_status({"missing": "No money for a card batch", "late": "Money for a card batch took long", "fee_above_contract": "Higher card fee than agreed",
                        "short": "Too little money for a card batch", "over": "Too much money for a card batch"}, "Card money without a batch")
    detail = _fmt("Due: %s. Paid: %s.", _money("expected_deposit"), _money("deposit_amount"))
    action = _by_status({"missing": "Ask the processor where the money is", "late": "Leave it, the money is there",
                         "fee_above_contract": "Ask the processor for the difference"}, "Compare with the processor's statement")
    return _ledger_rows(c.filter(s != "matched"), CHECK_CARD,
                        [F.col("processor"), F.col("store_id"), F.col("batch_date")], "batch_date", dept, amount,
                        issue, detail, F.col("processor"), action, s == "late")


def cash_exceptions(c: DataFrame) -> DataFrame:
    """Days whose cash takings and bank deposit differ."""
    s = F.col("match_status")
    amount = F.coalesce(F.abs(F.col("difference")), F.col("expected_cash"), F.col("deposit_amount"))
    issue = _by_status({"missing": "The day's cash is not at the bank", "short": "Less cash at the bank than taken",
                        "over": "More cash at the bank than taken"}, "Cash at the bank, none taken")
    return _ledger_rows(c.filter(s != "matched"), CHECK_CASH, [F.col("store_id"), F.col("business_date")],
                        "business_date", F.lit("All departments"), amount, issue,
                        _fmt("Taken: %s. At the bank: %s.", _money("expected_cash"), _money("deposit_amount")),
                        F.lit("Tills or transport"), F.lit("Count again with the store manager"), F.lit(False))


def system_exceptions(rows: DataFrame, check: str) -> DataFrame:
    """Ledger rows for a check whose per-item rows carry their own texts and item key (``_key``); never timing."""
    out = rows.select(
        hashed_key(F.lit(check), "_key").alias("exception_id"), F.lit(check).alias("check_name"),
        F.col("match_status").alias("exception_type"), "week_start",
        "business_date", "store_id", "department", "issue", "detail", F.col("amount").cast("decimal(22,2)"),
        "likely_source", "suggested_action", F.lit(False).alias("is_timing"))
    return out.withColumn("severity", _severity(F.col("amount"), F.col("exception_type"), F.col("is_timing")))


def build_exception_ledger(parts: list[DataFrame], stores: DataFrame) -> DataFrame:
    """Union of the per-check exception rows with the store's city."""
    city = stores.select("store_id", F.col("city").alias("store"))
    return stack_sources(parts).join(city, "store_id", "left").select(*LEDGER_COLUMNS)


def build_check_summary(items: list[tuple[str, DataFrame]], ledger: DataFrame) -> DataFrame:
    """Per check and week: items checked and matched, match rate, exceptions, open and timing amounts."""
    item_rows = stack_sources([df.select(F.lit(name).alias("check_name"), "week_start", "match_status")
                               for name, df in items])
    counts = item_rows.groupBy("check_name", "week_start").agg(
        F.count(F.lit(1)).alias("items_checked"), F.count_if(F.col("match_status") == "matched").alias("items_matched"))
    exc = ledger.groupBy(F.col("check_name").alias("_c"), F.col("week_start").alias("_w")).agg(
        F.count(F.lit(1)).alias("exceptions"), F.count_if(~F.col("is_timing")).alias("open_exceptions"),
        F.sum(F.when(~F.col("is_timing"), F.col("amount"))).alias("open_amount"),
        F.sum(F.when(F.col("is_timing"), F.col("amount"))).alias("timing_amount"))
    cond = (F.col("check_name") == F.col("_c")) & F.col("week_start").eqNullSafe(F.col("_w"))
    j = counts.join(exc, cond, "left")
    return j.select(
        "check_name", "week_start", F.col("items_checked").cast("bigint"), F.col("items_matched").cast("bigint"),
        exact_ratio(F.col("items_matched"), F.col("items_checked"), 4).alias("match_rate"),
        F.coalesce("exceptions", F.lit(0)).cast("bigint").alias("exceptions"),
        F.coalesce("open_exceptions", F.lit(0)).cast("bigint").alias("open_exceptions"),
        F.coalesce("open_amount", F.lit(0)).cast("decimal(22,2)").alias("open_amount"),
        F.coalesce("timing_amount", F.lit(0)).cast("decimal(22,2)").alias("timing_amount"))


def build_weekly_scorecard(daily: DataFrame, ledger: DataFrame) -> DataFrame:
    g = daily.groupBy("week_start", "store_id", "department").agg(
        F.round(F.sum("net_sales"), 2).cast("decimal(22,2)").alias("net_sales"),
        F.round(F.sum("cost"), 2).cast("decimal(22,2)").alias("cost"),
        F.sum("transactions").cast("bigint").alias("transactions"))
    opened = (ledger.filter(~F.col("is_timing"))
              .groupBy(F.col("week_start").alias("_w"), F.col("store_id").alias("_s"), F.col("department").alias("_d"))
              .agg(F.count(F.lit(1)).alias("open_exceptions"), F.sum("amount").alias("open_amount")))
    cond = ((F.col("week_start") == F.col("_w")) & (F.col("store_id") == F.col("_s"))
            & (F.col("department") == F.col("_d")))
    j = g.join(opened, cond, "left")
    margin = (F.col("net_sales") - F.col("cost")).cast("decimal(22,2)")
    return j.select(
        "week_start", "store_id", "department", "net_sales", "cost", margin.alias("gross_margin"),
        exact_ratio(margin, F.col("net_sales"), 4, 10).alias("gross_margin_pct"), "transactions",
        F.coalesce("open_exceptions", F.lit(0)).cast("bigint").alias("open_exceptions"),
        F.coalesce("open_amount", F.lit(0)).cast("decimal(22,2)").alias("open_amount"))


class ReconciliationModels:
    """Lazily staged tables and marts of one set of store, register, ledger and bank extracts.

    ``systems`` optionally adds the store's other extracts as raw DataFrames, keyed ``products``,
    ``price_book``, ``auto_part_xref``, ``cafe_menu``, ``cafe_shift_sales``, ``cafe_shift_tenders``,
    ``auto_work_order_lines`` and ``inventory_movements``; the marts then include their departments,
    takings and checks."""

    def __init__(self, spark: SparkSession, tables_dir: str, systems: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.systems = systems or {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def stores(self) -> DataFrame:
        return self.raw("store_xref")

    @cached_property
    def pos(self) -> DataFrame:
        return stage_pos_lines(self.raw("pos_lines"), self.stores)

    @cached_property
    def journal(self) -> DataFrame:
        return stage_gl_journal(self.raw("gl_journal"), self.stores, accounts_table(self.spark))

    @cached_property
    def bank(self) -> DataFrame:
        return stage_bank_transactions(self.raw("bank_transactions"), self.stores)

    def reports_base(self) -> "ReconciliationModels":
        """Checkpoint the shared staged inputs (daily register totals, bank lines) before building several
        marts from them in one plan."""
        self.__dict__["pos_daily"] = materialize(self.pos_daily)
        self.__dict__["bank"] = materialize(self.bank)
        return self

    def as_of(self, day: str) -> "ReconciliationModels":
        """The same store as it was known at the end of ``day``: later register days, ledger and bank lines are left out."""
        then = ReconciliationModels(self.spark, self.tables_dir, self.systems)
        last = F.lit(day).cast("date")
        then.__dict__.update(stores=self.stores, pos_daily=self.pos_daily.filter(F.col("business_date") <= last),
                             journal=self.journal.filter(F.col("posting_date") <= last),
                             bank=self.bank.filter(F.col("post_date") <= last))
        return then

    @cached_property
    def products(self) -> DataFrame | None:
        raw = self.systems.get("products")
        return stage_products(raw) if raw is not None else None

    @cached_property
    def price_book(self) -> DataFrame | None:
        raw = self.systems.get("price_book")
        return stage_price_book(raw) if raw is not None else None

    @cached_property
    def cafe_sales(self) -> DataFrame | None:
        raw, menu = self.systems.get("cafe_shift_sales"), self.systems.get("cafe_menu")
        return stage_cafe_sales(raw, self.stores, menu) if raw is not None and menu is not None else None

    @cached_property
    def cafe_tenders(self) -> DataFrame | None:
        raw = self.systems.get("cafe_shift_tenders")
        return stage_cafe_tenders(raw, self.stores) if raw is not None else None

    @cached_property
    def auto_lines(self) -> DataFrame | None:
        raw, xref = self.systems.get("auto_work_order_lines"), self.systems.get("auto_part_xref")
        return stage_auto_lines(raw, self.stores, stage_part_xref(xref)) if raw is not None and xref is not None else None

    @cached_property
    def movements(self) -> DataFrame | None:
        raw = self.systems.get("inventory_movements")
        return stage_inventory_movements(raw, self.stores) if raw is not None else None

    @cached_property
    def pos_daily(self) -> DataFrame:
        return build_pos_daily(self.pos, self.products)

    @cached_property
    def daily(self) -> DataFrame:
        extra = []
        if self.cafe_sales is not None:
            extra.append(cafe_daily_sales(self.cafe_sales))
        if self.auto_lines is not None:
            extra.append(auto_daily_sales(self.auto_lines, self.products))
        return build_daily_sales(self.pos_daily, extra)

    @cached_property
    def parts_vs_inventory(self) -> DataFrame | None:
        if self.auto_lines is None or self.products is None or self.movements is None:
            return None
        return build_auto_parts_vs_inventory(self.auto_lines, self.products, self.movements)

    @cached_property
    def product_master(self) -> DataFrame | None:
        if self.products is None or self.price_book is None:
            return None
        return build_product_master(self.pos, self.products, self.price_book)

    @cached_property
    def sales_vs_ledger(self) -> DataFrame:
        return build_sales_vs_ledger(self.daily, self.journal)

    @cached_property
    def card_vs_bank(self) -> DataFrame:
        return build_card_vs_bank(self.pos_daily, self.bank, self.stores, processors_table(self.spark),
                                  card_gross_inputs(self.auto_lines, self.cafe_tenders, self.stores))

    @cached_property
    def cash_vs_bank(self) -> DataFrame:
        return build_cash_vs_bank(self.pos_daily, self.bank, self.stores,
                                  cash_inputs(self.auto_lines, self.cafe_tenders, self.stores))

    @cached_property
    def ledger(self) -> DataFrame:
        """The exception ledger. Its inputs (the three reconciliations over the daily register totals and
        the numbered bank lines) are checkpointed once, since the summaries and reports read them
        several times over."""
        self.reports_base()
        sales = materialize(self.sales_vs_ledger)
        card = materialize(self.card_vs_bank)
        cash = materialize(self.cash_vs_bank)
        self.__dict__.update(sales_vs_ledger=sales, card_vs_bank=card, cash_vs_bank=cash)
        return materialize(self.build_ledger())

    def build_ledger(self) -> DataFrame:
        """The exception ledger over the current reconciliation marts (without writing anything)."""
        parts = [sales_exceptions(self.sales_vs_ledger), card_exceptions(self.card_vs_bank),
                 cash_exceptions(self.cash_vs_bank)]
        if self.parts_vs_inventory is not None:
            parts.append(system_exceptions(parts_exceptions(self.parts_vs_inventory), CHECK_PARTS))
        if self.product_master is not None:
            parts.append(system_exceptions(master_exceptions(self.product_master), CHECK_MASTER))
        return build_exception_ledger(parts, self.stores)

    @cached_property
    def check_summary(self) -> DataFrame:
        ledger = self.ledger
        items = [(CHECK_SALES, self.sales_vs_ledger), (CHECK_CARD, self.card_vs_bank), (CHECK_CASH, self.cash_vs_bank)]
        if self.parts_vs_inventory is not None:
            items.append((CHECK_PARTS, self.parts_vs_inventory))
        if self.product_master is not None:
            items.append((CHECK_MASTER, self.product_master))
        return build_check_summary(items, ledger)

    @cached_property
    def scorecard(self) -> DataFrame:
        return build_weekly_scorecard(self.daily, self.ledger)


# --- query entry points ----------------------------------------------------------------------------------

def stg_pos_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed register lines mapped to stores, with business date and eight-digit SKU."""
    return ReconciliationModels(spark, tables_dir).pos


def stg_gl_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ledger lines with store, department, revenue flag and net credit."""
    return ReconciliationModels(spark, tables_dir).journal


def stg_bank_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank credits parsed into processor, store and batch date, numbered gap-free."""
    return ReconciliationModels(spark, tables_dir).bank


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store dimension without merchant ids or tax rate."""
    return build_dim_store(ReconciliationModels(spark, tables_dir).stores)


def daily_department_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, cost and transactions per store, business day and department."""
    return ReconciliationModels(spark, tables_dir).daily


def control_totals(pos: DataFrame | None, daily: DataFrame, tol: str = "0.01", cafe_sales: DataFrame | None = None,
                   auto_lines: DataFrame | None = None) -> DataFrame:
    """Departments whose source sales total did not reach the daily sales mart (to the cent)."""
    sources = []
    if pos is not None:
        sources.append(pos.agg(F.sum("line_amount").alias("source_total")).select(
            F.lit("Retail").alias("department"), "source_total"))
    if cafe_sales is not None:
        sources.append(cafe_sales.agg(F.sum("net_sales").alias("source_total")).select(
            F.lit("Café").alias("department"), "source_total"))
    if auto_lines is not None:
        sources.append(auto_lines.agg(F.sum("amount").alias("source_total")).select(
            F.lit("Auto Center").alias("department"), "source_total"))
    # Both sides are stacked and summed per department: no join, one row per department.
    src = stack_sources(sources).select("department", "source_total", F.lit(None).cast("decimal(22,2)").alias("m"))
    mart = daily.select("department", F.lit(None).cast("decimal(22,2)").alias("source_total"),
                        F.col("net_sales").alias("m"))
    both = src.unionByName(mart).groupBy("department").agg(
        F.sum("source_total").cast("decimal(22,2)").alias("source_total"),
        F.sum("m").cast("decimal(22,2)").alias("mart_total"), F.count("source_total").alias("_has_source"))
    return both.filter((F.col("_has_source") > 0) & (
        F.col("mart_total").isNull()
        | (F.abs(F.col("source_total") - F.col("mart_total")) > F.lit(tol).cast("decimal(3,2)")))
    ).select("department", "source_total", "mart_total")


def sales_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of sales conservation between register lines and the daily sales mart."""
    m = ReconciliationModels(spark, tables_dir)
    return control_totals(m.pos, m.daily, cafe_sales=m.cafe_sales, auto_lines=m.auto_lines)


def unidentified_deposits(bank: DataFrame) -> DataFrame:
    return (bank.filter((F.col("processor") != "OTHER") & (F.col("store_id").isNull() | F.col("batch_date").isNull()))
            .select("bank_line_id", "description", "processor", "store_id", "batch_date"))


def deposits_identified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits from known processors that lack a store or batch date (violations only)."""
    return unidentified_deposits(ReconciliationModels(spark, tables_dir).bank)


def recon_sales_vs_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register sales against ledger revenue, with each gap explained."""
    return ReconciliationModels(spark, tables_dir).sales_vs_ledger


def recon_card_vs_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card settlements against bank deposits, net of contract fees."""
    return ReconciliationModels(spark, tables_dir).card_vs_bank


def recon_cash_vs_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cash takings against armored-car deposits."""
    return ReconciliationModels(spark, tables_dir).cash_vs_bank


def exception_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reconciliation problem with amount, severity, likely source and next step."""
    return ReconciliationModels(spark, tables_dir).ledger


def check_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check and week: items, matches, match rate, open and timing amounts."""
    return ReconciliationModels(spark, tables_dir).check_summary


def weekly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, store and department: sales, cost, margin, volume and open exceptions."""
    return ReconciliationModels(spark, tables_dir).scorecard


def invalid_exception_amounts(ledger: DataFrame) -> DataFrame:
    return (ledger.filter(F.col("amount").isNull() | (F.col("amount") < 0))
            .select("exception_id", "check_name", "amount"))


def exception_amounts_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions with a missing or negative amount (violations only)."""
    return invalid_exception_amounts(ReconciliationModels(spark, tables_dir).ledger)


def suite(m: ReconciliationModels) -> list[ck.Check]:
    """The reconciliation data tests."""
    stores, bank, daily, ledger = m.stores, m.bank, m.daily, m.ledger
    sales, card, cash, summary, scorecard = m.sales_vs_ledger, m.card_vs_bank, m.cash_vs_bank, m.check_summary, m.scorecard
    C = ck.Check
    return [
        C("store_xref.store_id:unique", stores, "unique", ["store_id"]),
        C("store_xref.store_id:not_null", stores, "not_null", ["store_id"]),
        C("stg_bank_transactions.bank_line_id:unique", bank, "unique", ["bank_line_id"]),
        C("stg_bank_transactions.processor:accepted_values", bank, "accepted_values", ["processor"],
          values=("PEACHPAY", "TABLESIDE", "ARMORED", "OTHER")),
        C("daily_department_sales.store_id,business_date,department:unique_combination", daily,
          "unique_combination", ["store_id", "business_date", "department"]),
        C("recon_sales_vs_ledger.store_id,business_date,department:unique_combination", sales,
          "unique_combination", ["store_id", "business_date", "department"]),
        C("recon_sales_vs_ledger.match_status:accepted_values", sales, "accepted_values", ["match_status"],
          values=SALES_STATUSES),
        C("recon_card_vs_bank.processor,store_id,batch_date:unique_combination", card, "unique_combination",
          ["processor", "store_id", "batch_date"]),
        C("recon_card_vs_bank.match_status:accepted_values", card, "accepted_values", ["match_status"],
          values=CARD_STATUSES),
        C("recon_cash_vs_bank.store_id,business_date:unique_combination", cash, "unique_combination",
          ["store_id", "business_date"]),
        C("recon_cash_vs_bank.match_status:accepted_values", cash, "accepted_values", ["match_status"],
          values=CASH_STATUSES),
        C("check_summary.check_name,week_start:unique_combination", summary, "unique_combination",
          ["check_name", "week_start"]),
        C("check_summary.match_rate:between_0_and_1", summary, "between_0_and_1", ["match_rate"]),
        C("weekly_scorecard.week_start,store_id,department:unique_combination", scorecard, "unique_combination",
          ["week_start", "store_id", "department"]),
        C("exception_ledger.exception_id:unique", ledger, "unique", ["exception_id"]),
        C("exception_ledger.exception_id:not_null", ledger, "not_null", ["exception_id"]),
        C("exception_ledger.severity:accepted_values", ledger, "accepted_values", ["severity"],
          values=("High", "Medium", "Low")),
    ]


def reconciliation_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reconciliation data test with its violation count (0 passes)."""
    # The ledger writes what it is built from, once.
    return ck.audit(ReconciliationModels(spark, tables_dir), ("journal", "ledger", "daily", "check_summary", "scorecard"), suite)


def _violation_count(name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations")


@warehouse.leaves_only_results
def reconciliation_build(spark: SparkSession, tables_dir: str, root: str | None = None,
                         systems: dict[str, DataFrame] | None = None) -> DataFrame:
    """The whole store-to-bank job: stage, reconcile, build the ledger and summaries, test, publish.

    Every staged table and mart is written once into the run folder and the next step reads the written
    copy. ``systems`` adds the store's other extracts (see ``ReconciliationModels``). Returns the exception
    ledger of this run whether or not it was published."""
    m = ReconciliationModels(spark, tables_dir, systems)
    run = warehouse.new_run(spark, "reconciliation", root)
    warehouse.audit_and_publish(spark, "reconciliation", run, write_reconciliation(m, run), root)
    return m.ledger


def write_reconciliation(m: ReconciliationModels, run: str) -> DataFrame:
    """Write every staged table and mart of ``m`` into the folder ``run`` and return the results of all data tests."""

    def keep(prop: str, name: str, partition_by: list[str] | None = None) -> DataFrame | None:
        value = getattr(m, prop)
        if value is None:
            return None
        saved = warehouse.save_table(value, run, name, partition_by)
        m.__dict__[prop] = saved
        return saved

    keep("pos", "stg_pos_lines")
    keep("journal", "stg_gl_journal")
    keep("bank", "stg_bank_transactions")
    warehouse.save_table(build_dim_store(m.stores), run, "dim_store")
    for prop, name in (("products", "stg_products"), ("price_book", "stg_price_book"),
                       ("cafe_sales", "stg_cafe_sales"), ("cafe_tenders", "stg_cafe_tenders"),
                       ("auto_lines", "stg_auto_lines"), ("movements", "stg_inventory_movements")):
        keep(prop, name)
    keep("pos_daily", "pos_daily_totals")
    keep("daily", "daily_department_sales")
    keep("sales_vs_ledger", "recon_sales_vs_ledger")
    keep("card_vs_bank", "recon_card_vs_bank")
    keep("cash_vs_bank", "recon_cash_vs_bank")
    keep("parts_vs_inventory", "recon_auto_parts_vs_inventory")
    keep("product_master", "recon_product_master")
    ledger = warehouse.save_table(m.build_ledger(), run, "exception_ledger")
    m.__dict__["ledger"] = ledger
    keep("check_summary", "check_summary")
    keep("scorecard", "weekly_scorecard")
    results = ck.run_suite(suite(m))
    totals = control_totals(m.pos, m.daily, cafe_sales=m.cafe_sales, auto_lines=m.auto_lines)
    return (results.unionByName(_violation_count("sales_control_totals", totals))
            .unionByName(_violation_count("deposits_identified", unidentified_deposits(m.bank)))
            .unionByName(_violation_count("exception_amounts_valid", invalid_exception_amounts(ledger))))
