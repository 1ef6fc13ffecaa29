"""Weekly reconciliation report tables: open-amount trend, KPIs with week-over-week change, digest,
per-check traffic lights, store scorecard, exception worklist and the weekly exception files.

Every week is a grouping key, so one job computes all weeks at once; windows only run over rows that
are already aggregated to a week (weeks, week x check, week x store), never over raw facts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import monday_week
from tidemark.operators.metrics import label_rank, ratio, top_member
from tidemark.plans.reconciliation import CHECKS, LATE_AFTER_DAYS, ReconciliationModels
from tidemark.session import work_dir

SEVERITY_ORDER = ("High", "Medium", "Low")
DEPARTMENTS = ("Retail", "Café", "Auto Center")
FLAT_CHANGE = 0.005
FLAT_MARGIN = 0.0005

EXPORT_COLUMNS = ["exception_id", "severity", "check_name", "business_date", "store", "department", "issue",
                  "detail", "amount", "likely_source", "suggested_action", "is_timing"]


def _weeks(scorecard: DataFrame) -> DataFrame:
    """Distinct report weeks with the previous report week (one row per week)."""
    w = Window.orderBy("week_start")
    return (scorecard.select("week_start").distinct()
            .withColumn("prior_week", F.lag("week_start").over(w)))


def _change(cur, prior) -> F.Column:
    p = F.col(prior).cast("double")
    return F.try_divide(F.col(cur).cast("double") - p, F.nullif(F.abs(p), F.lit(0.0)))


def build_open_amount_trend(scorecard: DataFrame, summary: DataFrame, events: dict | None = None) -> DataFrame:
    weeks = scorecard.select("week_start").distinct()
    opened = summary.groupBy("week_start").agg(F.sum("open_amount").alias("_amt"),
                                                F.sum("open_exceptions").alias("_cnt"))
    out = weeks.join(opened, "week_start", "left").select(
        "week_start", F.coalesce("_amt", F.lit(0)).cast("decimal(22,2)").alias("open_amount"),
        F.coalesce("_cnt", F.lit(0)).cast("bigint").alias("open_exceptions"))
    spark = scorecard.sparkSession
    rows = [(_dt.date.fromisoformat(str(k)) if not isinstance(k, _dt.date) else k, v) for k, v in (events or {}).items()]
    labels = spark.createDataFrame(rows, "week_start date, event_label string")
    return out.join(F.broadcast(labels), "week_start", "left")


def open_amount_trend(spark: SparkSession, tables_dir: str, events: dict | None = None) -> DataFrame:
    """Open exception amount and count per scorecard week, with optional event labels."""
    m = ReconciliationModels(spark, tables_dir)
    return build_open_amount_trend(m.scorecard, m.check_summary, events)


def build_weekly_kpis(scorecard: DataFrame, summary: DataFrame) -> DataFrame:
    sales = scorecard.groupBy("week_start").agg(F.sum("net_sales").cast("decimal(22,2)").alias("sales"),
                                                F.sum("cost").cast("decimal(22,2)").alias("cost"))
    cs = summary.groupBy("week_start").agg(F.sum("items_checked").alias("_items"),
                                           F.sum("items_matched").alias("_matched"),
                                           F.sum("open_amount").alias("_open"))
    j = sales.join(cs, "week_start", "left").select(
        "week_start", "sales", "cost",
        F.when(F.col("sales") == 0, F.lit(0.0)).otherwise(ratio(F.col("sales") - F.col("cost"), F.col("sales")))
        .alias("margin_pct"),
        F.coalesce("_items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("_matched", F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce("_open", F.lit(0)).cast("decimal(22,2)").alias("open_amount"))
    w = Window.orderBy("week_start")
    j = (j.withColumn("_ps", F.lag("sales").over(w)).withColumn("_po", F.lag("open_amount").over(w))
         .withColumn("_pm", F.lag("margin_pct").over(w)))
    sales_change = _change("sales", "_ps")
    open_change = _change("open_amount", "_po")
    margin_change = F.when(F.col("_ps").isNotNull() & (F.col("_ps") != 0),
                           (F.col("margin_pct") - F.col("_pm")) * 100)
    return j.select(
        "week_start", "sales", "cost", "margin_pct", "items", "matched",
        ratio(F.col("matched"), F.col("items")).alias("match_rate"), "open_amount",
        sales_change.alias("sales_change"), (F.abs(sales_change) < FLAT_CHANGE).alias("sales_flat"),
        open_change.alias("open_change"), (F.abs(open_change) < FLAT_CHANGE).alias("open_flat"),
        margin_change.alias("margin_change_pts"),
        F.when(margin_change.isNotNull(), F.abs(F.col("margin_pct") - F.col("_pm")) < FLAT_MARGIN).alias("margin_flat"))


def weekly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly headline numbers with change from the previous report week."""
    m = ReconciliationModels(spark, tables_dir)
    return build_weekly_kpis(m.scorecard, m.check_summary)


def build_weekly_digest(scorecard: DataFrame, summary: DataFrame, ledger: DataFrame) -> DataFrame:
    weeks = scorecard.select("week_start").distinct()
    is_open = ~F.col("is_timing")
    counts = ledger.groupBy("week_start").agg(
        F.count_if(is_open).alias("open_count"),
        F.count_if(is_open & (F.col("severity") == "High")).alias("high_count"),
        F.count_if(F.col("is_timing")).alias("timing_count"),
        F.sum(F.when(is_open, F.col("amount"))).alias("_open_amount"))
    top = top_member(ledger.filter(is_open), ["week_start"], "check_name", "amount", "top_check", "top_check_amount")
    rate = summary.groupBy("week_start").agg(
        ratio(F.sum("items_matched"), F.sum("items_checked")).alias("_rate"))
    j = weeks.join(counts, "week_start", "left").join(top, "week_start", "left").join(rate, "week_start", "left")
    j = j.fillna(0, ["open_count", "high_count", "timing_count"])
    text = F.format_string(
        "Week of %s: %s of reconciled items matched. %d open exceptions worth $%s, %d of them high severity. "
        "Largest open amount: %s. %d timing items will clear on their own.",
        F.col("week_start").cast("string"),
        F.coalesce(F.concat(F.format_number(F.col("_rate") * 100, 1), F.lit("%")), F.lit("no items")),
        F.col("open_count"), F.format_number(F.coalesce(F.col("_open_amount"), F.lit(0)).cast("double"), 2),
        F.col("high_count"), F.coalesce(F.col("top_check"), F.lit("none")), F.col("timing_count"))
    return j.select("week_start", F.col("open_count").cast("bigint"), F.col("high_count").cast("bigint"),
                    F.col("timing_count").cast("bigint"), "top_check",
                    F.col("top_check_amount").cast("decimal(22,2)"), text.alias("summary"))


def weekly_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: open, high-severity and timing counts, the check holding the most open money, a summary."""
    m = ReconciliationModels(spark, tables_dir)
    return build_weekly_digest(m.scorecard, m.check_summary, m.ledger)


def build_check_status(scorecard: DataFrame, summary: DataFrame, ledger: DataFrame) -> DataFrame:
    grid = (scorecard.select("week_start").distinct()
            .withColumn("check_name", F.explode(F.array(*[F.lit(c) for c in CHECKS]))))
    s = summary.select("week_start", "check_name", "items_checked", "items_matched", "open_exceptions", "open_amount")
    high = (ledger.filter(~F.col("is_timing") & (F.col("severity") == "High"))
            .groupBy("week_start", "check_name").agg(F.lit(True).alias("_high")))
    j = grid.join(s, ["week_start", "check_name"], "left").join(high, ["week_start", "check_name"], "left")
    j = j.fillna(0, ["items_checked", "items_matched", "open_exceptions", "open_amount"])
    status = (F.when(F.col("open_exceptions") == 0, "Clean")
              .when(F.coalesce("_high", F.lit(False)), "Action needed").otherwise("Review"))
    return j.select("week_start", "check_name", F.col("items_checked").cast("bigint"),
                    F.col("items_matched").cast("bigint"),
                    ratio(F.col("items_matched"), F.col("items_checked")).alias("match_rate"),
                    F.col("open_exceptions").cast("bigint"), F.col("open_amount").cast("decimal(22,2)"),
                    status.alias("status"))


def check_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic-light status of each reconciliation check for every report week."""
    m = ReconciliationModels(spark, tables_dir)
    return build_check_status(m.scorecard, m.check_summary, m.ledger)


def build_store_scorecard(scorecard: DataFrame, ledger: DataFrame, stores: DataFrame) -> DataFrame:
    weeks = _weeks(scorecard)
    store_ids = stores.select("store_id")
    sc = scorecard.join(store_ids, "store_id", "left_semi").join(weeks, "week_start")
    prior = scorecard.select(F.col("week_start").alias("prior_week"), "store_id", "department",
                             F.col("net_sales").alias("prior_sales"), F.col("cost").alias("_prior_cost"))
    dept = sc.join(prior, ["prior_week", "store_id", "department"], "left")
    dept_rows = dept.select(
        "week_start", "store_id", F.lit("department").alias("level"), "department", "net_sales", "prior_sales",
        _change("net_sales", "prior_sales").alias("sales_change"),
        F.col("gross_margin_pct").cast("double").alias("gross_margin_pct"), "transactions",
        "open_exceptions", "open_amount", F.lit(None).cast("bigint").alias("bank_items"))
    # Store rows: every store for every week. Both sides are small dimensions (weeks x stores).
    # The report weeks as one array (a scalar subquery, bounded by the number of weeks), exploded per store.
    week_list = weeks.select(F.sort_array(F.collect_list("week_start"))).scalar()
    grid = stores.select("store_id", F.explode(week_list).alias("week_start"))
    totals = dept.groupBy("week_start", "store_id").agg(
        F.sum("net_sales").alias("_sales"), F.sum("cost").alias("_cost"), F.sum("prior_sales").alias("_prior"))
    opened = (ledger.filter(~F.col("is_timing")).groupBy("week_start", "store_id").agg(
        F.count(F.lit(1)).alias("_open_n"), F.sum("amount").alias("_open_amt"),
        F.count_if(~F.coalesce(F.col("department").isin(*DEPARTMENTS), F.lit(False))).alias("_bank")))
    st = grid.join(totals, ["week_start", "store_id"], "left").join(opened, ["week_start", "store_id"], "left")
    sales = F.coalesce("_sales", F.lit(0)).cast("decimal(22,2)")
    prior_sales = F.nullif(F.col("_prior"), F.lit(0)).cast("decimal(22,2)")
    store_rows = st.select(
        "week_start", "store_id", F.lit("store").alias("level"), F.lit(None).cast("string").alias("department"),
        sales.alias("net_sales"), prior_sales.alias("prior_sales"),
        F.try_divide(sales.cast("double") - prior_sales.cast("double"),
                     F.nullif(F.abs(prior_sales.cast("double")), F.lit(0.0))).alias("sales_change"),
        ratio(F.col("_sales") - F.col("_cost"), F.col("_sales")).alias("gross_margin_pct"),
        F.lit(None).cast("bigint").alias("transactions"),
        F.coalesce("_open_n", F.lit(0)).cast("bigint").alias("open_exceptions"),
        F.coalesce("_open_amt", F.lit(0)).cast("decimal(22,2)").alias("open_amount"),
        F.coalesce("_bank", F.lit(0)).cast("bigint").alias("bank_items"))
    return dept_rows.unionByName(store_rows)


def store_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department rows and store totals per week with prior-week change and open exceptions."""
    m = ReconciliationModels(spark, tables_dir)
    return build_store_scorecard(m.scorecard, m.ledger, m.stores)


def build_exception_worklist(ledger: DataFrame) -> DataFrame:
    sev = label_rank(F.col("severity"), SEVERITY_ORDER)
    open_rows = ledger.filter(~F.col("is_timing"))
    grp = Window.partitionBy("week_start", "check_name")
    ranked = open_rows.select(
        "week_start", F.lit("open").alias("section"), "check_name",
        F.row_number().over(grp.orderBy(sev, F.col("amount").desc_nulls_last(), F.col("exception_id").asc_nulls_last()))
        .cast("int").alias("item_rank"),
        "exception_id", "severity", "business_date", "store", "amount",
        F.count(F.lit(1)).over(grp).cast("bigint").alias("group_count"),
        F.sum("amount").over(grp).cast("decimal(22,2)").alias("group_total"),
        F.coalesce(F.sum(F.when(F.col("severity") == "Low", F.col("amount"))).over(grp), F.lit(0))
        .cast("decimal(22,2)").alias("low_subtotal"))
    tw = Window.partitionBy("week_start").orderBy(F.col("business_date").asc_nulls_last(),
                                                 F.col("exception_id").asc_nulls_last())
    timing = ledger.filter(F.col("is_timing")).select(
        "week_start", F.lit("timing").alias("section"), "check_name",
        F.row_number().over(tw).cast("int").alias("item_rank"), "exception_id", "severity", "business_date",
        "store", "amount", F.lit(None).cast("bigint").alias("group_count"),
        F.lit(None).cast("decimal(22,2)").alias("group_total"), F.lit(None).cast("decimal(22,2)").alias("low_subtotal"))
    return ranked.unionByName(timing)


def exception_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open exceptions ranked per week and check, and timing items listed apart by date."""
    return build_exception_worklist(ReconciliationModels(spark, tables_dir).ledger)


def export_order(ledger: DataFrame) -> DataFrame:
    """Review order within each week: non-timing first, then High, Medium, Low, then amount descending."""
    w = Window.partitionBy("week_start").orderBy(
        F.col("is_timing").asc_nulls_last(), label_rank(F.col("severity"), SEVERITY_ORDER),
        F.col("amount").desc_nulls_last(), F.col("exception_id").asc_nulls_last())
    return ledger.select("week_start", F.row_number().over(w).cast("int").alias("export_rank"), *EXPORT_COLUMNS)


def write_weekly_files(ranked: DataFrame, out_dir: str) -> None:
    """One headed CSV per week (``week_start=YYYY-MM-DD/``) with rows in review order; replaces earlier files.

    Rows are hash-partitioned on the week, so each week is written by exactly one task, then sorted
    within the partition by week and rank."""
    (ranked.repartition("week_start").sortWithinPartitions("week_start", "export_rank")
     .drop("export_rank")
     .write.mode("overwrite").partitionBy("week_start").option("header", True).csv(out_dir))


def weekly_exception_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the exception ledger as one twelve-column file per week and return the ranked rows."""
    ranked = export_order(ReconciliationModels(spark, tables_dir).ledger)
    out_dir = out_dir or f"{work_dir(spark)}/exports/weekly_exceptions"
    write_weekly_files(ranked, out_dir)
    return ranked


def build_settlement_lag(bank: DataFrame) -> DataFrame:
    """Per processor, store and week of the card batch: deposits, mean and longest days from batch to deposit, and
    how many took longer than the late threshold. Shows settlement drift before it becomes a late item."""
    cards = bank.filter(F.col("processor").isin("PEACHPAY", "TABLESIDE") & F.col("store_id").isNotNull() & F.col("batch_date").isNotNull())
    waits = cards.withColumn("days", F.datediff("post_date", "batch_date"))
    return waits.groupBy("processor", "store_id", monday_week("batch_date").alias("week_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("deposits"), F.avg("days").alias("mean_days_to_deposit"),
        F.max("days").cast("int").alias("max_days_to_deposit"),
        F.count_if(F.col("days") > LATE_AFTER_DAYS).cast("bigint").alias("deposits_after_threshold"))


def settlement_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from card batch to bank deposit per processor, store and week."""
    return build_settlement_lag(ReconciliationModels(spark, tables_dir).bank)


def exception_follow_up(spark: SparkSession, tables_dir: str, previous: str = "2026-05-31",
                        current: str = "2026-06-07") -> DataFrame:
    """Open exceptions of two review dates, each worked out from what was known at the end of that day: ``new``
    ones, those still ``open`` and those ``cleared`` since. Exceptions without an id can't be followed."""
    known = ReconciliationModels(spark, tables_dir).reports_base()

    def open_rows(day: str, column: str) -> DataFrame:
        rows = known.as_of(day).build_ledger().filter(~F.col("is_timing") & F.col("exception_id").isNotNull())
        return rows.select("exception_id", "check_name", "business_date", "store_id", F.lit(column).alias("at"), "amount")

    def amount_at(column: str) -> F.Column:
        return F.sum(F.when(F.col("at") == column, F.col("amount"))).cast("decimal(22,2)").alias(column)

    both = open_rows(previous, "previous_amount").unionByName(open_rows(current, "current_amount"))
    found = both.groupBy("exception_id").agg(
        *[F.max(c).alias(c) for c in ("check_name", "business_date", "store_id")], amount_at("previous_amount"),
        amount_at("current_amount"), F.min("at").alias("_first"), F.max("at").alias("_last"))
    status = (F.when(F.col("_first") != F.col("_last"), "open").when(F.col("_last") == "previous_amount", "cleared")
              .otherwise("new"))
    return found.withColumn("status", status).drop("_first", "_last")
