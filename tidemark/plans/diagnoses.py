"""Visit diagnoses: repair diagnosis code formatting, label every visit with one quality status, and build
the diagnosis marts - monthly code cube, top-10 codes with month-over-month change, and weekly influenza
share against an off-season baseline - plus the explorer queries and the surveillance comparison.

Every query function takes ``(spark, tables_dir)``; ``tables_dir`` holds ``facilities``, ``dx_codes``,
``encounters`` and ``ili_weekly`` as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import is_quiet_month, month_start, season_start_year, sunday_week, try_iso_date
from tidemark.functions.text import blank_to_null, upper_trim
from tidemark.operators import checks as ck
from tidemark.operators.cleanse import band, classify, flag_duplicates, repair_codes
from tidemark.operators.match import flag_membership
from tidemark.operators.metrics import baseline_alerts, change_vs_prior_month, exact_ratio, ratio, share_of_total, \
    top_n_per_group, with_all_member
from tidemark.plans.attendance import reject_rate, reject_rate_check
from tidemark.sources import warehouse
from tidemark.sources.tables import read_table

DQ_STATUSES = ("duplicate", "invalid_date", "unknown_facility", "missing_code", "invalid_code", "valid")

STATUS_DESCRIPTIONS = {
    "duplicate": "The same visit came more than once; one row counts",
    "invalid_date": "No real date, or not in the two years covered",
    "unknown_facility": "We have no such facility",
    "missing_code": "The visit came without a diagnosis",
    "invalid_code": "The diagnosis is unknown even with its spelling repaired",
    "valid": "Counts in all reports",
}

# Extract window of visit dates, inclusive.
WINDOW_START = "2024-10-01"
WINDOW_END = "2026-09-30"

# Age bands: upper bounds (exclusive) and labels; a missing age falls in the last band.
AGE_EDGES = (5, 18, 45, 65)
AGE_GROUPS = ("0-4", "5-17", "18-44", "45-64", "65+")

ALL = "ALL"
BASELINE_FLOOR = 0.01
BASELINE_SIGMAS = 2


def _desc_map(mapping: dict, c: str) -> F.Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(F.col(c) == k, F.lit(v)) if expr is None else expr.when(F.col(c) == k, F.lit(v))
    return expr


# --- staging -------------------------------------------------------------------------------------------

def stage_facilities(raw: DataFrame) -> DataFrame:
    return raw.select(upper_trim("facility_id").alias("facility_id"),
                      *[F.trim(c).alias(c) for c in ("facility_name", "facility_type", "city", "county")])


def stage_ili(raw: DataFrame) -> DataFrame:
    """Typed surveillance weeks; any blank text is NULL and an empty feed gives an empty table."""
    def txt(c):
        return blank_to_null(F.col(c).cast("string"))
    return raw.select(
        F.lower(txt("region")).alias("region"),
        txt("epiweek").cast("int").alias("epiweek"),
        F.to_date(txt("week_start"), "yyyy-MM-dd").alias("week_start"),
        txt("ili_pct").cast("decimal(12,7)").alias("ili_pct"),
        txt("num_ili").cast("int").alias("num_ili"),
        txt("num_patients").cast("int").alias("num_patients"),
        txt("num_providers").cast("int").alias("num_providers"),
        F.to_date(txt("release_date"), "yyyy-MM-dd").alias("release_date"))


def label_encounters(raw: DataFrame, facilities: DataFrame, codes: DataFrame,
                     window: tuple[str, str] = (WINDOW_START, WINDOW_END)) -> DataFrame:
    """One row per visit with the repaired code and exactly one ``dq_status``; no row is dropped.

    Copies are ranked on the raw text before any cleaning, so a repaired copy of a row is not a duplicate.
    """
    ranked = flag_duplicates(
        raw, ["encounter_id", "facility_id", "encounter_date", "primary_dx_code", "patient_age", "patient_sex"],
        ["extract_ts", "encounter_type", "source_system"])
    d = try_iso_date("encounter_date")
    code = repair_codes("primary_dx_code")
    typed = ranked.select(
        F.trim("encounter_id").alias("encounter_id"),
        upper_trim("facility_id").alias("facility_id"),
        d.alias("encounter_date"),
        blank_to_null(F.col("patient_age").cast("string")).cast("int").alias("patient_age"),
        upper_trim("patient_sex").alias("patient_sex"),
        F.trim("encounter_type").alias("encounter_type"),
        F.col("primary_dx_code").alias("raw_dx_code"),
        code.alias("icd10_code"),
        (~code.eqNullSafe(F.trim("primary_dx_code"))).alias("code_was_normalized"),
        "is_copy")
    j = flag_membership(typed, facilities, "facility_id", "facility_id", "_known_facility")
    j = flag_membership(j, codes, "icd10_code", "icd10_code", "_known_code")
    ed = F.col("encounter_date")
    dq = classify([
        (F.col("is_copy"), "duplicate"),
        (ed.isNull() | ~ed.between(F.lit(window[0]).cast("date"), F.lit(window[1]).cast("date")), "invalid_date"),
        (~F.col("_known_facility"), "unknown_facility"),
        (F.col("icd10_code").isNull(), "missing_code"),
        (~F.col("_known_code"), "invalid_code"),
    ], "valid")
    return j.select(
        "encounter_id", "facility_id", "encounter_date", month_start(ed).alias("month_start"),
        sunday_week(ed).alias("week_start"), "patient_age",
        band(F.col("patient_age"), AGE_EDGES, AGE_GROUPS, null_label=AGE_GROUPS[-1]).alias("age_group"),
        "patient_sex", "encounter_type", "raw_dx_code", "icd10_code", "code_was_normalized",
        dq.alias("dq_status"))


# --- marts ---------------------------------------------------------------------------------------------

def build_fct(encounters: DataFrame, codes: DataFrame) -> DataFrame:
    cds = codes.select("icd10_code", F.col("category").alias("dx_category"), "is_influenza")
    return (encounters.filter(F.col("dq_status") == "valid").join(cds, "icd10_code", "inner")
            .select("encounter_id", "facility_id", "encounter_date", "month_start", "week_start", "age_group",
                    "patient_sex", "encounter_type", "icd10_code", "dx_category", "is_influenza"))


def build_month_dx(fct: DataFrame) -> DataFrame:
    return (fct.groupBy("facility_id", "month_start", "age_group", "icd10_code")
            .agg(F.count(F.lit(1)).alias("encounters")))


def build_top10(fct: DataFrame, n: int = 10) -> DataFrame:
    """Top codes per facility (and ALL) and month with share of visits and prior-month change.

    Shares and prior counts are computed on all codes before the rank cut. Counts are aggregated first,
    so the windows and the prior-month self-join only see one row per facility, month and code."""
    counts = with_all_member(fct, ["facility_id", "month_start", "icd10_code"], "facility_id",
                             {"encounters": F.count(F.lit(1))}, ALL)
    counts = share_of_total(counts, "encounters", ["facility_id", "month_start"], "share_of_visits", 4)
    joined = change_vs_prior_month(counts, ["facility_id", "icd10_code"], "month_start", "encounters",
                                   "prior_month_encounters", "pct_change_vs_prior", 4, 12)
    top = top_n_per_group(joined, ["facility_id", "month_start"],
                          [F.col("encounters").desc(), F.col("icd10_code").asc()], n, "dx_rank")
    return top.select("facility_id", "month_start", F.col("dx_rank").cast("int"), "icd10_code",
                      F.col("encounters").cast("bigint"), "share_of_visits",
                      F.col("prior_month_encounters").cast("bigint"), "pct_change_vs_prior")


def build_week_flu(fct: DataFrame) -> DataFrame:
    """Weekly flu share per facility and ALL against each facility's off-season baseline."""
    weekly = with_all_member(fct, ["facility_id", "week_start"], "facility_id",
                             {"total_encounters": F.count(F.lit(1)),
                              "flu_encounters": F.count_if(F.coalesce("is_influenza", F.lit(False)))}, ALL)
    weekly = weekly.withColumn("_share", ratio(F.col("flu_encounters"), F.col("total_encounters")))
    flagged = baseline_alerts(weekly, ["facility_id"], "_share", is_quiet_month("week_start"), BASELINE_SIGMAS,
                              BASELINE_FLOOR, "_baseline", "above_baseline")
    return flagged.select(
        "facility_id", "week_start", F.col("total_encounters").cast("bigint"),
        F.col("flu_encounters").cast("bigint"),
        exact_ratio(F.col("flu_encounters"), F.col("total_encounters"), 4).alias("flu_share"),
        F.round(F.col("_baseline"), 4).cast("decimal(6,4)").alias("baseline_share"), "above_baseline",
        season_start_year("week_start").cast("int").alias("season_start_year"))


def build_ili_series(ili: DataFrame) -> DataFrame:
    return ili.select("epiweek", "week_start", (F.col("ili_pct") / 100).cast("decimal(14,9)").alias("ili_share"),
                      "num_ili", "num_patients", "num_providers", "release_date")


def build_data_quality(encounters: DataFrame) -> DataFrame:
    counts = encounters.groupBy("dq_status").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.coalesce("code_was_normalized", F.lit(False))).alias("codes_normalized"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select("dq_status", _desc_map(STATUS_DESCRIPTIONS, "dq_status").alias("description"),
                         F.col("row_count").cast("bigint"), F.col("codes_normalized").cast("bigint"),
                         exact_ratio(F.col("row_count") * 100, total, 3, 6).alias("pct_of_rows"))


class DiagnosisModels:
    """Lazily staged tables and marts of one set of diagnosis extracts."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def facilities(self) -> DataFrame:
        return stage_facilities(self.raw("facilities"))

    @cached_property
    def codes(self) -> DataFrame:
        return self.raw("dx_codes")

    @cached_property
    def ili(self) -> DataFrame:
        return stage_ili(self.raw("ili_weekly"))

    @cached_property
    def encounters(self) -> DataFrame:
        return label_encounters(self.raw("encounters"), self.facilities, self.codes)

    @cached_property
    def fct(self) -> DataFrame:
        return build_fct(self.encounters, self.codes)

    @cached_property
    def month_dx(self) -> DataFrame:
        return build_month_dx(self.fct)

    @cached_property
    def top10(self) -> DataFrame:
        return build_top10(self.fct)

    @cached_property
    def week_flu(self) -> DataFrame:
        return build_week_flu(self.fct)

    @cached_property
    def ili_series(self) -> DataFrame:
        return build_ili_series(self.ili)

    @cached_property
    def data_quality(self) -> DataFrame:
        return build_data_quality(self.encounters)


# --- query entry points ----------------------------------------------------------------------------------

def stg_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised facilities: upper-case id, trimmed attributes."""
    return DiagnosisModels(spark, tables_dir).facilities


def stg_ili_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed weekly influenza-like-illness surveillance feed."""
    return DiagnosisModels(spark, tables_dir).ili


def stg_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit with repaired code, quality status, month, Sunday week and age group."""
    return DiagnosisModels(spark, tables_dir).encounters


def dim_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility dimension."""
    return DiagnosisModels(spark, tables_dir).facilities


def fct_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid visits with diagnosis category and influenza flag; exact age dropped."""
    return DiagnosisModels(spark, tables_dir).fct


def facility_month_dx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit counts per facility, month, age group and code."""
    return DiagnosisModels(spark, tables_dir).month_dx


def facility_month_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten codes per facility and ALL each month, with share and prior-month change."""
    return DiagnosisModels(spark, tables_dir).top10


def facility_week_flu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly influenza share per facility and ALL against the off-season baseline."""
    return DiagnosisModels(spark, tables_dir).week_flu


def ili_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surveillance series with the rate as a fraction."""
    return DiagnosisModels(spark, tables_dir).ili_series


def diagnosis_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, repaired codes and share of rows per visit quality status."""
    return DiagnosisModels(spark, tables_dir).data_quality


def explore(month_dx: DataFrame, codes: DataFrame, facility: str, month, age_groups: Sequence[str] = AGE_GROUPS,
            category: str | None = None, compare: str | None = None, n: int = 10) -> DataFrame:
    """Top ``n`` codes for one facility (or ALL) and month under the filters, with the prior calendar
    month's count and an optional comparison facility. Reads the pre-aggregated monthly cube."""
    cds = codes.select("icd10_code", F.col("category").alias("dx_category"))
    m = F.lit(month).cast("date")
    prev = F.add_months(m, -1)
    base = (month_dx.filter(F.col("age_group").isin(*age_groups)
                            & F.col("month_start").isin(m, prev))
            .join(cds, "icd10_code", "inner"))
    if category is not None:
        base = base.filter(F.col("dx_category") == category)

    def for_facility(fac):
        return base if fac == ALL else base.filter(F.col("facility_id") == fac)

    sel = (for_facility(facility).groupBy("icd10_code", "dx_category").agg(
        F.sum(F.when(F.col("month_start") == m, F.col("encounters"))).alias("encounters"),
        F.sum(F.when(F.col("month_start") == prev, F.col("encounters"))).alias("prior_encounters"))
        .filter(F.col("encounters") > 0))
    if compare is not None:
        cmp = (for_facility(compare).filter(F.col("month_start") == m).groupBy("icd10_code")
               .agg(F.sum("encounters").alias("compare_encounters")))
        sel = sel.join(cmp, "icd10_code", "left").withColumn(
            "compare_encounters", F.coalesce("compare_encounters", F.lit(0)))
    else:
        sel = sel.withColumn("compare_encounters", F.lit(None).cast("bigint"))
    w = Window.orderBy(F.col("encounters").desc(), F.col("icd10_code").asc())
    ranked = sel.withColumn("dx_rank", F.row_number().over(w)).filter(F.col("dx_rank") <= n)
    prior = F.nullif(F.col("prior_encounters"), F.lit(0))
    change = F.round(F.try_divide((F.col("encounters") - prior).cast("decimal(28,0)"), prior.cast("decimal(28,0)")), 4)
    return ranked.select(F.col("dx_rank").cast("int"), "icd10_code", "dx_category",
                         F.col("encounters").cast("bigint"), prior.cast("bigint").alias("prior_encounters"),
                         change.cast("decimal(12,4)").alias("pct_change"),
                         F.col("compare_encounters").cast("bigint"))


def explore_diagnoses(spark: SparkSession, tables_dir: str, facility: str = ALL, month=None,
                      age_groups: Sequence[str] = AGE_GROUPS, category: str | None = None,
                      compare: str | None = None) -> DataFrame:
    """Diagnosis explorer: top ten codes for a facility and month (default: the latest month)."""
    m = DiagnosisModels(spark, tables_dir)
    cube = warehouse.materialize(m.month_dx)
    if month is None:
        month = cube.agg(F.max("month_start")).first()[0]
    return explore(cube, m.codes, facility, month, age_groups, category, compare)


def flu_vs_surveillance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility flu share beside the regional rate of the same Sunday week."""
    m = DiagnosisModels(spark, tables_dir)
    ili = m.ili_series.select("week_start", "ili_share")
    return m.week_flu.join(ili, "week_start", "left").select(
        "facility_id", "week_start", "flu_share", "baseline_share", "above_baseline", "ili_share")


def flu_alert_weeks_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks above baseline per facility and flu season."""
    wf = DiagnosisModels(spark, tables_dir).week_flu
    alert = F.col("above_baseline")
    return wf.groupBy("facility_id", "season_start_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("weeks"),
        F.count_if(F.coalesce(alert, F.lit(False))).cast("bigint").alias("alert_weeks"),
        F.min(F.when(alert, F.col("week_start"))).alias("first_alert_week"),
        F.max(F.when(alert, F.col("week_start"))).alias("last_alert_week"),
        F.max("flu_share").alias("peak_flu_share"))


def build_dictionaries(facilities: DataFrame, codes: DataFrame, fct: DataFrame) -> DataFrame:
    """Zero-based positions of each facility, code, month and age group. Each list is a small dimension,
    so its global ordering window is bounded by the dimension size, not by the facts."""
    def positions(df: DataFrame, dimension: str) -> DataFrame:
        w = Window.orderBy("value")
        return df.select(F.lit(dimension).alias("dimension"), "value",
                         (F.row_number().over(w) - 1).cast("int").alias("position"))
    fac = positions(facilities.select(F.col("facility_id").alias("value")).distinct(), "facility")
    code = positions(codes.select(F.col("icd10_code").alias("value")).distinct(), "code")
    month = positions(fct.select(F.date_format("month_start", "yyyy-MM-dd").alias("value")).distinct(), "month")
    spark = facilities.sparkSession
    ages = spark.createDataFrame([("age_group", g, i) for i, g in enumerate(AGE_GROUPS)],
                                 "dimension string, value string, position int")
    return fac.unionByName(code).unionByName(month).unionByName(ages)


def explorer_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary encoding of the explorer dimensions."""
    m = DiagnosisModels(spark, tables_dir)
    return build_dictionaries(m.facilities, m.codes, m.fct)


def suite(m: DiagnosisModels, facilities=None, encounters=None, fct=None, month_dx=None, top10=None,
          week_flu=None, ili_series=None) -> list[ck.Check]:
    facilities = facilities if facilities is not None else m.facilities
    encounters = encounters if encounters is not None else m.encounters
    fct = fct if fct is not None else m.fct
    month_dx = month_dx if month_dx is not None else m.month_dx
    top10 = top10 if top10 is not None else m.top10
    week_flu = week_flu if week_flu is not None else m.week_flu
    ili_series = ili_series if ili_series is not None else m.ili_series
    codes = m.codes
    C = ck.Check
    return [
        C("stg_facilities.facility_id:unique", facilities, "unique", ["facility_id"]),
        C("stg_facilities.facility_id:not_null", facilities, "not_null", ["facility_id"]),
        C("dx_codes.icd10_code:unique", codes, "unique", ["icd10_code"]),
        C("dx_codes.icd10_code:not_null", codes, "not_null", ["icd10_code"]),
        C("stg_encounters.dq_status:accepted_values", encounters, "accepted_values", ["dq_status"],
          values=DQ_STATUSES),
        C("fct_encounter.encounter_id:unique", fct, "unique", ["encounter_id"]),
        C("fct_encounter.encounter_id:not_null", fct, "not_null", ["encounter_id"]),
        C("fct_encounter.facility_id:relationship", fct, "relationship", ["facility_id"],
          parent=facilities, parent_col="facility_id"),
        C("fct_encounter.icd10_code:relationship", fct, "relationship", ["icd10_code"],
          parent=codes, parent_col="icd10_code"),
        C("facility_month_dx.facility_id,month_start,age_group,icd10_code:unique_combination", month_dx,
          "unique_combination", ["facility_id", "month_start", "age_group", "icd10_code"]),
        C("facility_month_top10.facility_id,month_start,dx_rank:unique_combination", top10,
          "unique_combination", ["facility_id", "month_start", "dx_rank"]),
        C("facility_month_top10.share_of_visits:between_0_and_1", top10, "between_0_and_1", ["share_of_visits"]),
        C("facility_week_flu.facility_id,week_start:unique_combination", week_flu, "unique_combination",
          ["facility_id", "week_start"]),
        C("facility_week_flu.flu_share:between_0_and_1", week_flu, "between_0_and_1", ["flu_share"]),
        C("facility_week_flu.baseline_share:between_0_and_1", week_flu, "between_0_and_1", ["baseline_share"]),
        C("ili_series.week_start:unique", ili_series, "unique", ["week_start"]),
    ]


def diagnosis_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every diagnosis data test with its violation count (0 passes)."""
    return ck.audit(DiagnosisModels(spark, tables_dir), ("facilities", "codes", "encounters", "fct", "month_dx", "top10", "week_flu",
                                                         "ili_series"), suite)


def diagnosis_reject_rate(spark: SparkSession, tables_dir: str, max_pct: float = 2.0) -> DataFrame:
    """Violation row when more than ``max_pct`` percent of visit rows are rejected."""
    return reject_rate(DiagnosisModels(spark, tables_dir).data_quality, max_pct)


def approx_top_codes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Most frequent codes per facility over the whole window.

    The per-(facility, code) count is a hash aggregate with map-side combining, so each task ships at most
    one row per facility and code it saw; the result is exact, which is within any allowed error."""
    fct = DiagnosisModels(spark, tables_dir).fct
    counts = fct.groupBy("facility_id", "icd10_code").agg(F.count(F.lit(1)).alias("approx_encounters"))
    top = top_n_per_group(counts, ["facility_id"], [F.col("approx_encounters").desc(), F.col("icd10_code")], k,
                          "rank")
    return top.select("facility_id", F.col("rank").cast("int"), "icd10_code",
                      F.col("approx_encounters").cast("bigint"))


@warehouse.leaves_only_results
def diagnosis_build(spark: SparkSession, tables_dir: str, root: str | None = None,
                    max_reject_pct: float = 2.0) -> DataFrame:
    """The whole diagnosis job: stage, label, build marts, test, and publish only a clean set.
    An empty surveillance feed is not an error; its marts are then empty."""
    m = DiagnosisModels(spark, tables_dir)
    run = warehouse.new_run(spark, "diagnoses", root)
    facilities = warehouse.save_table(m.facilities, run, "stg_facilities")
    ili = warehouse.save_table(m.ili, run, "stg_ili_weekly")
    encounters = warehouse.save_table(label_encounters(m.raw("encounters"), facilities, m.codes), run,
                                      "stg_encounters")
    warehouse.save_table(facilities, run, "dim_facility")
    fct = warehouse.save_table(build_fct(encounters, m.codes), run, "fct_encounter", partition_by=["month_start"])
    month_dx = warehouse.save_table(build_month_dx(fct), run, "facility_month_dx")
    top10 = warehouse.save_table(build_top10(fct), run, "facility_month_top10")
    week_flu = warehouse.save_table(build_week_flu(fct), run, "facility_week_flu")
    series = warehouse.save_table(build_ili_series(ili), run, "ili_series")
    quality = warehouse.save_table(build_data_quality(encounters), run, "diagnosis_data_quality")
    results = ck.run_suite(suite(m, facilities, encounters, fct, month_dx, top10, week_flu, series))
    results = results.unionByName(reject_rate_check(quality, "diagnosis_data_quality.pct_of_rows:reject_rate",
                                                    max_reject_pct))
    warehouse.audit_and_publish(spark, "diagnoses", run, results, root)
    return week_flu


def diagnosis_explorer_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the index-encoded explorer bundle (dictionaries, counts, flu series, surveillance weeks,
    quality summary) as JSON datasets and return its encoded count section."""
    from tidemark.session import work_dir
    from tidemark.sources.exports import explorer_bundle, write_bundle

    m = DiagnosisModels(spark, tables_dir)
    warehouse.write_in_order(m, ("facilities", "encounters", "fct"))
    dictionaries = warehouse.materialize(build_dictionaries(m.facilities, m.codes, m.fct))
    bundle = explorer_bundle(dictionaries, m.month_dx, m.week_flu, m.ili_series, m.data_quality)
    write_bundle(bundle, out_dir or f"{work_dir(spark)}/exports/diagnosis_explorer")
    return bundle["counts"]
