"""School attendance: stage the roster, calendar and nightly attendance extract, label every attendance
row with one data-quality status, and build the chronic-absence marts and dashboard tables.

Every query function takes ``(spark, tables_dir)``; ``tables_dir`` holds ``schools``, ``students``,
``school_calendar`` and ``attendance_daily`` as Parquet. Staging is lazy, so Catalyst prunes columns and
pushes filters into the scans of each query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.dates import dow_sunday_zero, iso_date, month_start
from tidemark.functions.keys import row_key
from tidemark.functions.text import blank_to_null, truthy, upper_trim
from tidemark.operators import checks as ck
from tidemark.operators.cleanse import classify, flag_duplicates, slice_by
from tidemark.operators.match import flag_membership
from tidemark.operators.metrics import exact_ratio, label_rank, one_minus_ratio, ratio
from tidemark.sources import warehouse
from tidemark.sources.tables import read_table

DQ_STATUSES = ("duplicate", "invalid_status", "non_school_day", "unknown_student", "outside_enrollment", "valid")

STATUS_DESCRIPTIONS = {
    "duplicate": "The same day of a student came more than once; one row counts",
    "invalid_status": "The mark is none of those in use",
    "non_school_day": "School was closed that day",
    "unknown_student": "We have no such student",
    "outside_enrollment": "The student did not attend any school of ours then",
    "valid": "Counts in all reports",
}

# Absence tiers, most severe first, with the absence ratio at which each starts.
TIERS = ("Satisfactory (<5%)", "At risk (5-10%)", "Chronic (10-20%)", "Severe (20%+)")
INSUFFICIENT = "Insufficient days"
MIN_DAYS = 20


def _bigint(df: DataFrame, c: str) -> F.Column:
    """An id column as bigint: numeric extracts are cast directly, text ones trimmed (blank is NULL)."""
    if isinstance(df.schema[c].dataType, StringType):
        return blank_to_null(F.col(c)).cast("bigint")
    return F.col(c).cast("bigint")


def _desc_map(mapping: dict, c) -> F.Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(F.col(c) == k, F.lit(v)) if expr is None else expr.when(F.col(c) == k, F.lit(v))
    return expr


# --- staging -------------------------------------------------------------------------------------------

def stage_schools(raw: DataFrame) -> DataFrame:
    return raw.select(
        upper_trim("school_code").alias("school_code"),
        F.trim("school_name").alias("school_name"),
        F.trim("school_level").alias("school_level"),
        F.trim("cluster").alias("cluster"),
        truthy("title_i").alias("is_title_i"))


def stage_students(raw: DataFrame) -> DataFrame:
    grade = F.trim("grade_level")
    return raw.select(
        _bigint(raw, "student_id").alias("student_id"),
        upper_trim("school_code").alias("school_code"),
        grade.alias("grade_level"),
        F.when(grade == "K", F.lit(0)).otherwise(grade.cast("int")).alias("grade_order"),
        iso_date("enrollment_date").alias("enrollment_date"),
        F.to_date(blank_to_null("withdrawal_date"), "yyyy-MM-dd").alias("withdrawal_date"))


def stage_calendar(raw: DataFrame) -> DataFrame:
    d = iso_date("calendar_date")
    return raw.select(
        d.alias("calendar_date"),
        F.col("school_year").cast("string").alias("school_year"),
        F.col("term").alias("term"),
        truthy("is_school_day").alias("is_school_day"),
        F.col("day_of_week").alias("day_of_week"),
        month_start(d).alias("month_start"))


def label_attendance(raw: DataFrame, calendar: DataFrame, students: DataFrame,
                     reject_null_status: bool = False) -> DataFrame:
    """One row per extract row with exactly one ``dq_status``; no row is dropped.

    A NULL status passes the status rule and can end up valid, counting as an enrolled day that is
    neither present nor absent; ``reject_null_status`` labels it ``invalid_status`` instead."""
    typed = raw.select(
        _bigint(raw, "student_id").alias("student_id"),
        upper_trim("school_code").alias("school_code"),
        iso_date("attendance_date").alias("attendance_date"),
        upper_trim("attendance_status").alias("attendance_status"),
        blank_to_null("absence_type").alias("absence_type"),
        F.col("source_system"),
        F.trim(F.col("extract_ts").cast("string")).cast("timestamp_ntz").alias("extract_ts"))
    typed = flag_duplicates(
        typed, ["student_id", "attendance_date", "school_code", "attendance_status", "absence_type"],
        ["extract_ts", "source_system"])
    cal = calendar.select(F.col("calendar_date").alias("_cal_date"),
                                            F.col("is_school_day").alias("_school_day"))
    j = typed.join(cal, typed.attendance_date == cal._cal_date, "left")
    j = flag_membership(j, students, "student_id", "student_id", "_on_roster",
                        within=("attendance_date", "enrollment_date", "withdrawal_date"), inside_out="_enrolled")
    status = F.col("attendance_status")
    dq = classify([
        (F.col("is_copy"), "duplicate"),
        ((status.isNull() if reject_null_status else F.lit(False)) | ~status.isin("P", "A", "T"), "invalid_status"),
        (~F.coalesce(F.col("_school_day"), F.lit(False)), "non_school_day"),
        (~F.col("_on_roster"), "unknown_student"),
        (~F.col("_enrolled"), "outside_enrollment"),
    ], "valid")
    desc = (F.when(status == "P", "Present").when(status == "A", "Absent").when(status == "T", "Tardy"))
    return j.select("student_id", "school_code", "attendance_date", "attendance_status",
                    desc.alias("attendance_status_desc"), "absence_type", dq.alias("dq_status"),
                    "source_system", "extract_ts")


# --- marts ---------------------------------------------------------------------------------------------

def build_dim_school(schools: DataFrame, students: DataFrame) -> DataFrame:
    counts = students.groupBy("school_code").agg(F.count("student_id").alias("students_enrolled"))
    return (schools.join(counts, "school_code", "left")
            .select("school_code", "school_name", "school_level", "cluster", "is_title_i",
                    F.coalesce("students_enrolled", F.lit(0)).cast("bigint").alias("students_enrolled")))


def build_fct(attendance: DataFrame, calendar: DataFrame) -> DataFrame:
    cal = calendar.select(F.col("calendar_date").alias("attendance_date"),
                                            "month_start", "term", "school_year")
    s = F.col("attendance_status")

    def flag(cond):
        return F.when(s.isNull(), F.lit(None).cast("int")).otherwise(F.when(cond, 1).otherwise(0))

    return (attendance.filter(F.col("dq_status") == "valid")
            .join(cal, "attendance_date", "inner")
            .select(row_key("student_id", "attendance_date").alias("attendance_key"),
                    "student_id", "school_code", "attendance_date", "month_start", "term", "school_year",
                    "attendance_status", "attendance_status_desc", "absence_type",
                    flag(s == "P").alias("is_present"), flag(s == "A").alias("is_absent"),
                    flag(s == "T").alias("is_tardy"),
                    flag((s == "A") & F.coalesce(F.col("absence_type") == "Unexcused", F.lit(False)))
                    .alias("is_unexcused_absence")))


def absence_tier(days_enrolled, days_absent) -> F.Column:
    """Tier on the exact absence ratio, compared in integers so no rounding can move a boundary."""
    e, a = F.col(days_enrolled), F.col(days_absent)
    return (F.when(e < MIN_DAYS, F.lit(INSUFFICIENT))
            .when(a * 5 >= e, F.lit(TIERS[3]))
            .when(a * 10 >= e, F.lit(TIERS[2]))
            .when(a * 20 >= e, F.lit(TIERS[1]))
            .otherwise(F.lit(TIERS[0])))


def build_student_summary(fct: DataFrame, students: DataFrame, dim_school: DataFrame) -> DataFrame:
    # Aggregate the fact per student first, then join: one row per student crosses the shuffle.
    per = fct.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("days_enrolled"),
        (F.coalesce(F.sum("is_present"), F.lit(0)) + F.coalesce(F.sum("is_tardy"), F.lit(0))).alias("days_present"),
        F.coalesce(F.sum("is_absent"), F.lit(0)).alias("days_absent"),
        F.coalesce(F.sum("is_tardy"), F.lit(0)).alias("days_tardy"),
        F.coalesce(F.sum("is_unexcused_absence"), F.lit(0)).alias("days_unexcused"))
    dim = dim_school.select("school_code", "school_name", "school_level")
    s = students.join(dim, "school_code", "inner").join(per, "student_id", "left")
    s = s.fillna(0, ["days_enrolled", "days_present", "days_absent", "days_tardy", "days_unexcused"])
    e, a = F.col("days_enrolled"), F.col("days_absent")
    return s.select(
        "student_id", "school_code", "school_name", "school_level", "grade_level", "grade_order",
        "enrollment_date", "withdrawal_date",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("days_enrolled", "days_present", "days_absent", "days_tardy", "days_unexcused")],
        exact_ratio(a, e, 4).alias("absence_rate"),
        exact_ratio(F.col("days_present"), e, 4).alias("attendance_rate"),
        absence_tier("days_enrolled", "days_absent").alias("absence_tier"),
        F.when(e == 0, F.lit(None).cast("boolean")).otherwise((e >= MIN_DAYS) & (a * 10 >= e))
        .alias("is_chronically_absent"))


def month_marks(fct: DataFrame) -> DataFrame:
    """Each student's marks of a month: one row per school, kind of mark and student, with the days as bits.

    Rows of several extracts merge with ``merge_marks``: a day that came twice sets the same bit."""
    return fct.groupBy(*MARK_KEY).agg(F.bit_or(F.expr("shiftleft(1, day(attendance_date) - 1)")).alias("days"))


MARK_KEY = ("school_code", "month_start", "student_id", "attendance_status", "absence_type")


def merge_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy(*MARK_KEY).agg(F.bit_or("days").alias("days"))


def build_school_monthly(marks: DataFrame, dim_school: DataFrame) -> DataFrame:
    """School days, students and marks per school and month.

    Exact distinct counts without copying rows: a student is one row, and school days are the bits that any has set."""
    days, status = F.bit_count("days"), F.col("attendance_status")
    known = F.when(status.isNotNull(), 0)  # marks of unknown kind count as neither
    students = marks.groupBy("school_code", "month_start", "student_id").agg(
        F.bit_or("days").alias("days"), F.sum(days).alias("student_days"),
        F.sum(F.when(status == "A", days).otherwise(known)).alias("absences"),
        F.sum(F.when((status == "A") & (F.col("absence_type") == "Unexcused"), days).otherwise(known)).alias("unexcused_absences"),
        F.sum(F.when(status == "T", days).otherwise(known)).alias("tardies"))
    schools = students.groupBy("school_code", "month_start").agg(
        F.bit_count(F.bit_or("days")).cast("bigint").alias("school_days"), F.count("student_id").alias("students"),
        *[F.sum(c).alias(c) for c in ("student_days", "absences", "unexcused_absences", "tardies")])
    dim = dim_school.select("school_code", "school_name", "school_level", "cluster", "is_title_i")
    return schools.join(dim, "school_code").select(
        *dim.columns, "month_start", F.date_format("month_start", "MMM yyyy").alias("month_label"),
        *[c for c in schools.columns if c not in ("school_code", "month_start")],
        exact_ratio(F.col("student_days") - F.col("absences"), F.col("student_days"), 4).alias("attendance_rate"))


def build_data_quality(attendance: DataFrame) -> DataFrame:
    counts = attendance.groupBy("dq_status").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(
        "dq_status", _desc_map(STATUS_DESCRIPTIONS, "dq_status").alias("description"), "row_count",
        exact_ratio(F.col("row_count") * 100, total, 3, 6).alias("pct_of_rows"))


def build_school_daily(fct: DataFrame) -> DataFrame:
    return fct.groupBy("school_code", "attendance_date", "month_start", "term").agg(
        F.count(F.lit(1)).alias("student_days"),
        F.sum("is_absent").cast("bigint").alias("absences"),
        F.sum("is_unexcused_absence").cast("bigint").alias("unexcused_absences"),
        F.sum("is_tardy").cast("bigint").alias("tardies"))


class AttendanceModels:
    """Lazily staged tables and marts of one set of attendance extracts."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def schools(self) -> DataFrame:
        return stage_schools(self.raw("schools"))

    @cached_property
    def students(self) -> DataFrame:
        return stage_students(self.raw("students"))

    @cached_property
    def calendar(self) -> DataFrame:
        return stage_calendar(self.raw("school_calendar"))

    @cached_property
    def attendance(self) -> DataFrame:
        return label_attendance(self.raw("attendance_daily"), self.calendar, self.students)

    @cached_property
    def dim_school(self) -> DataFrame:
        return build_dim_school(self.schools, self.students)

    @cached_property
    def fct(self) -> DataFrame:
        return build_fct(self.attendance, self.calendar)

    @cached_property
    def summary(self) -> DataFrame:
        return build_student_summary(self.fct, self.students, self.dim_school)

    @cached_property
    def monthly(self) -> DataFrame:
        return build_school_monthly(month_marks(self.fct), self.dim_school)

    @cached_property
    def data_quality(self) -> DataFrame:
        return build_data_quality(self.attendance)

    @cached_property
    def school_daily(self) -> DataFrame:
        return build_school_daily(self.fct)


# --- query entry points ----------------------------------------------------------------------------------

def stg_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised schools: upper-case code, trimmed attributes, Title I flag."""
    return AttendanceModels(spark, tables_dir).schools


def stg_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed roster without names, with grade sort order."""
    return AttendanceModels(spark, tables_dir).students


def stg_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed school calendar with month start."""
    return AttendanceModels(spark, tables_dir).calendar


def stg_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attendance row, cleaned and labelled with one data-quality status."""
    return AttendanceModels(spark, tables_dir).attendance


def dim_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School dimension with the count of roster students ever enrolled."""
    return AttendanceModels(spark, tables_dir).dim_school


def fct_attendance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid attendance rows with calendar attributes and 0/1 outcome flags."""
    return AttendanceModels(spark, tables_dir).fct


def student_attendance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-student day counts, rates and chronic-absence tier."""
    return AttendanceModels(spark, tables_dir).summary


def school_monthly_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school and month: days, students, student-days, absences and attendance rate."""
    return AttendanceModels(spark, tables_dir).monthly


def attendance_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and share of rows per data-quality status."""
    return AttendanceModels(spark, tables_dir).data_quality


def school_daily_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school and day totals: the pre-aggregated dashboard extract."""
    return AttendanceModels(spark, tables_dir).school_daily


def _slice(df: DataFrame, level: str, cluster: str) -> DataFrame:
    """Dashboard filter on school level and cluster (SQL LIKE patterns)."""
    return slice_by(df, school_level=level, cluster=cluster)


def attendance_headline(spark: SparkSession, tables_dir: str, level: str = "%", cluster: str = "%") -> DataFrame:
    """One-row district headline for the selected level and cluster."""
    m = AttendanceModels(spark, tables_dir)
    monthly = _slice(m.monthly, level, cluster).select(
        "student_days", "absences", "unexcused_absences",
        F.lit(None).cast("int").alias("_student"), F.lit(None).cast("boolean").alias("_chronic"))
    dim = _slice(m.dim_school, level, cluster).select("school_code")
    students = (m.summary.filter(F.col("days_enrolled") >= MIN_DAYS).join(dim, "school_code", "left_semi")
                .select(F.lit(None).cast("bigint").alias("student_days"), F.lit(None).cast("bigint").alias("absences"),
                        F.lit(None).cast("bigint").alias("unexcused_absences"), F.lit(1).alias("_student"),
                        F.col("is_chronically_absent").alias("_chronic")))
    a = monthly.unionByName(students).agg(
        F.sum("student_days").cast("bigint").alias("student_days"),
        F.sum("absences").cast("bigint").alias("absences"),
        F.sum("unexcused_absences").alias("_unexcused"),
        F.count("_student").alias("students"),
        F.count_if(F.coalesce(F.col("_chronic"), F.lit(False))).alias("chronic_students"))
    return a.select(
        "student_days", "absences",
        one_minus_ratio(F.col("absences"), F.col("student_days")).alias("attendance_rate"),
        ratio(F.col("_unexcused"), F.col("absences")).alias("unexcused_share"),
        F.col("students").cast("bigint").alias("students"),
        F.col("chronic_students").cast("bigint").alias("chronic_students"),
        ratio(F.col("chronic_students"), F.col("students")).alias("chronic_rate"))


def attendance_by_level(spark: SparkSession, tables_dir: str, level: str = "%", cluster: str = "%") -> DataFrame:
    """Monthly attendance rate per school level, weighted by student-days."""
    m = AttendanceModels(spark, tables_dir)
    return (_slice(m.monthly, level, cluster).groupBy("month_start", "school_level")
            .agg(F.sum("absences").alias("a"), F.sum("student_days").alias("d"))
            .select("month_start", "school_level", one_minus_ratio(F.col("a"), F.col("d")).alias("attendance_rate")))


def _summary_with_school(m: AttendanceModels, level: str, cluster: str) -> DataFrame:
    dim = _slice(m.dim_school, level, cluster).select(
        "school_code", F.col("school_name").alias("_school_name"), F.col("school_level").alias("_school_level"),
        "cluster", "is_title_i")
    return m.summary.join(dim, "school_code", "inner")


def chronic_by_school(spark: SparkSession, tables_dir: str, level: str = "%", cluster: str = "%") -> DataFrame:
    """Chronic absenteeism per school among students with enough days, highest rate first."""
    m = AttendanceModels(spark, tables_dir)
    s = _summary_with_school(m, level, cluster).filter(F.col("days_enrolled") >= MIN_DAYS)
    title = F.when(F.col("is_title_i"), F.lit("Title I")).otherwise(F.lit("Non-Title I"))
    g = (s.groupBy(F.col("_school_name").alias("school_name"), F.col("_school_level").alias("school_level"),
                   "cluster", title.alias("title_i"))
         .agg(F.count(F.lit(1)).alias("students"),
              F.count_if(F.coalesce("is_chronically_absent", F.lit(False))).alias("chronic_students"),
              F.sum("days_present").alias("_p"), F.sum("days_enrolled").alias("_e")))
    g = g.select("school_name", "school_level", "cluster", "title_i",
                 F.col("students").cast("bigint").alias("students"),
                 F.col("chronic_students").cast("bigint").alias("chronic_students"),
                 ratio(F.col("chronic_students"), F.col("students")).alias("chronic_rate"),
                 ratio(F.col("_p"), F.col("_e")).alias("attendance_rate"))
    # One row per school group: a global window over the aggregated groups is bounded by the school count.
    w = Window.orderBy(
        F.col("chronic_rate").desc_nulls_last(), "school_name", "school_level", "cluster", "title_i")
    return g.withColumn("chronic_rank", F.row_number().over(w))


def tiers_by_grade(spark: SparkSession, tables_dir: str, level: str = "%", cluster: str = "%") -> DataFrame:
    """Students per grade and absence tier, excluding students with too few days."""
    m = AttendanceModels(spark, tables_dir)
    s = _summary_with_school(m, level, cluster).filter(F.col("absence_tier") != INSUFFICIENT)
    return (s.groupBy("grade_level", "grade_order", "absence_tier")
            .agg(F.count(F.lit(1)).cast("bigint").alias("students"))
            .select("grade_level", "grade_order", "absence_tier",
                    label_rank(F.col("absence_tier"), TIERS).alias("tier_order"), "students")
            .orderBy("grade_order", "tier_order"))


def attendance_by_weekday(spark: SparkSession, tables_dir: str, level: str = "%", cluster: str = "%") -> DataFrame:
    """Attendance rate per weekday (Sunday = 0), weighted by student-days."""
    m = AttendanceModels(spark, tables_dir)
    dim = _slice(m.dim_school, level, cluster).select("school_code")
    d = m.school_daily.join(dim, "school_code", "left_semi")
    return (d.groupBy(F.date_format("attendance_date", "EEEE").alias("weekday"),
                      dow_sunday_zero("attendance_date").alias("dow"))
            .agg(F.sum("absences").alias("a"), F.sum("student_days").alias("s"))
            .select("weekday", F.col("dow").cast("int").alias("dow"),
                    one_minus_ratio(F.col("a"), F.col("s")).alias("attendance_rate")))


def attendance_quality_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows received, accepted and rejected, the rejected fraction and the reasons."""
    q = AttendanceModels(spark, tables_dir).data_quality
    bad = F.col("dq_status") != "valid"
    return q.agg(
        F.sum("row_count").cast("bigint").alias("total_rows"),
        F.max(F.when(~bad, F.col("row_count"))).cast("bigint").alias("valid_rows"),
        F.sum(F.when(bad, F.col("row_count"))).cast("bigint").alias("rejected_rows"),
        F.sum(F.when(bad, F.col("pct_of_rows"))).alias("_pct"),
        F.sort_array(F.collect_list(F.when(bad, F.col("dq_status")))).alias("rejected_reasons"),
    ).select("total_rows", "valid_rows", "rejected_rows",
             (F.col("_pct") / 100).cast("decimal(10,5)").alias("rejected_pct"), "rejected_reasons")


def suite(m: AttendanceModels, schools=None, students=None, calendar=None, attendance=None, fct=None,
          summary=None, monthly=None) -> list[ck.Check]:
    """The attendance data tests, over given (for example written) tables or the lazy models."""
    schools = schools if schools is not None else m.schools
    students = students if students is not None else m.students
    calendar = calendar if calendar is not None else m.calendar
    attendance = attendance if attendance is not None else m.attendance
    fct = fct if fct is not None else m.fct
    summary = summary if summary is not None else m.summary
    monthly = monthly if monthly is not None else m.monthly
    C = ck.Check
    return [
        C("stg_schools.school_code:unique", schools, "unique", ["school_code"]),
        C("stg_schools.school_code:not_null", schools, "not_null", ["school_code"]),
        C("stg_students.student_id:unique", students, "unique", ["student_id"]),
        C("stg_students.student_id:not_null", students, "not_null", ["student_id"]),
        C("stg_students.school_code:relationship", students, "relationship", ["school_code"],
          parent=schools, parent_col="school_code"),
        C("stg_calendar.calendar_date:unique", calendar, "unique", ["calendar_date"]),
        C("stg_attendance.dq_status:accepted_values", attendance, "accepted_values", ["dq_status"],
          values=DQ_STATUSES),
        C("fct_attendance_daily.attendance_key:unique", fct, "unique", ["attendance_key"]),
        C("fct_attendance_daily.attendance_key:not_null", fct, "not_null", ["attendance_key"]),
        C("fct_attendance_daily.attendance_status:accepted_values", fct, "accepted_values",
          ["attendance_status"], values=("P", "A", "T")),
        C("student_attendance_summary.student_id:unique", summary, "unique", ["student_id"]),
        C("student_attendance_summary.absence_rate:between_0_and_1", summary, "between_0_and_1",
          ["absence_rate"]),
        C("school_monthly_attendance.school_code,month_start:unique_combination", monthly,
          "unique_combination", ["school_code", "month_start"]),
        C("school_monthly_attendance.attendance_rate:between_0_and_1", monthly, "between_0_and_1",
          ["attendance_rate"]),
    ]


def attendance_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attendance data test with its violation count (0 passes)."""
    return ck.audit(AttendanceModels(spark, tables_dir), ("schools", "students", "calendar", "attendance", "dim_school", "fct",
                                                          "summary", "monthly"), suite)


def reject_rate(data_quality: DataFrame, max_pct: float = 2.0) -> DataFrame:
    """One row when the rounded rejected percentages sum to more than ``max_pct``; no rows otherwise."""
    return (data_quality.filter(F.col("dq_status") != "valid")
            .agg(F.sum("pct_of_rows").alias("rejected_pct"))
            .filter(F.col("rejected_pct") > F.lit(max_pct))
            .select(F.col("rejected_pct").cast("decimal(10,3)").alias("rejected_pct")))


def reject_rate_check(data_quality: DataFrame, name: str, max_pct: float = 2.0) -> DataFrame:
    """The reject-rate gate as one suite row: 1 violation when the budget is exceeded, else 0."""
    total = data_quality.filter(F.col("dq_status") != "valid").agg(F.sum("pct_of_rows").alias("p"))
    return total.select(F.lit(name).alias("check_name"),
                        F.when(F.col("p") > F.lit(max_pct), 1).otherwise(0).cast("bigint").alias("violations"))


def attendance_reject_rate(spark: SparkSession, tables_dir: str, max_pct: float = 2.0) -> DataFrame:
    """Violation row when more than ``max_pct`` percent of attendance rows are rejected."""
    return reject_rate(AttendanceModels(spark, tables_dir).data_quality, max_pct)


def approx_students_per_school_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct students per school and month, clamped to [1, student_days]."""
    fct = AttendanceModels(spark, tables_dir).fct
    g = fct.groupBy("school_code", "month_start").agg(
        F.approx_count_distinct("student_id", rsd).alias("_a"), F.count(F.lit(1)).alias("student_days"))
    return g.select("school_code", "month_start",
                    F.least(F.greatest(F.col("_a"), F.lit(1)), F.col("student_days")).cast("bigint")
                    .alias("approx_students"),
                    F.col("student_days").cast("bigint"))


def attendance_slice_daily(spark: SparkSession, tables_dir: str, level: str = "%", cluster: str = "%") -> DataFrame:
    """Daily student-days, absences and rate for one school level and cluster."""
    m = AttendanceModels(spark, tables_dir)
    dim = _slice(m.dim_school, level, cluster).select("school_code")
    d = m.school_daily.join(dim, "school_code", "left_semi")
    return (d.groupBy("attendance_date")
            .agg(F.sum("student_days").cast("bigint").alias("student_days"),
                 F.sum("absences").cast("bigint").alias("absences"))
            .select("attendance_date", "student_days", "absences",
                    one_minus_ratio(F.col("absences"), F.col("student_days")).alias("attendance_rate")))


@warehouse.leaves_only_results
def attendance_build(spark: SparkSession, tables_dir: str, root: str | None = None,
                     max_reject_pct: float = 2.0) -> DataFrame:
    """The whole attendance job: stage, label, build marts, test, and publish only a clean set.

    Staged tables are written first and the marts are built from the written copies, so the labelled
    attendance is computed once and each mart's plan starts from a short lineage. Returns the student
    summary of this run, whether or not it was published.
    """
    m = AttendanceModels(spark, tables_dir)
    run = warehouse.new_run(spark, "attendance", root)
    schools = warehouse.save_table(m.schools, run, "stg_schools")
    students = warehouse.save_table(m.students, run, "stg_students")
    calendar = warehouse.save_table(m.calendar, run, "stg_calendar")
    attendance = warehouse.save_table(label_attendance(m.raw("attendance_daily"), calendar, students), run,
                                      "stg_attendance")
    dim = warehouse.save_table(build_dim_school(schools, students), run, "dim_school")
    fct = warehouse.save_table(build_fct(attendance, calendar), run, "fct_attendance_daily",
                               partition_by=["month_start"])
    summary = warehouse.save_table(build_student_summary(fct, students, dim), run, "student_attendance_summary")
    monthly = warehouse.save_table(build_school_monthly(month_marks(fct), dim), run, "school_monthly_attendance")
    quality = warehouse.save_table(build_data_quality(attendance), run, "attendance_data_quality")
    results = ck.run_suite(suite(m, schools, students, calendar, attendance, fct, summary, monthly))
    results = results.unionByName(reject_rate_check(quality, "attendance_data_quality.pct_of_rows:reject_rate",
                                                    max_reject_pct))
    warehouse.audit_and_publish(spark, "attendance", run, results, root)
    return summary


def build_absence_streaks(fct: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of consecutive absences per student, counted in the student's own attendance days (so weekends
    and holidays do not break a run), keeping runs of at least ``min_days``.

    A day with several rows counts as absent when any of them is an absence. Gaps and islands: within a
    student, the position among all days minus the position among absent days is constant along a run.
    Windows are partitioned by student, one row per attendance day."""
    days = (fct.filter(F.col("is_absent").isNotNull())
            .groupBy("student_id", "attendance_date")
            .agg(F.max("is_absent").alias("is_absent"), F.max("school_code").alias("school_code")))
    w_all = Window.partitionBy("student_id").orderBy("attendance_date")
    w_abs = Window.partitionBy("student_id", "is_absent").orderBy("attendance_date")
    marked = days.select("student_id", "school_code", "attendance_date", "is_absent",
                         (F.row_number().over(w_all) - F.row_number().over(w_abs)).alias("_island"))
    runs = (marked.filter(F.col("is_absent") == 1).groupBy("student_id", "_island")
            .agg(F.min("attendance_date").alias("streak_start"), F.max("attendance_date").alias("streak_end"),
                 F.count(F.lit(1)).alias("streak_days"), F.max("school_code").alias("school_code")))
    return runs.filter(F.col("streak_days") >= min_days).select(
        "student_id", "school_code", "streak_start", "streak_end", F.col("streak_days").cast("bigint"))


def absence_streaks(spark: SparkSession, tables_dir: str, min_days: int = 3) -> DataFrame:
    """Students' runs of at least ``min_days`` consecutive absent attendance days, for early outreach."""
    return build_absence_streaks(AttendanceModels(spark, tables_dir).fct, min_days)


def build_tier_history(fct: DataFrame, students: DataFrame, dim_school: DataFrame) -> DataFrame:
    """Each student's absence tier at the end of every month with attendance, over all days so far, and how it moved.

    A student who had too few days before starts anew. Days are summed per student and month first, so a window
    holds one row for each month. Students of unknown schools are left out, as in the student summary."""
    months = fct.groupBy("student_id", "month_start").agg(F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("is_absent"), F.lit(0)).alias("absent"))
    in_order = Window.partitionBy("student_id").orderBy("month_start")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    roster = students.join(dim_school, "school_code", "left_semi").select("student_id", "school_code")
    history = (months.select("student_id", "month_start", F.sum("days").over(so_far).alias("days_enrolled"), F.sum("absent").over(so_far).alias("days_absent"))
               .withColumn("absence_tier", absence_tier("days_enrolled", "days_absent"))
               .withColumn("previous_tier", F.lag("absence_tier").over(in_order)))
    now, before = (label_rank(F.col(c), TIERS) for c in ("absence_tier", "previous_tier"))
    movement = (F.when(F.coalesce("previous_tier", F.lit(INSUFFICIENT)) == INSUFFICIENT, "new")
                .when(now > before, "worse").when(now < before, "better").otherwise("same"))
    return history.join(roster, "student_id").select(
        "student_id", "school_code", "month_start", "days_enrolled", "days_absent", exact_ratio("days_absent", "days_enrolled", 4).alias("absence_rate"),
        "absence_tier", "previous_tier", movement.alias("movement"))


def attendance_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, who is becoming chronically absent and who is recovering."""
    m = AttendanceModels(spark, tables_dir)
    return build_tier_history(m.fct, m.students, m.dim_school)
