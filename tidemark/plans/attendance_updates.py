"""The monthly school attendance mart, kept current from nightly extracts.

The stored state is the mart and each student's marks, both by month. Marks hold a month's days as bits, so an update
merges its few new bits with the stored ones and never reads the month's attendance rows again. It rewrites the months
that its rows are dated in and takes all others over as they are. The new state counts once it is published, so a
stopped update leaves the one before, and applying an extract again only sets bits that are set already.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.attendance import build_fct, build_school_monthly, label_attendance, merge_marks, month_marks, \
    stage_calendar, stage_schools, stage_students
from tidemark.sources import warehouse
from tidemark.sources.tables import read_table

PROJECT = "attendance-monthly"


def _months(spark: SparkSession, root: str | None) -> dict[str, str]:
    """Each stored month with the run folder that holds it."""
    current = warehouse.current_run(spark, PROJECT, root)
    return {r["month"]: r["run_dir"] for r in warehouse.read_table(spark, current, "months").collect()} if current else {}


def apply_extracts(spark: SparkSession, rows: DataFrame, tables_dir: str, root: str | None = None, anew: bool = False) -> None:
    """Add raw attendance ``rows`` to the stored mart, or start it from them with ``anew``. Late rows change the month
    they are dated in."""
    schools, students, calendar = (stage(read_table(spark, tables_dir, name)) for stage, name in (
        (stage_schools, "schools"), (stage_students, "students"), (stage_calendar, "school_calendar")))
    months = {} if anew else _months(spark, root)
    month = F.col("month_start").cast("string")
    new = warehouse.materialize(month_marks(build_fct(label_attendance(rows, calendar, students), calendar)))
    touched = sorted(r["month"] for r in new.select(month.alias("month")).distinct().collect())
    if not touched and not anew:
        return
    before = set(months.values())
    if stored := [f"{months[m]}/marks/month={m}" for m in touched if m in months]:
        new = new.unionByName(spark.read.schema(new.schema).parquet(*stored))
    run = warehouse.new_run(spark, PROJECT, root)
    known = warehouse.save_table(merge_marks(new).withColumn("month", month), run, "marks", ["month"]) if touched else new
    warehouse.save_table(build_school_monthly(known, schools), run, "mart")
    months |= dict.fromkeys(touched, run)
    # An empty mart still names its run, under a month that no row has.
    warehouse.save_table(spark.createDataFrame(list(months.items()) or [("", run)], "month string, run_dir string"), run, "months")
    warehouse.publish(spark, PROJECT, run, root)
    warehouse.remove_old_runs(spark, PROJECT, {run} | before | set(months.values()), root)


def stored_mart(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The mart after the last complete update."""
    runs = defaultdict(list)
    for month, run in _months(spark, root).items():
        runs[run].append(month)
    parts = [warehouse.read_table(spark, run, "mart").filter(F.col("month_start").cast("string").isin(months))
             for run, months in sorted(runs.items())]
    return reduce(DataFrame.unionByName, parts)


def attendance_nightly_update(spark: SparkSession, tables_dir: str, since: str = "2026-05-18", nights: int = 7,
                              root: str | None = None) -> DataFrame:
    """Build the mart from the extracts before ``since``, then apply the later ones in date order, up to ``nights``
    of them in one update. Returns the mart after the last."""
    raw = read_table(spark, tables_dir, "attendance_daily")
    night = F.to_date(F.trim(F.col("extract_ts").cast("string")).cast("timestamp_ntz"))
    first = F.lit(since).cast("date")
    apply_extracts(spark, raw.filter(night < first), tables_dir, root, anew=True)
    later = [r["night"] for r in raw.select(night.alias("night")).filter(F.col("night") >= first).distinct().orderBy("night").collect()]
    for at in range(0, len(later), nights):
        some = later[at:at + nights]
        apply_extracts(spark, raw.filter(night.between(F.lit(some[0]), F.lit(some[-1]))), tables_dir, root)
    return stored_mart(spark, root)
