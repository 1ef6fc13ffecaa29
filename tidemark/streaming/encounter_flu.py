"""Near-real-time weekly visit and influenza counts per facility over a stream of visit extracts.

A visit's quality status only depends on its raw duplicate-key columns (date, facility, code) and the
static facility and code lists, so every copy of a key shares it. The stream keeps an exact running
count per raw key in the state store; a valid key counts as one visit in its facility and Sunday week,
however many copies arrive and however late (old visit date, new extract)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import sunday_week, try_iso_date
from tidemark.functions.text import upper_trim
from tidemark.operators.cleanse import classify, repair_codes
from tidemark.plans.diagnoses import WINDOW_END, WINDOW_START, DiagnosisModels
from tidemark.streaming.runner import batch_writer, job_dirs, run_available, stream_extract

RAW_KEY = ["encounter_id", "facility_id", "encounter_date", "primary_dx_code", "patient_age", "patient_sex"]


def keyed_visits(stream: DataFrame, facilities: DataFrame, codes: DataFrame) -> DataFrame:
    d = try_iso_date("encounter_date")
    code = repair_codes("primary_dx_code")
    fac = facilities.select(F.col("facility_id").alias("_fac"))
    cds = codes.select(F.col("icd10_code").alias("_code"), F.col("is_influenza").alias("_flu"))
    typed = stream.select(*[F.col(c).alias(f"k_{c}") for c in RAW_KEY],
                          upper_trim("facility_id").alias("facility_id"), d.alias("visit_date"),
                          code.alias("icd10_code"))
    j = (typed.join(fac, typed.facility_id == fac._fac, "left")
         .join(cds, typed.icd10_code == cds._code, "left"))
    vd = F.col("visit_date")
    status = classify([
        (vd.isNull() | ~vd.between(F.lit(WINDOW_START).cast("date"), F.lit(WINDOW_END).cast("date")), "invalid_date"),
        (F.col("_fac").isNull(), "unknown_facility"),
        (F.col("icd10_code").isNull(), "missing_code"),
        (F.col("_code").isNull(), "invalid_code"),
    ], "valid")
    return j.select(*[f"k_{c}" for c in RAW_KEY], "facility_id", sunday_week(vd).alias("week_start"),
                    F.coalesce(F.col("_flu"), F.lit(False)).alias("is_flu"), status.alias("status"))


def final_weeks(spark: SparkSession, sink: str) -> DataFrame:
    keys = spark.read.parquet(sink).filter(F.col("status") == "valid")
    per_key = keys.select(*[f"k_{c}" for c in RAW_KEY], "facility_id", "week_start", "is_flu").distinct()
    return per_key.groupBy("facility_id", "week_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_encounters"),
        F.count_if("is_flu").cast("bigint").alias("flu_encounters"))


def encounter_flu_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream ``encounters`` (facilities and codes static) and return weekly valid and flu visit counts
    per facility once the available input is consumed."""
    m = DiagnosisModels(spark, tables_dir)
    checkpoint, sink = job_dirs(spark, "encounter_flu_stream", tables_dir, "encounters", root)
    stream = stream_extract(spark, tables_dir, "encounters")
    counts = (keyed_visits(stream, m.facilities, m.codes)
              .groupBy(*[f"k_{c}" for c in RAW_KEY], "facility_id", "week_start", "is_flu", "status")
              .agg(F.count(F.lit(1)).alias("n")))
    query = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(batch_writer(sink)).trigger(availableNow=True).start())
    run_available(query)
    return final_weeks(spark, sink)
