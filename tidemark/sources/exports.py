"""Compact exports: the index-encoded diagnosis explorer bundle and landed surveillance payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, IntegerType, StringType, StructField, StructType

from tidemark.functions.dates import epiweek_sunday

# Shape of one surveillance API response: a status code, a message and the weekly rows.
PAYLOAD_SCHEMA = StructType([
    StructField("result", IntegerType()),
    StructField("message", StringType()),
    StructField("epidata", ArrayType(StructType([
        StructField("region", StringType()),
        StructField("epiweek", IntegerType()),
        StructField("ili", DecimalType(12, 7)),
        StructField("wili", DecimalType(12, 7)),
        StructField("num_ili", IntegerType()),
        StructField("num_patients", IntegerType()),
        StructField("num_providers", IntegerType()),
        StructField("release_date", StringType()),
        StructField("issue", IntegerType()),
    ]))),
])


def flatten_surveillance(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """One row per region and epiweek from landed JSON payloads (one document per row).

    ``ili``/``wili`` become ``ili_pct``/``wili_pct`` and ``week_start`` is the epiweek's Sunday. A payload
    whose ``result`` is not 1 contributes no rows instead of failing the load."""
    parsed = payloads.select(F.from_json(F.col(column), PAYLOAD_SCHEMA).alias("p")).filter(F.col("p.result") == 1)
    rows = parsed.select(F.explode("p.epidata").alias("e")).select("e.*")
    return rows.select(
        "region", "epiweek", epiweek_sunday(F.col("epiweek")).alias("week_start"),
        F.col("ili").alias("ili_pct"), F.col("wili").alias("wili_pct"), "num_ili", "num_patients", "num_providers",
        F.to_date("release_date", "yyyy-MM-dd").alias("release_date"), "issue")


def dictionary_encode(month_dx: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Replace facility, code, month and age group with their 0-based dictionary positions.

    The dictionaries have one row per dimension value."""
    def lookup(dim: str, out: str):
        return dictionaries.filter(F.col("dimension") == dim).select(
            F.col("value").alias(f"_{out}_v"), F.col("position").alias(out))
    df = month_dx.withColumn("_month_text", F.date_format("month_start", "yyyy-MM-dd"))
    df = df.join(lookup("facility", "f"), F.col("facility_id") == F.col("_f_v"))
    df = df.join(lookup("code", "c"), F.col("icd10_code") == F.col("_c_v"))
    df = df.join(lookup("month", "m"), F.col("_month_text") == F.col("_m_v"))
    df = df.join(lookup("age_group", "a"), F.col("age_group") == F.col("_a_v"))
    return df.select("f", "c", "m", "a", F.col("encounters").cast("bigint").alias("n"))


def explorer_bundle(dictionaries: DataFrame, month_dx: DataFrame, week_flu: DataFrame, ili_series: DataFrame,
                    quality: DataFrame) -> dict[str, DataFrame]:
    """The explorer export, one dataset per section: dictionaries, encoded counts, each facility's weekly
    flu series with its baseline (ordered by week), surveillance weeks with the latest release date, and
    the quality summary. Series are collected per facility, whose size is bounded by the number of weeks."""
    series = (week_flu.groupBy("facility_id").agg(
        F.first("baseline_share").alias("baseline_share"),
        F.sort_array(F.collect_list(F.struct(F.date_format("week_start", "yyyy-MM-dd").alias("week"),
                                             "total_encounters", "flu_encounters", "flu_share",
                                             "above_baseline"))).alias("weeks")))
    latest = ili_series.agg(F.max("release_date").alias("latest_release"))
    surveillance = ili_series.select(F.date_format("week_start", "yyyy-MM-dd").alias("week"), "ili_share")
    return {
        "dictionaries": dictionaries,
        "counts": dictionary_encode(month_dx, dictionaries),
        "flu_series": series,
        "surveillance": surveillance,
        "surveillance_release": latest,
        "quality": quality.select("dq_status", "row_count", "codes_normalized", "pct_of_rows"),
    }


def write_bundle(bundle: dict[str, DataFrame], out_dir: str) -> None:
    """Write each section as a JSON dataset, replacing any earlier export."""
    for name, df in bundle.items():
        df.write.mode("overwrite").json(f"{out_dir}/{name}")
