"""What must not depend on how files are split, how a table is stored, or which session does the work."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.operators.cleanse import flag_duplicates
from tidemark.plans import attendance
from tidemark.sources import extracts, warehouse


def _folder_tables(spark, small_dir):
    """The attendance extracts with the largest stored as a folder of part files."""
    work = tempfile.mkdtemp(prefix="tidemark-parts-")
    for name in ("students", "schools", "school_calendar"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{work}/{name}.parquet")
    rows = pq.read_table(f"{small_dir}/attendance_daily.parquet")
    os.mkdir(f"{work}/attendance_daily.parquet")
    for part in range(12):
        pq.write_table(rows.take(list(range(part, len(rows), 12))), f"{work}/attendance_daily.parquet/part-{part}.parquet")
    return work


def _statuses(df):
    return {r[0]: r[1] for r in df.groupBy("dq_status").agg(F.count("*")).collect()}


def test_duplicates_do_not_depend_on_file_splits(spark, small_dir):
    labelled = attendance.stg_attendance(spark, _folder_tables(spark, small_dir))
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    spark.conf.set("spark.sql.files.minPartitionNum", "5")
    try:
        assert _statuses(labelled) == _statuses(attendance.stg_attendance(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum") if before is None else spark.conf.set("spark.sql.files.minPartitionNum", before)


def test_one_copy_of_each_key_stays(spark):
    rows = spark.createDataFrame([(1, None, 3), (1, None, 2), (1, None, 2), (2, "a", None), (2, "a", 1), (3, "b", 1)], "k int, l string, o int")
    flagged = flag_duplicates(rows, ["k", "l"], ["o"]).collect()
    assert sorted((r.k, r.o or 0, r.is_copy) for r in flagged) == [
        (1, 2, False), (1, 2, True), (1, 3, True), (2, 0, True), (2, 1, False), (3, 1, False)]


def test_latest_entry_is_the_published_set(spark):
    root = tempfile.mkdtemp(prefix="tidemark-root-")
    assert warehouse.current_run(spark, "p", root) is None
    for run in ("first", "second"):
        warehouse.publish(spark, "p", run, root)
        assert warehouse.current_run(spark.newSession(), "p", root) == run
    results = spark.createDataFrame([("made_up_check", 2)], "check_name string, violations long")
    assert warehouse.audit_and_publish(spark, "p", f"{root}/third", results, root) == [("made_up_check", 2)]
    assert warehouse.current_run(spark, "p", root) == "second"


def test_csv_keeps_line_breaks_and_letters(spark):
    work = tempfile.mkdtemp(prefix="tidemark-csv-")
    with open(f"{work}/café.csv", "w", encoding="utf-8") as file:
        file.write('Année,a b\n"two\nlines",x\n')
    assert [tuple(r) for r in extracts.load_raw_dir(spark, work, f"{work}/raw").collect()] == [("café", 1, 3)]
    row = spark.read.parquet(f"{work}/raw/café").first()
    assert (row["année"], row["a_b"]) == ("two\nlines", "x")
