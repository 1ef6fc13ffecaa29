"""The build jobs publish a run only when every data test passes; a failing run leaves the previous
published set current. An empty surveillance feed is not an error."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tidemark.plans import attendance, diagnoses
from tidemark.sources import warehouse


def _copy(src: str, names: list[str]) -> str:
    work = tempfile.mkdtemp(prefix="tidemark-build-")
    for n in names:
        shutil.copyfile(os.path.join(src, f"{n}.parquet"), os.path.join(work, f"{n}.parquet"))
    return work


ATTENDANCE = ["schools", "students", "school_calendar", "attendance_daily"]


def test_publish_only_clean_runs(spark, small_dir):
    root = tempfile.mkdtemp(prefix="tidemark-wh-")
    summary = attendance.attendance_build(spark, small_dir, root=root)
    assert summary.count() == attendance.student_attendance_summary(spark, small_dir).count()
    first = warehouse.current_run(spark, "attendance", root)
    assert first is not None
    assert spark.read.parquet(f"{first}/check_results").filter("violations > 0").count() == 0

    # A school listed twice (made up for the test) breaks the school_code uniqueness test.
    dirty = _copy(small_dir, ATTENDANCE)
    schools = pq.read_table(os.path.join(dirty, "schools.parquet"))
    pq.write_table(pa.concat_tables([schools, schools.slice(0, 1)]), os.path.join(dirty, "schools.parquet"))
    attendance.attendance_build(spark, dirty, root=root).count()
    assert warehouse.current_run(spark, "attendance", root) == first


def test_empty_surveillance_feed(spark, small_dir):
    work = _copy(small_dir, ["facilities", "dx_codes", "encounters"])
    ili = pq.read_table(os.path.join(small_dir, "ili_weekly.parquet"))
    pq.write_table(ili.slice(0, 0), os.path.join(work, "ili_weekly.parquet"))
    root = tempfile.mkdtemp(prefix="tidemark-wh-")
    flu = diagnoses.diagnosis_build(spark, work, root=root)
    assert flu.count() > 0
    run = warehouse.current_run(spark, "diagnoses", root)
    assert run is not None
    assert spark.read.parquet(f"{run}/ili_series").count() == 0
    assert diagnoses.flu_vs_surveillance(spark, work).filter("ili_share is not null").count() == 0
