"""The monthly attendance mart after nightly updates equals the one built from the whole table."""

from __future__ import annotations

from tidemark.plans import attendance, attendance_updates as updates
from tidemark.sources import warehouse


def _same(one, other):
    assert one.columns == other.columns
    assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0


def test_updates_give_the_whole_mart(spark, small_dir, tmp_path):
    root = str(tmp_path)
    whole = attendance.school_monthly_attendance(spark, small_dir)
    _same(updates.attendance_nightly_update(spark, small_dir, root=root), whole)

    raw = spark.read.parquet(f"{small_dir}/attendance_daily.parquet")
    before = updates._months(spark, root)
    updates.apply_extracts(spark, raw.filter("attendance_date LIKE '2026-02-%'"), small_dir, root)
    after = updates._months(spark, root)
    assert {m for m in after if after[m] != before[m]} == {"2026-02-01"}
    _same(updates.stored_mart(spark, root), whole)

    warehouse.new_run(spark, updates.PROJECT, root)  # an update that stopped before it was published
    updates.apply_extracts(spark, raw.limit(0), small_dir, root)
    assert updates._months(spark, root) == after


def test_a_mart_can_start_empty(spark, small_dir, tmp_path):
    updates.apply_extracts(spark, spark.read.parquet(f"{small_dir}/attendance_daily.parquet").limit(0), small_dir,
                           str(tmp_path), anew=True)
    assert updates.stored_mart(spark, str(tmp_path)).count() == 0
