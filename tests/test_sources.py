"""Landing raw extracts: CSV text rules, sanitised names, counts, replacement on rerun, and errors on an
empty load. The CSV content is made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tidemark.sources.extracts import land_extracts, load_delivery, load_raw_dir, read_lookup, read_raw_csv, sanitize_name


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_sanitize_name():
    assert sanitize_name("Student ID#") == "student_id_"
    assert sanitize_name("grade-level") == "grade_level"


def test_raw_csv_text_rules(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-csv-")
    path = _write(folder, "x.csv", 'Code,Name,Note\nA1,"Café, ""Main""",\nB2,"", keep \n')
    rows = read_raw_csv(spark, path).collect()
    assert rows[0]["code"] == "A1" and rows[0]["name"] == 'Café, "Main"' and rows[0]["note"] is None
    assert rows[1]["name"] == "" and rows[1]["note"] == " keep "
    assert all(r["_load_ts"] is not None for r in rows)


def test_ragged_row_fails(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-csv-")
    path = _write(folder, "x.csv", "a,b\n1,2\n3\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, path).collect()


def test_load_raw_dir(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-csv-")
    _write(folder, "Schools List.csv", "School Code,Title I\nSC1,True\n")
    _write(folder, "empty.csv", "a,b\n")
    out = tempfile.mkdtemp(prefix="tidemark-raw-")
    counts = {r.table_name: (r.row_count, r.column_count) for r in load_raw_dir(spark, folder, out).collect()}
    assert counts == {"schools_list": (1, 3), "empty": (0, 3)}
    with pytest.raises(FileNotFoundError):
        load_raw_dir(spark, tempfile.mkdtemp(prefix="tidemark-none-"), out)


def test_land_extracts_rerun_replaces(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tidemark-raw-")
    first = {r.table_name: r.row_count for r in land_extracts(spark, small_dir, out, ["students", "store_xref"]).collect()}
    again = {r.table_name: r.row_count for r in land_extracts(spark, small_dir, out, ["students", "store_xref"]).collect()}
    assert first == again == {t: pq.ParquetFile(os.path.join(small_dir, f"{t}.parquet")).metadata.num_rows
                              for t in ("students", "store_xref")}
    landed = spark.read.parquet(os.path.join(out, "store_xref"))
    assert landed.count() == first["store_xref"]
    assert all(t == "string" for c, t in landed.dtypes if c != "_load_ts")
    with pytest.raises(FileNotFoundError):
        land_extracts(spark, tempfile.mkdtemp(prefix="tidemark-none-"), out)


def test_read_lookup_keeps_text_ids(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-csv-")
    path = _write(folder, "accounts.csv", "account,is_revenue\n0401,true\n")
    row = read_lookup(spark, path, "account string, is_revenue boolean").collect()[0]
    assert row.account == "0401" and row.is_revenue is True


@pytest.mark.parametrize("row", ["1,2", "1,2,3,4"])
def test_rows_with_another_number_of_fields_fail_the_load(spark, tmp_path, row):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "odd.csv").write_text(f"A,B,C\n1,2,3\n{row}\n")  # made up for the test
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        load_delivery(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_a_delivery_may_hold_a_header_alone_and_part_files(spark, tmp_path):
    parts = tmp_path / "in" / "big.csv"
    parts.mkdir(parents=True)
    for i in range(2):
        (parts / f"part-{i}.csv").write_text('LINE NO,Größe\n1,"a ""b""\r\n\\"\n2,\n3,""\n')  # made up for the test
    (tmp_path / "in" / "none.csv").write_text("A,B\n")
    found = {tuple(r) for r in load_delivery(spark, str(tmp_path / "in"), str(tmp_path / "out"), "\n").collect()}
    assert found == {("big", "line_no", 6, 0, 0, 6), ("big", "größe", 6, 2, 2, 16), ("none", "a", 0, 0, 0, 0), ("none", "b", 0, 0, 0, 0)}
