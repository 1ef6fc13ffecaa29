"""CSV files read by many tasks give the rows that one reader finds. The contents are made up for the tests."""

from __future__ import annotations

import csv
import io
import random

import pytest

from tidemark.sources.extracts import read_raw_csv


@pytest.fixture
def tiny_pieces(spark):
    """Cuts files every 500 bytes, so boundaries fall into quoted values, and some values fill whole pieces."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield spark
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _values(spark, path, line_end=None):
    return sorted(tuple(r)[:-1] for r in read_raw_csv(spark, str(path), line_end=line_end).collect())


@pytest.mark.parametrize("line_end, named", [("\n", "\n"), ("\r\n", "\r\n"), ("\r\n", None)])
def test_rows_equal_those_of_one_reader(tiny_pieces, tmp_path, line_end, named):
    rng = random.Random(f"{line_end}{named}")
    parts = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\\", '",', '\n"', "x" * 60, "\n" * 3, "\n,y" * 400]
    rows = [[str(i), *["".join(rng.choices(parts, k=rng.randrange(5))) for _ in range(2)]] for i in range(20)]
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows([["id", "first\nname", "b"], *rows])
    (tmp_path / "x.csv").write_bytes(text.getvalue().encode())
    assert _values(tiny_pieces, tmp_path / "x.csv", named) == sorted(map(tuple, rows))


def test_quotes_inside_plain_values_open_nothing(tiny_pieces, tmp_path):
    rows = [(str(i), f'{i}" pipe', "two\nlines") for i in range(40)]
    (tmp_path / "x.csv").write_text("﻿id,size,note\n\n" + "".join(f'{a},{b},"{c}"\n' for a, b, c in rows), encoding="utf-8")
    frame = read_raw_csv(tiny_pieces, str(tmp_path / "x.csv"))
    assert frame.columns == ["id", "size", "note", "_load_ts"]
    assert sorted(tuple(r)[:-1] for r in frame.collect()) == sorted(rows)


def test_one_file_is_read_by_several_tasks(tiny_pieces, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n" + "1,2\n" * 500)
    assert tiny_pieces.read.text(str(tmp_path / "x.csv"), lineSep="\n").rdd.getNumPartitions() >= 4
    assert _values(tiny_pieces, tmp_path / "x.csv") == [("1", "2")] * 500


def test_a_quote_that_is_never_closed_fails(tiny_pieces, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n1,"2\n' + "3,4\n" * 50)
    with pytest.raises(Exception, match="never ends"):
        read_raw_csv(tiny_pieces, str(tmp_path / "x.csv"))


def test_parts_need_the_same_header_and_names_may_repeat(spark, tmp_path):
    (tmp_path / "1.csv").write_text("A b,A_b,,c\n1,2,3,\n")
    (tmp_path / "2.csv").write_text("A b,A_b,,d\n1,2,3,4\n")
    (tmp_path / "none.csv").write_text("")
    frame = read_raw_csv(spark, [str(tmp_path / "1.csv"), str(tmp_path / "none.csv")])
    assert frame.columns == ["a_b0", "a_b1", "_c2", "c", "_load_ts"] and tuple(frame.first())[:-1] == ("1", "2", "3", None)
    assert read_raw_csv(spark, str(tmp_path / "none.csv")).columns == ["_load_ts"]
    with pytest.raises(ValueError, match="different headers"):
        read_raw_csv(spark, [str(tmp_path / "1.csv"), str(tmp_path / "2.csv")])
