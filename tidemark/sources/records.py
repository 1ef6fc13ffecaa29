"""Records of large CSV files, found by many tasks at once.

A quoted value may hold line breaks, so whether a line starts a record depends on every quote before it in the file.
Each task follows its piece of a file for both cases, a piece that starts between records and one that starts inside a
quoted value. Afterwards one small row per piece is enough to tell which case holds, and lines of one record meet again
even if a boundary between pieces parted them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.warehouse import materialize

# A line, starting between records, that ends inside a quoted value: whole fields, then a quote that nothing closes.
_ENDS_QUOTED = r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+'

# For a piece that starts between records (0) or inside a quoted value (1): the line's record, counted from 1 in the piece
# (0: one that an earlier piece started), whether the line is a whole record, and whether it ends inside a quoted value.
_FOLLOWED = ("file string, piece long, line long, text string, record_0 long, whole_0 boolean, quoted_0 boolean, "
             "record_1 long, whole_1 boolean, quoted_1 boolean")


def _follow_quotes(lines: DataFrame) -> DataFrame:
    """Follow the quotes of each piece's lines, in order, for both ways in which the piece can start."""
    pattern = _ENDS_QUOTED

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re
        ends_quoted = re.compile(pattern).fullmatch
        here, line, record, quoted = None, 0, [0, 0], [False, True]
        for batch in batches:
            numbers, found = [], ([], [], [], [], [], [])
            files, pieces, texts = (c.to_pylist() for c in batch.columns)
            for file, piece, text in zip(files, pieces, texts):
                if here != (file, piece):
                    here, line, record, quoted = (file, piece), 0, [0, 0], [False, True]
                line += 1
                numbers.append(line)
                for case in (0, 1):
                    inside = quoted[case]
                    record[case] += not inside
                    if '"' in text:
                        quoted[case] = ends_quoted('"' + text if inside else text) is not None
                    found[3 * case].append(record[case])
                    found[3 * case + 1].append(not inside and not quoted[case])
                    found[3 * case + 2].append(quoted[case])
            types = [pa.int64(), pa.bool_(), pa.bool_()] * 2
            columns = [batch.column(0), batch.column(1), pa.array(numbers, pa.int64()), batch.column(2),
                       *[pa.array(values, kind) for values, kind in zip(found, types)]]
            yield pa.RecordBatch.from_arrays(columns, names=[
                "file", "piece", "line", "text", "record_0", "whole_0", "quoted_0", "record_1", "whole_1", "quoted_1"])

    return lines.mapInArrow(follow, _FOLLOWED)


def _piece_starts(followed: DataFrame) -> DataFrame:
    """For each piece, whether it starts inside a quoted value, and the record that was the last one before it."""
    pieces = followed.groupBy("file", "piece").agg(*[
        c for case in (0, 1) for c in (F.max(f"record_{case}").alias(f"records_{case}"),
                                       F.max_by(f"quoted_{case}", "line").alias(f"quoted_{case}"))])

    def walk(file: pd.DataFrame) -> pd.DataFrame:
        starts, quoted, last = [], False, (0, 0)
        for p in file.sort_values("piece").itertuples():
            starts.append((p.file, p.piece, quoted, *last))
            records, quoted = (p.records_1, p.quoted_1) if quoted else (p.records_0, p.quoted_0)
            if records:
                last = (p.piece, records)
        if quoted:
            raise ValueError(f"{p.file}: a quoted value that starts in record {last[1]} from byte {last[0]} on never ends")
        return pd.DataFrame(starts, columns=["file", "piece", "starts_quoted", "last_piece", "last_record"])

    return pieces.groupBy("file").applyInPandas(
        walk, "file string, piece long, starts_quoted boolean, last_piece long, last_record long")


def csv_records(spark: SparkSession, path: str | list[str], line_end: str | None = None) -> DataFrame:
    """One row per record of UTF-8 CSV files: ``record``, its text, and ``is_header``, true for the first one of each file.

    Rows end with ``line_end``, or by default with a line feed, with or without a carriage return before it. Line breaks in
    quoted values stay as they are. Empty lines between records are left out. A quote that is never closed is an error,
    raised before any record is returned. The lines are written once to the work folder; only those of records with line
    breaks are shuffled."""
    lines = spark.read.text(path, lineSep=line_end or "\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"), F.col("value"))
    followed = materialize(_follow_quotes(lines))
    starts = materialize(_piece_starts(followed))

    def of_case(name: str):
        return F.when(F.col("starts_quoted"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))

    placed = followed.join(starts, ["file", "piece"]).select(
        "file", "piece", "line", "text", of_case("record").alias("record"), of_case("whole").alias("whole"),
        "last_piece", "last_record")
    whole = placed.filter("whole").select("piece", "record", "text")
    started_here = F.col("record") > 0
    parted = (placed.filter("NOT whole")
              .groupBy("file", F.when(started_here, F.col("piece")).otherwise(F.col("last_piece")).alias("first_piece"),
                       F.when(started_here, F.col("record")).otherwise(F.col("last_record")).alias("number"))
              .agg(F.array_sort(F.collect_list(F.struct("piece", "line", "text"))).alias("lines"))
              .select(F.col("first_piece").alias("piece"), F.col("number").alias("record"),
                      F.array_join("lines.text", line_end or "\n").alias("text")))
    text = F.col("text") if line_end else F.regexp_replace("text", r"\r\z", "")
    return (whole.unionByName(parted)
            .select(((F.col("piece") == 0) & (F.col("record") == 1)).alias("is_header"), text.alias("record"))
            .filter("record != ''"))
