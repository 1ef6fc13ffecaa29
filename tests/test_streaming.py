"""Streaming jobs: final results equal the batch queries, and a restart after more extracts land counts
every row exactly once."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.plans import attendance, diagnoses
from tidemark.streaming.bank_feed import bank_feed_stream_parse
from tidemark.streaming.encounter_flu import encounter_flu_stream


def _split_copy(src_dir: str, fact: str, statics: list[str]) -> tuple[str, str]:
    """A fresh folder with the static tables and the first half of ``fact``; returns it and the path where
    the second half will land."""
    work = tempfile.mkdtemp(prefix="tidemark-stream-")
    for t in statics:
        shutil.copy(os.path.join(src_dir, f"{t}.parquet"), work)
    table = pq.read_table(os.path.join(src_dir, f"{fact}.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(work, f"{fact}.parquet"))
    second = os.path.join(work, f"{fact}-2.parquet")
    pq.write_table(table.slice(half), second + ".tmp")
    return work, second


def test_encounter_stream_matches_batch(spark, odd_dir):
    work, second = _split_copy(odd_dir, "encounters", ["facilities", "dx_codes"])
    root = tempfile.mkdtemp(prefix="tidemark-stream-root-")
    encounter_flu_stream(spark, work, root=root).collect()
    os.rename(second + ".tmp", second)
    streamed = {(r.facility_id, r.week_start): (r.total_encounters, r.flu_encounters)
                for r in encounter_flu_stream(spark, work, root=root).collect()}
    fct = diagnoses.fct_encounter(spark, odd_dir)
    batch = {(r.facility_id, r.week_start): (r.t, r.f) for r in fct.groupBy("facility_id", "week_start").agg(
        F.count("*").alias("t"),
        F.count_if("is_influenza").alias("f")).collect()}
    assert streamed == batch


def test_bank_stream_emits_each_line_once(spark, small_dir):
    root = tempfile.mkdtemp(prefix="tidemark-stream-root-")
    first = bank_feed_stream_parse(spark, small_dir, root=root).count()
    again = bank_feed_stream_parse(spark, small_dir, root=root).count()
    assert first == again == pq.ParquetFile(os.path.join(small_dir, "bank_transactions.parquet")).metadata.num_rows
