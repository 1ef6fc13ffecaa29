"""Classify bank statement credits as they arrive: processor, store and batch date per line.

Parsing is per row, so the stream is stateless; the file sink with a checkpoint writes every line
exactly once, also across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.reconciliation import parse_bank_lines
from tidemark.sources.tables import read_table
from tidemark.streaming.runner import job_dirs, run_available, stream_extract


def bank_feed_stream_parse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream ``bank_transactions`` (store crosswalk static) and return every parsed line."""
    stores = read_table(spark, tables_dir, "store_xref")
    checkpoint, sink = job_dirs(spark, "bank_feed_stream_parse", tables_dir, "bank_transactions", root)
    stream = stream_extract(spark, tables_dir, "bank_transactions")
    raw = stream.select(F.col("post_date").cast("string").alias("_raw_post"),
                        F.col("description").cast("string").alias("_raw_desc"),
                        F.col("amount").cast("string").alias("_raw_amount"))
    parsed = parse_bank_lines(raw, stores).select(
        "post_date", "description", "amount", "processor", "batch_date", "store_id")
    query = (parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .option("path", sink).outputMode("append").trigger(availableNow=True).start())
    run_available(query)
    return spark.read.parquet(sink)
