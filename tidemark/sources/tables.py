"""Reading the extract tables a job starts from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of one extract: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one extract. Column pruning and filters reach the Parquet reader through Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))
