"""Landing operational extracts as raw all-text tables.

A raw table keeps every value as the source wrote it (text, case, spaces, blanks, NULLs, repeated rows),
with sanitised column names and one ``_load_ts`` shared by all tables of a load. Staging then types
the raw tables with explicit casts, so a bad value fails loudly there instead of being guessed at here.
"""

from __future__ import annotations

import csv
import datetime as _dt
import logging
import re
import uuid
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.text import blank_to_null
from tidemark.session import scratch_dir, work_dir
from tidemark.sources.records import csv_records
from tidemark.sources.tables import table_path
from tidemark.sources.warehouse import between_steps, remove_at_exit

_log = logging.getLogger(__name__)

EXTRACTS = ("schools", "students", "school_calendar", "attendance_daily", "facilities", "dx_codes", "encounters",
            "ili_weekly", "store_xref", "pos_lines", "gl_journal", "bank_transactions")

# CSV options for raw text: quoted empty stays '', unquoted empty is NULL, doubled quotes escape,
# short or long rows fail the load.
RAW_CSV_OPTIONS = {"escape": '"', "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST",
                   "encoding": "UTF-8", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
                   "ignoreTrailingWhiteSpace": "false"}


def sanitize_name(name: str) -> str:
    """Lower-case, with every character other than a letter, digit or underscore replaced by ``_``."""
    return re.sub(r"\W", "_", name.lower())


def as_raw_text(df: DataFrame, load_ts) -> DataFrame:
    """Every column as text (numbers and booleans in plain text form) plus ``_load_ts``."""
    cols = []
    for field in df.schema.fields:
        if field.name == "_load_ts":
            continue
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            cols.append(c.alias(sanitize_name(field.name)))
        else:
            cols.append(c.cast("string").alias(sanitize_name(field.name)))
    return df.select(*cols, F.lit(load_ts).cast("timestamp").alias("_load_ts"))


def _column_names(header: str) -> list[str]:
    """The names in a header; blank and repeated ones get their position, from 0, to tell them apart."""
    names = next(csv.reader([header], strict=True))
    seen = Counter(sanitize_name(n) for n in names)
    return [f"_c{i}" if not n else f"{n}{i}" if seen[sanitize_name(n)] > 1 else n for i, n in enumerate(names)]


def read_raw_csv(spark: SparkSession, path: str | list[str], load_ts=None, line_end: str | None = None) -> DataFrame:
    """Read a headed UTF-8 CSV, or several parts of one, with every column as text and add ``_load_ts``.

    Several tasks read one file, also where quoted values hold line breaks. ``line_end`` ends each row; without it, a line
    feed does, with or without a carriage return before it. Parts with different headers are an error."""
    records = csv_records(spark, path, line_end)
    headers = [r["record"] for r in records.filter("is_header").select("record").distinct().limit(2).collect()]
    if len(headers) > 1:
        raise ValueError(f"{path}: parts with different headers: {headers}")
    names = _column_names(headers[0]) if headers else []
    fields = ", ".join(f"_{i} string" for i in range(len(names)))
    values = F.from_csv("record", fields, {**RAW_CSV_OPTIONS, "lineSep": line_end or "\n"})
    rows = records.filter("NOT is_header").select(values.alias("values")).select("values.*") if names else records.select()
    return as_raw_text(rows.toDF(*names), load_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))


def read_lookup(spark: SparkSession, path: str, schema: str, key: str | None = None) -> DataFrame:
    """A small typed lookup table from a headed CSV with a declared schema, so identifiers that look
    numeric (accounts, merchant ids, SKUs) stay text.

    The header must name the columns of ``schema`` in that order. ``key`` is a text column that must be filled in, apart from
    spaces around it, and not repeat: a wrong file fails here instead of changing a report."""
    lookup = spark.read.options(header="true", mode="FAILFAST", encoding="UTF-8", enforceSchema="false").schema(schema).csv(path)
    if key is None:
        return lookup
    lookup = lookup.withColumn(key, blank_to_null(key))
    wrong = lookup.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1)).limit(10).collect()
    if wrong:
        raise ValueError(f"{path}: {key} is blank or repeated: {[r[key] for r in wrong]}")
    return lookup


def write_lookup(df: DataFrame) -> str:
    """Write a small table as a headed CSV, as ``read_lookup`` reads it, and return its folder, which is deleted at exit."""
    path = f"{scratch_dir(df.sparkSession)}/lookups/{uuid.uuid4().hex}"
    remove_at_exit(df.sparkSession, path)
    df.coalesce(1).write.options(header="true", encoding="UTF-8").csv(path)
    return path


def _land(frames: dict[str, DataFrame], out_dir: str) -> list[tuple[str, int, int]]:
    """Write each frame as a raw table, replacing the previous load, counting rows while writing."""
    results = []
    for name, df in frames.items():
        obs = Observation(f"rows_{name}")
        (df.observe(obs, F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{out_dir}/{sanitize_name(name)}"))
        results.append((sanitize_name(name), int(obs.get["n"]), len(df.columns)))
    return results


def load_raw_dir(spark: SparkSession, csv_dir: str, out_dir: str, line_end: str | None = None) -> DataFrame:
    """Land every ``*.csv`` of a folder as a raw table named after the sanitised file stem.

    A large extract may come as a folder ``name.csv`` of part files, each with the header. Files are listed by
    Spark (so any file system works); an empty folder is an error."""
    listing = (spark.read.format("binaryFile").options(pathGlobFilter="*.csv", recursiveFileLookup="true").load(csv_dir)
               .select("path").orderBy("path"))
    extracts: dict[str, list[str]] = {}
    for path in (r["path"] for r in listing.collect()):
        folder, file = path.rsplit("/", 2)[-2:]
        extracts.setdefault((folder if folder.endswith(".csv") else file).removesuffix(".csv"), []).append(path)
    if not extracts:
        raise FileNotFoundError(f"no CSV extracts to load in {csv_dir}")
    ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    landed = []
    for name, paths in extracts.items():
        with between_steps(spark):
            landed += _land({name: read_raw_csv(spark, paths, ts, line_end)}, out_dir)
    return spark.createDataFrame(landed, "table_name string, row_count bigint, column_count int")


def column_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """One row per column of a raw table but ``_load_ts``: rows, NULLs, empty texts and characters of all values."""
    names = [c for c in raw.columns if c != "_load_ts"]
    rows = F.count(F.lit(1))
    counts = raw.agg(F.array(*[F.struct(
        F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), rows.alias("row_count"),
        F.count_if(F.col(c).isNull()).alias("null_count"), F.count_if(F.col(c) == "").alias("empty_count"),
        F.coalesce(F.sum(F.length(c)), F.lit(0)).cast("bigint").alias("char_count")) for c in names]).alias("columns"))
    return counts.select(F.inline("columns"))


def load_delivery(spark: SparkSession, csv_dir: str, out_dir: str, line_end: str | None = None) -> DataFrame:
    """Land a folder of CSV extracts as raw tables and report what arrived in each of their columns."""
    tables = [r["table_name"] for r in load_raw_dir(spark, csv_dir, out_dir, line_end).collect()]
    return reduce(DataFrame.unionByName, [column_profile(spark.read.parquet(f"{out_dir}/{t}"), t) for t in tables])


def land_extracts(spark: SparkSession, tables_dir: str, out_dir: str, names=EXTRACTS) -> DataFrame:
    """Land the given Parquet extracts as raw all-text tables; returns one row per table with counts."""
    ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    frames = {}
    for name in names:
        try:
            frames[name] = as_raw_text(spark.read.parquet(table_path(tables_dir, name)), ts)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            _log.warning("there is no extract %s in %s", name, tables_dir)
    if not frames:
        raise FileNotFoundError(f"no extracts to load in {tables_dir}")
    return spark.createDataFrame(_land(frames, out_dir), "table_name string, row_count bigint, column_count int")


def raw_extract_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the twelve operational extracts as raw tables under ``out_dir`` (default: the shared work
    folder) and report rows and columns written per table."""
    return land_extracts(spark, tables_dir, out_dir or f"{work_dir(spark)}/raw")
