"""Tables written between the steps of one job, so that a lost executor never forces a restart from the raw input,
and the package itself, which executors need for functions that run in Python.
"""

from __future__ import annotations

import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.sources.warehouse import remove_at_exit

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Spark's own switch for deleting an execution's shuffle files as soon as it ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MARKS, _MARKS_IN_A_ROW = 1 << 24, 1 << 15


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a private folder; a cluster must name it."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return context.getCheckpointDir()


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Deletes the shuffle files of each query in the block when it ends: for writes whose table is read afterwards."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def write_through(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the table read back from there.

    The shuffle files of the write are deleted when it ends: later steps read the table, not the shuffle. The table
    itself is deleted when this process exits.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    remove_at_exit(spark, path)
    with brief_shuffles(spark):
        df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_matching(texts: DataFrame, facts: DataFrame, on: list[str], hashed: str) -> DataFrame:
    """``texts`` left join ``facts``, a written table, where texts that have no match stay where they are.

    ``hashed`` is the column of ``on`` that holds a 64-bit hash. A bitmap of its values in ``facts``, 2 MB however many
    there are, goes to all texts. Only those that it marks are joined; a mark that other values share does no harm.
    """
    place = F.pmod(hashed, F.lit(_MARKS))
    row, bit = F.floor(place / _MARKS_IN_A_ROW).alias("marks_row"), place % _MARKS_IN_A_ROW
    marks = facts.groupBy(row).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = texts.select("*", row).join(F.broadcast(marks), "marks_row", "left").select(
        *texts.columns, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias("marked"))
    joined = marked.where("marked").drop("marked").join(facts, on, "left")
    return joined.unionByName(marked.where("NOT marked").drop("marked"), allowMissingColumns=True)


def parts_for(texts: DataFrame, column: str, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` the table makes, counting ``column`` and a little for each row."""
    return max(1, math.ceil((texts.agg(F.sum(F.coalesce(F.octet_length(column), F.lit(0)) + 16)).first()[0] or 0) / part_bytes))


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give this package to all executors, once per application, as a zip file from the driver.

    Also makes the batches that go to Python small for this session, unless it names a size itself: texts are long rows.
    """
    context = spark.sparkContext
    if _BATCH_ROWS not in spark.conf.getAll:
        spark.conf.set(_BATCH_ROWS, "1000")
    if context.applicationId not in _shipped:
        package = Path(__file__).parents[1]
        context.addPyFile(shutil.make_archive(
            f"{tempfile.mkdtemp(prefix='tidemark-')}/{package.name}", "zip", package.parent, package.name))
        _shipped.add(context.applicationId)
