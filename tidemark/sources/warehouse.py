"""Writing marts, and publishing a set of marts only after its checks pass.

Parquet has no multi-table transaction, so each run writes into a fresh run folder and, once audited,
adds an entry with that folder to ``published``. Readers follow the latest entry, so a failed or
interrupted run never replaces the published set, and a rerun rebuilds everything from the raw tables.

Folders that this process made and that nothing needs any more are removed: tables written between the steps of a
job when the job ends or at exit, and older runs after each publication. Nothing else is ever deleted.
"""

from __future__ import annotations

import atexit
import datetime as _dt
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_dir, work_dir

_log = logging.getLogger(__name__)

_between_steps: list[str] = []  # tables that this process wrote between steps and still has
_own_runs: list[str] = []  # run folders that this process made and still has


def _remove(spark: SparkSession, folders: Iterable[str]) -> None:
    """Delete folders that this process made, on whatever file system they are."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Remember a folder that this process has just made for the steps of one job, and delete it at exit."""
    if not _between_steps:
        atexit.register(lambda: _remove(spark, _between_steps))
    _between_steps.append(folder)


@contextmanager
def between_steps(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that ``materialize`` wrote inside the block when it ends."""
    before = len(_between_steps)
    try:
        yield
    finally:
        _remove(spark, _between_steps[before:])
        del _between_steps[before:]


def leaves_only_results(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For jobs ``(spark, ...)`` that return a saved table: what they write between steps goes when they end."""
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with between_steps(spark):
            return job(spark, *args, **kwargs)
    return run


def project_dir(spark: SparkSession, project: str, root: str | None = None) -> str:
    return f"{(root or work_dir(spark))}/{project}"


def new_run(spark: SparkSession, project: str, root: str | None = None) -> str:
    """A fresh run folder under the project's folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    _own_runs.append(f"{project_dir(spark, project, root)}/runs/{stamp}-{uuid.uuid4().hex[:8]}")
    return _own_runs[-1]


def remove_old_runs(spark: SparkSession, project: str, needed: Iterable[str], root: str | None = None) -> None:
    """Delete the project's runs that this process made, but for the ``needed`` ones."""
    folder, needed = f"{project_dir(spark, project, root)}/runs/", set(needed)
    old = [run for run in _own_runs if run.startswith(folder) and run not in needed]
    _remove(spark, old)
    _own_runs[:] = [run for run in _own_runs if run not in old]


def save_table(df: DataFrame, run_dir: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Fully replace one table of the run and scan it back, which also cuts the plan's lineage."""
    path = f"{run_dir}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a derived table once into the shared work folder and scan it back, so plans that read it
    several times compute it once and a lost executor does not replay its lineage. (Unlike an RDD
    checkpoint, which computes an unpersisted plan twice, the write computes it once.)"""
    spark = df.sparkSession
    path = f"{scratch_dir(spark)}/materialized/{uuid.uuid4().hex}"
    remove_at_exit(spark, path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_in_order(models, tables: Sequence[str]) -> None:
    """Write the named tables of ``models`` one after the other, each built from the written copies of those before.

    ``tables`` are cached properties in the order of their dependencies; from here on they are the written copies."""
    for name in tables:
        models.__dict__[name] = materialize(getattr(models, name))


def read_table(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{run_dir}/{name}")


def publish(spark: SparkSession, project: str, run_dir: str, root: str | None = None) -> None:
    """Record ``run_dir`` as the current published set of ``project``.

    Every publication adds an entry and leaves the earlier ones, so a stop on the way keeps the old set."""
    (spark.range(1).select(F.lit(run_dir).alias("run_dir"), F.current_timestamp().alias("published_at"))
     .write.mode("append").parquet(f"{project_dir(spark, project, root)}/published"))


def current_run(spark: SparkSession, project: str, root: str | None = None) -> str | None:
    """The published run folder, or None before the first clean run."""
    latest = _published_runs(spark, project, root, 1)
    return latest[0] if latest else None


def _published_runs(spark: SparkSession, project: str, root: str | None, most: int) -> list[str]:
    """The last published run folders, the current one first."""
    try:
        entries = spark.read.schema("run_dir string, published_at timestamp").parquet(
            f"{project_dir(spark, project, root)}/published")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return [r["run_dir"] for r in entries.orderBy(F.desc("published_at"), F.desc("run_dir")).limit(most).collect()]


def audit_and_publish(spark: SparkSession, project: str, run_dir: str, results: DataFrame,
                      root: str | None = None) -> list[tuple[str, int]]:
    """Save the check results beside the marts and publish only when every check has zero violations.

    Returns the failing checks with their violations, and logs them as a warning. Of the runs that this process made,
    this one, the published one and the one published before it stay."""
    saved = save_table(results, run_dir, "check_results")
    failing = [(r["check_name"], r["violations"]) for r in saved.filter(F.col("violations") > 0).collect()]
    if failing:
        _log.warning("%s is not published: %s", run_dir, ", ".join(f"{name} ({n})" for name, n in failing))
    else:
        publish(spark, project, run_dir, root)
    remove_old_runs(spark, project, [run_dir, *_published_runs(spark, project, root, 2)], root)
    return failing
