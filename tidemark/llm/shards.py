"""Random training order for a corpus that fits no single machine.

The first pass scatters records over many small buckets by seeded hashes. The second pass shuffles each bucket in
memory and writes it. A shard is a folder with all of its buckets, one after the other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.llm.storage import brief_shuffles, parts_for, shared_folder
from tidemark.sources.warehouse import remove_at_exit

_LOW_BITS = 0xFFFF  # room for a shard's number below its hash


def shard_of(key: Column | str, shards: int, seed: int = 0) -> Column:
    """The shard, out of ``shards``, with the largest hash of the key and its own number.

    The key and the number of shards decide alone. With one more shard, a key stays or moves to the new one.
    """
    if not 0 < shards <= _LOW_BITS:
        raise ValueError(f"shards must lie between 1 and {_LOW_BITS}")
    key = F.col(key) if isinstance(key, str) else key
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.xxhash64(F.lit(seed), key, i)
                        .bitwiseAND(F.lit(~_LOW_BITS)).bitwiseOR(i.cast("long")))
    return F.array_max(draws).bitwiseAND(F.lit(_LOW_BITS)).cast("int")


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20) -> None:
    """Write ``docs`` in random order as ``shards`` folders under ``path``, which must not exist yet.

    ``bucket_bytes`` is the text of a bucket, which one task shuffles in memory. Rows with a null doc_id are dealt
    out by their text. Rows that repeat a doc_id share its shard, but not its bucket unless they are equal. Null
    and empty texts are ordinary records. An empty table gives no folder. All columns are kept; earlier ones named
    ``shard``, ``bucket`` or ``place`` are replaced.
    """
    docs = docs.drop("shard", "bucket", "place")
    buckets = -(-parts_for(docs, "text", bucket_bytes) // shards)
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    draw = F.xxhash64(F.lit(seed + 1), "doc_id", "text")
    number = shard_of(key, shards, seed) * buckets + F.pmod(draw, F.lit(buckets)).cast("int")
    scattered = docs.select(number.alias("number"), F.xxhash64(F.lit(seed + 2), draw).alias("draw"),
                            F.struct(*map(_quoted, docs.columns)).alias("record"))
    # Each bucket has a task of its own and starts in a fixed order, so that the seed alone decides, not how the input
    # was split; shuffle() is a Fisher-Yates shuffle.
    filled = scattered.repartitionById(shards * buckets, "number").groupBy("number").agg(
        F.shuffle(F.sort_array(F.collect_list(F.struct("draw", "record"))), F.lit(seed)).alias("records"))
    placed = filled.select(F.floor(F.col("number") / buckets).cast("int").alias("shard"), (F.col("number") % buckets).alias("bucket"),
                           F.posexplode("records").alias("place", "item")).select("shard", "bucket", "place", "item.record.*")
    with brief_shuffles(docs.sparkSession):
        placed.write.partitionBy("shard").option("compression", "zstd").parquet(path)


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The written records with ``shard`` and ``slot``, their place in it from 0 without gaps.

    ``schema`` is that of the table they were written from; without records the result is empty.
    """
    own = [field for field in schema if field.name not in ("shard", "bucket", "place")]
    places = [StructField(name, IntegerType()) for name in ("bucket", "place", "shard")]
    written = spark.read.schema(StructType(own + places)).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = written.groupBy("shard", "bucket").agg(F.count("*").alias("rows")).select(
        "shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    return written.join(begins, ["shard", "bucket"]).withColumn("slot", F.col("begin") + F.col("place")).drop("begin", "bucket", "place")


def shuffled_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document in a random order of 40 shards, and its shard if there were 41."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    path = f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}"
    remove_at_exit(spark, path)
    write_shards(docs, path, shards)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path, docs.schema).select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        shard_of(F.xxhash64("doc_id"), shards + 1).alias("grown_shard"))
