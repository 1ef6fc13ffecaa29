"""Turn raw documents into token ids for training: good texts, no near copies, no repeats, no benchmark passages.

Every stage is a function of the session, the documents that the stage before it kept, and the folder of all tables.
An empty table stays empty in every stage, texts are processed whole, and further columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.pieces import encode_texts
from tidemark.llm.quality import keep_good
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.simhash import keep_one_of_each_group
from tidemark.llm.storage import write_through
from tidemark.llm.tiling import drop_contaminated


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones among them, rejects.

    Null and blank texts are scored like a text without words. Repeated rows share their fate."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Null and blank texts are copies of each other. Rows with a null doc_id stay."""
    return keep_one_of_each_group(docs, shingle_words=4, radius=4)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has too; drop documents that have nothing else.

    Null texts and rows with a null doc_id stay as they are. Rows that repeat a doc_id don't count as earlier."""
    cut = remove_repeats(docs, window=50).where("n_removed = 0 OR n_removed < n_words").drop("n_words", "n_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, whole or reordered. Null texts and null ids stay."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's ``token_ids``; ``text`` becomes what they decode to. A null text has none and becomes empty."""
    return encode_texts(docs).withColumn("text", F.col("decoded")).drop("decoded")


STAGES = [
    ("quality classifier", good_texts),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over all documents; what a stage keeps is written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, tables_dir), "stage")
    return docs


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that the pipeline leaves for each language and source, to weigh them in a training mix."""
    return run(spark, tables_dir).groupBy("lang", "source").agg(
        F.count("*").alias("documents"), F.sum(F.size("token_ids")).alias("tokens"))
