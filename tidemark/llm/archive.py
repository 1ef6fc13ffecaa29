"""Web archive that stores equal payloads once.

Records have the WARC format. Their headers are one table, exact to the byte. Payloads are another, addressed by
their SHA-256, which every reader checks. A join gives back the whole records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.storage import shared_folder

_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as WARC headers write it: 32 characters A-Z and 2-7."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), _HEX32, _BASE32)


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def write_archive(pages: DataFrame, path: str, written_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``, which must not exist yet.

    Of records with equal payloads that with the largest page_id is the response and the others revisit it. A null
    html is an empty payload. Rows with a null page_id are responses without an id, and nobody revisits them. Rows
    that repeat the largest page_id of a payload are responses too. Line breaks in a url are percent-encoded; a
    null url has no header field. Further columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    brief = records.select("page_id", "url", "address", base32_sha1(F.col("payload")).alias("digest"),
                           F.octet_length("payload").alias("size"))
    elected = brief.groupBy("address").agg(F.max("page_id").alias("response_id"))
    again = F.col("page_id") < F.col("response_id")
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record_id = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(written_at)),
        line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(again, record_id(F.col("response_id")))),
        line("WARC-Profile", F.when(again, _SAME_PAYLOAD)),
        line("Content-Length", F.when(again, F.lit(0)).otherwise(F.col("size")).cast("string")), F.lit("\r\n"))
    brief.join(elected, "address").select(header.alias("header"), "address").write.parquet(f"{path}/headers")
    # Equal payloads meet in the task that reads them first, so a payload that half the pages share moves rarely.
    records.groupBy("address").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records: ``page_id``, ``record_type``, ``refers_to``, ``url``, ``header``, ``payload``, its size and its digest.

    A revisit has the payload of the response that it refers to; header plus payload is the original record.
    Reading fails if a payload doesn't match its address or a header's digest.
    """
    sound = F.sha2("payload", 256) == F.col("address")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.when(sound, F.col("address")).otherwise(F.raise_error(F.lit("a payload doesn't match its address"))).alias("address"),
        "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    page = lambda name: F.regexp_extract(_field(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    records = spark.read.parquet(f"{path}/headers").join(payloads, "address")
    agrees = _field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), "payload_digest")
    return records.select(
        page("WARC-Record-ID").alias("page_id"), _field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Target-URI").alias("url"), "header", "payload", "payload_bytes",
        F.when(agrees, F.col("payload_digest")).otherwise(F.raise_error(F.lit("a payload doesn't match its header"))).alias("payload_digest"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an archive of all pages says about each, read back from it."""
    path = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
