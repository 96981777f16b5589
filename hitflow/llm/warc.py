"""A content-addressed archive of WARC records.

Crawls fetch the same page body many times. The archive keeps every body once,
under its SHA-256 digest, and every record's exact header block apart from it.
Joining the two on the digest gives the original records back, byte by byte.

Of records with equal bodies the one with the largest id is the ``response``;
the others are ``revisit`` records that refer to it. Bodies shorter than
``min_revisit_bytes`` are not worth a reference: such records are all
responses.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.plans.workspace import run_dir

_RECORD = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest, as WARC headers carry it: 32 letters, no padding."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archive(pages: DataFrame, path: str, fetched_at: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = 0) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` under ``path``.

    ``payloads`` holds each distinct body once; ``headers`` holds the WARC and
    HTTP headers of every record as they stand in a WARC file. A null ``html``
    is an empty body and a null ``url`` an empty target; rows that repeat a
    page id are records of their own. ``fetched_at`` is the capture time.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), body.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    bodies = records.groupBy("digest").agg(
        F.max_by("payload", "page_id").alias("payload"), F.max("page_id").alias("response_id"))
    bodies.withColumns({"payload_bytes": F.length("payload").cast("long"), "payload_digest": base32_sha1(F.col("payload"))}) \
        .write.parquet(f"{path}/payloads")

    first = pages.sparkSession.read.parquet(f"{path}/payloads").drop("payload")
    known = records.select("page_id", "url", "digest").join(first, "digest")
    repeat = (F.col("page_id") != F.col("response_id")) & (F.col("payload_bytes") >= min_revisit_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit(_END))
    own_bytes = F.length("http") + F.when(repeat, 0).otherwise(F.col("payload_bytes"))
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.when(repeat, "revisit").otherwise("response")),
             F.concat(F.lit(f"WARC-Record-ID: <{_RECORD}"), F.col("page_id"), F.lit(">")),
             F.lit(f"WARC-Date: {fetched_at}"),
             F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", "")),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
             F.when(repeat, F.concat(F.lit(f"WARC-Refers-To: <{_RECORD}"), F.col("response_id"), F.lit(">"))),
             F.when(repeat, F.lit(f"WARC-Profile: {_PROFILE}")),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), own_bytes)]
    known.withColumn("http", http).select(
        "page_id", "digest", F.concat(F.concat_ws("\r\n", *lines), F.lit(_END)).alias("warc_header"),
        F.col("http").alias("http_header")).write.parquet(f"{path}/headers")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored bodies by digest, with size and SHA-1 taken from the bytes read.

    A body that no longer has its digest fails the job.
    """
    stored = spark.read.parquet(f"{path}/payloads").select("digest", "payload")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    return stored.select("digest", sound.alias("payload")).select(
        "digest", "payload", F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))


def _field(name: str, pattern: str) -> Column:
    value = F.regexp_extract("warc_header", rf"\n{name}: {pattern}\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive, its headers joined with its full body.

    Returns ``page_id, warc_header, http_header, payload, payload_bytes,
    payload_digest, record_type, refers_to``; the last two are read from the
    stored header, and ``refers_to`` is null for responses.
    """
    return spark.read.parquet(f"{path}/headers").join(read_payloads(spark, path), "digest").select(
        "page_id", "warc_header", "http_header", "payload", "payload_bytes", "payload_digest",
        _field("WARC-Type", "(\\w+)").alias("record_type"),
        _field("WARC-Refers-To", f"<{_RECORD}(-?\\d+)>").cast("long").alias("refers_to"))


def record_bytes(records: DataFrame) -> DataFrame:
    """``page_id, record``: each record as it stands in a WARC file; revisits carry no body."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    text = F.encode(F.concat("warc_header", "http_header"), "UTF-8")
    return records.select("page_id", F.concat(text, body, F.lit(_END.encode())).alias("record"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report each record as read back from the archive."""
    path = run_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
