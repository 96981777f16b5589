"""The publishing endpoint: raw hit request bodies to full records on a topic.

A request is checked in order and gets the first failing status:

1. ``missing_topic`` - no ``topic`` parameter;
2. ``bad_content_type`` - the media type (before any ``;``, trimmed, case
   ignored) is neither ``application/json`` nor a ``+json`` type;
3. ``bad_body`` - the body is not a valid hit object;
4. ``bad_app`` - the app's topic name (a null app spelled ``null``) is illegal;
5. ``bad_topic`` - the requested topic name is illegal.

Accepted requests get status ``ok`` and are appended, unkeyed, to partition
0 of the topic the request names, as a ``full`` record.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.headers import FULL, PART, tag_headers
from hitflow.functions.hitjson import encode_full, encode_part, materialize, strip_bom, with_hit
from hitflow.functions.names import app_topic, is_legal_topic
from hitflow.functions.eventtime import utc_day
from hitflow.operators.sequence import gap_sessions

# A retry arrives at most this long after the request before it.
RETRY_WINDOW_MICROS = 60_000_000
# Arrival-time range per bucket when chaining alike requests (one hour).
RETRY_BUCKET_MICROS = 3_600_000_000


def _json_media_type(content_type) -> "F.Column":
    media = F.lower(F.trim(F.substring_index(content_type, ";", 1)))
    return F.coalesce((media == "application/json") | media.endswith("+json"), F.lit(False))


def with_status(requests: DataFrame) -> DataFrame:
    """Decode each request body and give the request its publish status.

    Adds ``valid`` (the body is a valid hit), ``app``, ``uri``, ``ip``,
    ``timestamp`` and ``status``.
    """
    df = with_hit(requests, "body")
    df = (df.withColumn("valid", F.col("_hit.valid")).withColumn("app", F.col("_hit.app"))
          .withColumn("uri", F.col("_hit.uri")).withColumn("ip", F.col("_hit.ip"))
          .withColumn("timestamp", F.col("_hit.timestamp")).drop("_hit"))
    status = (
        F.when(F.col("topic").isNull(), F.lit("missing_topic"))
        .when(~_json_media_type(F.col("content_type")), F.lit("bad_content_type"))
        .when(~F.col("valid"), F.lit("bad_body"))
        .when(~is_legal_topic(app_topic(F.coalesce(F.col("app"), F.lit("null")))), F.lit("bad_app"))
        .when(~is_legal_topic(F.col("topic")), F.lit("bad_topic"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("status", status)


def publish_http_hits(requests: DataFrame) -> DataFrame:
    """Publish outcome of every request: the full record for accepted ones, else only the status."""
    df = with_status(requests)
    ok = F.col("status") == "ok"
    return df.select(
        "request_id", "status",
        F.when(ok, F.col("topic")).alias("topic"),
        F.when(ok, F.lit(0)).alias("partition"),
        F.lit(None).cast("string").alias("key"),
        F.when(ok, encode_full()).alias("value"),
        F.when(ok, F.lit(FULL)).alias("type_id"))


def ingest_hits(requests: DataFrame) -> DataFrame:
    """Typed hit of every request body, whatever its content type or topic."""
    return with_hit(requests.select("request_id", "body"), "body", "h").select(
        "request_id", F.col("h.valid").alias("valid"), F.col("h.app").alias("app"),
        F.col("h.uri").alias("uri"), F.col("h.ip").alias("ip"),
        F.col("h.timestamp").alias("timestamp"))


def publish_hits(requests: DataFrame) -> DataFrame:
    """Full records of valid hits sent to a legal topic, stamped with their arrival time."""
    df = with_hit(requests.select("request_id", "topic", "received_at", "body"), "body", "h").where(
        F.col("h.valid") & is_legal_topic(F.col("topic")))
    return df.select(
        "request_id", "topic", F.lit(0).alias("partition"),
        F.lit(None).cast("string").alias("key"),
        encode_full("h.app", "h.uri", "h.ip", "h.timestamp").alias("value"),
        F.lit(FULL).alias("type_id"),
        F.unix_millis(F.col("received_at")).alias("record_ms"))


def encode_records(requests: DataFrame, type_id: str = FULL) -> DataFrame:
    """Wire value and tag header of every valid hit, as a ``full`` or ``part`` record."""
    if type_id not in (FULL, PART):
        raise ValueError(f"type_id must be {FULL!r} or {PART!r}, not {type_id!r}")
    df = with_hit(requests.select("request_id", "body"), "body", "h").where("h.valid")
    value = (encode_full("h.app", "h.uri", "h.ip", "h.timestamp") if type_id == FULL
             else encode_part("h.uri", "h.ip", "h.timestamp"))
    return df.select("request_id", F.lit(type_id).alias("type_id"), value.alias("value"),
                     tag_headers(F.lit(type_id)).alias("headers"))


def body_field_audit(requests: DataFrame) -> DataFrame:
    """How often each top-level field name appears in bodies, with null and non-text counts.

    Only bodies that start with a JSON object count. A name repeated in one
    body counts once, judged by its last value: the repeated entries are
    dropped inside the row, so no shuffle is spent on them.
    """
    fields = F.from_json(strip_bom(F.col("body")), "MAP<STRING, VARIANT>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = materialize(requests.select("body"), _entries=F.map_entries(fields))
    entries = F.col("_entries")
    last_only = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries) - i - 1), lambda later: later["key"] == e["key"]))
    df = parsed.select(F.explode(last_only).alias("e"))
    kind = F.schema_of_variant(F.col("e.value"))
    is_null = F.col("e.value").isNull() | (kind == "VOID")
    return (df.groupBy(F.col("e.key").alias("field")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_null, 1)).alias("null_values"),
        F.count(F.when(~is_null & (kind != "STRING"), 1)).alias("non_text")))


def publish_status_summary(requests: DataFrame) -> DataFrame:
    """Requests per UTC day and publish status, with the status's share of the day."""
    df = with_status(requests).select(utc_day(F.col("received_at")).alias("day"), "status")
    counts = df.groupBy("day", "status").agg(F.count(F.lit(1)).alias("requests"))
    per_day = Window.partitionBy("day")
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(per_day))


def retried_requests(requests: DataFrame, window_micros: int = RETRY_WINDOW_MICROS) -> DataFrame:
    """Requests that repeat an alike request (same topic, content type and body) within a minute.

    Alike requests, ordered by arrival then id, form chains broken by gaps
    longer than the window; every request after the first of its chain is
    a retry of the chain's first request. Bodies are compared by their
    SHA-256, so the shuffles carry no whole bodies.
    """
    keys = ["topic", "content_type", "_body"]
    df = requests.where(F.col("body").isNotNull()).select(
        "request_id", "topic", "content_type", F.sha2("body", 256).alias("_body"),
        F.unix_micros("received_at").alias("_at"))
    chained = gap_sessions(df, keys, "_at", "request_id", window_micros, RETRY_BUCKET_MICROS)
    gap = F.col("_at") - F.col("_prev.o")
    return chained.where(~F.col("_is_start")).select(
        "request_id", F.col("_session.t").alias("original_id"),
        ((gap - F.pmod(gap, F.lit(1000))) / 1000).cast("bigint").alias("gap_ms"))
