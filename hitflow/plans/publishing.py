"""Publishing jobs: request bodies to topic records, and audits of what clients send."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitflow.functions.headers import FULL, tag_headers
from hitflow.functions.hitjson import encode_full
from hitflow.functions.names import APP_TOPIC_PATTERN, MAIN_TOPIC, whole_match
from hitflow.operators import catalog as catalog_ops
from hitflow.operators import publish as ops
from hitflow.operators import records as record_ops
from hitflow.operators import routing
from hitflow.plans.routing import ROUTED_STORE, rejected_rows, routed_rows, routing_result
from hitflow.plans.workspace import run_dir
from hitflow.sources import tables, topic_store

PUBLISHED_STORE = topic_store.with_columns(T.StructField("request_id", T.LongType()))

REJECTED_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("topic", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def ingest_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ingest_hits(tables.hit_requests(spark, tables_dir))


def encode_records(spark: SparkSession, tables_dir: str, type_id: str = FULL) -> DataFrame:
    return ops.encode_records(tables.hit_requests(spark, tables_dir), type_id)


def body_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.body_field_audit(tables.hit_requests(spark, tables_dir))


def retried_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.retried_requests(tables.hit_requests(spark, tables_dir))


def publish_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.publish_status_summary(tables.hit_requests(spark, tables_dir))


def _published_rows(accepted: DataFrame) -> DataFrame:
    """Accepted requests as stored full records: unkeyed, partition 0, arrival time."""
    return accepted.select(
        F.lit(0).alias("partition"), F.lit(None).cast("string").alias("key"),
        encode_full().alias("value"), tag_headers(F.lit(FULL)).alias("headers"),
        F.unix_millis("received_at").alias("record_ms"), "request_id", "topic")


def publish_hits(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Append every valid hit to the topic its request names, and return the stored records."""
    out = out_dir or f"{run_dir(spark, 'publish')}/topics"
    published = ops.publish_hits(tables.hit_requests(spark, tables_dir))
    topic_store.write(published.select(
        "partition", "key", "value", tag_headers(F.col("type_id")).alias("headers"), "record_ms",
        "request_id", "topic"), out)
    stored = topic_store.read(spark, out, PUBLISHED_STORE)
    return stored.select("request_id", "topic", "partition", "key", "value",
                         F.lit(FULL).alias("type_id"), "record_ms")


def publish_http_hits(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Validate every request, append accepted hits to their topics and keep the rejects.

    Writes the topic store (split by topic), the rejected requests with their
    status, and one delivery receipt per accepted send.
    """
    out = out_dir or run_dir(spark, "publish-http")
    staged_path = f"{out}/requests"
    ops.with_status(tables.hit_requests(spark, tables_dir)).write.mode("overwrite").parquet(
        staged_path)
    staged = spark.read.parquet(staged_path)
    topic_store.write(_published_rows(staged.where(F.col("status") == "ok")), f"{out}/topics")
    (staged.where(F.col("status") != "ok").select(*REJECTED_REQUESTS.fieldNames())
     .write.mode("overwrite").parquet(f"{out}/rejected"))
    stored = topic_store.read(spark, f"{out}/topics", PUBLISHED_STORE)
    (stored.select("request_id", "topic", "partition",
                   F.octet_length("value").alias("value_bytes"), "record_ms")
     .write.mode("overwrite").parquet(f"{out}/receipts"))
    rejected = spark.read.schema(REJECTED_REQUESTS).parquet(f"{out}/rejected")
    accepted = stored.select("request_id", F.lit("ok").alias("status"), "topic", "partition",
                             "key", "value", F.lit(FULL).alias("type_id"))
    refused = rejected.select("request_id", "status", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("topic", "string"), ("partition", "int"), ("key", "string"), ("value", "string"),
        ("type_id", "string")]])
    return accepted.unionByName(refused)


def hits_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Publish raw requests, route the shared topic, report the app topics.

    Published, routed, quarantined and reported data go to separate stores.
    Every accepted request ensures its app's topic in the stored catalog.
    Every request that reaches an app topic - routed from the shared topic,
    or published straight to an app topic - gets its report line.
    """
    out = out_dir or run_dir(spark, "end-to-end")
    catalog = tables.known_topics(spark, tables_dir)
    publish_http_hits(spark, tables_dir, f"{out}/publish")
    published = topic_store.read(spark, f"{out}/publish/topics", PUBLISHED_STORE)

    shared = (published.where(F.col("topic") == MAIN_TOPIC)
              .select(F.lit(0).alias("partition"), F.col("request_id").alias("offset"),
                      "value", "headers", "record_ms", "request_id"))
    # A store keeps a busy topic in few large files, so its records are dealt out before they are decoded.
    result = routing_result(routing.classify(record_ops.dealt_by(shared, "request_id")), catalog)
    result.write.mode("overwrite").parquet(f"{out}/routing")
    staged = spark.read.parquet(f"{out}/routing")
    topic_store.write(routed_rows(staged), f"{out}/routed")
    rejected_rows(staged).write.mode("overwrite").parquet(f"{out}/quarantine")
    routed = topic_store.read(spark, f"{out}/routed", ROUTED_STORE)
    requests = spark.read.parquet(f"{out}/publish/requests")
    catalog_ops.register_app_topics(requests, catalog).write.mode("overwrite").parquet(f"{out}/catalog")
    (spark.read.parquet(f"{out}/catalog").join(catalog.select("topic"), "topic", "left_anti")
     .write.mode("overwrite").parquet(f"{out}/new_topics"))

    arrived = routed.select(F.col("src_offset").alias("request_id"), "topic", "partition",
                            F.col("src_offset").alias("offset"), "key", "value", "headers",
                            "record_ms")
    direct = (published.where(whole_match(F.col("topic"), APP_TOPIC_PATTERN))
              .select("request_id", "topic", "partition", F.col("request_id").alias("offset"),
                      "key", "value", "headers", "record_ms"))
    on_app_topics = record_ops.dealt_by(arrived.unionByName(direct), "request_id")
    decoded = record_ops.with_decoded(on_app_topics).where("decoded")
    report = record_ops.report_lines(decoded, "request_id").select(
        "request_id", "topic", "key", "payload", "time_text")
    topic_store.write(report, f"{out}/reported", "overwrite")
    schema = T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("key", T.StringType()),
        T.StructField("payload", T.StringType()), T.StructField("time_text", T.StringType()),
        T.StructField("topic", T.StringType())])
    return topic_store.read(spark, f"{out}/reported", schema).select(
        "request_id", "topic", "key", "payload", "time_text")


# Reference SQL (DuckDB) stating the job's result; tests compare the job with it.

RETRIED_REQUESTS_SQL = """
WITH r AS (SELECT request_id, received_at, topic, content_type, body,
                  lag(received_at) OVER w AS prev_at
           FROM hit_requests WHERE body IS NOT NULL
           WINDOW w AS (PARTITION BY topic, content_type, body ORDER BY received_at, request_id)),
     s AS (SELECT *, CASE WHEN prev_at IS NULL
                            OR epoch_us(received_at) - epoch_us(prev_at) > 60000000
                          THEN 1 ELSE 0 END AS is_start FROM r),
     c AS (SELECT *, sum(is_start) OVER (PARTITION BY topic, content_type, body
                                        ORDER BY received_at, request_id) AS chain FROM s),
     f AS (SELECT *, first_value(request_id) OVER (PARTITION BY topic, content_type, body, chain
                                                   ORDER BY received_at, request_id) AS original_id
           FROM c)
SELECT request_id, original_id, (epoch_us(received_at) - epoch_us(prev_at)) // 1000 AS gap_ms
FROM f WHERE is_start = 0
"""
