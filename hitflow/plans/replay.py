"""Replay the request logs of both endpoints as the live service would have handled them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.functions.eventtime import event_ms
from hitflow.functions.headers import FULL, PART, tag_headers
from hitflow.functions.hitjson import encode_full, encode_part, materialize
from hitflow.functions.names import MAIN_TOPIC
from hitflow.functions.partitioner import key_partition
from hitflow.operators import catalog as catalog_ops
from hitflow.operators.routing import hit_reason
from hitflow.plans.publishing import publish_http_hits
from hitflow.plans.routing import QUARANTINE, ROUTED_STORE
from hitflow.plans.workspace import run_dir
from hitflow.sources import tables, topic_store


def replayed_hits(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every request to send a hit with its app topic, and its place there if it is routed.

    ``reason`` says why a hit sent to the shared topic can't be routed.
    ``partition`` follows the partition count at the moment of the request; it
    is null for hits without a URI and for those that are not routed.
    """
    hits = catalog_ops.replay_catalog(log, catalog).where("is_hit").select(
        "request_id", F.col("requested_at").alias("received_at"), F.col("topic").alias("app_topic"), "created",
        F.col("partitions_after").alias("partitions"), "hit.*")
    hits = materialize(hits, event_ms=event_ms(F.col("timestamp")))
    shared = (F.col("status") == "ok") & (F.col("sent_to") == MAIN_TOPIC)
    hits = hits.withColumn("reason", F.when(shared, hit_reason())).withColumn(
        "routed", shared & F.col("reason").isNull())
    return hits.withColumn("partition", F.when(F.col("routed"), key_partition(F.col("uri"), F.col("partitions"))))


def replay_request_logs(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Run both endpoints' request logs in arrival order, starting from the stored catalog.

    Every request to send a hit first ensures its app's topic; topic requests
    create topics or add partitions. A routed hit's partition follows from the
    partition count of that moment, so a backfill done this way puts keys where
    the live service put them. Writes the published and the routed records, the
    hits that can't be routed, the rejected requests of both logs with their
    reason, and the catalog after the last request.
    """
    out = out_dir or run_dir(spark, "replay")
    catalog, topic_requests = tables.known_topics(spark, tables_dir), tables.topic_requests(spark, tables_dir)
    publish_http_hits(spark, tables_dir, f"{out}/publish")
    catalog_ops.rejected_topic_requests(topic_requests).write.mode("overwrite").parquet(f"{out}/rejected_topics")

    ensured = catalog_ops.ensured_topics(spark.read.parquet(f"{out}/publish/requests"))
    log = catalog_ops.catalog_log(topic_requests, ensured)
    catalog_ops.grown_catalog(log, catalog).write.mode("overwrite").parquet(f"{out}/catalog")
    replayed_hits(log, catalog).write.mode("overwrite").parquet(f"{out}/hits")

    hits = spark.read.parquet(f"{out}/hits").withColumns({
        "src_partition": F.lit(0), "src_offset": F.col("request_id"), "src_record_ms": F.unix_millis("received_at")})
    routed = hits.where("routed").select(
        "*", F.col("uri").alias("key"), encode_part().alias("value"), F.col("event_ms").alias("record_ms"),
        tag_headers(F.lit(PART)).alias("headers"), F.col("app_topic").alias("topic"))
    routed = routed.withColumn("partition", F.coalesce("partition", F.lit(0)))
    topic_store.write(routed.select(*ROUTED_STORE.fieldNames()), f"{out}/routed", "overwrite")
    unroutable = hits.where(F.col("reason").isNotNull()).select(
        "*", encode_full().alias("value"), tag_headers(F.lit(FULL)).alias("headers"))
    unroutable.select(*QUARANTINE.fieldNames()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return hits.select("request_id", "app_topic", "created", "partitions", "partition")
