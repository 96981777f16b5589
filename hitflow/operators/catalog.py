"""The topic catalog: which topics exist, with how many partitions.

Topics are never shrunk. A topic that routed hits need but the catalog
lacks is created with the defaults of one partition, one replica and
create-time stamps. Explicit create-or-grow requests create a missing topic
from the first valid request and otherwise only raise the partition count.

Requests to send a hit change the catalog too, so how many partitions a topic
had at some moment depends on both request logs; :func:`replay_catalog` tells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.functions.names import CREATE_TIME, app_topic, is_legal_topic
from hitflow.operators.sequence import with_earlier_max

# Arrival-time range in which requests for a topic are compared with each other (one hour).
LOG_BUCKET_MICROS = 3_600_000_000

CATALOG_COLUMNS = ("topic", "partitions", "replicas", "ts_type", "created_at")


def _defaults(topics: DataFrame) -> DataFrame:
    return topics.select(
        "topic", F.lit(1).alias("partitions"), F.lit(1).cast("smallint").alias("replicas"),
        F.lit(CREATE_TIME).alias("ts_type"), *[c for c in topics.columns if c != "topic"])


def discover_topics(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """App topics that routable hits need but the catalog lacks, with their default settings."""
    needed = hits.groupBy(app_topic(F.col("app")).alias("topic")).agg(
        F.count(F.lit(1)).alias("hits"))
    missing = needed.join(catalog.select("topic"), "topic", "left_anti")
    return _defaults(missing).select("topic", "partitions", "replicas", "ts_type", "hits")


def register_app_topics(requests_with_status: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog after adding the app topic of every app seen in publishable requests.

    Requests count when their topic is present, their content type is JSON
    and their body is a valid hit. Existing topics keep all their values; a
    new topic is created at the earliest request naming it.
    """
    seen = requests_with_status.where(
        ~F.col("status").isin("missing_topic", "bad_content_type", "bad_body"))
    names = seen.select(app_topic(F.coalesce(F.col("app"), F.lit("null"))).alias("topic"),
                        "received_at").where(is_legal_topic(F.col("topic")))
    new = (names.groupBy("topic").agg(F.min("received_at").alias("created_at"))
           .join(catalog.select("topic"), "topic", "left_anti"))
    return catalog.select(*CATALOG_COLUMNS).unionByName(_defaults(new).select(*CATALOG_COLUMNS))


def valid_topic_requests(requests: DataFrame) -> DataFrame:
    """Create-or-grow requests with their topic name and a validity flag."""
    partitions = F.coalesce(F.col("partition_count"), F.lit(1))
    replicas = F.coalesce(F.col("replica_count"), F.lit(1).cast("smallint"))
    topic = app_topic(F.col("name"))
    return requests.select(
        "request_id", "requested_at", topic.alias("topic"), partitions.alias("partitions"),
        replicas.cast("smallint").alias("replicas"),
        (is_legal_topic(topic) & (partitions >= 1) & (replicas >= 1)).alias("valid"))


def apply_topic_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog after applying every valid request in arrival order.

    Since partitions only grow, the sequential result is an aggregate: a new
    topic takes replicas and creation time from its first valid request and
    the largest requested partition count; an existing topic takes the
    larger of its count and the largest request.
    """
    return grown_catalog(valid_topic_requests(requests).where("valid"), catalog)


def grown_catalog(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog after valid requests ``(requested_at, request_id, topic, partitions, replicas)``.

    Requests of the same time count in order of ``is_hit``, if they have that column, and id.
    """
    order = ["requested_at", *(["is_hit"] if "is_hit" in requests.columns else []), "request_id"]
    per_topic = requests.groupBy("topic").agg(
        F.max("partitions").alias("_req_partitions"),
        F.min(F.struct(*order, "replicas")).alias("_first"))
    merged = catalog.select(*CATALOG_COLUMNS).join(per_topic, "topic", "full_outer")
    existing = F.col("ts_type").isNotNull()
    return merged.select(
        "topic",
        F.when(existing, F.greatest("partitions", F.coalesce("_req_partitions", "partitions")))
        .otherwise(F.col("_req_partitions")).cast("int").alias("partitions"),
        F.when(existing, F.col("replicas")).otherwise(F.col("_first.replicas"))
        .cast("smallint").alias("replicas"),
        F.coalesce("ts_type", F.lit(CREATE_TIME)).alias("ts_type"),
        F.when(existing, F.col("created_at")).otherwise(F.col("_first.requested_at"))
        .alias("created_at"))


def rejected_topic_requests(requests: DataFrame) -> DataFrame:
    """Requests that change nothing, with the reason: an illegal name or a count below one."""
    reason = (F.when(~is_legal_topic(F.col("topic")), F.lit("bad_name"))
              .when(F.col("partitions") < 1, F.lit("bad_partitions")).otherwise(F.lit("bad_replicas")))
    return valid_topic_requests(requests).where(~F.col("valid")).drop("valid").withColumn("reason", reason)


def ensured_topics(requests_with_status: DataFrame) -> DataFrame:
    """Requests to send a hit, as requests for their app's topic: one partition, one replica.

    The endpoint asks for the app's topic before it sends, whatever topic the
    request names, and also if that name turns out to be illegal. ``hit`` holds
    the request's own columns.
    """
    asked = requests_with_status.where(F.col("status").isin("ok", "bad_topic"))
    return asked.select(
        F.col("received_at").alias("requested_at"), F.lit(True).alias("is_hit"), "request_id",
        app_topic(F.coalesce("app", F.lit("null"))).alias("topic"), F.lit(1).alias("partitions"),
        F.lit(1).cast("smallint").alias("replicas"),
        F.struct("status", F.col("topic").alias("sent_to"), "app", "uri", "ip", "timestamp").alias("hit"))


def catalog_log(topic_requests: DataFrame, ensured: DataFrame) -> DataFrame:
    """All valid requests that can change the catalog, of both endpoints.

    They apply by ``(requested_at, is_hit, request_id)``; ``hit`` is null for topic requests.
    """
    explicit = valid_topic_requests(topic_requests).where("valid").drop("valid").withColumn("is_hit", F.lit(False))
    return ensured.unionByName(explicit, allowMissingColumns=True)


def replay_catalog(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each request of the log finds and leaves: adds ``created`` and ``partitions_after``.

    A topic's partition count only grows, so it is the largest count asked for
    so far. Requests are compared within a topic and an hour, and hours hand on
    their largest count, so that a busy app's requests are spread over many tasks.
    """
    hour = F.floor(F.unix_micros("requested_at") / LOG_BUCKET_MICROS)
    seen = with_earlier_max(log, ["topic"], ["requested_at", "is_hit", "request_id"], hour, "partitions", "_earlier")
    known = catalog.select(F.col("topic").alias("_known_topic"), F.col("partitions").alias("_known"))
    return (seen.join(known, F.col("topic") == F.col("_known_topic"), "left")
            .withColumn("created", F.col("_known").isNull() & F.col("_earlier").isNull())
            .withColumn("partitions_after", F.greatest("_known", "_earlier", "partitions"))
            .drop("_known_topic", "_known", "_earlier"))
