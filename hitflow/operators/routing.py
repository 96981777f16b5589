"""The router: from the shared topic to one keyed topic per app.

Every record on the shared topic is either routed or set aside with the
first reason that applies, in the order the router meets them:

1. ``null_value`` - no value at all;
2. ``unknown_type`` - the type tag is missing or neither ``full`` nor ``part``;
3. ``bad_json`` - the value is not a valid hit object;
4. ``wrong_type`` - a ``part`` hit reached the router;
5. ``bad_timestamp`` - the payload time cannot be read;
6. ``negative_timestamp`` - the event time is before 1970;
7. ``bad_app`` - the app is null or its topic name is illegal.

A routed record goes to ``app_name-<app>`` as a part hit (the app dropped),
keyed by its URI, stamped with the event time and placed in the partition
the key hashes to among the destination topic's partitions.
"""

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.functions.eventtime import event_ms
from hitflow.functions.headers import FULL, PART, type_tag
from hitflow.functions.hitjson import encode_part, materialize, with_hit
from hitflow.functions.names import (APP_TOPIC_PATTERN, MAIN_TOPIC, app_topic, is_legal_topic,
                                     whole_match)
from hitflow.functions.partitioner import key_partition
from hitflow.operators.records import unique_records, with_decoded


def shared_records(records: DataFrame) -> DataFrame:
    """Records stored on the shared topic, named exactly."""
    return records.where(F.col("topic") == F.lit(MAIN_TOPIC))


def classify(records: DataFrame) -> DataFrame:
    """Decode shared-topic records and give each its quarantine reason (null when routable).

    Adds ``type_id``, ``app``, ``uri``, ``ip``, ``timestamp``, ``event_ms`` and
    ``reason``; the input's other columns pass through.
    """
    df = with_hit(records.withColumn("type_id", type_tag(F.col("headers"))), "value")
    df = (df.withColumn("app", F.col("_hit.app")).withColumn("uri", F.col("_hit.uri"))
          .withColumn("ip", F.col("_hit.ip")).withColumn("timestamp", F.col("_hit.timestamp")))
    df = materialize(df, event_ms=event_ms(F.col("timestamp")))
    tag = F.col("type_id")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(tag.isNull() | ~tag.isin(FULL, PART), F.lit("unknown_type"))
        .when(~F.col("_hit.valid"), F.lit("bad_json"))
        .when(tag == PART, F.lit("wrong_type"))
        .otherwise(hit_reason())
    )
    return df.withColumn("reason", reason).drop("_hit")


def hit_reason() -> Column:
    """Why a valid full hit with columns ``app`` and ``event_ms`` can't be routed; null if it can."""
    return (F.when(F.col("event_ms").isNull(), F.lit("bad_timestamp"))
            .when(F.col("event_ms") < 0, F.lit("negative_timestamp"))
            .when(F.col("app").isNull() | ~is_legal_topic(app_topic(F.col("app"))), F.lit("bad_app")))


def classified_shared(records: DataFrame) -> DataFrame:
    """Every distinct shared-topic record, decoded and classified.

    Copies of the log dump are dropped first: each record is decoded once, and
    by all tasks after the shuffle, however few row groups the table has.
    """
    return classify(unique_records(shared_records(records), "value", "headers", "record_ms").drop("topic"))


def hits(records: DataFrame, *columns: str) -> DataFrame:
    """Routable hits of the shared topic, one row per ``(partition, offset)``.

    Output columns: ``src_partition``, ``src_offset`` and the named columns
    among ``app``, ``uri``, ``ip``, ``timestamp``, ``event_ms``, ``record_ms``
    and ``value``.
    """
    routable = classified_shared(records).where(F.col("reason").isNull())
    return routable.select(F.col("partition").alias("src_partition"),
                           F.col("offset").alias("src_offset"), *columns)


def quarantine_records(records: DataFrame) -> DataFrame:
    """Shared-topic records that cannot be routed, each with its first reason."""
    return (classified_shared(records).where(F.col("reason").isNotNull())
            .select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                    "reason"))


def _full_objects(records: DataFrame) -> DataFrame:
    """Distinct shared-topic records tagged full whose value is a valid hit object."""
    src = unique_records(shared_records(records), "value", "headers").where(type_tag(F.col("headers")) == FULL)
    return with_hit(src, "value", "h").select("partition", "offset", "h").where("h.valid")


def route_by_app(records: DataFrame) -> DataFrame:
    """Destination topic of each full hit: the prefix plus its app, no name check."""
    return _full_objects(records).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        F.col("h.app").alias("app"), app_topic(F.col("h.app")).alias("topic"))


def project_part(records: DataFrame) -> DataFrame:
    """Full hits as part hits: the app dropped, the other fields copied unchanged."""
    return _full_objects(records).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        F.col("h.uri").alias("uri"), F.col("h.ip").alias("ip"),
        F.col("h.timestamp").alias("timestamp"))


def rekey_by_uri(records: DataFrame) -> DataFrame:
    """Full hits keyed by their URI, whatever key they arrived with."""
    return _full_objects(records).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        F.col("h.uri").alias("key"), F.col("h.uri").alias("uri"))


def catalog_partitions(catalog: DataFrame) -> DataFrame:
    """Partition count of every catalogued topic."""
    return catalog.select(F.col("topic").alias("_dest"), F.col("partitions").alias("_n"))


def route(classified: DataFrame, catalog: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Routed or rejected output row of every classified shared-topic record.

    Routed rows carry the destination topic, partition, key, part value, tag
    and event time; rejected rows carry only their reason. Columns named in
    ``carry`` pass through unchanged (lineage for the stores).
    """
    dest = F.when(F.col("reason").isNull(), app_topic(F.col("app")))
    df = classified.withColumn("_dest_topic", dest)
    df = df.join(catalog_partitions(catalog), F.col("_dest_topic") == F.col("_dest"), "left")
    routed = F.col("reason").isNull()
    n = F.coalesce(F.col("_n"), F.lit(1))
    partition = F.coalesce(key_partition(F.col("uri"), n), F.lit(0))
    return df.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "reason",
        F.col("_dest_topic").alias("topic"),
        F.when(routed, partition).alias("partition"),
        F.when(routed, F.col("uri")).alias("key"),
        F.when(routed, encode_part()).alias("value"),
        F.when(routed, F.lit(PART)).alias("type_id"),
        F.when(routed, F.col("event_ms")).alias("record_ms"),
        *carry)


def assign_event_time(records: DataFrame) -> DataFrame:
    """Event time in epoch milliseconds of every decodable record's payload time."""
    recs = with_decoded(unique_records(records, "value", "headers")).where("decoded")
    return recs.select("topic", "partition", "offset", "timestamp",
                       event_ms(F.col("timestamp")).alias("event_ms"))


def partition_by_key(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Partition every keyed app-topic record belongs to under its topic's partition count."""
    recs = records.where(whole_match(F.col("topic"), APP_TOPIC_PATTERN) & F.col("key").isNotNull())
    recs = unique_records(recs, "key")
    df = recs.join(catalog_partitions(catalog), F.col("topic") == F.col("_dest"), "left")
    return df.select(
        "topic", F.col("partition").alias("src_partition"), "offset", "key",
        key_partition(F.col("key"), F.coalesce(F.col("_n"), F.lit(1))).alias("partition"))
