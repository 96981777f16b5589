"""Record-level operators over stored topic records.

Stored records are keyed by ``(topic, partition, offset)``. The log dump may
hold the same record more than once (identical copies), so every operator
that counts or lists records first keeps one row per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.functions.eventtime import format_time_text, time_class
from hitflow.functions.headers import FULL, PART, tag_header_count, type_tag
from hitflow.functions.hitjson import with_hit
from hitflow.functions.names import (APP_TOPIC_PATTERN, CREATE_TIME, app_topic, time_type_name,
                                     whole_match)
from hitflow.functions.payload import payload_text
from hitflow.sources.tables import RECORD_KEY

RECORD_COLUMNS = ("topic", "partition", "offset", "key", "value", "headers", "record_ms")
# Tasks that share the rows of one input split when rows are compared with each other.
TASKS_PER_SPLIT = 4


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of a stored table dealt out by ``keys``, over a number of tasks that grows with the table.

    Aggregating by these keys afterwards needs no further shuffle. Few rows of
    a stored table share a key, so an aggregation before the shuffle would
    only fill each task's memory with its whole input split.
    """
    return df.repartition(TASKS_PER_SPLIT * max(df.rdd.getNumPartitions(), 1), *keys)


def unique_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(topic, partition, offset)``, keeping only the named columns.

    Projecting before deduplicating keeps the shuffle as narrow as the job
    allows. Copies of a record are identical in every column, so a plain
    ``distinct`` over the kept columns is the same as keeping one row per key.
    """
    keep = list(RECORD_KEY) + [c for c in columns if c not in RECORD_KEY]
    return dealt_by(records.select(*keep), *RECORD_KEY).distinct()


def with_decoded(records: DataFrame) -> DataFrame:
    """Add ``type_id``, ``decoded`` and the typed hit fields chosen by the tag.

    A record decodes when its tag is ``full`` or ``part`` and its value is a
    valid hit object; ``app`` is only taken from ``full`` records.
    """
    tagged = with_hit(records.withColumn("type_id", type_tag(F.col("headers"))), "value")
    decoded = F.col("type_id").isin(FULL, PART) & F.col("_hit.valid")
    decoded = F.coalesce(decoded, F.lit(False))
    return (tagged.withColumn("decoded", decoded)
            .withColumn("app", F.when(decoded & (F.col("type_id") == FULL), F.col("_hit.app")))
            .withColumn("uri", F.when(decoded, F.col("_hit.uri")))
            .withColumn("ip", F.when(decoded, F.col("_hit.ip")))
            .withColumn("timestamp", F.when(decoded, F.col("_hit.timestamp")))
            .drop("_hit"))


def decode_records(records: DataFrame) -> DataFrame:
    """Typed hit columns of every record, chosen by its type tag."""
    recs = unique_records(records, "value", "headers")
    return with_decoded(recs).select(
        "topic", "partition", "offset", "type_id", "decoded", "app", "uri", "ip", "timestamp")


def scan_topic(records: DataFrame, name: str = "common") -> DataFrame:
    """Records of one topic, named exactly (case and white space matter)."""
    return unique_records(records.where(F.col("topic") == F.lit(name)), *RECORD_COLUMNS)


def scan_topic_pattern(records: DataFrame, pattern: str = APP_TOPIC_PATTERN) -> DataFrame:
    """Records of every topic whose whole name matches ``pattern``."""
    return unique_records(records.where(whole_match(F.col("topic"), pattern)), *RECORD_COLUMNS)


def explode_headers(records: DataFrame) -> DataFrame:
    """One row per wire header, in stored order; a record without headers gives one null row."""
    recs = unique_records(records, "headers")
    return recs.select(
        "topic", "partition", "offset",
        F.posexplode_outer("headers").alias("pos", "header"),
    ).select("topic", "partition", "offset", F.col("pos").cast("int").alias("pos"),
             F.col("header.key").alias("header_key"), F.col("header.value").alias("header_value"))


def type_tag_audit(records: DataFrame) -> DataFrame:
    """Record counts per topic, type tag and number of type tag headers."""
    recs = unique_records(records, "headers")
    return (recs.select("topic", type_tag(F.col("headers")).alias("type_id"),
                        tag_header_count(F.col("headers")).cast("int").alias("tag_headers"))
            .groupBy("topic", "type_id", "tag_headers").agg(F.count(F.lit(1)).alias("records")))


def _utf8_length(c: Column) -> Column:
    return F.coalesce(F.octet_length(c), F.lit(-1)).cast("int")


def delivery_receipts(records: DataFrame) -> DataFrame:
    """Where each record was stored, its serialized sizes and its time."""
    return records.select(
        "topic", "partition", "offset",
        _utf8_length(F.col("key")).alias("key_bytes"),
        _utf8_length(F.col("value")).alias("value_bytes"),
        "record_ms",
        time_type_name(F.col("timestamp_type")).alias("time_type")).distinct()


def dedup_dump_records(records: DataFrame) -> DataFrame:
    """Every stored record once, with the number of copies the dump held."""
    others = ["key", "value", "headers", "record_ms", "timestamp_type"]
    return (records.groupBy(*RECORD_KEY)
            .agg(*[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
            .select(*RECORD_KEY, *others, "copies"))


def format_event_time(records: DataFrame) -> DataFrame:
    """Each record's stored time as report text at UTC+03:00."""
    recs = unique_records(records, "record_ms")
    return recs.select("topic", "partition", "offset", "record_ms",
                       format_time_text(F.col("record_ms")).alias("time_text"))


def apply_timestamp_policy(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog's time type and flag records stored with another one."""
    recs = unique_records(records, "record_ms", "timestamp_type")
    policy = catalog.select("topic", F.col("ts_type").alias("_policy"))
    return (recs.join(policy, "topic", "left")
            .select("topic", "partition", "offset", "record_ms",
                    F.coalesce("_policy", F.lit(CREATE_TIME)).alias("ts_type"),
                    time_type_name(F.col("timestamp_type")).alias("stored_type"))
            .withColumn("consistent", F.col("ts_type") == F.col("stored_type")))


def record_report(records: DataFrame) -> DataFrame:
    """Report line of every record that decodes: payload text, key and time text."""
    recs = unique_records(records, "key", "value", "headers", "record_ms")
    return report_lines(with_decoded(recs).where("decoded"))


def report_lines(decoded: DataFrame, *carry: str) -> DataFrame:
    """Report columns of decoded records, plus any ``carry`` columns."""
    return decoded.select(
        *carry, "topic", "partition", "offset",
        payload_text(F.col("type_id"), F.col("app"), F.col("uri"), F.col("ip"),
                     F.col("timestamp")).alias("payload"),
        "key",
        format_time_text(F.col("record_ms")).alias("time_text"))


def report_app_topics(records: DataFrame) -> DataFrame:
    """Report lines of every decodable record on the app topics."""
    return record_report(records.where(whole_match(F.col("topic"), APP_TOPIC_PATTERN)))


def bypassed_router_records(records: DataFrame) -> DataFrame:
    """Full hits stored straight on app topics, and whether their app names the topic."""
    recs = records.where(whole_match(F.col("topic"), APP_TOPIC_PATTERN))
    recs = unique_records(recs, "value", "headers").where(type_tag(F.col("headers")) == FULL)
    return (with_hit(recs, "value", "h")
            .select("topic", "partition", "offset", F.col("h.app").alias("app"),
                    F.col("h.uri").alias("uri"), F.col("h.timestamp").alias("timestamp"))
            .withColumn("app_matches",
                        F.coalesce(app_topic(F.col("app")) == F.col("topic"), F.lit(False))))


def timestamp_quality_report(records: DataFrame) -> DataFrame:
    """Counts of payload time texts per topic by quality class."""
    recs = unique_records(records, "value", "headers")
    return (with_decoded(recs).where("decoded")
            .select("topic", time_class(F.col("timestamp")).alias("class"))
            .groupBy("topic", "class").agg(F.count(F.lit(1)).alias("records")))
