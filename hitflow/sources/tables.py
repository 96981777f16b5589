"""Explicit schemas and readers of the stored tables.

Every read takes an explicit schema: nothing is inferred, so a malformed
file fails loudly instead of silently changing a column's type.

* ``topic_records`` - a log dump of every topic: one row per stored record,
  with rows repeated when the dump was re-read.
* ``hit_requests`` - raw bodies received by the hit endpoint.
* ``known_topics`` - the topic catalog.
* ``topic_requests`` - requests to create or grow a topic.
* ``group_commits`` - consumer group offset commits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HEADERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("headers", HEADERS_TYPE),
    T.StructField("record_ms", T.LongType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

HIT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

KNOWN_TOPICS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partitions", T.IntegerType()),
    T.StructField("replicas", T.ShortType()),
    T.StructField("ts_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TOPIC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("partition_count", T.IntegerType()),
    T.StructField("replica_count", T.ShortType()),
])

GROUP_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

SCHEMAS = {
    "topic_records": TOPIC_RECORDS,
    "hit_requests": HIT_REQUESTS,
    "known_topics": KNOWN_TOPICS,
    "topic_requests": TOPIC_REQUESTS,
    "group_commits": GROUP_COMMITS,
}

# Natural key of a stored record.
RECORD_KEY = ("topic", "partition", "offset")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def hit_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hit_requests")


def known_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "known_topics")


def topic_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_requests")


def group_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "group_commits")
