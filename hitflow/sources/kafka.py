"""Column mapping between a Kafka topic and the record schema.

Spark's Kafka source yields ``key`` and ``value`` as binary, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType`` and, with
``includeHeaders``, ``headers``. These functions turn such a frame into the
record schema used throughout this package, and turn records back into the
columns the Kafka sink accepts. The Kafka connector itself is an optional
package: :func:`read_stream` only works where it is installed.

The sink cannot set a record's time, so a record's own time travels in a
last header, ``record_ms``, which :func:`from_kafka` takes off again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.sources.tables import HEADERS_TYPE

RECORD_MS_HEADER = "record_ms"


def from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows as records: text key and value, epoch-millisecond time."""
    headers = F.coalesce(raw["headers"] if "headers" in raw.columns else F.lit(None).cast(HEADERS_TYPE),
                         F.array().cast(HEADERS_TYPE))
    stamp = F.coalesce(F.array_max(F.transform(headers, lambda h, i: F.when(h["key"] == RECORD_MS_HEADER, i))),
                       F.lit(-1))
    record_ms = F.coalesce(F.get(headers, stamp)["value"].cast("string").try_cast("bigint"),
                           F.unix_millis(F.col("timestamp")))
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.filter(headers, lambda h, i: i != stamp).alias("headers"), record_ms.alias("record_ms"),
        F.col("timestampType").cast("int").alias("timestamp_type"))


def to_kafka(records: DataFrame, *carry: str | Column) -> DataFrame:
    """Records as Kafka sink columns, plus any ``carry`` columns.

    Headers without a key, which no broker stores, are left out. Without
    ``partition`` among the columns, the producer's own key partitioner
    chooses, which follows the same murmur2 rule.
    """
    stamp = F.struct(F.lit(RECORD_MS_HEADER).alias("key"),
                     F.encode(F.col("record_ms").cast("string"), "UTF-8").alias("value"))
    kept = F.filter("headers", lambda h: h["key"].isNotNull())
    return records.select("topic", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
                          F.concat(kept, F.array(stamp)).alias("headers"), *carry)


def read_stream(spark: SparkSession, bootstrap: str, *, subscribe: str = None,
                subscribe_pattern: str = None) -> DataFrame:
    """Stream a topic (or every topic matching a pattern) as records."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("includeHeaders", "true").option("startingOffsets", "earliest"))
    if subscribe_pattern is not None:
        reader = reader.option("subscribePattern", subscribe_pattern)
    else:
        reader = reader.option("subscribe", subscribe)
    return from_kafka(reader.load())
