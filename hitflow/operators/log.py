"""Health of the stored log: partitions, offsets, keys and append rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.eventtime import floor_ms
from hitflow.functions.names import APP_TOPIC_PATTERN, whole_match
from hitflow.functions.partitioner import key_partition
from hitflow.operators.records import unique_records
from hitflow.operators.routing import catalog_partitions
from hitflow.operators.sequence import number_rows, with_previous
from hitflow.sources.tables import RECORD_KEY

# Offsets per bucket when walking a partition's offsets in order.
OFFSET_BUCKET = 1 << 16
# Record-time range per bucket when renumbering a partition (one minute).
RENUMBER_BUCKET_MS = 60_000


def topic_partition_stats(records: DataFrame) -> DataFrame:
    """Record count, offset range, payload volume, nulls and time range per partition."""
    measured = records.select(*RECORD_KEY, "record_ms", F.octet_length("value").alias("_bytes"),
                              F.col("key").isNull().alias("_no_key"))
    return measured.distinct().groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_if(F.col("_bytes").isNull()).alias("null_values"),
        F.count_if("_no_key").alias("null_keys"),
        F.min("record_ms").alias("min_ms"),
        F.max("record_ms").alias("max_ms"))


def split_keys(records: DataFrame) -> DataFrame:
    """Keys stored in more than one partition of the same topic."""
    recs = unique_records(records.where(F.col("key").isNotNull()), "key")
    return (recs.groupBy("topic", "key")
            .agg(F.countDistinct("partition").cast("int").alias("partitions"),
                 F.count(F.lit(1)).alias("records"))
            .where(F.col("partitions") >= 2))


def latest_per_key(records: DataFrame) -> DataFrame:
    """Compacted view: the latest record per key in each partition, null values deleting it."""
    recs = unique_records(records.where(F.col("key").isNotNull()), "key", "value", "record_ms")
    latest = recs.groupBy("topic", "partition", "key").agg(
        F.max(F.struct("offset", "value", "record_ms")).alias("last"))
    return (latest.where(F.col("last.value").isNotNull())
            .select("topic", "partition", "key", "last.offset", "last.value", "last.record_ms"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Runs of missing offsets between consecutive stored records of a partition."""
    recs = unique_records(records).withColumn("_tie", F.lit(0).cast("bigint"))
    df = with_previous(recs, ["topic", "partition"], "offset", "_tie", OFFSET_BUCKET)
    return (df.where(F.col("_prev").isNotNull() & (F.col("offset") - F.col("_prev.o") > 1))
            .select("topic", "partition", F.col("_prev.o").alias("before_offset"),
                    F.col("offset").alias("after_offset"),
                    (F.col("offset") - F.col("_prev.o") - 1).alias("missing")))


def append_throughput(records: DataFrame) -> DataFrame:
    """Records and bytes appended per topic and UTC minute, flagging each topic's peak minute."""
    measured = records.select(*RECORD_KEY, "record_ms", F.octet_length("value").alias("_bytes"))
    per_minute = (measured.distinct().groupBy("topic", floor_ms(F.col("record_ms"), 60_000).alias("_minute_ms"))
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("value_bytes")))
    ranked = Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("_minute_ms"))
    return per_minute.select(
        "topic", F.timestamp_millis("_minute_ms").alias("minute"), "records", "value_bytes",
        (F.row_number().over(ranked) == 1).alias("peak"))


def partition_skew(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """How unevenly each topic's records spread over its partitions."""
    per_partition = (unique_records(records).groupBy("topic", "partition")
                     .agg(F.count(F.lit(1)).alias("_n")))
    per_topic = per_partition.groupBy("topic").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).cast("int").alias("used"),
        F.max("_n").alias("max_records"), F.max("partition").alias("_top"))
    df = per_topic.join(catalog_partitions(catalog), F.col("topic") == F.col("_dest"), "left")
    n = F.coalesce(F.col("_n"), F.col("_top") + 1).cast("int")
    return df.select("topic", n.alias("n"), "used", "records", "max_records",
                     (F.col("max_records") * n / F.col("records")).alias("skew"))


def undeclared_topics(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Topics holding records that the catalog does not list."""
    recs = unique_records(records, "record_ms")
    per_topic = recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("partition").cast("int").alias("partitions"),
        F.min("record_ms").alias("first_ms"), F.max("record_ms").alias("last_ms"))
    return per_topic.join(catalog.select("topic"), "topic", "left_anti")


def partition_out_of_range(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records stored in a partition number their catalogued topic does not have."""
    per_partition = (unique_records(records).groupBy("topic", "partition")
                     .agg(F.count(F.lit(1)).alias("records")))
    df = per_partition.join(catalog_partitions(catalog), F.col("topic") == F.col("_dest"))
    return (df.where((F.col("partition") < 0) | (F.col("partition") >= F.col("_n")))
            .select("topic", "partition", F.col("_n").alias("partitions"), "records"))


def rebalance_topic_partitions(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """App-topic records moved to the partition their key hashes to under the current count.

    Null keys keep their stored partition modulo the count. Offsets are
    renumbered from 0 inside each new partition by record time, stored
    partition and stored offset.
    """
    recs = unique_records(records.where(whole_match(F.col("topic"), APP_TOPIC_PATTERN)),
                          "key", "value", "headers", "record_ms")
    df = recs.join(catalog_partitions(catalog), F.col("topic") == F.col("_dest"), "left")
    n = F.coalesce(F.col("_n"), F.lit(1))
    new_partition = F.coalesce(key_partition(F.col("key"), n),
                               F.pmod(F.col("partition"), n).cast("int"))
    df = df.select("topic", F.col("partition").alias("src_partition"),
                   F.col("offset").alias("src_offset"), "key", new_partition.alias("partition"),
                   "value", "headers", "record_ms")
    numbered = number_rows(df, ["topic", "partition"], ["record_ms", "src_partition", "src_offset"],
                           floor_ms(F.col("record_ms"), RENUMBER_BUCKET_MS), "new_offset")
    return numbered.select("topic", "src_partition", "src_offset", "key", "partition",
                           "new_offset", "value", "headers", "record_ms")
