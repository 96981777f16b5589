"""Copies of the log dump for use elsewhere: shared with others, or sent to a live broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.functions.headers import FULL
from hitflow.functions.hitjson import encode_full, encode_part
from hitflow.functions.names import is_legal_topic
from hitflow.operators.records import unique_records, with_decoded
from hitflow.sources.kafka import to_kafka
from hitflow.sources.tables import RECORD_KEY, TOPIC_RECORDS


def pseudonymize(records: DataFrame, salt: str) -> DataFrame:
    """Every distinct record with its client IP replaced by a salted SHA-256.

    Payloads are written anew from the decoded hit, so nothing else that a
    client sent comes along. A value that can't be decoded may hide an IP: its
    record is marked ``withheld`` and keeps only its place in the log.
    """
    df = with_decoded(unique_records(records, *records.columns))
    df = df.withColumn("withheld", F.col("value").isNotNull() & ~F.col("decoded"))
    df = df.withColumn("ip", F.sha2(F.concat(F.lit(salt), "ip"), 256))
    value = F.when(F.col("decoded"), F.when(F.col("type_id") == FULL, encode_full()).otherwise(encode_part()))
    df = df.withColumn("value", value)
    shown = [F.when(~F.col("withheld"), F.col(c)).alias(c) for c in TOPIC_RECORDS.fieldNames() if c not in RECORD_KEY]
    return df.select(*RECORD_KEY, *shown, "withheld")


def broker_rows(records: DataFrame) -> DataFrame:
    """Every distinct record that a broker accepts, as the row to send."""
    accepted = unique_records(records.where(is_legal_topic(F.col("topic"))), *records.columns)
    return to_kafka(accepted, "partition", F.col("offset").alias("src_offset")).select(
        "topic", "partition", "src_offset", "key", "value", "headers")
