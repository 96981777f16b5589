"""Traffic reports over the routable hits of the shared topic."""

from pyspark.sql import DataFrame, SparkSession

from hitflow.operators import analytics as ops
from hitflow.operators import routing
from hitflow.plans.workspace import run_dir
from hitflow.sources import tables


def _hits(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return routing.hits(tables.topic_records(spark, tables_dir), *columns)


def hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hit_counts(_hits(spark, tables_dir, "app", "uri"))


def top_uris_per_app(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ops.top_uris_per_app(_hits(spark, tables_dir, "app", "uri"), k)


def top_ips_per_app(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ops.top_ips_per_app(_hits(spark, tables_dir, "app", "ip"), k)


def distinct_ips_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_ips_per_app(_hits(spark, tables_dir, "app", "ip"))


def approx_distinct_ips_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_ips_per_app(_hits(spark, tables_dir, "app", "ip"))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_lateness_quantiles(_hits(spark, tables_dir, "app", "event_ms", "record_ms"))


def event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.event_lateness(_hits(spark, tables_dir, "app", "event_ms", "record_ms"))


def heavy_hitter_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.heavy_hitter_uris(_hits(spark, tables_dir, "uri"))


def daily_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_hit_counts(_hits(spark, tables_dir, "app", "uri", "event_ms"))


def hourly_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_hit_counts(_hits(spark, tables_dir, "app", "ip", "event_ms"))


def sliding_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sliding_hit_counts(_hits(spark, tables_dir, "app", "event_ms"))


def hourly_traffic_baseline(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Write each app's hits per hour and compare them with the same hour of earlier weeks."""
    out = out_dir or f"{run_dir(spark, 'hourly')}/hits"
    ops.hits_per_hour(_hits(spark, tables_dir, "app", "record_ms")).write.parquet(out)
    return ops.hourly_traffic_baseline(spark.read.parquet(out))


def ip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ip_sessions(_hits(spark, tables_dir, "app", "ip", "event_ms"))


def app_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.app_first_seen(_hits(spark, tables_dir, "app", "record_ms"))


def app_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.app_name_variants(_hits(spark, tables_dir, "app"))


def uri_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.uri_variants(_hits(spark, tables_dir, "uri"))


def repeated_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.repeated_hits(_hits(spark, tables_dir, "value", "record_ms"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.quarantine_summary(routing.classified_shared(tables.topic_records(spark, tables_dir)))
