"""Catalog jobs: keep the topic catalog in step with the traffic and the requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.operators import catalog as ops
from hitflow.operators import log as log_ops
from hitflow.operators.publish import with_status
from hitflow.plans.workspace import run_dir
from hitflow.plans import versioned
from hitflow.sources import tables
from hitflow.sources.tables import KNOWN_TOPICS


def _catalog_table(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Copy the catalog into a versioned table the job may merge into, unless there is one already."""
    path = f"{out}/catalog"
    if versioned.latest_version(spark, path)[0] is None:
        versioned.commit(tables.known_topics(spark, tables_dir), path)
    return path


def register_app_topics(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Merge the app topic of every app seen in requests into the stored catalog; return the catalog.

    Existing topics stay as they are, so merging requests again changes nothing.
    """
    out = out_dir or run_dir(spark, "register")
    path = _catalog_table(spark, tables_dir, out)
    requests = with_status(tables.hit_requests(spark, tables_dir))
    current = versioned.current(spark, path, KNOWN_TOPICS)
    versioned.commit(ops.register_app_topics(requests, current), path)
    return versioned.current(spark, path, KNOWN_TOPICS)


def apply_topic_requests(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Apply create-or-grow requests to the catalog and list the requests that changed nothing."""
    out = out_dir or run_dir(spark, "topic-requests")
    path = _catalog_table(spark, tables_dir, out)
    requests = tables.topic_requests(spark, tables_dir)
    ops.rejected_topic_requests(requests).write.mode("overwrite").parquet(f"{out}/rejected")
    current = versioned.current(spark, path, KNOWN_TOPICS)
    versioned.commit(ops.apply_topic_requests(requests, current), path)
    return versioned.current(spark, path, KNOWN_TOPICS)


def undeclared_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.undeclared_topics(tables.topic_records(spark, tables_dir),
                                     tables.known_topics(spark, tables_dir))


def partition_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.partition_out_of_range(tables.topic_records(spark, tables_dir),
                                          tables.known_topics(spark, tables_dir))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.partition_skew(tables.topic_records(spark, tables_dir),
                                  tables.known_topics(spark, tables_dir))


# Reference SQL (DuckDB) stating each job's result; tests compare the jobs with it.

UNDECLARED_TOPICS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", record_ms FROM topic_records)
SELECT topic, count(*) AS records, count(DISTINCT "partition")::INTEGER AS partitions,
       min(record_ms) AS first_ms, max(record_ms) AS last_ms
FROM r WHERE topic NOT IN (SELECT topic FROM known_topics) GROUP BY topic
"""

PARTITION_OUT_OF_RANGE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records)
SELECT r.topic, r."partition", k.partitions, count(*) AS records
FROM r JOIN known_topics k ON k.topic = r.topic
WHERE r."partition" < 0 OR r."partition" >= k.partitions
GROUP BY ALL
"""

PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
     pp AS (SELECT topic, "partition", count(*) AS n FROM r GROUP BY ALL),
     t AS (SELECT topic, sum(n)::BIGINT AS records, count(*)::INTEGER AS used,
                  max(n) AS max_records, max("partition") AS top FROM pp GROUP BY topic)
SELECT t.topic, coalesce(k.partitions, t.top + 1)::INTEGER AS n, used, records, max_records,
       max_records * coalesce(k.partitions, t.top + 1) / records AS skew
FROM t LEFT JOIN known_topics k ON k.topic = t.topic
"""

APPLY_TOPIC_REQUESTS_SQL = """
WITH q AS (SELECT request_id, requested_at, 'app_name-' || name AS topic,
                  coalesce(partition_count, 1) AS partitions,
                  coalesce(replica_count, 1)::SMALLINT AS replicas
           FROM topic_requests),
     v AS (SELECT * FROM q WHERE regexp_full_match(topic, '[A-Za-z0-9._-]{1,249}')
                              AND partitions >= 1 AND replicas >= 1),
     agg AS (SELECT topic, max(partitions) AS req_partitions,
                    arg_min(replicas, (requested_at, request_id)) AS first_replicas,
                    min(requested_at) AS first_at
             FROM v GROUP BY topic)
SELECT k.topic, greatest(k.partitions, coalesce(a.req_partitions, k.partitions))::INTEGER
           AS partitions, k.replicas, k.ts_type, k.created_at
FROM known_topics k LEFT JOIN agg a ON a.topic = k.topic
UNION ALL
SELECT a.topic, a.req_partitions::INTEGER, a.first_replicas, 'CreateTime', a.first_at
FROM agg a WHERE a.topic NOT IN (SELECT topic FROM known_topics)
"""
