"""Log health and consumer group jobs."""

from pyspark.sql import DataFrame, SparkSession

from hitflow.operators import consumers
from hitflow.operators import log as ops
from hitflow.sources import tables


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.topic_partition_stats(tables.topic_records(spark, tables_dir))


def split_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.split_keys(tables.topic_records(spark, tables_dir))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_per_key(tables.topic_records(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.offset_gaps(tables.topic_records(spark, tables_dir))


def append_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.append_throughput(tables.topic_records(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumers.consumer_lag(tables.topic_records(spark, tables_dir),
                                  tables.group_commits(spark, tables_dir))


def resume_from_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumers.resume_from_commits(tables.topic_records(spark, tables_dir),
                                         tables.group_commits(spark, tables_dir))


def offset_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumers.offset_rewinds(tables.group_commits(spark, tables_dir))


# Reference SQL (DuckDB) stating each job's result; tests compare the jobs with it.

TOPIC_PARTITION_STATS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, record_ms FROM topic_records)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min(record_ms) AS min_ms, max(record_ms) AS max_ms
FROM r GROUP BY topic, "partition"
"""

SPLIT_KEYS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records WHERE key IS NOT NULL)
SELECT topic, key, count(DISTINCT "partition")::INTEGER AS partitions, count(*) AS records
FROM r GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2
"""

LATEST_PER_KEY_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, record_ms
           FROM topic_records WHERE key IS NOT NULL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key
                                             ORDER BY "offset" DESC) AS rn FROM r)
SELECT topic, "partition", key, "offset", value, record_ms FROM ranked
WHERE rn = 1 AND value IS NOT NULL
"""

OFFSET_GAPS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
     p AS (SELECT topic, "partition", "offset",
                  lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
           FROM r)
SELECT topic, "partition", prev AS before_offset, "offset" AS after_offset,
       "offset" - prev - 1 AS missing
FROM p WHERE prev IS NOT NULL AND "offset" - prev > 1
"""

APPEND_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value, record_ms FROM topic_records),
     m AS (SELECT topic, record_ms - ((record_ms % 60000) + 60000) % 60000 AS minute_ms,
                  count(*) AS records, coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes
           FROM r GROUP BY ALL)
SELECT topic, make_timestamp(minute_ms * 1000) AS minute, records, value_bytes,
       row_number() OVER (PARTITION BY topic ORDER BY records DESC, minute_ms) = 1 AS peak
FROM m
"""

_POSITIONS_SQL = """
     pos AS (SELECT group_id, topic, "partition",
                    arg_max(committed_offset, (committed_at, committed_offset)) AS position,
                    max(committed_at) AS committed_at
             FROM group_commits GROUP BY ALL)"""

CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),""" + _POSITIONS_SQL + """,
     ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY ALL),
     pending AS (SELECT p.group_id, p.topic, p."partition", count(*) AS n
                 FROM pos p JOIN r ON r.topic = p.topic AND r."partition" = p."partition"
                 WHERE r."offset" >= p.position GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.position, p.committed_at, e.end_offset,
       CASE WHEN e.end_offset IS NOT NULL THEN greatest(e.end_offset - p.position, 0) END
           AS lag_offsets,
       coalesce(pe.n, 0) AS pending_records
FROM pos p
LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
LEFT JOIN pending pe ON pe.group_id = p.group_id AND pe.topic = p.topic
                    AND pe."partition" = p."partition"
"""

RESUME_FROM_COMMITS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, record_ms FROM topic_records),
""" + _POSITIONS_SQL + """,
     subscribed AS (
         SELECT 'app.main' AS group_id, * FROM r WHERE topic = 'common'
         UNION ALL
         SELECT 'app.client' AS group_id, * FROM r WHERE regexp_full_match(topic, 'app_name-.*'))
SELECT s.group_id, s.topic, s."partition", s."offset", s.key, s.value, s.record_ms
FROM subscribed s LEFT JOIN pos p
  ON p.group_id = s.group_id AND p.topic = s.topic AND p."partition" = s."partition"
WHERE p.position IS NULL OR s."offset" >= p.position
UNION ALL
SELECT p.group_id, r.topic, r."partition", r."offset", r.key, r.value, r.record_ms
FROM r JOIN pos p ON p.topic = r.topic AND p."partition" = r."partition"
WHERE p.group_id = 'app.audit' AND r."offset" >= p.position
"""

OFFSET_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM group_commits),
     o AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                                 ORDER BY committed_at, committed_offset) AS prev
           FROM c)
SELECT group_id, topic, "partition", committed_at, committed_offset, prev AS previous_offset,
       prev - committed_offset AS rewound
FROM o WHERE committed_offset < prev
"""
