"""How jobs share out their work as the stored tables grow."""

from pyspark.sql import functions as F

from hitflow.functions.hitjson import with_hit
from hitflow.operators.records import unique_records
from hitflow.plans import publishing
from hitflow.sources.tables import HIT_REQUESTS, KNOWN_TOPICS, TOPIC_RECORDS


def made_up_records(spark, rows):
    values = {"topic": F.lit("common"), "partition": F.lit(0), "offset": F.col("id"), "record_ms": F.col("id") % 2}
    return spark.range(rows).select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOPIC_RECORDS.fields])


def test_removing_copies_takes_more_tasks_for_a_larger_table(spark, scratch):
    tasks = []
    for files in (1, 6):
        records = made_up_records(spark, 600)
        records.union(records).repartition(files).write.parquet(f"{scratch}/{files}")
        once = unique_records(spark.read.schema(TOPIC_RECORDS).parquet(f"{scratch}/{files}"), "value")
        assert once.count() == 600
        tasks.append(once.select(F.spark_partition_id()).distinct().count())
    assert tasks[1] > tasks[0] > 1


def test_a_hit_is_judged_once(spark, capsys):
    with_hit(made_up_records(spark, 1), "value").explain()
    plan = capsys.readouterr().out
    assert 0 < plan.lower().count("schemaofvariant(") + plan.count("schema_of_variant(") <= 16, plan


def test_published_hits_of_one_topic_are_routed_by_several_tasks(spark, scratch):
    # Made-up requests for the test.
    values = {"request_id": F.col("id"), "received_at": F.timestamp_millis("id"), "topic": F.lit("common"),
              "content_type": F.lit("application/json"),
              "body": F.lit('{"app":"click","uri":"/a","ip":"192.0.2.7","timestamp":"2024-01-01 10:00:00"}')}
    spark.range(200).select(*[values[f.name].alias(f.name) for f in HIT_REQUESTS]).write.parquet(f"{scratch}/hit_requests.parquet")
    spark.createDataFrame([], KNOWN_TOPICS).write.parquet(f"{scratch}/known_topics.parquet")
    assert publishing.hits_end_to_end(spark, scratch, f"{scratch}/out").count() == 200
    assert len(spark.read.parquet(f"{scratch}/out/routing").inputFiles()) > 1
