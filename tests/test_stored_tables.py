"""Tables kept as folders, stores that are used more than once, and exact number text."""

import json
import os

import pytest
from pyspark.sql import functions as F

from hitflow.functions.hitjson import decode_hit
from hitflow.operators import analytics
from hitflow.sources import tables


@pytest.fixture(scope="module")
def folder_tables(spark, data_dir, tmp_path_factory):
    """The smallest tables, each as a folder of several files."""
    out = tmp_path_factory.mktemp("tables")
    for name in tables.SCHEMAS:
        tables.read_table(spark, f"{data_dir}/sf0.001", name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return str(out)


@pytest.mark.parametrize("number, text", [("1.0", "1.0"), ("1.50", "1.50"), ("1e3", "1e3"), ("-0", "-0"), ("7", "7")])
def test_numbers_keep_their_text(spark, number, text):
    body = '{"app": %s, "uri": "/a: 5, \\"6\\" ,7", "ip": null, "timestamp": true}' % number
    hit = spark.createDataFrame([(body,)], "b string").select(decode_hit(F.col("b")).alias("h")).first()["h"]
    assert tuple(hit) == (True, text, json.loads('"/a: 5, \\"6\\" ,7"'), None, "true")


@pytest.mark.parametrize("value", ["NaN", "01", "1.", "+1", "--1", "- 1"])
def test_bad_numbers_make_a_hit_invalid(spark, value):
    rows = spark.createDataFrame([('{"app": %s, "uri": "/"}' % value,)], "b string")
    assert rows.select(decode_hit(F.col("b")).alias("h")).first()["h"]["valid"] is False


def test_frequent_uris_come_from_one_pass(spark):
    hits = spark.range(10_000).select(F.when(F.col("id") % 4 == 0, "/hot").when(F.col("id") % 4 == 1, None).otherwise(
        F.concat(F.lit("/"), F.col("id"))).alias("uri"))
    assert [tuple(r) for r in analytics.heavy_hitter_uris(hits).collect()] == [("/hot", 2500, 0.25)]
