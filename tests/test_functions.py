"""Column functions on small rows built here, including odd and broken ones."""

import pytest
from pyspark.sql import functions as F

from hitflow.functions.eventtime import event_ms, format_time_text, time_class
from hitflow.functions.hitjson import decode_hit, encode_full, encode_part
from hitflow.functions.names import is_legal_topic, whole_match

# Payload time text, epoch ms at UTC+03:00, report text.
TIMES = [
    ("2024-01-01 00:00:00", 1704056400000, "01-01-2024T00:00:00"),
    ("2024-02-29 23:59:59", 1709240399000, "29-02-2024T23:59:59"),
    ("2024-03-10 02:30:00", 1710027000000, "10-03-2024T02:30:00"),
    ("2012-06-01 12:00:00", 1338541200000, "01-06-2012T12:00:00"),
    ("2023-02-29 10:00:00", 1677567600000, "28-02-2023T10:00:00"),
    ("2024-04-31 10:00:00", 1714460400000, "30-04-2024T10:00:00"),
    ("2024-12-31 24:00:00", 1735678800000, "01-01-2025T00:00:00"),
    ("2023-02-31 24:00:00", 1677618000000, "01-03-2023T00:00:00"),
    ("1970-01-01 03:00:00", 0, "01-01-1970T03:00:00"),
    ("1970-01-01 02:59:59", -1000, "01-01-1970T02:59:59"),
]
UNREADABLE = ["2024-01-01 24:00:01", "2024-01-01 23:59:60", "2024-01-32 00:00:00",
              "2024-13-01 00:00:00", "0000-01-01 00:00:00", "2024-1-1 0:00:00",
              "2024-01-01T00:00:00", "2024-01-01 00:00:00.123", "", " 2024-01-01 00:00:00",
              "2024-01-01 00:00:00\n", None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Moscow"])
def test_event_time_and_text_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in TIMES] + [(t,) for t in UNREADABLE],
                                   "t string")
        got = {r.t: (r.ms, r.txt) for r in df.select(
            "t", event_ms(F.col("t")).alias("ms")).select(
            "t", "ms", format_time_text(F.col("ms")).alias("txt")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for text, ms, txt in TIMES:
        assert got[text] == (ms, txt)
    for text in UNREADABLE:
        assert got[text] == (None, None)


def test_time_classes(spark):
    rows = [("2024-01-01 10:00:00", "ok"), ("2023-02-29 10:00:00", "clamped"),
            ("2024-12-31 24:00:00", "next_midnight"), ("1969-12-31 23:00:00", "before_1970"),
            ("", "missing"), (None, "missing"), ("2024-01-01T10:00:00", "unparseable")]
    df = spark.createDataFrame(rows, "t string, want string")
    for r in df.select(time_class(F.col("t")).alias("got"), "want").collect():
        assert r.got == r.want


# Bodies and the decoded (valid, app, uri, ip, timestamp) they give.
BODIES = [
    ('{"app":"a","x":1}', (True, "a", None, None, None)),
    ('{"app":1,"uri":true}', (True, "1", "true", None, None)),
    ('{"APP":"a"}', (True, None, None, None, None)),
    ("{}", (True, None, None, None, None)),
    ('{"app":"{x"}', (True, "{x", None, None, None)),
    ('{"uri":"/поиск?q=\\"a\\""}', (True, None, '/поиск?q="a"', None, None)),
    ('{"app":"a","app":"b"}', (True, "b", None, None, None)),
    ('﻿  {"app":"c"} trailing text', (True, "c", None, None, None)),
    ('{"app":"a","meta":{"k":[1]}}', (True, "a", None, None, None)),
    ('{"app":{"b":1}}', (False, None, None, None, None)),
    ('{"app":[1]}', (False, None, None, None, None)),
    ('[{"app":"a"}]', (False, None, None, None, None)),
    ("{'app':'a'}", (False, None, None, None, None)),
    ('{"app":', (False, None, None, None, None)),
    ("null", (False, None, None, None, None)),
    ("", (False, None, None, None, None)),
    (None, (False, None, None, None, None)),
]


def test_decode_hit(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "i int, b string")
    got = {r.i: tuple(r.h) for r in df.select("i", decode_hit(F.col("b")).alias("h")).collect()}
    for i, (_, want) in enumerate(BODIES):
        assert got[i] == want, BODIES[i][0]


def test_encode_then_decode_round_trips(spark):
    rows = [("shop", "/a?q=\"x\"\\", "10.0.0.1", "2024-01-01 00:00:00"),
            (None, "/поиск", None, ""), ("Shop ", None, "::1", None)]
    df = spark.createDataFrame(rows, "app string, uri string, ip string, timestamp string")
    enc = df.select("*", encode_full().alias("full"), encode_part().alias("part"))
    for r in enc.select("*", decode_hit(F.col("full")).alias("f"),
                        decode_hit(F.col("part")).alias("p")).collect():
        assert tuple(r.f) == (True, r.app, r.uri, r.ip, r.timestamp)
        assert tuple(r.p) == (True, None, r.uri, r.ip, r.timestamp)
    assert enc.first().full == ('{"app":"shop","uri":"/a?q=\\"x\\"\\\\","ip":"10.0.0.1",'
                                '"timestamp":"2024-01-01 00:00:00"}')
    assert enc.collect()[1].part == '{"uri":"/поиск","ip":null,"timestamp":""}'


# Kafka's published murmur2 test vectors (signed 32-bit results).
MURMUR2_VECTORS = {
    "21": -973932308, "foobar": -790332482, "a-little-bit-long-string": -985981536,
    "a-little-bit-longer-string": -1486304829,
    "lkjh234lh9fiuh90y23oiuhsafujhadof229phr9h19h89h8": -58897971, "abc": 479470107,
}


def test_topic_names(spark):
    rows = [("app_name-shop", True, True), ("x-app_name-shop", True, False),
            ("APP_NAME-a", True, False), ("app_name-", True, True), ("app name", False, False),
            ("app_name-" + "a" * 240, True, True), ("app_name-" + "a" * 241, False, True),
            ("app_name-a\n", False, True)]
    df = spark.createDataFrame(rows, "t string, legal boolean, app boolean")
    for r in df.select(is_legal_topic(F.col("t")).alias("l"),
                       whole_match(F.col("t"), "app_name-.*").alias("m"), "legal", "app",
                       "t").collect():
        assert (r.l, r.m) == (r.legal, r.app and not r.t.endswith("\n")), r.t
