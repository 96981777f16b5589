"""Request audits, the app-topic catalog and the whole publishing chain against plain-Python versions of their rules."""

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from hitflow.plans import catalog, publishing
from tests import brute
from tests.compare import canon, assert_same, spark_rows

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def rows(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def expected_rows(found):
    return Counter(tuple(map(canon, row)) for row in found)


def utc(time):
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def path(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_requests_per_day_and_status(spark, path):
    found = Counter((utc(r["received_at"]).date() if r["received_at"] else None, brute.publish_status(r)[0])
                    for r in rows(path, "hit_requests"))
    days = Counter()
    for (day, _), n in found.items():
        days[day] += n
    assert_same(spark_rows(publishing.publish_status_summary(spark, path)),
                expected_rows((day, status, n, n / days[day]) for (day, status), n in found.items()))


def test_fields_of_request_bodies(spark, path):
    requests, nulls, others = Counter(), Counter(), Counter()
    # Objects come as pairs, so that an empty one differs from an empty array.
    decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: ("object", pairs), parse_constant=brute.reject_constant)
    for r in rows(path, "hit_requests"):
        text = (r["body"] or "").removeprefix("\ufeff").lstrip(" \t\r\n")
        if not text.startswith("{"):
            continue
        try:
            fields = dict(decoder.raw_decode(text)[0][1])  # the last of repeated names counts
        except ValueError:
            continue
        requests.update(list(fields))
        nulls.update(name for name, value in fields.items() if value is None)
        others.update(name for name, value in fields.items() if value is not None and not isinstance(value, str))
    assert_same(spark_rows(publishing.body_field_audit(spark, path)),
                expected_rows((name, n, nulls[name], others[name]) for name, n in requests.items()))


def test_app_topics_join_the_catalog(spark, path, scratch):
    known = rows(path, "known_topics")
    names, first = {r["topic"] for r in known}, {}
    for r in rows(path, "hit_requests"):
        status, f = brute.publish_status(r)
        if status in ("ok", "bad_topic"):
            topic = brute.PREFIX + ("null" if f["app"] is None else f["app"])
            first[topic] = min(first.get(topic, r["received_at"]), r["received_at"])
    expected = expected_rows([tuple(r.values()) for r in known] + [
        (topic, 1, 1, "CreateTime", at) for topic, at in first.items() if topic not in names])
    for _ in range(2):  # the second merge changes nothing
        assert_same(spark_rows(catalog.register_app_topics(spark, path, scratch)), expected)


def test_hits_from_request_to_report(spark, data_dir, scratch):
    path, expected = f"{data_dir}/sf0.001", []
    for r in rows(path, "hit_requests"):
        status, f = brute.publish_status(r)
        if status != "ok":
            continue
        ms = brute.event_ms(f["timestamp"])
        if r["topic"] == "common" and f["app"] is not None and ms is not None and ms >= 0:
            topic, key = brute.PREFIX + f["app"], f["uri"]
        elif r["topic"].startswith(brute.PREFIX):
            topic, key, ms = r["topic"], None, (utc(r["received_at"]) - EPOCH) // dt.timedelta(milliseconds=1)
        else:
            continue
        at = EPOCH + dt.timedelta(hours=3, milliseconds=ms)
        expected.append((r["request_id"], topic, key, at.strftime("%d-%m-%YT%H:%M:%S")))
    found = publishing.hits_end_to_end(spark, path, scratch)
    assert_same(spark_rows(found.drop("payload")), expected_rows(expected))
