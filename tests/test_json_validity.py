"""Which texts count as a JSON hit: jobs against a strict parser, on made-up texts with damaged syntax."""

import datetime as dt
import random

import pytest

from hitflow.operators import publish, records
from hitflow.sources.tables import HIT_REQUESTS, TOPIC_RECORDS
from tests import brute

PARTS = ["{", "}", "[", "]", ":", ",", " ", "\n", '"app"', '"uri"', '"x"', '"1"', "1", "-0", "2.50", "1e3", "01", "1.", "+1",
         "NaN", "Infinity", "null", "true", "tru", "'app'", '"a\\"1:2"']


@pytest.fixture(scope="module")
def bodies():
    """Made-up texts: two that were once taken for hits, and random changes to sound ones."""
    rng = random.Random(11)
    out = ['{1 :"x","app":2}', '{"app":NaN}', '{"app": 1 , "uri":[1, 2]}', '{"app":7\x0b}', '{"meta":{"1":1,"n":[1 ,2]},"app":3}']
    for _ in range(1500):
        text = ["{", '"app"', ":", rng.choice(PARTS[8:]), " ", ",", '"uri"', ":", rng.choice(PARTS[8:]), " ", "}"]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = [rng.choice(PARTS)]
        out.append("".join(text))
    return out


def test_ingested_bodies(spark, bodies):
    now = dt.datetime(2026, 3, 1)
    requests = spark.createDataFrame([(i, now, "common", None, body) for i, body in enumerate(bodies)], HIT_REQUESTS)
    found = {r["request_id"]: (r["valid"], r["app"], r["uri"]) for r in publish.ingest_hits(requests).collect()}
    wrong = [(body, found[i]) for i, body in enumerate(bodies) if found[i] != expected(body)]
    assert not wrong
    assert 200 < sum(valid for valid, _, _ in found.values()) < len(bodies) - 200


def expected(text):
    valid, fields = brute.decode(text)
    return valid, fields["app"], fields["uri"]


def test_decoded_records(spark, bodies):
    tag = [("__TypeId__", b"full")]
    rows = [("common", 0, i, None, body, tag, 0, 1) for i, body in enumerate(bodies)]
    found = records.decode_records(spark.createDataFrame(rows, TOPIC_RECORDS)).collect()
    assert {r["offset"]: r["decoded"] for r in found} == {i: brute.decode(body)[0] for i, body in enumerate(bodies)}


def test_audited_fields(spark):
    now = dt.datetime(2026, 3, 1)
    texts = ['{"app":NaN}', '{"app":Infinity,"uri":"/"}', '{1 :"x","app":2}', '{"ip":1.5}']
    requests = spark.createDataFrame([(i, now, "common", None, body) for i, body in enumerate(texts)], HIT_REQUESTS)
    assert [tuple(r) for r in publish.body_field_audit(requests).collect()] == [("ip", 1, 0, 1)]
