"""Routing, decoding and traffic jobs compared with plain-Python versions of their rules."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hitflow.plans import traffic
from tests import brute
from tests.compare import assert_same, spark_rows


def _rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_hit_counts(spark, tables_dir):
    expected = Counter()
    for _, app, uri, *_ in brute.hits(_rows(tables_dir, "topic_records")):
        expected[(app, uri)] += 1
    assert_same(spark_rows(traffic.hit_counts(spark, tables_dir)),
                Counter({(a, u, n): 1 for (a, u), n in expected.items()}))


def test_top_uris_per_app(spark, tables_dir):
    per_app = defaultdict(Counter)
    for _, app, uri, *_ in brute.hits(_rows(tables_dir, "topic_records")):
        per_app[app][uri] += 1
    expected = Counter()
    for app, counts in per_app.items():
        ranked = sorted(counts.items(), key=lambda kv: (
            -kv[1], kv[0] is None, (kv[0] or "").encode("utf-8")))
        for rank, (uri, n) in enumerate(ranked[:10], start=1):
            expected[(app, rank, uri, n)] += 1
    assert_same(spark_rows(traffic.top_uris_per_app(spark, tables_dir)), expected)


def test_ip_sessions(spark, tables_dir):
    per_ip = defaultdict(list)
    for off, app, _, ip, _, ms, _ in brute.hits(_rows(tables_dir, "topic_records")):
        if ip is not None:
            per_ip[ip].append((ms, off, app))
    expected = Counter()
    for ip, hits in per_ip.items():
        hits.sort()
        session = []
        for h in hits + [None]:
            if h is None or (session and h[0] - session[-1][0] > 30 * 60 * 1000):
                start, end = session[0][0], session[-1][0]
                expected[(ip, ("ts", start * 1000), ("ts", end * 1000), len(session),
                          len({s[2] for s in session}))] += 1
                session = []
            if h is not None:
                session.append(h)
    assert_same(spark_rows(traffic.ip_sessions(spark, tables_dir)), expected)


def test_approx_distinct_ips_within_five_percent(spark, tables_dir):
    exact = defaultdict(set)
    for _, app, _, ip, *_ in brute.hits(_rows(tables_dir, "topic_records")):
        exact[app]
        if ip is not None:
            exact[app].add(ip)
    for app, hits, approx in traffic.approx_distinct_ips_per_app(spark, tables_dir).collect():
        n = len(exact[app])
        assert abs(approx - n) <= 0.05 * n, (app, approx, n)
        if n == 1:
            assert approx == 1


def test_lateness_quantiles_are_ranked_values(spark, tables_dir):
    late = defaultdict(list)
    for _, app, _, _, _, ms, rec in brute.hits(_rows(tables_dir, "topic_records")):
        late[app].append(rec - ms)
    for app, n, *qs in traffic.approx_lateness_quantiles(spark, tables_dir).collect():
        values = sorted(late[app])
        assert n == len(values)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (app, q, v)


def test_publish_http_hits(spark, tables_dir):
    import json
    from hitflow.plans import publishing
    expected = Counter()
    for r in _rows(tables_dir, "hit_requests"):
        status, f = brute.publish_status(r)
        if status == "ok":
            value = json.dumps({k: f[k] for k in brute.FIELDS}, ensure_ascii=False,
                               separators=(",", ":"))
            expected[(r["request_id"], "ok", r["topic"], 0, None, value, "full")] += 1
        else:
            expected[(r["request_id"], status, None, None, None, None, None)] += 1
    assert_same(spark_rows(publishing.publish_http_hits(spark, tables_dir)), expected)


def test_daily_hit_counts(spark, tables_dir):
    import datetime as dt
    groups = defaultdict(lambda: [0, set()])
    for _, app, uri, _, _, ms, _ in brute.hits(_rows(tables_dir, "topic_records")):
        day = dt.date(1970, 1, 1) + dt.timedelta(days=(ms + 10_800_000) // 86_400_000)
        for key in (("app_day", app, day), ("app", app, None), ("total", None, None)):
            groups[key][0] += 1
            if uri is not None:
                groups[key][1].add(uri)
    expected = Counter({(*k, n, len(u)): 1 for k, (n, u) in groups.items()})
    assert_same(spark_rows(traffic.daily_hit_counts(spark, tables_dir)), expected)
