"""Plain-Python statements of the decoding, event-time and routing rules.

Written independently of the Spark code, row by row, to check the Spark
jobs against on small tables.
"""

import calendar
import json
import re

PREFIX = "app_name-"
LEGAL = re.compile(r"[A-Za-z0-9._-]{1,249}")
TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")
FIELDS = ("app", "uri", "ip", "timestamp")


def reject_constant(name):
    raise ValueError(name)


def decode(text):
    """(valid, {field: text}) of a JSON hit, following the strict binder rules."""
    bad = (False, dict.fromkeys(FIELDS))
    if text is None:
        return bad
    if text.startswith("﻿"):
        text = text[1:]
    text = text.lstrip(" \t\r\n")
    if not text.startswith("{"):
        return bad
    decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: ("obj", pairs),
                               parse_constant=reject_constant, parse_int=str, parse_float=str)
    try:
        parsed, _ = decoder.raw_decode(text)
    except ValueError:
        return bad
    out = dict.fromkeys(FIELDS)
    for k, v in parsed[1]:
        if k not in FIELDS:
            continue
        if isinstance(v, (list, tuple)):
            return bad
        if v is None or isinstance(v, str):
            out[k] = v
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        else:
            out[k] = str(v)
    return True, out


def event_ms(ts):
    if ts is None:
        return None
    m = TIME.fullmatch(ts)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) for x in m.groups())
    if y == 0 or not 1 <= mo <= 12 or not 1 <= d <= 31 or mi > 59 or s > 59:
        return None
    if h > 24 or (h == 24 and (mi or s)):
        return None
    d = min(d, calendar.monthrange(y, mo)[1])
    days = (calendar.timegm((y, mo, d, 0, 0, 0)) // 86400)
    return (days * 86400 + h * 3600 + mi * 60 + s - 10800) * 1000


def murmur2(data: bytes) -> int:
    m, length = 0x5BD1E995, len(data)
    h = (0x9747B28C ^ length) & 0xFFFFFFFF
    for i in range(length // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    tail = data[length & ~3:]
    if tail:
        h ^= int.from_bytes(tail, "little")
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h


def partition(key, n):
    return (murmur2(key.encode("utf-8")) & 0x7FFFFFFF) % n


def type_tag(headers):
    tags = [h for h in headers if h["key"] == "__TypeId__"]
    if not tags or tags[-1]["value"] is None:
        return None
    return bytes(tags[-1]["value"]).decode("utf-8")


def classify(value, headers):
    """(reason, fields, event_ms) of a shared-topic record."""
    tag = type_tag(headers)
    valid, f = decode(value)
    ms = event_ms(f["timestamp"]) if valid else None
    if value is None:
        return "null_value", f, ms
    if tag not in ("full", "part"):
        return "unknown_type", f, ms
    if not valid:
        return "bad_json", f, ms
    if tag == "part":
        return "wrong_type", f, ms
    if ms is None:
        return "bad_timestamp", f, ms
    if ms < 0:
        return "negative_timestamp", f, ms
    if f["app"] is None or not LEGAL.fullmatch(PREFIX + f["app"]):
        return "bad_app", f, ms
    return None, f, ms


def distinct_records(records):
    """One dict per (topic, partition, offset)."""
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def route(records, partitions):
    """Router output rows of the distinct shared-topic records."""
    out = []
    for r in distinct_records(records):
        if r["topic"] != "common":
            continue
        reason, f, ms = classify(r["value"], r["headers"])
        if reason:
            out.append((r["partition"], r["offset"], reason, None, None, None, None, None, None))
            continue
        topic = PREFIX + f["app"]
        n = partitions.get(topic, 1)
        p = 0 if f["uri"] is None else partition(f["uri"], n)
        value = json.dumps({"uri": f["uri"], "ip": f["ip"], "timestamp": f["timestamp"]},
                           ensure_ascii=False, separators=(",", ":"))
        out.append((r["partition"], r["offset"], None, topic, p, f["uri"], value, "part", ms))
    return out


def hits(records):
    """(src_offset, app, uri, ip, timestamp, event_ms, record_ms) of routable shared-topic hits."""
    out = []
    for r in distinct_records(records):
        if r["topic"] != "common":
            continue
        reason, f, ms = classify(r["value"], r["headers"])
        if reason is None:
            out.append((r["offset"], f["app"], f["uri"], f["ip"], f["timestamp"], ms,
                        r["record_ms"]))
    return out


def publish_status(r):
    """(status, fields) of one request under the endpoint's checks, in order."""
    valid, f = decode(r["body"])
    media = (r["content_type"] or "").split(";", 1)[0].strip(" ").lower()
    if r["topic"] is None:
        return "missing_topic", f
    if r["content_type"] is None or not (media == "application/json" or media.endswith("+json")):
        return "bad_content_type", f
    if not valid:
        return "bad_body", f
    app = f["app"] if f["app"] is not None else "null"
    if not LEGAL.fullmatch(PREFIX + app):
        return "bad_app", f
    if not LEGAL.fullmatch(r["topic"]):
        return "bad_topic", f
    return "ok", f
