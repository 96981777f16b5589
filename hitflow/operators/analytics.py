"""Traffic analytics over routable hits of the shared topic.

Every function takes the output of :func:`hitflow.operators.routing.hits`
(one row per routable hit, with ``src_partition``, ``src_offset`` and the
decoded fields it needs) and aggregates it. Aggregations are partial first
(map-side) and shuffle only their keys; top-k reports trim each task's
candidates before the shuffle; per-client sessions are bucketed so a single
busy client is spread over many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitflow.functions.eventtime import OFFSET_MS, floor_ms, local_day
from hitflow.functions.names import app_topic

HOUR_MS = 3_600_000
QUARTER_MS = 900_000
WEEK_MS = 7 * 24 * HOUR_MS
# Event-time range per bucket when sessionizing a client's hits (one hour).
SESSION_BUCKET_MS = HOUR_MS
SESSION_GAP_MS = 30 * 60 * 1000


def hit_counts(hits: DataFrame) -> DataFrame:
    """Hits per app and URI; a null URI is its own group."""
    return hits.groupBy("app", "uri").agg(F.count(F.lit(1)).alias("hits"))


def _utf8_order(c: str):
    """Sort key that orders text by UTF-8 bytes."""
    return F.encode(F.col(c), "UTF-8")


def top_uris_per_app(hits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most hit URIs of each app, ties by URI in UTF-8 byte order, null last."""
    counts = hit_counts(hits)
    order = Window.partitionBy("app").orderBy(
        F.desc("hits"), _utf8_order("uri").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("app", F.col("rank").cast("int").alias("rank"), "uri", "hits"))


def top_ips_per_app(hits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest client IPs of each app with their share of the app's hits.

    Hits without an IP count in the app's total only. They rank last and are
    left out after ranking: both uses of the counts then share one aggregation.
    """
    no_ip = F.col("ip").isNull()
    order = Window.partitionBy("app").orderBy(no_ip, F.desc("hits"), _utf8_order("ip"))
    counts = hits.groupBy("app", "ip").agg(F.count(F.lit(1)).alias("hits"))
    top = counts.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= k) & ~no_ip)
    totals = counts.groupBy("app").agg(F.sum("hits").alias("_total"))
    return (top.join(totals, "app")
            .select("app", F.col("rank").cast("int").alias("rank"), "ip", "hits",
                    (F.col("hits") / F.col("_total")).alias("share")))


def distinct_ips_per_app(hits: DataFrame) -> DataFrame:
    """Exact hits and distinct non-null IPs per app."""
    return hits.groupBy("app").agg(F.count(F.lit(1)).alias("hits"),
                                   F.countDistinct("ip").alias("ips"))


def approx_distinct_ips_per_app(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact hits and a HyperLogLog++ estimate of distinct IPs per app, in bounded memory."""
    return hits.groupBy("app").agg(F.count(F.lit(1)).alias("hits"),
                                   F.approx_count_distinct("ip", rsd).alias("approx_ips"))


def _lateness(hits: DataFrame) -> DataFrame:
    return hits.withColumn("lateness_ms", F.col("record_ms") - F.col("event_ms"))


def approx_lateness_quantiles(hits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile lateness per app from a bounded-memory sketch."""
    q = F.percentile_approx("lateness_ms", [0.5, 0.9, 0.99], accuracy)
    return (_lateness(hits).groupBy("app").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("app", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def event_lateness(hits: DataFrame) -> DataFrame:
    """How long after their event time each app's hits reached the shared topic."""
    late = F.col("lateness_ms")
    return _lateness(hits).groupBy("app").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(late > HOUR_MS, 1)).alias("late_hits"),
        F.count(F.when(late < 0, 1)).alias("early_hits"),
        F.max(late).alias("max_lateness_ms"),
        F.avg(late).alias("avg_lateness_ms"))


def heavy_hitter_uris(hits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """URIs that draw at least ``min_share`` of all hits, with estimated counts.

    One aggregation keeps a frequent-items sketch of fixed size next to the
    total. At most ``1 / min_share`` URIs can reach the share.
    """
    most = int(1 / min_share)
    sketch = F.expr(f"approx_top_k(uri, {most}, {100 * most}) FILTER (WHERE uri IS NOT NULL)")
    found = hits.agg(F.count("*").alias("_total"), sketch.alias("_top")).select("_total", F.inline("_top"))
    return (found.where(F.col("count") >= F.lit(min_share) * F.col("_total"))
            .select(F.col("item").alias("uri"), F.col("count").alias("est_hits"),
                    (F.col("count") / F.col("_total")).alias("share")))


def daily_hit_counts(hits: DataFrame) -> DataFrame:
    """Hits and distinct URIs per app and event day, per app, and in total."""
    df = hits.select("app", "uri", local_day(F.col("event_ms")).alias("day"))
    rolled = df.rollup("app", "day").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("uri").alias("uris"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("app_day")).when(F.col("_gid") == 1, F.lit("app"))
             .otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "app", "day", "hits", "uris")


def hourly_hit_counts(hits: DataFrame) -> DataFrame:
    """Hits and distinct IPs per app in fixed one-hour event-time windows."""
    start = floor_ms(F.col("event_ms"), HOUR_MS)
    return (hits.groupBy("app", start.alias("_start"))
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("ip").alias("ips"))
            .select("app", F.timestamp_millis("_start").alias("window_start"), "hits", "ips"))


def sliding_hit_counts(hits: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = QUARTER_MS
                       ) -> DataFrame:
    """Hits per app in ``size_ms`` windows starting every ``slide_ms`` (UTC aligned)."""
    steps = size_ms // slide_ms
    last_start = floor_ms(F.col("event_ms"), slide_ms)
    starts = F.array(*[last_start - i * slide_ms for i in range(steps)])
    df = hits.select("app", F.explode(starts).alias("_start"))
    return (df.groupBy("app", "_start").agg(F.count(F.lit(1)).alias("hits"))
            .select("app", F.timestamp_millis("_start").alias("window_start"),
                    F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"), "hits"))


def ip_sessions(hits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each client IP that end after more than ``gap_ms`` without a hit.

    Sessions are first cut inside each hour, which spreads a busy client over
    many tasks, and reduced to one row per app. Only these rows are then put
    in order per client, to join what goes on across hours.
    """
    hour = ["ip", "_hour"]
    in_hour = Window.partitionBy(*hour).orderBy("event_ms")
    previous = F.lag("event_ms").over(in_hour)
    df = (hits.where(F.col("ip").isNotNull())
          .select("ip", "app", "event_ms", floor_ms(F.col("event_ms"), SESSION_BUCKET_MS).alias("_hour"))
          .withColumn("_new", F.when(previous.isNull() | (F.col("event_ms") - previous > gap_ms), F.col("event_ms")))
          .withColumn("_from", F.max("_new").over(in_hour)))
    parts = df.groupBy(*hour, "_from", "app").agg(F.max("event_ms").alias("_to"), F.count("*").alias("_hits"))

    in_order = Window.partitionBy("ip").orderBy("_from", "app")
    before = F.max("_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    joined = (parts.withColumn("_new", F.when(before.isNull() | (F.col("_from") - before > gap_ms), F.col("_from")))
              .withColumn("_start", F.max("_new").over(in_order)))
    return (joined.groupBy("ip", "_start")
            .agg(F.max("_to").alias("_end"), F.sum("_hits").alias("hits"), F.countDistinct("app").alias("apps"))
            .select("ip", F.timestamp_millis("_start").alias("session_start"),
                    F.timestamp_millis("_end").alias("session_end"), "hits", "apps"))


def hits_per_hour(hits: DataFrame) -> DataFrame:
    """Hits of each app in each UTC hour of arrival (``hour_ms``) that brought any."""
    return (hits.groupBy("app", floor_ms(F.col("record_ms"), HOUR_MS).alias("hour_ms"))
            .agg(F.count(F.lit(1)).alias("hits")))


def hourly_traffic_baseline(per_hour: DataFrame, weeks: int = 4) -> DataFrame:
    """Each app's hits in every hour next to the mean of the same hour in earlier weeks.

    Takes the output of :func:`hits_per_hour`. An app has a row for every hour
    from its first hit to the last hour of the table. Weeks before its first
    hour don't count; ``expected`` is null if none is left. Each hour's hits
    are sent on to the later hours that compare with them, so that one
    aggregation does all the work.
    """
    last = per_hour.agg(F.max("hour_ms")).scalar()
    firsts = per_hour.groupBy("app").agg(F.min("hour_ms").alias("first"))
    every_hour = firsts.select("app", F.explode(F.sequence("first", last, F.lit(HOUR_MS).cast("bigint"))).alias("hour_ms"), "first",
                               F.lit(0).alias("hits"), F.lit(0).alias("past"))
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks)).cast("array<bigint>")).alias("weeks")
    counted = per_hour.select("app", "hour_ms", "hits", later).select(
        "app", (F.col("hour_ms") + F.col("weeks") * WEEK_MS).alias("hour_ms"), F.lit(None).alias("first"),
        F.when(F.col("weeks") == 0, F.col("hits")).otherwise(0).alias("hits"),
        F.when(F.col("weeks") > 0, F.col("hits")).otherwise(0).alias("past"))
    total = every_hour.unionByName(counted).groupBy("app", "hour_ms").agg(
        F.max("first").alias("first"), F.sum("hits").alias("hits"), F.sum("past").alias("past"))
    compared = F.least(F.lit(weeks), F.floor((F.col("hour_ms") - F.col("first")) / WEEK_MS))
    return total.where(F.col("first").isNotNull()).select(
        "app", F.timestamp_millis("hour_ms").alias("hour_start"), "hits",
        F.when(compared > 0, F.col("past") / compared).alias("expected"))


def app_first_seen(hits: DataFrame) -> DataFrame:
    """When each app first and last appeared on the shared topic."""
    return hits.groupBy("app").agg(
        F.min("src_offset").alias("first_offset"),
        local_day(F.min("record_ms")).alias("first_day"),
        F.max("record_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("hits"))


def _normalized(c: str):
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def app_name_variants(hits: DataFrame) -> DataFrame:
    """Apps written in several forms that differ only in case or surrounding white space."""
    df = hits.select("app", _normalized("app").alias("norm"))
    return (df.groupBy("norm").agg(F.countDistinct("app").alias("forms"),
                                   F.count(F.lit(1)).alias("hits"),
                                   F.countDistinct(app_topic(F.col("app"))).alias("topics"))
            .where(F.col("forms") >= 2))


def uri_variants(hits: DataFrame) -> DataFrame:
    """URIs written in several forms that differ only in case or surrounding white space."""
    df = hits.where(F.col("uri").isNotNull()).select("uri", _normalized("uri").alias("norm"))
    return (df.groupBy("norm").agg(F.countDistinct("uri").alias("forms"),
                                   F.count(F.lit(1)).alias("hits"))
            .where(F.col("forms") >= 2))


def repeated_hits(hits: DataFrame) -> DataFrame:
    """Hit values stored under two or more offsets of the shared topic."""
    return (hits.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("src_offset").alias("first_offset"), F.max("src_offset").alias("last_offset"),
        (F.max("record_ms") - F.min("record_ms")).alias("span_ms"))
        .where(F.col("copies") >= 2))


def quarantine_summary(classified: DataFrame) -> DataFrame:
    """Rejected shared-topic records per append day (UTC+03:00) and reason."""
    df = classified.select(local_day(F.col("record_ms")).alias("day"), "reason")
    per_day = Window.partitionBy("day")
    counts = df.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    with_total = counts.withColumn("total", F.sum("rejected").over(per_day))
    return (with_total.where(F.col("reason").isNotNull())
            .withColumn("share", F.col("rejected") / F.col("total")))
