"""Order-dependent work inside groups that may be very large.

Gaps between offsets, sessions of a client and chains of retried requests
all need "the row just before this one" within a group. A plain window over
the group puts a whole group into one task, and one partition of the shared
topic or one busy client can hold a large share of all rows.

These helpers split every group into buckets of its ordering value. Rows are
compared with their predecessor inside the bucket, and the first row of each
bucket takes the last row of the previous non-empty bucket from a small
per-bucket summary. The summary has one row per (group, bucket), so even the
largest group is spread over as many tasks as it has buckets, and the result
is exact whatever the bucket width.
"""

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(order: str, width: int) -> Column:
    o = F.col(order)
    return ((o - F.pmod(o, F.lit(width))) / width).cast("bigint")


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], extra: Sequence[str]):
    """Left join on keys that may be null (nulls equal nulls) plus non-null ``extra`` columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in [*keys, *extra]],
                           *[c for c in right.columns if c not in (*keys, *extra)])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    cond += [left[k] == renamed[f"_r_{k}"] for k in extra]
    joined = left.join(renamed, reduce(lambda a, b: a & b, cond), "left")
    return joined.drop(*[f"_r_{k}" for k in [*keys, *extra]])


def with_previous(df: DataFrame, keys: Sequence[str], order: str, tiebreak: str,
                  bucket_width: int) -> DataFrame:
    """Add ``_prev``: ``struct(order, tiebreak)`` of the previous row within ``keys``.

    Rows are ordered by ``order`` then ``tiebreak`` (both BIGINT, the pair
    unique within a group); ``_prev`` is null for a group's first row. Keys
    may be null; null keys form their own group. ``_bucket`` is kept.
    """
    pos = F.struct(F.col(order).alias("o"), F.col(tiebreak).alias("t"))
    df = df.withColumn("_bucket", _bucket(order, bucket_width)).withColumn("_pos", pos)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order, tiebreak)
    df = df.withColumn("_prev_in", F.lag("_pos").over(in_bucket))
    last = df.groupBy(*keys, "_bucket").agg(F.max("_pos").alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(by_bucket).alias("_carry"))
    out = _join_on_keys(df, carry, keys, ["_bucket"])
    return out.withColumn("_prev", F.coalesce("_prev_in", "_carry")).drop("_prev_in", "_carry")


def gap_sessions(df: DataFrame, keys: Sequence[str], order: str, tiebreak: str, gap: int,
                 bucket_width: int) -> DataFrame:
    """Split each group into sessions that break after more than ``gap`` between rows.

    Adds ``_prev`` (as in :func:`with_previous`), ``_is_start`` and
    ``_session``: ``struct(o, t)`` of the row that starts the row's session.
    """
    df = with_previous(df, keys, order, tiebreak, bucket_width)
    starts = df["_prev"].isNull() | ((F.col(order) - F.col("_prev.o")) > gap)
    df = df.withColumn("_is_start", starts).withColumn("_start", F.when(starts, F.col("_pos")))
    running = (Window.partitionBy(*keys, "_bucket").orderBy(order, tiebreak)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_session_in", F.max("_start").over(running))
    per_bucket = df.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_bucket_start"))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, "_bucket",
                              F.max("_bucket_start").over(earlier).alias("_carry_start"))
    out = _join_on_keys(df, carry, keys, ["_bucket"])
    return (out.withColumn("_session", F.coalesce("_session_in", "_carry_start"))
            .drop("_start", "_session_in", "_carry_start"))


def with_earlier_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                     value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` of the rows before each row within ``keys``.

    It is null for a group's first row. ``bucket`` must not decrease along ``order``.
    """
    df = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_max_in", F.max(value).over(before))
    tops = df.groupBy(*keys, "_bucket").agg(F.max(value).alias("_top"))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = tops.select(*keys, "_bucket", F.max("_top").over(earlier).alias("_carry_max"))
    out = _join_on_keys(df, carry, keys, ["_bucket"])
    return out.withColumn(name, F.greatest("_max_in", "_carry_max")).drop("_max_in", "_carry_max", "_bucket")


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                name: str) -> DataFrame:
    """Add ``name``: 0-based position of each row within ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order`` (for example the first
    ordering column divided into ranges). Rows are numbered inside each
    bucket and shifted by the number of rows in earlier buckets.
    """
    df = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    df = df.withColumn("_rn_in", F.row_number().over(in_bucket) - 1)
    counts = df.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    base = counts.select(*keys, "_bucket",
                         F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    out = _join_on_keys(df, base, keys, ["_bucket"])
    return out.withColumn(name, (F.col("_rn_in") + F.col("_base")).cast("bigint")).drop(
        "_rn_in", "_base", "_bucket")
