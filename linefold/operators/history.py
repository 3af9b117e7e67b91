"""Membership intervals from ADD/DROP change notices.

A pair (index_code, ticker) is a member after an ADD and not after a DROP; an
ADD while a member or a DROP while not changes nothing.  So the state after a
notice is simply its action, and the state before it is the previous
notice's action (not a member before the first).  Interval starts are ADDs
whose predecessor is not an ADD; ends are DROPs whose predecessor is an ADD;
each start is closed by the next transition.

Predecessors and successors come from ``neighbor``, which never puts all of
one pair's notices in one task: rows are ordered inside (pair, hour)
buckets, and each bucket's first (or last) row takes its neighbor from the
adjacent non-empty bucket of the same pair, found by a window over
one-row-per-bucket summaries.  A pair with a huge share of all notices is
thus spread over as many tasks as it has busy hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ("index_code", "ticker")
ORDER = ("effective_at", "published_at", "event_id")
BUCKET_MICROS = 3600 * 1_000_000


def neighbor(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...], value: str,
             out: str, bucket: F.Column, after: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the previous row (next row if ``after``) of
    the same ``keys`` in ``order``, NULL at the edge.

    ``bucket`` must not decrease along ``order`` within ``keys``.
    """
    b = df.withColumn("__b", bucket)
    inner = Window.partitionBy(*keys, "__b").orderBy(*order)
    near = (F.lead if after else F.lag)(value).over(inner)
    # Rows stay hash-partitioned by (keys, bucket) from the window on, so the
    # bucket summary and the join back shuffle only one row per bucket.
    with_near = b.withColumn("__n", near)
    # The summary reads the window's output (__n), which keeps it above the
    # window's exchange instead of shuffling every row again.
    edge_row = F.struct(*order, F.col(value).alias("__v"), F.col("__n"))
    edge = (F.min if after else F.max)(edge_row)
    summary = (with_near.groupBy(*keys, "__b").agg(edge.alias("__e"))
               .select(*keys, "__b", F.col("__e.__v").alias("__ev")))
    across = Window.partitionBy(*keys).orderBy("__b")
    bridged = summary.select(*keys, "__b",
                             (F.lead if after else F.lag)("__ev").over(across).alias("__x"))
    joined = with_near.join(bridged, [*keys, "__b"])
    return joined.withColumn(out, F.coalesce("__n", "__x")).drop("__b", "__n", "__x")


def _hour(col: str) -> F.Column:
    return F.floor(F.unix_micros(col) / F.lit(BUCKET_MICROS))


def transitions(notices: DataFrame) -> DataFrame:
    """Notices that change membership: kind 'start' (ADD) or 'end' (DROP)."""
    acts = notices.where(F.col("action").isin("ADD", "DROP")).select(*PAIR, "action", *ORDER)
    with_prev = neighbor(acts, PAIR, ORDER, "action", "prev", _hour("effective_at"))
    is_start = (F.col("action") == "ADD") & (F.col("prev").isNull() | (F.col("prev") != "ADD"))
    is_end = (F.col("action") == "DROP") & (F.col("prev") == "ADD")
    return (with_prev.where(is_start | is_end)
            .withColumn("kind", F.when(is_start, F.lit("start")).otherwise(F.lit("end")))
            .drop("prev"))


def membership_intervals(notices: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per membership interval: valid_from, valid_to (NULL while open).

    ``notices`` needs index_code, ticker, action, effective_at, published_at
    and event_id, one row per notice.  Zero-length intervals are dropped
    unless ``keep_empty``.
    """
    tr = transitions(notices)
    with_next = neighbor(tr, PAIR, ORDER, "effective_at", "valid_to", _hour("effective_at"),
                         after=True)
    spans = (with_next.where(F.col("kind") == "start")
             .select(*PAIR, F.col("effective_at").alias("valid_from"), "valid_to"))
    if not keep_empty:
        spans = spans.where(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("valid_from")))
    return spans


def members_at(intervals: DataFrame, at: str) -> DataFrame:
    """Pairs whose interval contains ``at`` (UTC, 'YYYY-MM-DD HH:MM:SS'), with member_since."""
    t = F.lit(dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc))
    inside = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return intervals.where(inside).select(*PAIR, F.col("valid_from").alias("member_since"))
