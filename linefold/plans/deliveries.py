"""Jobs over the delivery log (feed_files): gaps, arrival sessions and notice lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefold.functions.lines import utc_date
from linefold.plans.feeds import VISIBLE_LINES_SQL
from linefold.plans.quality import VISIBLE_CLASSIFIED_SQL, clean_lines
from linefold.sources.tables import read_table, visible_files, visible_lines

SESSION_GAP = "5 hours 59 minutes 59 seconds 999 milliseconds 999 microseconds"


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of two or more days of 2026 on which a feed received no file.

    Delivery days are made distinct per feed and bracketed by the days just
    outside 2026; each gap lies between two consecutive delivery days (one
    ``lag`` per feed over at most 367 days).
    """
    lo, hi = F.lit("2025-12-31").cast("date"), F.lit("2027-01-01").cast("date")
    files = read_table(spark, root, "feed_files", "feed", "received_at")
    day = F.least(F.greatest(utc_date("received_at"), lo), hi)
    days = files.select("feed", day.alias("day"))
    feeds = days.select("feed").distinct()
    edges = feeds.select("feed", F.explode(F.array(lo, hi)).alias("day"))
    all_days = days.unionByName(edges).distinct()
    w = Window.partitionBy("feed").orderBy("day")
    prev = all_days.select("feed", "day", F.lag("day").over(w).alias("prev"))
    gap = F.datediff("day", "prev") - 1
    return (prev.where(gap >= 2)
            .select("feed", F.date_add("prev", 1).alias("gap_start"),
                    F.date_sub("day", 1).alias("gap_end"), gap.cast("int").alias("days")))


DELIVERY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT feed, least(greatest(CAST(received_at AS DATE), DATE '2025-12-31'), DATE '2027-01-01') AS day
           FROM feed_files
           UNION SELECT DISTINCT feed, DATE '2025-12-31' FROM feed_files
           UNION SELECT DISTINCT feed, DATE '2027-01-01' FROM feed_files),
p AS (SELECT feed, day, lag(day) OVER (PARTITION BY feed ORDER BY day) AS prev FROM d)
SELECT feed, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(day - prev - 1 AS INTEGER) AS days
FROM p WHERE day - prev - 1 >= 2
"""


def arrival_sessions(files: DataFrame) -> DataFrame:
    """Sessions of each feed's arrivals, split by six quiet hours.

    A file joins a session when it arrives less than six hours after the
    previous one.  Spark's session window also joins at exactly its gap, so
    the gap is a microsecond shorter and the end is moved back.
    """
    sess = (files.groupBy("feed", F.session_window("received_at", SESSION_GAP).alias("s"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")))
    return sess.select("feed", F.col("s.start").alias("session_start"),
                       (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                       "files", F.col("bytes").cast("bigint").alias("bytes"))


def feed_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Arrival sessions over the whole delivery log (batch form)."""
    return arrival_sessions(read_table(spark, root, "feed_files", "feed", "received_at", "size_bytes"))


FEED_SESSIONS_SQL = """
WITH o AS (SELECT feed, received_at, size_bytes,
             CASE WHEN lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) IS NULL
                    OR received_at >= lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) + INTERVAL 6 HOUR
                  THEN 1 ELSE 0 END AS new_s FROM feed_files),
g AS (SELECT *, sum(new_s) OVER (PARTITION BY feed ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT feed, min(received_at) AS session_start, max(received_at) + INTERVAL 6 HOUR AS session_end,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM g GROUP BY feed, sid
"""


def notice_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hours from an addition taking effect to each feed's first file that lists the pair.

    One row per ADD notice and feed.  Files received before the notice takes
    effect do not count; without a later one the file, time and delay are null.
    Notices and listings of a pair are read backwards in time, so each notice
    finds the earliest listing that follows it.
    """
    pair = ["feed", "index_code", "ticker"]
    listings = (clean_lines(spark, root, "feed", "received_at", once=False)
                .groupBy(*pair, F.col("received_at").alias("at")).agg(F.min("file_id").alias("file_id"))
                .withColumn("listing", F.struct("at", "file_id")))
    feeds = visible_files(spark, root, "feed").select(F.collect_set("feed")).scalar()
    notices = (read_table(spark, root, "constituent_events", "event_id", "index_code", "ticker",
                          "action", "effective_at")
               .where("action = 'ADD' AND ticker IS NOT NULL").distinct()
               .withColumn("feeds", feeds).withColumn("feed", F.explode("feeds"))
               .select("event_id", *pair, F.col("effective_at").alias("at")))
    backwards = (Window.partitionBy(*pair).orderBy(F.desc("at"), F.col("event_id").asc_nulls_first())
                 .rowsBetween(Window.unboundedPreceding, 0))
    found = (notices.unionByName(listings.drop("file_id"), allowMissingColumns=True)
             .withColumn("first", F.last("listing", ignorenulls=True).over(backwards))
             .where("event_id IS NOT NULL"))
    delay = (F.unix_micros("first.at") - F.unix_micros("at")) / 3.6e9
    return found.select("feed", "event_id", "index_code", "ticker", F.col("at").alias("effective_at"),
                        F.col("first.at").alias("first_received_at"),
                        F.col("first.file_id").alias("first_file_id"), delay.alias("delay_hours"))


NOTICE_LAG_SQL = VISIBLE_CLASSIFIED_SQL + """
, s AS (SELECT DISTINCT feed, index_code, ticker, received_at, file_id FROM cl WHERE status = 'valid'),
n AS (SELECT DISTINCT event_id, index_code, ticker, effective_at FROM constituent_events
      WHERE action = 'ADD' AND ticker IS NOT NULL),
f AS (SELECT DISTINCT feed FROM vf),
j AS (SELECT f.feed, n.*, s.received_at, s.file_id,
             row_number() OVER (PARTITION BY f.feed, event_id ORDER BY s.received_at, s.file_id) AS k
      FROM n CROSS JOIN f LEFT JOIN s ON s.feed = f.feed AND s.index_code = n.index_code
           AND s.ticker = n.ticker AND s.received_at >= n.effective_at)
SELECT feed, event_id, index_code, ticker, effective_at, received_at AS first_received_at,
       file_id AS first_file_id, (epoch_us(received_at) - epoch_us(effective_at)) / 3.6e9 AS delay_hours
FROM j WHERE k = 1
"""


def contributions(spark: SparkSession, root: str) -> DataFrame:
    """Per visible file: its lines, distinct lines, and those that no earlier file has.

    A line is credited to the first file that holds it.  Files come in order of
    receipt, ties by file_id; those without lines have counts of 0.
    """
    files = visible_files(spark, root, "feed", "received_at")
    held = (visible_lines(spark, root, "received_at").groupBy("file_id", "received_at", "line")
            .agg(F.count("*").alias("n")))
    counts = held.groupBy("file_id").agg(F.sum("n").alias("lines"), F.count("*").alias("distinct_lines"))
    news = (held.groupBy("line").agg(F.min(F.struct("received_at", "file_id")).alias("first"))
            .groupBy(F.col("first.file_id").alias("file_id")).agg(F.count("*").alias("new_lines")))
    return (files.join(counts, "file_id", "left").join(news, "file_id", "left")
            .na.fill(0, ["lines", "distinct_lines", "new_lines"]))


CONTRIBUTIONS_SQL = VISIBLE_LINES_SQL + """
, firsts AS (SELECT arg_min(file_id, (received_at, file_id)) AS file_id
             FROM vl JOIN vf USING (file_id) GROUP BY line)
SELECT file_id, feed, received_at,
       (SELECT count(*) FROM vl WHERE vl.file_id = vf.file_id) AS lines,
       (SELECT count(DISTINCT line) FROM vl WHERE vl.file_id = vf.file_id) AS distinct_lines,
       (SELECT count(*) FROM firsts WHERE firsts.file_id = vf.file_id) AS new_lines
FROM vf
"""
