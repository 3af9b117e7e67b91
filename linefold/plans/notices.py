"""Jobs over the change-notice table: histories, snapshots, turnover, upserts.

Notices are ``constituent_events`` rows; rows sharing an event_id are one
notice delivered twice.  Times are UTC instants and every derived date is a
UTC calendar date (``utc_date``), whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefold.functions.lines import utc_date
from linefold.operators.history import PAIR, members_at, membership_intervals
from linefold.sources.tables import notices, pair_notices, read_table

UTC = dt.timezone.utc
AS_OF = "2026-07-01 00:00:00"
KNOWN_AT = "2026-06-15 00:00:00"
YEAR_START = dt.datetime(2026, 1, 1, tzinfo=UTC)
YEAR_END = dt.datetime(2027, 1, 1, tzinfo=UTC)


def instant(text: str) -> F.Column:
    """A UTC instant literal, independent of the session time zone."""
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=UTC))


# SQL for the intervals of membership_history, over a relation of notices.
def intervals_sql(source: str) -> str:
    return f"""
, n AS (SELECT DISTINCT ON (event_id) * FROM {source}
        WHERE ticker IS NOT NULL AND action IN ('ADD', 'DROP')),
o AS (SELECT *, lag(action) OVER (PARTITION BY index_code, ticker
                ORDER BY effective_at, published_at, event_id) AS prev FROM n),
tr AS (SELECT *, CASE WHEN action = 'ADD' THEN 'start' ELSE 'end' END AS kind FROM o
       WHERE (action = 'ADD' AND (prev IS NULL OR prev <> 'ADD'))
          OR (action = 'DROP' AND prev = 'ADD')),
sp AS (SELECT index_code, ticker, kind, effective_at AS valid_from,
              lead(effective_at) OVER (PARTITION BY index_code, ticker
                ORDER BY effective_at, published_at, event_id) AS valid_to FROM tr),
iv AS (SELECT index_code, ticker, valid_from, valid_to FROM sp
       WHERE kind = 'start' AND (valid_to IS NULL OR valid_to <> valid_from))
"""


def history(spark: SparkSession, root: str) -> DataFrame:
    """One row per continuous membership period of each (index, ticker)."""
    return membership_intervals(pair_notices(spark, root))


HISTORY_SQL = "WITH x AS (SELECT 1)" + intervals_sql("constituent_events") + "SELECT * FROM iv"


def members_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Members of every index at 2026-07-01 00:00 UTC."""
    return members_at(membership_intervals(pair_notices(spark, root)), AS_OF)


MEMBERS_AS_OF_SQL = HISTORY_SQL.replace(
    "SELECT * FROM iv",
    "SELECT index_code, ticker, valid_from AS member_since FROM iv "
    "WHERE valid_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00' "
    "AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-07-01 00:00:00+00')")


def members_as_known_at(spark: SparkSession, root: str) -> DataFrame:
    """Members at 2026-07-01 as known from notices published by 2026-06-15."""
    known = pair_notices(spark, root).where(F.col("published_at") <= instant(KNOWN_AT))
    return members_at(membership_intervals(known), AS_OF)


MEMBERS_AS_KNOWN_AT_SQL = (
    "WITH kn AS (SELECT * FROM constituent_events "
    "WHERE published_at <= TIMESTAMPTZ '2026-06-15 00:00:00+00')"
    + intervals_sql("kn")
    + "SELECT index_code, ticker, valid_from AS member_since FROM iv "
    "WHERE valid_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00' "
    "AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-07-01 00:00:00+00')")


def daily_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Members of each index at the end of every day of 2026.

    Each interval adds +1 on the day it starts and -1 on the day it ends, so
    a day's count is the running sum of the deltas: intervals are never
    exploded into days.  Deltas before 2026 are folded into 2026-01-01.
    """
    iv = membership_intervals(pair_notices(spark, root))
    first, last = F.lit("2026-01-01").cast("date"), F.lit("2026-12-31").cast("date")
    # One pass over the intervals: +1 on the start day, -1 on the end day.
    marks = F.filter(F.array(
        F.struct(utc_date("valid_from").alias("day"), F.lit(1).alias("d")),
        F.when(F.col("valid_to").isNotNull(),
               F.struct(utc_date("valid_to").alias("day"), F.lit(-1).alias("d")))),
        lambda m: m.isNotNull())
    deltas = (iv.select("index_code", F.explode(marks).alias("m"))
              .select("index_code", "m.day", "m.d")
              .where(F.col("day") <= last)
              .withColumn("day", F.greatest(F.col("day"), first))
              .groupBy("index_code", "day").agg(F.sum("d").alias("d")))
    codes = read_table(spark, root, "constituent_events", "index_code").distinct()
    days = codes.select("index_code", F.explode(
        F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("day"))
    w = Window.partitionBy("index_code").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = days.join(deltas, ["index_code", "day"], "left")
    members = F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w).cast("bigint")
    return filled.select("index_code", "day", members.alias("members"))


DAILY_SIZES_SQL = "WITH x AS (SELECT 1)" + intervals_sql("constituent_events") + """
, codes AS (SELECT DISTINCT index_code FROM constituent_events),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT c.index_code, days.day,
  (SELECT count(*) FROM iv WHERE iv.index_code = c.index_code
     AND iv.valid_from < CAST(days.day + INTERVAL 1 DAY AS TIMESTAMPTZ)
     AND (iv.valid_to IS NULL OR iv.valid_to >= CAST(days.day + INTERVAL 1 DAY AS TIMESTAMPTZ))) AS members
FROM codes c, days
"""


def turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per index and quarter: additions and removals that changed membership."""
    iv = membership_intervals(pair_notices(spark, root))
    # One pass over the intervals: an addition at the start, a removal at the end.
    marks = F.filter(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("a"), F.lit(0).alias("r")),
        F.when(F.col("valid_to").isNotNull(),
               F.struct(F.col("valid_to").alias("at"), F.lit(0).alias("a"), F.lit(1).alias("r")))),
        lambda m: m.isNotNull())
    both = iv.select("index_code", F.explode(marks).alias("m")).select("index_code", "m.at", "m.a", "m.r")
    return (both.groupBy("index_code", F.trunc(utc_date("at"), "quarter").alias("quarter"))
            .agg(F.sum("a").cast("bigint").alias("adds"), F.sum("r").cast("bigint").alias("drops")))


TURNOVER_SQL = "WITH x AS (SELECT 1)" + intervals_sql("constituent_events") + """
, ev AS (SELECT index_code, valid_from AS ts, 1 AS a, 0 AS r FROM iv
         UNION ALL SELECT index_code, valid_to, 0, 1 FROM iv WHERE valid_to IS NOT NULL)
SELECT index_code, CAST(date_trunc('quarter', ts) AS DATE) AS quarter,
       CAST(sum(a) AS BIGINT) AS adds, CAST(sum(r) AS BIGINT) AS drops
FROM ev GROUP BY ALL
"""


def late_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notices published more than a day after they took effect."""
    ev = notices(spark, root)
    delay_us = F.unix_micros("published_at") - F.unix_micros("effective_at")
    return (ev.where(delay_us > F.lit(24 * 3600 * 1_000_000))
            .select("event_id", "index_code", "ticker", "effective_at", "published_at",
                    (delay_us / F.lit(3600.0 * 1_000_000)).alias("delay_hours")))


LATE_NOTICES_SQL = """
SELECT event_id, index_code, ticker, effective_at, published_at,
       (epoch_us(published_at) - epoch_us(effective_at)) / 3600000000.0 AS delay_hours
FROM (SELECT DISTINCT ON (event_id) * FROM constituent_events)
WHERE epoch_us(published_at) - epoch_us(effective_at) > 86400000000
"""


def conflicting(spark: SparkSession, root: str) -> DataFrame:
    """(index, ticker, effective time) with both ADD and DROP notices."""
    ev = read_table(spark, root, "constituent_events", "event_id", "index_code", "ticker",
                    "action", "effective_at", "source")
    ev = ev.where(F.col("ticker").isNotNull()).distinct()
    agg = (ev.groupBy("index_code", "ticker", "effective_at")
           .agg(F.count(F.when(F.col("action") == "ADD", 1)).alias("adds"),
                F.count(F.when(F.col("action") == "DROP", 1)).alias("drops"),
                F.sort_array(F.collect_set("source")).alias("sources")))
    return agg.where((F.col("adds") > 0) & (F.col("drops") > 0))


CONFLICTING_SQL = """
SELECT index_code, ticker, effective_at,
       count(*) FILTER (WHERE action = 'ADD') AS adds,
       count(*) FILTER (WHERE action = 'DROP') AS drops,
       coalesce(list_sort(list(DISTINCT source) FILTER (WHERE source IS NOT NULL)), []) AS sources
FROM (SELECT DISTINCT ON (event_id) * FROM constituent_events WHERE ticker IS NOT NULL)
GROUP BY index_code, ticker, effective_at
HAVING count(*) FILTER (WHERE action = 'ADD') > 0 AND count(*) FILTER (WHERE action = 'DROP') > 0
"""


def days_in_force_2026(spark: SparkSession, root: str) -> DataFrame:
    """Per membership: total days in force during 2026 and its interval count."""
    iv = membership_intervals(pair_notices(spark, root))
    lo, hi = F.lit(YEAR_START), F.lit(YEAR_END)
    start = F.greatest(F.col("valid_from"), lo)
    end = F.least(F.coalesce(F.col("valid_to"), hi), hi)
    secs = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
    clipped = iv.select(*PAIR, secs.alias("secs")).where(F.col("secs") > 0)
    return (clipped.groupBy(*PAIR)
            .agg((F.sum("secs") / F.lit(86400.0)).alias("days"),
                 F.count(F.lit(1)).alias("intervals")))


DAYS_IN_FORCE_SQL = "WITH x AS (SELECT 1)" + intervals_sql("constituent_events") + """
, c AS (SELECT index_code, ticker,
          (epoch_us(least(coalesce(valid_to, TIMESTAMPTZ '2027-01-01 00:00:00+00'), TIMESTAMPTZ '2027-01-01 00:00:00+00'))
           - epoch_us(greatest(valid_from, TIMESTAMPTZ '2026-01-01 00:00:00+00'))) / 1000000.0 AS secs
        FROM iv)
SELECT index_code, ticker, sum(secs) / 86400.0 AS days, count(*) AS intervals
FROM c WHERE secs > 0 GROUP BY index_code, ticker
"""


def collapse_membership(table: DataFrame) -> DataFrame:
    """One row per (index_code, ticker) of the membership table.

    first_seen the minimum, last_seen the maximum, source_file_id that of a
    row with the latest last_seen, ties to the larger id (NULL lowest).
    """
    pick = F.max(F.struct("last_seen", F.coalesce("source_file_id", F.lit(-(2 ** 63))).alias("k"),
                          "source_file_id"))
    return (table.groupBy(*PAIR)
            .agg(F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"),
                 pick.alias("pick"))
            .select(*PAIR, "first_seen", "last_seen", F.col("pick.source_file_id").alias("source_file_id")))


def apply_notices(table: DataFrame, pair_notice_rows: DataFrame) -> DataFrame:
    """The membership table after applying all notices.

    Pairs without notices stay as they are (collapsed); pairs whose final
    state is not member are deleted; member pairs stay or are inserted with
    first_seen widened to the open interval's start date and last_seen to
    the date of the pair's latest notice.  Deterministic and idempotent:
    applying the same notices again gives the same table.
    """
    iv = membership_intervals(pair_notice_rows)
    open_iv = iv.where(F.col("valid_to").isNull()).select(
        *PAIR, utc_date("valid_from").alias("open_from"))
    latest = (pair_notice_rows.groupBy(*PAIR)
              .agg(utc_date(F.max("effective_at")).alias("latest")))
    state = latest.join(open_iv, list(PAIR), "left")
    return with_notice_state(collapse_membership(table), state)


def with_notice_state(current: DataFrame, state: DataFrame) -> DataFrame:
    """Apply what notices say of each pair (open_from, latest) to a table with one row per pair."""
    joined = current.join(state, list(PAIR), "full_outer")
    has_notice = F.col("latest").isNotNull()
    keep = ~has_notice | F.col("open_from").isNotNull()
    first_seen = F.when(has_notice, F.least("first_seen", "open_from")).otherwise(F.col("first_seen"))
    last_seen = F.when(has_notice, F.greatest("last_seen", "latest")).otherwise(F.col("last_seen"))
    return joined.where(keep).select(*PAIR, first_seen.alias("first_seen"),
                                     last_seen.alias("last_seen"), "source_file_id")


def membership_after_notices(spark: SparkSession, root: str) -> DataFrame:
    """Apply every change notice to the membership table and write the result.

    The new table is written under the shared checkpoint folder and read
    back, so the returned frame is the committed table.
    """
    from linefold.sinks.tables import write_table
    table = read_table(spark, root, "membership", "index_code", "ticker", "first_seen",
                       "last_seen", "source_file_id")
    result = apply_notices(table, pair_notices(spark, root))
    return write_table(spark, result, "membership-after-notices")


MEMBERSHIP_AFTER_NOTICES_SQL = "WITH x AS (SELECT 1)" + intervals_sql("constituent_events") + """
, t AS (SELECT index_code, ticker, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
          arg_max({'s': source_file_id}, (last_seen, coalesce(source_file_id, -9223372036854775808)))['s'] AS source_file_id
        FROM membership GROUP BY index_code, ticker),
lt AS (SELECT index_code, ticker, CAST(max(effective_at) AS DATE) AS latest FROM n GROUP BY ALL),
op AS (SELECT index_code, ticker, CAST(valid_from AS DATE) AS open_from FROM iv WHERE valid_to IS NULL),
st AS (SELECT lt.*, op.open_from FROM lt LEFT JOIN op USING (index_code, ticker))
SELECT index_code, ticker,
  CASE WHEN st.latest IS NULL THEN t.first_seen ELSE least(t.first_seen, st.open_from) END,
  CASE WHEN st.latest IS NULL THEN t.last_seen ELSE greatest(t.last_seen, st.latest) END,
  t.source_file_id
FROM t FULL OUTER JOIN st USING (index_code, ticker)
WHERE st.latest IS NULL OR st.open_from IS NOT NULL
"""


def survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of new constituents that stay longer than so many days, per index provider.

    Memberships still running are counted as long as they have run and never as
    ended, so they don't bias the estimate (the product-limit estimator).
    """
    now = read_table(spark, root, "constituent_events", "effective_at").select(F.max("effective_at")).scalar()
    length = F.unix_micros(F.coalesce("valid_to", now)) - F.unix_micros("valid_from")
    providers = read_table(spark, root, "indexes", "index_code", "provider")
    by_length = (membership_intervals(pair_notices(spark, root)).join(providers, "index_code", "left")
                 .groupBy("provider", F.floor(length / 8.64e10).alias("days"))
                 .agg(F.count("*").alias("n"), F.count("valid_to").alias("ended")))
    shorter = Window.partitionBy("provider").orderBy("days")
    longer = Window.partitionBy("provider").orderBy(F.desc("days"))
    return (by_length.withColumn("at_risk", F.sum("n").over(longer)).where("ended > 0")
            .select("provider", "days", "at_risk", "ended",
                    F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("survival")))


SURVIVAL_SQL = "WITH x AS (SELECT 1)" + intervals_sql("constituent_events") + """
, m AS (SELECT provider, valid_to IS NOT NULL AS ended,
               (epoch_us(coalesce(valid_to, (SELECT max(effective_at) FROM constituent_events)))
                - epoch_us(valid_from)) // 86400000000 AS days
        FROM iv LEFT JOIN indexes USING (index_code)),
r AS (SELECT provider, days, count(*) FILTER (WHERE ended) AS ended,
             (SELECT count(*) FROM m b WHERE b.days >= m.days
              AND b.provider IS NOT DISTINCT FROM m.provider) AS at_risk
      FROM m GROUP BY provider, days HAVING count(*) FILTER (WHERE ended) > 0)
SELECT provider, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY provider ORDER BY days) AS survival
FROM r
"""
