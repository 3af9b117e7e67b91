"""What subscribers get: identified constituents, and each month's changes.

Tickers change while a constituent stays the same, so both jobs follow renames:
a constituent is an index and the ticker that its rename chain ends with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions.lines import utc_date
from linefold.operators.chains import resolve
from linefold.operators.history import ORDER, PAIR
from linefold.plans.lookups import TICKER_CHAINS_SQL, distinct_renames, ticker_chains
from linefold.plans.notices import intervals_sql
from linefold.plans.quality import VISIBLE_CLASSIFIED_SQL, clean_lines
from linefold.session import scratch_path
from linefold.sources.tables import read_table

#: The first days of the months that are compared, each with the next.
MONTHS = [dt.date(2026 + month // 12, month % 12 + 1, 1) for month in range(13)]


def published_constituents(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge all feeds into constituents on current tickers, and identify their securities.

    Under ``path``, ``status=published`` gets those with a security listed on the
    day they were last received and ``status=held_back`` the others.  Each clean
    pair is in exactly one of them; both are returned.
    """
    out = path or scratch_path(spark, "constituents")
    chains = ticker_chains(spark, root).select("ticker", "current_ticker")
    current = F.coalesce("current_ticker", "ticker")
    # Reduced to one row per pair, then per constituent, before anything is looked up.
    last = F.max("received_at").alias("received_at")
    constituents = (clean_lines(spark, root, "received_at", once=False).groupBy(*PAIR).agg(last)
                    .join(chains, "ticker", "left").groupBy("index_code", current.alias("ticker"))
                    .agg(last).withColumn("day", utc_date("received_at")))
    securities = (read_table(spark, root, "securities", "security_id", "ticker", "security_name",
                             "listed_on", "delisted_on")
                  .join(chains, "ticker", "left").withColumn("now", current).drop("ticker"))
    held = ((F.col("ticker") == F.col("now")) & (F.col("listed_on") <= F.col("day"))
            & (F.col("delisted_on").isNull() | (F.col("delisted_on") >= F.col("day"))))
    security = F.max(F.when(F.col("security_id").isNotNull(), F.struct(
        "listed_on", -F.col("security_id"), "security_id", "security_name"))).alias("security")
    found = (constituents.join(securities, held, "left")
             .groupBy("index_code", "ticker", F.col("received_at").alias("last_received_at"))
             .agg(security).select("index_code", "ticker", "last_received_at",
                                   "security.security_id", "security.security_name"))
    status = F.when(F.col("security_id").isNull(), "held_back").otherwise("published")
    found.withColumn("status", status).write.partitionBy("status").parquet(out)
    return spark.read.schema(found.schema).parquet(out).select(*found.columns)


_CHAINS_CTE = TICKER_CHAINS_SQL.replace(
    "SELECT ticker, arg_max(new_ticker, steps) AS current_ticker",
    ", ch AS (SELECT ticker, arg_max(new_ticker, steps) AS current_ticker").replace(
    "FROM walk GROUP BY ticker\n", "FROM walk GROUP BY ticker)\n")

PUBLISHED_CONSTITUENTS_SQL = _CHAINS_CTE + VISIBLE_CLASSIFIED_SQL.replace("\nWITH ", ", ", 1) + """
, c AS (SELECT index_code, coalesce(current_ticker, ticker) AS ticker, max(received_at) AS last_received_at
        FROM cl LEFT JOIN ch USING (ticker) WHERE status = 'valid' GROUP BY ALL),
s AS (SELECT securities.*, coalesce(current_ticker, ticker) AS now
      FROM securities LEFT JOIN ch USING (ticker)),
j AS (SELECT c.*, s.security_id, s.security_name,
             row_number() OVER (PARTITION BY index_code, c.ticker
                                ORDER BY listed_on DESC NULLS LAST, security_id) AS k
      FROM c LEFT JOIN s ON s.now = c.ticker AND listed_on <= CAST(last_received_at AS DATE)
           AND (delisted_on IS NULL OR delisted_on >= CAST(last_received_at AS DATE)))
SELECT index_code, ticker, last_received_at, security_id, security_name FROM j WHERE k = 1
"""


def tickers_on(renames: DataFrame, days: list[dt.date]) -> DataFrame:
    """The name on each day of every ticker renamed by then: number of the day, ticker, name.

    A chain cut off at a day is the beginning of the whole chain.  So the renames
    known on each day are followed like chains of their own, all at once.
    """
    marked = lambda column: F.concat("on", F.lit(":"), column)
    by_day = F.array(*(F.when(F.col("effective_on") <= F.lit(day), F.lit(i))
                       for i, day in enumerate(days)))
    chains = resolve(renames.withColumn("on", F.explode(F.array_compact(by_day))).select(
        (F.col("change_id") * len(days) + F.col("on")).alias("change_id"), "effective_on",
        marked("old_ticker").alias("old_ticker"), marked("new_ticker").alias("new_ticker")))
    ticker = lambda column: F.regexp_replace(column, "^[0-9]+:", "")
    return chains.select(F.substring_index("ticker", ":", 1).cast("int").alias("on"),
                         ticker("ticker").alias("ticker"), ticker("current_ticker").alias("name"))


def monthly_constituent_changes(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Constituents that joined or left an index or changed their ticker, month by month of 2026.

    Writes one folder per month under ``path`` and returns all of them.
    """
    out = path or scratch_path(spark, "monthly-changes")
    notices = (read_table(spark, root, "constituent_events", *PAIR, "action", *ORDER)
               .where(F.col("action").isin("ADD", "DROP") & F.col("ticker").isNotNull()))
    start = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    latest = notices.groupBy(*PAIR).agg(*(
        F.max(F.when(F.col("effective_at") <= start(day), F.struct(*ORDER, "action"))).alias(f"m{i}")
        for i, day in enumerate(MONTHS)))
    on = F.array_compact(F.array(*(F.when(F.col(f"m{i}.action") == "ADD", F.lit(i))
                                   for i in range(len(MONTHS)))))
    members = latest.select(*PAIR, F.explode(on).alias("on"))

    renames = distinct_renames(spark, root)
    chains = resolve(renames).select("ticker", "current_ticker")
    named = (members.join(chains, "ticker", "left")
             .join(tickers_on(renames, MONTHS), ["on", "ticker"], "left"))
    name = F.coalesce("name", "ticker")
    names = F.array(*(F.min(F.when(F.col("on") == i, name)) for i in range(len(MONTHS))))
    by_month = F.array(*(F.struct(F.lit(day).alias("month"), F.col("names")[i].alias("old_ticker"),
                                  F.col("names")[i + 1].alias("new_ticker"))
                         for i, day in enumerate(MONTHS[:-1])))
    change = (F.when(F.col("old_ticker").isNull(), "added").when(F.col("new_ticker").isNull(), "removed")
              .otherwise("renamed"))
    changes = (named.groupBy("index_code", F.coalesce("current_ticker", "ticker").alias("current_ticker"))
               .agg(names.alias("names")).select("index_code", "current_ticker", F.inline(by_month))
               .where(~F.col("old_ticker").eqNullSafe(F.col("new_ticker")))
               .select("month", "index_code", "current_ticker", change.alias("change"),
                       "old_ticker", "new_ticker"))
    changes.write.partitionBy("month").parquet(out)
    return spark.read.schema(changes.schema).parquet(out).select(*changes.columns)


MONTHLY_CONSTITUENT_CHANGES_SQL = _CHAINS_CTE + intervals_sql("constituent_events") + """
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2027-01-02', INTERVAL 1 MONTH) t(d)),
m AS (SELECT day, index_code, coalesce(ch.current_ticker, ticker) AS current_ticker,
             min(coalesce((SELECT arg_max(new_ticker, steps) FROM walk
                           WHERE walk.ticker = iv.ticker AND eff <= day), ticker)) AS name
      FROM days JOIN iv ON valid_from <= CAST(day AS TIMESTAMPTZ)
                       AND (valid_to IS NULL OR valid_to > CAST(day AS TIMESTAMPTZ))
      LEFT JOIN ch USING (ticker) GROUP BY ALL),
pairs AS (SELECT coalesce(a.day, CAST(b.day - INTERVAL 1 MONTH AS DATE)) AS month,
                 coalesce(a.index_code, b.index_code) AS index_code,
                 coalesce(a.current_ticker, b.current_ticker) AS current_ticker,
                 a.name AS old_ticker, b.name AS new_ticker
          FROM m a FULL JOIN m b ON b.day = a.day + INTERVAL 1 MONTH
               AND a.index_code = b.index_code AND a.current_ticker = b.current_ticker)
SELECT month, index_code, current_ticker,
       CASE WHEN old_ticker IS NULL THEN 'added' WHEN new_ticker IS NULL THEN 'removed'
            ELSE 'renamed' END AS change, old_ticker, new_ticker
FROM pairs WHERE old_ticker IS DISTINCT FROM new_ticker
  AND month BETWEEN DATE '2026-01-01' AND DATE '2026-12-01'
"""
