"""Jobs joining memberships with the security master and the rename list.

``securities`` and ``ticker_changes`` are reference tables.  While they are
small, the planner broadcasts them and the large membership side need not
shuffle to meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.operators.chains import resolve
from linefold.sources.tables import read_table


def distinct_renames(spark: SparkSession, root: str) -> DataFrame:
    return (read_table(spark, root, "ticker_changes", "change_id", "old_ticker",
                       "new_ticker", "effective_on")
            .distinct())


def ticker_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each old ticker's latest ticker after following its renames."""
    return resolve(distinct_renames(spark, root))


# Recursive walk of the same rule, for checking.
TICKER_CHAINS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT ON (change_id) change_id, old_ticker, new_ticker, effective_on
                     FROM ticker_changes),
first AS (SELECT old_ticker AS ticker, arg_min(change_id, (effective_on, change_id)) AS cid
          FROM r GROUP BY old_ticker),
walk(ticker, cid, new_ticker, eff, steps) AS (
  SELECT f.ticker, r.change_id, r.new_ticker, r.effective_on, 1
  FROM first f JOIN r ON r.change_id = f.cid
  UNION ALL
  SELECT w.ticker, n.change_id, n.new_ticker, n.effective_on, w.steps + 1
  FROM walk w JOIN LATERAL (
    SELECT * FROM r WHERE r.old_ticker = w.new_ticker AND r.effective_on > w.eff
    ORDER BY r.effective_on, r.change_id LIMIT 1) n ON true)
SELECT ticker, arg_max(new_ticker, steps) AS current_ticker, CAST(max(steps) AS INTEGER) AS steps,
       arg_max(eff, steps) AS last_effective_on
FROM walk GROUP BY ticker
"""


def members_on_current_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Membership rewritten to current tickers, rows that coincide merged."""
    chains = ticker_chains(spark, root).select("ticker", "current_ticker")
    table = read_table(spark, root, "membership", "index_code", "ticker", "first_seen", "last_seen")
    joined = table.join(chains, "ticker", "left")
    current = F.coalesce(F.col("current_ticker"), F.col("ticker"))
    return (joined.groupBy("index_code", current.alias("current_ticker"))
            .agg(F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"),
                 F.max(F.col("current_ticker").isNotNull()).alias("renamed")))


MEMBERS_ON_CURRENT_TICKERS_SQL = TICKER_CHAINS_SQL.replace(
    "SELECT ticker, arg_max(new_ticker, steps) AS current_ticker",
    ", ch AS (SELECT ticker, arg_max(new_ticker, steps) AS current_ticker") .replace(
    "FROM walk GROUP BY ticker\n", "FROM walk GROUP BY ticker)\n") + """
SELECT m.index_code, coalesce(ch.current_ticker, m.ticker) AS current_ticker,
       min(m.first_seen) AS first_seen, max(m.last_seen) AS last_seen,
       bool_or(ch.current_ticker IS NOT NULL) AS renamed
FROM membership m LEFT JOIN ch USING (ticker) GROUP BY ALL
"""


def security_on_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """The security that held each membership row's ticker on its last seen date."""
    rows = read_table(spark, root, "membership", "index_code", "ticker", "last_seen").distinct()
    sec = (read_table(spark, root, "securities", "security_id", "ticker",
                      "security_name", "listed_on", "delisted_on")
           .withColumnRenamed("ticker", "s_ticker"))
    cond = ((rows["ticker"] == sec["s_ticker"]) & (sec["listed_on"] <= rows["last_seen"])
            & (sec["delisted_on"].isNull() | (sec["delisted_on"] >= rows["last_seen"])))
    joined = rows.join(sec, cond, "left")
    best = F.max(F.when(F.col("security_id").isNotNull(),
                        F.struct("listed_on", (-F.col("security_id")).alias("neg_id"),
                                 "security_id", "security_name")))
    agg = joined.groupBy("index_code", "ticker", "last_seen").agg(best.alias("b"))
    return agg.select("index_code", "ticker", "last_seen",
                      F.col("b.security_id").alias("security_id"),
                      F.col("b.security_name").alias("security_name"))


SECURITY_ON_LAST_SEEN_SQL = """
WITH m AS (SELECT DISTINCT index_code, ticker, last_seen FROM membership),
c AS (SELECT m.*, s.security_id, s.security_name, s.listed_on FROM m LEFT JOIN securities s
      ON s.ticker = m.ticker AND s.listed_on <= m.last_seen
      AND (s.delisted_on IS NULL OR s.delisted_on >= m.last_seen))
SELECT index_code, ticker, last_seen,
       arg_max(security_id, (listed_on, -security_id)) AS security_id,
       arg_max(security_name, (listed_on, -security_id)) AS security_name
FROM c GROUP BY index_code, ticker, last_seen
"""


def seen_after_delisting(spark: SparkSession, root: str) -> DataFrame:
    """Membership rows seen after every candidate security was delisted."""
    rows = read_table(spark, root, "membership", "index_code", "ticker", "last_seen").distinct()
    sec = (read_table(spark, root, "securities", "ticker", "listed_on", "delisted_on")
           .withColumnRenamed("ticker", "s_ticker"))
    cond = (rows["ticker"] == sec["s_ticker"]) & (sec["listed_on"] <= rows["last_seen"])
    joined = rows.join(sec, cond)
    gone = F.col("delisted_on").isNotNull() & (F.col("delisted_on") < F.col("last_seen"))
    agg = (joined.groupBy("index_code", "ticker", "last_seen")
           .agg(F.min(gone.cast("int")).alias("all_gone"),
                F.max("delisted_on").alias("latest_delisting")))
    return agg.where(F.col("all_gone") == 1).select("index_code", "ticker", "last_seen",
                                                    "latest_delisting")


SEEN_AFTER_DELISTING_SQL = """
WITH m AS (SELECT DISTINCT index_code, ticker, last_seen FROM membership)
SELECT m.index_code, m.ticker, m.last_seen, max(s.delisted_on) AS latest_delisting
FROM m JOIN securities s ON s.ticker = m.ticker AND s.listed_on <= m.last_seen
GROUP BY ALL
HAVING bool_and(s.delisted_on IS NOT NULL AND s.delisted_on < m.last_seen)
"""


def renamed_after_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Membership rows whose ticker was renamed after the row was last seen.

    Such rows will not be confirmed by later deliveries under the old
    ticker; the first rename after last_seen names the ticker to look for.
    The planner broadcasts the rename list while it is small, so membership
    rows need not shuffle to meet it.
    """
    rows = read_table(spark, root, "membership", "index_code", "ticker", "last_seen").distinct()
    ren = distinct_renames(spark, root)
    cond = (rows["ticker"] == ren["old_ticker"]) & (ren["effective_on"] > rows["last_seen"])
    first = (rows.join(ren, cond)
             .groupBy("index_code", "ticker", "last_seen")
             .agg(F.min(F.struct("effective_on", "change_id", "new_ticker")).alias("r")))
    return first.select("index_code", "ticker", "last_seen",
                        F.col("r.new_ticker").alias("new_ticker"),
                        F.col("r.effective_on").alias("effective_on"))


RENAMED_AFTER_LAST_SEEN_SQL = """
WITH m AS (SELECT DISTINCT index_code, ticker, last_seen FROM membership),
r AS (SELECT DISTINCT change_id, old_ticker, new_ticker, effective_on FROM ticker_changes)
SELECT m.index_code, m.ticker, m.last_seen,
       arg_min(r.new_ticker, (r.effective_on, r.change_id)) AS new_ticker,
       min(r.effective_on) AS effective_on
FROM m JOIN r ON r.old_ticker = m.ticker AND r.effective_on > m.last_seen
GROUP BY ALL
"""
