"""Jobs that put right what was merged or reported before.

Withdrawing files that operators rejected, repairing malformed lines, finding
deliveries that list members no longer in force, and listing the memberships
that late notices changed after a month was reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions.letters import plain_form
from linefold.functions.lines import MALFORMED, is_visible_path, stripped_line
from linefold.jobs.withdrawal import add_files, line_support, withdraw_files
from linefold.operators.asof import latest_fact
from linefold.operators.history import ORDER, PAIR, membership_intervals
from linefold.plans.feeds import VISIBLE_LINES_SQL
from linefold.plans.notices import intervals_sql
from linefold.plans.quality import VISIBLE_CLASSIFIED_SQL, classified_visible, clean_lines
from linefold.session import scratch_path
from linefold.sources.tables import pair_notices, raw_lines, read_table

#: Month ends that are reported, as the first instant of the next month (UTC).
REPORTED = [dt.datetime(2026 + month // 12, month % 12 + 1, 1, tzinfo=dt.timezone.utc)
            for month in range(1, 13)]

#: What is left of a malformed line whose meaning is clear: three digits, at most one
#: separator, a ticker, and further fields after a comma.
REPAIRABLE = r"(?s)^([0-9]{3}) *[,;|]? *([A-Za-z]{1,5}(?:\.[A-Za-z])?) *(?:,.*)?\z"


def lines_after_withdrawal(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge all visible files, then take the rejected ones back out.

    Writes the merged lines under ``path`` with their support, those that remain
    in ``status=kept`` and the others in ``status=withdrawn``, and returns both.
    """
    state, out = scratch_path(spark, "line-support"), path or scratch_path(spark, "withdrawn")
    files = (read_table(spark, root, "feed_files", "file_id", "path", "review_status")
             .where(is_visible_path("path")))
    lines = raw_lines(spark, root, "file_id", "line")
    add_files(lines, files, state)
    withdraw_files(lines, files.where("review_status = 'rejected'"), state)
    status = F.when(F.col("files_left") > 0, "kept").otherwise("withdrawn")
    (line_support(spark, state).withColumn("status", status)
     .write.partitionBy("status").parquet(out))
    return (spark.read.schema("line string, files_left long, files_withdrawn long, status string")
            .parquet(out).select("line", "status", "files_left", "files_withdrawn"))


LINES_AFTER_WITHDRAWAL_SQL = VISIBLE_LINES_SQL + """
, held AS (SELECT DISTINCT line, file_id, review_status IS NOT DISTINCT FROM 'rejected' AS gone
           FROM vl JOIN vf USING (file_id))
SELECT line, CASE WHEN bool_and(gone) THEN 'withdrawn' ELSE 'kept' END AS status,
       count(*) FILTER (WHERE NOT gone) AS files_left, count(*) FILTER (WHERE gone) AS files_withdrawn
FROM held GROUP BY line
"""


def restated_members(notices: DataFrame, instants: list[dt.datetime]) -> DataFrame:
    """Memberships at each instant that notices published afterwards added or removed.

    A pair is a member if the latest notice in force is an ADD.  One pass over
    the notices finds that notice for every instant twice: among all of them,
    and among those published by then.  Copies of a notice change nothing.
    """
    latest = lambda known: F.max(F.when(known, F.struct(*ORDER, "action")))
    found = notices.where(F.col("action").isin("ADD", "DROP") & F.col("ticker").isNotNull()).groupBy(
        *PAIR).agg(*(
            column for i, at in enumerate(instants) for column in (
                latest(F.col("effective_at") <= F.lit(at)).alias(f"now{i}"),
                latest((F.col("effective_at") <= F.lit(at)) & (F.col("published_at") <= F.lit(at)))
                .alias(f"then{i}"))))
    member = lambda name: F.coalesce(F.col(f"{name}.action") == "ADD", F.lit(False))
    states = F.array(*(F.struct(F.lit(at).alias("as_of"), member(f"now{i}").alias("now"),
                                member(f"then{i}").alias("then")) for i, at in enumerate(instants)))
    change = F.when(F.col("now"), "added_later").otherwise("removed_later")
    return (found.select(*PAIR, F.inline(states)).where("now != then")
            .select("as_of", *PAIR, change.alias("change")))


def restated_month_ends(spark: SparkSession, root: str) -> DataFrame:
    """Memberships at the month ends of 2026 that late notices changed."""
    return restated_members(read_table(spark, root, "constituent_events"), REPORTED)


def _members_sql(name: str, source: str) -> str:
    """Members at the instant ``t.cut`` from the notices of ``source``, as one SELECT."""
    steps = intervals_sql(source).lstrip().removeprefix(",")
    return f"{name} AS (WITH {steps} SELECT index_code, ticker FROM iv, t WHERE valid_from <= cut " \
           "AND (valid_to IS NULL OR valid_to > cut))"


RESTATED_MONTH_ENDS_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
WITH t AS (SELECT TIMESTAMPTZ '{at.isoformat()}' AS cut),
published AS (SELECT e.* FROM constituent_events e, t WHERE published_at <= cut),
{_members_sql("now", "constituent_events")},
{_members_sql("known", "published")}
SELECT t.cut AS as_of, c.* FROM t, (
  SELECT *, 'added_later' AS change FROM (SELECT * FROM now EXCEPT SELECT * FROM known)
  UNION ALL
  SELECT *, 'removed_later' FROM (SELECT * FROM known EXCEPT SELECT * FROM now)) c)
""" for at in REPORTED)


def stale_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivered pairs whose membership had ended when their file was received."""
    delivered = (clean_lines(spark, root, "feed", "received_at", once=False)
                 .select("file_id", *PAIR, "feed", "received_at").distinct())
    interval = F.struct("valid_from", "valid_to")
    found = latest_fact(delivered, membership_intervals(pair_notices(spark, root)), list(PAIR),
                        F.unix_micros("received_at"), F.unix_micros("valid_from"), interval, "latest")
    removed_at = F.col("latest.valid_to")
    days = (F.unix_micros("received_at") - F.unix_micros(removed_at)) / 8.64e10
    return found.where(removed_at <= F.col("received_at")).select(
        "file_id", *PAIR, "feed", "received_at", removed_at.alias("removed_at"),
        days.alias("days_stale"))


STALE_DELIVERIES_SQL = VISIBLE_CLASSIFIED_SQL + intervals_sql("constituent_events") + """
, d AS (SELECT DISTINCT file_id, index_code, ticker, feed, received_at FROM cl WHERE status = 'valid')
SELECT d.*, max(valid_to) AS removed_at,
       (epoch_us(received_at) - epoch_us(max(valid_to))) / 8.64e10 AS days_stale
FROM d JOIN iv USING (index_code, ticker) WHERE valid_from <= received_at
GROUP BY file_id, index_code, ticker, feed, received_at
HAVING bool_and(coalesce(valid_to <= received_at, false))
"""


def repair_lines(lines: DataFrame, codes: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add index_code and ticker to malformed lines whose meaning is clear, else nulls.

    ``codes`` (index_code) and ``tickers`` (ticker) list what is known, each once.
    """
    rest = stripped_line(plain_form("line"))
    part = lambda i: F.regexp_extract("rest", REPAIRABLE, i)
    read = (lines.withColumn("rest", rest).withColumn("code", part(1))
            .withColumn("name", F.upper(part(2))))
    known = (read.join(codes.withColumnRenamed("index_code", "known_code"),
                       F.col("code") == F.col("known_code"), "left")
             .join(tickers.withColumnRenamed("ticker", "known_ticker"),
                   F.col("name") == F.col("known_ticker"), "left"))
    clear = F.col("known_code").isNotNull() & F.col("known_ticker").isNotNull()
    return known.select(*lines.columns, F.when(clear, F.col("code")).alias("index_code"),
                        F.when(clear, F.col("name")).alias("ticker"))


def known_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker that a security has or had."""
    renames = read_table(spark, root, "ticker_changes", "old_ticker", "new_ticker")
    return (read_table(spark, root, "securities", "ticker")
            .union(renames.select(F.explode(F.array("old_ticker", "new_ticker")))).distinct())


def repaired_lines(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Repair the malformed lines of all visible files.

    Under ``path``, ``pairs`` gets the distinct repaired pairs and ``quarantine``
    the lines that stay unclear; ``lines``, which is returned, has both.
    """
    out = path or scratch_path(spark, "repaired")
    malformed = (classified_visible(spark, root).where(F.col("status") == MALFORMED)
                 .select("file_id", "line_no", "line"))
    repair_lines(malformed, read_table(spark, root, "indexes", "index_code"),
                 known_tickers(spark, root)).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    lines.where("ticker IS NOT NULL").select(*PAIR).distinct().write.parquet(f"{out}/pairs")
    lines.where("ticker IS NULL").select("file_id", "line_no", "line").write.parquet(f"{out}/quarantine")
    return lines
