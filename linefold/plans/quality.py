"""Jobs built on line validation: statuses, clean pairs and their reports.

A clean pair is the (index_code, ticker) of a 'valid' line (see
``linefold.functions.lines``).  Most reports are a classification (a map-side
broadcast lookup of index codes) followed by one or two aggregations whose
partial step runs before the shuffle, so the hot index never lands whole in
one task before it has been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefold.functions.lines import (BLANK, BOM_PATTERN, MALFORMED, PAIR_PATTERN,
                                      UNKNOWN_INDEX, VALID, is_visible_path, utc_date)
from linefold.operators.validate import classify, valid_lines
from linefold.plans.feeds import VISIBLE_LINES_SQL
from linefold.sources.tables import (feed_files, lines_once,
                                     raw_lines, read_table, visible_files,
                                     visible_lines)

# ---------------------------------------------------------------- SQL pieces
# RE2 spelling of the validation patterns, for the SQL statements below.
_SQL_PAIR = PAIR_PATTERN
_SQL_STRIP = r"regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+\z', '', 'g')"


def classified_sql(source: str) -> str:
    """SQL CTEs classifying the lines of relation ``source`` into ``cl``."""
    return f"""
, st AS (SELECT *, {_SQL_STRIP} AS s FROM {source}),
pr AS (
  SELECT *,
    CASE WHEN regexp_matches(s, '{_SQL_PAIR}') THEN regexp_extract(s, '{_SQL_PAIR}', 1) END AS code0,
    CASE WHEN regexp_matches(s, '{_SQL_PAIR}') THEN upper(regexp_extract(s, '{_SQL_PAIR}', 2)) END AS tk0
  FROM st),
cl AS (
  SELECT pr.*,
    CASE WHEN s = '' THEN 'blank' WHEN code0 IS NULL THEN 'malformed'
         WHEN code0 IN (SELECT index_code FROM indexes) THEN 'valid'
         ELSE 'unknown_index' END AS status,
    code0 AS index_code, tk0 AS ticker
  FROM pr)
"""


# Visible lines once, with feed and receipt time, classified into ``cl``.
VISIBLE_CLASSIFIED_SQL = VISIBLE_LINES_SQL + """
, vx AS (SELECT vl.*, vf.feed, vf.received_at FROM vl JOIN vf USING (file_id))
""" + classified_sql("vx") + """
, cp AS (SELECT DISTINCT index_code, ticker FROM cl WHERE status = 'valid')
"""


# -------------------------------------------------------------- helpers

def classified_visible(spark: SparkSession, root: str, *file_cols: str,
                       once: bool = True) -> DataFrame:
    indexes = read_table(spark, root, "indexes", "index_code")
    return classify(visible_lines(spark, root, *file_cols, once=once), indexes)


def clean_lines(spark: SparkSession, root: str, *file_cols: str,
                once: bool = True) -> DataFrame:
    """Valid lines of visible files with index_code and ticker."""
    indexes = read_table(spark, root, "indexes", "index_code")
    return valid_lines(visible_lines(spark, root, *file_cols, once=once), indexes)


def clean_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clean (index_code, ticker) pairs of all visible files.

    A line's pair depends only on its text, so lines are made distinct first
    (partial aggregation, then one shuffle) and each distinct line is
    validated once, in parallel, however often it was delivered.
    """
    indexes = read_table(spark, root, "indexes", "index_code")
    distinct_lines = visible_lines(spark, root, once=False).select("line").distinct()
    return valid_lines(distinct_lines, indexes).select("index_code", "ticker").distinct()


# -------------------------------------------------------------- jobs

def line_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Status and clean pair of every delivered line, copies once."""
    indexes = read_table(spark, root, "indexes", "index_code")
    lines = lines_once(raw_lines(spark, root))
    return classify(lines, indexes).select("file_id", "line_no", "status",
                                           "index_code", "ticker")


LINE_STATUSES_SQL = """
WITH src AS (SELECT DISTINCT file_id, line_no, line FROM feed_lines)
""" + classified_sql("src") + """
SELECT file_id, line_no, status, index_code, ticker FROM cl
"""


def normalized_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clean pairs of all visible files: spelling variants merge."""
    return clean_pairs(spark, root)


NORMALIZED_PAIRS_SQL = VISIBLE_CLASSIFIED_SQL + "SELECT * FROM cp"


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Clean pairs delivered in two or more raw spellings."""
    lines = clean_lines(spark, root)
    return (lines.groupBy("index_code", "ticker")
            .agg(F.countDistinct("line").alias("spellings"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.col("spellings") >= 2))


SPELLING_VARIANTS_SQL = VISIBLE_CLASSIFIED_SQL + """
SELECT index_code, ticker, count(DISTINCT line) AS spellings, count(*) AS lines
FROM cl WHERE status = 'valid' GROUP BY index_code, ticker
HAVING count(DISTINCT line) >= 2
"""


def manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared against received line counts for every delivered file."""
    files = feed_files(spark, root, "file_id", "feed", "manifest_lines")
    counts = (raw_lines(spark, root, "file_id", "line_no")
              .groupBy("file_id").agg(F.countDistinct("line_no").alias("actual_lines")))
    joined = files.join(counts, "file_id", "left")
    actual = F.coalesce(F.col("actual_lines"), F.lit(0)).cast("bigint")
    manifest = F.col("manifest_lines")
    return joined.select(
        "file_id", "feed", "manifest_lines", actual.alias("actual_lines"),
        (actual - manifest).alias("diff"),
        F.when(manifest.isNull(), F.lit("undeclared"))
         .when(actual == manifest, F.lit("match"))
         .otherwise(F.lit("mismatch")).alias("status"))


MANIFEST_CHECK_SQL = """
WITH c AS (SELECT file_id, count(DISTINCT line_no) AS n FROM feed_lines GROUP BY file_id)
SELECT f.file_id, f.feed, f.manifest_lines, coalesce(c.n, 0) AS actual_lines,
       coalesce(c.n, 0) - f.manifest_lines AS diff,
       CASE WHEN f.manifest_lines IS NULL THEN 'undeclared'
            WHEN coalesce(c.n, 0) = f.manifest_lines THEN 'match' ELSE 'mismatch' END AS status
FROM feed_files f LEFT JOIN c USING (file_id)
"""


def _status_counts(df: DataFrame, key: str) -> list:
    return [F.count(F.lit(1)).alias("lines")] + [
        F.count(F.when(F.col("status") == F.lit(s), 1)).alias(s) for s in
        (VALID, BLANK, MALFORMED, UNKNOWN_INDEX)]


def file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file (hidden ones too): lines by status and bad share."""
    indexes = read_table(spark, root, "indexes", "index_code")
    classified = classify(lines_once(raw_lines(spark, root)), indexes)
    counts = classified.groupBy("file_id").agg(*_status_counts(classified, "file_id"))
    files = feed_files(spark, root, "file_id", "feed", "review_status")
    joined = files.join(counts, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    cols = [F.coalesce(F.col(c), zero).alias(c)
            for c in ("lines", VALID, BLANK, MALFORMED, UNKNOWN_INDEX)]
    out = joined.select("file_id", "feed", "review_status", *cols)
    bad = F.when(F.col("lines") > 0,
                 (F.col("lines") - F.col(VALID)) / F.col("lines"))
    return out.withColumn("bad_share", bad.cast("double"))


FILE_QUALITY_SQL = """
WITH src AS (SELECT DISTINCT file_id, line_no, line FROM feed_lines)
""" + classified_sql("src") + """
, c AS (SELECT file_id, count(*) AS lines,
          count(*) FILTER (WHERE status = 'valid') AS valid,
          count(*) FILTER (WHERE status = 'blank') AS blank,
          count(*) FILTER (WHERE status = 'malformed') AS malformed,
          count(*) FILTER (WHERE status = 'unknown_index') AS unknown_index
        FROM cl GROUP BY file_id)
SELECT f.file_id, f.feed, f.review_status, coalesce(lines, 0), coalesce(valid, 0),
       coalesce(blank, 0), coalesce(malformed, 0), coalesce(unknown_index, 0),
       CASE WHEN coalesce(lines, 0) > 0 THEN (lines - valid) / lines END AS bad_share
FROM feed_files f LEFT JOIN c USING (file_id)
"""


def merge_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: visible files, lines read, distinct lines, duplicates, clean pairs."""
    files = (visible_files(spark, root, "feed").groupBy("feed")
             .agg(F.count(F.lit(1)).alias("files")))
    indexes = read_table(spark, root, "indexes", "index_code")
    per_line = (visible_lines(spark, root, "feed").groupBy("feed", "line")
                .agg(F.count(F.lit(1)).alias("n")))
    lines = (per_line.groupBy("feed")
             .agg(F.sum("n").alias("lines_read"),
                  F.count(F.lit(1)).alias("distinct_lines")))
    # Each distinct (feed, line) is validated once.
    pairs = (valid_lines(per_line.select("feed", "line"), indexes)
             .select("feed", "index_code", "ticker").distinct()
             .groupBy("feed").agg(F.count(F.lit(1)).alias("clean_pairs")))
    zero = F.lit(0).cast("bigint")
    out = files.join(lines, "feed", "left").join(pairs, "feed", "left")
    lr = F.coalesce(F.col("lines_read"), zero)
    dl = F.coalesce(F.col("distinct_lines"), zero)
    return out.select("feed", "files", lr.alias("lines_read"), dl.alias("distinct_lines"),
                      (lr - dl).alias("duplicates"),
                      F.coalesce(F.col("clean_pairs"), zero).alias("clean_pairs"))


MERGE_STATS_SQL = VISIBLE_CLASSIFIED_SQL + """
, fc AS (SELECT feed, count(*) AS files FROM vf GROUP BY feed),
lc AS (SELECT feed, count(*) AS lines_read, count(DISTINCT line) AS distinct_lines
       FROM cl GROUP BY feed),
pc AS (SELECT feed, count(*) AS clean_pairs FROM
       (SELECT DISTINCT feed, index_code, ticker FROM cl WHERE status = 'valid') GROUP BY feed)
SELECT fc.feed, fc.files, coalesce(lines_read, 0), coalesce(distinct_lines, 0),
       coalesce(lines_read, 0) - coalesce(distinct_lines, 0) AS duplicates,
       coalesce(clean_pairs, 0)
FROM fc LEFT JOIN lc USING (feed) LEFT JOIN pc USING (feed)
"""


def unknown_codes(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines whose index code is in no index list, per code."""
    classified = classified_visible(spark, root)
    unknown = classified.where(F.col("status") == F.lit(UNKNOWN_INDEX))
    return (unknown.groupBy("index_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("file_id").alias("files"),
                 F.countDistinct("ticker").alias("tickers")))


UNKNOWN_CODES_SQL = VISIBLE_CLASSIFIED_SQL + """
SELECT index_code, count(*) AS lines, count(DISTINCT file_id) AS files,
       count(DISTINCT ticker) AS tickers
FROM cl WHERE status = 'unknown_index' GROUP BY index_code
"""


def known_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker the security master or the rename list knows."""
    sec = read_table(spark, root, "securities", "ticker")
    ren = read_table(spark, root, "ticker_changes", "old_ticker", "new_ticker")
    return (sec.union(ren.select(F.col("old_ticker").alias("ticker")))
            .union(ren.select(F.col("new_ticker").alias("ticker")))
            .where(F.col("ticker").isNotNull()).distinct())


def unknown_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Clean pairs whose ticker no security or rename knows, with line counts."""
    lines = clean_lines(spark, root)
    per_pair = lines.groupBy("index_code", "ticker").agg(F.count(F.lit(1)).alias("lines"))
    known = known_tickers(spark, root)
    return per_pair.join(known, "ticker", "left_anti").select("index_code", "ticker", "lines")


UNKNOWN_TICKERS_SQL = VISIBLE_CLASSIFIED_SQL + """
, kt AS (SELECT ticker AS t FROM securities UNION SELECT old_ticker FROM ticker_changes
         UNION SELECT new_ticker FROM ticker_changes)
SELECT index_code, ticker, count(*) AS lines FROM cl
WHERE status = 'valid' AND ticker NOT IN (SELECT t FROM kt WHERE t IS NOT NULL)
GROUP BY index_code, ticker
"""


def _pair_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (index_code, ticker, feed) of clean lines."""
    lines = clean_lines(spark, root, "feed", once=False)
    return lines.select("index_code", "ticker", "feed").distinct()


def feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Clean pairs shared by feeds A and B, and those only one of them has."""
    pf = _pair_feeds(spark, root).where(F.col("feed").isin("feed_a", "feed_b"))
    per_pair = (pf.groupBy("index_code", "ticker")
                .agg(F.max((F.col("feed") == "feed_a").cast("int")).alias("a"),
                     F.max((F.col("feed") == "feed_b").cast("int")).alias("b")))
    side = (F.when((F.col("a") == 1) & (F.col("b") == 1), F.lit("both"))
            .when(F.col("a") == 1, F.lit("only_a")).otherwise(F.lit("only_b")))
    counts = per_pair.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("n"))
    sides = spark.createDataFrame([("both",), ("only_a",), ("only_b",)], "side string")
    return (F.broadcast(sides).join(counts, "side", "left")
            .select("side", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pairs")))


FEED_OVERLAP_SQL = VISIBLE_CLASSIFIED_SQL + """
, a AS (SELECT DISTINCT index_code, ticker FROM cl WHERE status = 'valid' AND feed = 'feed_a'),
b AS (SELECT DISTINCT index_code, ticker FROM cl WHERE status = 'valid' AND feed = 'feed_b')
SELECT 'both' AS side, (SELECT count(*) FROM (SELECT * FROM a INTERSECT SELECT * FROM b)) AS pairs
UNION ALL SELECT 'only_a', (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
UNION ALL SELECT 'only_b', (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
"""


def pairs_in_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Clean pairs delivered by every feed that has visible files."""
    n_feeds = visible_files(spark, root, "feed").select(F.countDistinct("feed")).scalar()
    per_pair = (_pair_feeds(spark, root).groupBy("index_code", "ticker")
                .agg(F.count(F.lit(1)).alias("feeds")))
    return per_pair.where(F.col("feeds") == n_feeds).select("index_code", "ticker")


PAIRS_IN_ALL_FEEDS_SQL = VISIBLE_CLASSIFIED_SQL + """
SELECT index_code, ticker FROM cl WHERE status = 'valid'
GROUP BY index_code, ticker
HAVING count(DISTINCT feed) = (SELECT count(DISTINCT feed) FROM vf)
"""


def pairs_of_one_feed(spark: SparkSession, root: str) -> DataFrame:
    """Clean pairs that exactly one feed delivered, with that feed."""
    per_pair = (_pair_feeds(spark, root).groupBy("index_code", "ticker")
                .agg(F.count(F.lit(1)).alias("feeds"), F.min("feed").alias("feed")))
    return per_pair.where(F.col("feeds") == 1).select("feed", "index_code", "ticker")


PAIRS_OF_ONE_FEED_SQL = VISIBLE_CLASSIFIED_SQL + """
SELECT min(feed) AS feed, index_code, ticker FROM cl WHERE status = 'valid'
GROUP BY index_code, ticker HAVING count(DISTINCT feed) = 1
"""


def member_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per index code: distinct clean members, the lines naming them, its name."""
    lines = clean_lines(spark, root)
    counts = (lines.groupBy("index_code")
              .agg(F.countDistinct("ticker").alias("members"),
                   F.count(F.lit(1)).alias("lines")))
    names = read_table(spark, root, "indexes", "index_code", "index_name")
    return counts.join(names, "index_code", "left").select(
        "index_code", "index_name", "members", "lines")


MEMBER_COUNTS_SQL = VISIBLE_CLASSIFIED_SQL + """
SELECT index_code, i.index_name, count(DISTINCT ticker) AS members, count(*) AS lines
FROM cl LEFT JOIN indexes i USING (index_code) WHERE status = 'valid'
GROUP BY index_code, i.index_name
"""


def indexes_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: how many index codes list it, and which (ascending)."""
    pairs = clean_pairs(spark, root)
    return (pairs.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("indexes"),
                 F.sort_array(F.collect_list("index_code")).alias("codes")))


INDEXES_PER_TICKER_SQL = VISIBLE_CLASSIFIED_SQL + """
SELECT ticker, count(*) AS indexes, list_sort(list(index_code)) AS codes
FROM cp GROUP BY ticker
"""


def index_size_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of each index within its provider by clean member count."""
    pairs = clean_pairs(spark, root)
    members = pairs.groupBy("index_code").agg(F.count(F.lit(1)).alias("members"))
    providers = read_table(spark, root, "indexes", "index_code", "provider")
    joined = members.join(providers, "index_code")
    w = Window.partitionBy("provider").orderBy(F.desc("members"))
    return joined.select("provider", "index_code", "members",
                         F.dense_rank().over(w).cast("int").alias("rank"))


INDEX_SIZE_RANKS_SQL = VISIBLE_CLASSIFIED_SQL + """
, m AS (SELECT index_code, count(*) AS members FROM cp GROUP BY index_code)
SELECT i.provider, m.index_code, m.members,
       CAST(dense_rank() OVER (PARTITION BY i.provider ORDER BY m.members DESC) AS INTEGER) AS rank
FROM m JOIN indexes i USING (index_code)
"""


def pair_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Per clean pair: first and last delivery, first file, and the feeds."""
    lines = clean_lines(spark, root, "feed", "received_at", once=False)
    agg = (lines.groupBy("index_code", "ticker")
           .agg(F.min(F.struct("received_at", "file_id")).alias("first"),
                F.max("received_at").alias("last_received_at"),
                F.sort_array(F.collect_set("feed")).alias("feeds")))
    return agg.select("index_code", "ticker",
                      F.col("first.received_at").alias("first_received_at"),
                      F.col("first.file_id").alias("first_file_id"),
                      "last_received_at", "feeds")


PAIR_PROVENANCE_SQL = VISIBLE_CLASSIFIED_SQL + """
SELECT index_code, ticker, min(received_at) AS first_received_at,
       arg_min(file_id, (received_at, file_id)) AS first_file_id,
       max(received_at) AS last_received_at,
       list_sort(list(DISTINCT feed)) AS feeds
FROM cl WHERE status = 'valid' GROUP BY index_code, ticker
"""


def reconcile_membership(spark: SparkSession, root: str) -> DataFrame:
    """Pairs only the feeds have ('feed_only') and only the table has ('table_only')."""
    feed = clean_pairs(spark, root).withColumn("f", F.lit(True))
    table = (read_table(spark, root, "membership", "index_code", "ticker").distinct()
             .withColumn("t", F.lit(True)))
    both = feed.join(table, ["index_code", "ticker"], "full_outer")
    side = F.when(F.col("t").isNull(), F.lit("feed_only")).when(
        F.col("f").isNull(), F.lit("table_only"))
    return both.select("index_code", "ticker", side.alias("side")).where(
        F.col("side").isNotNull())


RECONCILE_MEMBERSHIP_SQL = VISIBLE_CLASSIFIED_SQL + """
, tp AS (SELECT DISTINCT index_code, ticker FROM membership)
SELECT *, 'feed_only' AS side FROM (SELECT * FROM cp EXCEPT SELECT * FROM tp)
UNION ALL
SELECT *, 'table_only' AS side FROM (SELECT * FROM tp EXCEPT SELECT * FROM cp)
"""


def provider_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Clean memberships by provider, currency and index, with subtotals."""
    pairs = clean_pairs(spark, root)
    idx = read_table(spark, root, "indexes",
                     "index_code", "provider", "currency")
    joined = pairs.join(idx, "index_code")
    rolled = (joined.rollup("provider", "currency", "index_code")
              .agg(F.count(F.lit(1)).alias("pairs"),
                   F.countDistinct("ticker").alias("tickers"),
                   F.grouping_id().alias("gid")))
    level = (F.lit(3) - F.bit_count(F.col("gid"))).cast("int")
    return rolled.select("provider", "currency", "index_code", level.alias("level"),
                         "pairs", "tickers")


PROVIDER_ROLLUP_SQL = VISIBLE_CLASSIFIED_SQL + """
SELECT i.provider, i.currency, index_code,
       CAST(3 - bit_count(CAST(grouping(i.provider, i.currency, index_code) AS INTEGER)) AS INTEGER) AS level,
       count(*) AS pairs, count(DISTINCT ticker) AS tickers
FROM cp JOIN indexes i USING (index_code)
GROUP BY ROLLUP (i.provider, i.currency, index_code)
"""


def monthly_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and month of 2026 (from February): pairs added and dropped
    relative to the previous month's deliveries.

    Each delivered pair is marked in its month and as "before" in the next; a
    month with only one kind of mark is a change.
    """
    lines = clean_lines(spark, root, "feed", "received_at", once=False)
    month = F.trunc(utc_date("received_at"), "month")
    marks = (lines.select("feed", "index_code", "ticker", month.alias("delivered"),
                          F.explode(F.array(F.lit(0), F.lit(1))).alias("before"))
             .withColumn("month", F.add_months("delivered", F.col("before")))
             .where("month BETWEEN DATE '2026-02-01' AND DATE '2026-12-01'"))
    seen = marks.groupBy("feed", "month", "index_code", "ticker").agg(
        F.min("before").alias("least"), F.max("before").alias("most"))
    change = F.when(F.col("most") == 0, "added").otherwise("dropped")
    return seen.where("least = most").select("feed", "month", "index_code", "ticker",
                                             change.alias("change"))


MONTHLY_CHANGES_SQL = VISIBLE_CLASSIFIED_SQL + """
, p AS (SELECT DISTINCT feed, CAST(date_trunc('month', received_at) AS DATE) AS month,
          index_code, ticker FROM cl WHERE status = 'valid'),
q AS (SELECT feed, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, index_code, ticker FROM p)
SELECT feed, month, index_code, ticker, 'added' AS change FROM
  (SELECT * FROM p EXCEPT SELECT * FROM q) WHERE month BETWEEN DATE '2026-02-01' AND DATE '2026-12-01'
UNION ALL
SELECT feed, month, index_code, ticker, 'dropped' FROM
  (SELECT * FROM q EXCEPT SELECT * FROM p) WHERE month BETWEEN DATE '2026-02-01' AND DATE '2026-12-01'
"""


def daily_line_volume(spark: SparkSession, root: str) -> DataFrame:
    """Lines naming each three-digit code per day of receipt, with a 7-day sum."""
    lines = visible_lines(spark, root, "received_at")
    pos = F.instr("line", ",")
    head = F.when(pos > 0, F.substring("line", F.lit(1), pos - 1)).otherwise(F.col("line"))
    head = F.regexp_replace(F.regexp_replace(head, BOM_PATTERN, ""), r"^[ \t]+|[ \t]+\z", "")
    coded = (lines.select(head.alias("group_id"), utc_date("received_at").alias("day"))
             .where(F.col("group_id").rlike(r"^[0-9]{3}\z")))
    daily = coded.groupBy("group_id", "day").agg(F.count(F.lit(1)).alias("lines"))
    w = (Window.partitionBy("group_id").orderBy(F.unix_date("day"))
         .rangeBetween(-6, 0))
    return daily.select("group_id", "day", "lines",
                        F.sum("lines").over(w).cast("bigint").alias("lines_7d"))


DAILY_LINE_VOLUME_SQL = VISIBLE_LINES_SQL + r"""
, g AS (
  SELECT regexp_replace(regexp_replace(regexp_extract(vl.line, '^([^,]*)', 1), '^\x{FEFF}', ''),
                        '^[ \t]+|[ \t]+\z', '', 'g') AS group_id,
         CAST(vf.received_at AS DATE) AS day
  FROM vl JOIN vf USING (file_id)),
d AS (SELECT group_id, day, count(*) AS lines FROM g
      WHERE regexp_matches(group_id, '^[0-9]{3}\z') GROUP BY group_id, day)
SELECT group_id, day, lines,
       CAST(sum(lines) OVER (PARTITION BY group_id ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS lines_7d
FROM d
"""
