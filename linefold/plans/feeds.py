"""Jobs over raw delivered lines: pool, split, merge, collect, order, count.

Each job takes the SparkSession and the folder holding the feed tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the tables (registered as views under their names); the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefold.operators.pairs import collect_members, merge_pairs, split_pairs
from linefold.operators.sets import dedup_against, dedup_records, first_in_order
from linefold.sources.tables import (lines_once, raw_lines, read_table,
                                     visible_lines)

# Shared SQL building blocks: visible files, their lines once, a first-comma split.
VISIBLE_LINES_SQL = """
WITH vf AS (
  SELECT * FROM feed_files
  WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('.', '_')),
vl AS (
  SELECT DISTINCT l.file_id, l.line_no, l.line
  FROM feed_lines l JOIN vf USING (file_id))
"""

SPLIT_SQL = """
regexp_extract(line, '^([^,]*)', 1) AS group_id,
CASE WHEN contains(line, ',') THEN regexp_extract(line, '^[^,]*,((?s).*)$', 1) END AS member
"""

FEEDS_AB = ("feed_a", "feed_b")


def pooled_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of feeds A and B with its feed, repeats kept, copies once."""
    lines = visible_lines(spark, root, "feed")
    return lines.where(F.col("feed").isin(*FEEDS_AB)).select("feed", "line")


POOLED_FEED_LINES_SQL = VISIBLE_LINES_SQL + """
SELECT vf.feed, vl.line FROM vl JOIN vf USING (file_id)
WHERE vf.feed IN ('feed_a', 'feed_b')
"""


def split_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line (copies once) split at its first comma."""
    lines = lines_once(raw_lines(spark, root))
    return split_pairs(lines, keep=("file_id", "line_no"))


SPLIT_FEED_LINES_SQL = f"""
SELECT file_id, line_no, {SPLIT_SQL}
FROM (SELECT DISTINCT file_id, line_no, line FROM feed_lines)
"""


def merged_feed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (group_id, member) pairs of feeds A and B, split untrimmed.

    Copies of a line cannot change a set of distinct pairs, so the copy
    removal shuffle is skipped: one aggregation does all the dedup.
    """
    lines = visible_lines(spark, root, "feed", once=False)
    ab = lines.where(F.col("feed").isin(*FEEDS_AB))
    return merge_pairs(split_pairs(ab))


MERGED_FEED_PAIRS_SQL = VISIBLE_LINES_SQL + f"""
SELECT DISTINCT {SPLIT_SQL}
FROM vl JOIN vf USING (file_id) WHERE vf.feed IN ('feed_a', 'feed_b')
"""


def members_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Per group_id the ascending array of its distinct non-null members."""
    lines = visible_lines(spark, root, once=False)
    return collect_members(split_pairs(lines))


MEMBERS_PER_GROUP_SQL = VISIBLE_LINES_SQL + f"""
, p AS (SELECT DISTINCT {SPLIT_SQL} FROM vl)
SELECT group_id,
       coalesce(list_sort(list(member) FILTER (WHERE member IS NOT NULL)), []) AS members
FROM p GROUP BY group_id
"""


def first_thousand_lines(spark: SparkSession, root: str) -> DataFrame:
    """The first 1,000 distinct lines in ascending byte order, with position."""
    lines = visible_lines(spark, root, once=False).select("line")
    return first_in_order(dedup_records(lines), "line", 1000)


FIRST_THOUSAND_LINES_SQL = VISIBLE_LINES_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY line) AS INTEGER) AS position, line
  FROM (SELECT DISTINCT line FROM vl))
WHERE position <= 1000
"""


def distinct_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """constituent_events with exact repeated rows dropped (all columns)."""
    return dedup_records(read_table(spark, root, "constituent_events"))


DISTINCT_EVENT_ROWS_SQL = "SELECT DISTINCT * FROM constituent_events"


def line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct raw line: its occurrences and the files holding it.

    Two aggregations: copies are removed on (file_id, line_no, line), which
    spreads a hot line over tasks by position; the per-line counts then
    combine map-side before the shuffle on line.
    """
    lines = visible_lines(spark, root)
    return (lines.groupBy("line")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct("file_id").alias("files")))


LINE_COUNTS_SQL = VISIBLE_LINES_SQL + """
SELECT line, count(*) AS occurrences, count(DISTINCT file_id) AS files
FROM vl GROUP BY line
"""


def most_repeated_lines(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most repeated raw lines, ties by ascending bytes, ranked."""
    lines = visible_lines(spark, root).select("line")
    counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.desc("occurrences"), "line").limit(n)
    w = Window.orderBy(F.desc("occurrences"), "line")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "line", "occurrences")


MOST_REPEATED_LINES_SQL = VISIBLE_LINES_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, line) AS INTEGER) AS rank,
         line, count(*) AS occurrences
  FROM vl GROUP BY line)
WHERE rank <= 100
"""


def pairs_missing_from_membership(spark: SparkSession, root: str) -> DataFrame:
    """Distinct split pairs of all visible lines that membership lacks."""
    batch = split_pairs(visible_lines(spark, root, once=False))
    known = read_table(spark, root, "membership", "index_code", "ticker")
    known = known.select(F.col("index_code").alias("group_id"),
                         F.col("ticker").alias("member"))
    return dedup_against(batch, known, ["group_id", "member"])


PAIRS_MISSING_FROM_MEMBERSHIP_SQL = VISIBLE_LINES_SQL + f"""
, p AS (SELECT DISTINCT {SPLIT_SQL} FROM vl)
SELECT * FROM p
WHERE NOT EXISTS (SELECT 1 FROM membership m
                  WHERE m.index_code = p.group_id AND m.ticker = p.member)
"""


def lines_new_in_feed_b(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of feed B that no feed A file delivered.

    The dedup-against operator between two feeds: what a merge of B into an
    existing A would add.
    """
    lines = visible_lines(spark, root, "feed", once=False)
    a = lines.where(F.col("feed") == "feed_a").select("line")
    b = lines.where(F.col("feed") == "feed_b").select("line")
    return dedup_against(b, a, ["line"])


LINES_NEW_IN_FEED_B_SQL = VISIBLE_LINES_SQL + """
, x AS (SELECT vl.line, vf.feed FROM vl JOIN vf USING (file_id))
SELECT line FROM x WHERE feed = 'feed_b' EXCEPT SELECT line FROM x WHERE feed = 'feed_a'
"""
