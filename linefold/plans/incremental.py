"""Monthly incremental merge of the delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions.lines import utc_date
from linefold.jobs.incremental import merge_run, merged_set
from linefold.session import scratch_path
from linefold.sources.tables import raw_lines, visible_files


def monthly_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental merge once per month of receipt, in month order.

    Each run sees only the visible files received in its month; the result
    is the merged set after the last month, each line with the first month
    whose files held it.
    """
    state = scratch_path(spark, "incremental-merge")
    files = visible_files(spark, root, "received_at").withColumn(
        "month", F.trunc(utc_date("received_at"), "month"))
    lines = raw_lines(spark, root)
    months = [r[0] for r in files.select("month").distinct().orderBy("month").collect()]
    for month in months:
        merge_run(spark, lines, files.where(F.col("month") == F.lit(month)), state,
                  month.strftime("%Y-%m"), month)
    return merged_set(spark, state)


MONTHLY_INCREMENTAL_MERGE_SQL = """
SELECT l.line, CAST(min(date_trunc('month', f.received_at)) AS DATE) AS first_month
FROM feed_lines l JOIN feed_files f USING (file_id)
WHERE left(regexp_extract(f.path, '[^/]*$'), 1) NOT IN ('.', '_')
GROUP BY l.line
"""
