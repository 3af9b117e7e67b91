"""Structured Streaming jobs over delivered lines, notices and arrivals.

Every job takes a streaming DataFrame (any source: files landing in a folder,
a message queue) plus an output folder and a checkpoint folder, and returns
the started ``StreamingQuery``.  Restarting a job with the same checkpoint
resumes where it stopped:

* append jobs write through Spark's file sink, whose log commits each
  micro-batch exactly once;
* ``foreachBatch`` jobs write each micro-batch to its own folder
  ``batch=<id>`` with ``write_once``, so a batch replayed after a stop finds
  its committed folder and writes nothing twice.

The ``read_*`` functions turn an output folder into the job's current
result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linefold.functions.lines import is_visible_path, utc_date
from linefold.operators.history import ORDER, PAIR
from linefold.operators.validate import valid_lines
from linefold.plans.deliveries import arrival_sessions
from linefold.sinks.commit import write_once


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batch={batch_id:012d}"


def _per_batch(out: str, fn: Callable[[DataFrame, int], DataFrame | None]):
    """foreachBatch body: compute a batch's output and commit it once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        result = fn(batch, batch_id)
        if result is not None:
            write_once(result, batch_folder(out, batch_id))
    return run


def committed_batches(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """All rows written by earlier batches of a ``foreachBatch`` job."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if not name.startswith("batch="):
            continue
        bid = int(name[len("batch="):])
        if before is not None and bid >= before:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(st.getPath().toString())
    if not done:
        return None
    return (spark.read.option("basePath", out).parquet(*done)
            .withColumn("batch", F.col("batch").cast("long")))


# ------------------------------------------------------------ distinct lines

def merge_lines_stream(lines: DataFrame, files: DataFrame, out: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Emit each distinct line of visible files once, when first seen.

    ``lines`` streams (file_id, line); ``files`` is the static delivery log
    (file_id, path).  The seen-line set is the query's state (keep it in the
    RocksDB state store at scale).  Copies within a batch are merged before
    they are shuffled or looked up there.
    """
    visible = files.where(is_visible_path("path")).select("file_id")
    seen = (lines.join(visible, "file_id", "left_semi").withColumn("now", F.current_timestamp())
            .groupBy("line").agg(F.min("now").alias("first"), F.max("now").alias("last")))
    # All rows of a batch have one time, so a line with two times was there before.
    new = seen.where(F.col("first") == F.col("last")).select("line")
    sink = _per_batch(out, lambda batch, _: batch)
    return _start(new.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def read_merged_lines(spark: SparkSession, out: str) -> DataFrame:
    """The distinct lines of all committed batches."""
    return committed_batches(spark, out).select("line")


# ------------------------------------------------------------ notice dedup

def dedup_notices_stream(notices: DataFrame, out: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Pass notices through, dropping redelivered copies of an event_id.

    A copy may come any time after the first, so every id seen is remembered:
    one number per notice, in the state store, which lies on disk.
    """
    return _start(notices.dropDuplicates(["event_id"]).writeStream.format("parquet")
                  .option("path", out).outputMode("append"), checkpoint, available_now)


# ------------------------------------------------------------ windowed counts

def _added_counts(notices: DataFrame, out: str, checkpoint: str, available_now: bool,
                  count: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Write what each batch of new notices adds to the counts."""
    sink = _per_batch(out, lambda batch, _: count(batch))
    return _start(notices.dropDuplicates(["event_id"]).writeStream.foreachBatch(sink),
                  checkpoint, available_now)


def hourly_change_counts_stream(notices: DataFrame, out: str, checkpoint: str,
                                available_now: bool = False) -> StreamingQuery:
    """Count ADD and DROP notices by hour of effective time, copies once.

    Notices can arrive any time after they took effect, so no window is ever
    closed: each batch writes its own counts, and ``read_hourly_change_counts``
    adds them up.
    """
    of = lambda action: F.count(F.when(F.col("action") == action, 1))
    used = notices.select("event_id", "index_code", "action", "effective_at")
    return _added_counts(used, out, checkpoint, available_now, lambda batch: (
        batch.groupBy("index_code", F.window("effective_at", "1 hour").start.alias("window_start"))
        .agg(of("ADD").alias("adds"), of("DROP").alias("drops"))))


def read_hourly_change_counts(spark: SparkSession, out: str) -> DataFrame:
    """ADD and DROP counts per index and hour of effective time."""
    return (committed_batches(spark, out).groupBy("index_code", "window_start")
            .agg(F.sum("adds").alias("adds"), F.sum("drops").alias("drops")))


STEP_MICROS = 6 * 3600 * 10**6


def sliding_change_counts_stream(notices: DataFrame, out: str, checkpoint: str,
                                 available_now: bool = False) -> StreamingQuery:
    """Count notices by ticker and quarter of a day, the steps that windows slide by."""
    used = notices.select("event_id", "index_code", "ticker", "published_at")
    return _added_counts(used, out, checkpoint, available_now, lambda batch: (
        batch.groupBy("index_code", "ticker", F.window("published_at", "6 hours").start.alias("step"))
        .agg(F.count("*").alias("n"))))


def read_sliding_change_counts(spark: SparkSession, out: str) -> DataFrame:
    """Notices and distinct tickers per index over one-day windows of
    publication time sliding every six hours.

    A step lies in the windows that start with it and with the three steps
    before it.  A ticker counts there unless its previous step lies in the
    same window, so rows are never multiplied by window and ticker.
    """
    gap = F.unix_micros("step") - F.unix_micros(F.lag("step").over(
        Window.partitionBy("index_code", "ticker").orderBy("step")))
    known = F.col("ticker").isNotNull()
    windows = [F.struct((F.col("step") - F.expr(f"INTERVAL {6 * back} HOURS")).alias("window_start"),
                        "n", F.col(f"t{back}").alias("t")) for back in range(4)]
    return (committed_batches(spark, out).withColumn("gap", gap).groupBy("index_code", "step")
            .agg(F.sum("n").alias("n"), *(
                F.count_if(known & (F.col("gap").isNull() | (F.col("gap") > back * STEP_MICROS)))
                .alias(f"t{back}") for back in range(4)))
            .select("index_code", F.inline(F.array(*windows)))
            .groupBy("index_code", "window_start")
            .agg(F.sum("n").alias("notices"), F.sum("t").alias("tickers")))


# ------------------------------------------------------------ arrival sessions

def arrival_sessions_stream(files: DataFrame, out: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Sessions of file arrivals per feed, kept current batch by batch.

    The sessions are the query's state, where arrivals extend and join them,
    however late they come.  Each batch writes all sessions as they are now,
    which are far fewer than arrivals.  A file must arrive once.
    """
    sink = _per_batch(out, lambda batch, _: batch)
    return _start(arrival_sessions(files).writeStream.outputMode("complete").foreachBatch(sink),
                  checkpoint, available_now)


def read_arrival_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions after the last committed batch."""
    rows = committed_batches(spark, out)
    return rows.where(F.col("batch") == rows.select(F.max("batch")).scalar()).drop("batch")


# ------------------------------------------------------------ new pair alerts

def new_pair_alerts_stream(lines: DataFrame, files: DataFrame, indexes: DataFrame, out: str,
                           checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """One alert per clean pair, the first time a delivered file holds it.

    The state has each pair's earliest sighting (receipt time, file, line) and
    the time of the batch that saw it first.  A batch writes the pairs it holds;
    ``alert`` is set for those that no earlier batch had.  A file received
    earlier but read later corrects the sighting without a second alert.
    """
    visible = files.where(is_visible_path("path")).select("file_id", "received_at")
    valid = valid_lines(lines.join(visible, "file_id"), indexes)
    first = (valid.withColumn("now", F.current_timestamp()).groupBy("index_code", "ticker")
             .agg(F.min(F.struct("received_at", "file_id", "line_no")).alias("f"),
                  F.min("now").alias("alerted_at"))
             .withColumn("alert", F.col("alerted_at") == F.current_timestamp()))
    sink = _per_batch(out, lambda batch, _: batch)
    return _start(first.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def read_new_pair_alerts(spark: SparkSession, out: str) -> DataFrame:
    rows = committed_batches(spark, out)
    first = rows.groupBy("index_code", "ticker").agg(F.min("f").alias("f"))
    return first.select("index_code", "ticker", F.col("f.received_at").alias("first_received_at"),
                        F.col("f.file_id").alias("first_file_id"),
                        F.col("f.line_no").alias("first_line_no"))


# ------------------------------------------------------------ membership upsert

def standing_notices(notices: DataFrame) -> DataFrame:
    """Each pair's notices from its last DROP on.

    A membership is open since the first ADD after the last DROP.  Nothing
    before that DROP can matter again, whatever arrives later, so what is left
    of two sets of notices says the same together as the sets themselves.
    """
    order = F.struct(*ORDER)
    dropped = (notices.where("action = 'DROP'").groupBy(*PAIR).agg(F.max(order).alias("dropped"))
               .select(*(F.col(name).alias(f"dropped_{name}") for name in PAIR), "dropped"))
    same = [F.col(name).eqNullSafe(F.col(f"dropped_{name}")) for name in PAIR]
    return (notices.join(dropped, same, "left")
            .where(F.col("dropped").isNull() | (order >= F.col("dropped"))).select(*notices.columns))


def upsert_membership_stream(notices: DataFrame, table: DataFrame, out: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Keep the membership table current as notices stream in.

    The table as it was is written once.  Each batch then adds those of its
    notices that can still decide a membership, whatever order notices arrive
    in.  ``read_upserted_membership`` puts both together.
    """
    from linefold.plans.notices import collapse_membership

    write_once(collapse_membership(table), f"{out}/base")
    rows = notices.where(F.col("ticker").isNotNull()).select(*PAIR, "action", *ORDER)
    sink = _per_batch(f"{out}/notices", lambda batch, _: standing_notices(batch))
    return _start(rows.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_upserted_membership(spark: SparkSession, out: str) -> DataFrame:
    """The membership table after every committed batch."""
    from linefold.plans.notices import with_notice_state

    base, kept = spark.read.parquet(f"{out}/base"), committed_batches(spark, f"{out}/notices")
    if kept is None:
        return base
    added = F.when(F.col("action") == "ADD", F.col("effective_at"))
    state = standing_notices(kept).groupBy(*PAIR).agg(
        utc_date(F.max("effective_at")).alias("latest"), utc_date(F.min(added)).alias("open_from"))
    return with_notice_state(base, state)
