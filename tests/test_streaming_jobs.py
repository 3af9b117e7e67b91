"""Streaming jobs on small inputs written by the tests, stopped and restarted."""

import datetime as dt
import os

from pyspark.sql import functions as F

from linefold.streaming import jobs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def land(spark, rows, schema, source, k):
    """Write one chunk of rows into the watched folder (each chunk one batch)."""
    path = os.path.join(source, f"chunk={k:03d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (1_700_000_000 + k, 1_700_000_000 + k))


def run(spark, source, schema, start):
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .parquet(source).drop("chunk"))
    start(stream).awaitTermination()


def test_distinct_lines_survive_restart(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, d) for d in ("src", "out", "ckpt"))
    os.makedirs(source)
    schema = "file_id long, line string"
    files = spark.createDataFrame([(1, "/l/a.txt"), (2, "/l/.hidden"), (3, "/l/b.txt")],
                                  "file_id long, path string")
    start = lambda s: jobs.merge_lines_stream(s, files, out, ckpt, available_now=True)
    land(spark, [(1, "x"), (1, "x"), (2, "zz"), (1, "")], schema, source, 0)
    run(spark, source, schema, start)
    land(spark, [(3, "x"), (3, "y"), (1, "X")], schema, source, 1)
    run(spark, source, schema, start)
    run(spark, source, schema, start)
    got = sorted(r.line for r in spark.read.parquet(out).collect())
    assert got == ["", "X", "x", "y"]


def test_copies_within_a_batch_are_merged_before_the_shuffle(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, d) for d in ("src", "out", "ckpt"))
    os.makedirs(source)
    files = spark.createDataFrame([(1, "/l/a.txt")], "file_id long, path string")
    land(spark, [(1, "x")] * 500 + [(1, "y")] * 500, "file_id long, line string", source, 0)
    rows = spark.readStream.schema("file_id long, line string").parquet(source)
    query = jobs.merge_lines_stream(rows, files, out, ckpt, available_now=True)
    query.awaitTermination()
    state = query.lastProgress.stateOperators[0]
    assert state.numRowsTotal == state.numRowsUpdated == 2
    assert "numDroppedDuplicateRows" not in state.customMetrics  # 998 copies never got there
    assert sorted(r.line for r in jobs.read_merged_lines(spark, out).collect()) == ["x", "y"]


def test_sliding_windows_count_a_ticker_once(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, d) for d in ("src", "out", "ckpt"))
    os.makedirs(source)
    schema = "event_id long, index_code string, ticker string, published_at timestamp"
    h = lambda x: T0 + dt.timedelta(hours=x)
    rows = [(1, "240", "A", h(1)), (2, "240", "A", h(13)), (3, "240", None, h(13)),
            (4, "240", "B", h(14)), (5, "240", "A", h(37)), (6, None, "A", h(5)), (7, "240", "A", h(2))]
    start = lambda s: jobs.sliding_change_counts_stream(s, out, ckpt, available_now=True)
    for k, part in enumerate([rows[4:], rows[:4] + rows[5:6]]):
        land(spark, part, schema, source, k)
        run(spark, source, schema, start)
    got = jobs.read_sliding_change_counts(spark, out)
    want = {}
    for _, code, ticker, at in rows:
        for back in range(4):
            begin = (at - T0) // dt.timedelta(hours=6) - back
            want.setdefault((code, begin), []).append(ticker)
    begin = ((F.unix_micros("window_start") - int(T0.timestamp()) * 10**6) / jobs.STEP_MICROS).cast("int")
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.select(
        "index_code", begin, "notices", "tickers").collect()} == {
        key: (len(t), len(set(t) - {None})) for key, t in want.items()}
    # No row is copied into its four windows before tickers are told apart.
    assert "Expand" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_copies_are_dropped_whenever_they_come(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, d) for d in ("src", "out", "ckpt"))
    os.makedirs(source)
    schema = ("event_id long, index_code string, ticker string, action string, "
              "effective_at timestamp, published_at timestamp")
    row = lambda eid: (eid, "240", None if eid == 3 else "AB", "ADD", T0, T0 - dt.timedelta(days=400 * eid))
    start = lambda s: jobs.dedup_notices_stream(s, out, ckpt, available_now=True)
    for k, ids in enumerate([(1, 2, 1, 3), (9,), (2, 4, 3), (1,)]):
        land(spark, list(map(row, ids)), schema, source, k)
        run(spark, source, schema, start)
    assert sorted(r.event_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4, 9]


def test_pairs_are_alerted_once(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, d) for d in ("src", "out", "ckpt"))
    os.makedirs(source)
    schema = "file_id long, line_no long, line string"
    files = spark.createDataFrame([(i, f"/l/{i}", T0 + dt.timedelta(days=-i)) for i in range(3)],
                                  "file_id long, path string, received_at timestamp")
    indexes = spark.createDataFrame([("240",)], "index_code string")
    start = lambda s: jobs.new_pair_alerts_stream(s, files, indexes, out, ckpt, available_now=True)
    for k, rows in enumerate([[(0, 1, "240,A"), (0, 2, "240,A")], [(1, 1, "240,a"), (1, 2, "240,B")],
                              [(0, 3, "240,B"), (0, 4, "bad")]]):
        land(spark, rows, schema, source, k)
        run(spark, source, schema, start)
    alerts = jobs.committed_batches(spark, out).where("alert").select("batch", "ticker").collect()
    assert sorted(map(tuple, alerts)) == [(0, "A"), (1, "B")]
    first = jobs.read_new_pair_alerts(spark, out).select("ticker", "first_file_id", "first_line_no")
    assert sorted(map(tuple, first.collect())) == [("A", 1, 1), ("B", 1, 2)]


def test_sessions_merge_across_batches(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, d) for d in ("src", "out", "ckpt"))
    os.makedirs(source)
    schema = "file_id long, feed string, received_at timestamp, size_bytes long"
    h = lambda x: T0 + dt.timedelta(hours=x)
    start = lambda s: jobs.arrival_sessions_stream(s, out, ckpt, available_now=True)
    land(spark, [(1, "a", h(0), 10), (2, "a", h(10), 20), (3, "b", h(0), 5)], schema, source, 0)
    run(spark, source, schema, start)
    # Arrives late and joins the two sessions of feed a into one.
    land(spark, [(4, "a", h(5), 1)], schema, source, 1)
    run(spark, source, schema, start)
    got = sorted((r.feed, r.session_start.hour, r.files, r.bytes)
                 for r in jobs.read_arrival_sessions(spark, out).collect())
    assert got == [("a", 0, 3, 31), ("b", 0, 1, 5)]


def test_upsert_stream_matches_batch(spark, workdir):
    from linefold.plans.notices import apply_notices
    source, out, ckpt = (os.path.join(workdir, d) for d in ("src", "out", "ckpt"))
    os.makedirs(source)
    schema = ("event_id long, index_code string, ticker string, action string, "
              "effective_at timestamp, published_at timestamp")
    table = spark.createDataFrame(
        [("240", "AB", dt.date(2025, 1, 1), dt.date(2025, 6, 1), 7),
         ("240", "CD", dt.date(2025, 1, 1), dt.date(2025, 6, 1), None),
         ("240", "EF", dt.date(2025, 1, 1), dt.date(2025, 6, 1), 8)],
        "index_code string, ticker string, first_seen date, last_seen date, source_file_id long")
    d = lambda x: T0 + dt.timedelta(days=x)
    batches = [
        [(1, "240", "AB", "DROP", d(5), d(0)), (2, "240", "GH", "ADD", d(3), d(0))],
        # Out of effective order: an earlier ADD of AB arrives after its DROP.
        [(3, "240", "AB", "ADD", d(1), d(6)), (4, "240", "CD", "DROP", d(2), d(6)),
         (4, "240", "CD", "DROP", d(2), d(6))],
        [(5, "240", "AB", "ADD", d(9), d(9)), (6, "240", None, "ADD", d(9), d(9))],
    ]
    start = lambda s: jobs.upsert_membership_stream(s, table, out, ckpt, available_now=True)
    for k, rows in enumerate(batches):
        land(spark, rows, schema, source, k)
        run(spark, source, schema, start)
    got = sorted(map(tuple, jobs.read_upserted_membership(spark, out).collect()), key=repr)
    every = spark.createDataFrame([r for b in batches for r in b], schema).where(
        F.col("ticker").isNotNull()).dropDuplicates(["event_id"])
    want = sorted(map(tuple, apply_notices(table, every).collect()), key=repr)
    assert got == want


def test_batches_keep_notices_from_the_last_drop_on(spark):
    d = lambda x: T0 + dt.timedelta(days=x)
    rows = [(1, "240", "AB", "ADD", d(1), d(0)), (2, "240", "AB", "DROP", d(2), d(0)),
            (3, "240", "AB", "ADD", d(3), d(0)), (4, "240", "AB", "ADD", d(4), d(0)),
            (5, "240", "CD", "ADD", d(1), d(0))]
    kept = jobs.standing_notices(spark.createDataFrame(
        rows, "event_id long, index_code string, ticker string, action string, "
              "effective_at timestamp, published_at timestamp"))
    assert sorted(r.event_id for r in kept.collect()) == [2, 3, 4, 5]


def test_files_exactly_six_hours_apart_are_two_sessions(spark):
    from linefold.plans.deliveries import arrival_sessions
    rows = [("a", T0, 1), ("a", T0 + dt.timedelta(hours=6), 2),
            ("a", T0 + dt.timedelta(hours=12, microseconds=-1), 4)]
    got = arrival_sessions(spark.createDataFrame(
        rows, "feed string, received_at timestamp, size_bytes long"))
    length = F.unix_micros("session_end") - F.unix_micros("session_start")
    six = 6 * 3600 * 10**6
    assert sorted(map(tuple, got.select("files", "bytes", length).collect())) == [
        (1, 1, six), (2, 6, 2 * six - 1)]


def test_very_late_notices_are_counted(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, d) for d in ("src", "out", "ckpt"))
    os.makedirs(source)
    schema = "event_id long, index_code string, action string, effective_at timestamp"
    start = lambda s: jobs.hourly_change_counts_stream(s, out, ckpt, available_now=True)
    land(spark, [(1, "240", "ADD", T0)], schema, source, 0)
    run(spark, source, schema, start)
    land(spark, [(1, "240", "ADD", T0), (2, "240", "DROP", T0 - dt.timedelta(days=400))],
         schema, source, 1)
    run(spark, source, schema, start)
    got = jobs.read_hourly_change_counts(spark, out)
    assert sorted((r.adds, r.drops) for r in got.collect()) == [(0, 1), (1, 0)]
