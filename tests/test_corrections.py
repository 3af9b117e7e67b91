import os
import random
import re
import unicodedata

import pytest

from linefold.jobs import withdrawal
from linefold.operators.asof import latest_fact
from linefold.plans import corrections as c
from linefold.plans import deliveries
from pyspark.sql import functions as F
from tests.oracle import assert_same, duck_rows

CASES = [
    (c.lines_after_withdrawal, c.LINES_AFTER_WITHDRAWAL_SQL),
    (c.restated_month_ends, c.RESTATED_MONTH_ENDS_SQL),
    (c.stale_deliveries, c.STALE_DELIVERIES_SQL),
    (deliveries.contributions, deliveries.CONTRIBUTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_withdrawing_twice_and_after_a_stop(spark, workdir):
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "b"), (2, None), (3, "c")],
                                  "file_id long, line string")
    files = lambda *ids: spark.createDataFrame([(i,) for i in ids], "file_id long")
    state = os.path.join(workdir, "state")
    support = lambda: {r.line: (r.files_left, r.files_withdrawn)
                       for r in withdrawal.line_support(spark, state).collect()}
    withdrawal.withdraw_files(lines, files(1), state)
    assert support() == {}
    withdrawal.add_files(lines, files(1, 2), state)
    withdrawal.add_files(lines, files(2, 3, 3), state)
    assert support() == {"a": (1, 0), "b": (2, 0), None: (1, 0), "c": (1, 0)}
    # A run that stopped when it had only listed its files.
    files(1).withColumn("change", F.lit(-1)).write.parquet(f"{state}/files/run=000002")
    after = {"a": (0, 1), "b": (1, 1), None: (1, 0), "c": (1, 0)}
    for _ in range(2):
        withdrawal.withdraw_files(lines, files(1), state)
        assert support() == after
    withdrawal.add_files(lines, files(1), state)  # a withdrawn file doesn't come back by itself
    assert support() == after


def test_latest_fact_of_a_hot_key(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["hot"] * 9 + ["x", "y"]), rng.randrange(200)) for i in range(400)]
    facts = [(k, rng.randrange(200), i) for i, k in enumerate(["hot"] * 60 + ["x", "z"] * 3)]
    frames = (spark.createDataFrame(rows, "id long, k string, at long"),
              spark.createDataFrame(facts, "k string, since long, v long"))
    for sign in (1, -1):
        got = latest_fact(*frames, ["k"], sign * F.col("at"), sign * F.col("since"), F.col("v"), "v",
                          stretch=7)
        want = {(i, k, at, max(((sign * s, v) for f, s, v in facts if f == k and sign * s <= sign * at),
                               default=(0, None))[1]) for i, k, at in rows}
        assert set(map(tuple, got.collect())) == want


def test_latest_fact_prepares_rows_once(spark, workdir):
    spark.range(100).selectExpr("id", "id % 5 AS k", "id AS at").write.parquet(f"{workdir}/rows")
    rows = spark.read.parquet(f"{workdir}/rows").distinct()
    facts = spark.range(5).selectExpr("id AS k", "id AS since", "id AS v")
    got = latest_fact(rows, facts, ["k"], F.col("at"), F.col("since"), F.col("v"), "v", stretch=7)
    assert sorted(map(tuple, got.collect())) == [(i, i % 5, i, i % 5) for i in range(100)]
    assert "ReusedExchange" in got._jdf.queryExecution().executedPlan().toString()


def plain_repair(line, codes, tickers):
    rest = "".join(x for x in unicodedata.normalize("NFKD", line) if unicodedata.category(x) != "Mn")
    rest = rest.removeprefix("﻿").strip(" \t\r")
    found = re.fullmatch(r"([0-9]{3}) *[,;|]? *([A-Za-z]{1,5}(\.[A-Za-z])?) *(,(.|\n)*)?", rest)
    if found and found[1] in codes and found[2].upper() in tickers:
        return found[1], found[2].upper()
    return None, None


def test_repairs_of_single_lines(spark):
    """Spellings made up for this test."""
    lines = ["240;abc", "240ABC", "240 | Abc ,w=0.25", "２４０，ＡＢＣ", "240,ÁBC", "﻿240 ,ABC\t",
             "240,ABC,x\ny", "240,,ABC", "index,ticker", "999;ABC", "240;ZZZ", "240;ABC.D", "240;ABC.", "", "2４0;abc.d"]
    df = spark.createDataFrame([(i, x, "n") for i, x in enumerate(lines)], "id long, line string, note string")
    codes = spark.createDataFrame([("240",)], "index_code string")
    tickers = spark.createDataFrame([("ABC",), ("ABC.D",)], "ticker string")
    got = {r.line: (r.index_code, r.ticker) for r in c.repair_lines(df, codes, tickers).collect()}
    assert got == {x: plain_repair(x, {"240"}, {"ABC", "ABC.D"}) for x in lines}
    assert sum(x[0] is not None for x in got.values()) == 9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repaired_lines(spark, request, folder, workdir):
    root, out = request.getfixturevalue(folder), os.path.join(workdir, "out")
    names = lambda sql: {x[0] for x in duck_rows(root, sql)}
    codes = names("SELECT index_code FROM indexes")
    tickers = names("SELECT ticker FROM securities UNION SELECT old_ticker FROM ticker_changes "
                    "UNION SELECT new_ticker FROM ticker_changes")
    malformed = duck_rows(root, c.VISIBLE_CLASSIFIED_SQL
                          + "SELECT file_id, line_no, line FROM cl WHERE status = 'malformed'")
    want = {(*x, *plain_repair(x[2], codes, tickers)) for x in malformed}
    got = list(map(tuple, c.repaired_lines(spark, root, out).collect()))
    assert len(got) == len(want) == sum(malformed.values()) and set(got) == want
    pairs = list(map(tuple, spark.read.parquet(f"{out}/pairs").collect()))
    assert len(pairs) == len(set(pairs)) and set(pairs) == {x[3:] for x in want if x[3]}
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(x[3] is None for x in want)
