import os

import pytest

from linefold.plans import publication as p
from linefold.plans.quality import clean_pairs
from tests.oracle import assert_same

CASES = [
    (p.published_constituents, p.PUBLISHED_CONSTITUENTS_SQL),
    (p.monthly_constituent_changes, p.MONTHLY_CONSTITUENT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_no_clean_pair_is_lost(spark, sf001, workdir):
    out = os.path.join(workdir, "out")
    p.published_constituents(spark, sf001, out)
    written = spark.read.parquet(out)
    assert {r.status for r in written.select("status").distinct().collect()} == {"published", "held_back"}
    assert written.count() == written.select("index_code", "ticker").distinct().count()
    chains = p.ticker_chains(spark, sf001).selectExpr("ticker", "current_ticker")
    pairs = clean_pairs(spark, sf001).join(chains, "ticker", "left").selectExpr(
        "index_code", "coalesce(current_ticker, ticker) AS ticker")
    assert pairs.join(written, ["index_code", "ticker"], "left_anti").count() == 0
