import pytest

from linefold.plans import lookups as r
from tests.oracle import assert_same

CASES = [
    (r.ticker_chains, r.TICKER_CHAINS_SQL),
    (r.members_on_current_tickers, r.MEMBERS_ON_CURRENT_TICKERS_SQL),
    (r.security_on_last_seen, r.SECURITY_ON_LAST_SEEN_SQL),
    (r.seen_after_delisting, r.SEEN_AFTER_DELISTING_SQL),
    (r.renamed_after_last_seen, r.RENAMED_AFTER_LAST_SEEN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_long_chain_resolves(spark):
    """A chain longer than any fixed unrolling, plus a same-day fork."""
    from linefold.operators.chains import resolve
    import datetime as dt
    d0 = dt.date(2020, 1, 1)
    rows = [(i, f"T{i}", f"T{i + 1}", d0 + dt.timedelta(days=i)) for i in range(40)]
    # A rename of T5 effective before T4->T5 does not continue the chain.
    rows.append((100, "T5", "X", d0))
    # Two renames of T0 on the same day: the smaller id starts the walk.
    rows.append((101, "T0", "Y", d0))
    df = spark.createDataFrame(rows, "change_id long, old_ticker string, new_ticker string, effective_on date")
    got = {r.ticker: (r.current_ticker, r.steps) for r in resolve(df).collect()}
    assert got["T0"] == ("T40", 40)
    assert got["T39"] == ("T40", 1)
    assert got["T5"] == ("X", 1)
