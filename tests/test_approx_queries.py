import pytest

from linefold.plans import approx as a
from linefold.plans import deliveries as d
from linefold.plans import feeds, quality
from tests.oracle import assert_same, duck

CASES = [
    (a.pair_overlaps, a.PAIR_OVERLAPS_SQL),
    (a.similarity_clusters, a.SIMILARITY_CLUSTERS_SQL),
    (d.delivery_gaps, d.DELIVERY_GAPS_SQL),
    (d.feed_sessions, d.FEED_SESSIONS_SQL),
    (d.notice_lag, d.NOTICE_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimate_within_3pct(spark, root):
    got = a.approx_distinct_line_count(spark, root).collect()[0]
    exact = duck(root).execute(feeds.VISIBLE_LINES_SQL + "SELECT count(*), count(DISTINCT line) FROM vl").fetchall()[0]
    assert got.lines == exact[0]
    assert abs(got.distinct_est - exact[1]) <= 0.03 * exact[1]


def test_member_estimates_within_5pct(spark, root):
    got = {r.index_code: r.members_est for r in a.approx_members_per_index(spark, root).collect()}
    exact = dict(duck(root).execute(quality.VISIBLE_CLASSIFIED_SQL +
                                    "SELECT index_code, count(*) FROM cp GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, root):
    got = {r.line: r.occurrences_est for r in a.approx_heavy_lines(spark, root).collect()}
    con = duck(root)
    n = con.execute(feeds.VISIBLE_LINES_SQL + "SELECT count(*) FROM vl").fetchall()[0][0]
    counts = dict(con.execute(feeds.LINE_COUNTS_SQL).fetchall() and
                  con.execute(feeds.VISIBLE_LINES_SQL + "SELECT line, count(*) FROM vl GROUP BY line").fetchall())
    for line, c in counts.items():
        if c >= 0.01 * n:
            assert line in got
    for line, est in got.items():
        assert counts[line] >= 0.005 * n
        assert abs(est - counts[line]) <= 0.001 * n


def test_similar_pairs(spark, root):
    got = {(r.code_a, r.code_b): r.jaccard_est for r in a.similar_index_pairs(spark, root).collect()}
    exact = {(r[0], r[1]): r[4] for r in duck(root).execute(a.PAIR_OVERLAPS_SQL).fetchall()}
    for k, j in exact.items():
        if j >= 0.5:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.3 and abs(est - exact[k]) <= 0.05


def test_bloom_subset_and_recall(spark, root):
    got = [tuple(r) for r in a.bloom_missing_pairs(spark, root).collect()]
    exact = set(duck(root).execute(feeds.PAIRS_MISSING_FROM_MEMBERSHIP_SQL).fetchall())
    assert len(got) == len(set(got))
    assert set(got) <= exact
    assert len(got) >= 0.99 * len(exact)


def test_size_quantile_ranks(spark, root):
    rows = a.file_size_quantiles(spark, root).collect()
    sizes = {}
    for feed, s in duck(root).execute("SELECT feed, size_bytes FROM feed_files").fetchall():
        sizes.setdefault(feed, []).append(s)
    assert len(rows) == 3 * len(sizes)
    for r in rows:
        v = sizes[r.feed]
        n = len(v)
        assert sum(x <= r.size_bytes for x in v) >= (r.q - 0.01) * n
        assert sum(x >= r.size_bytes for x in v) >= (1 - r.q - 0.01) * n


def test_sample_sizes_and_membership(spark, root):
    got = [tuple(r) for r in a.sampled_members(spark, root, seed=7).collect()]
    pairs = set(duck(root).execute(quality.VISIBLE_CLASSIFIED_SQL + "SELECT * FROM cp").fetchall())
    assert len(got) == len(set(got)) and set(got) <= pairs
    per = {}
    for c, t in pairs:
        per[c] = per.get(c, 0) + 1
    drawn = {}
    for c, t in got:
        drawn[c] = drawn.get(c, 0) + 1
    assert drawn == {c: min(20, n) for c, n in per.items()}


def test_sample_is_uniform_over_tickers(spark, root):
    """Across seeds every ticker of a big index is drawn about equally often."""
    hits = {}
    runs = 30
    for seed in range(runs):
        for r in a.sampled_members(spark, root, seed=seed).where("index_code = '240'").collect():
            hits[r.ticker] = hits.get(r.ticker, 0) + 1
    n = duck(root).execute(quality.VISIBLE_CLASSIFIED_SQL +
                           "SELECT count(*) FROM cp WHERE index_code = '240'").fetchall()[0][0]
    if n <= 20:
        pytest.skip("index too small to sample")
    expected = runs * 20 / n
    assert sum(hits.values()) == runs * 20
    assert max(hits.values()) <= expected + 6 * expected ** 0.5 + 3
