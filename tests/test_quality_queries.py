import pytest

from linefold.plans import quality as q
from tests.oracle import assert_same

CASES = [
    (q.line_statuses, q.LINE_STATUSES_SQL),
    (q.normalized_pairs, q.NORMALIZED_PAIRS_SQL),
    (q.spelling_variants, q.SPELLING_VARIANTS_SQL),
    (q.manifest_check, q.MANIFEST_CHECK_SQL),
    (q.file_quality, q.FILE_QUALITY_SQL),
    (q.merge_stats, q.MERGE_STATS_SQL),
    (q.unknown_codes, q.UNKNOWN_CODES_SQL),
    (q.unknown_tickers, q.UNKNOWN_TICKERS_SQL),
    (q.feed_overlap, q.FEED_OVERLAP_SQL),
    (q.pairs_in_all_feeds, q.PAIRS_IN_ALL_FEEDS_SQL),
    (q.pairs_of_one_feed, q.PAIRS_OF_ONE_FEED_SQL),
    (q.member_counts, q.MEMBER_COUNTS_SQL),
    (q.indexes_per_ticker, q.INDEXES_PER_TICKER_SQL),
    (q.index_size_ranks, q.INDEX_SIZE_RANKS_SQL),
    (q.pair_provenance, q.PAIR_PROVENANCE_SQL),
    (q.reconcile_membership, q.RECONCILE_MEMBERSHIP_SQL),
    (q.provider_rollup, q.PROVIDER_ROLLUP_SQL),
    (q.monthly_changes, q.MONTHLY_CHANGES_SQL),
    (q.daily_line_volume, q.DAILY_LINE_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)
