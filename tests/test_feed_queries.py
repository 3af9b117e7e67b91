import pytest

from linefold.plans import feeds
from tests.oracle import assert_same

CASES = [
    (feeds.pooled_feed_lines, feeds.POOLED_FEED_LINES_SQL),
    (feeds.split_feed_lines, feeds.SPLIT_FEED_LINES_SQL),
    (feeds.merged_feed_pairs, feeds.MERGED_FEED_PAIRS_SQL),
    (feeds.members_per_group, feeds.MEMBERS_PER_GROUP_SQL),
    (feeds.first_thousand_lines, feeds.FIRST_THOUSAND_LINES_SQL),
    (feeds.distinct_event_rows, feeds.DISTINCT_EVENT_ROWS_SQL),
    (feeds.line_counts, feeds.LINE_COUNTS_SQL),
    (feeds.most_repeated_lines, feeds.MOST_REPEATED_LINES_SQL),
    (feeds.pairs_missing_from_membership, feeds.PAIRS_MISSING_FROM_MEMBERSHIP_SQL),
    (feeds.lines_new_in_feed_b, feeds.LINES_NEW_IN_FEED_B_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)
