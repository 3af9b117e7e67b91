import pytest

from linefold.plans import notices as n
from tests.oracle import assert_same

CASES = [
    (n.history, n.HISTORY_SQL),
    (n.members_as_of, n.MEMBERS_AS_OF_SQL),
    (n.members_as_known_at, n.MEMBERS_AS_KNOWN_AT_SQL),
    (n.daily_sizes, n.DAILY_SIZES_SQL),
    (n.turnover, n.TURNOVER_SQL),
    (n.late_notices, n.LATE_NOTICES_SQL),
    (n.conflicting, n.CONFLICTING_SQL),
    (n.days_in_force_2026, n.DAYS_IN_FORCE_SQL),
    (n.survival, n.SURVIVAL_SQL),
    (n.membership_after_notices, n.MEMBERSHIP_AFTER_NOTICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_hot_pair_split_over_buckets(spark):
    """One pair with many notices over many hours, out of stored order."""
    import datetime as dt
    import random
    from linefold.operators.history import membership_intervals
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(5)
    rows, state, want, start = [], False, [], None
    for i in range(600):
        at = t0 + dt.timedelta(minutes=37 * i)
        action = rng.choice(["ADD", "ADD", "DROP"])
        rows.append((i, "240", "HOT", action, at, at))
        if action == "ADD" and not state:
            state, start = True, at
        elif action == "DROP" and state:
            state = False
            want.append((start, at))
    if state:
        want.append((start, None))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "event_id long, index_code string, ticker string, action string, "
                                     "effective_at timestamp, published_at timestamp")
    got = sorted((r.valid_from, r.valid_to) for r in membership_intervals(df).collect())
    norm = lambda d: d.astimezone(dt.timezone.utc).replace(tzinfo=None) if d else None
    assert got == sorted((norm(a), norm(b)) for a, b in want)
