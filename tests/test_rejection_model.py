import pytest

from linefold.ml.rejection import rejection_scores
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scores_cover_unreviewed_files(spark, request, folder):
    root = request.getfixturevalue(folder)
    scores, auc = rejection_scores(spark, root)
    rows = scores.collect()
    want = {r[0] for r in duck(root).execute(
        "SELECT file_id FROM feed_files WHERE review_status IS NULL").fetchall()}
    assert {r.file_id for r in rows} == want and len(rows) == len(want)
    assert all(0.0 <= r.p_rejected <= 1.0 for r in rows)
    assert auc is None or 0.0 <= auc <= 1.0


def test_cross_validated_auc(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    _, auc = rejection_scores(spark, root)
    assert auc >= 0.70
