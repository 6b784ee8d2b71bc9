import os

import pytest

from shoplake.plans import changes as c
from tests.compare import assert_same

CASES = [
    (c.upsert_orders, c.UPSERT_ORDERS_SQL),
    (c.upsert_orders_newest_wins, c.UPSERT_ORDERS_NEWEST_WINS_SQL),
    (c.apply_changes, c.APPLY_CHANGES_SQL),
    (c.changes_since, c.CHANGES_SINCE_SQL),
    (c.snapshot_as_of, c.SNAPSHOT_AS_OF_SQL),
    (c.cascade_delete, c.CASCADE_DELETE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_match_sql(spark, query, sql, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, source), sql, source)


def test_late_update_cannot_revive_deleted_key(spark):
    from shoplake.operators.changes import apply_changes
    base = spark.createDataFrame([(1, "a", 0)], "order_id long, v string, change_seq long")
    feed = spark.createDataFrame(
        [(1, "I", "x", 1), (1, "D", None, 3), (1, "U", "late", 2), (2, "I", "new", 5), (2, "I", "new", 5)],
        "order_id long, op string, v string, change_seq long")
    out = apply_changes(base.drop("change_seq"), feed, ["order_id"]).collect()
    assert [(r.order_id, r.v) for r in out] == [(2, "new")]
