import datetime as dt

from quayside.plans.acceptance import fingerprint, replay_checks
from quayside.plans.store import TableStore


def test_a_broken_merge_fails_the_replay_check(spark):
    store = TableStore(spark, label="test-replay")
    rows = spark.createDataFrame([("a", dt.date(2025, 6, 1), 1, None), ("b", None, 2, "x")],
                                 "order_id string, order_date date, total int, note string")
    store.merge("fct_orders", rows, ["order_id"], dt.datetime(2025, 7, 1))
    before = {"fct_orders": fingerprint(store.read("fct_orders"))}

    store.merge("fct_orders", rows, ["order_id"], dt.datetime(2025, 7, 2))
    assert [r.status for r in replay_checks(spark, before, {"fct_orders": fingerprint(store.read("fct_orders"))}).collect()] == ["PASS"]

    appended = store.read("fct_orders").unionByName(rows, allowMissingColumns=True)  # what a merge without keys would do
    moved = store.read("fct_orders").selectExpr("order_id", "order_date", "total", "nvl(note, 'x') AS note")
    for broken in (appended, moved):
        assert [r.status for r in replay_checks(spark, before, {"fct_orders": fingerprint(broken)}).collect()] == ["FAIL"]
