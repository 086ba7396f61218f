import datetime as dt

from quayside.operators.merge import one_per_key
from quayside.plans.store import TableStore

DAY = dt.date(2025, 6, 1)
COLUMNS = "order_id string, order_date date, total int, _source_loaded_at timestamp"


def _orders(spark, *rows):
    return spark.createDataFrame([(key, day and DAY + dt.timedelta(days=day - 1), total, dt.datetime(2025, 7, hour))
                                  for key, day, total, hour in rows], COLUMNS)


def test_merge_writes_only_the_dates_it_touches(spark):
    store = TableStore(spark, label="test-dates")
    first, later = dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 2)
    store.merge("fct_orders", _orders(spark, ("a", 1, 1, 1), ("b", 2, 2, 1), ("c", 3, 3, 1), ("d", 4, 4, 1), ("e", None, 5, 1)),
                ["order_id"], first)
    before = store.folders("fct_orders")
    assert sorted(before) == ["2025-06-01", "2025-06-02", "2025-06-03", "2025-06-04", "none"]

    # b changes, c moves to another day, f is new and comes twice.
    delta = _orders(spark, ("b", 2, 20, 2), ("c", 5, 30, 2), ("f", 2, 7, 2), ("f", 2, 6, 3))
    written = store.merge("fct_orders", delta, ["order_id"], later)
    actions = {r.order_id: r["__merge_action"] for r in written.collect()}
    assert actions == {"b": "update", "c": "update", "f": "insert"}
    after = store.folders("fct_orders")
    assert {day: after[day] for day in ("2025-06-01", "2025-06-04", "none")} == \
        {day: before[day] for day in ("2025-06-01", "2025-06-04", "none")}
    assert sorted(after) == ["2025-06-01", "2025-06-02", "2025-06-04", "2025-06-05", "none"]
    rows = {r.order_id: (r.total, r._inserted_at, r._updated_at) for r in store.read("fct_orders").collect()}
    assert rows == {"a": (1, first, first), "b": (20, first, later), "c": (30, first, later), "d": (4, first, first),
                    "e": (5, first, first), "f": (6, later, later)}

    store.merge("fct_orders", delta.limit(0), ["order_id"], later)
    assert store.folders("fct_orders") == after
    assert store.read_version("fct_orders", 0).count() == 5


def test_new_columns_are_empty_in_untouched_dates(spark):
    store = TableStore(spark, label="test-new-column")
    store.merge("fct_orders", _orders(spark, ("a", 1, 1, 1), ("b", 2, 2, 1)), ["order_id"], dt.datetime(2025, 7, 1))
    wider = _orders(spark, ("b", 2, 3, 2)).selectExpr("*", "'web' AS channel")
    store.merge("fct_orders", wider, ["order_id"], dt.datetime(2025, 7, 2))
    assert {r.order_id: r.channel for r in store.read("fct_orders").collect()} == {"a": None, "b": "web"}


def test_of_rows_that_repeat_a_key_the_latest_counts(spark):
    rows = spark.createDataFrame([(1, 5, "x"), (1, 7, "a"), (1, 7, "b"), (None, None, "n"), (None, 1, None)], "k int, at int, v string")
    assert {r.k: (r["at"], r.v) for r in one_per_key(rows, ["k"], ["at"]).collect()} == {1: (7, "b"), None: (1, None)}
