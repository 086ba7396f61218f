import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from quayside.plans import incremental
from quayside.plans.constraints import ConstraintFailure
from quayside.plans.store import TableStore
from quayside.plans.warehouse import GOLD_KEYS, Warehouse

from feeds_fixture import load, made_up_raw


def _by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_late_product_is_repaired_and_replay_changes_nothing(spark):
    raw = made_up_raw(spark)
    points = incremental.refresh_points(raw)
    assert points == [dt.date(2025, 6, 2), dt.date(2025, 6, 3), dt.date(2025, 6, 4)]
    store = TableStore(spark, label="test-incremental")
    counts = []
    for p in points[:2]:
        counts += incremental.apply_refresh(spark, raw, store, p)
    after_two = _by_key(store.read("fct_order_lines"), "order_line_id")
    assert after_two["L2"].product_key == "UNKNOWN~0"
    assert after_two["L3"].customer_key == "UNKNOWN~0" and after_two["L3"].product_key == "UNKNOWN~0"
    first_inserted = after_two["L1"]._inserted_at

    counts += incremental.apply_refresh(spark, raw, store, points[2])
    final = _by_key(store.read("fct_order_lines"), "order_line_id")
    assert final["L2"].product_key == "P2~1"
    assert final["L1"].is_cancelled and final["L1"]._inserted_at == first_inserted
    assert final["L1"]._updated_at > first_inserted

    full = _by_key(Warehouse(spark, raw).fct_order_lines, "order_line_id")
    business = ["customer_key", "product_key", "order_id", "net_amount", "cost_amount", "is_cancelled"]
    assert {k: tuple(r[c] for c in business) for k, r in final.items()} == \
        {k: tuple(r[c] for c in business) for k, r in full.items()}

    before = {n: store.read(n).drop("_inserted_at", "_updated_at") for n in ["fct_order_lines", "fct_orders", "dim_customer"]}
    before = {n: sorted(tuple(r) for r in df.collect()) for n, df in before.items()}
    replay = incremental.apply_refresh(spark, raw, store, points[2])
    assert all(c.rows_inserted == 0 for c in replay)
    after = {n: sorted(tuple(r) for r in store.read(n).drop("_inserted_at", "_updated_at").collect()) for n in before}
    assert after == before


def test_merge_report_counts(spark):
    raw = made_up_raw(spark)
    _, counts = incremental.run_refreshes(spark, raw)
    report = incremental.merge_report(spark, counts)
    first = {r.table_name: r for r in report.filter(F.col("refresh_date") == dt.date(2025, 6, 2)).collect()}
    assert first["fct_order_lines"].rows_inserted == 1 and first["dim_customer"].rows_inserted == 2
    assert report.count() == 3 * 7


def test_refresh_reads_only_the_records_it_touches(spark):
    raw = made_up_raw(spark)
    store = TableStore(spark, label="test-touched")
    points = incremental.refresh_points(raw)
    for point in points[:2]:
        incremental.apply_refresh(spark, raw, store, point)
    touched = incremental.touched_records(Warehouse(spark, raw, loaded_through=points[2]), store, points[2])
    # O1 is cancelled, L2 and L3 are retried. Nothing of this day concerns the stock of P1.
    assert sorted(r.order_line_id for r in touched["lines"].collect()) == ["L1", "L2", "L3"]
    assert sorted(r.order_id for r in touched["whole_orders"].collect()) == ["O1"]
    assert [r.product_id for r in touched["stock"].collect()] == ["P2"]


def test_staged_rows_give_the_same_tables(spark):
    raw = made_up_raw(spark)
    stamps = ["_inserted_at", "_updated_at"]
    staged, _ = incremental.run_refreshes(spark, raw)
    direct = TableStore(spark, label="test-direct")
    for point in incremental.refresh_points(raw):
        incremental.apply_refresh(spark, raw, direct, point, touched_only=False)
    for name in GOLD_KEYS:
        a, b = (sorted(map(str, store.read(name).drop(*stamps).collect())) for store in (staged, direct))
        assert a == b, name


def test_one_fact_is_refreshed_with_only_the_tables_it_refers_to(spark):
    raw = made_up_raw(spark)
    stamps = ["_inserted_at", "_updated_at"]
    points = incremental.refresh_points(raw)[1:]
    everything, _ = incremental.run_refreshes(spark, raw, points=points)
    for fact, dimensions in incremental.REFERS_TO.items():
        alone, counts = incremental.run_refreshes(spark, raw, points=points, tables=[*dimensions, fact])
        assert {c.table_name for c in counts} == {*dimensions, fact}
        assert {name for name in GOLD_KEYS if alone.has(name)} == {*dimensions, fact}
        for name in [*dimensions, fact]:
            a, b = (sorted(map(str, store.read(name).drop(*stamps).collect())) for store in (alone, everything))
            assert a == b, name


def test_late_first_refresh_holds_every_fact(spark):
    raw = made_up_raw(spark)
    store = TableStore(spark, label="test-late-start")
    incremental.apply_refresh(spark, raw, store, incremental.refresh_points(raw)[-1])
    full = Warehouse(spark, raw)
    for name in ["fct_order_lines", "fct_orders", "fct_inventory_snapshot"]:
        stamps = ["_inserted_at", "_updated_at"]
        stored, expected = store.read(name).drop(*stamps), full.gold(name).drop(*stamps)
        assert sorted(map(str, stored.collect())) == sorted(map(str, expected.select(stored.columns).collect())), name


def test_bad_delivery_leaves_the_old_tables_until_it_is_corrected(spark):
    raw = made_up_raw(spark)
    store = TableStore(spark, label="test-bad-delivery")
    incremental.apply_refresh(spark, raw, store, incremental.refresh_points(raw)[-1])
    versions = {name: store.version(name) for name in ["dim_customer", "fct_orders", "fct_order_lines"]}

    def delivered(ordered_at):  # a made-up order
        row = ("O7", "C1", ordered_at, "PAID", "USD", "5.00", "0.00", "0.00", "0.00", "5.00", "2025-06-04T10:00:00Z",
               "WEB", "order_headers/order_headers_2025-06-04_s000.csv", 1, load(4))
        headers = raw["order_headers"]
        return {**raw, "order_headers": headers.union(spark.createDataFrame([row], headers.schema))}

    day = load(4).date()
    with pytest.raises(ConstraintFailure, match="order_date"):
        incremental.apply_refresh(spark, delivered("2925-06-04T10:00:00Z"), store, day)
    assert {name: store.version(name) for name in versions} == versions
    assert store.read("fct_orders").where("order_id = 'O7'").count() == 0

    incremental.apply_refresh(spark, delivered("2025-06-04T10:00:00Z"), store, day)
    assert store.read("fct_orders").where("order_id = 'O7'").count() == 1


def test_tables_are_tested_while_the_next_refresh_is_merged(spark, monkeypatch):
    raw, store = made_up_raw(spark), TableStore(spark, label="test-overlap")
    merge, next_merge, overlapped = incremental.merge_refresh, threading.Event(), []

    def merge_refresh(*args):
        if args[3] == load(2).date():
            next_merge.set()
        return merge(*args)

    def enforce(report):
        overlapped.append(next_merge.wait(30))
        if len(overlapped) == 2:
            raise ConstraintFailure("made up for this test")

    monkeypatch.setattr(incremental, "merge_refresh", merge_refresh)
    monkeypatch.setattr(incremental.constraints, "enforce", enforce)
    with pytest.raises(ConstraintFailure):
        incremental.run_refreshes(spark, raw, store, tables=[*incremental.REFERS_TO["fct_orders"], "fct_orders"])
    assert overlapped == [True, True]
    # Only the first refresh was published: O2 arrived with the second.
    assert [row.order_id for row in store.read("fct_orders").collect()] == ["O1"]
