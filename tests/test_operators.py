import datetime as dt
import random

from pyspark.sql import functions as F

from quayside.operators.asof import as_of_join, hot_keys
from quayside.operators.dedup import latest, latest_by_key, latest_nulls_first
from quayside.operators.merge import changed_rows, high_water_delta, merge_upsert

T = dt.datetime


def test_latest_by_key_order_and_nulls(spark):
    rows = [
        ("k1", T(2025, 1, 1), 1, "f1"), ("k1", T(2025, 1, 2), 2, "f1"), ("k1", None, 3, "f1"),
        ("k2", None, 1, "f1"), ("k2", None, 2, "f2"), (None, T(2025, 1, 9), 1, "f9"),
    ]
    df = spark.createDataFrame(rows, "k string, t timestamp, n int, f string")
    out = {r.k: (r.t, r.n) for r in latest_by_key(df, ["k"], [latest("t"), latest("n")]).collect()}
    assert out == {"k1": (T(2025, 1, 2), 2), "k2": (None, 2)}
    out = {r.k: r.n for r in latest_by_key(df, ["k"], [latest_nulls_first("t"), latest("n")]).collect()}
    assert out == {"k1": 3, "k2": 2}


def test_latest_by_key_carries_each_value_once(spark):
    df = spark.createDataFrame([("k", 1, "old", 5, "f"), ("k", 2, "new", None, "f")], "k string, n int, a string, b int, f string")
    kept = latest_by_key(df, ["k"], [latest("n"), latest("f")])
    assert [tuple(row) for row in kept.collect()] == [("k", 2, "new", None, "f")]
    # A second aggregate would shuffle the ordering columns again.
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max(") + plan.count("max_by(") == 1


def _brute_as_of(facts, versions):
    out = {}
    for fid, key, at in facts:
        best = None
        for k, v, f, e, label in versions:
            if k == key and at is not None and f is not None and e is not None and f <= at < e:
                if best is None or v > best[0]:
                    best = (v, label)
        out[fid] = best[1] if best else None
    return out


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(7)
    versions = []
    for key in ["a", "b", "c"]:
        for v in range(1, 6):
            f = T(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 20)) if v > 1 else T(1900, 1, 1)
            e = T(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 25)) if rng.random() < 0.8 else T(9999, 12, 31)
            if rng.random() < 0.1:
                f = None
            versions.append((key, v, f, e, f"{key}~{v}"))
    facts = []
    for i in range(300):
        key = rng.choice(["a", "b", "c", "d", None])
        at = T(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 26)) if rng.random() < 0.95 else None
        facts.append((i, key, at))
    dim = spark.createDataFrame(versions, "k string, version_number int, effective_from timestamp, effective_to timestamp, label string")
    fact = spark.createDataFrame(facts, "id int, key string, at timestamp")
    expected = _brute_as_of(facts, versions)
    for hot in (None, hot_keys(fact, "key", 10)):
        rows = as_of_join(fact, dim, "key", F.col("at"), "k", ["label"], hot=hot, salts=4).collect()
        got = {r["id"]: r["__d_label"] for r in rows}
        assert len(rows) == len(facts)
        assert got == expected


def test_merge_upsert_keeps_inserted_at(spark):
    a, b = T(2025, 1, 1), T(2025, 2, 1)
    target = spark.createDataFrame([("k1", 1, a, a), ("k2", 2, a, a)], "k string, v int, _inserted_at timestamp, _updated_at timestamp")
    delta = spark.createDataFrame([("k2", 20, "x"), ("k3", 30, "y")], "k string, v int, extra string")
    out = {r.k: r for r in merge_upsert(target, delta, ["k"], b).collect()}
    assert out["k1"].v == 1 and out["k1"]._updated_at == a and out["k1"].extra is None and out["k1"]["__merge_action"] is None
    assert out["k2"].v == 20 and out["k2"]._inserted_at == a and out["k2"]._updated_at == b and out["k2"]["__merge_action"] == "update"
    assert out["k3"]._inserted_at == b and out["k3"]["__merge_action"] == "insert"


def test_changed_rows_and_high_water(spark):
    src = spark.createDataFrame([("k1", "h1", T(2025, 1, 1)), ("k2", "h2b", T(2025, 1, 3)), ("k3", "h3", T(2025, 1, 2))],
                                "k string, _row_hash string, _source_loaded_at timestamp")
    tgt = spark.createDataFrame([("k1", "h1", T(2025, 1, 2)), ("k2", "h2", T(2025, 1, 2))],
                                "k string, _row_hash string, _source_loaded_at timestamp")
    assert sorted(r.k for r in changed_rows(src, tgt, ["k"]).collect()) == ["k2", "k3"]
    assert sorted(r.k for r in high_water_delta(src, tgt).collect()) == ["k2"]
    assert sorted(r.k for r in high_water_delta(src, None).collect()) == ["k1", "k2", "k3"]
