"""Versions in effect at an instant, against a search over all versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quayside.operators.asof import as_of_join, winning_intervals

START = dt.datetime(2020, 1, 1)
SCHEMA = "k string, version_number int, effective_from timestamp_ntz, effective_to timestamp_ntz, name string"


def hour(n):
    return None if n is None else START + dt.timedelta(hours=n)


def versions(spark, rows):
    return spark.createDataFrame(
        [(k, v, hour(f), hour(e), f"{k}{v}") for k, v, f, e in rows], SCHEMA)


def test_overlaps_gaps_ties_and_empty_windows_equal_a_search(spark):
    rng = random.Random(5)
    rows = []
    for key in range(40):
        for v in range(rng.randint(0, 12)):
            start = rng.randint(0, 30)
            rows.append((f"k{key}", v, start, start + rng.randint(-1, 9)))
    rows += [("k0", 90, None, 5), ("k0", 91, 3, None), (None, 1, 0, 40)]
    asked = [(f"k{key}", t) for key in range(41) for t in range(-1, 42)] + [(None, 3), ("k1", None)]
    facts = spark.createDataFrame([(i, k, hour(t)) for i, (k, t) in enumerate(asked)],
                                  "id int, k string, at timestamp_ntz")

    def search(k, t):
        held = [v for key, v, f, e in rows
                if None not in (key, k, f, e, t) and key == k and f <= t < e]
        return f"{k}{max(held)}" if held else None

    found = as_of_join(facts, versions(spark, rows), "k", F.col("at"), "k", ["name"]).collect()
    assert len(found) == len(asked)
    assert {r.id: r["__d_name"] for r in found} == {i: search(k, t) for i, (k, t) in enumerate(asked)}


def test_thousands_of_versions_of_one_key(spark):
    # Every tenth version outlasts the next one, so some windows overlap.
    rows = [("hot", v, v, v + (2 if v % 10 == 0 else 1)) for v in range(5000)]
    found = winning_intervals(versions(spark, rows), "k", ["name"]).collect()
    assert sorted((r["__from"], r["__to"], r["__d_name"]) for r in found) == [
        (hour(v), hour(v + 1), f"hot{v}") for v in range(5000)]


def test_thousands_of_versions_that_all_overlap(spark):
    rows = [("hot", v, v, 6000) for v in range(5000)]
    found = winning_intervals(versions(spark, rows), "k", ["name"]).collect()
    assert sorted((r["__from"], r["__d_name"]) for r in found) == [(hour(v), f"hot{v}") for v in range(5000)]


def test_versions_are_shuffled_once(spark):
    plan = winning_intervals(versions(spark, [("a", 1, 0, 1)]), "k", ["name"])
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
