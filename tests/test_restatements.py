"""Restated sales equal the difference between the line facts of successive load days."""

import datetime as dt
from collections import Counter

from feeds_fixture import load, made_up_raw

from quayside.plans.restatements import sales_restatements
from quayside.plans.warehouse import Warehouse
from quayside.sources.feeds import raw_schema


def expected(spark, raw):
    """The definition itself: all lines before and after each load day, compared one by one."""
    loads = sorted({r[0].date() for feed in ("order_lines", "order_headers")
                    for r in raw[feed].select("_loaded_at").collect()})
    found, before = {}, {}
    for day in loads:
        lines = Warehouse(spark, raw, loaded_through=day).lines_with().collect()
        after = {r.order_line_id: (r.order_date, r.is_cancelled, 0 if r.is_cancelled else r.net_amount or 0)
                 for r in lines}
        sums = {kind: Counter() for kind in ("before", "added", "cancelled", "corrected", "after")}
        for state, kind in ((before, "before"), (after, "after")):
            for date, _, sales in state.values():
                sums[kind][date] += sales
        for line, (date, cancelled, sales) in after.items():
            old = before.get(line)
            kind = "added" if old is None else "cancelled" if old[1] != cancelled else "corrected"
            sums[kind][date] += sales
            if old:
                sums[kind][old[0]] -= old[2]
        for date in {state[0] for state in [*before.values(), *after.values()]}:
            found[day, date] = tuple(counts[date] for counts in sums.values())
        before = after
    return found


def test_restatements_equal_the_difference_of_line_facts(spark):
    raw = made_up_raw(spark)
    name = "order_lines/made_up.csv"
    # Made-up later versions: a corrected amount, a line moved to another order, one that loses its order, an
    # older version that arrives late, and a line without an id.
    more = spark.createDataFrame([
        ("L2", "O2", "P2", "1", "5.00", "0.00", "4.00", "2025-06-03T10:00:00Z", name, 1, load(3)),
        ("L1", "O2", "P1", "2", "10.00", "0.00", "20.00", "2025-06-04T10:00:00Z", name, 2, load(4)),
        ("L3", "O2", "P1", "2", "10.00", "0.00", "", "2025-06-04T10:00:00Z", name, 3, load(4)),
        ("L2", "O1", "P1", "2", "10.00", "0.00", "90.00", "2025-06-01T10:00:00Z", name, 4, load(4)),
        ("L2", "", "P1", "2", "10.00", "0.00", "7.00", "2025-06-05T10:00:00Z", name, 5, load(5)),
        ("", "O1", "P1", "2", "10.00", "0.00", "90.00", "2025-06-01T10:00:00Z", name, 6, load(6))],
        raw_schema("order_lines"))
    headers = spark.createDataFrame([
        ("O9", "C1", "2025-06-02T10:00:00Z", "PAID", "USD", "", "", "", "", "", "2025-06-05T08:00:00Z", "WEB", "h", 1, load(5)),
        ("O2", "C1", "2025-06-01T10:00:00Z", "CANCELLED", "USD", "", "", "", "", "", "2025-06-06T08:00:00Z", "WEB", "h", 2, load(6)),
        ("O2", "C1", "2025-06-01T10:00:00Z", "PAID", "USD", "", "", "", "", "", "2025-06-07T08:00:00Z", "WEB", "h", 3, load(7))],
        raw_schema("order_headers"))
    raw["order_lines"] = raw["order_lines"].unionByName(more)
    raw["order_headers"] = raw["order_headers"].unionByName(headers)
    models = Warehouse(spark, raw)
    rows = sales_restatements(models.stg_order_lines, models.stg_order_headers).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected(spark, raw)
    assert len(rows) == len({tuple(r)[:2] for r in rows})
    first = dt.date(2025, 6, 2)
    assert [tuple(r)[1:] for r in rows if r.refresh_date == first] == [(dt.date(2025, 6, 1), 0, 20, 0, 0, 20)]
