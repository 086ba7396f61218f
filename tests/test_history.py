import datetime as dt

from quayside.operators.history import scd2_from_snapshots, snapshot_deletes

T = dt.datetime
D = dt.date


def _stg(spark, rows):
    # Made-up staged snapshot rows: key, content hash, updated_at, delivery date, load, file, row.
    return spark.createDataFrame(
        rows,
        "customer_id string, _record_hash string, updated_at timestamp, delivery_date date, "
        "_loaded_at timestamp, _source_file_name string, _source_file_row_number bigint",
    )


def _row(key, h, upd, day, n=1, f=None):
    return (key, h, upd, D(2025, 6, day), T(2025, 6, day + 1, 6), f or f"c/c_2025-06-{day:02d}.csv", n)


def test_aba_gives_three_versions_and_time_only_change_none(spark):
    rows = [
        _row("a", "A", T(2025, 6, 1), 1), _row("a", "A", T(2025, 6, 2), 2),  # updated_at only
        _row("a", "B", T(2025, 6, 3), 3), _row("a", "A", T(2025, 6, 4), 4),
        _row("b", "X", T(2025, 6, 1), 1), _row("b", "X", T(2025, 6, 1), 2),
        _row(None, "Z", T(2025, 6, 1), 4),
    ]
    out = {r.customer_version_id: r for r in scd2_from_snapshots(_stg(spark, rows), "customer_id", "customer_version_id").collect()}
    assert sorted(out) == ["a~1", "a~2", "a~3", "b~1"]
    assert out["a~1"].valid_to == T(2025, 6, 3) and out["a~2"].valid_to == T(2025, 6, 4)
    assert out["a~3"].is_current and not out["a~3"].is_deleted_in_source
    assert out["b~1"].is_current and out["b~1"].is_deleted_in_source
    assert out["b~1"].last_seen_delivery_date == D(2025, 6, 2)
    assert out["a~2"].first_seen_delivery_date == D(2025, 6, 3)


def test_null_updated_at_wins_within_a_delivery(spark):
    rows = [
        _row("a", "A", T(2025, 6, 1), 1, n=1), _row("a", "B", None, 1, n=2),
        _row("a", "C", T(2025, 6, 9), 1, n=3),
    ]
    out = scd2_from_snapshots(_stg(spark, rows), "customer_id", "customer_version_id").collect()
    assert [r._record_hash for r in out] == ["B"]


def test_snapshot_deletes_lists_keys_gone_from_latest_delivery(spark):
    rows = [_row("a", "A", None, 1), _row("b", "B", None, 1), _row("b", "B", None, 2),
            _row("c", "C", None, 1), _row("c", "C", None, 3), _row("d", "D", None, 3)]
    out = {r.record_key: r.last_seen_delivery_date for r in snapshot_deletes(_stg(spark, rows), "customer_id").collect()}
    assert out == {"a": D(2025, 6, 1), "b": D(2025, 6, 2)}
