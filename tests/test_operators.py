"""Column, audit and change operators on small hand-built tables."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from relayline.operators.audit import (
    close_runs,
    consecutive_ids,
    count_rows,
    dedup_batches,
    latest_row,
    orphan_rows,
    total_rows,
)
from relayline.operators.changes import (
    daily_sync_stats,
    initial_state,
    latest_changes,
    live_rows,
    merge_changes,
    sync_table,
    tombstones,
    valid_changes,
)
from relayline.operators.columns import cast_columns, reference_order, select_exprs

ROSTER = "id INT, name STRING, age INT"


def lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no bigint, line string")


def test_cast_in_place_keeps_order(spark):
    df = spark.createDataFrame([(1.9, -0.5, float("nan"), 3e10)], "a double, b double, c double, d double")
    out = cast_columns(df, {"a": "int", "b": "int", "c": "int", "d": "int"})
    assert out.columns == ["a", "b", "c", "d"]
    assert tuple(out.first()) == (1, 0, None, None)
    assert cast_columns(df, {}) is df


def test_reference_order_and_select_list(spark):
    df = spark.createDataFrame([(1, " ana ", 30)], "id int, name string, age int")
    assert reference_order(df, ["id", "age"]).columns == ["name", "id", "age"]
    out = select_exprs(df, "id, upper(trim(name)) AS k, concat(name, ',', age) AS c, age + 1 AS next")
    assert tuple(out.first()) == (1, "ANA", " ana ,30", 31)


def test_audit_totals_and_closing(spark):
    runs = spark.createDataFrame(
        [(1, 0, "a", datetime(2026, 3, 1), datetime(2026, 3, 1, 1), 10),
         (2, 1, "a", datetime(2026, 3, 2), None, None),
         (3, 1, "b", datetime(2026, 3, 3), None, None)],
        "id bigint, state int, job_name string, time_start timestamp, time_end timestamp, amount bigint",
    )
    counts = spark.createDataFrame([(2, "s", 5), (2, "s", 5), (9, None, 1)], "run_id bigint, source string, amount bigint")
    totals = total_rows(counts)
    assert sorted(tuple(r) for r in totals.collect()) == [(2, 10), (9, 1)]
    end = datetime(2026, 3, 29, 12)
    closed = {r.id: tuple(r) for r in close_runs(runs, totals, end).collect()}
    assert closed[1] == (1, 0, "a", datetime(2026, 3, 1), datetime(2026, 3, 1, 1), 10)
    assert closed[2][1] == 0 and closed[2][4] == end and closed[2][5] == 10
    assert closed[3][5] == 0
    none_open = runs.where("state = 0")
    assert sorted(map(tuple, close_runs(none_open, totals, end).collect())) == sorted(map(tuple, none_open.collect()))
    assert latest_row(runs).first().id == 3
    orphans = orphan_rows(runs, {"run_counts": counts})
    assert [tuple(r) for r in orphans.collect()] == [("run_counts", 9, 1)]
    assert sorted(tuple(r) for r in count_rows({"a": runs, "b": counts}).collect()) == [("a", 3), ("b", 3)]


def test_dedup_batches_keeps_first(spark):
    rows = [(1, 1, 7, datetime(2026, 3, 1), 3), (2, 1, 7, datetime(2026, 3, 2), 3),
            (3, 1, None, datetime(2026, 3, 3), 4), (4, 1, None, datetime(2026, 3, 3), 4),
            (5, 2, 7, datetime(2026, 3, 4), 5)]
    df = spark.createDataFrame(rows, "id bigint, run_id bigint, batch_id bigint, ts timestamp, amount bigint")
    assert sorted(r.id for r in dedup_batches(df).collect()) == [1, 3, 4, 5]


def test_consecutive_ids_match_a_global_numbering(spark):
    keys = [random.Random(7).randint(0, 10_000) for _ in range(3000)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k bigint, tag bigint")
    out = consecutive_ids(df, ["k", "tag"], 100, partitions=7).collect()
    by_id = sorted(out, key=lambda r: r.id)
    assert [r.id for r in by_id] == list(range(101, 101 + len(keys)))
    assert [(r.k, r.tag) for r in by_id] == sorted((k, i) for i, k in enumerate(keys))


CHANGE_FEED = "recv_ts timestamp, host string, body string"


def feed(spark, rows):
    return spark.createDataFrame(rows, CHANGE_FEED)


def change(seq, op, key, name=None, qty=None, depot=None):
    parts = [f'"seq": {seq}', f'"op": "{op}"', f'"goods_id": {key}']
    if name is not None:
        parts += [f'"name": "{name}"', f'"qty": {qty}', f'"depot": "{depot}"']
    return "{" + ", ".join(parts) + ', "ts": "2026-03-01 00:00:00"}'


def test_changes_latest_wins_and_tombstones_hold(spark):
    stock = spark.createDataFrame(
        [(1, "a", 1, "D-01", 10), (2, "b", 2, "D-02", 10), (3, "c", 3, "D-03", 50)],
        "goods_id bigint, name string, qty int, depot string, last_seq bigint",
    )
    t = datetime(2026, 3, 1)
    # made-up feed deliveries for the test, some invalid on purpose
    rows = [
        (t, "r", change(20, "update", 1, "a2", 5, "D-09")),
        (t, "r", change(20, "update", 1, "a2", 5, "D-09")),  # repeated delivery
        (t, "r", change(30, "Delete ", 2)),
        (t, "r", change(25, "update", 2, "late", 1, "D-01")),  # older than the delete
        (t, "r", change(40, "update", 3, "old", 1, "D-01")),  # older than the stock row
        (t, "r", change(5, "insert", 4, "new", 9, "D-04")),
        (t, "r", change(6, "delete", 5)),  # delete of an absent key
        (t, "r", change(7, "upsert", 6, "x", 1, "D")),  # unknown op
        (t, "r", ""),
        (t, None, '{"op": "insert", "goods_id": 7}'),  # no seq
    ]
    changes = valid_changes(feed(spark, rows))
    assert changes.count() == 7
    table = {r.goods_id: tuple(r) for r in sync_table(stock, changes).collect()}
    assert table == {
        1: (1, "a2", 5, "D-09", 20),
        3: (3, "c", 3, "D-03", 50),
        4: (4, "new", 9, "D-04", 5),
    }
    tomb = sorted(tuple(r) for r in tombstones(stock, changes).collect())
    assert tomb == [(2, 30), (5, 6)]
    # applying the same changes in two batches, in either order, gives the same table
    first, second = changes.where("seq < 25"), changes.where("seq >= 25")
    for a, b in ((first, second), (second, first)):
        state = merge_changes(initial_state(stock), latest_changes(a))
        state = merge_changes(state, latest_changes(b))
        assert {r.goods_id: tuple(r) for r in live_rows(state).collect()} == table


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_daily_sync_matches_a_day_by_day_loop(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stock = spark.read.parquet(f"{data_dir}/goods_stock.parquet")
    raw = spark.read.parquet(f"{data_dir}/goods_feed.parquet")
    changes = valid_changes(raw)
    got = {r.day: (r.live_rows, r.applied) for r in daily_sync_stats(stock, raw, changes).collect()}
    state = {r.goods_id: (r.last_seq, True) for r in stock.collect()}
    per_day = {}
    for r in changes.select(F.to_date("recv_ts").alias("day"), "goods_id", "seq", "op").collect():
        per_day.setdefault(r.day, {})
        best = per_day[r.day].get(r.goods_id)
        if best is None or r.seq > best[0]:
            per_day[r.day][r.goods_id] = (r.seq, r.op)
    days = sorted({r.day for r in raw.select(F.to_date("recv_ts").alias("day")).collect()})
    expected = {}
    for day in days:
        applied = 0
        for key, (seq, op) in per_day.get(day, {}).items():
            if key not in state or seq > state[key][0]:
                state[key] = (seq, op != "delete")
                applied += 1
        expected[day] = (sum(1 for _, live in state.values() if live), applied)
    assert got == expected


def test_append_with_ids_continues_or_starts_at_one(spark):
    from relayline.operators.audit import append_with_ids

    existing = spark.createDataFrame([(5, "x"), (9, "y")], "id bigint, v string")
    new = spark.createDataFrame([("c",), ("a",), ("b",)], "v string")
    got = sorted((r.id, r.v) for r in append_with_ids(existing, new, ["v"]).collect())
    assert got == [(10, "a"), (11, "b"), (12, "c")]
    empty = existing.where("false")
    assert sorted(r.id for r in append_with_ids(empty, new, ["v"]).collect()) == [1, 2, 3]
