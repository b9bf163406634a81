"""Small fixture cases: staged event files, a change stream with a late
update after a delete, and audit logs that are empty."""

from __future__ import annotations

import tempfile

from relayline.operators.audit import dedup_batches, reconcile_runs
from relayline.operators.changes import initial_state, latest_changes, live_rows, merge_changes

FEED = "recv_ts timestamp, host string, body string"


CHANGES = "seq bigint, op string, goods_id bigint, name string, qty int, depot string"


def test_late_update_after_a_delete_changes_nothing(spark):
    empty = spark.createDataFrame([], "goods_id bigint, name string, qty int, depot string, last_seq bigint")
    batches = [
        [(1, "insert", 1, "ana", 31, "D"), (2, "insert", 2, "bo", 21, "D")],
        [(3, "update", 1, "ana", 32, "D"), (5, "delete", 2, None, None, None)],
        [(4, "update", 2, "bo", 22, "D")],
    ]
    state = initial_state(empty)
    tables = []
    for rows in batches:
        state = merge_changes(state, latest_changes(spark.createDataFrame(rows, CHANGES)))
        tables.append(sorted((r.goods_id, r.name, r.qty) for r in live_rows(state).collect()))
    assert tables == [[(1, "ana", 31), (2, "bo", 21)], [(1, "ana", 32)], [(1, "ana", 32)]]


def test_reconciliation_with_empty_logs(spark):
    runs = spark.createDataFrame([(1, 1, None), (2, 0, 5)], "id bigint, state int, amount bigint")
    counts = spark.createDataFrame([], "run_id bigint, source string, amount bigint")
    batches = spark.createDataFrame([], "id bigint, run_id bigint, batch_id bigint, ts timestamp, amount bigint")
    got = sorted(tuple(r) for r in reconcile_runs(runs, counts, batches).collect())
    assert got == [(1, 1, None, None, None, None), (2, 0, 5, None, None, None)]
    assert dedup_batches(batches).count() == 0
