"""Versioned tables: any batching, replays, crashes between two writes, and whole versions."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

import pytest

from relayline.streaming import versions
from relayline.streaming.changes import _start_totals, _update_totals, goods_table, read_depot_totals
from relayline.streaming.versions import VersionedTable

ROW = "k string, seq bigint, value string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def greatest(batches):
    best = {}
    for k, *rest in (row for batch in batches for row in batch):
        order = tuple((value is not None, value) for value in rest)
        if k not in best or order > best[k][0]:
            best[k] = (order, (k, *rest))
    return sorted((row for _, row in best.values()), key=str)


@pytest.mark.parametrize("share, whole", [(0.0, 3), (1e9, 0)])
def test_every_version_holds_the_greatest_rows_so_far(spark, monkeypatch, share, whole):
    monkeypatch.setattr(versions, "CHANGED_SHARE", share)
    rng = random.Random(1)
    batches = [[(rng.choice(["a", "b", "c", None]), rng.randrange(5), rng.choice(["x", "y", None])) for _ in range(6)] for _ in range(4)]
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), ["k"])
    table.create(spark.createDataFrame(batches[0], ROW))
    for number, batch in enumerate(batches[1:], 1):
        assert table.upsert(spark.createDataFrame(batch, ROW), f"b{number}") == number
        assert table.upsert(spark.createDataFrame(batch, ROW), f"b{number}") == number  # delivered again
    reopened = VersionedTable(spark, table.root, ["k"])
    reopened.create(spark.createDataFrame([("new", 1, "x")], ROW))  # exists already
    for version in range(4):
        assert rows_of(reopened.read(version)) == greatest(batches[: version + 1])
    assert reopened.newest() == 3 and reopened.manifest(3).whole == whole


def test_depot_totals_match_a_recount_after_a_crash_between_both_tables(spark):
    changes = "goods_id bigint, seq bigint, loaded boolean, op string, name string, qty int, depot string"
    stock = spark.createDataFrame([(1, "a", 5, "D1", 1), (2, "b", None, None, 1)], "goods_id bigint, name string, qty int, depot string, last_seq bigint")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    goods, totals = goods_table(spark, f"{root}/goods", stock), f"{root}/totals"
    _start_totals(totals, goods)
    rng = random.Random(2)
    for number in range(4):
        batch = spark.createDataFrame(
            [(rng.randrange(5), rng.randrange(9), False, rng.choice(["update", "delete"]), "n", rng.choice([None, 1, 7]), rng.choice([None, "D1", "D2"])) for _ in range(5)],
            changes,
        )
        goods.before(f"{number}")
        goods.upsert(batch, f"{number}")
        # The writer stops here, and the micro-batch is delivered again; later once more.
        for _ in range(2):
            before = goods.before(f"{number}")
            after = goods.upsert(batch, f"{number}")
            _update_totals(totals, goods, before, after)
        recount = defaultdict(lambda: [0, 0])
        for row in goods.read().where("op <> 'delete'").collect():
            recount[row.depot][0] += 1
            recount[row.depot][1] += row.qty or 0
        assert {r.depot: [r.goods, r.units] for r in read_depot_totals(spark, f"{root}/totals").collect()} == recount
