"""Jobs whose result is an estimate or is not stated in SQL, checked against
exact or brute-force computations over the same tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from relayline.jobs import goods, logistics, roster
from tests.conftest import duck


def check_estimates(estimated: dict, exact: dict):
    assert set(estimated) == set(exact)
    errors = [abs(estimated[k] - exact[k]) / exact[k] for k in exact]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_distinct_goods_per_hour(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = {r.hour_start: r.goods for r in goods.goods_distinct_keys_hourly_approx(spark, data_dir).collect()}
    exact = {
        r[0].replace(tzinfo=None): r[1]
        for r in duck(data_dir).execute(goods.GOODS_DISTINCT_KEYS_HOURLY_EXACT_SQL).fetchall()
    }
    check_estimates(got, exact)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_distinct_waybills_per_depot_day(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    job = logistics.logistics_distinct_waybills_daily_approx(spark, data_dir)
    got = {(r.from_depot, r.day): r.waybills for r in job.collect()}
    sql = logistics.LOGISTICS_DISTINCT_WAYBILLS_DAILY_EXACT_SQL
    exact = {(r[0], r[1]): r[2] for r in duck(data_dir).execute(sql).fetchall()}
    check_estimates(got, exact)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_body_length_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = goods.feed_body_length_quantiles_approx(spark, data_dir).collect()
    lengths = defaultdict(list)
    for host, day, n in duck(data_dir).execute(
        "SELECT host, CAST(recv_ts AS DATE), length(body) FROM goods_feed"
    ).fetchall():
        lengths[(host, day)].append(n)
    assert {(r.host, r.day) for r in got} == set(lengths)
    for r in got:
        values = sorted(lengths[(r.host, r.day)])
        assert r.rows == len(values)
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert p in values
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            target = q * len(values)
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * len(values))


def infer_type(values):
    """The inference rules stated for the roster schema, applied to Python values."""
    kinds = set()
    for v in values:
        if v is None:
            continue
        if isinstance(v, bool):
            kinds.add("boolean")
        elif isinstance(v, int):
            kinds.add("bigint")
        elif isinstance(v, float):
            kinds.add("double")
        elif isinstance(v, str):
            kinds.add("string")
        elif isinstance(v, dict):
            kinds.add("struct")
        elif isinstance(v, list):
            kinds.add("array")
    if not kinds:
        return "string"
    if kinds == {"struct"}:
        fields = defaultdict(list)
        for v in values:
            if isinstance(v, dict):
                for k, x in v.items():
                    fields[k].append(x)
        return "struct<" + ",".join(f"{k}:{infer_type(fields[k])}" for k in sorted(fields)) + ">"
    if kinds == {"array"}:
        items = [x for v in values if isinstance(v, list) for x in v]
        return f"array<{infer_type(items)}>"
    if kinds <= {"bigint", "double"}:
        return "double" if "double" in kinds else "bigint"
    return "string"


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_inferred_roster_schema(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = {r.field: r.type for r in roster.infer_roster_json_schema(spark, data_dir).collect()}
    objects = []
    for (line,) in duck(data_dir).execute("SELECT line FROM roster_json").fetchall():
        try:
            value = json.loads(line)
        except (ValueError, TypeError):
            continue
        if isinstance(value, dict):
            objects.append(value)
    fields = defaultdict(list)
    for o in objects:
        for k, v in o.items():
            fields[k].append(v)
    want = {}
    for k in fields:
        want[k] = infer_type(fields[k])
        if want[k].startswith("struct<"):
            sub = defaultdict(list)
            for v in fields[k]:
                if isinstance(v, dict):
                    for sk, sv in v.items():
                        sub[sk].append(sv)
            for sk in sub:
                want[f"{k}.{sk}"] = infer_type(sub[sk])
    assert got == want


def render(v):
    if v is None:
        return "null"
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v)
    if isinstance(v, dict):
        return "{" + ", ".join(render(x) for x in v.values()) + "}"
    if isinstance(v, (list, tuple)):
        return "[" + ", ".join(render(x) for x in v) + "]"
    return str(v)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_json_roster_snapshot_lines(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = sorted(r.line for r in roster.roster_json_to_snapshot(spark, data_dir).collect())
    rows = duck(data_dir).execute(
        "SELECT id, name, age, score, address, tags FROM (" + roster.ROSTER_JSON_LOAD_SQL + ")"
    ).fetchall()
    want = sorted("2026-03-29-12:00:00:[" + ",".join(render(v) for v in r) + "]" for r in rows)
    assert got == want


def test_strict_roster_fails_over_dirty_lines(spark, sf01):
    with pytest.raises(PySparkException):
        roster.parse_roster_strict(spark, sf01).collect()


def test_watermarked_counts_never_exceed_exact_counts(spark, sf01):
    got = {r.window_start: tuple(r)[1:] for r in goods.goods_change_window_counts_watermarked(spark, sf01).collect()}
    exact = {
        r[0].replace(tzinfo=None): tuple(r[1:])
        for r in duck(sf01).execute(goods.GOODS_CHANGE_WINDOW_COUNTS_SQL).fetchall()
    }
    assert got and set(got) <= set(exact)
    assert all(all(a <= b for a, b in zip(got[w], exact[w])) for w in got)
    assert sum(v[0] for v in got.values()) >= 0.9 * sum(v[0] for v in exact.values())
