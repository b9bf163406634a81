"""Readers over real files: delimited text, JSON lines, empty input."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import pytest

from relayline.operators.feeds import depot_stays, outages


def folder_with(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in files.items():
        with open(f"{root}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    return root


def test_outages_are_found_whatever_the_share_of_a_host(spark):
    rng, start = random.Random(3), datetime(2026, 3, 1)
    rows, at = [], start
    for _ in range(300):  # made-up arrivals of one busy relay, with silences around an hour long
        at += timedelta(microseconds=rng.choice([0, 1, 10**6, 5 * 10**6, 3_600_000_000, 3_600_000_001, 9_000_000_000]))
        rows += [(at, "busy", "x")] * rng.choice([1, 1, 3])
    rows += [(start, "quiet", "x"), (start, None, "x"), (start + timedelta(hours=5), None, "x")]
    times = sorted(t for t, host, _ in rows if host == "busy")
    expected = {
        ("busy", a, b, sum(b <= t < b + timedelta(seconds=5) for t in times))
        for a, b in zip(times[:-1], times[1:]) if b - a > timedelta(hours=1)
    }
    feed = spark.createDataFrame(rows, "recv_ts timestamp, host string, body string").repartition(4)
    assert {tuple(r) for r in outages(feed).collect()} == expected


def test_stays_match_brute_force_on_unordered_and_repeated_events(spark):
    rng, start = random.Random(4), datetime(2026, 3, 1, 22)
    events = [(f"w{rng.randrange(3)}", rng.choice(["ARRIVED", " dispatched", "CREATED"]), rng.choice("ab"), start + timedelta(minutes=20 * rng.randrange(12))) for _ in range(60)]
    once = {}
    for waybill, status, depot, at in events:
        if status != "CREATED":
            key = (waybill, at, status.strip().upper())
            once[key] = min(once.get(key, depot), depot)
    expected, keys = {}, sorted(once)
    for this, following in zip(keys[:-1], keys[1:]):
        if this[0] == following[0] and this[2] == "ARRIVED" and following[2] == "DISPATCHED":
            n, hours = expected.get((once[this], this[1].date()), (0, 0))
            expected[once[this], this[1].date()] = (n + 1, hours + (following[1] - this[1]).total_seconds() / 3600)
    df = spark.createDataFrame(events * 2, "waybill string, status string, to_depot string, event_time timestamp").repartition(4)
    found = {(r.depot, r.day): (r.stays, r.hours) for r in depot_stays(df).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in found)
