"""Streaming jobs over feeds staged as several files, with restarts on the
same checkpoint: nothing lost, nothing repeated, results independent of how
the feed is cut into micro-batches."""

from __future__ import annotations

import tempfile
import time
from datetime import datetime, timedelta

from relayline.jobs.feeds import live_feed_archive, text_stream_word_counts

FEED = "recv_ts timestamp, host string, body string"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def stage(spark, folder, rows, name):
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{folder}/{name}")


def watched(landing: str) -> str:
    """Every staged file: each stage writes its own subfolder."""
    return f"{landing}/*/*.parquet"


def feed_rows(n, start=datetime(2026, 3, 1), body=lambda i: f"event {i}"):
    return [(start + timedelta(milliseconds=300 * i), "r1" if i % 3 else None, body(i)) for i in range(n)]


BATCH_LOG = "id bigint, run_id bigint, batch_id bigint, ts timestamp, amount bigint"


def test_words_of_a_text_stream_are_cut_at_blanks_and_line_feeds(spark):
    root = scratch()
    texts = [("a  b\nA",), ("",), (None,), (" a\tb",)]
    spark.createDataFrame(texts, "text string").coalesce(1).write.parquet(f"{root}/flat/documents.parquet")
    counts = text_stream_word_counts(spark, f"{root}/flat", f"{root}/words")
    assert {r.word: r["count"] for r in counts.collect()} == {"a": 1, "": 3, "b": 1, "A": 1, "a\tb": 1}
    again = text_stream_word_counts(spark, f"{root}/flat", f"{root}/words")
    assert sorted(again.collect()) == sorted(counts.collect())
