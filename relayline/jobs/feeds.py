"""Feed archiving and counting jobs run as streams."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.jobs.common import RUN_TS, table, work_dir
from relayline.operators.changes import valid_changes
from relayline.streaming.archive import archive_stream
from relayline.streaming.counts import finished_window_stream, read_finished_and_open, word_count_stream
from relayline.streaming.dedup import distinct_archive_stream, read_distinct_archive
from relayline.streaming.fan_out import StreamBranch, fan_out_report, stream_fan_out
from relayline.streaming.runner import read_batches, wait_until_idle
from relayline.streaming.sources import read_event_stream


def feed_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table(spark, data_dir, name)
    return read_event_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def _archive(spark: SparkSession, data_dir: str, name: str, root: str | None, run_ts=None) -> DataFrame:
    base = root or work_dir(spark, f"{name}_archive")
    _, folder = archive_stream(
        feed_stream(spark, data_dir, name), f"{base}/history", f"{base}/checkpoint", run_ts=run_ts
    )
    return spark.read.text(folder).select(F.col("value").alias("line"))


def goods_feed_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every goods feed body archived unchanged as a text history."""
    return _archive(spark, data_dir, "goods_feed", root)


def logistics_feed_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every logistics feed body archived unchanged as a text history."""
    return _archive(spark, data_dir, "logistics_feed", root)


def stamped_feed_archive(
    spark: SparkSession, data_dir: str, root: str | None = None, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Goods feed bodies prefixed with the job start time, in a folder named after it."""
    return _archive(spark, data_dir, "goods_feed", root, run_ts)


def feed_batch_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Goods feed events per 1-second arrival window: each finished window is
    appended to a count log once; the result adds the windows still open."""
    base = root or work_dir(spark, "feed_counts")
    finished_window_stream(
        feed_stream(spark, data_dir, "goods_feed"), "recv_ts", "1 second",
        f"{base}/count_log", f"{base}/open_windows", f"{base}/checkpoint",
    )
    return read_finished_and_open(spark, f"{base}/count_log", f"{base}/open_windows")


def feed_stream_fan_out(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each goods feed micro-batch archived raw and its valid changes loaded."""
    base = root or work_dir(spark, "feed_fan_out")
    branches = [
        StreamBranch("archive", lambda b: b.select(F.col("body").alias("value")), f"{base}/archive", "text"),
        StreamBranch("changes", valid_changes, f"{base}/changes", "parquet"),
    ]
    stream_fan_out(feed_stream(spark, data_dir, "goods_feed"), branches, f"{base}/checkpoint")
    return fan_out_report(spark, branches)


def goods_feed_distinct_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The goods feed archived with each distinct body stored once."""
    base = root or work_dir(spark, "distinct_archive")
    distinct_archive_stream(feed_stream(spark, data_dir, "goods_feed"), f"{base}/archive", f"{base}/checkpoint")
    return read_distinct_archive(spark, f"{base}/archive")


def text_stream_word_counts(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = 8
) -> DataFrame:
    """Words of all documents, read as a stream: every micro-batch logs its own
    counts, with no state carried over, and the log is totalled."""
    base = root or work_dir(spark, "text_words")
    stream = read_event_stream(spark, f"{data_dir.rstrip('/')}/documents.parquet", max_files_per_trigger=files_per_batch)
    word_count_stream(stream, None, None, f"{base}/log", f"{base}/checkpoint", text="text", separator="[ \n]")
    return read_batches(spark, f"{base}/log").groupBy("word").agg(F.sum("count").alias("count"))


def live_feed_archive(
    spark: SparkSession, source: str, options: dict[str, str], root: str | None = None, idle_seconds: float = 3.0
) -> DataFrame:
    """Archive the events of a live source until it has sent nothing for
    ``idle_seconds``; returns the lines of the archive.

    ``source`` is the kind of source, such as a message broker's, with a column
    ``body``. A run on the same ``root`` goes on after the last archived event.
    """
    base = root or work_dir(spark, "live_archive")
    query, folder = archive_stream(
        read_event_stream(spark, fmt=source, **options), f"{base}/history", f"{base}/checkpoint", trigger={"processingTime": "500 milliseconds"}
    )
    wait_until_idle(query, idle_seconds)
    return spark.read.text(folder).select(F.col("value").alias("line"))


# Reference SQL (DuckDB) over the input tables for the feed jobs.
GOODS_FEED_ARCHIVE_SQL = "SELECT body AS line FROM goods_feed"
LOGISTICS_FEED_ARCHIVE_SQL = "SELECT body AS line FROM logistics_feed"
STAMPED_FEED_ARCHIVE_SQL = "SELECT '2026-03-29 12:00:00:' || body AS line FROM goods_feed"
FEED_BATCH_COUNTS_SQL = (
    "SELECT date_trunc('second', recv_ts) AS window_start, date_trunc('second', recv_ts) + INTERVAL 1 SECOND AS window_end, "
    "count(*) AS events FROM goods_feed GROUP BY 1"
)
GOODS_FEED_DISTINCT_ARCHIVE_SQL = "SELECT min(recv_ts) AS recv_ts, body AS line FROM goods_feed GROUP BY body"
FEED_STREAM_FAN_OUT_SQL = r"""
SELECT 'archive' AS target, count(*) AS rows FROM goods_feed
UNION ALL
SELECT 'changes', count(*) FROM goods_feed
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND regexp_matches(body, '^\s*\{')
  AND json_type(body, '$.seq') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.goods_id') IN ('BIGINT', 'UBIGINT')
  AND json_type(body, '$.op') = 'VARCHAR'
  AND lower(trim(json_extract_string(body, '$.op'))) IN ('insert', 'update', 'delete')
"""
TEXT_STREAM_WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count FROM (SELECT unnest(string_split_regex(text, '[ \n]')) AS word FROM documents) GROUP BY word
"""
