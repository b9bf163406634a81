"""Goods feed jobs: decode and quarantine changes, keep the goods table in
step with them, and summarise the feed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.jobs.common import table, work_dir
from relayline.operators.changes import (
    change_history,
    daily_sync_stats,
    decode_changes,
    quarantine_summary,
    rejected_changes,
    sync_table,
    tombstones,
    top_changed_keys,
    valid_changes,
    window_change_counts,
)
from relayline.operators.feeds import body_length_quantiles, distinct_per_group, heavy_keys
from relayline.streaming.changes import goods_rows, goods_table, read_depot_totals, sync_stream
from relayline.streaming.sources import narrow_source, read_event_stream
from relayline.streaming.windows import window_counts_stream

# Restart point of the partial sync: changes that arrived before it count.
SYNC_STOP = datetime(2026, 3, 15, 0, 0, 0, tzinfo=timezone.utc)


def goods_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "goods_feed")


def goods_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_changes(goods_feed(spark, data_dir))


def goods_changes_parse(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Typed change rows; bodies that are not valid changes go to a quarantine.

    The feed is decoded once and written partitioned by validity, so the valid
    rows and the quarantine come from one pass: ``<path>/valid=true`` and
    ``<path>/valid=false``.
    """
    target = path or work_dir(spark, "goods_changes")
    decoded = decode_changes(goods_feed(spark, data_dir))
    decoded.select(
        "recv_ts", "host", F.when(~F.col("valid"), F.col("body")).alias("body"),
        "seq", "op", "goods_id", "name", "qty", "depot", "event_ts", "valid",
    ).write.mode("errorifexists").partitionBy("valid").parquet(target)
    return spark.read.parquet(f"{target}/valid=true").select(
        "recv_ts", "host", "seq", "op", "goods_id", "name", "qty", "depot", "event_ts"
    )


def goods_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose body is not a valid change, as received."""
    return rejected_changes(goods_feed(spark, data_dir))


def goods_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected goods feed deliveries per relay, day and reason, for feed monitoring."""
    return quarantine_summary(goods_feed(spark, data_dir))


def goods_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every goods key from its valid changes, in seq
    order, each with the seq that replaced it, for as-of lookups."""
    return change_history(goods_changes(spark, data_dir))


def goods_stock_sync(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The goods table after streaming the whole change feed into it; a run on
    the same ``root`` goes on from the newest version."""
    base = root or work_dir(spark, "goods_sync")
    goods = goods_table(spark, f"{base}/goods", table(spark, data_dir, "goods_stock"))
    feed = read_event_stream(spark, f"{data_dir.rstrip('/')}/goods_feed.parquet")
    sync_stream(goods, feed, f"{base}/quarantine", f"{base}/checkpoint")
    return goods_rows(goods)


def depot_stock_totals(
    spark: SparkSession, data_dir: str, feed_path: str | None = None, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Goods and units on hand per depot, kept up to date as the change feed
    streams, ``files_per_batch`` files of ``feed_path`` per micro-batch."""
    base = root or work_dir(spark, "depot_totals")
    goods = goods_table(spark, f"{base}/goods", table(spark, data_dir, "goods_stock"))
    path = feed_path or f"{data_dir.rstrip('/')}/goods_feed.parquet"
    feed = read_event_stream(spark, path, max_files_per_trigger=files_per_batch)
    sync_stream(goods, feed, f"{base}/quarantine", f"{base}/checkpoint", totals=f"{base}/totals")
    return read_depot_totals(spark, f"{base}/totals")


def goods_stock_sync_until(spark: SparkSession, data_dir: str, stop: datetime = SYNC_STOP) -> DataFrame:
    """The goods table with only the changes that arrived before ``stop``."""
    changes = goods_changes(spark, data_dir).where(F.col("recv_ts") < F.lit(stop).cast("timestamp"))
    return sync_table(table(spark, data_dir, "goods_stock"), changes)


def goods_stock_sync_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: live rows after applying that day, and keys applied."""
    feed = goods_feed(spark, data_dir)
    return daily_sync_stats(table(spark, data_dir, "goods_stock"), feed, valid_changes(feed))


def goods_stock_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose latest valid change is an applying delete, with its seq."""
    return tombstones(table(spark, data_dir, "goods_stock"), goods_changes(spark, data_dir))


def goods_change_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes per 10-minute event-time window, by op, late ones included."""
    return window_change_counts(goods_changes(spark, data_dir), "10 minutes")


def goods_change_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten goods with the most distinct changes."""
    return top_changed_keys(goods_changes(spark, data_dir), 10)


def goods_hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods carrying at least 1% of the valid change deliveries."""
    return heavy_keys(goods_changes(spark, data_dir).select("goods_id"), "goods_id", 0.01, "changes")


def goods_distinct_keys_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct goods per arrival hour."""
    changes = goods_changes(spark, data_dir)
    return distinct_per_group(
        changes, [F.date_trunc("hour", "recv_ts").alias("hour_start")], "goods_id", "goods"
    )


def feed_body_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate body-length percentiles per relay and day."""
    return body_length_quantiles(goods_feed(spark, data_dir))


def goods_change_window_counts_watermarked(
    spark: SparkSession, data_dir: str, root: str | None = None, delay: str = "1 hour"
) -> DataFrame:
    """Windowed change counts as the feed streams, late changes past the
    watermark dropped. Windows still open when the stream stops are not yet
    emitted."""
    return watermarked_counts_from(spark, f"{data_dir.rstrip('/')}/goods_feed.parquet", root, delay)


def watermarked_counts_from(
    spark: SparkSession,
    feed_path: str,
    root: str | None = None,
    delay: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watermarked window counts over the goods feed files at ``feed_path``
    (a file, a folder or a glob), read as a stream, ``max_files_per_trigger``
    files per micro-batch."""
    base = root or work_dir(spark, "goods_windows")
    cores = spark.sparkContext.defaultParallelism
    feed = read_event_stream(
        spark, feed_path, max_files_per_trigger=max_files_per_trigger,
        partitions=cores if narrow_source(spark, feed_path, max_files=max_files_per_trigger) else None,
    )
    window_counts_stream(feed, f"{base}/counts", f"{base}/checkpoint", "10 minutes", delay)
    return spark.read.parquet(f"{base}/counts")


# Reference SQL (DuckDB) over the input tables for the goods jobs.
GOODS_CHANGES_SQL = r"""
SELECT recv_ts, host, body,
  TRY_CAST(json_extract_string(body, '$.seq') AS BIGINT) AS seq,
  lower(trim(json_extract_string(body, '$.op'))) AS op,
  TRY_CAST(json_extract_string(body, '$.goods_id') AS BIGINT) AS goods_id,
  CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
  CASE WHEN json_type(body, '$.qty') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.qty') AS INTEGER) END AS qty,
  CASE WHEN json_type(body, '$.depot') = 'VARCHAR' THEN json_extract_string(body, '$.depot') END AS depot,
  CASE WHEN json_type(body, '$.ts') = 'VARCHAR'
       THEN CAST(try_strptime(json_extract_string(body, '$.ts'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS event_ts
FROM goods_feed
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND regexp_matches(body, '^\s*\{')
  AND json_type(body, '$.seq') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.goods_id') IN ('BIGINT', 'UBIGINT')
  AND json_type(body, '$.op') = 'VARCHAR'
  AND lower(trim(json_extract_string(body, '$.op'))) IN ('insert', 'update', 'delete')
"""
GOODS_CHANGES_PARSE_SQL = (
    "SELECT recv_ts, host, seq, op, goods_id, name, qty, depot, event_ts FROM (" + GOODS_CHANGES_SQL + ")"
)
GOODS_FEED_REJECTS_SQL = (
    "SELECT recv_ts, host, body FROM goods_feed EXCEPT ALL SELECT recv_ts, host, body FROM ("
    + GOODS_CHANGES_SQL + ")"
)
_LATEST_SQL = (
    "SELECT goods_id, max(seq) AS seq, arg_max(struct_pack(op := op, name := name, qty := qty, depot := depot), seq) AS c "
    "FROM ({changes}) GROUP BY goods_id"
)
_SYNC_SQL = (
    "WITH l AS (" + _LATEST_SQL + "), "
    "w AS (SELECT l.* FROM l LEFT JOIN goods_stock s USING (goods_id) WHERE s.goods_id IS NULL OR l.seq > s.last_seq) "
    "SELECT s.goods_id, s.name, s.qty, s.depot, s.last_seq FROM goods_stock s "
    "WHERE s.goods_id NOT IN (SELECT goods_id FROM w) "
    "UNION ALL SELECT goods_id, c.name, c.qty, c.depot, seq FROM w WHERE c.op <> 'delete'"
)
GOODS_STOCK_SYNC_SQL = _SYNC_SQL.format(changes=GOODS_CHANGES_SQL)
DEPOT_STOCK_TOTALS_SQL = (
    "SELECT depot, count(*) AS goods, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS units FROM (" + GOODS_STOCK_SYNC_SQL + ") GROUP BY depot"
)
GOODS_STOCK_SYNC_UNTIL_SQL = _SYNC_SQL.format(
    changes="SELECT * FROM (" + GOODS_CHANGES_SQL + ") WHERE recv_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'"
)
GOODS_STOCK_TOMBSTONES_SQL = (
    "WITH l AS (" + _LATEST_SQL.format(changes=GOODS_CHANGES_SQL) + ") "
    "SELECT l.goods_id, l.seq FROM l LEFT JOIN goods_stock s USING (goods_id) "
    "WHERE l.c.op = 'delete' AND (s.goods_id IS NULL OR l.seq > s.last_seq)"
)
GOODS_CHANGE_WINDOW_COUNTS_SQL = (
    "WITH o AS (SELECT seq, min(event_ts) AS t, arg_min(op, event_ts) AS op FROM (" + GOODS_CHANGES_SQL + ") "
    "WHERE event_ts IS NOT NULL GROUP BY seq) "
    "SELECT to_timestamp(floor(epoch(t) / 600) * 600) AS window_start, count(*) AS changes, "
    "count(*) FILTER (WHERE op = 'insert') AS inserts, count(*) FILTER (WHERE op = 'update') AS updates, "
    "count(*) FILTER (WHERE op = 'delete') AS deletes FROM o GROUP BY 1"
)
GOODS_CHANGE_TOP_KEYS_SQL = (
    "SELECT goods_id, changes, CAST(row_number() OVER (ORDER BY changes DESC, goods_id) AS INTEGER) AS rank FROM ("
    "SELECT goods_id, count(DISTINCT seq) AS changes FROM (" + GOODS_CHANGES_SQL + ") GROUP BY goods_id "
    "ORDER BY changes DESC, goods_id LIMIT 10)"
)
GOODS_HOT_KEYS_EXACT_SQL = (
    "WITH c AS (SELECT goods_id, count(*) AS changes FROM (" + GOODS_CHANGES_SQL + ") GROUP BY goods_id) "
    "SELECT goods_id, changes FROM c WHERE changes >= 0.01 * (SELECT sum(changes) FROM c)"
)
GOODS_DISTINCT_KEYS_HOURLY_EXACT_SQL = (
    "SELECT date_trunc('hour', recv_ts) AS hour_start, count(DISTINCT goods_id) AS goods FROM ("
    + GOODS_CHANGES_SQL + ") GROUP BY 1"
)
GOODS_QUARANTINE_SUMMARY_SQL = r"""
WITH f AS (
  SELECT host, CAST(recv_ts AS DATE) AS day, body,
    json_valid(body) AND regexp_matches(body, '^\s*\{') AS parses FROM goods_feed),
o AS (SELECT * FROM f WHERE parses AND json_type(body) = 'OBJECT'),
r AS (
  SELECT host, day, CASE WHEN trim(body) = '' THEN 'empty' ELSE 'not_one_object' END AS reason
  FROM f WHERE NOT parses OR body NOT IN (SELECT body FROM o)
  UNION ALL
  SELECT host, day,
    CASE
      WHEN coalesce(json_type(body, '$.seq'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'missing_seq'
      WHEN coalesce(json_type(body, '$.goods_id'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'missing_key'
      WHEN coalesce(json_type(body, '$.op'), '') <> 'VARCHAR'
        OR lower(trim(json_extract_string(body, '$.op'))) NOT IN ('insert', 'update', 'delete') THEN 'unknown_op'
    END
  FROM o)
SELECT host, day, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""
GOODS_CHANGE_HISTORY_SQL = (
    "WITH v AS (SELECT goods_id, seq, min(struct_pack(op := op, name := name, qty := qty, depot := depot, "
    "event_ts := event_ts)) AS c FROM (" + GOODS_CHANGES_SQL + ") GROUP BY goods_id, seq) "
    "SELECT goods_id, seq, c.op, c.name, c.qty, c.depot, c.event_ts, "
    "lead(seq) OVER (PARTITION BY goods_id ORDER BY seq) AS next_seq, "
    "lead(seq) OVER (PARTITION BY goods_id ORDER BY seq) IS NULL AS is_current FROM v"
)
