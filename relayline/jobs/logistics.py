"""Logistics feed jobs: typed shipment events, current waybill status,
word counts and busy-window logging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.jobs.common import table, work_dir
from relayline.operators.feeds import depot_stays, distinct_per_group, outages, parse_shipments, transit_times, window_word_counts
from relayline.streaming.changes import current_status, latest_status_stream, status_table
from relayline.streaming.counts import batch_log, volume_monitor_stream
from relayline.streaming.runner import finish
from relayline.streaming.sources import read_event_stream

MONITOR_WIDTH_SECONDS = 5


def logistics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "logistics_feed")


def logistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table(spark, data_dir, "logistics_feed")
    return read_event_stream(spark, f"{data_dir.rstrip('/')}/logistics_feed.parquet")


def logistics_feed_to_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stream the feed into a typed events table, each micro-batch once."""
    base = path or work_dir(spark, "logistics_events")
    query = (
        parse_shipments(logistics_stream(spark, data_dir))
        .writeStream.format("parquet")
        .option("path", f"{base}/table")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(query)
    return spark.read.parquet(f"{base}/table")


def logistics_latest_status(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One current row per waybill, kept up to date as the feed streams."""
    base = root or work_dir(spark, "waybill_status")
    status = status_table(spark, f"{base}/status")
    latest_status_stream(status, logistics_stream(spark, data_dir), f"{base}/checkpoint")
    return current_status(status)


def logistics_distinct_waybills_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct waybills leaving each depot per day."""
    events = parse_shipments(logistics_feed(spark, data_dir)).where(
        (F.col("waybill") != "") & F.col("from_depot").isNotNull() & F.col("event_time").isNotNull()
    )
    return distinct_per_group(
        events, ["from_depot", F.to_date("event_time").alias("day")], "waybill", "waybills"
    )


def logistics_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dispatched waybill, hours from its first dispatch to its delivery
    (NULL while under way)."""
    return transit_times(parse_shipments(logistics_feed(spark, data_dir)))


def relay_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a relay delivered nothing for more than an hour, and the backlog it
    sent within five seconds of its return."""
    return outages(logistics_feed(spark, data_dir))


def logistics_depot_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long waybills that change depots wait there, per depot and day."""
    return depot_stays(parse_shipments(table(spark, data_dir, "transfer_feed")))


def feed_batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 5-second arrival window, no state across windows."""
    return window_word_counts(logistics_feed(spark, data_dir), "recv_ts", "5 seconds")


def volume_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive the logistics feed and log each 5-second arrival window with
    more than 2 events as a batch row of the latest run, as the feed streams.

    The batch log is a versioned table started from ``run_batches``; its new
    rows are returned. The run id is read once at start.
    """
    base = root or work_dir(spark, "volume_monitor")
    run_id = table(spark, data_dir, "runs").agg(F.max("id")).first()[0]
    earlier = table(spark, data_dir, "run_batches")
    log = batch_log(spark, f"{base}/run_batches", earlier)
    volume_monitor_stream(
        logistics_stream(spark, data_dir), run_id, log, f"{base}/windows", f"{base}/archive", f"{base}/checkpoint", MONITOR_WIDTH_SECONDS
    )
    return log.read().where(F.col("id") > earlier.select(F.coalesce(F.max("id"), F.lit(0))).scalar())


# Reference SQL (DuckDB) over the input tables for the logistics jobs.
SHIPMENTS_SQL = r"""
WITH s AS (SELECT recv_ts, host, body, string_split(body, '|') AS f FROM logistics_feed)
SELECT recv_ts, host, f[1] AS waybill, f[2] AS status, f[3] AS from_depot, f[4] AS to_depot,
  CAST(try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' AS event_time,
  CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS weight_kg,
  f[7] AS note, body
FROM s
"""
LOGISTICS_FEED_TO_TABLE_SQL = (
    "SELECT recv_ts, host, waybill, status, from_depot, to_depot, event_time, weight_kg, note FROM ("
    + SHIPMENTS_SQL + ")"
)
LOGISTICS_LATEST_STATUS_SQL = (
    "SELECT waybill, upper(trim(e.status)) AS status, e.event_time, e.from_depot, e.to_depot FROM ("
    "SELECT waybill, arg_max(struct_pack(status := status, event_time := event_time, from_depot := from_depot, "
    "to_depot := to_depot), struct_pack(a := event_time, b := recv_ts, c := body)) AS e FROM ("
    + SHIPMENTS_SQL + ") WHERE waybill <> '' AND event_time IS NOT NULL GROUP BY waybill)"
)
LOGISTICS_DISTINCT_WAYBILLS_DAILY_EXACT_SQL = (
    "SELECT from_depot, CAST(event_time AS DATE) AS day, count(DISTINCT waybill) AS waybills FROM ("
    + SHIPMENTS_SQL + ") WHERE waybill <> '' AND from_depot IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"
)
FEED_BATCH_WORD_COUNTS_SQL = (
    "SELECT to_timestamp(floor(epoch(recv_ts) / 5) * 5) AS window_start, word, count(*) AS count FROM ("
    "SELECT recv_ts, unnest(string_split(body, ' ')) AS word FROM logistics_feed) GROUP BY 1, 2"
)
LOGISTICS_VOLUME_MONITOR_SQL = (
    "WITH w AS (SELECT to_timestamp(floor(epoch(recv_ts) / 5) * 5) AS ts, count(*) AS amount "
    "FROM logistics_feed GROUP BY 1 HAVING count(*) > 2) "
    "SELECT (SELECT max(id) FROM run_batches) + row_number() OVER (ORDER BY ts) AS id, "
    "(SELECT max(id) FROM runs) AS run_id, CAST(floor(epoch(ts) / 5) AS BIGINT) AS batch_id, ts, amount FROM w"
)
RELAY_OUTAGES_SQL = """
WITH a AS (SELECT host, recv_ts, lag(recv_ts) OVER (PARTITION BY host ORDER BY recv_ts) AS before FROM logistics_feed WHERE host IS NOT NULL)
SELECT host, before AS silent_from, recv_ts AS silent_to,
  (SELECT count(*) FROM logistics_feed f WHERE f.host = a.host AND f.recv_ts >= a.recv_ts AND f.recv_ts < a.recv_ts + INTERVAL 5 SECOND) AS backlog
FROM a WHERE recv_ts - before > INTERVAL 1 HOUR
"""
LOGISTICS_DEPOT_DWELL_SQL = (
    "WITH e AS (SELECT waybill, upper(trim(status)) AS status, event_time, min(to_depot) AS depot FROM ("
    + SHIPMENTS_SQL.replace("logistics_feed", "transfer_feed")
    + ") WHERE waybill <> '' AND event_time IS NOT NULL AND upper(trim(status)) IN ('ARRIVED', 'DISPATCHED') GROUP BY ALL), "
    "n AS (SELECT *, lead(status) OVER w AS next, lead(event_time) OVER w AS left_at FROM e WINDOW w AS (PARTITION BY waybill ORDER BY event_time, status)) "
    "SELECT depot, CAST(event_time AS DATE) AS day, count(*) AS stays, sum(epoch_us(left_at) - epoch_us(event_time)) / 3600000000.0 AS hours "
    "FROM n WHERE status = 'ARRIVED' AND next = 'DISPATCHED' GROUP BY 1, 2"
)
LOGISTICS_TRANSIT_TIMES_SQL = (
    "SELECT waybill, d AS dispatched_at, e AS delivered_at, (epoch_us(e) - epoch_us(d)) / 3600000000.0 AS hours FROM ("
    "SELECT waybill, min(event_time) FILTER (WHERE upper(trim(status)) = 'DISPATCHED') AS d, "
    "min(event_time) FILTER (WHERE upper(trim(status)) = 'DELIVERED') AS e FROM ("
    + SHIPMENTS_SQL + ") WHERE waybill <> '' AND event_time IS NOT NULL GROUP BY waybill) WHERE d IS NOT NULL"
)
