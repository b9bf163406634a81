"""Event feed shaping: delimited shipment events, arrival windows, word counts
and approximate monitoring summaries.

Arrival windows are tumbling ``[start, start + width)`` windows aligned to
multiples of the width since 1970-01-01 UTC, Spark's ``window`` alignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relayline.operators.columns import split_fields

SHIPMENT_FIELDS = ["waybill", "status", "from_depot", "to_depot", "event_time", "weight_kg", "note"]
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_shipments(feed: DataFrame, body: str = "body", keep_body: bool = False) -> DataFrame:
    """Split ``waybill|status|from|to|event_time|weight_kg|note`` bodies.

    Fields split on a literal '|' keeping empty ones; missing fields are NULL
    and fields past the seventh are ignored. ``event_time`` must be
    ``yyyy-MM-dd HH:mm:ss`` (UTC), ``weight_kg`` a plain decimal after
    trimming; otherwise they are NULL.
    """
    source = feed.withColumn("_body", F.col(body)) if keep_body else feed
    split = split_fields(source, body, "[|]", SHIPMENT_FIELDS)
    weight = F.trim(F.col("weight_kg"))
    carried = [c for c in feed.columns if c != body] + (["_body"] if keep_body else [])
    return split.select(
        *carried,
        "waybill", "status", "from_depot", "to_depot",
        F.try_to_timestamp(F.col("event_time"), F.lit(EVENT_TIME_FORMAT)).alias("event_time"),
        F.when(weight.rlike(DECIMAL_PATTERN), weight.try_cast("double")).alias("weight_kg"),
        "note",
    )


def latest_status(shipments: DataFrame) -> DataFrame:
    """One row per waybill: the state of its latest event.

    Latest is the greatest ``event_time``, then ``recv_ts``, then body text, so a
    late older event never replaces a newer one. Events without a waybill or
    event time are ignored. ``shipments`` comes from
    ``parse_shipments(..., keep_body=True)``.
    """
    usable = shipments.where((F.col("waybill") != "") & F.col("event_time").isNotNull())
    top = usable.groupBy("waybill").agg(
        F.max(
            F.struct("event_time", "recv_ts", "_body", "status", "from_depot", "to_depot")
        ).alias("e")
    )
    return top.select(
        "waybill",
        F.upper(F.trim(F.col("e.status"))).alias("status"),
        F.col("e.event_time").alias("event_time"),
        F.col("e.from_depot").alias("from_depot"),
        F.col("e.to_depot").alias("to_depot"),
    )


def window_counts(df: DataFrame, time_column: str, width: str) -> DataFrame:
    """Rows per tumbling window: ``window_start, window_end, events``."""
    w = F.window(time_column, width)
    return df.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events"
    )


def window_word_counts(df: DataFrame, time_column: str, width: str, text: str = "body") -> DataFrame:
    """Words per tumbling window, split on single spaces, empty words included."""
    words = df.select(
        F.window(time_column, width).start.alias("window_start"),
        F.explode(F.split(F.col(text), " ", -1)).alias("word"),
    )
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def outages(feed: DataFrame, hours: int = 1, backlog_seconds: int = 5) -> DataFrame:
    """Times of more than ``hours`` between two arrivals of one host, and the
    rows that the host delivered in the first seconds after each.

    Arrivals in the same stretch of ``hours`` are never that far apart, so
    only each stretch's first and last arrival can be next to an outage. That
    is a partial aggregate: a host with most of the feed is reduced on every
    task, and the window sees one row per host and stretch.
    """
    width = hours * 3_600_000_000
    arrivals = feed.where(F.col("host").isNotNull()).select("host", F.unix_micros("recv_ts").alias("at"))
    stretches = arrivals.groupBy("host", F.expr(f"at div {width}").alias("stretch")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("host").orderBy("stretch")
    silent = (
        stretches.withColumn("silent_from", F.lag("last").over(in_order))
        .where(F.col("first") - F.col("silent_from") > width)
        .select("host", "silent_from", F.col("first").alias("silent_to"))
    )
    # Joined by whole spans of seconds; the first seconds after an outage lie in two of them at most.
    span = backlog_seconds * 1_000_000
    spans = silent.select("*", F.expr(f"explode(array(silent_to div {span}, silent_to div {span} + 1)) AS span"))
    counted = arrivals.groupBy("host", "at").agg(F.count("*").alias("rows")).withColumn("span", F.expr(f"at div {span}"))
    return (
        counted.join(spans, ["host", "span"])
        .where(f"at >= silent_to AND at < silent_to + {span}")
        .groupBy("host", "silent_from", "silent_to")
        .agg(F.sum("rows").alias("backlog"))
        .select("host", F.timestamp_micros("silent_from").alias("silent_from"), F.timestamp_micros("silent_to").alias("silent_to"), "backlog")
    )


def depot_stays(shipments: DataFrame) -> DataFrame:
    """Per depot and day, the waybills that arrived and were sent on next: their
    number and the hours they waited.

    A stay is an ARRIVED event followed by a DISPATCHED one of the same
    waybill; it belongs to the depot and day of the arrival. Repeated
    deliveries are reduced first, so a waybill has two rows per second at most
    however often its events are sent.
    """
    status = F.upper(F.trim("status"))
    events = (
        shipments.where((F.col("waybill") != "") & F.col("event_time").isNotNull() & status.isin("ARRIVED", "DISPATCHED"))
        .groupBy("waybill", "event_time", status.alias("status"))
        .agg(F.min("to_depot").alias("depot"))
    )
    in_order = Window.partitionBy("waybill").orderBy("event_time", "status")
    stays = events.select(
        "depot", "event_time", "status", F.lead("status").over(in_order).alias("next"), F.lead("event_time").over(in_order).alias("left_at")
    ).where("status = 'ARRIVED' AND next = 'DISPATCHED'")
    waited = F.unix_micros("left_at") - F.unix_micros("event_time")
    return stays.groupBy("depot", F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("stays"), (F.sum(waited) / F.lit(3_600_000_000.0)).alias("hours")
    )


def body_length_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per relay and UTC day: rows and approximate p50, p90, p99 of body length
    in characters. Each quantile is an observed length whose rank is within
    ``1/accuracy`` of rows of the exact rank."""
    q = F.percentile_approx(F.length("body"), [0.5, 0.9, 0.99], accuracy)
    return (
        feed.groupBy("host", F.to_date("recv_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "host", "day", "rows",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def distinct_per_group(df: DataFrame, groups: list, value: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-count estimate of ``value`` per group."""
    return df.groupBy(*groups).agg(F.approx_count_distinct(value, rsd).alias(alias))


def heavy_keys(df: DataFrame, key: str, share: float = 0.01, alias: str = "changes") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts are partial aggregates, so a key holding a third of the rows is
    summed per task before the shuffle; the total is a scalar subquery over
    the same per-key counts.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    total = per_key.select(F.sum(alias)).scalar()
    return per_key.where(F.col(alias) >= F.lit(share) * total)


def transit_times(shipments: DataFrame, start: str = "DISPATCHED", end: str = "DELIVERED") -> DataFrame:
    """Per waybill, the first ``start`` and the first ``end`` event time and the
    hours between them; ``hours`` is NULL while the waybill is under way.

    Statuses are compared trimmed and upper-cased; events without a waybill or
    event time are ignored. A partial aggregate per waybill.
    """
    status = F.upper(F.trim(F.col("status")))
    usable = shipments.where((F.col("waybill") != "") & F.col("event_time").isNotNull())
    per_waybill = usable.groupBy("waybill").agg(
        F.min(F.when(status == start, F.col("event_time"))).alias("dispatched_at"),
        F.min(F.when(status == end, F.col("event_time"))).alias("delivered_at"),
    )
    hours = (F.unix_micros("delivered_at") - F.unix_micros("dispatched_at")) / F.lit(3_600_000_000.0)
    return per_waybill.where(F.col("dispatched_at").isNotNull()).select(
        "waybill", "dispatched_at", "delivered_at", hours.alias("hours")
    )
