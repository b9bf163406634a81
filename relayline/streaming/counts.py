"""Counting a feed as it streams: per-batch counts, arrival-window counts,
busy-window logging and word counts.

Every output is written once to the micro-batch's own folder, so a replayed
batch adds nothing. Two ways of logging arrival windows:

* partial logs: each batch writes its own counts per window; a window that
  spans two batches has two rows, which readers sum;
* finished-window logs: each batch adds its counts to the window left open by
  the previous batch, appends the windows that are now finished, once, and
  carries those still open to the next batch.

Both keep every count exact, the last open windows included, without holding
windows in streaming state; only open windows are carried.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relayline.operators.audit import consecutive_ids
from relayline.operators.feeds import window_counts, window_word_counts
from relayline.streaming.runner import batch_path, foreach_batch, read_batches, write_once
from relayline.streaming.versions import VersionedTable


def window_count_stream(
    feed: DataFrame,
    time_column: str,
    width: str,
    count_log: str,
    checkpoint: str,
    archive: str | None = None,
    body: str = "body",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Log per-batch partial window counts; optionally archive the bodies too."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK) if archive else batch
        try:
            if archive:
                write_once(cached.select(F.col(body).alias("value")), batch_path(archive, batch_id), "text")
            write_once(window_counts(cached, time_column, width), batch_path(count_log, batch_id))
        finally:
            if archive:
                cached.unpersist()

    return foreach_batch(feed, apply, checkpoint, trigger)


def batch_count_stream(
    feed: DataFrame, count_log: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Log ``(batch_id, events)`` for every micro-batch: the count per trigger
    interval, as the feed is received."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        counted = batch.agg(F.count(F.lit(1)).alias("events")).select(
            F.lit(batch_id).cast("bigint").alias("batch"), "events"
        )
        write_once(counted, batch_path(count_log, batch_id))

    return foreach_batch(feed, apply, checkpoint, trigger)


def _carry_windows(
    spark: SparkSession, counts: DataFrame, open_windows: str, batch_id: int, delay: str
) -> tuple[DataFrame, Column]:
    """This batch's window counts merged with the windows the previous batch
    left open (persisted; the caller unpersists), and a flag column that is
    true for finished windows: those that ended ``delay`` or more before the
    newest window began."""
    previous = read_batches(spark, open_windows, batch_id=batch_id - 1) if batch_id > 0 else None
    if previous is not None:
        counts = counts.unionByName(previous.drop("batch_id"))
    merged = counts.groupBy("window_start", "window_end").agg(
        F.sum("events").cast("bigint").alias("events")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    latest = merged.select(F.max("window_start")).scalar()
    return merged, F.coalesce(F.col("window_end") + F.expr(f"INTERVAL {delay}") <= latest, F.lit(False))


def finished_window_stream(
    feed: DataFrame,
    time_column: str,
    width: str,
    count_log: str,
    open_windows: str,
    checkpoint: str,
    trigger: dict | None = None,
    delay: str = "0 seconds",
) -> StreamingQuery:
    """Append each finished arrival window's count to a count log, once.

    Each micro-batch adds its rows to the windows left open by the previous
    batch. Windows that ended ``delay`` or more before the newest one began
    are finished and appended to ``count_log``; the others are carried in
    ``open_windows`` to the next batch. Rows that come later still get a
    further row for their window, which readers sum. Both are written once per batch
    folder, so a replay adds nothing and a restart carries on from the last
    batch's open window.
    """
    spark = feed.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        merged, done = _carry_windows(spark, window_counts(batch, time_column, width), open_windows, batch_id, delay)
        try:
            write_once(merged.where(done), batch_path(count_log, batch_id))
            write_once(merged.where(~done), batch_path(open_windows, batch_id))
        finally:
            merged.unpersist()

    return foreach_batch(feed, apply, checkpoint, trigger)


def batch_log(spark: SparkSession, root: str, rows: DataFrame | None = None) -> VersionedTable:
    """The batch log under ``root``, started from ``rows`` if it is new. A row's amount can only grow."""
    log = VersionedTable(spark, root, ["id", "run_id", "batch_id", "ts"])
    if rows is not None:
        log.create(rows.select("id", "run_id", "batch_id", "ts", "amount"))
    return log


def volume_monitor_stream(
    feed: DataFrame,
    run_id: int,
    log: VersionedTable,
    windows: str,
    archive: str,
    checkpoint: str,
    width_seconds: int = 5,
    threshold: int = 2,
    body: str = "body",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Archive every body and log each arrival window with more than
    ``threshold`` events to the batch log, as a row of run ``run_id``.

    The events of every window are kept under ``windows``, so rows count with
    their window however late or far apart they come. A window is logged by
    the micro-batch that takes it over the threshold; if more rows come later,
    its amount is raised. Ids continue from the log's highest, in window order
    within a micro-batch.
    """
    counts = VersionedTable(feed.sparkSession, windows, ["window_start"])
    counts.create(feed.sparkSession.createDataFrame([], "window_start timestamp, events bigint"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"{checkpoint}#{batch_id}"
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_once(cached.select(F.col(body).alias("value")), batch_path(archive, batch_id), "text")
            own = window_counts(cached, "recv_ts", f"{width_seconds} seconds").select("window_start", "events").persist()
            touched = own.select("window_start")
            known = counts.read(counts.before(tag)).join(touched, "window_start", "left_semi")
            totals = own.unionByName(known).groupBy("window_start").agg(F.sum("events").alias("events"))
            version = counts.upsert(totals, tag)
            busy = counts.read(version).join(touched, "window_start", "left_semi").where(F.col("events") > threshold)
            existing = log.read(log.before(tag))
            fresh = busy_window_rows(busy, run_id, existing, width_seconds, threshold)
            grown = existing.where(F.col("run_id") == run_id).drop("amount").join(
                busy.select(window_number(F.col("window_start"), width_seconds).alias("batch_id"), F.col("events").alias("amount")), "batch_id"
            )
            log.upsert(fresh.unionByName(grown), tag)
            own.unpersist()
        finally:
            cached.unpersist()

    return foreach_batch(feed, apply, checkpoint, trigger)


def read_finished_and_open(spark: SparkSession, count_log: str, open_windows: str) -> DataFrame:
    """Every window: the finished ones from the count log plus those still
    open after the latest batch."""
    finished = read_batches(spark, count_log).drop("batch_id")
    carried = read_batches(spark, open_windows)
    latest = carried.select(F.max("batch_id")).scalar()
    still_open = carried.where(F.col("batch_id") == latest).drop("batch_id")
    return (
        finished.unionByName(still_open)
        .groupBy("window_start", "window_end")
        .agg(F.sum("events").cast("bigint").alias("events"))
    )


def read_window_counts(spark: SparkSession, count_log: str) -> DataFrame:
    """Window counts from a count log: partial rows of a window summed."""
    return (
        read_batches(spark, count_log)
        .groupBy("window_start", "window_end")
        .agg(F.sum("events").cast("bigint").alias("events"))
    )


def window_number(window_start: Column, width_seconds: int) -> Column:
    """The window's position since 1970-01-01 UTC: a stable batch id."""
    return F.floor(F.unix_seconds(window_start) / F.lit(width_seconds)).cast("bigint")


def busy_window_rows(
    counts: DataFrame,
    run_id: int | Column,
    existing: DataFrame,
    width_seconds: int,
    threshold: int = 2,
) -> DataFrame:
    """Batch-log rows for windows with more than ``threshold`` events.

    ``run_id`` is the run the rows belong to, ``batch_id`` the window number,
    ``ts`` the window start and ``amount`` its events. Windows already logged
    for the run are skipped, so logging again adds nothing. Ids continue from
    the highest id in ``existing``, in window order.
    """
    run = run_id if isinstance(run_id, Column) else F.lit(run_id)
    busy = counts.where(F.col("events") > threshold).select(
        run.cast("bigint").alias("run_id"),
        window_number(F.col("window_start"), width_seconds).alias("batch_id"),
        F.col("window_start").alias("ts"),
        F.col("events").cast("bigint").alias("amount"),
    )
    logged = existing.select("run_id", "batch_id").where(F.col("batch_id").isNotNull())
    fresh = busy.join(logged, ["run_id", "batch_id"], "left_anti")
    start = existing.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = consecutive_ids(fresh, ["ts"], start)
    return numbered.select("id", "run_id", "batch_id", "ts", "amount")


def word_count_stream(
    feed: DataFrame, time_column: str | None, width: str | None, log: str, checkpoint: str,
    text: str = "body", trigger: dict | None = None, separator: str = " ",
) -> StreamingQuery:
    """Word counts with no state carried over: per arrival window (partial per
    micro-batch, summed on read), or with ``width=None`` per micro-batch, cut
    at every match of the pattern ``separator``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if width is None:
            words = batch.select(F.explode(F.split(F.col(text), separator, -1)).alias("word"))
            counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).select(
                F.lit(batch_id).cast("bigint").alias("batch"), "word", "count"
            )
        else:
            counts = window_word_counts(batch, time_column, width, text)
        write_once(counts, batch_path(log, batch_id))

    return foreach_batch(feed, apply, checkpoint, trigger)


def read_word_counts(spark: SparkSession, log: str) -> DataFrame:
    return (
        read_batches(spark, log)
        .groupBy("window_start", "word")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )
