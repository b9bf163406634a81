"""Event-time window counts with a watermark.

Changes are deduplicated by ``seq`` and counted per event-time window while
the stream runs. The watermark bounds the state: a window is emitted once the
watermark passes its end, and a change arriving after the watermark has passed
its window is dropped. The counts go to a Parquet sink, which commits each
micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relayline.operators.changes import valid_changes
from relayline.streaming.runner import finish, with_trigger


def watermarked_change_counts(changes: DataFrame, width: str = "10 minutes", delay: str = "1 hour") -> DataFrame:
    """Streaming per-window counts of distinct changes, by op."""
    timed = changes.where(F.col("event_ts").isNotNull()).withWatermark("event_ts", delay)
    once = timed.dropDuplicatesWithinWatermark(["seq"])
    return once.groupBy(F.window("event_ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == "insert").alias("inserts"),
        F.count_if(F.col("op") == "update").alias("updates"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
    ).select(F.col("w.start").alias("window_start"), "changes", "inserts", "updates", "deletes")


def window_counts_stream(
    feed: DataFrame, path: str, checkpoint: str, width: str = "10 minutes", delay: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    counts = watermarked_change_counts(valid_changes(feed), width, delay)
    writer = (
        counts.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = with_trigger(writer, trigger).start()
    if trigger is None:
        finish(query)
    return query
