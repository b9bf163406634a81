"""An archive that stores each distinct event body once.

Seen bodies live in Structured Streaming state: a streaming aggregation keyed
by the body's SHA-256 digest keeps its earliest arrival and the timestamps of
the first and the latest micro-batch that carried it (``current_timestamp()``
is the batch's own timestamp in a stream, the same on a replay). Update mode
hands each micro-batch the bodies it touched; a body is new exactly when its
first and latest batch timestamps are equal (batch timestamps increase from
batch to batch), and only then its text is written. A body seen before only
adds a correction, its earliest arrival so far, which readers apply: a relay
may deliver late what it received first.

The aggregation is partial before its shuffle, so a body delivered very many
times is reduced on every task, and each micro-batch costs state lookups for
its own bodies rather than a pass over everything archived. The state is
checkpointed, so seen bodies are remembered across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relayline.streaming.runner import batch_path, finish, read_batches, with_trigger, write_once


def first_sightings(feed: DataFrame, body: str = "body") -> DataFrame:
    """Per body digest: the text, earliest arrival and first/latest batch timestamps (streaming state)."""
    return (
        feed.select(
            F.unhex(F.sha2(F.col(body), 256)).alias("digest"), F.col(body).alias("line"), "recv_ts", F.current_timestamp().alias("_batch_ts")
        )
        .groupBy("digest")
        .agg(
            F.any_value("line").alias("line"),
            F.min("recv_ts").alias("recv_ts"),
            F.min("_batch_ts").alias("_first_batch"),
            F.max("_batch_ts").alias("_latest_batch"),
        )
    )


def distinct_archive_stream(
    feed: DataFrame, archive: str, checkpoint: str, body: str = "body", trigger: dict | None = None
) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        is_new = F.col("_first_batch") == F.col("_latest_batch")
        rows = batch.select("digest", "recv_ts", F.when(is_new, F.col("line")).alias("line"), is_new.alias("is_new"))
        write_once(rows, batch_path(archive, batch_id))

    writer = (
        first_sightings(feed, body)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    query = with_trigger(writer, trigger).start()
    if trigger is None:
        finish(query)
    return query


def read_distinct_archive(spark: SparkSession, archive: str) -> DataFrame:
    """``recv_ts, line``: every distinct body with its earliest arrival."""
    rows = read_batches(spark, archive)
    earlier = rows.where("NOT is_new").groupBy("digest").agg(F.min("recv_ts").alias("_earliest"))
    return rows.where("is_new").join(earlier, "digest", "left").select(F.least("recv_ts", "_earliest").alias("recv_ts"), "line")
