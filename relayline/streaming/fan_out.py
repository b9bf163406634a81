"""Batch fan-out on every micro-batch of a stream.

Each micro-batch is persisted once and handed to every branch; a branch
transforms it and writes the result to the batch's own folder of its target,
once, so a replayed micro-batch writes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relayline.session import spread
from relayline.streaming.runner import batch_path, foreach_batch, read_batches, write_once


@dataclass
class StreamBranch:
    """``target`` label, a transform of the micro-batch, and its output folder.

    ``fmt`` is ``text`` (one string column written as lines) or ``parquet``.
    """

    target: str
    transform: Callable[[DataFrame], DataFrame]
    path: str
    fmt: str = "parquet"


def stream_fan_out(
    stream: DataFrame, branches: list[StreamBranch], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        cached = spread(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for b in branches:
                write_once(b.transform(cached), batch_path(b.path, batch_id), b.fmt)
        finally:
            cached.unpersist()

    return foreach_batch(stream, apply, checkpoint, trigger)


def fan_out_report(spark: SparkSession, branches: list[StreamBranch]) -> DataFrame:
    """``(target, rows)``: what each branch has written over the whole stream."""
    parts = []
    for b in branches:
        df = read_batches(spark, b.path, b.fmt)
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(b.target).alias("target"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
