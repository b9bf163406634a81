"""Text histories of a feed.

Every event body becomes one line, unchanged. The text file sink commits each
micro-batch's files in its own log, so a restart on the same checkpoint
neither loses nor repeats an event, and readers only see committed files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relayline.sinks.snapshot import STREAM_STAMP, snapshot_dir, stamp_lines
from relayline.streaming.runner import finish, with_trigger


def archive_lines(stream: DataFrame, column: str = "body", run_ts: datetime | str | None = None) -> DataFrame:
    """The lines to archive: the body, prefixed with the job start time if given."""
    value = F.col(column)
    if run_ts is not None:
        value = stamp_lines(value, run_ts, STREAM_STAMP)
    return stream.select(value.alias("value"))


def archive_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    column: str = "body",
    run_ts: datetime | str | None = None,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, str]:
    """Append every event to a text history; returns the query and its folder.

    With ``run_ts`` each line is prefixed with that one start time and the
    history goes to ``path/yyyy_MM_dd_HH_mm_ss``.
    """
    target = snapshot_dir(path, run_ts) if run_ts is not None else path
    writer = (
        archive_lines(stream, column, run_ts)
        .writeStream.format("text")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = with_trigger(writer, trigger).start()
    if trigger is None:
        finish(query)
    return query, target
