"""A stored feed replayed as a live source.

``store_for_replay`` numbers a feed's events in order of arrival; the source
``feed_replay`` then sends them, each once and in that order, at a steady rate
from a given time on. Like a message broker it knows every event by its
position, so a stopped query goes on where its checkpoint ends. It serves to
rehearse streaming jobs with real traffic and to test them under load.

    FeedReplay.register(spark)
    spark.readStream.format("feed_replay").options(folder=..., since=time.time(), rate=5000).load()
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from relayline.operators.audit import consecutive_ids

EVENTS_PER_TASK = 50_000


def store_for_replay(feed: DataFrame, folder: str, order_by: str = "recv_ts") -> None:
    """Write ``recv_ts, host, body`` with every event's position, from 0, in order of arrival."""
    events = feed.select("recv_ts", "host", "body")
    consecutive_ids(events, [order_by, "host", "body"], -1, "position").write.parquet(folder)


class Positions(InputPartition):
    """The events from ``start`` up to ``end``, ``end`` not included."""

    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class ReplayReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.since, self.rate = options["folder"], float(options["since"]), float(options["rate"])
        self.total: int | None = None

    def _events(self) -> ds.Dataset:
        return ds.dataset(self.folder, format="parquet")

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        if self.total is None:
            self.total = self._events().count_rows()
        return {"position": min(self.total, max(0, int((time.time() - self.since) * self.rate)))}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        edges = [*range(start["position"], end["position"], EVENTS_PER_TASK), end["position"]]
        return [Positions(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def read(self, partition: Positions) -> Iterator[pa.RecordBatch]:
        position = pc.field("position")
        columns = {name: pc.field(name) for name in ("recv_ts", "host", "body")}
        columns["recv_ts"] = columns["recv_ts"].cast(pa.timestamp("us", "UTC"))
        yield from self._events().to_batches(columns=columns, filter=(position >= partition.start) & (position < partition.end))


class FeedReplay(DataSource):
    """Options: ``folder`` of the stored events, ``since`` (Unix time of the
    first one) and ``rate`` (events per second)."""

    @classmethod
    def name(cls) -> str:
        return "feed_replay"

    @classmethod
    def register(cls, spark: SparkSession) -> None:
        spark.dataSource.register(cls)

    def schema(self) -> str:
        return "recv_ts timestamp, host string, body string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return ReplayReader(self.options)
