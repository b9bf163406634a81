"""Keeping tables in step with a feed, micro-batch by micro-batch.

Every micro-batch writes a new version of a keyed table (``VersionedTable``)
and of what is derived from it. Work per micro-batch grows with the batch and
the rows it touches; the whole table is rewritten only when it has changed
enough. A stopped stream resumes from its checkpoint and the newest version;
a micro-batch that is delivered again finds its version written.

In the goods table a key's greatest ``seq`` stands, deletes included, so a
late, older change can neither revive nor overwrite a row. A loaded row beats
a change with the same ``seq``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relayline.operators.changes import decode_changes
from relayline.operators.feeds import parse_shipments
from relayline.session import spread
from relayline.streaming.runner import batch_path, committed, foreach_batch, newest_batch, read_batches, write_once
from relayline.streaming.versions import VersionedTable


def goods_table(spark: SparkSession, root: str, stock: DataFrame | None = None) -> VersionedTable:
    """The goods table under ``root``, started from ``stock`` if it is new.

    Its rows are ``goods_id, seq, loaded, op, name, qty, depot``; deleted goods
    keep a row. ``goods_rows`` gives the goods that exist.
    """
    table = VersionedTable(spark, root, ["goods_id"])
    if stock is not None:
        table.create(stock.select("goods_id", F.col("last_seq").alias("seq"), F.lit(True).alias("loaded"), F.lit("insert").alias("op"), "name", "qty", "depot"))
    return table


def goods_rows(table: VersionedTable, version: int | None = None) -> DataFrame:
    """The existing goods as of a version: ``goods_id, name, qty, depot, last_seq``."""
    return table.read(version).where("op <> 'delete'").select("goods_id", "name", "qty", "depot", F.col("seq").alias("last_seq"))


def sync_stream(
    table: VersionedTable,
    feed: DataFrame,
    quarantine: str,
    checkpoint: str,
    totals: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply the goods change feed as it streams and quarantine invalid bodies.

    With ``totals``, a folder, the goods and units of every depot are kept
    there too (``read_depot_totals``).
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"{checkpoint}#{batch_id}"
        # Valid bodies are not needed again, so they are not stored.
        body = F.when(~F.col("valid"), F.col("body"))
        decoded = decode_changes(spread(batch)).withColumn("body", body).drop("event_ts").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = decoded.where(~F.col("valid")).select("recv_ts", "host", "body")
            write_once(rejected, batch_path(quarantine, batch_id))
            valid = decoded.where("valid").select("goods_id", "seq", F.lit(False).alias("loaded"), "op", "name", "qty", "depot")
            before = table.before(tag)
            after = table.upsert(valid, tag)
            if totals is not None:
                _update_totals(totals, table, before, after)
        finally:
            decoded.unpersist()

    if totals is not None:
        _start_totals(totals, table)
    return foreach_batch(feed, apply, checkpoint, trigger)


def _per_depot(goods: DataFrame, sign: Column | None = None) -> DataFrame:
    sign = F.lit(1) if sign is None else sign
    return goods.where("op <> 'delete'").select(
        "depot", sign.cast("bigint").alias("goods"), (sign * F.coalesce("qty", F.lit(0)).cast("bigint")).alias("units")
    )


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("depot").agg(F.sum("goods").alias("goods"), F.sum("units").alias("units"))


def _start_totals(totals: str, goods: VersionedTable) -> None:
    """The totals of every version of the goods table are a batch of that number under ``totals``."""
    if newest_batch(goods.spark, totals) is None:
        version = goods.newest()
        write_once(_summed(_per_depot(goods.read(version))), batch_path(totals, version))


def _update_totals(totals: str, goods: VersionedTable, before: int, after: int) -> None:
    """Take back what the touched goods counted for before, add what they count for now."""
    if committed(goods.spark, batch_path(totals, after)):
        return
    earlier, changes = goods.history(before), goods.changes(after)
    row = F.struct(*[name for name in earlier.columns if name not in goods.keys])
    rows = earlier.select("goods_id", row.alias("old"), row.alias("new"), F.lit(False).alias("changed")).unionByName(
        changes.select("goods_id", F.lit(None).alias("old"), row.alias("new"), F.lit(True).alias("changed"))
    )
    touched = rows.groupBy("goods_id").agg(F.max("old").alias("old"), F.max("new").alias("new"), F.max("changed").alias("changed"))
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")))
    parts = _per_depot(touched.where("changed").select(F.inline(signed)).select("sign", "row.*"), F.col("sign"))
    known = read_batches(goods.spark, totals, batch_id=before).select("depot", "goods", "units")
    write_once(_summed(known.unionByName(parts)), batch_path(totals, after))


def read_depot_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Goods and units on hand of every depot that has goods."""
    newest = read_batches(spark, totals, batch_id=newest_batch(spark, totals))
    return newest.where("goods > 0").select("depot", "goods", "units")


def status_table(spark: SparkSession, root: str) -> VersionedTable:
    """The latest event of every waybill: ``waybill, event_time, recv_ts, body, status, from_depot, to_depot``."""
    table = VersionedTable(spark, root, ["waybill"])
    table.create(
        spark.createDataFrame(
            [], "waybill string, event_time timestamp, recv_ts timestamp, body string, status string, from_depot string, to_depot string"
        )
    )
    return table


def latest_status_stream(table: VersionedTable, feed: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every waybill's latest event as the logistics feed streams."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        events = parse_shipments(spread(batch), keep_body=True).where((F.col("waybill") != "") & F.col("event_time").isNotNull())
        rows = events.select("waybill", "event_time", "recv_ts", F.col("_body").alias("body"), "status", "from_depot", "to_depot")
        table.upsert(rows, f"{checkpoint}#{batch_id}")

    return foreach_batch(feed, apply, checkpoint, trigger)


def current_status(table: VersionedTable, version: int | None = None) -> DataFrame:
    """One row per waybill, its latest event, status trimmed and upper-cased."""
    return table.read(version).select("waybill", F.upper(F.trim("status")).alias("status"), "event_time", "from_depot", "to_depot")
